"""Tests for replay parallelism on a cluster with more shuffle partitions than cores."""

import pytest

from keytally import session
from keytally.plans import ingest, replay
from keytally.session import SHUFFLE_PARTITIONS, scoped_conf
from keytally.sources.tables import COUNTERS
from tests.support import sorted_rows, write_tables

MIB = 1 << 20


@pytest.fixture
def counters_of(spark, tmp_path, monkeypatch):
    """Simulate a two-core cluster and yield a factory for counter datasets with a mocked size."""

    def create_data_dir(table_bytes):
        monkeypatch.setattr(replay, "size_bytes", lambda *_: table_bytes)
        return write_tables(
            tmp_path, {COUNTERS: [(n, "k", n, n, n) for n in range(1, 41)]}
        )

    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(
        replay, "scratch_folder", lambda _, label: str(tmp_path / label)
    )
    with scoped_conf(spark, {SHUFFLE_PARTITIONS: "50"}):
        yield create_data_dir


def test_small_ingest_uses_one_shard_per_core(spark, counters_of, tmp_path):
    ingested_df = ingest.ingest_no_restart(spark, counters_of(10 * MIB))
    assert sorted_rows(ingested_df) == [(n, "k", n, f"(k,{n})") for n in range(1, 20)]
    assert len(list(tmp_path.glob("replay/output/_checkpoint/state/0/[0-9]*"))) == 2


@pytest.mark.parametrize(
    "table_mib, tasks, batches",
    [(40, 2, 2), (400, 18, 2), (4_000, 50, 4), (40_000, 50, 34)],
)
def test_task_count_exceeds_cores_only_to_limit_task_size(
    spark, counters_of, table_mib, tasks, batches
):
    with replay.replaying(spark, counters_of(table_mib * MIB), COUNTERS) as run:
        assert (run.feed.files_per_batch, run.shards, run.batches) == (
            tasks,
            tasks,
            batches,
        )
