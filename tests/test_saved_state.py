"""Tests for reading Spark checkpoints as tables. They also pin the expected directory layout."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from keytally.checkpoints import inventory, saved
from keytally.jobs.ingest import quarantining_ingest
from keytally.jobs.timers import append_firings, clear_totals_on_timer
from keytally.jobs.totals import upsert_sums
from keytally.jobs.windows import publish_tumbling_sums
from keytally.plans import saved_state
from keytally.plans.replay import TransientFault, inject_failures_after
from keytally.sources.feed import FeedFolder
from keytally.streaming.runner import CHANGELOG_CONF
from tests.support import (
    FAST_SETTINGS,
    TIMER_FIRINGS,
    TIMER_RECORDS,
    assert_same_rows,
    snapshot_folder,
    land,
    open_tables,
    sorted_rows,
    read_table_rows,
)

HEAP_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


def test_saved_totals_match_input_records(spark, odd_data):
    totals_df = saved_state.saved_state_totals(spark, odd_data)
    with open_tables(odd_data) as database:
        assert_same_rows(
            totals_df.drop("shard"), database, saved_state.SAVED_TOTALS_SQL
        )
    assert {row.shard for row in totals_df.collect()} == {0, 1}


def test_saved_progress_matches_deliveries(spark, odd_data):
    progress_df = saved_state.saved_source_progress(spark, odd_data)
    with open_tables(odd_data) as database:
        assert_same_rows(
            progress_df.drop("batch_no"), database, saved_state.DELIVERY_PROGRESS_SQL
        )
    assert all(
        row.committed == (row.batch_no is not None) for row in progress_df.collect()
    )


def test_planned_but_uncommitted_batch_is_reported_as_pending(spark, tmp_path, output):
    feed = FeedFolder(spark, f"{tmp_path}/a feed", files_per_batch=1)
    land(feed, *([(seq, "k", 1, seq // 2, seq)] for seq in range(5)))
    compaction_conf = {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    settings = inject_failures_after(
        replace(FAST_SETTINGS, spark_conf=compaction_conf), 7
    )
    with pytest.raises(TransientFault):
        quarantining_ingest(feed.stream(), output, settings)
    progress_df = saved.get_delivery_progress(
        feed.read(), FAST_SETTINGS.checkpoint_for(output), "ts_ms"
    )
    assert sorted_rows(progress_df) == [
        (0, 2, True, 1),
        (1, 2, False, None),
        (2, 1, False, None),
    ]


def test_reading_does_not_modify_checkpoint(spark, feed, output):
    land(feed, TIMER_RECORDS)
    append_firings(feed.stream(), output, FAST_SETTINGS)
    checkpoint = FAST_SETTINGS.checkpoint_for(output)
    before = snapshot_folder(checkpoint)
    assert sorted_rows(saved.saved_totals(spark, checkpoint), "key", "total") == [
        ("k", 63)
    ]
    pending = sorted_rows(saved.pending_timers(spark, checkpoint))
    assert pending == [("k", 17_000, 22_000, 63), ("k", 26_000, 31_000, 63)]
    assert saved.committed_files(spark, checkpoint).count() == 1
    assert inventory.list_stateful_operators(spark, [checkpoint]).count() == 2
    assert snapshot_folder(checkpoint) == before


@pytest.fixture(scope="module")
def checkpoints(spark, tmp_path_factory):
    """Create two-batch checkpoints for a sum in Spark's three state formats and a stateless job."""
    folder = tmp_path_factory.mktemp("jobs")
    feed = FeedFolder(spark, f"{folder}/feed", files_per_batch=1)
    land(feed, [(1, "a", 1, 0, 0)], [(2, "b", 1, 0, 0)])
    jobs = {
        "snapshots": (upsert_sums, {CHANGELOG_CONF: "false"}),
        "change logs": (upsert_sums, {}),
        "deltas": (upsert_sums, HEAP_STORE),
        "stateless": (quarantining_ingest, {}),
    }
    for name, (job, conf) in jobs.items():
        settings = replace(
            FAST_SETTINGS,
            checkpoint=f"{folder}/{name}",
            state_shards=1,
            spark_conf=conf,
        )
        job(feed.stream(), f"{folder}/output/{name}", settings)
    return [f"{folder}/{name}" for name in jobs]


def test_lists_files_required_to_restore_each_version(spark, checkpoints):
    files_by_version = {}
    for row in inventory.list_version_files(spark, checkpoints).collect():
        assert (
            Path(row.file_path.removeprefix("file:")).stat().st_size == row.size_bytes
        )
        name = row.kind if row.kind == "sst" else row.file_name
        files_by_version.setdefault(
            (Path(row.checkpoint).name, row.version), []
        ).append(name)
    assert {version: sorted(names) for version, names in files_by_version.items()} == {
        ("snapshots", 1): ["1.zip", "sst"],
        ("snapshots", 2): ["2.zip", "sst", "sst"],
        ("change logs", 1): ["1.changelog"],
        ("change logs", 2): ["1.changelog", "2.changelog"],
        ("deltas", 1): ["1.delta"],
        ("deltas", 2): ["1.delta", "2.delta"],
    }


def test_snapshot_supersedes_deltas_up_to_its_version(spark, tmp_path):
    # Build a fake checkpoint; only the file names are read, not their contents.
    store_dir = tmp_path / "state" / "0" / "0" / "left-keyToNumValues"
    store_dir.mkdir(parents=True)
    for name in [
        "1.delta",
        "2.delta",
        "2.snapshot",
        "3.delta",
        "3.delta.crc",
        "4.delta",
    ]:
        (store_dir / name).write_text("x")
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "2").write_text("x")
    files_df = inventory.list_version_files(spark, [str(tmp_path)])
    assert {row.store for row in files_df.collect()} == {store_dir.name}
    assert sorted_rows(files_df, "version", "file_name") == [
        (1, "1.delta"),
        (2, "2.snapshot"),
        (3, "2.snapshot"),
        (3, "3.delta"),
    ]


def test_operator_inventory_sums_file_sizes_and_skips_stateless_jobs(
    spark, checkpoints
):
    rows = inventory.list_stateful_operators(spark, checkpoints).collect()
    assert {row.checkpoint.removeprefix("file:") for row in rows} == set(
        checkpoints[:3]
    )
    for row in rows:
        shard_dir = Path(row.checkpoint.removeprefix("file:"), "state", "0", "0")
        suffixes = {".zip", ".sst", ".changelog", ".delta"}
        sizes = {
            f.name: f.stat().st_size
            for f in shard_dir.rglob("*")
            if f.suffix in suffixes
        }
        assert (row.operator_name, row.shards, row.version) == ("stateStoreSave", 1, 2)
        assert row.stored_bytes == sum(sizes.values())
        assert row.state_bytes == row.stored_bytes - sizes.get("1.zip", 0)


@pytest.mark.parametrize("query", ["saved_state_operators", "saved_state_files"])
def test_inventory_queries_cover_multiple_jobs_and_timer_state(spark, odd_data, query):
    rows = getattr(saved_state, query)(spark, odd_data).collect()
    assert {(Path(row.checkpoint).parent.name, row.operator_id) for row in rows} == {
        ("upsert_sums", 0),
        ("watch_feed_health", 0),
        ("append_firings", 0),
        ("append_firings", inventory.CARRYOVER_OPERATOR_ID),
    }


def test_job_resumes_from_only_listed_files_and_logs(spark, feed, output, tmp_path):
    land(feed, TIMER_RECORDS[:2], TIMER_RECORDS[2:3], TIMER_RECORDS[3:])
    with pytest.raises(TransientFault):
        append_firings(feed.stream(), output, inject_failures_after(FAST_SETTINGS, 5))
    checkpoint = Path(FAST_SETTINGS.checkpoint_for(output))
    checkpoint_copy = tmp_path / "copy"
    files = inventory.list_version_files(spark, [str(checkpoint)]).collect()
    required_files = [row for row in files if row.version == 2]
    assert max(row.version for row in files) == 2
    for operator in inventory.list_stateful_operators(
        spark, [str(checkpoint)]
    ).collect():
        sizes = [
            row.size_bytes
            for row in required_files
            if row.operator_id == operator.operator_id
        ]
        assert (operator.version, operator.state_bytes) == (2, sum(sizes))

    shutil.copytree(
        checkpoint, checkpoint_copy, ignore=shutil.ignore_patterns("state", "carried")
    )
    for file in (Path(row.file_path.removeprefix("file:")) for row in required_files):
        target = checkpoint_copy / file.relative_to(checkpoint)
        target.parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(file, target)
    feed.close()
    append_firings(
        feed.stream(), output, replace(FAST_SETTINGS, checkpoint=str(checkpoint_copy))
    )
    firings = read_table_rows(output, "firings", "timer_ms", "fire_ms", "total")
    assert firings == sorted(firing[:3] for firing in TIMER_FIRINGS)


def test_inventory_scan_count_is_independent_of_job_count(spark, checkpoints, capsys):
    def count_scans(folders):
        inventory.list_stateful_operators(spark, folders).explain()
        return capsys.readouterr().out.count("Scan ")

    assert count_scans(checkpoints) == count_scans(checkpoints[:1])


@pytest.mark.parametrize("job", [publish_tumbling_sums, clear_totals_on_timer])
def test_saved_totals_rejects_incompatible_state(spark, feed, output, job):
    land(feed, [(1, "k", 100, 0, 0), (2, "k", 200, 0, 0)])
    job(feed.stream(), output, FAST_SETTINGS)
    with pytest.raises(ValueError, match="no sum per key"):
        saved.saved_totals(spark, FAST_SETTINGS.checkpoint_for(output))
