"""Tests that jobs do not broadcast rows or aggregates, even when a hot key is split into blocks."""

import pytest

from keytally.operators.running import MIN_BLOCK_ROWS_CONF
from keytally.plans import ingest, totals, upgrades
from keytally.plans.replay import NEXT_MIDNIGHT_MS, STOP_MS
from keytally.session import scoped_conf
from keytally.sources.tables import COUNTERS, TICKS
from tests.support import sorted_rows, write_tables

SINGLE_KEY_RECORDS = [
    (seq, "hot", 20 if seq == 150 else 1, seq + 7, seq) for seq in range(200)
]


@pytest.fixture(autouse=True)
def split_keys_and_refuse_broadcasts(spark):
    with scoped_conf(
        spark, {MIN_BLOCK_ROWS_CONF: "1", "spark.sql.maxBroadcastTableSize": "1"}
    ):
        yield


def test_rolling_sums_accumulate_across_hot_key_blocks(spark, tmp_path):
    sums_df = totals.rolling_sum_job(
        spark, write_tables(tmp_path, {COUNTERS: SINGLE_KEY_RECORDS})
    )
    expected = [(seq, "hot", seq + (20 if seq >= 150 else 1), 7) for seq in range(200)]
    assert sorted_rows(sums_df) == expected


def test_bad_record_drops_all_later_hot_key_blocks(spark, tmp_path):
    ingested_df = ingest.ingest_no_restart(
        spark, write_tables(tmp_path, {COUNTERS: SINGLE_KEY_RECORDS})
    )
    assert sorted_rows(ingested_df) == [
        (seq, "hot", 1, "(hot,1)") for seq in range(150)
    ]


def test_retracted_totals_are_joined_to_records_without_broadcast(spark, tmp_path):
    arrival_times = [STOP_MS - 1, STOP_MS, STOP_MS + 1, NEXT_MIDNIGHT_MS]
    ticks = [
        (seq, "k", 10, None, arrival_ms) for seq, arrival_ms in enumerate(arrival_times)
    ]
    restored_df = upgrades.rollback_and_replay_job(
        spark, write_tables(tmp_path, {TICKS: ticks})
    )
    expected = [(0, 10, None), (1, 20, 11), (2, 30, 12), (3, 40, None)]
    assert sorted_rows(restored_df, "seq", "total", "withdrawn_total") == expected
