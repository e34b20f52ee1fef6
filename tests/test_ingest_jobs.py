"""Tests for how ingest jobs handle failures, restarts and bad records."""

import os
import time
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from keytally.functions.rules import VALUE_RULE
from keytally.jobs import ingest
from keytally.operators.validation import BadRecordError
from keytally.plans.ingest import (
    VALID_PLAIN_RECORDS_SQL,
    ingest_plain_records_job,
    ingest_until_give_up,
)
from keytally.plans.replay import TransientFault, inject_failures_after
from keytally.sinks import append
from keytally.sources.feed import LandingFolder
from keytally.sources.tables import COUNTERS
from keytally.storage import list_child_names, scratch_folder
from keytally.streaming.restart import FixedDelay
from keytally.streaming.settings import Settings
from tests.support import (
    FAST_SETTINGS,
    assert_same_rows,
    land,
    open_tables,
    sorted_rows,
    read_table_rows,
    read_text_lines,
    write_tables,
)

RESTART_SETTINGS = replace(FAST_SETTINGS, restart=FixedDelay(delay_ms=0))


def make_sequential_records(first, last, key="key"):
    return [(value, key, value, value, value) for value in range(first, last + 1)]


def values(output, name):
    return [value for (value,) in read_table_rows(output, name, "value")]


def test_bad_record_permanently_stops_ingest_for_its_key_only(feed, output):
    land(
        feed,
        make_sequential_records(1, 25) + make_sequential_records(20, 20),
        make_sequential_records(26, 45) + make_sequential_records(46, 47, "other"),
    )
    ingest.feed_ending_ingest(feed.stream(), output, FAST_SETTINGS)
    expected_lines = [f"(key,{value})" for value in range(1, 20)] + [
        "(other,46)",
        "(other,47)",
    ]
    assert read_text_lines(output, "lines") == sorted(expected_lines)
    assert read_text_lines(output, "log") == ["Bad data [20] ..."]


def test_first_failure_stops_job_without_restart_policy(feed, output):
    land(feed, make_sequential_records(1, 2), make_sequential_records(3, 4))
    with pytest.raises(TransientFault):
        ingest.feed_ending_ingest(
            feed.stream(), output, inject_failures_after(FAST_SETTINGS, 1)
        )
    assert values(output, "records") == [1, 2]


def test_fourth_failure_is_raised_and_rerun_completes_ingest(feed, output):
    land(
        feed,
        make_sequential_records(1, 20),
        make_sequential_records(21, 40),
        make_sequential_records(41, 50),
    )
    with pytest.raises(TransientFault):
        ingest.fixed_delay_ingest(
            feed.stream(), output, inject_failures_after(RESTART_SETTINGS, 1, 2, 3, 4)
        )
    ingest.fixed_delay_ingest(feed.stream(), output, RESTART_SETTINGS)
    assert values(output, "records") == [value for value in range(1, 51) if value % 20]
    messages = read_table_rows(output, "quarantine", "message")
    assert messages == [("Bad data [20] ...",), ("Bad data [40] ...",)]


def test_text_is_written_exactly_once_despite_failures(feed, output):
    land(feed, make_sequential_records(9, 10), make_sequential_records(11, 11))
    ingest.printing_ingest(
        feed.stream(), output, inject_failures_after(RESTART_SETTINGS, 1, 3)
    )
    assert read_text_lines(output, "lines") == [
        "(key,11,1970-01-01 00:00:00.011)",
        "(key,9,1970-01-01 00:00:00.009)",
        "Bad data [10]...",
    ]


def test_bad_record_fails_every_restart_until_quarantined(feed, output):
    land(feed, make_sequential_records(1, 15), make_sequential_records(16, 30))
    with pytest.raises(BadRecordError, match=r"Bad data \[20\] \.\.\."):
        ingest.strict_ingest(feed.stream(), output, RESTART_SETTINGS, rule=VALUE_RULE)
    assert values(output, "records") == list(range(1, 16))
    existing_files = set(Path(output, "records").rglob("part-*"))

    ingest.quarantining_ingest(feed.stream(), output, FAST_SETTINGS, rule=VALUE_RULE)
    assert values(output, "records") == [value for value in range(1, 31) if value != 20]
    assert values(output, "quarantine") == [20]
    assert existing_files < set(Path(output, "records").rglob("part-*"))


def test_run_scoped_checkpoint_supports_restarts_and_is_deleted_after_run(
    spark, feed, output
):
    scratch_root = scratch_folder(spark, "").rpartition("/")[0]
    entries_before = set(list_child_names(spark, scratch_root))
    entries_during = set()
    settings = replace(
        inject_failures_after(RESTART_SETTINGS, 3),
        keep_checkpoint=False,
        on_attempt=lambda _: entries_during.update(
            list_child_names(spark, scratch_root)
        ),
    )
    land(feed, make_sequential_records(1, 2), make_sequential_records(3, 4))
    ingest.run_scoped_ingest(feed.stream(), output, settings)
    assert values(output, "records") == [1, 2, 3, 4]
    [checkpoint] = (
        name
        for name in entries_during - entries_before
        if name.startswith("checkpoint")
    )
    assert checkpoint not in list_child_names(spark, scratch_root)
    with pytest.raises(FileExistsError, match="would repeat"):
        ingest.run_scoped_ingest(feed.stream(), output, settings)


def test_explicit_checkpoint_cannot_be_discarded():
    with pytest.raises(ValueError):
        Settings(checkpoint="/somewhere", keep_checkpoint=False)


def test_bad_record_exhausts_retries_for_each_restart_policy(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {COUNTERS: [*make_sequential_records(1, 19), (20, None, None, None, 20)]},
    )
    message = "Bad data [null] ..."
    assert sorted_rows(ingest_until_give_up(spark, data_dir)) == [
        ("failure_rate", 1, "restarted", 1_000, message),
        ("failure_rate", 2, "restarted", 1_000, message),
        ("failure_rate", 3, "gave_up", None, message),
        ("fixed_delay", 1, "restarted", 2_000, message),
        ("fixed_delay", 2, "restarted", 2_000, message),
        ("fixed_delay", 3, "restarted", 2_000, message),
        ("fixed_delay", 4, "gave_up", None, message),
        ("none", 1, "gave_up", None, message),
    ]


def test_valid_records_load_on_first_attempt_for_each_restart_policy(spark, tmp_path):
    attempts_df = ingest_until_give_up(
        spark, write_tables(tmp_path, {COUNTERS: make_sequential_records(1, 19)})
    )
    assert [row[1:] for row in attempts_df.collect()] == [
        (1, "finished", None, None)
    ] * 3


def test_backfilled_file_is_ingested_regardless_of_age(spark, tmp_path, output):
    landing_folder = LandingFolder(spark, str(tmp_path / "drop"))
    land(landing_folder, make_sequential_records(1, 1))
    ingest.resumable_ingest(landing_folder.stream(), output, FAST_SETTINGS)
    existing_files = set(Path(landing_folder.path).glob("part-*"))
    land(landing_folder, make_sequential_records(2, 2))
    for file in set(Path(landing_folder.path).glob("part-*")) - existing_files:
        os.utime(file, (1, 1))
    ingest.resumable_ingest(landing_folder.stream(), output, FAST_SETTINGS)
    assert values(output, "records") == [1, 2]


def test_null_seq_is_rejected_except_for_heartbeats(feed, output):
    land(
        feed,
        [
            (1, "k", 1, 1, 1),
            (None, "k", 7, 2, 2),
            (3, "k", 3, 3, 3),
            (None,) * 4 + (4,),
        ],
    )
    message = "Record (k,7) has no seq"
    ingest.quarantining_ingest(feed.stream(), f"{output}/a", FAST_SETTINGS)
    assert read_table_rows(output, "a/quarantine", "reason", "message") == [
        ("no_seq", message)
    ]
    with pytest.raises(BadRecordError, match="has no seq"):
        ingest.strict_ingest(feed.stream(), f"{output}/b", FAST_SETTINGS)
    ingest.feed_ending_ingest(feed.stream(), f"{output}/c", FAST_SETTINGS)
    assert (values(output, "c/records"), read_text_lines(output, "c/log")) == (
        [1],
        [message],
    )
    ingest.printing_ingest(feed.stream(), f"{output}/d", FAST_SETTINGS)
    assert read_text_lines(output, "d/lines")[2:] == [message]


def test_failure_injection_run_stops_on_non_injected_error(feed, output):
    land(feed, make_sequential_records(20, 20))
    with pytest.raises(BadRecordError):
        ingest.strict_ingest(
            feed.stream(), output, inject_failures_after(ingest.UNLIMITED_SETTINGS)
        )


def test_empty_batches_add_no_partitions(feed, output):
    land(
        feed,
        make_sequential_records(1, 1),
        make_sequential_records(2, 2),
        make_sequential_records(20, 20),
    )
    ingest.quarantining_ingest(feed.stream(), output, FAST_SETTINGS)
    partitions = sorted(
        path.name for path in Path(output, "quarantine").glob("*/batch=*")
    )
    assert partitions == ["batch=0", "batch=2"]


def test_plain_records_get_wall_clock_timestamps_in_configured_time_zone(
    spark, odd_data
):
    started_ms = time.time() * 1_000
    records_df = ingest_plain_records_job(spark, odd_data)
    with open_tables(odd_data) as conn:
        assert_same_rows(
            records_df.select("key", "value"), conn, VALID_PLAIN_RECORDS_SQL
        )
    for timestamp_ms, timestamp_text in (
        records_df.select("stamped_ms", "stamped").distinct().collect()
    ):
        assert started_ms <= timestamp_ms <= time.time() * 1_000
        expected_india_time = datetime(1970, 1, 1, 5, 30) + timedelta(
            milliseconds=timestamp_ms
        )
        assert datetime.fromisoformat(timestamp_text) == expected_india_time


def test_compaction_preserves_rows_when_interrupted_or_rerun(
    spark, feed, output, monkeypatch
):
    def raise_transient_fault(*_):
        raise TransientFault

    table_path = f"{output}/records"
    expected_rows = [(1,), (2,), (3,)]
    land(feed, *(make_sequential_records(value, value) for value in range(1, 5)))
    with pytest.raises(TransientFault):
        ingest.quarantining_ingest(
            feed.stream(), output, inject_failures_after(FAST_SETTINGS, 5)
        )
    with monkeypatch.context() as patch, pytest.raises(TransientFault):
        patch.setattr(append, "rename", raise_transient_fault)
        append.compact(spark, table_path)
    assert (
        sorted_rows(append.read_appended(spark, table_path), "value") == expected_rows
    )
    append.compact(spark, table_path)
    assert read_table_rows(output, "records", "value") == expected_rows
    assert len(list(Path(table_path).glob("writer=*/*/part-*"))) == 1

    ingest.quarantining_ingest(feed.stream(), output, FAST_SETTINGS)
    assert values(output, "records") == [1, 2, 3, 4]
    append.compact(spark, table_path)
    assert sorted_rows(append.read_appended(spark, table_path), "value") == [
        *expected_rows,
        (4,),
    ]
