"""Tests for streaming timer jobs."""

import gzip
import random
from dataclasses import replace
from pathlib import Path

import pytest

from keytally.checkpoints.saved import pending_timers
from keytally.jobs import timers
from keytally.operators.timers import PROCESSING_TIMER, is_timer, play, timer_firings
from keytally.plans.replay import inject_failures_after
from keytally.plans.timers import wall_clock_job_live
from keytally.sinks.append import read_appended
from keytally.sources.tables import TICKS
from keytally.streaming import carried
from keytally.streaming.restart import FixedDelay
from keytally.streaming.runner import MicroBatch
from tests.odd_tables import generate_edge_case_records
from tests.support import (
    FAST_SETTINGS,
    TIMER_FIRINGS,
    TIMER_RECORDS,
    count_carried_rows_by_batch,
    create_df,
    land,
    simulate_executor_loss,
    sorted_rows,
    read_table_rows,
    read_text_lines,
    write_tables,
)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_firings_are_independent_of_batching_and_failures(
    feed, output, files_per_batch
):
    land(
        feed,
        TIMER_RECORDS[:1],
        TIMER_RECORDS[1:4],
        TIMER_RECORDS[4:5],
        TIMER_RECORDS[5:],
    )
    feed.close()
    settings = inject_failures_after(
        replace(FAST_SETTINGS, restart=FixedDelay(delay_ms=0)), 1, 8
    )
    timers.append_firings(
        replace(feed, files_per_batch=files_per_batch).stream(), output, settings
    )
    firings = read_table_rows(output, "firings", "timer_ms", "fire_ms", "total")
    assert firings == sorted(firing[:3] for firing in TIMER_FIRINGS)


@pytest.mark.parametrize("at_once", [1, 4])
def test_firings_are_recomputed_identically_after_executor_loss(
    spark, feed, output, at_once
):
    land(feed, TIMER_RECORDS[:4], TIMER_RECORDS[4:])
    settings = replace(FAST_SETTINGS, on_write=lambda *_: simulate_executor_loss(spark))
    timers.clear_totals_on_timer(
        feed.stream(), output, replace(settings, writes_at_once=at_once)
    )
    cleared = read_table_rows(output, "cleared", "fire_ms", "cleared")
    assert cleared == [(fire_ms, amount) for _, fire_ms, _, amount in TIMER_FIRINGS[:3]]


def test_idle_key_timer_fires_when_other_keys_advance_clock(feed, output):
    land(feed, [(1, "a", 1, 0, 0), (2, "b", 2, 0, 0), (3, "c", 4, 0, 5_000)])
    land(feed, [(4, "b", 8, 0, 5_000), (5, "c", 0, 0, 5_001)])
    timers.append_firings(feed.stream(), output, FAST_SETTINGS, timer=PROCESSING_TIMER)
    assert read_table_rows(output, "firings", "key", "total") == [("a", 1), ("b", 10)]


def test_running_total_job_writes_outputs_and_resumes_from_checkpoint(feed, output):
    land(feed, [(1, "k", 1, 1_000, 1_000), (2, "k", 64, None, 2_000)])
    timers.print_running_totals(feed.stream(), output, FAST_SETTINGS)
    land(feed, [(3, "k", 2, 7_000, 12_000)])
    timers.print_running_totals(
        feed.stream(), output, FAST_SETTINGS, time_zone="Asia/Kolkata"
    )
    assert read_table_rows(output, "totals", "total", "is_late") == [
        (1, False),
        (3, True),
    ]
    assert read_text_lines(output, "lines") == [
        "当前currentValue : 1",
        "当前currentValue : 3",
    ]
    log = read_text_lines(output, "timer_log")
    assert log == [
        "onTimer-->05:30:06 Watermark -->05:30:06",
        "onTimer--sumState_value :1",
    ]
    assert read_table_rows(output, "rejected", "seq", "value") == [(2, 64)]


def test_clearing_evicts_idle_key_total_from_state(spark, feed, output):
    land(
        feed, [(1, "done", 1, 0, 0), (2, "ahead", 2, 0, 0), (3, "ahead", 4, 60_000, 0)]
    )
    feed.heartbeat(10_001)
    timers.clear_totals_on_timer(feed.stream(), output, FAST_SETTINGS)
    assert read_table_rows(output, "cleared", "key", "cleared") == [
        ("ahead", 6),
        ("done", 1),
    ]
    pending_df = pending_timers(spark, FAST_SETTINGS.checkpoint_for(output))
    assert sorted_rows(pending_df) == [("ahead", 65_000, 70_000, 0)]


def test_wall_clock_timers_fire_after_input_stops(spark, tmp_path):
    records = [*TIMER_RECORDS, (7, None, None, None, 0)]
    events = wall_clock_job_live(
        spark, write_tables(tmp_path, {TICKS: records})
    ).collect()
    arrivals = [event for event in events if event.kind == "record"]
    firings = [event for event in events if event.kind == "timer"]

    assert sorted(event.total for event in arrivals) == [0, 1, 3, 7, 15, 31, 63]
    expected_timers = {(event.key, event.clock_ms + 1_000) for event in arrivals}
    assert sorted_rows((event.key, event.timer_ms) for event in firings) == sorted_rows(
        expected_timers
    )
    assert all(event.watermark_ms > event.timer_ms for event in firings)
    last_firing = max(firings, key=lambda event: (event.timer_ms, event.total))
    assert last_firing.total == 63
    assert last_firing.watermark_ms > max(event.clock_ms for event in arrivals)


def test_wall_clock_job_preserves_arrival_order_within_batch(feed, output):
    land(feed, [(1, "k", 1, 0, 2_000), (2, "k", 10, 0, 1_000)])
    settings = replace(FAST_SETTINGS, interval_ms=200)
    timers.run_on_wall_clock(feed.stream(), output, settings, max_idle_ms=0)
    assert read_table_rows(output, "events", "seq", "total")[-2:] == [(1, 11), (2, 10)]


def test_timers_not_yet_due_are_not_rewritten(spark, feed, output):
    future_df = spark.range(100_000).selectExpr(
        "id AS seq",
        "string(id % 50000) AS key",
        "1 AS value",
        "id + 999999 AS ts_ms",
        "0L",
    )
    feed.land(future_df.toDF(*future_df.columns[:-1], "arrival_ms"), files=1)
    land(feed, [(-1, "7", 5, 0, 1)])
    timers.append_firings(feed.stream(), output, FAST_SETTINGS)
    checkpoint = FAST_SETTINGS.checkpoint_for(output)
    assert count_carried_rows_by_batch(checkpoint) == {0: 150_000, 1: 2}
    pending_df = pending_timers(spark, checkpoint).filter("key = '7'")
    assert sorted_rows(pending_df, "timer_ms", "total") == [
        (5_000, 7),
        (1_005_006, 7),
        (1_055_006, 7),
    ]


def test_carryover_compaction_does_not_change_firings(spark, feed, output, monkeypatch):
    monkeypatch.setattr(carried, "_MERGED_AT_ONCE", 2)
    records_df = create_df(spark, generate_edge_case_records(random.Random(3), 200))
    feed.land(records_df, files=7)
    settings = inject_failures_after(
        replace(FAST_SETTINGS, restart=FixedDelay(delay_ms=0)), 10
    )
    timers.clear_totals_on_timer(feed.stream(), output, settings)
    assert 0 not in count_carried_rows_by_batch(FAST_SETTINGS.checkpoint_for(output))
    feed.close()
    timers.clear_totals_on_timer(feed.stream(), output, FAST_SETTINGS)
    cleared = read_table_rows(
        output, "cleared", "key", "timer_ms", "fire_ms", "cleared"
    )
    assert cleared == sorted_rows(timer_firings(records_df, clearing=True))


def test_firings_only_job_does_not_cache_per_record_totals(feed, output, monkeypatch):
    cached_row_counts = []
    original_cache = MicroBatch.cache

    def cache_spy(batch, df):
        cached_df = original_cache(batch, df)
        if "total" in cached_df.columns:
            cached_row_counts.append(cached_df.count())
        return cached_df

    monkeypatch.setattr(MicroBatch, "cache", cache_spy)
    land(feed, TIMER_RECORDS)
    timers.append_firings(feed.stream(), output, FAST_SETTINGS)
    assert cached_row_counts == [len(TIMER_FIRINGS)]


def test_pending_timer_survives_batch_with_only_rejected_records_for_key(feed, output):
    land(feed, [(1, "k", 3, 0, 0)], [(2, "k", 64, None, 1)])
    feed.close()
    timers.append_firings(feed.stream(), output, FAST_SETTINGS)
    assert read_table_rows(output, "firings", "key", "fire_ms", "total") == [
        ("k", 10_000, 3)
    ]


def test_wall_clock_batch_sorts_one_timer_per_key(feed, output, monkeypatch):
    timer_counts = []

    def play_spy(entries_df, *args):
        timer_counts.append(entries_df.filter(is_timer()).count())
        return play(entries_df, *args)

    monkeypatch.setattr("keytally.streaming.timers.play", play_spy)
    land(feed, [(seq, "k" if seq % 2 else None, 1, 0, seq) for seq in range(100)])
    settings = replace(FAST_SETTINGS, interval_ms=200)
    timers.run_on_wall_clock(
        feed.stream(), output, settings, timer=PROCESSING_TIMER, max_idle_ms=0
    )
    assert max(timer_counts) == 2
    expected_totals = [(seq, seq // 2 + 1) for seq in range(100)]
    assert read_table_rows(output, "events", "seq", "total")[-100:] == expected_totals


def test_compressed_text_outputs_match_uncompressed_outputs(spark, feed, output):
    plain_dir = f"{output}/plain"
    gzip_dir = f"{output}/packed"
    land(feed, TIMER_RECORDS)
    timers.print_running_totals(feed.stream(), plain_dir, FAST_SETTINGS)
    timers.print_running_totals(
        feed.stream(), gzip_dir, replace(FAST_SETTINGS, text_codec="gzip")
    )
    for name in ("lines", "timer_log"):
        files = Path(gzip_dir, name).rglob("part-*")
        lines = (
            b"".join(gzip.decompress(file.read_bytes()) for file in files)
            .decode()
            .splitlines()
        )
        assert len(lines) == 6
        assert sorted(lines) == read_text_lines(plain_dir, name)
        lines_df = read_appended(spark, f"{gzip_dir}/{name}", "text")
        assert sorted_rows(lines_df) == sorted_rows(zip(lines))
