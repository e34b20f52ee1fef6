"""Streaming window jobs: window closing, state cleanup and late-data corrections."""

from dataclasses import replace

from keytally.checkpoints.saved import load_carryover_state
from keytally.functions.clock import DAY_MS, HOUR_MS, CumulativeWindow
from keytally.jobs import monitoring, restatement, windows
from keytally.sources.tables import LINE_SCHEMA
from keytally.streaming.windows import PERIOD_TOTAL_STATE_LAYOUT
from tests.support import (
    FAST_SETTINGS,
    TIMER_RECORDS,
    land,
    sorted_rows,
    count_state_rows,
    read_table_rows,
)

SHORT_CYCLE = CumulativeWindow(5_000, 20_000)


def test_late_records_go_to_side_output_and_merge_idempotently(spark, feed, output):
    land(feed, [*TIMER_RECORDS, (7, "k", 64, None, 21_000)])
    feed.close()
    windows.publish_period_totals(
        feed.stream(), output, FAST_SETTINGS, cycle=SHORT_CYCLE
    )
    assert read_table_rows(output, "totals", "total") == [(3,), (7,), (15,), (32,)]
    assert read_table_rows(output, "late", "seq", "window_end_ms") == [(5, 5_000)]
    assert read_table_rows(output, "rejected", "seq") == [(7,)]

    for _ in range(2):
        merged_df = restatement.merge_late_records(
            spark, output, output, cycle=SHORT_CYCLE
        )
        assert sorted_rows(merged_df, "total", "action") == [
            (19, "updated"),
            (23, "updated"),
            (31, "updated"),
            (32, "kept"),
        ]
    change_counts_df = (
        windows.get_period_totals_table(spark, output)
        .change_log()
        .groupBy("version")
        .count()
    )
    assert sorted_rows(change_counts_df) == [(0, 4), (1, 3)]


def test_heartbeats_alone_close_steps_and_evict_period_state(spark, feed, output):
    def advance_and_read_totals(clock_ms):
        feed.heartbeat(clock_ms)
        windows.publish_period_totals(
            feed.stream(), output, FAST_SETTINGS, cycle=SHORT_CYCLE, dense=True
        )
        return read_table_rows(output, "totals", "window_end_ms", "step_sum", "total")

    expected_steps = [(10_000, 3, 3), (15_000, 0, 3), (20_000, 0, 3)]
    land(feed, [(1, "k", 3, 6_000, 6_000)])
    assert advance_and_read_totals(19_999) == expected_steps[:1]
    assert advance_and_read_totals(25_000) == expected_steps
    checkpoint = FAST_SETTINGS.checkpoint_for(output)
    assert [
        count_state_rows(spark, checkpoint, operator_id) for operator_id in (0, 1)
    ] == [0, 0]


def test_far_future_event_time_does_not_close_windows(spark, feed, output):
    land(feed, [(1, "k", 1, 0, 0), (2, "ahead", 1, 10**12, 0)], [(3, "k", 2, 1, 1)])
    land(feed, [(4, "k", 4, 2, 9_999), (5, "k", 8, 3, 10_000)])
    windows.publish_tumbling_sums(feed.stream(), output, FAST_SETTINGS)
    assert read_table_rows(output, "sums", "key", "records", "step_sum") == [
        ("k", 3, 7)
    ]
    assert count_state_rows(spark, FAST_SETTINGS.checkpoint_for(output)) == 1


def test_late_line_updates_subsequent_hourly_totals_in_same_day(spark, feed, output):
    line_feed = replace(feed, schema=LINE_SCHEMA)
    # Lines 3 to 5 are deliberately invalid and should be quarantined.
    land(line_feed, [(1, f"(k,1,{5 * HOUR_MS})", 0)])
    land(
        line_feed,
        [(2, "(k,2,0)", 1), (3, "(k,20,0)", 1), (4, "(k,1,null)", 1), (5, "(k,1", 1)],
    )
    windows.upsert_totals_from_lines(line_feed.stream(), output, FAST_SETTINGS)
    table = windows.get_period_totals_table(spark, output)
    assert sorted_rows(table.read(as_of=0)) == [("k", 6 * HOUR_MS, 1, 1)]
    assert sorted_rows(table.read()) == [("k", HOUR_MS, 2, 2), ("k", 6 * HOUR_MS, 1, 3)]
    assert read_table_rows(output, "quarantine", "reason", "line") == [
        ("bad_value", "(k,20,0)"),
        ("malformed", "(k,1"),
        ("no_time", "(k,1,null)"),
    ]


def test_feed_health_ignores_heartbeats_and_retains_only_open_window_state(
    spark, feed, output
):
    land(feed, [(1, "k", 20, None, 1), (2, "k", 1, 0, HOUR_MS)])
    feed.heartbeat(HOUR_MS + 1)
    monitoring.watch_feed_health(feed.stream(), output, FAST_SETTINGS)
    assert sorted_rows(monitoring.read_feed_health(spark, output)) == [
        (0, 1, 1, 1, 0, 0, None),
        (HOUR_MS, 1, 0, 0, 1, 0, HOUR_MS),
    ]
    assert count_state_rows(spark, FAST_SETTINGS.checkpoint_for(output)) == 1


def test_period_state_holds_one_total_per_key_until_last_step_closes(
    spark, feed, output
):
    def advance_and_read_state(clock_ms):
        feed.heartbeat(clock_ms)
        windows.publish_period_totals(feed.stream(), output, FAST_SETTINGS, cycle=cycle)
        carryover_df = load_carryover_state(
            spark, checkpoint, PERIOD_TOTAL_STATE_LAYOUT
        ).keyed()
        return count_state_rows(spark, checkpoint), sorted_rows(
            carryover_df, "key", "total"
        )

    cycle = CumulativeWindow(5_000, DAY_MS)
    checkpoint = FAST_SETTINGS.checkpoint_for(output)
    land(feed, [(1, "k", 3, 0, 0), (2, "k", 1, 10**17, 0), (3, "k", 1, 2**63 - 1, 0)])
    assert advance_and_read_state(10_000) == (1, [("k", 3)])
    assert read_table_rows(output, "rejected", "seq") == [(2,), (3,)]
    assert (
        restatement.merge_late_records(spark, output, output, cycle=cycle).count() == 1
    )

    land(feed, [(4, "k", 4, 20_000, 20_000)])
    assert advance_and_read_state(DAY_MS + 5_000) == (0, [])
    merged_df = restatement.merge_late_records(spark, output, output, cycle=cycle)
    assert sorted_rows(merged_df, "window_end_ms", "total") == [(5_000, 3), (25_000, 7)]


def test_late_record_does_not_create_period_state(spark, feed, output):
    land(feed, [(1, "k", 3, 0, 10_000)])
    windows.publish_period_totals(
        feed.stream(), output, FAST_SETTINGS, cycle=SHORT_CYCLE
    )
    assert read_table_rows(output, "late", "seq", "window_end_ms") == [(1, 5_000)]
    assert count_state_rows(spark, FAST_SETTINGS.checkpoint_for(output)) == 0
