"""Tests for the batch operators, with hand-computed expected results."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id

from keytally.functions.clock import DAY_MS, HOUR_MS, CumulativeWindow
from keytally.functions.rules import VALUE_RULE
from keytally.operators.counters import split_counter_attempts
from keytally.operators.lateness import flag_lateness, compute_lag_costs
from keytally.operators.ranges import explode_range
from keytally.operators.resends import flag_duplicates
from keytally.operators.timers import Timer, timer_firings, totals_since_reset
from keytally.operators.totals import rolling_sums, running_totals
from keytally.operators.validation import (
    BadRecordError,
    fail_on_bad_records,
    require_valid_records,
)
from keytally.operators.windows import cumulative_totals, dense_cumulative_totals
from tests.support import TIMER_FIRINGS, TIMER_RECORDS, create_df, sorted_rows


def create_single_key_df(spark, values, interval_ms=1_000):
    rows = [
        (seq, "key", value, seq * interval_ms, seq * interval_ms)
        for seq, value in enumerate(values)
    ]
    return create_df(spark, rows)


def collect_column(df, column, *order_by):
    return [row[-1] for row in sorted_rows(df, *order_by, column)]


def test_running_totals_avoid_int32_overflow_and_treat_null_as_zero(spark):
    totals_df = running_totals(create_single_key_df(spark, [2**31 - 1, None, 1]))
    assert collect_column(totals_df, "total", "seq") == [2**31 - 1, 2**31 - 1, 2**31]


def test_rolling_sums_keep_first_event_time(spark):
    sums_df = rolling_sums(create_single_key_df(spark, [2, 3, 4, 5]))
    assert sorted_rows(sums_df, "value", "ts_ms") == [(2, 0), (5, 0), (9, 0), (14, 0)]


def test_timers_are_deduplicated_and_emit_totals_as_of_fire_time(spark):
    records_df = create_df(spark, TIMER_RECORDS)
    columns = ("timer_ms", "fire_ms", "total")
    assert sorted_rows(timer_firings(records_df), *columns) == sorted(
        firing[:3] for firing in TIMER_FIRINGS
    )
    cleared_df = timer_firings(records_df, clearing=True)
    assert collect_column(cleared_df, "total", "fire_ms") == [
        firing[3] for firing in TIMER_FIRINGS
    ]
    assert collect_column(totals_since_reset(records_df), "total", "seq") == [
        1,
        3,
        7,
        8,
        16,
        32,
    ]


def test_expired_timer_fires_on_each_record_arrival(spark):
    records_df = create_df(
        spark, [(1, "k", 1, None, 60_000), (2, "k", 1, None, 61_000)]
    )
    firings_df = timer_firings(records_df, Timer(base="value"))
    assert sorted_rows(firings_df) == [("k", 5_001, 60_000, 1), ("k", 5_001, 61_000, 2)]


def test_cumulative_totals_reset_every_period(spark):
    totals_df = cumulative_totals(
        create_single_key_df(spark, [1] * 40), CumulativeWindow(5_000, 20_000)
    )
    assert collect_column(totals_df, "total", "window_end_ms") == [5, 10, 15, 20] * 2


def test_record_at_midnight_belongs_to_new_day(spark):
    records_df = create_df(spark, [(1, "k", 1, DAY_MS - 1, 0), (2, "k", 2, DAY_MS, 0)])
    totals = sorted_rows(cumulative_totals(records_df), "window_end_ms", "total")
    assert totals == [(DAY_MS, 1), (DAY_MS + HOUR_MS, 2)]


def test_dense_totals_fill_all_25_hours_when_dst_ends(spark):
    midnight_ms = 1_729_980_000_000
    records_df = create_df(
        spark, [(1, "k", 1, midnight_ms, 0), (2, "k", 2, midnight_ms + 3 * HOUR_MS, 0)]
    )
    totals_df = dense_cumulative_totals(
        records_df, CumulativeWindow(time_zone="Europe/Berlin")
    )
    assert collect_column(totals_df, "total", "window_end_ms") == [1] * 3 + [3] * 22


def test_deduplication_window_is_measured_from_previous_occurrence(spark):
    arrival_times = [0, HOUR_MS, 2 * HOUR_MS, 3 * HOUR_MS + 1]
    records_df = create_df(
        spark,
        [
            (seq, "k", None, 5, arrival_ms)
            for seq, arrival_ms in enumerate(arrival_times)
        ],
    )
    assert collect_column(flag_duplicates(records_df), "is_resend", "seq") == [
        False,
        True,
        True,
        False,
    ]


def test_counter_attempts_report_gaps_and_crash_loops(spark):
    attempts_df = split_counter_attempts(
        create_single_key_df(spark, [1, 2, 5, 1, 5, 5, -(2**31), 2**31 - 1])
    )
    assert sorted_rows(
        attempts_df, "attempt", "records", "missing_values", "is_crash_loop"
    ) == [
        (1, 3, 2, False),
        (2, 2, 3, True),
        (3, 1, 0, True),
        (4, 2, 2**32 - 2, False),
    ]


def test_lag_costs_cover_every_candidate_for_empty_input(spark):
    costs_df = compute_lag_costs(create_df(spark, []), [10], [0, 5])
    assert sorted_rows(costs_df) == [(10, 0, 0, 0, 0, 0, 0), (10, 5, 0, 0, 0, 0, 0)]


def test_fail_on_bad_records_raises_even_when_all_columns_are_pruned(spark):
    assert (
        fail_on_bad_records(
            create_single_key_df(spark, range(1, 20)), VALUE_RULE
        ).count()
        == 19
    )
    with pytest.raises(SparkRuntimeException, match=r"Bad data \[20\] \.\.\."):
        fail_on_bad_records(
            create_single_key_df(spark, range(1, 30)), VALUE_RULE
        ).count()


def test_require_valid_records_reports_first_bad_record(spark):
    with pytest.raises(BadRecordError) as exc_info:
        require_valid_records(create_single_key_df(spark, range(1, 100)), VALUE_RULE)
    assert str(exc_info.value) == "Bad data [20] ..."


def test_large_range_is_fully_exploded_across_multiple_partitions(spark):
    ranges_df = create_df(
        spark, [(-5, 450_000), (3, 2), (None, 1)], "first INT, last INT"
    )
    exploded_df = explode_range(ranges_df, col("first"), col("last"), "n")
    summary_df = exploded_df.withColumn("task", spark_partition_id()).selectExpr(
        "min(n)", "max(n)", "count(*)", "count(DISTINCT n)", "count(DISTINCT task) > 1"
    )
    assert summary_df.first() == (-5, 450_000, 450_006, 450_006, True)


def test_out_of_order_records_are_flagged(spark):
    events = [
        ("k", 5),
        ("k", 5),
        ("k", None),
        ("k", 4),
        (None, 10**17),
        (None, 9),
        ("k", 6),
    ]
    records_df = create_df(
        spark,
        [(seq, key, 1, ts_ms, seq // 2) for seq, (key, ts_ms) in enumerate(events)],
    )
    flagged_rows = sorted_rows(
        flag_lateness(records_df), "seq", "is_out_of_order", "event_time"
    )
    assert [flag for _, flag, _ in flagged_rows] == [
        False,
        False,
        None,
        True,
        False,
        True,
        False,
    ]
    assert [seq for seq, _, event_time in flagged_rows if event_time is None] == [2, 4]
