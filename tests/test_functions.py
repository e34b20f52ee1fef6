"""Tests for time arithmetic, text formatting and validation rules."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from keytally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    CumulativeWindow,
    floor_to_interval,
    is_late,
    utc_date,
)
from keytally.functions.rules import RECORD_RULE, RejectMultiples
from keytally.functions.text import (
    stamp_text,
    time_of_day,
    format_tuple_line,
    without_scheme,
)
from tests.support import create_df


def evaluate(spark, column_fn, inputs, data_type="BIGINT"):
    df = create_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def utc_ms(text):
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp()) * 1000


def test_timestamp_format_drops_trailing_zeros_but_keeps_one_digit(spark):
    timestamps = evaluate(spark, stamp_text, [0, 5, 10, 100, 120, 123])
    fractions = ["0", "005", "01", "1", "12", "123"]
    assert timestamps == [f"1970-01-01 00:00:00.{fraction}" for fraction in fractions]


def test_time_of_day_uses_utc_during_session_time_zone_dst_gap(spark):
    assert evaluate(spark, time_of_day, [utc_ms("2024-03-10 02:30:00") + 999]) == [
        "02:30:00"
    ]


def test_pre_epoch_timestamps_floor_to_interval_start(spark):
    assert evaluate(spark, lambda ms: floor_to_interval(ms, 10), [-11, -10, -1, 9]) == [
        -20,
        -10,
        -10,
        0,
    ]
    assert evaluate(spark, utc_date, [-1]) == [date(1969, 12, 31)]
    assert evaluate(spark, stamp_text, [-1]) == ["1969-12-31 23:59:59.999"]


@pytest.mark.parametrize(
    ("zone", "noon", "midnight", "hours"),
    [
        ("Europe/Berlin", "2024-10-27 12:00", "2024-10-26 22:00", 25),
        ("Europe/Berlin", "2024-03-31 12:00", "2024-03-30 23:00", 23),
        ("Asia/Kolkata", "2024-10-27 12:00", "2024-10-26 18:30", 24),
        ("America/Santiago", "2024-09-08 12:00", "2024-09-08 04:00", 23),
    ],
)
def test_day_boundaries_respect_time_zone(spark, zone, noon, midnight, hours):
    window = CumulativeWindow(time_zone=zone)
    bounds = evaluate(
        spark,
        lambda ms: array(window.period_start(ms), window.period_end(ms)),
        [utc_ms(noon)],
    )
    assert bounds == [[utc_ms(midnight), utc_ms(midnight) + hours * HOUR_MS]]


@pytest.mark.parametrize(
    "arguments", [(0, DAY_MS), (7, 20), (20, 10), (5, 20, "Europe/Berlin")]
)
def test_cumulative_window_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        CumulativeWindow(*arguments)


def test_record_is_late_once_delay_reaches_lag(spark):
    records_df = create_df(
        spark, [(1, "k", 1, 0, 4_999), (2, "k", 1, 0, 5_000), (3, "k", 1, None, 0)]
    )
    assert [row[0] for row in records_df.select(is_late()).collect()] == [
        False,
        True,
        None,
    ]


def test_tuple_lines_are_unescaped_and_render_nulls_as_text(spark):
    lines = evaluate(
        spark, lambda key: format_tuple_line(key, lit(1)), ["a,%s)", None], "STRING"
    )
    assert lines == ["(a,%s),1)", "(null,1)"]


def test_without_scheme_strips_only_leading_scheme_and_authority(spark):
    paths = [
        "hdfs://host:8020/a:b",
        "hdfs://host/a:b",
        "file:///a:b",
        "file:/a:b",
        "/a:b",
    ]
    assert evaluate(spark, without_scheme, [*paths, None], "STRING") == ["/a:b"] * 5 + [
        None
    ]


def test_rule_returns_first_matching_rejection_reason(spark):
    rows = [(None, None), (None, 0), (-20, 0), (0, 0), (21, 0)]
    records_df = create_df(spark, rows, "value INT, ts_ms BIGINT")
    assert records_df.select(RECORD_RULE.reason(), RECORD_RULE.message()).collect() == [
        ("no_time", "Bad data [null] ..."),
        ("no_value", "Bad data [null] ..."),
        ("bad_value", "Bad data [-20] ..."),
        ("bad_value", "Bad data [0] ..."),
        (None, "Bad data [21] ..."),
    ]
    with pytest.raises(ValueError):
        RejectMultiples(0)
