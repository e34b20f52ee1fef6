"""Windowed feed metrics. Run them in update mode; a window's state is evicted when it ends."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
    when,
)

from keytally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    WATERMARK_LAG_MS,
    arrival_delay_ms,
    floor_to_interval,
    is_late,
    utc_date,
)
from keytally.functions.records import has_event_time, is_record
from keytally.functions.rules import VALUE_RULE, ValidationRule
from keytally.streaming.clock import DUE_COL, with_due_time

HOT_SHARE = 0.01

# A frequent-items sketch with m counters has an error below 3.5 / m of the record count. Using this
# many counters per 1 / share keeps the error under a tenth of the hot-key threshold.
_SKETCH_COUNTERS_PER_HOT_KEY = 40
# Report keys that reach this fraction of the threshold, to allow for error in either direction.
_REPORTING_MARGIN = 0.75


def feed_health(
    feed: DataFrame, rule: ValidationRule = VALUE_RULE, lag_ms: int = WATERMARK_LAG_MS
) -> DataFrame:
    """Compute record counts, data quality metrics and the maximum delay per arrival hour."""
    hourly_groups = _assign_arrival_window(feed, HOUR_MS).groupBy(
        "span_start_ms", DUE_COL
    )
    metrics_df = hourly_groups.agg(
        count("*").alias("records"),
        count_if(rule.is_bad()).alias("bad_values"),
        count_if(~has_event_time()).alias("no_time"),
        count_if(is_late(lag_ms)).alias("late_records"),
        count_if(arrival_delay_ms() < 0).alias("early_records"),
        F.max(arrival_delay_ms()).alias("max_delay_ms"),
    )
    return metrics_df.drop(DUE_COL).withColumnRenamed("span_start_ms", "hour_start_ms")


def hot_keys(feed: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Estimate, per arrival day, the ``hot_keys`` that have at least ``share`` of the records.

    Every key with that share is included, and none with less than half of it. Each day's state is
    a single frequent-items sketch whose size depends on ``share``, not on key cardinality.
    """
    threshold = share * _REPORTING_MARGIN
    max_keys = math.ceil(2 / share)
    num_counters = math.ceil(_SKETCH_COUNTERS_PER_HOT_KEY / share)
    top_k = call_function("approx_top_k", col("key"), lit(max_keys), lit(num_counters))
    daily_df = (
        _assign_arrival_window(feed, DAY_MS)
        .groupBy("span_start_ms", DUE_COL)
        .agg(count("*").alias("day_records"), top_k.alias("top"))
    )
    hot_key_counts = transform(
        F.filter("top", lambda entry: entry["count"] >= threshold * col("day_records")),
        lambda entry: struct(
            entry["item"].alias("key"), entry["count"].alias("estimated_records")
        ),
    )
    day = utc_date(col("span_start_ms"))
    return daily_df.select(
        day.alias("arrival_day"), "day_records", hot_key_counts.alias("hot_keys")
    )


def _assign_arrival_window(feed: DataFrame, window_ms: int) -> DataFrame:
    windowed_df = feed.withColumn(
        "span_start_ms", floor_to_interval(col("arrival_ms"), window_ms)
    )
    return with_due_time(
        windowed_df, when(is_record(), col("span_start_ms") + window_ms)
    )
