"""Event-time window sums and cumulative totals that reset every period.

Records are pre-aggregated per step before any sorting, so a hot key is reduced to one row per step
ahead of the shuffle and no window partition has more rows than there are steps in a period.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    when,
    xxhash64,
)

from keytally.functions.clock import (
    HOUR_MS,
    HOURLY_CUMULATIVE_WINDOW,
    WATERMARK_LAG_MS,
    CumulativeWindow,
    floor_to_interval,
    watermark_ms,
)
from keytally.functions.records import has_event_time, null_safe_sum
from keytally.operators.sketches import build_sketches_by

# 2**14 registers keep the standard error of a distinct count below 1%.
_HLL_PRECISION = 14


def arrived_after_step_closed(
    window: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW, lag_ms: int = WATERMARK_LAG_MS
) -> Column:
    """Return whether the watermark had closed a record's step before the record arrived."""
    return window.step_end(col("ts_ms")) <= watermark_ms(lag_ms)


def period_window_spec(window: CumulativeWindow, *partition_cols: str) -> WindowSpec:
    """Return a spec partitioned by ``partition_cols`` and period, ordered by ``window_end_ms``."""
    period = window.period_of_step(col("window_end_ms"))
    return Window.partitionBy(*partition_cols, period).orderBy("window_end_ms")


def tumbling_sums(records: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """Count and sum each key's records in tumbling windows of ``size_ms``."""
    start = floor_to_interval(col("ts_ms"), size_ms)
    return (
        records.filter(has_event_time())
        .groupBy(
            "key",
            start.alias("window_start_ms"),
            (start + size_ms).alias("window_end_ms"),
        )
        .agg(count("*").alias("records"), null_safe_sum().alias("step_sum"))
    )


def step_sums(
    records: DataFrame, window: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW
) -> DataFrame:
    """Return ``key, window_end_ms, step_sum`` for every step in which a key has a record."""
    return (
        records.filter(has_event_time())
        .groupBy("key", window.step_end(col("ts_ms")).alias("window_end_ms"))
        .agg(null_safe_sum().alias("step_sum"))
    )


def with_period_totals(
    steps_df: DataFrame, window: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW
) -> DataFrame:
    """Add ``total``: the running sum of ``step_sum`` per key and period."""
    return steps_df.withColumn(
        "total", F.sum("step_sum").over(period_window_spec(window, "key"))
    )


def cumulative_totals(
    records: DataFrame, window: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW
) -> DataFrame:
    """Return each key's period-to-date total at the end of every step in which it has a record."""
    return with_period_totals(step_sums(records, window), window)


def dense_cumulative_totals(
    records: DataFrame, window: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW
) -> DataFrame:
    """Like ``cumulative_totals``, but forward-fill empty steps through the end of the period."""
    step_end = col("window_end_ms")
    filled_end = col("filled_end_ms")
    period_spec = period_window_spec(window, "key")
    gap_end = lead(step_end).over(period_spec) - window.step_ms
    fill_until = coalesce(gap_end, window.last_step_end(step_end))
    return (
        step_sums(records, window)
        .withColumns(
            {"total": F.sum("step_sum").over(period_spec), "holds_until_ms": fill_until}
        )
        .withColumn(
            "filled_end_ms",
            explode(sequence(step_end, "holds_until_ms", lit(window.step_ms))),
        )
        .select(
            "key",
            filled_end.alias("window_end_ms"),
            when(filled_end == step_end, col("step_sum"))
            .otherwise(0)
            .alias("step_sum"),
            "total",
        )
    )


def local_day_totals(
    records: DataFrame, time_zones: Sequence[str], step_ms: int = HOUR_MS
) -> DataFrame:
    """Return cumulative totals that reset at local midnight, for each of ``time_zones``."""

    def compute_zone_totals(time_zone: str) -> DataFrame:
        window = CumulativeWindow(step_ms, time_zone=time_zone)
        return cumulative_totals(records, window).select(
            lit(time_zone).alias("time_zone"),
            "key",
            "window_end_ms",
            window.local_date(col("window_end_ms") - step_ms).alias("local_day"),
            "step_sum",
            "total",
        )

    return reduce(DataFrame.unionByName, map(compute_zone_totals, time_zones))


def restate_totals(
    published_df: DataFrame,
    late_df: DataFrame,
    window: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
) -> DataFrame:
    """Recompute cumulative totals to include the late-arriving records in ``late_df``.

    ``action`` indicates whether a row is ``inserted``, ``updated`` or ``kept`` relative to
    ``published_df``, and ``published_total`` holds its previously published total.
    """
    published_cols = {"published_sum": col("step_sum"), "published_total": col("total")}
    steps_df = (
        published_df.withColumns(published_cols)
        .unionByName(step_sums(late_df, window), allowMissingColumns=True)
        .groupBy("key", "window_end_ms")
        .agg(*(F.sum(name).alias(name) for name in ("step_sum", *published_cols)))
    )
    is_unchanged = (col("step_sum") == col("published_sum")) & (
        col("total") == col("published_total")
    )
    action = (
        when(is_unchanged, "kept").when(~is_unchanged, "updated").otherwise("inserted")
    )
    return with_period_totals(steps_df, window).select(
        "key",
        "window_end_ms",
        "step_sum",
        "total",
        action.alias("action"),
        "published_total",
    )


def estimate_live_keys(
    records: DataFrame, window: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW
) -> DataFrame:
    """Return each step's ``records`` count and approximate period-to-date distinct key count.

    This estimates the number of keys for which a job using this window holds state. Only
    HyperLogLog sketches are shuffled, never the keys.
    """
    # The sketch ignores nulls and empty strings, which are valid keys here, so hash the keys first.
    key_sketch = hll_sketch_agg(xxhash64("key"), _HLL_PRECISION)
    windowed_df = records.filter(has_event_time()).withColumn(
        "window_end_ms", window.step_end(col("ts_ms"))
    )
    steps_df = build_sketches_by(
        windowed_df, "window_end_ms", key_sketch, hll_union_agg
    )
    live_keys = hll_sketch_estimate(
        hll_union_agg("sketch").over(period_window_spec(window))
    )
    return steps_df.select("window_end_ms", "records", live_keys.alias("live_keys"))
