"""Measure record lateness and use it to tune the watermark lag."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from keytally.functions.clock import (
    WATERMARK_LAG_MS,
    arrival_day,
    arrival_delay_ms,
    floor_to_interval,
    is_late,
    is_valid_timestamp,
    watermark_ms,
)
from keytally.functions.records import (
    get_arrival_order_cols,
    has_event_time,
    null_safe_sum,
)
from keytally.operators.running import max_before, add_running_aggregates
from keytally.operators.sketches import build_sketches_by
from keytally.storage import materialize, scratch_folder

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.01%.
_SKETCH_SIZE = 16_384

_MIN_TRAINING_RECORDS = 10


def flag_lateness(records: DataFrame, lag_ms: int = WATERMARK_LAG_MS) -> DataFrame:
    """Add ``event_time``, ``watermark_ms``, ``is_late`` and ``is_out_of_order``, keeping all rows.

    A record is out of order if an earlier arrival with the same key has a later event time. Both
    flags are null if the event time is missing; ``event_time`` is null if it is missing or invalid.
    """
    with_max_ts = add_running_aggregates(
        records,
        get_arrival_order_cols(records),
        {"newest_ms": max_before(col("ts_ms"))},
    )
    return with_max_ts.withColumns(
        {
            "event_time": when(
                is_valid_timestamp(col("ts_ms")), timestamp_millis("ts_ms")
            ),
            "watermark_ms": watermark_ms(lag_ms),
            "is_late": is_late(lag_ms),
            "is_out_of_order": coalesce("newest_ms", "ts_ms") > col("ts_ms"),
        }
    ).drop("newest_ms")


def compute_lag_costs(
    records: DataFrame, steps_ms: Sequence[int], lags_ms: Sequence[int]
) -> DataFrame:
    """Compute late-data metrics for every window size and watermark lag in a single pass.

    ``late_records`` counts records behind the watermark, and ``missed_records`` those that arrive
    after their window has closed. ``missed_value`` sums the missed records' values, and
    ``harmed_windows`` counts the (key, window) pairs that would be emitted without them.
    """
    events = records.filter(has_event_time()).select(
        "key", "value", "ts_ms", "arrival_ms"
    )
    # An all-null row affects no counts but ensures a row per step and lag, even for empty input.
    placeholder_row = records.sparkSession.range(1, numPartitions=1).select()
    step_ms = col("step_ms")
    window_end_ms = floor_to_interval(col("ts_ms"), step_ms) + step_ms
    windowed = (
        events.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("step_ms", explode(lit(list(steps_ms)).cast("array<bigint>")))
        .withColumn("window_end_ms", window_end_ms)
    )

    def is_window_closed(lag_ms: int) -> Column:
        return col("window_end_ms") <= watermark_ms(lag_ms)

    def build_window_metrics(lag_ms: int) -> Column:
        return struct(
            count_if(is_late(lag_ms)).alias("late"),
            count_if(is_window_closed(lag_ms)).alias("missed"),
            F.sum(when(is_window_closed(lag_ms), col("value"))).alias("value"),
        ).alias(f"lag_{lag_ms}")

    def build_totals(lag_ms: int) -> Column:
        window_metrics = col(f"lag_{lag_ms}")
        return struct(
            lit(lag_ms).cast("bigint").alias("lag_ms"),
            F.sum("records").alias("records"),
            F.sum(window_metrics["late"]).alias("late_records"),
            F.sum(window_metrics["missed"]).alias("missed_records"),
            null_safe_sum(window_metrics["value"]).alias("missed_value"),
            count_if(window_metrics["missed"] > 0).alias("harmed_windows"),
        )

    # Only records missed at some lag need per-window groups; the rest merge before the shuffle.
    is_at_risk = is_window_closed(min(lags_ms))
    windows = windowed.groupBy(
        step_ms, when(is_at_risk, col("key")), when(is_at_risk, col("window_end_ms"))
    ).agg(count("ts_ms").alias("records"), *map(build_window_metrics, lags_ms))
    costs = windows.groupBy(step_ms).agg(
        array(*map(build_totals, lags_ms)).alias("costs")
    )
    return costs.select(step_ms, inline("costs"))


def estimate_delay_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate ``delay_ms`` per arrival day and percentile ``pct``, with rank error well under 0.1%.

    Only KLL sketches are shuffled, never the raw delays.
    """
    events = records.filter(has_event_time()).withColumn("arrival_day", arrival_day())
    delay_sketch = kll_sketch_agg_bigint(arrival_delay_ms(), _SKETCH_SIZE)
    daily_sketches = build_sketches_by(
        events,
        "arrival_day",
        delay_sketch,
        partial(kll_merge_agg_bigint, k=_SKETCH_SIZE),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    daily_quantiles = daily_sketches.select(
        "arrival_day", "records", by_percentile.alias("pct", "delay_ms")
    )
    return daily_quantiles.select("arrival_day", "pct", "records", "delay_ms")


def learn_key_lags(
    records: DataFrame,
    train_before_ms: int,
    coverage: float = 0.9,
    max_lag_ms: int = 60_000,
) -> DataFrame:
    """Estimate per key the ``lag_ms`` within which a ``coverage`` fraction of records should arrive.

    Training uses only records that arrived before ``train_before_ms``. A key's own high quantile
    is a poor predictor because a single delayed burst can dominate it. The lower half of the delay
    distribution is stable, so the model is ``median + tail_ratio * (median - low quantile)``,
    with a global ``tail_ratio`` fitted as the median across keys. Keys with insufficient history
    fall back to the default lag.
    """
    clipped_delay = least(greatest(arrival_delay_ms(), lit(0)), lit(max_lag_ms))
    delays = records.filter(has_event_time()).select(
        "key",
        when(col("arrival_ms") < train_before_ms, clipped_delay).alias("delay_ms"),
    )
    # Pre-aggregate to limit skew: a hot key has at most one row per millisecond up to max_lag_ms.
    histogram = delays.groupBy("key", "delay_ms").agg(
        count("delay_ms").alias("records")
    )
    profiles = histogram.groupBy("key").agg(
        F.sum("records").alias("training_records"),
        percentile("delay_ms", [0.1, 0.5, coverage], col("records")).alias("quantiles"),
    )
    profiles = materialize(
        profiles, scratch_folder(records.sparkSession, "delay-profiles")
    )
    low, median, high = (col("quantiles")[index] for index in range(3))
    has_history = col("training_records") >= _MIN_TRAINING_RECORDS

    ratios = when(has_history, try_divide(high - median, median - low))
    tail_ratio = profiles.agg(
        coalesce(percentile_approx(ratios, 0.5), lit(1.0))
    ).first()[0]
    lag_ms = when(has_history, median + tail_ratio * (median - low)).otherwise(
        WATERMARK_LAG_MS
    )
    capped_lag_ms = least(ceil(lag_ms), lit(max_lag_ms))
    return profiles.select("key", "training_records", capped_lag_ms.alias("lag_ms"))
