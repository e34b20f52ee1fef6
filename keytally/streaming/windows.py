"""Streaming event-time windows that use partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from keytally.functions.clock import (
    HOURLY_CUMULATIVE_WINDOW,
    WATERMARK_LAG_MS,
    CumulativeWindow,
    is_valid_timestamp,
)
from keytally.functions.records import has_event_time, coalesce_zero, null_safe_sum
from keytally.sources.tables import empty_table
from keytally.streaming.carried import StateLayout
from keytally.streaming.clock import DUE_COL, with_due_time, postpone
from keytally.streaming.runner import MicroBatch

# A period is identified by ``due_ms``, the time at which its total expires.
PERIOD_TOTAL_STATE_LAYOUT = StateLayout(
    "key STRING, total BIGINT", by=("key", "due_ms")
)

_PERIOD_TOTAL_SCHEMA = "key STRING, window_end_ms BIGINT, step_sum BIGINT, total BIGINT"


def _event_time() -> Column:
    """Return ``ts_ms``, or null if it is too far out of range for its window to close."""
    return when(is_valid_timestamp(col("ts_ms")), col("ts_ms"))


def closed_steps(
    feed: DataFrame,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
    lag_ms: int = WATERMARK_LAG_MS,
) -> DataFrame:
    """Emit the ``records`` count and ``step_sum`` once per key and step. Use append mode.

    A step closes when the arrival-time clock is ``lag_ms`` past its end. Late records are dropped.
    """
    windowed = feed.withColumn("window_end_ms", cycle.step_end(_event_time()))
    return (
        with_due_time(windowed, col("window_end_ms") + lag_ms)
        .groupBy("key", "window_end_ms", DUE_COL)
        .agg(count("*").alias("records"), null_safe_sum().alias("step_sum"))
    )


def closed_steps_and_periods(
    feed: DataFrame,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
    lag_ms: int = WATERMARK_LAG_MS,
) -> DataFrame:
    """Emit each key's ``step_sum`` per closed step and one ``ends_period`` row per closed period.

    Use append mode and pass each micro-batch to ``add_period_totals``.
    """
    step_end = col("window_end_ms")
    ends_period = col("ends_period")
    windowed = feed.withColumn("window_end_ms", cycle.step_end(_event_time()))
    grouping_cols = {
        "key": when(~ends_period, col("key")),
        "window_end_ms": when(ends_period, cycle.last_step_end(step_end)).otherwise(
            step_end
        ),
    }
    # Duplicate records only after the watermark, exploding a literal to avoid a per-row array.
    exploded = (
        with_due_time(windowed, step_end + lag_ms)
        .withColumn("ends_period", explode(lit([False, True])))
        .withColumns(grouping_cols)
    )
    return (
        postpone(exploded, col("window_end_ms") + lag_ms)
        .groupBy("key", "window_end_ms", "ends_period", DUE_COL)
        .agg(null_safe_sum().alias("step_sum"))
        .drop(DUE_COL)
    )


def add_period_totals(
    batch: MicroBatch, cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW
) -> DataFrame:
    """Return the steps closed by a micro-batch, each with its key's period-to-date ``total``.

    State holds one total per key and period until the period's last step closes. Steps close in
    order, so the end of the latest closed step serves as the clock.
    """
    state_store = batch.carried(PERIOD_TOTAL_STATE_LAYOUT)
    key_cols = PERIOD_TOTAL_STATE_LAYOUT.by
    [closed_ms] = batch.load(
        coalesce(F.max("window_end_ms"), lit(state_store.clock_ms))
    )
    if closed_ms == state_store.clock_ms:
        batch.carry(state_store, closed_ms)
        return empty_table(batch.rows.sparkSession, _PERIOD_TOTAL_SCHEMA)

    due_ms = (cycle.last_step_end(col("window_end_ms")) - 1).alias("due_ms")
    steps = batch.rows.filter("NOT ends_period").select(
        "key", due_ms, "window_end_ms", "step_sum"
    )
    opening_totals = state_store.keyed(steps, batch.cache).withColumnRenamed(
        "total", "step_sum"
    )

    # Keys often share a prefix, so sorting by hash first avoids most full key comparisons.
    period_window = Window.partitionBy(F.hash(*key_cols), *key_cols).orderBy(
        "window_end_ms"
    )
    window_cols = {
        "total": F.sum("step_sum").over(
            period_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "next_end_ms": lead("window_end_ms").over(period_window),
    }
    combined = steps.unionByName(opening_totals, allowMissingColumns=True)
    totals = batch.cache(combined.withColumns(window_cols))
    batch.carry(state_store, closed_ms, keyed=totals.filter("next_end_ms IS NULL"))
    step_totals = totals.filter("window_end_ms IS NOT NULL")
    return step_totals.select("key", "window_end_ms", "step_sum", "total")


def dense_period_totals(
    feed: DataFrame,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
    lag_ms: int = WATERMARK_LAG_MS,
) -> DataFrame:
    """Emit each key's running total at every step through the end of the period. Use append mode.

    A closed step's sum is exploded across that step and the rest of the period, and each step is
    emitted when it closes. A key is therefore emitted even in steps where it has no records, and
    all state for a period is evicted after its last step.
    """
    source_end = col("own_end_ms")
    remaining_ends = sequence(
        source_end, cycle.last_step_end(source_end), lit(cycle.step_ms)
    )
    exploded = (
        closed_steps(feed, cycle, lag_ms)
        .withColumnRenamed("window_end_ms", "own_end_ms")
        .withColumn("window_end_ms", explode(remaining_ends))
    )
    source_sum = when(col("window_end_ms") == source_end, col("step_sum"))
    return (
        postpone(exploded, col("window_end_ms") + lag_ms)
        .groupBy("key", "window_end_ms", DUE_COL)
        .agg(
            null_safe_sum(source_sum).alias("step_sum"),
            F.sum("step_sum").alias("total"),
        )
        .drop(DUE_COL)
    )


def restated_period_totals(
    records: DataFrame, cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW
) -> DataFrame:
    """Compute totals with no watermark: a record re-emits all non-empty steps of its key's period.

    State holds one row per key and period with a sum for each step, so a late record corrects
    subsequent steps without reading earlier output. Use update mode.
    """
    if cycle.time_zone:
        raise ValueError("the periods must all have the same number of steps")
    ts_ms = col("ts_ms")
    windowed = records.filter(has_event_time()).select(
        "key",
        coalesce_zero("value").alias("value"),
        cycle.period_start(ts_ms).alias("period_start_ms"),
        (cycle.step_end(ts_ms) - cycle.period_start(ts_ms)).alias("offset_ms"),
    )
    offsets = range(cycle.step_ms, cycle.period_ms + 1, cycle.step_ms)
    sums = (F.sum(when(col("offset_ms") == offset, col("value"))) for offset in offsets)
    periods = windowed.groupBy("key", "period_start_ms").agg(array(*sums).alias("sums"))

    step_count = col("step") + 1
    zero = lit(0).cast("bigint")
    total = aggregate(
        F.slice("sums", 1, step_count), zero, lambda acc, x: acc + coalesce_zero(x)
    )
    window_end_ms = col("period_start_ms") + step_count.cast("bigint") * cycle.step_ms
    return (
        periods.select("*", posexplode("sums").alias("step", "step_sum"))
        .filter(col("step_sum").isNotNull())
        .select(
            "key",
            window_end_ms.alias("window_end_ms"),
            "step_sum",
            total.alias("total"),
        )
    )
