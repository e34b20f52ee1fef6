"""Streaming jobs that publish sums over event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keytally.functions.clock import (
    HOURLY_CUMULATIVE_WINDOW,
    WATERMARK_LAG_MS,
    CumulativeWindow,
    is_valid_timestamp,
)
from keytally.functions.records import has_event_time, is_record
from keytally.functions.rules import RECORD_RULE, RequireSequenceNumber, ValidationRule
from keytally.operators.validation import validate_feed, fail_on_bad_records
from keytally.operators.windows import arrived_after_step_closed
from keytally.sinks.upsert import UpsertTable
from keytally.sources.lines import parse_tuple_lines
from keytally.streaming.clock import DUE_COL
from keytally.streaming.runner import MicroBatch, append_stream, run_stream
from keytally.streaming.settings import DEFAULT_SETTINGS, Settings
from keytally.streaming.windows import (
    add_period_totals,
    closed_steps,
    closed_steps_and_periods,
    dense_period_totals,
    restated_period_totals,
)

TUMBLING_SIZE_MS = 5_000


def publish_period_totals(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
    lag_ms: int = WATERMARK_LAG_MS,
    dense: bool = False,
) -> None:
    """Publish each key's cumulative daily total as each hour closes, resetting at midnight.

    Each step's row is appended to ``totals`` once; ``dense`` also emits rows for steps in which the
    key was idle. Records for a closed step go to ``late``, and those with a missing or out-of-range
    event time to ``rejected``. ``cycle`` overrides the default hourly step and daily period.
    """
    steps = (dense_period_totals if dense else closed_steps_and_periods)(
        feed, cycle, lag_ms
    )
    has_valid_time = is_valid_timestamp(col("ts_ms"))
    is_excluded = when(
        has_valid_time, arrived_after_step_closed(cycle, lag_ms)
    ).otherwise(is_record())
    excluded = fail_on_bad_records(feed, RequireSequenceNumber(), keep=is_excluded)

    def write_batch(batch: MicroBatch) -> None:
        if dense:
            batch.load()
            totals = batch.rows.filter(~is_record()).select(*steps.columns)
        else:
            totals = add_period_totals(batch, cycle)
        records = batch.rows.filter(is_record()).select(*feed.columns)
        late = records.filter(has_valid_time).withColumn(
            "window_end_ms", cycle.step_end(col("ts_ms"))
        )
        batch.append("totals", totals)
        batch.append("late", late)
        batch.append("rejected", records.filter(~has_valid_time))

    run_stream(
        steps.unionByName(excluded, allowMissingColumns=True),
        output,
        settings,
        write_batch,
    )


def publish_tumbling_sums(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    size_ms: int = TUMBLING_SIZE_MS,
    lag_ms: int = WATERMARK_LAG_MS,
) -> None:
    """Append each key's count and sum to ``sums`` once per tumbling window, when it closes."""
    windows = closed_steps(
        validate_feed(feed), CumulativeWindow(size_ms, size_ms), lag_ms
    )
    append_stream(windows.drop(DUE_COL), "sums", output, settings)


def get_period_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table for restated totals in ``output``, with one row per key and step."""
    return UpsertTable(spark, f"{output}/period_totals", ("key", "window_end_ms"))


def upsert_totals_from_lines(
    lines: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rule: ValidationRule = RECORD_RULE,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
) -> None:
    """Parse a stream of captured text lines and upsert cumulative hourly totals.

    Late lines are always included and also restate the later hours of their day. Lines that are
    malformed, have no event time or fail validation go to ``quarantine`` with a ``reason``.
    """
    reason = (
        when(~col("is_valid"), "malformed")
        .when(~has_event_time(), "no_time")
        .otherwise(rule.reason())
    )
    parsed = parse_tuple_lines(lines).withColumn("reason", reason)
    is_rejected = col("reason").isNotNull()
    rejected = parsed.filter(is_rejected).select(*lines.columns, "reason")
    totals = restated_period_totals(parsed.filter(~is_rejected), cycle)
    table = get_period_totals_table(lines.sparkSession, output)

    def write_batch(batch: MicroBatch) -> None:
        batch.load()
        batch.append(
            "quarantine", batch.rows.filter(is_rejected).select(*rejected.columns)
        )
        batch.upsert(table, batch.rows.filter(~is_rejected).select(*totals.columns))

    stream = totals.unionByName(rejected, allowMissingColumns=True)
    run_stream(stream, output, settings, write_batch, "update")
