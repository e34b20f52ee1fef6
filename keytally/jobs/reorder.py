"""Streaming job that reorders an out-of-order stream by event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from keytally.functions.clock import (
    MAX_TIMESTAMP_MS,
    WATERMARK_LAG_MS,
    is_late,
    is_valid_timestamp,
)
from keytally.functions.records import is_record
from keytally.operators.running import add_running_aggregates, sum_so_far
from keytally.operators.validation import validate_feed
from keytally.sources.tables import RECORD_SCHEMA
from keytally.streaming.carried import StateLayout
from keytally.streaming.runner import MicroBatch, run_stream
from keytally.streaming.settings import DEFAULT_SETTINGS, Settings

# Buffered state rows are records. Keyed state rows count the records released for each key.
REORDER_LAYOUT = StateLayout(f"{RECORD_SCHEMA}, released BIGINT")


def reorder_by_event_time(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    lag_ms: int = WATERMARK_LAG_MS,
) -> None:
    """Buffer each record until the watermark reaches it, and emit late records immediately.

    Each record is appended to ``released`` once, with its ``release_ms``, an ``is_late`` flag and
    its ``position`` within its key. On-time records are ordered by event time.
    Records with a missing or out-of-range event time go to ``rejected``.
    """
    has_valid_time = is_valid_timestamp(col("ts_ms"))
    release_ms = when(has_valid_time, greatest(col("ts_ms") + lag_ms, "arrival_ms"))
    aggregates = {"position": sum_so_far(coalesce("released", lit(1)))}
    release_cols = (
        col("due_ms").alias("release_ms"),
        "position",
        is_late(lag_ms).alias("is_late"),
    )

    def write_batch(batch: MicroBatch) -> None:
        state = batch.carried(REORDER_LAYOUT)
        [now_ms] = batch.load(coalesce(F.max("arrival_ms"), lit(state.clock_ms)))
        incoming = batch.rows.withColumn("due_ms", release_ms)
        due_records = state.held(before_ms=now_ms).unionByName(
            incoming.filter(col("due_ms") < now_ms), allowMissingColumns=True
        )
        counts = state.keyed(due_records, batch.cache).select("key", "released")
        combined = due_records.unionByName(counts, allowMissingColumns=True)
        numbered = add_running_aggregates(
            combined, ("due_ms", "ts_ms", "seq"), aggregates
        )
        released = batch.cache(numbered.filter(is_record()))

        counts = released.groupBy("key").agg(F.max("position").alias("released"))
        batch.carry(
            state, now_ms, incoming, counts.withColumn("due_ms", lit(MAX_TIMESTAMP_MS))
        )
        batch.append(
            "released", released.select("seq", "key", "value", "ts_ms", *release_cols)
        )
        batch.append("rejected", batch.rows.filter(is_record() & ~has_valid_time))

    run_stream(validate_feed(feed), output, settings, write_batch)
