"""Watermarking that expires Spark state by arrival time rather than event time.

Spark's usual watermark follows the maximum event time seen. A single producer whose clock is years
ahead would close every window, and which rows are dropped depends on batch boundaries. Here the
watermark follows arrival time, and each row specifies the arrival time at which it is due.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, timestamp_millis

from keytally.functions.clock import clamp_timestamp

DUE_COL = "due"

# Spark's watermark starts at the Unix epoch and would drop rows due at or before it, so their due
# time is clamped to this value.
EARLIEST_DUE_MS = 1


def with_due_time(feed: DataFrame, due_ms: Column) -> DataFrame:
    """Return the rows that arrive before their ``due_ms``, with that time in ``DUE_COL``.

    An aggregation grouped by ``DUE_COL`` retains each group until the arrival-time watermark
    reaches that time, then evicts its state and, in append mode, emits it. Rows that are already
    due or have a null ``due_ms`` only advance the watermark. Due times are capped at the maximum
    supported timestamp.
    """
    watermarked_df = feed.withColumn(
        DUE_COL, timestamp_millis("arrival_ms")
    ).withWatermark(DUE_COL, "0 seconds")
    # A null filter would be pushed down below the watermark, which would then miss the heartbeats.
    is_pending = coalesce(
        timestamp_millis(clamp_timestamp(due_ms)), col(DUE_COL)
    ) > col(DUE_COL)
    return postpone(watermarked_df.filter(is_pending), due_ms)


def postpone(df: DataFrame, due_ms: Column) -> DataFrame:
    """Set each row's due time to ``due_ms``, which must not be earlier than its current one."""
    # Preserve the column metadata, which Spark uses to identify the watermark column.
    due_timestamp = timestamp_millis(
        greatest(clamp_timestamp(due_ms), lit(EARLIEST_DUE_MS))
    )
    due_expr = due_timestamp.alias(DUE_COL, metadata=df.schema[DUE_COL].metadata)
    return df.select(*(due_expr if name == DUE_COL else name for name in df.columns))
