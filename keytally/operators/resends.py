"""Detect duplicate records resent after a producer restart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from keytally.functions.clock import HOUR_MS
from keytally.functions.records import (
    get_arrival_order_cols,
    has_event_time,
    null_safe_sum,
)
from keytally.operators.running import last_before, add_running_aggregates

# A resent record has a new seq and arrival time, but the same values in these columns.
DEDUP_COLUMNS = ("key", "value", "ts_ms")


def flag_duplicates(records: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """Add ``is_resend``: whether the same content last arrived at most ``within_ms`` earlier.

    Records without an event time cannot be reliably identified, so they are never flagged.
    """
    aggregates = {"previous_ms": last_before(col("arrival_ms"))}
    with_previous_df = add_running_aggregates(
        records, get_arrival_order_cols(records), aggregates, by=DEDUP_COLUMNS
    )
    is_resend = has_event_time() & (col("arrival_ms") - col("previous_ms") <= within_ms)
    return with_previous_df.withColumn(
        "is_resend", coalesce(is_resend, lit(False))
    ).drop("previous_ms")


def deduplicated_totals(flagged_df: DataFrame) -> DataFrame:
    """Return each key's ``kept`` and ``dropped`` record counts and its deduplicated ``total``."""
    is_resend = col("is_resend")
    return flagged_df.groupBy("key").agg(
        count_if(~is_resend).alias("kept"),
        count_if(is_resend).alias("dropped"),
        null_safe_sum(when(~is_resend, col("value"))).alias("total"),
    )
