"""Shared column names and expressions for the record schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

KEY_COLS = ("key",)
ARRIVAL_ORDER_COLS = ("arrival_ms", "seq")

# Optional tiebreaker column that distinguishes exact duplicates so that they can be split up.
COPY_COL = "_copy"

# Optional column that preserves a record's original arrival time when it is reassigned.
RECEIVED_MS_COL = "_received_ms"


def get_arrival_order_cols(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that sort ``df`` in arrival order."""
    available_cols = {*ARRIVAL_ORDER_COLS, *df.columns}
    return tuple(
        name
        for name in ("arrival_ms", RECEIVED_MS_COL, "seq", COPY_COL)
        if name in available_cols
    )


def arrival_sort_key() -> Column:
    """Return a struct that sorts records in arrival order."""
    return struct(*ARRIVAL_ORDER_COLS)


def is_record() -> Column:
    """Return whether a row is a data record. Heartbeat and balance rows have no ``seq``."""
    return col("seq").isNotNull()


def is_heartbeat() -> Column:
    """Return whether a feed row is a heartbeat, which has an arrival time but no ``seq``."""
    return ~is_record() & col("arrival_ms").isNotNull()


def has_content() -> Column:
    """Return whether a feed row has any data beyond a heartbeat, even if ``seq`` is null."""
    return (
        is_record()
        | col("key").isNotNull()
        | col("value").isNotNull()
        | has_event_time()
    )


def has_event_time() -> Column:
    """Return whether the producer set an event time on the record."""
    return col("ts_ms").isNotNull()


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0, widening integers to bigint."""
    return coalesce(column, lit(0).cast("bigint"))


def null_safe_sum(column: Column | str = "value") -> Column:
    """Sum ``column``, treating nulls as 0. Never returns null."""
    return coalesce_zero(F.sum(column))
