"""Synthetic counter and constant feeds that generate load for other jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    inline,
    lit,
    pmod,
    struct,
    unix_millis,
)

from keytally.functions.clock import SECOND_MS
from keytally.operators.ranges import explode_range


@dataclass(frozen=True)
class Counter:
    """A source that emits ``start``, then increments by ``step`` every ``period_ms``."""

    start: int = 1
    step: int = 1
    period_ms: int = 100

    def value(self, record_no: Column) -> Column:
        """Return the value for a zero-based record number, wrapping on 32-bit overflow."""
        count = self.start + self.step * record_no
        return (pmod(count + 2**31, lit(2**32)) - 2**31).cast("int")

    def ts_ms(self, record_no: Column, started_ms: Column) -> Column:
        """Return the event time for a zero-based record number."""
        return started_ms + self.period_ms * record_no


# The start, step and period of the three standard sources.
STANDARD_COUNTERS = {
    "counter": Counter(),
    "counter_from_2": Counter(start=2, period_ms=500),
    "constant": Counter(step=0, period_ms=1_000),
}


def generate_feeds_like(
    records: DataFrame, counters: Mapping[str, Counter] = STANDARD_COUNTERS
) -> DataFrame:
    """Generate a ``feed`` per counter with the keys, row counts and start times of ``records``."""
    key_stats_df = records.groupBy("key").agg(
        F.count("*").alias("records"), F.min("arrival_ms").alias("started_ms")
    )
    record_no = col("record_no")
    feed_structs = (
        struct(
            lit(name).alias("feed"),
            "key",
            record_no,
            counter.value(record_no).alias("value"),
            counter.ts_ms(record_no, col("started_ms")).alias("ts_ms"),
        )
        for name, counter in counters.items()
    )
    numbered_df = explode_range(key_stats_df, lit(0), col("records") - 1, "record_no")
    return numbered_df.select(inline(array(*feed_structs)))


def counter_table(
    spark: SparkSession,
    counter: Counter,
    records: int,
    sources: int = 1,
    started_ms: int = 0,
) -> DataFrame:
    """Generate ``records`` rows for each of ``sources`` counters, starting at ``started_ms``."""
    seq = col("id")
    event_time_ms = counter.ts_ms(_record_no(seq, sources), lit(started_ms))
    return spark.range(records * sources).select(
        *_build_record_columns(counter, sources, seq, event_time_ms)
    )


def counter_stream(
    spark: SparkSession, counter: Counter, sources: int = 1
) -> DataFrame:
    """Generate an unbounded feed from ``sources`` counters driven by wall-clock time."""
    rows_per_second = max(1, sources * SECOND_MS // counter.period_ms)
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return rate_df.select(
        *_build_record_columns(counter, sources, col("value"), unix_millis("timestamp"))
    )


def _record_no(seq: Column, sources: int) -> Column:
    return call_function("div", seq, lit(sources))


def _build_record_columns(
    counter: Counter, sources: int, seq: Column, event_time_ms: Column
) -> list[Column]:
    """Build record columns with round-robin keys ``key-<n>``, or ``key`` for a single source."""
    key = lit("key") if sources == 1 else concat(lit("key-"), seq % sources)
    return [
        seq.alias("seq"),
        key.alias("key"),
        counter.value(_record_no(seq, sources)).alias("value"),
        event_time_ms.alias("ts_ms"),
        event_time_ms.alias("arrival_ms"),
    ]
