"""Streaming jobs that maintain a total per key. Each resumes from its checkpoint on restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from keytally.functions.clock import HOUR_MS
from keytally.functions.records import (
    KEY_COLS,
    arrival_sort_key,
    has_event_time,
    is_record,
    null_safe_sum,
)
from keytally.functions.rules import ValidationRule
from keytally.functions.text import time_of_day, format_total_line
from keytally.operators.resends import (
    DEDUP_COLUMNS,
    flag_duplicates,
    deduplicated_totals,
)
from keytally.operators.totals import rolling_sums, running_totals
from keytally.operators.validation import validate_feed, drop_heartbeats
from keytally.sinks.append import read_appended
from keytally.sinks.upsert import UpsertTable
from keytally.sources.tables import PLAIN_RECORD_SCHEMA
from keytally.streaming.balances import (
    add_opening_balances,
    closing_balances,
    with_balances,
)
from keytally.streaming.carried import StateLayout
from keytally.streaming.runner import MicroBatch, run_stream, upsert_stream
from keytally.streaming.settings import DEFAULT_SETTINGS, Settings

# The names of the two side outputs.
SUM_OUTPUT = "sum-output"
SIDE_OUTPUT = "side-output"

RECENT_RECORD_LAYOUT = StateLayout(
    f"{PLAIN_RECORD_SCHEMA}, arrival_ms BIGINT", by=DEDUP_COLUMNS
)


def append_running_totals(
    feed: DataFrame, output: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Append every record's ``seq``, ``key`` and running ``total`` to the ``totals`` table."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append(
            "totals", _compute_running_totals(batch).select("seq", "key", "total")
        )

    run_stream(_with_closing_balances(feed), output, settings, write_batch, "update")


def print_totals_with_side_output(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    time_zone: str = "UTC",
) -> None:
    """Print each running total to ``lines`` and write it with its arrival time to ``sum-output``."""

    def write_batch(batch: MicroBatch) -> None:
        totals = batch.cache(
            _compute_running_totals(batch).select("seq", "arrival_ms", "total")
        )
        arrival_time = time_of_day(col("arrival_ms"), time_zone).alias("clock")
        batch.print_lines("lines", totals, format_total_line(col("total")))
        batch.append(SUM_OUTPUT, totals.select("seq", arrival_time, "total"))

    run_stream(_with_closing_balances(feed), output, settings, write_batch, "update")


def append_rolling_sums(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rule: ValidationRule | None = None,
) -> None:
    """Append each record to ``sums`` with its key's running sum and first event time.

    If ``rule`` is set, invalid records are not aggregated and go unchanged to ``side-output``. The
    rule is not part of the state, so it can be added on restart without losing the sums.
    """
    records = drop_heartbeats(feed)
    is_invalid = is_record() & rule.is_bad() if rule else lit(False)
    first_event_time = min_by("ts_ms", arrival_sort_key()).alias("ts_ms")
    columns = ("seq", "key", col("value").cast("bigint"), "ts_ms")

    def write_batch(batch: MicroBatch) -> None:
        sums = rolling_sums(add_opening_balances(batch, "ts_ms", leave_out=is_invalid))
        batch.append("sums", sums.filter(is_record()).select(*columns))
        if rule:
            batch.append(SIDE_OUTPUT, batch.rows.filter(is_invalid).select(*columns))

    stream = with_balances(
        records, closing_balances(records.filter(~is_invalid), first_event_time)
    )
    run_stream(stream, output, settings, write_batch, "update")


def get_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert jobs' target table in ``output``, which has one row per key."""
    return UpsertTable(spark, f"{output}/totals", KEY_COLS)


def upsert_sums(
    feed: DataFrame, output: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Upsert each key's ``total`` into the totals table; the sum is the only state."""
    sums = drop_heartbeats(feed).groupBy("key").agg(null_safe_sum().alias("total"))
    upsert_stream(sums, get_totals_table(feed.sparkSession, output), output, settings)


def upsert_totals(
    feed: DataFrame, output: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Upsert each key's ``total`` with the sequence number and arrival time of its latest record."""
    latest = F.max(arrival_sort_key())
    totals = (
        drop_heartbeats(feed)
        .groupBy("key")
        .agg(
            null_safe_sum().alias("total"),
            latest["seq"].alias("last_seq"),
            latest["arrival_ms"].alias("updated_ms"),
        )
    )
    upsert_stream(totals, get_totals_table(feed.sparkSession, output), output, settings)


def tally_without_resends(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    within_ms: int = HOUR_MS,
) -> None:
    """Sum values per key, dropping duplicates that arrive within ``within_ms`` of the previous copy.

    Each micro-batch appends its per-key increments to ``tallies``; ``read_dedup_stats`` sums them.
    Spark's ``dropDuplicatesWithinWatermark`` is unsuitable: it measures from the first occurrence
    rather than the latest, and its state retention depends on micro-batch boundaries.
    """

    def write_batch(batch: MicroBatch) -> None:
        state = batch.carried(RECENT_RECORD_LAYOUT)
        [now_ms] = batch.load(coalesce(F.max("arrival_ms"), lit(state.clock_ms)))
        timestamped = batch.rows.filter(has_event_time())
        expiry_ms = col("arrival_ms") + within_ms
        candidates = timestamped.filter(col("arrival_ms") <= state.clock_ms + within_ms)
        previously_seen = state.keyed(candidates, batch.cache).drop("due_ms")
        unexpired = timestamped.filter(expiry_ms >= now_ms).groupBy(*DEDUP_COLUMNS)
        unexpired = unexpired.agg(F.max("arrival_ms").alias("arrival_ms"))
        batch.carry(state, now_ms, keyed=unexpired.withColumn("due_ms", expiry_ms))
        combined = batch.rows.unionByName(previously_seen, allowMissingColumns=True)
        flagged = flag_duplicates(combined, within_ms).filter(is_record())
        batch.append("tallies", deduplicated_totals(flagged))

    run_stream(validate_feed(feed), output, settings, write_batch)


def read_dedup_stats(spark: SparkSession, output: str) -> DataFrame:
    """Sum ``kept``, ``dropped`` and ``total`` per key from the ``tally_without_resends`` output."""
    sums = (F.sum(name).alias(name) for name in ("kept", "dropped", "total"))
    return read_appended(spark, f"{output}/tallies").groupBy("key").agg(*sums)


def _with_closing_balances(feed: DataFrame) -> DataFrame:
    records = drop_heartbeats(feed).drop("ts_ms")
    return with_balances(records, closing_balances(records))


def _compute_running_totals(batch: MicroBatch) -> DataFrame:
    return running_totals(add_opening_balances(batch)).filter(is_record())
