"""Ingestion jobs with record validation and exactly-once output across failures.

Every job takes a feed, an output directory and settings. The jobs at the end of the module are
presets combining a validation rule, an output transform and a restart policy. A record without a
``seq`` is invalid under any rule, except in ``plain_ingest``, whose input has no ``seq``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from keytally.functions.records import has_content, is_record
from keytally.functions.rules import (
    RECORD_RULE,
    VALUE_RULE,
    RequireSequenceNumber,
    RejectMultiples,
    ValidationRule,
)
from keytally.functions.text import (
    BAD_DATA_UNSPACED_TEMPLATE,
    stamp_text,
    format_timestamped_line,
    format_tuple_line,
)
from keytally.operators.totals import running_totals
from keytally.operators.validation import (
    filter_invalid_records,
    filter_valid_records,
    require_valid_records,
)
from keytally.sources.feed import with_arrival_time
from keytally.streaming.balances import (
    add_opening_balances,
    closing_balances,
    with_balances,
)
from keytally.streaming.restart import FailureRate, FixedDelay, Unlimited
from keytally.streaming.runner import MicroBatch, run_stream
from keytally.streaming.settings import DEFAULT_SETTINGS, Settings

DataFrameTransform = Callable[[DataFrame], DataFrame]

REJECT_MULTIPLES_OF_10 = RejectMultiples(10, BAD_DATA_UNSPACED_TEMPLATE)
REJECT_MULTIPLES_OF_30 = RejectMultiples(30, BAD_DATA_UNSPACED_TEMPLATE)

FIXED_DELAY_SETTINGS = Settings(restart=FixedDelay())
FAILURE_RATE_SETTINGS = Settings(restart=FailureRate())
UNLIMITED_SETTINGS = Settings(restart=Unlimited(), interval_ms=2_000)
RUN_SCOPED_SETTINGS = Settings(restart=Unlimited(), keep_checkpoint=False)

# A record without a sequence number sorts last among records with the same arrival time.
_MAX_SEQ = 2**63 - 1


def unchanged(records: DataFrame) -> DataFrame:
    """Return records unchanged (the identity transform)."""
    return records


def with_line(records: DataFrame) -> DataFrame:
    """Drop the timestamp columns and add ``line``, formatted as ``(key,value)``."""
    line = format_tuple_line(col("key"), col("value"))
    return records.select("seq", "key", "value", line.alias("line"))


def with_stamp(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Replace the timestamp columns with ``stamped``, the formatted arrival time."""
    arrival_text = stamp_text(col("arrival_ms"), time_zone)
    return records.select("seq", "key", "value", arrival_text.alias("stamped"))


def quarantining_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rule: ValidationRule = RECORD_RULE,
    shape: DataFrameTransform = unchanged,
) -> None:
    """Write valid records to ``records`` and invalid ones, with reasons, to ``quarantine``."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append(
            "records",
            shape(filter_valid_records(batch.rows, RequireSequenceNumber(rule))),
        )
        batch.append(
            "quarantine",
            filter_invalid_records(batch.rows, RequireSequenceNumber(rule)),
        )

    run_stream(feed.filter(has_content()), output, settings, write_batch)


def strict_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rule: ValidationRule = RECORD_RULE,
    shape: DataFrameTransform = unchanged,
) -> None:
    """Write to the ``records`` table, failing with ``BadRecordError`` on the first invalid record.

    The failing micro-batch writes nothing, and every restart fails on the same record. To recover,
    run ``quarantining_ingest`` with the same output and settings; it resumes from that batch.
    """

    def write_batch(batch: MicroBatch) -> None:
        require_valid_records(batch.rows, RequireSequenceNumber(rule))
        batch.append("records", shape(batch.rows))

    run_stream(feed.filter(has_content()), output, settings, write_batch)


def feed_ending_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rule: ValidationRule = VALUE_RULE,
) -> None:
    """Ingest each key's records until its first invalid one, then drop all its later records.

    Writes accepted records to the ``records`` table and, as text, to ``lines``. The error message
    for each key's first invalid record goes to ``log``.
    """
    rule = RequireSequenceNumber(rule)
    flagged_df = feed.filter(has_content()).withColumns(
        {
            "faults": rule.is_bad().cast("bigint"),
            "message": when(rule.is_bad(), rule.message()),
            "seq": coalesce("seq", lit(_MAX_SEQ)),
        }
    )

    def write_batch(batch: MicroBatch) -> None:
        entries_df = add_opening_balances(batch, amount="faults")
        error_counts_df = running_totals(entries_df, amount="faults")
        has_no_prior_errors = col("total") == col("faults")
        active_df = batch.cache(
            error_counts_df.filter(is_record() & has_no_prior_errors)
        )
        valid_df = with_line(active_df.filter("faults = 0"))
        batch.append("records", valid_df)
        batch.print_lines("lines", valid_df, col("line"))
        batch.print_lines("log", active_df.filter("faults > 0"), col("message"))

    stream_df = with_balances(flagged_df, closing_balances(flagged_df, amount="faults"))
    run_stream(stream_df, output, settings, write_batch, "update")


def printing_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = UNLIMITED_SETTINGS,
    *,
    rule: ValidationRule = REJECT_MULTIPLES_OF_10,
    time_zone: str = "UTC",
) -> None:
    """Write timestamped records and validation errors to one text sink, with unlimited restarts.

    The text goes to ``lines``. The ``printed`` table maps each line to its source record.
    """
    rule = RequireSequenceNumber(rule)
    line = when(rule.is_bad(), rule.message()).otherwise(
        format_timestamped_line(time_zone)
    )
    lines_df = feed.filter(has_content()).select(
        "seq", rule.is_bad().alias("is_bad"), line.alias("line")
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.print_lines("lines", batch.rows, col("line"))
        batch.append("printed", batch.rows)

    run_stream(lines_df, output, settings, write_batch)


def fixed_delay_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = FIXED_DELAY_SETTINGS,
    *,
    rule: ValidationRule = VALUE_RULE,
) -> None:
    """Ingest keys and values, restarting on failure up to three times with a two-second delay."""
    quarantining_ingest(feed, output, settings, rule=rule, shape=with_line)


def failure_rate_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = FAILURE_RATE_SETTINGS,
    *,
    rule: ValidationRule = REJECT_MULTIPLES_OF_10,
    time_zone: str = "UTC",
) -> None:
    """Ingest timestamped records, restarting until the failure rate limit is exceeded."""
    shape = partial(with_stamp, time_zone=time_zone)
    quarantining_ingest(feed, output, settings, rule=rule, shape=shape)


def run_scoped_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = RUN_SCOPED_SETTINGS,
    *,
    rule: ValidationRule = REJECT_MULTIPLES_OF_30,
    time_zone: str = "UTC",
) -> None:
    """Ingest timestamped records from the start of the feed; each run needs a fresh output.

    The checkpoint is used for restarts within a run and is discarded when the run ends.
    """
    shape = partial(with_stamp, time_zone=time_zone)
    quarantining_ingest(feed, output, settings, rule=rule, shape=shape)


def resumable_ingest(
    feed: DataFrame,
    output: str,
    settings: Settings = FIXED_DELAY_SETTINGS,
    *,
    rule: ValidationRule = REJECT_MULTIPLES_OF_30,
    time_zone: str = "UTC",
) -> None:
    """Ingest timestamped records incrementally, retaining the checkpoint between runs."""
    shape = partial(with_stamp, time_zone=time_zone)
    quarantining_ingest(feed, output, settings, rule=rule, shape=shape)


def plain_ingest(
    records: DataFrame,
    output: str,
    settings: Settings = FIXED_DELAY_SETTINGS,
    *,
    rule: ValidationRule = REJECT_MULTIPLES_OF_10,
    time_zone: str = "UTC",
) -> None:
    """Ingest records with only ``key``, ``value`` and ``ts_ms``, adding the processing time.

    Valid records go to ``records`` with ``stamped_ms`` and ``stamped`` (text in ``time_zone``).
    Invalid records go to ``quarantine``. Timestamps are stable across restarts.
    """
    arrival_ms = col("arrival_ms").alias("stamped_ms")
    output_cols = (
        "key",
        "value",
        arrival_ms,
        stamp_text(arrival_ms, time_zone).alias("stamped"),
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.append(
            "records", filter_valid_records(batch.rows, rule).select(*output_cols)
        )
        batch.append("quarantine", filter_invalid_records(batch.rows, rule))

    run_stream(with_arrival_time(records), output, settings, write_batch)
