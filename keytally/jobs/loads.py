"""Batch jobs that load, validate and export stored data. None overwrites an existing table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keytally.checkpoints import relocation
from keytally.checkpoints.listing import list_contents, find_unreadable_checkpoints
from keytally.functions.clock import arrival_day
from keytally.functions.records import has_content
from keytally.functions.rules import RECORD_RULE, ValidationRule
from keytally.functions.text import format_timestamped_line
from keytally.operators.timers import EVENT_TIMER, Timer, totals_since_reset
from keytally.operators.validation import (
    filter_accepted_records,
    filter_invalid_records,
    validate_deliveries,
    filter_valid_records,
)
from keytally.sources.lines import parse_tuple_lines
from keytally.storage import materialize, temporary_folder


def load_lines(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse text tuples into the typed table ``records``, writing malformed lines to ``quarantine``.

    Returns both tables.
    """
    parsed = parse_tuple_lines(lines)
    is_valid = col("is_valid")
    return (
        materialize(
            parsed.filter(is_valid).drop("line", "is_valid"), f"{output}/records"
        ),
        materialize(
            parsed.filter(~is_valid).select(*lines.columns), f"{output}/quarantine"
        ),
    )


def split_off_bad_records(
    records: DataFrame, output: str, *, rule: ValidationRule = RECORD_RULE
) -> DataFrame:
    """Write valid records to ``clean`` and invalid ones, with the reason, to ``quarantine``.

    Returns the quarantine table.
    """
    filter_valid_records(records, rule).write.parquet(f"{output}/clean")
    return materialize(filter_invalid_records(records, rule), f"{output}/quarantine")


def gate_deliveries(
    records: DataFrame, output: str, *, rule: ValidationRule = RECORD_RULE
) -> DataFrame:
    """Publish a delivery to ``records`` only if all of its records are valid.

    Writes each delivery's validation result to ``deliveries`` and returns that table.
    """
    deliveries = materialize(validate_deliveries(records, rule), f"{output}/deliveries")
    filter_accepted_records(records, deliveries).write.parquet(f"{output}/records")
    return deliveries


def format_export_lines(records: DataFrame) -> DataFrame:
    """Return each record's ``arrival_day`` and timestamped ``line`` for ``export_lines``."""
    day = arrival_day().alias("arrival_day")
    line = format_timestamped_line().alias("line")
    return records.filter(has_content()).select(day, line)


def export_lines(feed: DataFrame, output: str) -> None:
    """Export records as UTF-8 text to ``lines``, partitioned by arrival day.

    Reads a stream of records in any order and stops once all available input is processed. Reruns
    are incremental and append only new records.
    """
    (
        format_export_lines(feed)
        .writeStream.format("text")
        .partitionBy("arrival_day")
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{output}/lines")
        .awaitTermination()
    )


def list_checkpoints(checkpoints: DataFrame, output: str) -> DataFrame:
    """Flatten checkpoint metadata into ``listing`` and report read failures in ``unreadable``.

    Returns the listing.
    """
    find_unreadable_checkpoints(checkpoints).write.parquet(f"{output}/unreadable")
    return materialize(list_contents(checkpoints), f"{output}/listing")


def relocate_checkpoints(
    checkpoints: DataFrame,
    output: str,
    *,
    stored: DataFrame,
    old_root: str,
    new_root: str,
) -> DataFrame:
    """Prepare to move the files listed in ``stored`` from ``old_root`` to ``new_root``.

    Writes the rewritten ``metadata``, a ``copy_list`` of ``old_path`` and ``new_path``, and the
    ``stranded`` table of checkpoints that still reference the old root. Returns ``stranded``.
    """
    with temporary_folder(checkpoints.sparkSession, "paths") as temp_dir:
        paths = materialize(
            relocation.list_paths_under_root(checkpoints, stored, old_root), temp_dir
        )
        unrelocatable = materialize(
            relocation.find_unrelocatable_checkpoints(paths), f"{output}/stranded"
        )
        to_copy = (
            paths.filter("is_stored")
            .select(col("file_path").alias("old_path"))
            .distinct()
        )
        new_path = relocation.replace_path_root(col("old_path"), old_root, new_root)
        to_copy.withColumn("new_path", new_path).write.parquet(f"{output}/copy_list")
    metadata = relocation.rewrite_metadata_paths(
        checkpoints, unrelocatable, old_root, new_root
    )
    metadata.write.parquet(f"{output}/metadata")
    return unrelocatable


def replay_clearing_timers(
    records: DataFrame, output: str, *, timer: Timer = EVENT_TIMER
) -> None:
    """Reproduce in batch the ``totals`` of a stream that resets them whenever a timer fires."""
    totals = totals_since_reset(records, timer)
    totals.select("seq", "key", "total").write.parquet(f"{output}/totals")
