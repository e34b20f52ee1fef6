"""Handle invalid records by failing the job, quarantining them, or rejecting their delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, raise_error, struct, when

from keytally.functions.clock import arrival_day
from keytally.functions.records import ARRIVAL_ORDER_COLS, is_record
from keytally.functions.rules import RequireSequenceNumber, ValidationRule
from keytally.operators.joins import join_on_keys

_DELIVERY_KEYS = ("key", "arrival_day")


class BadRecordError(ValueError):
    """Raised with the rule's error message when strict validation finds an invalid record."""


def fail_on_bad_records(
    records: DataFrame, rule: ValidationRule, keep: Column | bool = True
) -> DataFrame:
    """Filter rows by ``keep``, failing with the rule's message when an invalid record is read.

    The check is a filter because Spark would prune an unused validation column. ``keep`` is part
    of the same predicate because Spark might evaluate a separate filter first.
    """
    return records.filter(
        when(rule.is_bad(), raise_error(rule.message())).otherwise(keep)
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add a check that fails on records without a ``seq`` instead of treating them as heartbeats."""
    return fail_on_bad_records(feed, RequireSequenceNumber())


def drop_heartbeats(feed: DataFrame) -> DataFrame:
    """Remove heartbeats, applying the same check as ``validate_feed``."""
    return fail_on_bad_records(feed, RequireSequenceNumber(), keep=is_record())


def require_valid_records(records: DataFrame, rule: ValidationRule) -> None:
    """Eagerly validate a table or micro-batch, raising ``BadRecordError`` on the first failure."""
    first_invalid = (
        filter_invalid_records(records, rule).orderBy(*ARRIVAL_ORDER_COLS).first()
    )
    if first_invalid:
        raise BadRecordError(first_invalid.message)


def filter_valid_records(records: DataFrame, rule: ValidationRule) -> DataFrame:
    """Return the records that pass the rule."""
    return records.filter(~rule.is_bad())


def filter_invalid_records(records: DataFrame, rule: ValidationRule) -> DataFrame:
    """Return the records that fail the rule, each with a ``reason`` and a ``message``."""
    error_cols = {"reason": rule.reason(), "message": rule.message()}
    return records.filter(rule.is_bad()).withColumns(error_cols)


def validate_deliveries(records: DataFrame, rule: ValidationRule) -> DataFrame:
    """Return one row per delivery with its record counts, acceptance status and first error.

    A delivery is the set of records with the same key and arrival day.
    """
    invalid_record = when(
        rule.is_bad(), struct(*ARRIVAL_ORDER_COLS, rule.message().alias("message"))
    )
    return (
        records.withColumn("arrival_day", arrival_day())
        .groupBy(*_DELIVERY_KEYS)
        .agg(
            count("*").alias("records"),
            count_if(rule.is_bad()).alias("bad_records"),
            F.min(invalid_record).alias("first_bad"),
        )
        .select(
            *_DELIVERY_KEYS,
            "records",
            "bad_records",
            (col("bad_records") == 0).alias("accepted"),
            col("first_bad.seq").alias("first_bad_seq"),
            "first_bad.message",
        )
    )


def filter_accepted_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the records from deliveries that ``validate_deliveries`` accepted.

    A semi-join lets adaptive query execution split the skewed partition of a very large delivery.
    """
    accepted_df = deliveries.filter("accepted").select(*_DELIVERY_KEYS)
    with_day_df = records.withColumn("arrival_day", arrival_day())
    return join_on_keys(with_day_df, accepted_df, _DELIVERY_KEYS, "left_semi")
