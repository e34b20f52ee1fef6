"""Streaming jobs that monitor a feed. Their tables include the current, incomplete hour or day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from keytally.functions.clock import WATERMARK_LAG_MS
from keytally.functions.rules import VALUE_RULE, ValidationRule
from keytally.operators.validation import validate_feed
from keytally.sinks.upsert import UpsertTable
from keytally.streaming.monitoring import HOT_SHARE, feed_health, hot_keys
from keytally.streaming.runner import upsert_stream
from keytally.streaming.settings import DEFAULT_SETTINGS, Settings


def watch_feed_health(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rule: ValidationRule = VALUE_RULE,
    lag_ms: int = WATERMARK_LAG_MS,
) -> None:
    """Maintain hourly counts of total, invalid, missing-timestamp, late and early records."""
    table = _get_health_table(feed.sparkSession, output)
    upsert_stream(
        feed_health(validate_feed(feed), rule, lag_ms), table, output, settings
    )


def read_feed_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics written by ``watch_feed_health``, one row per hour."""
    return _get_health_table(spark, output).read()


def watch_hot_keys(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    share: float = HOT_SHARE,
) -> None:
    """Track each day's hot keys. Memory use is independent of key cardinality."""
    table = _get_hot_keys_table(feed.sparkSession, output)
    upsert_stream(hot_keys(validate_feed(feed), share), table, output, settings)


def read_hot_keys(spark: SparkSession, output: str) -> DataFrame:
    """Read the results of ``watch_hot_keys``, one row per day and hot key."""
    daily_hot_keys = (
        _get_hot_keys_table(spark, output).read().select("*", inline("hot_keys"))
    )
    return daily_hot_keys.select(
        "arrival_day", "key", "day_records", "estimated_records"
    )


def _get_health_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/health", ("hour_start_ms",))


def _get_hot_keys_table(spark: SparkSession, output: str) -> UpsertTable:
    # Store one row per day so that an upsert also removes keys that are no longer hot.
    return UpsertTable(spark, f"{output}/hot_keys", ("arrival_day",))
