"""Reconstruct the restart history of counter sources from their records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from keytally.operators.running import last_before, add_running_aggregates, sum_so_far


def split_counter_attempts(counters: DataFrame) -> DataFrame:
    """Sessionize each source's records into attempts, delimited by counter restarts.

    A non-increasing value indicates a restart. ``missing_values`` counts the values skipped within
    an attempt, which are lost records. ``is_crash_loop`` flags an attempt that ended on the same
    value as the previous attempt. Rows are deduplicated, and incomplete rows are dropped.
    """
    valid_records = counters.select("seq", "key", "value", "ts_ms").dropna()
    previous_value = col("previous_value")
    is_restart = previous_value.isNull() | (col("value") <= previous_value)
    with_attempt = add_running_aggregates(
        valid_records.distinct(),
        ("ts_ms", "seq"),
        {"previous_value": last_before(col("value"))},
        {"attempt": sum_so_far(is_restart.cast("int"))},
        sample_from=valid_records,
    )
    # Values strictly increase within an attempt, so min and max give the first and last values.
    attempts = with_attempt.groupBy("key", "attempt").agg(
        F.min("ts_ms").alias("started_ms"),
        F.min("value").alias("start_value"),
        F.max("value").alias("end_value"),
        count("*").alias("records"),
        F.max(when(is_restart, previous_value)).alias("previous_end"),
    )
    expected_count = col("end_value").cast("bigint") - col("start_value") + 1
    return attempts.withColumns(
        {
            "missing_values": expected_count - col("records"),
            "is_crash_loop": col("end_value").eqNullSafe(col("previous_end")),
        }
    ).drop("previous_end")
