"""Per-key totals over stored records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from keytally.functions.records import KEY_COLS, get_arrival_order_cols, null_safe_sum
from keytally.operators.running import first_so_far, add_running_aggregates, sum_so_far


def keyed_totals(records: DataFrame) -> DataFrame:
    """Return the ``records`` count and ``total`` per key. Also supports streaming input."""
    return records.groupBy("key").agg(
        count("*").alias("records"), null_safe_sum().alias("total")
    )


def running_totals(
    records: DataFrame, by: Sequence[str] = KEY_COLS, amount: str = "value"
) -> DataFrame:
    """Add ``total``: the key's running sum in arrival order."""
    return add_running_aggregates(
        records,
        get_arrival_order_cols(records),
        {"total": sum_so_far(col(amount))},
        by=by,
    )


def rolling_sums(records: DataFrame) -> DataFrame:
    """Replace ``value`` with the key's running sum and ``ts_ms`` with the key's first event time.

    The first event time comes from the first record to arrive, even if it is null.
    """
    aggregates = {
        "value": sum_so_far(col("value")),
        "first": first_so_far(struct("ts_ms")),
    }
    aggregated_df = add_running_aggregates(
        records, get_arrival_order_cols(records), aggregates
    )
    return aggregated_df.withColumn("ts_ms", col("first.ts_ms")).drop("first")
