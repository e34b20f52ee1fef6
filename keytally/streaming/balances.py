"""Per-record streaming results without shuffling all of a key's records to one task.

The stream is split into two branches. One is a standard streaming sum per key, which is partially
aggregated before the shuffle and kept in Spark's state store. The other passes records through. In
update mode, each micro-batch then contains its records and the *closing balance* of their keys.

``add_opening_balances`` converts each closing balance into an opening balance row that summarizes
the key's history. The batch operators can then compute correct results for the micro-batch, with
their usual handling of hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from keytally.functions.records import COPY_COL, KEY_COLS, is_record, null_safe_sum
from keytally.streaming.runner import MicroBatch

BALANCE_COL = "balance"


def closing_balances(
    df: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = KEY_COLS,
    amount: str = "value",
) -> DataFrame:
    """Compute the streaming sum of ``amount`` per key, along with any ``extra_aggs``."""
    return df.groupBy(*by).agg(null_safe_sum(amount).alias(BALANCE_COL), *extra_aggs)


def with_balances(records: DataFrame, balances: DataFrame) -> DataFrame:
    """Union the records with their per-key balances. Run the resulting stream in update mode."""
    tagged_df = records.withColumn(COPY_COL, spark_partition_id())
    return tagged_df.unionByName(balances, allowMissingColumns=True)


def opening_balance(amount: Column | str = "value") -> Column:
    """Return an aggregate for a key's opening balance: closing balance minus the batch total."""
    return F.max(BALANCE_COL) - null_safe_sum(amount)


def add_opening_balances(
    batch: MicroBatch,
    *extra_cols: str,
    by: Sequence[str] = KEY_COLS,
    amount: str = "value",
    leave_out: Column | None = None,
) -> DataFrame:
    """Return the batch's records plus one row per key with its opening balance in ``amount``.

    That row has null ``seq`` and ``arrival_ms``, so it sorts first. It copies ``extra_cols`` from
    the closing balance row. ``leave_out`` filters out records that the balances did not include.
    """
    batch.load()
    rows = batch.rows if leave_out is None else batch.rows.filter(~leave_out)
    extra_aggs = (
        F.max(when(~is_record(), col(name))).alias(name) for name in extra_cols
    )
    opening_df = rows.groupBy(*by).agg(
        opening_balance(amount).alias(amount), *extra_aggs
    )
    records = rows.filter(is_record()).drop(BALANCE_COL)
    return records.unionByName(batch.cache(opening_df), allowMissingColumns=True)
