"""Null-safe and skew-tolerant join helpers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    conditions = (
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, allowing skewed partitions to be split.

    Adaptive query execution only splits a skewed join if both sides come directly from the join's
    own shuffle. An aggregate already partitioned by the key would skip it, so rebalance it first.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)
