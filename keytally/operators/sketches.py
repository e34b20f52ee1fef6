"""Build one sketch per group using two-stage aggregation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

_FAN_IN = 1_024


def build_sketches_by(
    df: DataFrame, group_col: str, sketch_agg: Column, merge_fn: Callable[[str], Column]
) -> DataFrame:
    """Return the ``records`` count and a ``sketch`` for each value of ``group_col``.

    Every task shuffles one sketch per group. With hundreds of thousands of tasks, that is too
    many for a single task to merge, so they are merged in two stages.
    """
    return (
        df.withColumn("_branch", spark_partition_id() % _FAN_IN)
        .groupBy(group_col, "_branch")
        .agg(count("*").alias("records"), sketch_agg.alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("records").alias("records"), merge_fn("sketch").alias("sketch"))
    )
