"""Expand integer ranges into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from keytally.session import estimate_task_slots

_CHUNK_ROWS = 100_000


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` through ``last``, stored in ``output_col``.

    Null or reversed bounds produce no rows. Ranges are split into chunks and repartitioned across
    all tasks before they are exploded, so a very large range never lands in one array or one task.
    """
    first = first.cast("bigint")
    last = last.cast("bigint")
    chunk_start = col("_chunk_start")
    return (
        df.filter(first <= last)
        .withColumn("_chunk_start", explode(sequence(first, last, lit(_CHUNK_ROWS))))
        .repartition(estimate_task_slots(df.sparkSession))
        .withColumn(
            output_col,
            explode(sequence(chunk_start, least(chunk_start + _CHUNK_ROWS - 1, last))),
        )
        .drop("_chunk_start")
    )
