"""Append-only tables with one folder per non-empty micro-batch.

Folders use Hive-style partition names, ``writer=<query id>/batch=<n>``, so any Parquet reader can
read a table and multiple queries, such as different versions of a job, can append to it.
``writer=<query id>-compacted/batch=<n>`` supersedes that writer's batches through ``n``.
"""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from keytally.session import estimate_size_bytes
from keytally.storage import (
    list_child_names,
    exists,
    make_folder,
    publish_once,
    rename,
    staging_folder,
)

_COMPACTED_SUFFIX = "-compacted"


def publish_rows(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options: str
) -> bool:
    """Atomically write ``rows`` to ``folder``. Return False if the folder already exists.

    Empty input creates no folder, except on the first write under the parent, which is published
    so that readers can infer the schema.
    """
    spark = rows.sparkSession
    parent = folder.rpartition("/")[0]
    observation = Observation()
    if exists(spark, folder):
        return False
    with staging_folder(spark, parent) as staging_dir:
        observed_df = rows.observe(observation, count("*").alias("rows"))
        observed_df.write.save(staging_dir, file_format, **options)
        if observation.get["rows"] or not exists(spark, f"{parent}/_has_schema"):
            rename(spark, staging_dir, folder)
            make_folder(spark, f"{parent}/_has_schema")
    return True


def append_once(
    rows: DataFrame,
    table: str,
    writer: str,
    batch_id: int,
    file_format: str = "parquet",
    **options: str,
) -> bool:
    """Idempotently append a writer's batch. Return False if it was already written."""
    folder = f"{table}/writer={writer}"
    if batch_id <= max(
        _list_batch_ids(rows.sparkSession, folder + _COMPACTED_SUFFIX), default=-1
    ):
        return False
    return publish_rows(rows, f"{folder}/batch={batch_id}", file_format, **options)


def read_appended(
    spark: SparkSession, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read every published row exactly once, even during a concurrent compaction."""
    folders = [
        folder
        for writer_dir in _list_writers(spark, table)
        for folder in _split_active_and_superseded(spark, writer_dir)[0]
    ]
    return (
        spark.read.format(file_format)
        .option("recursiveFileLookup", True)
        .load(folders or table)
    )


def is_compacted(rows: DataFrame) -> Column:
    """Return a column that is true for ``read_appended`` rows stored in a compacted folder."""
    path = rows.metadataColumn("_metadata")["file_path"]
    return path.rlike(rf"{_COMPACTED_SUFFIX}/batch=\d+/[^/]+$")


def compact(spark: SparkSession, table: str, *, file_bytes: int = 128 << 20) -> None:
    """Compact the batches of a Parquet table into files of about ``file_bytes``.

    Only batches added since the last compaction are read. Their folders are then moved to the
    table's hidden ``_replaced`` folder, which can be emptied once no reads are in progress. Readers
    other than ``read_appended`` should wait for the move to finish. If the move is interrupted,
    the next compaction completes it.
    """
    for writer_dir in _list_writers(spark, table):
        last_compacted_id = max(
            _list_batch_ids(spark, writer_dir + _COMPACTED_SUFFIX), default=-1
        )
        if new_ids := [
            batch_id
            for batch_id in _list_batch_ids(spark, writer_dir)
            if batch_id > last_compacted_id
        ]:
            folders = [f"{writer_dir}/batch={batch_id}" for batch_id in new_ids]
            df = spark.read.option("recursiveFileLookup", True).parquet(*folders)
            repartitioned_df = df.repartition(
                max(1, math.ceil(estimate_size_bytes(df) / file_bytes))
            )
            publish_once(
                spark,
                f"{writer_dir}{_COMPACTED_SUFFIX}/batch={max(new_ids)}",
                repartitioned_df.write.parquet,
            )
        archive_dir = f"{table}/_replaced/{writer_dir.rpartition('=')[2]}"
        for folder in _split_active_and_superseded(spark, writer_dir)[1]:
            make_folder(spark, archive_dir)
            rename(spark, folder, f"{archive_dir}/{folder.rpartition('=')[2]}")


def move_writer(spark: SparkSession, writer: str, table: str, other_table: str) -> None:
    """Move all of a writer's data, if any, from ``table`` to ``other_table``."""
    for name in (f"writer={writer}", f"writer={writer}{_COMPACTED_SUFFIX}"):
        if exists(spark, f"{table}/{name}"):
            make_folder(spark, other_table)
            rename(spark, f"{table}/{name}", f"{other_table}/{name}")


def _list_writers(spark: SparkSession, table: str) -> list[str]:
    names = (
        name for name in list_child_names(spark, table) if name.startswith("writer=")
    )
    return sorted({f"{table}/{name.removesuffix(_COMPACTED_SUFFIX)}" for name in names})


def _list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in list_child_names(spark, folder)]


def _split_active_and_superseded(
    spark: SparkSession, writer: str
) -> tuple[list[str], list[str]]:
    """Return a writer's active folders and those superseded by compaction."""
    last_compacted_id = max(
        _list_batch_ids(spark, writer + _COMPACTED_SUFFIX), default=None
    )
    if last_compacted_id is None:
        return [writer], []
    active = [writer + _COMPACTED_SUFFIX]
    superseded = []
    for batch_id in _list_batch_ids(spark, writer):
        (active if batch_id > last_compacted_id else superseded).append(
            f"{writer}/batch={batch_id}"
        )
    return active, superseded
