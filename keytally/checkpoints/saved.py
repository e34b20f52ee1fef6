"""Read-only access to a stopped Spark job's checkpoint directory as DataFrames."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, from_json, when

from keytally.functions.records import KEY_COLS, is_record, coalesce_zero
from keytally.functions.text import without_scheme
from keytally.operators.joins import join_on_keys
from keytally.storage import list_child_names, exists, read_text
from keytally.streaming.carried import BatchStateStore, StateLayout
from keytally.streaming.timers import TIMER_STATE_LAYOUT

_SOURCE_LOG_SCHEMA = "path STRING, timestamp BIGINT, batchId BIGINT"
_COMPACT_SUFFIX = ".compact"
_NO_OFFSET = "-"


def get_last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the ID of the last fully committed micro-batch, or None if there is none."""
    if not exists(spark, f"{checkpoint}/metadata"):
        raise FileNotFoundError(f"{checkpoint} is not a checkpoint folder")
    commit_files = list_child_names(spark, f"{checkpoint}/commits")
    return max((int(name) for name in commit_files if name.isdigit()), default=None)


def has_uncommitted_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the job stopped mid-batch, in which case partial output may be visible."""
    last_batch_id = get_last_committed_batch(spark, checkpoint)
    return exists(
        spark,
        f"{checkpoint}/offsets/{0 if last_batch_id is None else last_batch_id + 1}",
    )


def read_query_id(spark: SparkSession, checkpoint: str) -> str:
    """Read the streaming query ID from the checkpoint metadata."""
    return json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each ``key`` with its checkpointed ``total`` and state partition (``shard``).

    Raises ValueError unless the state is grouped by ``key`` only and its first aggregate is a sum.
    """
    if not exists(spark, f"{checkpoint}/state"):
        raise ValueError(f"{checkpoint} holds no sum per key")
    state_df = spark.read.format("statestore").load(checkpoint)
    key_fields, value_fields = (
        state_df.schema[name].dataType.names for name in ("key", "value")
    )
    if key_fields != ["key"] or value_fields[0] != "sum":
        raise ValueError(
            f"{checkpoint} holds no sum per key, but {value_fields} per {key_fields}"
        )
    total = coalesce_zero("value.sum").alias("total")
    return state_df.select("key.key", total, col("partition_id").alias("shard"))


def load_carryover_state(
    spark: SparkSession, checkpoint: str, layout: StateLayout
) -> BatchStateStore:
    """Load the carryover state that the job would resume from."""
    batch_id = get_last_committed_batch(spark, checkpoint)
    return BatchStateStore(
        spark, checkpoint, 0 if batch_id is None else batch_id + 1, layout
    )


def pending_timers(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the timers that were not yet due, each with its key's checkpointed ``total``."""
    state_store = load_carryover_state(spark, checkpoint, TIMER_STATE_LAYOUT)
    pending_df = state_store.held().filter(col("due_ms") > state_store.clock_ms)
    timers_df = pending_df.select(
        "key", "timer_ms", col("due_ms").alias("fire_ms")
    ).distinct()
    totals_df = state_store.keyed().select("key", "total").hint("rebalance")
    return join_on_keys(timers_df, totals_df, KEY_COLS, "inner")


def committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return a job's committed input files: ``file_path``, ``modified_ms`` and ``batch_no``.

    Covers only the job's first source. ``batch_no`` counts the batches that read files from it.
    Spark logs a batch's files before running it, so only the commit shows which were processed.
    """
    log_lines_df = spark.read.text(_list_committed_source_logs(spark, checkpoint))
    entry = from_json("value", _SOURCE_LOG_SCHEMA)
    return log_lines_df.filter(col("value").startswith("{")).select(
        without_scheme(entry["path"]).alias("file_path"),
        entry["timestamp"].alias("modified_ms"),
        entry["batchId"].alias("batch_no"),
    )


def get_delivery_progress(
    input_df: DataFrame, checkpoint: str, delivery_col: str
) -> DataFrame:
    """Return the record count and commit status for each value of ``delivery_col``.

    ``input_df`` is a batch read of the job's input directory. ``batch_no`` is the batch that
    processed the delivery's last file, or null while any of its files is uncommitted.
    """
    file_path = without_scheme(input_df.metadataColumn("_metadata")["file_path"])
    file_counts_df = (
        input_df.filter(is_record())
        .groupBy(delivery_col, file_path.alias("file_path"))
        .count()
    )
    all_committed = bool_and(col("batch_no").isNotNull())
    return (
        file_counts_df.join(
            committed_files(input_df.sparkSession, checkpoint), "file_path", "left"
        )
        .groupBy(delivery_col)
        .agg(
            F.sum("count").alias("records"),
            all_committed.alias("committed"),
            when(all_committed, F.max("batch_no")).alias("batch_no"),
        )
    )


def _list_committed_source_logs(spark: SparkSession, checkpoint: str) -> list[str]:
    """List the source log files that together cover each committed input file exactly once."""
    batch_id = get_last_committed_batch(spark, checkpoint)
    if batch_id is None:
        return []
    offsets = read_text(spark, f"{checkpoint}/offsets/{batch_id}")
    _version, _metadata, source_offset, *_ = offsets.splitlines()
    if source_offset == _NO_OFFSET:
        return []

    log_dir = f"{checkpoint}/sources/0"
    log_files = {
        int(name.removesuffix(_COMPACT_SUFFIX)): name
        for name in list_child_names(spark, log_dir)
    }
    committed_ids = [
        log_id
        for log_id in log_files
        if log_id <= json.loads(source_offset)["logOffset"]
    ]
    # A compact file includes all earlier entries.
    last_compact_id = max(
        (n for n in committed_ids if log_files[n].endswith(_COMPACT_SUFFIX)), default=0
    )
    return [
        f"{log_dir}/{log_files[log_id]}"
        for log_id in committed_ids
        if log_id >= last_compact_id
    ]
