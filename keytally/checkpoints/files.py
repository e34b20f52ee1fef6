"""Read-only reports on required, shared and orphaned checkpoint files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from keytally.checkpoints.metadata import (
    all_state_files,
    completion_order,
    explode_distinct_files,
    has_operators,
    keyed_state_files,
    external_files,
)
from keytally.functions.records import null_safe_sum
from keytally.operators.joins import join_aggregate
from keytally.operators.running import last_before, add_running_aggregates


def summarize_file_usage(checkpoints: DataFrame) -> DataFrame:
    """Return checkpoint and run counts and first and last use times per incremental state file."""
    usage_by_run = (
        explode_distinct_files(checkpoints, keyed_state_files("incremental"))
        .groupBy("file_path", "run_id")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            count("*").alias("checkpoints"),
            F.min("completed_ms").alias("first_used_ms"),
            F.max("completed_ms").alias("last_used_ms"),
        )
    )
    return usage_by_run.groupBy("file_path").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.sum("checkpoints").alias("checkpoints"),
        count("*").alias("runs"),
        F.min("first_used_ms").alias("first_used_ms"),
        F.max("last_used_ms").alias("last_used_ms"),
    )


def compute_upload_sizes(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each checkpoint's new and reused files and bytes, relative to its base checkpoint.

    The base is the run's previous checkpoint or, if there is none, the one it was restored from.
    """
    readable = checkpoints.filter(has_operators())
    with_previous_id = add_running_aggregates(
        readable.select("run_id", "completed_ms", "checkpoint_id"),
        ("completed_ms", "checkpoint_id"),
        {"previous_id": last_before(col("checkpoint_id"))},
        by=("run_id",),
    )
    with_base_id = with_previous_id.join(
        runs.select("run_id", "restored_from"), "run_id", "left"
    ).select(
        "checkpoint_id",
        coalesce("previous_id", "restored_from").alias("base_checkpoint_id"),
    )

    files = explode_distinct_files(readable, all_state_files())
    base_files = files.select(
        col("checkpoint_id").alias("base_checkpoint_id"),
        "file_path",
        lit(True).alias("in_base"),
    )
    joined = with_base_id.join(files, "checkpoint_id", "left").join(
        base_files, ["base_checkpoint_id", "file_path"], "left"
    )
    is_reused = col("in_base").isNotNull()
    is_new = col("file_path").isNotNull() & ~is_reused
    return joined.groupBy("checkpoint_id", "base_checkpoint_id").agg(
        count_if(is_new).alias("new_files"),
        null_safe_sum(when(is_new, col("size_bytes"))).alias("new_bytes"),
        count_if(is_reused).alias("reused_files"),
        null_safe_sum(when(is_reused, col("size_bytes"))).alias("reused_bytes"),
    )


def get_retained_checkpoints(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the ``checkpoint_id`` of every checkpoint to retain.

    Retains each run's latest checkpoint, unless the run is known to have ended with retention
    disabled, and any checkpoint that an active run was restored from.
    """
    is_running = col("ended_ms").isNull()
    ended_without_retention = runs.filter(~is_running & ~col("keep_checkpoints"))
    latest = (
        checkpoints.filter(has_operators())
        .groupBy("run_id")
        .agg(F.max(completion_order()).alias("latest"))
        .join(ended_without_retention, "run_id", "left_anti")
        .select("latest.checkpoint_id")
    )
    return latest.union(
        runs.filter(is_running).select("restored_from").dropna()
    ).distinct()


def find_orphan_files(
    checkpoints: DataFrame, runs: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the files in a storage ``listing`` that no retained checkpoint references.

    ``reason`` is ``expired`` if another checkpoint references the file, otherwise ``unreferenced``.
    """
    retained = get_retained_checkpoints(checkpoints, runs).withColumn(
        "is_needed", lit(True)
    )
    # Join before exploding the arrays so that only one row per checkpoint is shuffled.
    file_refs = (
        checkpoints.select(
            "checkpoint_id",
            external_files(all_state_files())["file_path"].alias("paths"),
        )
        .join(retained, "checkpoint_id", "left")
        .select(
            explode(array_distinct("paths")).alias("file_path"),
            col("is_needed").isNotNull().alias("is_needed"),
        )
    )
    listed_files = listing.withColumn("is_listed", lit(True))
    files = (
        listed_files.unionByName(file_refs, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_listed", "is_needed", "size_bytes", "modified_ms")
            )
        )
    )
    is_needed = col("is_needed")
    reason = when(is_needed.isNull(), "unreferenced").when(~is_needed, "expired")
    orphans = files.filter(col("is_listed") & reason.isNotNull())
    return orphans.select(
        "file_path", reason.alias("reason"), "size_bytes", "modified_ms"
    )


def find_damaged_files(checkpoints: DataFrame, listing: DataFrame) -> DataFrame:
    """Return referenced files that are missing from a storage ``listing`` or have the wrong size.

    Returns one row per checkpoint, path and expected size. ``problem`` is ``missing`` or
    ``wrong_size``. A null size on either side matches any size.
    """
    file_refs = checkpoints.select(
        "checkpoint_id", "run_id", inline(external_files(all_state_files()))
    )
    listed_sizes = listing.select("file_path", "size_bytes").distinct()
    listed_paths = listing.groupBy("file_path").agg(
        bool_or(col("size_bytes").isNull()).alias("matches_any_size")
    )
    unmatched = join_aggregate(
        file_refs, listed_sizes, ["file_path", "size_bytes"], "left_anti"
    )
    matches_any_size = col("matches_any_size")
    problem = when(matches_any_size.isNull(), "missing").when(
        col("size_bytes").isNotNull() & ~matches_any_size, "wrong_size"
    )
    return (
        join_aggregate(unmatched, listed_paths, "file_path", "left")
        .filter(problem.isNotNull())
        .select(
            "checkpoint_id",
            "run_id",
            "file_path",
            "size_bytes",
            problem.alias("problem"),
        )
        .distinct()
    )


def get_latest_restorable_checkpoints(
    checkpoints: DataFrame, runs: DataFrame, listing: DataFrame
) -> DataFrame:
    """For each job, count the checkpoints with all files intact and return the latest one."""
    damaged_ids = (
        find_damaged_files(checkpoints, listing).select("checkpoint_id").distinct()
    )
    checkpoint_status = checkpoints.select(
        "checkpoint_id", "run_id", "completed_ms", has_operators().alias("is_readable")
    ).join(damaged_ids.withColumn("is_damaged", lit(True)), "checkpoint_id", "left")

    is_restorable = col("is_readable") & col("is_damaged").isNull()
    candidate = when(is_restorable, struct("completed_ms", "checkpoint_id", "run_id"))
    run_stats = checkpoint_status.groupBy("run_id").agg(
        count("*").alias("checkpoints"),
        count_if(is_restorable).alias("restorable"),
        F.max(candidate).alias("latest"),
    )
    job_stats = (
        runs.filter(col("job_name").isNotNull())
        .join(run_stats, "run_id", "left")
        .groupBy("job_name")
        .agg(
            null_safe_sum("checkpoints").alias("checkpoints"),
            null_safe_sum("restorable").alias("restorable_checkpoints"),
            F.max("latest").alias("latest"),
        )
    )
    latest_cols = ("latest.checkpoint_id", "latest.run_id", "latest.completed_ms")
    return job_stats.select(
        "job_name", "checkpoints", "restorable_checkpoints", *latest_cols
    )
