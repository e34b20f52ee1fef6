"""State lineage across job runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    when,
)

from keytally.checkpoints.metadata import (
    completion_order,
    has_operators,
    operator_bytes,
    explode_operators,
    keyed_state_files,
    external_files,
)
from keytally.functions.records import null_safe_sum
from keytally.operators.graphs import connected_components, find_roots
from keytally.operators.joins import join_aggregate
from keytally.storage import materialize, scratch_folder


def compare_restores(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each restored run's first checkpoint with its source checkpoint, per operator.

    ``status`` is ``kept``, ``rescaled``, ``added``, ``removed`` (the operator had no state) or
    ``state_lost``, which usually means that an upgrade changed an operator's id.
    """
    readable = checkpoints.filter(has_operators())
    first_checkpoints = readable.groupBy("run_id").agg(
        F.min(completion_order()).alias("first")
    )
    source_checkpoints = readable.select(col("checkpoint_id").alias("restored_from"))
    restores = runs.join(first_checkpoints, "run_id").join(
        source_checkpoints, "restored_from", "left_semi"
    )
    checkpoint_pair = array("restored_from", "first.checkpoint_id")
    exploded_pairs = restores.select(
        "run_id", posexplode(checkpoint_pair).alias("side", "checkpoint_id")
    )
    operators = (
        explode_operators(readable)
        .filter(col("operator_id").isNotNull())
        .select(
            "checkpoint_id",
            "operator_id",
            "operator.parallelism",
            operator_bytes(col("operator")).alias("size"),
        )
    )

    is_old = col("side") == 0
    parallelism = col("parallelism")
    old_parallelism = F.max(when(is_old, parallelism))
    new_parallelism = F.max(when(~is_old, parallelism))
    old_bytes = F.sum(when(is_old, col("size")))
    status = (
        when(bool_and(~is_old), "added")
        .when(bool_and(is_old), when(old_bytes == 0, "removed").otherwise("state_lost"))
        .when(old_parallelism != new_parallelism, "rescaled")
        .otherwise("kept")
    )
    return (
        exploded_pairs.join(operators, "checkpoint_id")
        .groupBy("run_id", "operator_id")
        .agg(
            status.alias("status"),
            old_parallelism.alias("old_parallelism"),
            new_parallelism.alias("new_parallelism"),
            old_bytes.alias("old_bytes"),
        )
    )


def trace_restore_lineage(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Trace each run's state back to its root run and count the restores between them.

    ``is_broken`` flags a lineage that ends at an unknown checkpoint or run, or contains a cycle.
    """
    parent_runs = checkpoints.join(runs, "run_id", "left_semi").select(
        col("checkpoint_id").alias("restored_from"), col("run_id").alias("parent")
    )
    is_restored = col("restored_from").isNotNull()
    restored_runs = runs.filter(is_restored)
    fresh_runs = runs.filter(~is_restored)
    nodes = restored_runs.join(parent_runs, "restored_from", "left").unionByName(
        fresh_runs, allowMissingColumns=True
    )
    roots = find_roots(nodes.select(col("run_id").alias("node"), "parent"))

    root_sources = restored_runs.select(col("run_id").alias("root"), "restored_from")
    return roots.join(root_sources, "root", "left").select(
        col("node").alias("run_id"),
        col("root").alias("root_run_id"),
        "depth",
        (col("root").isNull() | is_restored).alias("is_broken"),
    )


def group_runs_by_shared_files(checkpoints: DataFrame) -> DataFrame:
    """Group runs that share state files, directly or transitively, and compute group sizes.

    A group's checkpoints must be moved or deleted together. Runs sharing a file are linked only to
    the smallest ``run_id`` among them, so the edge count per file is linear rather than quadratic.
    """
    paths = array_distinct(external_files(keyed_state_files())["file_path"])
    file_refs = materialize(
        checkpoints.select(
            "run_id", explode_outer(paths).alias("file_path")
        ).distinct(),
        scratch_folder(checkpoints.sparkSession, "file-uses"),
    )
    min_run_by_file = (
        file_refs.dropna().groupBy("file_path").agg(F.min("run_id").alias("first_user"))
    )
    edges = join_aggregate(file_refs, min_run_by_file, "file_path").select(
        col("run_id").alias("a"), col("first_user").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "run_id")

    # Attribute each file to its smallest run_id so that it is counted once per group.
    file_counts = min_run_by_file.select(
        col("first_user").alias("run_id"), lit(1).alias("files")
    )
    members = (
        file_counts.unionByName(file_refs.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(null_safe_sum("files").alias("files"))
        .join(components, "run_id", "left")
        .withColumn("group_id", coalesce("component", "run_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_runs"), F.sum("files").alias("group_files")
    )
    return join_aggregate(members, group_sizes, "group_id").select(
        "run_id", *group_sizes.columns
    )
