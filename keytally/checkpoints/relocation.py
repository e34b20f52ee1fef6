"""Rewrite checkpoint metadata for a storage migration. No files are copied or deleted."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    sort_array,
    substr,
    transform,
    when,
)

from keytally.checkpoints.metadata import (
    all_state_files,
    flatten_field,
    non_null_elements,
    explode_operators,
)
from keytally.operators.joins import join_aggregate


def replace_path_root(path: Column, old_root: str, new_root: str) -> Column:
    """Replace the ``old_root`` prefix with ``new_root``. The path must start with ``old_root``."""
    return concat(lit(new_root), substr(path, lit(len(old_root) + 1)))


def list_paths_under_root(
    checkpoints: DataFrame, listing: DataFrame, root: str
) -> DataFrame:
    """List each checkpoint's distinct ``file_path`` under ``root``, with an ``is_stored`` flag."""
    paths = array_distinct(
        F.filter(all_state_files()["file_path"], lambda path: path.startswith(root))
    )
    file_refs = checkpoints.select("checkpoint_id", explode(paths).alias("file_path"))
    listed_paths = (
        listing.filter(col("file_path").startswith(root)).select("file_path").distinct()
    )
    joined = join_aggregate(
        file_refs, listed_paths.withColumn("is_stored", lit(True)), "file_path", "left"
    )
    return joined.fillna({"is_stored": False})


def find_unrelocatable_checkpoints(paths: DataFrame) -> DataFrame:
    """Return checkpoints with ``missing_paths``, given the output of ``list_paths_under_root``."""
    missing = paths.filter("NOT is_stored").groupBy("checkpoint_id")
    return missing.agg(sort_array(collect_list("file_path")).alias("missing_paths"))


def _relocation_action(path: Column, old_root: str) -> Column:
    return (
        when(path.isNull(), "inline")
        .when(~path.startswith(old_root), "elsewhere")
        .when(array_contains("missing_paths", path), "missing")
        .otherwise("moved")
    )


def _relocated_path(path: Column, old_root: str, new_root: str) -> Column:
    is_moved = _relocation_action(path, old_root) == "moved"
    return when(is_moved, replace_path_root(path, old_root, new_root)).otherwise(path)


def _transform_array_field(
    field: str, transform_fn: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    """Return a function that maps ``transform_fn`` over a struct's array ``field``."""
    return lambda struct: struct.withField(
        field, transform(struct[field], transform_fn)
    )


def rewrite_metadata_paths(
    checkpoints: DataFrame, unrelocatable: DataFrame, old_root: str, new_root: str
) -> DataFrame:
    """Return the metadata with the path of every relocatable file rewritten to ``new_root``.

    Only the small set of missing paths is joined to the checkpoints; the rest is done per row.
    """

    def rewrite_file(file: Column) -> Column:
        return file.withField(
            "file_path", _relocated_path(file["file_path"], old_root, new_root)
        )

    def rewrite_subtask(subtask: Column) -> Column:
        handles = transform(
            subtask["keyed_state"], _transform_array_field("shared_files", rewrite_file)
        )
        return _transform_array_field("operator_files", rewrite_file)(
            subtask
        ).withField("keyed_state", handles)

    operators = transform(
        "operators", _transform_array_field("subtasks", rewrite_subtask)
    )
    with_missing_paths = checkpoints.join(unrelocatable, "checkpoint_id", "left")
    return with_missing_paths.withColumn("operators", operators).select(
        *checkpoints.columns
    )


def list_relocated_files(
    checkpoints: DataFrame, unrelocatable: DataFrame, old_root: str, new_root: str
) -> DataFrame:
    """List every file entry as output by ``rewrite_metadata_paths``, with the ``action`` taken."""
    subtask = explode(non_null_elements(col("operator.subtasks"))).alias("subtask")
    files = concat(
        flatten_field(col("subtask.keyed_state"), "shared_files"),
        non_null_elements(col("subtask.operator_files")),
    )
    path = col("file_path")
    return (
        explode_operators(checkpoints)
        .select("checkpoint_id", "operator_id", subtask)
        .select("checkpoint_id", "operator_id", "subtask.subtask_index", inline(files))
        .join(unrelocatable, "checkpoint_id", "left")
        .withColumns(
            {
                "file_path": _relocated_path(path, old_root, new_root),
                "action": _relocation_action(path, old_root),
            }
        )
        .drop("missing_paths")
    )
