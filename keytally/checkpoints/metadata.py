"""Helpers for traversing decoded metadata: checkpoint > operator > subtask > state handle > file.

Null arrays are treated as empty, null elements are skipped and null sizes count as 0. Each
checkpoint is a single row, so none of these operations requires a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from keytally.functions.records import coalesce_zero


def non_null_elements(items: Column) -> Column:
    """Return an array's non-null elements, or an empty array if the input is null."""
    return array_compact(coalesce(items, array()))


def flatten_field(structs: Column, field: str) -> Column:
    """Flatten the array ``field`` of every struct in ``structs`` into a single array."""
    return array_compact(flatten(non_null_elements(structs[field])))


def sum_array(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the elements of an array."""
    zero = lit(0).cast("bigint")
    return coalesce_zero(
        aggregate(items, zero, lambda acc, item: acc + coalesce_zero(value_fn(item)))
    )


def total_file_bytes(files: Column) -> Column:
    """Return the total size of an array of files."""
    return sum_array(files, lambda file: file["size_bytes"])


def keyed_state_bytes(subtask: Column) -> Column:
    """Return the size of a subtask's keyed state."""
    return sum_array(
        subtask["keyed_state"],
        lambda handle: coalesce_zero(handle["own_bytes"])
        + total_file_bytes(handle["shared_files"]),
    )


def subtask_bytes(subtask: Column) -> Column:
    """Return a subtask's total state size."""
    return keyed_state_bytes(subtask) + total_file_bytes(subtask["operator_files"])


def operator_bytes(operator: Column) -> Column:
    """Return an operator's total state size."""
    return sum_array(operator["subtasks"], subtask_bytes)


def has_operators() -> Column:
    """Return whether a checkpoint's metadata is readable and contains at least one operator."""
    # Reference a single small field so that the scan can prune the other nested columns.
    return coalesce(array_size("operators.parallelism") > 0, lit(False))


def completion_order() -> Column:
    """Return a sort key that orders checkpoints from oldest to newest."""
    return struct("completed_ms", "checkpoint_id")


def explode_operators(checkpoints: DataFrame) -> DataFrame:
    """Return a row per operator: ``checkpoint_id``, ``operator_id`` and the ``operator`` struct."""
    operator = explode(non_null_elements(col("operators"))).alias("operator")
    exploded = checkpoints.select("checkpoint_id", operator)
    return exploded.select("checkpoint_id", "operator.operator_id", "operator")


def keyed_state_files(kind: str | None = None) -> Column:
    """Return a checkpoint's keyed state files, optionally filtered by handle ``kind``."""
    handles = flatten_field(flatten_field(col("operators"), "subtasks"), "keyed_state")
    if kind is not None:
        handles = F.filter(handles, lambda handle: handle["kind"] == kind)
    return flatten_field(handles, "shared_files")


def all_state_files() -> Column:
    """Return a checkpoint's keyed and non-keyed state files."""
    subtasks = flatten_field(col("operators"), "subtasks")
    return concat(keyed_state_files(), flatten_field(subtasks, "operator_files"))


def external_files(files: Column) -> Column:
    """Return ``file_path`` and ``size_bytes`` for files that are not inlined in the metadata."""
    return transform(
        F.filter(files, lambda file: file["file_path"].isNotNull()),
        lambda file: file.dropFields("file_name"),
    )


def explode_distinct_files(checkpoints: DataFrame, files: Column) -> DataFrame:
    """Explode ``files`` to one row per checkpoint and ``file_path``, keeping the largest size."""
    columns = ("checkpoint_id", "run_id", "completed_ms")
    sorted_files = sort_array(external_files(files), asc=False).alias("files")

    def is_first_for_path(file: Column, index: Column) -> Column:
        return ~file["file_path"].eqNullSafe(get("files", index - 1)["file_path"])

    with_sorted_files = checkpoints.select(*columns, sorted_files)
    return with_sorted_files.select(
        *columns, inline(F.filter("files", is_first_for_path))
    )
