"""Flatten checkpoint metadata into a single table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from keytally.checkpoints.metadata import (
    flatten_field,
    non_null_elements,
    operator_bytes,
    explode_operators,
)
from keytally.functions.text import without_scheme
from keytally.operators.ranges import explode_range

_ITEM_FIELD_TYPES = {
    "subtask_index": "int",
    "item": "string",
    "state_bytes": "bigint",
    "file_name": "string",
    "location": "string",
    "key_group": "int",
}


def list_contents(checkpoints: DataFrame) -> DataFrame:
    """Return one row per ``item`` in each checkpoint, with nulls in columns that do not apply.

    Each operator produces an ``operator`` row with its ``state_bytes``. If that is nonzero, each
    subtask also produces ``sst`` rows for incremental state files, ``operator_file`` rows for
    non-keyed state files, a ``directory`` row per local state directory, and a ``key_group`` row
    per key group in that directory.
    """
    operators = explode_operators(checkpoints).withColumn(
        "size", operator_bytes(col("operator"))
    )
    subtasks = non_null_elements(when(col("size") != 0, col("operator.subtasks")))
    items = concat(
        array(_build_item_struct("operator", state_bytes=col("size"))),
        flatten(transform(subtasks, _build_file_and_folder_items)),
    )

    subtask = col("subtask")
    directory_handles = operators.withColumn("subtask", explode(subtasks)).select(
        "checkpoint_id",
        "operator_id",
        "subtask.subtask_index",
        inline(_filter_state_handles(subtask, "directory")),
    )
    key_groups = explode_range(
        directory_handles, col("first_group"), col("last_group"), "group"
    )
    key_group_item = _build_item_struct(
        "key_group", subtask_index=col("subtask_index"), key_group=col("group")
    )

    entries = operators.select(
        "checkpoint_id", "operator_id", explode(items).alias("entry")
    )
    entries = entries.union(
        key_groups.select("checkpoint_id", "operator_id", key_group_item)
    )
    return entries.select("checkpoint_id", "operator_id", "entry.*")


def find_unreadable_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return the checkpoints whose metadata could not be decoded."""
    return checkpoints.filter(col("operators").isNull()).drop("operators")


def _build_item_struct(item_type: str, **fields: Column) -> Column:
    values = (
        dict.fromkeys(_ITEM_FIELD_TYPES, lit(None)) | {"item": lit(item_type)} | fields
    )
    return struct(
        *(
            values[name].cast(data_type).alias(name)
            for name, data_type in _ITEM_FIELD_TYPES.items()
        )
    )


def _filter_state_handles(subtask: Column, kind: str) -> Column:
    return F.filter(
        non_null_elements(subtask["keyed_state"]), lambda handle: handle["kind"] == kind
    )


def _build_file_and_folder_items(subtask: Column) -> Column:
    index = subtask["subtask_index"]

    def build_sst_item(file: Column) -> Column:
        location = without_scheme(file["file_path"])
        return _build_item_struct(
            "sst", subtask_index=index, file_name=file["file_name"], location=location
        )

    def build_operator_file_item(path: Column) -> Column:
        return _build_item_struct(
            "operator_file", subtask_index=index, location=without_scheme(path)
        )

    def build_directory_item(handle: Column) -> Column:
        return _build_item_struct(
            "directory", subtask_index=index, location=handle["state_dir"]
        )

    return concat(
        transform(
            flatten_field(
                _filter_state_handles(subtask, "incremental"), "shared_files"
            ),
            build_sst_item,
        ),
        transform(
            non_null_elements(subtask["operator_files"]["file_path"]),
            build_operator_file_item,
        ),
        transform(_filter_state_handles(subtask, "directory"), build_directory_item),
    )
