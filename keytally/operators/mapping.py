"""Apply a user-defined Python function to each record, producing one output row per input row."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from keytally.session import register_pickle_by_value

RecordFunction = Callable[[Mapping[str, Any]], Mapping[str, Any]]


def map_records(
    records: DataFrame,
    func: RecordFunction,
    result_schema: str,
    passthrough_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Map each batch or streaming record to ``passthrough_cols``, the result fields and ``error``.

    ``func`` takes a record as a dict and returns a dict of the fields in ``result_schema``.
    If it raises or its result does not match the schema, ``error`` holds the message and the
    result fields are null. Other records are unaffected. Prefer column expressions where
    possible, as they are much faster.
    """
    register_pickle_by_value()
    result_type = StructType.fromDDL(result_schema)
    arrow_type = to_arrow_type(result_type)
    passthrough_fields = [records.schema[name] for name in passthrough_cols]
    schema = StructType(
        [*passthrough_fields, *result_type.fields, StructField("error", StringType())]
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, errors = _map_batch(func, batch.to_pylist(), arrow_type)
            columns = [
                *(batch[name] for name in passthrough_cols),
                *results.flatten(),
                errors,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return records.mapInArrow(map_partition, schema)


def _map_batch(
    func: RecordFunction, records: list[dict], result_type: pa.StructType
) -> tuple[pa.StructArray, pa.StringArray]:
    results, errors = _map_capturing_errors(func, records)
    try:
        result_array = pa.array(results, result_type)
    except (pa.ArrowException, ArithmeticError, TypeError, ValueError):
        # At least one result does not match the schema; convert row by row to isolate the failures.
        results, schema_errors = _map_capturing_errors(
            lambda row: pa.scalar(row, result_type).as_py(), results
        )
        errors = [
            error or schema_error for error, schema_error in zip(errors, schema_errors)
        ]
        result_array = pa.array(results, result_type)
    return result_array, pa.array(errors, pa.string())


def _map_capturing_errors(func: Callable, items: list) -> tuple[list, list[str | None]]:
    """Apply ``func`` to each item; return results (None on failure) and errors (None on success)."""
    results = [None] * len(items)
    errors = [None] * len(items)
    for index, item in enumerate(items):
        try:
            results[index] = func(item)
        except Exception as error:
            errors[index] = str(error) or type(error).__name__
    return results, errors
