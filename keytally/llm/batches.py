"""Helpers for running numpy code over documents in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytally.llm.arrays import find_run_offsets
from keytally.session import register_pickle_by_value

# Intermediate arrays use tens of bytes per byte of text, and should fit in the CPU cache.
CHUNK_BYTES = 1 << 20

Columns = dict[str, np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def iter_chunk_slices(
    sizes: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``chunk_size`` plus one row."""
    offsets = find_run_offsets(
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // chunk_size
    )
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_size`` bytes of ``text``."""
    for batch in batches:
        for row_slice in iter_chunk_slices(pc.binary_length(batch["text"]), chunk_size):
            yield batch[row_slice]


def build_arrow_table(**columns: np.ndarray | pa.Array | pa.ChunkedArray) -> pa.Table:
    """Build an Arrow table from named columns."""
    return pa.table(columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column names to array-likes."""
    register_pickle_by_value()
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, result_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to arrays of texts, returning ``doc_id`` and the columns in ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            yield {"doc_id": chunk["doc_id"], **func(chunk["text"])}

    return map_batches(
        select_texts(docs), process_partition, f"doc_id BIGINT, {schema}"
    )
