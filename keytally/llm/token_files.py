"""Store token ids in flat binary files that a training data loader can memory-map.

A token folder contains shards, whose names sort in ``doc_id`` order, and a manifest:

- ``NAME.bin``: the token ids of consecutive documents, as 2-byte little-endian unsigned integers
  (4-byte if the vocabulary requires it);
- ``NAME.idx``: the magic bytes ``KTEF``, one byte for the integer width, and two Elias-Fano
  sequences: the documents' token offsets and their ``doc_id`` values;
- ``manifest``: a Parquet table of ``shard``, ``first_doc_id``, ``last_doc_id``, ``n_docs``,
  ``n_tokens`` and ``start`` (the token count of all preceding shards). It is written last.
"""

import io
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from keytally.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from keytally.llm.batches import (
    Columns,
    iter_chunk_slices,
    map_batches,
    iter_text_chunks,
    select_texts,
)
from keytally.llm.elias_fano import EliasFano
from keytally.llm.tables import materialize_step
from keytally.llm.text_encoder import TextEncoder, splits_at_spaces
from keytally.llm.word_cache import LOOKUP_BYTES
from keytally.session import get_shuffle_partitions
from keytally.storage import exists, make_folder, qualify_path

_INDEX_MAGIC = b"KTEF"
_SHARD_SCHEMA = "shard STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@[]"))


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it on success. Task retries rewrite identical bytes."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    filesystem.move(temp_path, f"{path}/{name}")


def _write_shard(
    folder: str, name: str, chunks: Iterator[tuple[np.ndarray, ...]], shard_tokens: int
) -> Columns:
    """Fill one shard from ``(doc_ids, lengths, token_ids)`` chunks and return its metadata."""
    doc_id_parts = []
    length_parts = []
    tokens_written = 0
    with _open_atomic_output(folder, f"{name}.bin") as sink:
        for doc_ids, lengths, token_ids in chunks:
            sink.write(token_ids.tobytes())
            doc_id_parts.append(doc_ids)
            length_parts.append(lengths)
            tokens_written += len(token_ids)
            if tokens_written >= shard_tokens:
                break
    doc_ids = np.concatenate(doc_id_parts)
    boundaries = lengths_to_offsets(np.concatenate(length_parts))
    with _open_atomic_output(folder, f"{name}.idx") as sink:
        sink.write(_INDEX_MAGIC + bytes([token_ids.itemsize]))
        sink.write(
            EliasFano.encode(boundaries).to_bytes()
            + EliasFano.encode(doc_ids).to_bytes()
        )
    return {
        "shard": [name],
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
        "n_docs": [len(doc_ids)],
        "n_tokens": [tokens_written],
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` to a new folder and return the manifest.

    A null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all written,
    ordered by text. Rows with a null ``doc_id`` cannot be ordered and are dropped. A shard is
    closed after the chunk that brings it to ``shard_tokens``, and documents never span shards.
    Executors write through ``pyarrow.fs``, so ``folder`` may be a shared mount, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_encode_by_words = splits_at_spaces(tokenizer_json)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    make_folder(spark, folder)
    folder = qualify_path(spark, folder)

    def encode_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        encoder = TextEncoder(tokenizer_json)
        encode = encoder.by_words if can_encode_by_words else encoder.whole
        for chunk in iter_text_chunks(batches, min(LOOKUP_BYTES, shard_tokens)):
            token_ids, offsets = flatten_lists(encode(chunk["text"]))
            terminated_ids = np.insert(
                token_ids.astype(token_dtype), offsets[1:], end_id
            )
            yield chunk["doc_id"].to_numpy().copy(), np.diff(
                offsets
            ) + 1, terminated_ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = encode_chunks(batches)
        for shard_index, first_chunk in enumerate(chunks):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}"
            yield _write_shard(folder, name, chain([first_chunk], chunks), shard_tokens)

    sorted_docs = (
        select_texts(docs)
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # The unpartitioned window is safe because it only processes one small row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest = map_batches(sorted_docs, write_partition, _SHARD_SCHEMA).withColumn(
        "start", start_offset
    )
    return materialize_step(manifest, f"{folder}/manifest")


class TokenShard:
    """Random-access reader for one shard. Only the compressed index is held in memory."""

    def __init__(self, folder: str, name: str) -> None:
        self._files, self._path = _resolve_filesystem(f"{folder}/{name}")
        with self._files.open_input_stream(f"{self._path}.idx") as source:
            index = io.BytesIO(source.read())
        if index.read(len(_INDEX_MAGIC)) != _INDEX_MAGIC:
            raise ValueError(f"{self._path}.idx is not a token index")
        self._width = index.read(1)[0]
        self.boundaries = EliasFano.read(index)
        self.doc_ids = EliasFano.read(index)

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, end)``."""
        with self._files.open_input_file(f"{self._path}.bin") as source:
            data = source.read_at((end - start) * self._width, start * self._width)
        if len(data) != (end - start) * self._width:
            raise ValueError(f"{self._path}.bin is shorter than its index says")
        return np.frombuffer(data, dtype=f"<u{self._width}")

    def ids_of(self, doc_id: int) -> np.ndarray:
        """Read one document's token ids. Raises KeyError if the document is not in this shard."""
        doc_index = bisect_left(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.ids_between(
            self.boundaries[doc_index], self.boundaries[doc_index + 1]
        )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in a token folder.

    ``start`` is the document's global token offset. ``ids`` is an array column or, if ``packed``
    is set, a binary column of little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)
    to_arrow_array = binary_array if packed else list_array

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(folder, manifest_row["shard"])
            boundaries = shard.boundaries.select(np.arange(len(shard.boundaries)))
            for doc_slice in iter_chunk_slices(pa.array(np.diff(boundaries))):
                offsets = boundaries[doc_slice.start : doc_slice.stop + 1]
                token_ids = shard.ids_between(int(offsets[0]), int(offsets[-1]))
                yield {
                    "doc_id": shard.doc_ids.select(
                        np.arange(doc_slice.start, doc_slice.stop)
                    ),
                    "start": offsets[:-1] + manifest_row["start"],
                    "n_tokens": np.diff(offsets),
                    "ids": to_arrow_array(
                        token_ids.astype("<i4"), offsets - offsets[0]
                    ),
                }

    manifest = spark.read.schema("shard STRING, start BIGINT").parquet(
        f"{folder}/manifest"
    )
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark)),
        read_shards,
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}",
    )
