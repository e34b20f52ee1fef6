"""Document encoding and decoding that matches the SentencePiece library's output.

No shuffle is required. Each task splits its texts into words, encodes uncached words with
``PieceModel``, and concatenates the per-word token ids for each text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from keytally.llm.arrays import (
    binary_array,
    flatten_bytes,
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
from keytally.llm.piece_model import SPACE_MARK, PieceModel
from keytally.llm.word_cache import LOOKUP_BYTES, WordCache


def encode_texts(texts: pa.Array, model: PieceModel, cache: WordCache) -> pa.Array:
    """Encode each text as token ids, wrapped in BOS and EOS tokens."""
    data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    lengths = np.diff(offsets)
    data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
    is_space = data == ord(" ")
    word_boundaries = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    offsets = lengths_to_offsets(lengths + (lengths > 0))
    ids, offsets = flatten_lists(
        cache.encode(data, offsets, word_boundaries, model.encode_words)
    )
    special_ids = np.tile([model.begin_id, model.end_id], len(texts))
    wrapped_ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], special_ids)
    return list_array(wrapped_ids, lengths_to_offsets(np.diff(offsets) + 2))


def encode_documents(
    docs: DataFrame, model: PieceModel, *, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``ids``.

    A null or empty text yields only the BOS and EOS ids.
    ``ids`` is an array or, with ``packed``, a binary of little-endian unsigned 32-bit integers.
    ``decoded`` adds a column of the same name containing the text decoded from the ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cache = WordCache()
        for chunk in iter_text_chunks(batches, LOOKUP_BYTES):
            ids = encode_texts(chunk["text"], model, cache)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": ids.value_lengths(),
                "ids": binary_array(*flatten_lists(ids)) if packed else ids,
            }
            yield columns | {"decoded": model.decode(ids)} if decoded else columns

    schema = (
        f"doc_id BIGINT, n_tokens BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    )
    return map_batches(
        select_texts(docs), encode, f"{schema}, decoded STRING" if decoded else schema
    )


def decode_documents(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each ``ids`` array, returning ``doc_id`` and ``text``.

    A null array yields an empty text, null ids are skipped, and an out-of-range id fails the job.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["ids"].value_lengths()):
                yield {
                    "doc_id": batch["doc_id"][rows],
                    "text": model.decode(batch["ids"][rows]),
                }

    id_lists = tokens.select(
        col("doc_id").cast("bigint"), array_compact("ids").alias("ids")
    )
    return map_batches(id_lists, decode, "doc_id BIGINT, text STRING")
