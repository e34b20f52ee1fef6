"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keytally.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
_SPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """Flat arrays of word hashes and byte lengths, with offsets delimiting each text's words."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ngrams(self, n: int, keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes and the offsets delimiting each text's n-grams.

        With ``keep_short``, a text with fewer than ``n`` words yields one n-gram of all its words.
        """
        row_indices = np.arange(len(self.counts))
        starts = self.offsets[:-1] + n * row_indices
        padded = np.zeros(
            len(self.hashes) + n * (len(row_indices) + 1), dtype=np.uint64
        )
        padded[expand_ranges(starts, self.counts)] = self.hashes
        hashes = padded[:-n].copy()
        for shift in range(1, n):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[shift : shift - n]
        ngram_counts = np.maximum(self.counts - n + 1, int(keep_short))
        return mix64(hashes[expand_ranges(starts, ngram_counts)]), lengths_to_offsets(
            ngram_counts
        )


def sliding_uint64_values(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by mixing its 8-byte blocks with their positions and summing the results."""
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    span_indices = offsets_to_row_indices(offsets)
    byte_offsets = (np.arange(len(span_indices)) - offsets[span_indices]) << 3
    remaining_bytes = (lengths[span_indices] - byte_offsets).astype(np.uint64)
    blocks = sliding_uint64_values(data)[starts[span_indices] + byte_offsets]
    blocks <<= (np.uint64(8) - np.minimum(remaining_bytes, np.uint64(8))) << np.uint64(
        3
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes * GOLDEN_RATIO_64), offsets[:-1]
    )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words, defined as maximal runs of bytes not in ``separators``."""
    data, text_offsets = flatten_bytes(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), dtype=bool)
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(
        hash_spans(data, starts, lengths),
        lengths,
        np.searchsorted(starts, text_offsets),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, ignoring formatting differences."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return split_words(normalized, _SPACE_AND_PUNCTUATION)


def count_prior_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element within its row."""
    keys = hashes + offsets_to_row_indices(offsets).astype(np.uint64) * GOLDEN_RATIO_64
    sorted_keys = np.sort(keys)
    is_duplicate = pc.is_in(
        pa.array(keys), pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    dup_indices = np.flatnonzero(is_duplicate.to_numpy(zero_copy_only=False))
    dup_indices = dup_indices[np.argsort(keys[dup_indices], kind="stable")]
    run_offsets = find_run_offsets(keys[dup_indices])
    counts = np.zeros(len(hashes), dtype=np.int64)
    counts[dup_indices] = np.arange(len(dup_indices)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    return counts
