"""Vectorized text statistics computed over batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keytally.llm.arrays import (
    GOLDEN_RATIO_64,
    span_coverage_mask,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from keytally.llm.words import WHITESPACE, Words

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "newline",
    "stop",
    "punctuation",
    "symbol",
    "other",
)

# Lookup precedence: exact character, then Unicode category, then the category's first letter.
_CLASS_BY_CHAR = {
    **dict.fromkeys(WHITESPACE.decode(), "space"),
    **dict.fromkeys("#*$%&|<>", "symbol"),
    **dict.fromkeys(".,", "stop"),
    "\n": "newline",
}
_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}


def _get_char_class_index(char: str) -> int:
    category = unicodedata.category(char)
    default_class = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(_CLASS_BY_CHAR.get(char, default_class))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum a flat integer or boolean array within each row defined by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of ``CHARACTER_CLASSES``, returning one row per text."""
    joined_text = flatten_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), dtype="<u4")
    unique_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, dtype=np.uint8)
    class_lookup[unique_points] = [
        _get_char_class_index(chr(point)) for point in unique_points
    ]
    n_classes = len(CHARACTER_CLASSES)
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, pc.utf8_length(texts).to_numpy()
    )
    bin_indices += class_lookup[code_points]
    return np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = pc.dictionary_encode(lines.flatten().filter(has_word)).indices.to_numpy()
    counts = np.bincount(text_ids, minlength=len(texts))
    return counts, counts - np.bincount(
        np.unique(text_ids << 32 | line_ids) >> 32, minlength=len(texts)
    )


def count_occurrences_in_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each element of a flat hash array occurs within its row."""
    keys = hashes + offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_RATIO_64
    sort_order = np.argsort(keys)
    run_lengths = np.diff(find_run_offsets(keys[sort_order]))
    counts = np.empty(len(keys), dtype=np.int64)
    counts[sort_order] = np.repeat(run_lengths, run_lengths)
    return counts


def count_repeated_ngram_words(words: Words, n: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngrams, offsets = words.ngrams(n)
    starts = expand_ranges(words.offsets[:-1], np.diff(offsets))[
        count_occurrences_in_row(ngrams, offsets) > 1
    ]
    return row_sums(
        span_coverage_mask(len(words.hashes), starts, starts + n), words.offsets
    )
