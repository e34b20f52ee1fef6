"""Alignment of hash sequences: Smith-Waterman local alignment and banded global alignment."""

import numpy as np

from keytally.llm.arrays import offsets_to_row_indices

MATCH, MISMATCH, GAP = 2, -1, -1

_STRIP = 1024
_NARROW_BAND = 256


def compute_local_alignments(
    query: np.ndarray, passages: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best Smith-Waterman score of ``query`` in each passage, with its start and end.

    Vectorized across passages, processing one element of ``query`` at a time. Each cell is encoded
    as ``score * scale + start_column``, so taking a maximum also propagates the alignment's start.
    Ties are broken by earliest end, then by latest start.
    """
    padded_offsets = offsets + np.arange(len(offsets))
    passage_idx = offsets_to_row_indices(padded_offsets)
    column_idx = np.arange(len(passage_idx)) - padded_offsets[passage_idx]
    symbols = np.insert(passages, offsets[:-1], 0)
    scale = int(np.diff(padded_offsets).max())
    # Adding this bias before the running maximum applies gap penalties and isolates the passages.
    bias = (
        passage_idx * (MATCH * len(query) - GAP * scale + 1) - GAP * column_idx
    ) * scale

    cells = best = column_idx
    for symbol in query:
        diagonal = (
            np.roll(cells, 1) + np.where(symbols == symbol, MATCH, MISMATCH) * scale
        )
        diagonal[padded_offsets[:-1]] = 0
        cells = np.maximum(np.maximum(diagonal, cells + GAP * scale), column_idx)
        cells = np.maximum.accumulate(cells + bias) - bias
        best = np.maximum(best, cells)
    best_keys = np.maximum.reduceat(
        best // scale * scale + (scale - 1 - column_idx), padded_offsets[:-1]
    )
    ends = scale - 1 - best_keys % scale
    return best_keys // scale, best[padded_offsets[:-1] + ends] % scale, ends


def banded_lcs_length(
    rows: list[int], columns: list[int], lower_band: int, upper_band: int
) -> int:
    """Return the longest common subsequence (LCS) length within a band around the diagonal.

    For row ``i``, the band covers at least columns ``i - lower_band`` to ``i + upper_band``.
    Columns are processed in strips, each stored as an integer bit vector, using the recurrence
    from Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
    """
    carries, lcs_length = bytearray(len(rows)), 0
    for start in range(0, len(columns), _STRIP):
        strip = columns[start : start + _STRIP]
        width, symbol_masks = len(strip), {}
        for position, symbol in enumerate(strip):
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
        unmatched = full_mask = (1 << width) - 1
        for row in range(
            max(0, start - upper_band), min(len(rows), start + width + lower_band)
        ):
            matches = unmatched & symbol_masks.get(rows[row], 0)
            total = unmatched + matches + carries[row]
            carries[row] = total >> width
            unmatched = total & full_mask | unmatched - matches
        lcs_length += width - unmatched.bit_count()
    return lcs_length


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def has_min_lcs_length(left: np.ndarray, right: np.ndarray, min_length: int) -> bool:
    """Check whether two sequences have a common subsequence of at least ``min_length`` elements.

    Such an alignment skips at most ``len - min_length`` elements of either sequence, which bounds
    the band, so the result is exact. A narrow band is tried first because it resolves most
    near-duplicates.
    """
    for _ in ("start", "end"):
        n_common = _common_prefix_length(left, right)
        left, right, min_length = (
            left[n_common:][::-1],
            right[n_common:][::-1],
            min_length - n_common,
        )
    if min_length <= 0:
        return True
    rows, columns = left.tolist(), right.tolist()
    lower = len(rows) - min_length
    upper = len(columns) - min_length
    if upper < 0 or sum(map(set(columns).__contains__, rows)) < min_length:
        return False
    slack = min(lower, upper) - _NARROW_BAND
    bands = (
        [(lower - slack, upper - slack), (lower, upper)]
        if slack > 0
        else [(lower, upper)]
    )
    return any(banded_lcs_length(rows, columns, *band) >= min_length for band in bands)
