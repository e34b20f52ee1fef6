"""Minimizers: keys for byte windows, always shared by equal windows and usually by adjacent ones.

See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

import numpy as np

from keytally.llm.arrays import GOLDEN_RATIO_64, mix64, expand_ranges, find_run_offsets
from keytally.llm.words import sliding_uint64_values

MIN_WINDOW_SIZE = 8

_WINDOWS_PER_SLICE = 1 << 15


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum k-gram hash in each window, where k is about half the window size."""
    kgram_size = 8 * max(1, window_size // 16)
    values = sliding_uint64_values(data)
    n_kgrams = len(data) - kgram_size + 1
    hashes = np.zeros(n_kgrams, dtype=np.uint64)
    for shift in range(0, kgram_size, 8):
        hashes += values[shift : shift + n_kgrams]
        hashes ^= hashes >> np.uint64(29)
        hashes *= GOLDEN_RATIO_64
    n_covered = 1
    kgrams_per_window = window_size - kgram_size + 1
    while n_covered < kgrams_per_window:
        step = min(n_covered, kgrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows with the same anchor into runs, skipping windows that span rows.

    Returns each run's anchor, the position of its first window, and its window count.
    """
    is_valid = np.ones(len(data), dtype=bool)
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_valid[expand_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_SLICE):
        minimizers = _compute_minimizers(
            data[start : start + _WINDOWS_PER_SLICE + window_size - 1], window_size
        )
        runs = find_run_offsets(minimizers, is_valid[start : start + len(minimizers)])
        run_mask = is_valid[start + runs[:-1]]
        parts.append(
            (
                mix64(minimizers[runs[:-1][run_mask]]),
                start + runs[:-1][run_mask],
                np.diff(runs)[run_mask],
            )
        )
    anchors, starts, counts = map(np.concatenate, zip(*parts))
    return anchors, starts, counts
