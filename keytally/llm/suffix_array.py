"""Find maximal repeats with an enhanced suffix array.

Suffixes that share a prefix are adjacent in the suffix array. These *LCP intervals* nest into a
tree, built from the longest common prefix (LCP) array in one stack-based scan. An interval's prefix
cannot be extended to the right. If its suffixes have different preceding bytes, it cannot be
extended to the left either, so it is a maximal repeat and the interval lists all its occurrences.
See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from dataclasses import dataclass

import numpy as np

from keytally.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

_ROOT = 0


@dataclass(frozen=True)
class RepeatTree:
    """LCP intervals that may contain a cross-document repeat, along with their suffixes.

    ``window_names`` assigns the same ID to positions that start with the same ``min_length`` bytes.
    ``positions``, ``owners`` (document IDs) and ``innermost`` describe suffixes in sorted order.
    The remaining arrays describe intervals, with the root at index 0.
    """

    window_names: np.ndarray
    positions: np.ndarray
    owners: np.ndarray
    innermost: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    least_owners: np.ndarray
    left_diverse: np.ndarray

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lengths, flattened positions and offsets of cross-document maximal repeats."""
        is_shared = _has_multiple_values(self.owners, self.firsts, self.ends)
        repeats = np.flatnonzero(self.left_diverse & is_shared)
        counts = (self.ends - self.firsts)[repeats]
        occurrences = self.positions[expand_ranges(self.firsts[repeats], counts)]
        return self.lengths[repeats], occurrences, lengths_to_offsets(counts)

    def later_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal repeats that also occur under a lower document ID.

        Only the longest repeat at each start position is returned, since it covers the others.
        """
        ancestors = self.parents.copy()
        while (
            same_min := np.flatnonzero(
                self.least_owners[ancestors] == self.least_owners
            )[1:]
        ).size:
            ancestors[same_min] = ancestors[ancestors[same_min]]
        has_earlier_doc = self.least_owners[self.innermost] < self.owners
        interval = np.where(has_earlier_doc, self.innermost, ancestors[self.innermost])
        is_maximal = self.left_diverse[interval]
        starts = self.positions[is_maximal]
        return starts, starts + self.lengths[interval[is_maximal]]


def build_repeat_tree(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, min_length: int
) -> RepeatTree:
    """Build the tree of repeats of at least ``min_length`` bytes, given a document ID per row."""
    # Unique sentinels around each row prevent matches from crossing row boundaries.
    symbols = np.insert(data.astype(np.int64), offsets, 256 + np.arange(len(offsets)))
    suffix_array, prefix_ids = _build_suffix_array(symbols)
    position_to_row = np.concatenate(
        [[0], offsets_to_row_indices(offsets + np.arange(len(offsets)))]
    )
    suffix_array = suffix_array[: len(data)]
    rows = position_to_row[suffix_array]
    positions = suffix_array - rows - 1
    prev_symbols = symbols[suffix_array - 1]
    doc_ids = np.unique(doc_ids, return_inverse=True)[1][rows]

    is_boundary = np.ones(len(suffix_array) + 1, dtype=bool)
    is_boundary[1:-1] = ~_has_common_prefix(
        prefix_ids, suffix_array[:-1], suffix_array[1:], min_length
    )
    window_ids = np.empty(len(data), dtype=np.int32)
    window_ids[positions] = np.cumsum(is_boundary[:-1])

    # Prune top-level intervals with only one document or preceding symbol: they cannot contain a
    # cross-document maximal repeat.
    bounds = np.flatnonzero(is_boundary)
    is_candidate = _has_multiple_values(
        doc_ids, bounds[:-1], bounds[1:]
    ) & _has_multiple_values(prev_symbols, bounds[:-1], bounds[1:])
    mask = np.repeat(is_candidate, np.diff(bounds))
    suffix_array = suffix_array[mask]
    positions = positions[mask]
    doc_ids = doc_ids[mask]
    prev_symbols = prev_symbols[mask]

    lcp = np.zeros(len(suffix_array), dtype=np.int64)
    lcp[:-1] = _common_prefix_lengths(prefix_ids, suffix_array[:-1], suffix_array[1:])
    lcp[lcp < min_length] = 0
    innermost, lengths, starts, ends, parents, min_doc_ids = _build_lcp_intervals(
        lcp, doc_ids
    )
    intervals = (
        lengths,
        starts,
        ends,
        parents,
        min_doc_ids,
        _has_multiple_values(prev_symbols, starts, ends),
    )
    return RepeatTree(window_ids, positions, doc_ids, innermost, *intervals)


def _has_multiple_values(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each range of ``values`` contains more than one distinct value."""
    changes = np.concatenate([[0, 0], np.cumsum(values[1:] != values[:-1])])
    return changes[ends] > changes[starts + 1]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Also returns ``prefix_ids``, where ``prefix_ids[k]`` is equal at positions that start with the
    same ``2**k`` symbols.
    """
    prefix_ids = []
    keys = symbols
    bits = int(symbols.max()).bit_length()
    while 2 * bits < 64:
        width = 1 << len(prefix_ids)
        prefix_ids.append(keys.astype(np.int32))
        keys = keys << bits
        keys[:-width] |= prefix_ids[-1][width:]
        bits *= 2

    suffix_array = np.argsort(keys)
    rows = np.arange(len(suffix_array))
    suffixes = suffix_array
    keys = keys[suffix_array]
    ranks = np.empty(len(suffix_array), dtype=np.int32)
    while len(rows):
        run_offsets = find_run_offsets(keys)
        run_lengths = np.diff(run_offsets)
        run_ranks = np.repeat(rows[run_offsets[:-1]], run_lengths)
        ranks = ranks.copy()
        ranks[suffixes] = run_ranks
        width = 1 << len(prefix_ids)
        prefix_ids.append(ranks)

        is_tied = np.repeat(run_lengths > 1, run_lengths)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = run_ranks[is_tied] << 32 | ranks[suffixes + width]
        # With long prefixes the keys are nearly sorted, which favors a merge sort.
        order = np.argsort(keys, kind="stable" if width > 8 else None)
        suffixes, keys = suffixes[order], keys[order]
        suffix_array[rows] = suffixes
    return suffix_array, prefix_ids


def _has_common_prefix(
    prefix_ids: list[np.ndarray], left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Check if suffix pairs share their first ``length`` symbols, using two overlapping ranges."""
    level = min(length.bit_length(), len(prefix_ids)) - 1
    ids = prefix_ids[level]
    shift = length - (1 << level)
    same_end = ids.take(left + shift, mode="clip") == ids.take(
        right + shift, mode="clip"
    )
    return (ids[left] == ids[right]) & same_end


def _common_prefix_lengths(
    prefix_ids: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), dtype=np.int64)
    for level, ids in reversed(list(enumerate(prefix_ids))):
        lengths[ids[left + lengths] == ids[right + lengths]] += 1 << level
    return lengths


def _build_lcp_intervals(lcp: np.ndarray, doc_ids: np.ndarray) -> list[np.ndarray]:
    """Build the LCP interval tree from each suffix's common prefix length with the next suffix."""
    innermost = []
    lengths = [0]
    starts = [0]
    ends = [0]
    parents = [_ROOT]
    min_doc_ids = [-1]
    stack = [_ROOT]

    def attach_child(length: int, start: int, doc_id: int) -> int:
        """Return a completed child's parent interval, opening a new one if the LCP increased."""
        top = stack[-1]
        if length <= lengths[top]:
            min_doc_ids[top] = min(min_doc_ids[top], doc_id)
            return top
        stack.append(len(lengths))
        lengths.append(length)
        starts.append(start)
        ends.append(start)
        parents.append(_ROOT)
        min_doc_ids.append(doc_id)
        return stack[-1]

    for row, (length, doc_id) in enumerate(zip(lcp.tolist(), doc_ids.tolist())):
        innermost.append(attach_child(length, row, doc_id))
        while length < lengths[stack[-1]]:
            child = stack.pop()
            ends[child] = row + 1
            parents[child] = attach_child(length, starts[child], min_doc_ids[child])
    return [
        np.array(x, dtype=np.int64)
        for x in (innermost, lengths, starts, ends, parents, min_doc_ids)
    ]
