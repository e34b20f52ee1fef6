"""Per-block, per-bucket and per-group steps of repeat detection; see ``repeats``.

Anchors and unresolved windows are too numerous to shuffle as individual rows, so they are packed
into binary columns. A ``start`` is a position in a block's concatenated texts, and an ``offset``
is a position within a single text.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from keytally.llm.anchors import find_anchor_runs
from keytally.llm.arrays import (
    binary_array,
    span_coverage_mask,
    flatten_bytes,
    list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from keytally.llm.batches import build_arrow_table
from keytally.llm.suffix_array import RepeatTree, build_repeat_tree
from keytally.llm.words import hash_spans

ANCHOR_SCHEMA = "bucket BIGINT, block BIGINT, tags BINARY, counts BINARY, places BINARY"
ROUTE_SCHEMA = "block BIGINT, bucket BIGINT, tags BINARY, routes BINARY"
FRAGMENT_SCHEMA = """
    group BIGINT, crowded BOOLEAN, block BIGINT, start BIGINT, doc_id BIGINT, offset BIGINT,
    bytes BINARY"""
SPAN_SCHEMA = "block BIGINT, start BIGINT, end BIGINT"
MATCH_SCHEMA = f"{SPAN_SCHEMA}, bucket BIGINT, open_windows BINARY, open_starts BINARY"
OCCURRENCE_SCHEMA = "repeat_id STRING, n_bytes BIGINT, doc_id BIGINT, offset BIGINT"
DEDUPLICATED_DOC_SCHEMA = """
    doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"""

# Sizes are log2 byte counts. A stretch (a text range whose anchors share a group) spans 64 bytes
# to 4 KB and contributes up to 512 KB to its group.
_SHORTEST_STRETCH = 6
_LONGEST_STRETCH = 12
_GROUP_LOAD = 19
_MAX_FRAGMENT_LENGTH = 15

_MAX_ID = np.iinfo(np.int64).max

# The top two bits of a UTF-8 continuation byte.
_CONTINUATION_BITS = 0b10


def _unpack(
    column: pa.ChunkedArray, dtype: str | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of ``dtype`` values and row offsets."""
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _flatten_block(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's IDs, concatenated texts and offsets, sorted so that all passes agree."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block["doc_id"].combine_chunks(), *_unpack(sorted_block["text"], "u1")


def _positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def _build_span_table(
    blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Table:
    starts, ends = merge_spans(blocks << 32 | starts, (blocks << 32 | starts) + lengths)
    return build_arrow_table(
        block=starts >> 32, start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF
    )


class _FragmentGroup:
    """A group's concatenated fragments and their repeat tree."""

    def __init__(self, fragments: pa.Table, min_length: int) -> None:
        self.fragments = fragments
        self.data, self.offsets = _unpack(fragments["bytes"], "u1")
        self.owners = fragments["doc_id"].fill_null(_MAX_ID).to_numpy()
        self.blocks = fragments["block"].to_numpy()
        self.tree: RepeatTree = build_repeat_tree(
            self.data, self.offsets, self.owners, min_length
        )

    def locate(
        self, positions: np.ndarray, base_col: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map ``positions`` to fragment rows and to ``start`` or ``offset`` coordinates."""
        rows = _positions_to_rows(self.offsets, positions)
        return (
            rows,
            positions - self.offsets[rows] + self.fragments[base_col].to_numpy()[rows],
        )


@dataclass(frozen=True)
class RepeatDetectionSteps:
    """Repeat detection steps, in execution order, for the given bucket and group counts."""

    min_length: int
    n_buckets: int
    n_groups: int

    def list_anchors(self, block: pa.Table) -> pa.Table:
        """Return a block's distinct anchors by bucket, with the position where each first occurs.

        Each count is encoded as ``2 * occurrences``, plus 1 if the anchor is in multiple documents.
        """
        _, data, offsets = _flatten_block(block)
        anchors, starts, window_counts = self._runs(data, offsets)
        distinct, first_idx, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        first_text_ends = offsets[_positions_to_rows(offsets, starts[first_idx]) + 1]
        in_multiple_docs = np.bincount(inverse, starts >= first_text_ends[inverse]) > 0
        occurrences = np.bincount(inverse, 1 + window_counts // self.min_length).clip(
            max=0x7FFF
        )
        bucket_offsets = find_run_offsets(distinct >> 32)
        return build_arrow_table(
            bucket=distinct[bucket_offsets[:-1]] >> 32,
            block=np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
            tags=binary_array(distinct.astype("u4"), bucket_offsets),
            counts=binary_array(
                (2 * occurrences + in_multiple_docs).astype("u2"), bucket_offsets
            ),
            places=binary_array(
                (starts[first_idx] >> _SHORTEST_STRETCH).astype("u2"), bucket_offsets
            ),
        )

    def route_anchors(self, bucket: pa.Table) -> pa.Table:
        """Assign each block's shared anchors to groups, salting hot anchors to limit skew.

        Each route is encoded as ``2 * group``, plus 1 if the anchor is hot (``crowded``).
        """
        bucket = bucket.sort_by("block")
        tags, offsets = _unpack(bucket["tags"], "u4")
        counts = _unpack(bucket["counts"], "u2")[0]
        _, first_idx, inverse = np.unique(tags, return_index=True, return_inverse=True)
        shared = np.flatnonzero(np.bincount(inverse, 1 + (counts & 1))[inverse] > 1)
        totals = np.bincount(inverse, counts >> 1)[inverse[shared]]
        origin_idx = first_idx[inverse[shared]]
        positions = (
            _unpack(bucket["places"], "u2")[0][origin_idx].astype(np.int64)
            << _SHORTEST_STRETCH
        )
        blocks = bucket["block"].to_numpy()[offsets_to_row_indices(offsets)]

        log2_budget = _GROUP_LOAD - np.ceil(np.log2(totals)).astype(np.int64)
        log2_stretch = log2_budget.clip(_SHORTEST_STRETCH, _LONGEST_STRETCH)
        n_salts = 1 << (log2_stretch - log2_budget).clip(min=0)
        group_hashes = np.zeros(len(shared), dtype=np.uint64)
        for key_part in (
            blocks[origin_idx],
            log2_stretch,
            positions >> log2_stretch,
            n_salts + blocks[shared] % n_salts,
        ):
            group_hashes = mix64(group_hashes + key_part.view(np.uint64))
        routes = 2 * (group_hashes % np.uint64(self.n_groups)).astype("u4") + (
            n_salts > 1
        )
        offsets = np.searchsorted(shared, offsets)
        return build_arrow_table(
            block=bucket["block"],
            bucket=bucket["bucket"],
            tags=binary_array(tags[shared], offsets),
            routes=binary_array(routes, offsets),
        ).filter(np.diff(offsets) > 0)

    def cut_fragments(self, block: pa.Table, block_routes: pa.Table) -> pa.Table:
        """Extract text fragments for shared anchors, merging adjacent runs with the same route."""
        doc_ids, data, offsets = _flatten_block(block)
        anchors, starts, window_counts = self._runs(data, offsets)
        block_routes = block_routes.sort_by("bucket")
        tags, tag_offsets = _unpack(block_routes["tags"], "u4")
        shared_anchors = (
            block_routes["bucket"].to_numpy()[offsets_to_row_indices(tag_offsets)] << 32
            | tags
        )
        match_idx = np.searchsorted(shared_anchors, anchors)
        is_shared = np.append(shared_anchors, -1)[match_idx] == anchors
        routes = _unpack(block_routes["routes"], "u4")[0][match_idx[is_shared]].astype(
            np.int64
        )
        starts, window_counts = starts[is_shared], window_counts[is_shared]

        bounds = find_run_offsets(
            routes,
            starts - lengths_to_offsets(window_counts)[:-1],
            starts >> _MAX_FRAGMENT_LENGTH,
        )
        ends = (starts + window_counts)[bounds[1:] - 1] + self.min_length - 1
        (groups, is_hot), starts = (
            np.divmod(routes[bounds[:-1]], 2),
            starts[bounds[:-1]],
        )
        rows = _positions_to_rows(offsets, starts)
        raw_bytes = data.tobytes()
        return build_arrow_table(
            # Also salt by offset, since a single very long text can make an anchor hot.
            group=groups + is_hot * (starts - offsets[rows] >> _GROUP_LOAD),
            crowded=is_hot == 1,
            block=np.full(len(starts), block["block"][0].as_py()),
            start=starts,
            doc_id=doc_ids.take(rows),
            offset=starts - offsets[rows],
            bytes=pa.array(
                [raw_bytes[start:end] for start, end in zip(starts, ends)], pa.binary()
            ),
        )

    def list_occurrences(self, fragments: pa.Table) -> pa.Table:
        """Return every occurrence of a group's maximal repeats."""
        group = _FragmentGroup(fragments, self.min_length)
        lengths, positions, offsets = group.tree.groups()
        repeat_ids = [
            hashlib.blake2b(
                group.data[start : start + length], digest_size=16
            ).hexdigest()
            for start, length in zip(positions[offsets[:-1]], lengths)
        ]
        repeat_idx, (rows, text_offsets) = offsets_to_row_indices(
            offsets
        ), group.locate(positions, "offset")
        return build_arrow_table(
            repeat_id=pa.array(repeat_ids, pa.string()).take(repeat_idx),
            n_bytes=lengths[repeat_idx],
            doc_id=fragments["doc_id"].take(rows),
            offset=text_offsets,
        )

    def find_later_copies(self, fragments: pa.Table) -> pa.Table:
        """Return a group's duplicate spans and its unresolved windows.

        Unresolved windows have a hot anchor, so another group may hold an earlier occurrence.
        """
        group = _FragmentGroup(fragments, self.min_length)
        starts, ends = group.tree.later_occurrences()
        rows, block_starts = group.locate(starts, "start")
        spans = _build_span_table(group.blocks[rows], block_starts, ends - starts)

        is_resolved = span_coverage_mask(
            len(group.data), starts, ends - self.min_length + 1
        )
        window_counts = (np.diff(group.offsets) - self.min_length + 1) * fragments[
            "crowded"
        ].to_numpy()
        hot_positions = expand_ranges(group.offsets[:-1], window_counts)
        unresolved = self._deal_windows(
            group, hot_positions[~is_resolved[hot_positions]]
        )
        return pa.concat_tables([spans, unresolved], promote_options="default")

    def settle_windows(self, bucket: pa.Table) -> pa.Table:
        """Return spans for a bucket's unresolved windows that also occur in a lower ``doc_id``."""
        windows = _unpack(bucket["open_windows"], self._window_type())[0]
        texts = binary_array(
            windows["bytes"], np.arange(len(windows) + 1) * self.min_length
        )
        window_ids = pc.dictionary_encode(texts).indices.to_numpy()
        min_doc_ids = np.full(len(windows), _MAX_ID)
        np.minimum.at(min_doc_ids, window_ids, windows["owner"])
        is_duplicate = np.repeat(
            windows["owner"] > min_doc_ids[window_ids], windows["uses"]
        )
        blocks = np.repeat(windows["block"], windows["uses"])
        starts = _unpack(bucket["open_starts"], "i8")[0]
        return _build_span_table(
            blocks[is_duplicate], starts[is_duplicate], self.min_length
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return anchor runs, with each anchor reduced to its bucket and a 32-bit tag."""
        anchors, starts, window_counts = find_anchor_runs(
            data, offsets, self.min_length
        )
        anchors = anchors.view(np.int64)
        return (
            (anchors >> 32) % self.n_buckets << 32 | anchors & 0xFFFFFFFF,
            starts,
            window_counts,
        )

    def _deal_windows(self, group: _FragmentGroup, positions: np.ndarray) -> pa.Table:
        """Hash-partition windows into buckets, packing deduplicated windows and all starts."""
        window_ids = group.tree.window_names[positions]
        _, first_idx, inverse = np.unique(
            window_ids, return_index=True, return_inverse=True
        )
        hashes = hash_spans(
            group.data, positions[first_idx], np.full(len(first_idx), self.min_length)
        )
        buckets = (hashes.view(np.int64) % self.n_buckets)[inverse]
        order = np.lexsort((inverse, buckets))
        positions = positions[order]
        buckets = buckets[order]
        rows, starts = group.locate(positions, "start")
        run_offsets = find_run_offsets(inverse[order], group.blocks[rows])

        first_idx = run_offsets[:-1]
        bucket_offsets = find_run_offsets(buckets[run_offsets[:-1]])
        windows = np.empty(len(first_idx), self._window_type())
        windows["owner"], windows["block"] = (
            group.owners[rows[first_idx]],
            group.blocks[rows[first_idx]],
        )
        windows["uses"] = np.diff(run_offsets)
        windows["bytes"] = sliding_window_view(group.data, self.min_length)[
            positions[first_idx]
        ]
        return build_arrow_table(
            bucket=buckets[first_idx][bucket_offsets[:-1]],
            open_windows=binary_array(windows, bucket_offsets),
            open_starts=binary_array(starts, run_offsets[bucket_offsets]),
        )

    def _window_type(self) -> np.dtype:
        int_fields = [(name, "i8") for name in ("owner", "block", "uses")]
        return np.dtype([*int_fields, ("bytes", "u1", self.min_length)])


def remove_spans(block: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    """Remove ``spans`` from a block, returning each document's merged spans and remaining bytes."""
    doc_ids, data, offsets = _flatten_block(block)
    is_removed = span_coverage_mask(
        len(data), spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    if whole_characters:
        char_starts = np.flatnonzero(data >> 6 != _CONTINUATION_BITS)
        char_widths = np.diff(char_starts, append=len(data))
        is_removed = np.repeat(
            np.logical_and.reduceat(is_removed, char_starts), char_widths
        )
    bounds = np.union1d(find_run_offsets(is_removed), offsets)
    is_removed_run = is_removed[bounds[:-1]]
    starts = bounds[:-1][is_removed_run]
    ends = bounds[1:][is_removed_run]
    text_starts = offsets[_positions_to_rows(offsets, starts)]
    span_offsets = np.searchsorted(starts, offsets)
    removed_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return build_arrow_table(
        doc_id=doc_ids,
        n_bytes=np.diff(offsets),
        removed=list_array(removed_spans, span_offsets),
        kept=binary_array(
            data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    )
