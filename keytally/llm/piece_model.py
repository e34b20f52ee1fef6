"""An array-backed SentencePiece BPE model with vectorized merging."""

import heapq
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from keytally.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Each vectorized round merges one pair per word, which would take quadratic time on longer words.
_MAX_VECTORIZED_WORD_LENGTH = 128
_NO_MERGE = np.iinfo(np.int32).max
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for encoding and decoding; their size depends only on the vocabulary.

    A *symbol* is a piece id, or ``-1 - c`` for an out-of-vocabulary code point ``c``. The sorted
    key arrays end with a sentinel, so a binary search never returns an out-of-bounds index.
    """

    char_points: np.ndarray
    char_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    starts_word: np.ndarray
    begin_id: int
    end_id: int

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, including its leading spaces, as a list of token ids."""
        text = flatten_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(
            np.int64
        )
        indices = np.searchsorted(self.char_points, code_points)
        symbols = np.where(
            self.char_points[indices] == code_points,
            self.char_ids[indices],
            -1 - code_points,
        )

        lengths = pc.utf8_length(words).to_numpy()
        word_idx = offsets_to_row_indices(lengths_to_offsets(lengths))
        is_long = (lengths > _MAX_VECTORIZED_WORD_LENGTH)[word_idx]
        parts = self._merge_in_rounds(symbols[~is_long], word_idx[~is_long])
        if is_long.any():
            parts.append(self._merge_by_heap(symbols[is_long], word_idx[is_long]))
        symbols, word_idx = map(np.concatenate, zip(*parts))
        order = np.argsort(word_idx, kind="stable")
        ids, word_idx = self._spell_out(symbols[order], word_idx[order])
        return list_array(
            ids, lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
        )

    def _pairs(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and merged id for each symbol and the next one in its word."""
        keys = np.full(len(symbols), -1)
        keys[:-1] = np.where(
            word_idx[:-1] == word_idx[1:], symbols[:-1] << 32 | symbols[1:], -1
        )
        indices = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )
        return ranks, self.pair_ids[indices]

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge every word's leftmost lowest-rank pair in each round, until no merges remain."""
        finished = []
        while len(symbols):
            ranks, merged_ids = self._pairs(symbols, word_idx)
            offsets = find_run_offsets(word_idx)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            has_pair = best >> 32 != _NO_MERGE
            is_active = np.repeat(has_pair, np.diff(offsets))
            finished.append((symbols[~is_active], word_idx[~is_active]))
            left = best[has_pair] & 0xFFFFFFFF
            symbols[left] = merged_ids[left]
            is_active[left + 1] = False
            symbols = symbols[is_active]
            word_idx = word_idx[is_active]
        return finished

    def _merge_by_heap(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the same merge sequence as ``_merge_in_rounds``, using a heap and a linked list."""
        merges = dict(
            zip(
                self.pair_keys.tolist(),
                zip(self.pair_ranks.tolist(), self.pair_ids.tolist()),
            )
        )
        ranks, _ = self._pairs(symbols, word_idx)
        heap = np.sort(
            (ranks << 32 | np.arange(len(ranks)))[ranks != _NO_MERGE]
        ).tolist()
        node_symbols = [*symbols.tolist(), -1]
        node_words = [*word_idx.tolist(), -1]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(node_symbols) + 1))

        def lookup_merge(left: int) -> tuple[int, int] | None:
            if node_words[left] < 0 or node_words[left] != node_words[next_idx[left]]:
                return None
            return merges.get(node_symbols[left] << 32 | node_symbols[next_idx[left]])

        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            merge = lookup_merge(left)
            if merge is None or merge[0] != rank:
                continue
            right = next_idx[left]
            node_symbols[left], node_words[right] = merge[1], -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed in (prev_idx[left], left):
                if merge := lookup_merge(changed):
                    heapq.heappush(heap, merge[0] << 32 | changed)
        keep_mask = np.array(node_words[:-1]) >= 0
        return np.array(node_symbols[:-1])[keep_mask], word_idx[keep_mask]

    def _spell_out(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace out-of-vocabulary characters with their UTF-8 byte pieces."""
        code_points = -1 - symbols[symbols < 0]
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[symbols < 0] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.byte_ids[np.frombuffer(utf8_bytes, dtype=np.uint8)]
        return ids, np.repeat(word_idx, widths)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))

        # Control tokens decode to nothing, but a multi-byte character must not span one.
        splits = np.union1d(
            offsets, np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
        )
        data, split_offsets = flatten_bytes(
            _decode_utf8(binary_array(data, byte_offsets[splits]))
        )
        texts = binary_array(
            data, split_offsets[np.searchsorted(splits, offsets)]
        ).view(pa.string())

        # Strip the dummy prefix space added during encoding from the first non-empty piece.
        first = (
            np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], side="right") - 1
        )
        has_dummy_prefix = self.starts_word[np.append(ids, self.end_id)[first]]
        return pc.if_else(has_dummy_prefix, pc.utf8_slice_codeunits(texts, 1), texts)


def load_piece_model(path: str) -> PieceModel:
    """Load a model file. Raises ValueError if it has unsupported settings that affect encoding."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    _require_plain_bpe(proto)
    piece_types = proto.SentencePiece
    ids = {
        p.piece: i for i, p in enumerate(proto.pieces) if p.type == piece_types.NORMAL
    }
    scores = np.array([piece.score for piece in proto.pieces])
    ranks = np.unique(-scores, return_inverse=True)[1]
    sentinel = np.iinfo(np.int64).max
    chars = [
        (ord(p.replace(SPACE_MARK, " ")), i) for p, i in ids.items() if len(p) == 1
    ]
    pairs = [
        (ids[piece[:split]] << 32 | ids[piece[split:]], ranks[merged_id], merged_id)
        for piece, merged_id in ids.items()
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    ]
    byte_pieces = {
        p.piece: i for i, p in enumerate(proto.pieces) if p.type == piece_types.BYTE
    }
    return PieceModel(
        *np.array([*sorted(chars), (sentinel, 0)]).T.copy(),
        *np.array([*sorted(pairs), (sentinel, _NO_MERGE, 0)]).T.copy(),
        byte_ids=np.array([byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)]),
        surfaces=pa.array(
            [_decode_piece(proto, piece) for piece in proto.pieces], pa.binary()
        ),
        starts_word=np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in proto.pieces]
        ),
        begin_id=proto.trainer_spec.bos_id,
        end_id=proto.trainer_spec.eos_id,
    )


def _decode_utf8(binaries: pa.Array) -> pa.Array:
    try:
        return binaries.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape") for data in binaries.to_pylist()
        )
        return pa.array(
            [_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped], pa.string()
        )


def _decode_piece(proto: ModelProto, piece: ModelProto.SentencePiece) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == piece.UNKNOWN:
        return proto.trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == piece.CONTROL
        else piece.piece.replace(SPACE_MARK, " ").encode()
    )


def _require_plain_bpe(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    requirements = {
        "the BPE model type": trainer.model_type == trainer.BPE,
        "byte fallback": trainer.byte_fallback,
        "begin and end ids": min(trainer.bos_id, trainer.eos_id) >= 0,
        "identity normalization": not normalizer.precompiled_charsmap,
        "white space kept as it is": not normalizer.remove_extra_whitespaces,
        "a space before the text": normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces,
        "no user-defined or unused pieces": all(
            piece.type not in (piece.USER_DEFINED, piece.UNUSED)
            for piece in proto.pieces
        ),
        "no pieces that span words": all(
            SPACE_MARK not in piece.piece.lstrip(SPACE_MARK) for piece in proto.pieces
        ),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have {', '.join(missing)}")
