"""Elias-Fano encoding of sorted integers, with random access.

``n`` values that span a range ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each
value are stored verbatim. Its high bits ``h`` set bit ``h + i`` of a bit vector, so value ``i``
is found by *select*: locating the ``i``-th set bit. See Vigna, "Quasi-succinct indices" (2013).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Header fields: value count, first value, low bits per value, and bit vector block count.
_HEADER_FORMAT = "<IqBI"
_BLOCK_BYTES = 32

# Lookup table of bit positions for each byte value, with set bits first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded, non-decreasing sequence of 64-bit integers.

    ``high`` is the bit vector in blocks of 256 bits, and ``ones_before`` counts the set bits before
    each block. Select needs only this rank directory, which adds under half a bit per value.
    """

    count: int
    first: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty array of sorted values."""
        values = np.asarray(values, dtype=np.int64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "expected at least one value, and none smaller than the one before"
            )
        relative_values = (values - values[:1]).view(np.uint64)
        low_width = max(0, (int(relative_values[-1]) // len(values)).bit_length() - 1)

        all_bits = np.unpackbits(
            relative_values.view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        low = np.packbits(all_bits[:, :low_width], bitorder="little")

        set_positions = (relative_values >> np.uint64(low_width)).astype(
            np.int64
        ) + np.arange(len(values))
        bits = np.zeros(
            (set_positions[-1] // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), dtype=bool
        )
        bits.flat[set_positions] = True
        ones_before = np.searchsorted(
            set_positions, np.arange(len(bits)) * bits.shape[1]
        ).astype("<u4")
        high = np.packbits(bits, axis=1, bitorder="little")
        return cls(len(values), int(values[0]), low_width, low, high, ones_before)

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, dtype=np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        block = np.searchsorted(self.ones_before, indexes, side="right") - 1
        rank = indexes - self.ones_before[block]
        popcounts = np.bitwise_count(self.high[block])
        is_before_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= rank[:, None]
        byte = is_before_target.sum(axis=1)
        bit = _SET_BIT_POSITIONS[
            self.high[block, byte],
            rank - (popcounts * is_before_target).sum(axis=1, dtype=np.int64),
        ]
        values = (8 * (block * _BLOCK_BYTES + byte) + bit - indexes) << self.low_width
        for shift in range(self.low_width):
            bit_offsets = indexes * self.low_width + shift
            values |= (self.low[bit_offsets >> 3] >> (bit_offsets & 7) & 1) << shift
        return values + self.first

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and rank directory as little-endian bytes."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.first, self.low_width, len(self.high)
        )
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of ``to_bytes``, leaving ``stream`` positioned just after it."""
        count, first, low_width, n_blocks = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = np.frombuffer(stream.read((count * low_width + 7) // 8), dtype=np.uint8)
        high = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), dtype=np.uint8)
        ones_before = np.frombuffer(stream.read(4 * n_blocks), dtype="<u4")
        return cls(
            count,
            first,
            low_width,
            low,
            high.reshape(n_blocks, _BLOCK_BYTES),
            ones_before,
        )
