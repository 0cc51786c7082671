"""Elias-Fano encoding of sorted integers, using about `2 + log2(largest / count)` bits per value."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SAMPLE_STEP = 256

# Number of values, width of each low part in bits, size of the high bit vector in bytes.
_HEADER = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """A sequence with bit-packed low parts and unary-coded high parts: value `i` sets bit `high + i` of `highs`.

    `samples` stores the position of every 256th set bit, so `select` only scans near the requested range.
    """

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence of unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        low_width = max(0, (int(values[-1]) // count).bit_length() - 1)
        as_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        low_bits = np.unpackbits(as_bytes, axis=1, bitorder="little")[:, :low_width]
        positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(positions[-1] + 1, np.uint8)
        high_bits[positions] = 1
        lows, highs = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            count, low_width, lows, highs, positions[::SAMPLE_STEP].astype("<u4")
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices `[start, stop)` without decoding the rest."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values {start} to {stop} among {self.count}")
        sample, offset = divmod(start, SAMPLE_STEP)
        next_sample = -(-stop // SAMPLE_STEP)
        begin = int(self.samples[sample])
        end = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = (
            begin
            + np.flatnonzero(_unpack_bits(self.highs, begin, end))[
                offset : offset + stop - start
            ]
        )
        highs = (positions - np.arange(start, stop)).astype(np.uint64)

        low_bits = _unpack_bits(
            self.lows, start * self.low_width, stop * self.low_width
        )
        bit_values = np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        return (
            highs << np.uint64(self.low_width)
            | low_bits.reshape(stop - start, self.low_width) @ bit_values
        )

    def to_bytes(self) -> bytes:
        """Serialise as the header followed by the low bits, high bits and samples."""
        header = struct.pack(_HEADER, self.count, self.low_width, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, source: BinaryIO) -> EliasFano:
        """Deserialise the output of `to_bytes`, leaving `source` positioned just after it."""
        count, low_width, high_bytes = struct.unpack(
            _HEADER, source.read(struct.calcsize(_HEADER))
        )
        lows = np.frombuffer(source.read(-(-count * low_width // 8)), np.uint8)
        highs = np.frombuffer(source.read(high_bytes), np.uint8)
        samples = np.frombuffer(source.read(4 * -(-count // SAMPLE_STEP)), "<u4")
        return cls(count, low_width, lows, highs, samples)


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")[
        begin % 8 :
    ][: end - begin]
