"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence of integers stored as one bit-plane per bit.

Plane 0 holds the most significant bit of every value. Each subsequent plane holds the next bit, after a stable
partition of the values by the previous bit, zeros first. Rank (counting bits) maps a position down through the planes,
and select (finding the n-th bit) maps it back up. Queries are vectorised over arrays of arguments.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_WORDS, BLOCK_BITS = 8, 512
LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)
SELECT_BATCH_SIZE = 1 << 16
# Values are partitioned in chunks small enough to fit in the CPU cache.
CACHED_VALUES = 1 << 14


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with the number of set bits before each block. The last block is only padding."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a bit-plane."""
        packed = np.packbits(bits, bitorder="little")
        padded = np.pad(
            packed, (0, _block_count(len(bits)) * BLOCK_BITS // 8 - len(packed))
        )
        blocks = padded.view("<u8").reshape(-1, BLOCK_WORDS)
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    def bits(self, count: int) -> np.ndarray:
        """Return the first ``count`` bits as booleans."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=count, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.blocks.reshape(-1)[positions // 64]
            >> (positions % 64).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, BLOCK_BITS)
        masks = LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        rows = np.arange(len(ranks))
        words = self.blocks[block] if bit else ~self.blocks[block]
        remaining = ranks - block_ranks[block]
        popcounts = np.bitwise_count(words)
        skipped = popcounts.cumsum(axis=1, dtype=np.int16) <= remaining[:, None]
        word = skipped.sum(axis=1)
        remaining = remaining - (popcounts * skipped).sum(axis=1, dtype=np.int64)
        bits = np.unpackbits(
            words[rows, word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return (
            block * BLOCK_BITS
            + 64 * word
            + (bits.cumsum(axis=1, dtype=np.int8) <= remaining[:, None]).sum(axis=1)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """Stores fewer than 2**32 non-negative integers, each in about 1.06 times the bit width of the largest."""

    size: int
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of integers."""
        max_value = int(values.max(initial=1))
        values, planes = values.astype(np.min_scalar_type(max_value)), []
        chunks = [
            slice(start, start + CACHED_VALUES)
            for start in range(0, len(values) + 1, CACHED_VALUES)
        ]
        for shift in reversed(range(max_value.bit_length())):
            bits = (values & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate(
                [
                    values[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in chunks
                ]
            )
        return cls(len(values), tuple(planes))

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialise the planes and their rank directories as little-endian bytes, most significant plane first."""
        return b"".join(p.blocks.tobytes() for p in self.planes), b"".join(
            p.ones_before.tobytes() for p in self.planes
        )

    @classmethod
    def from_bytes(
        cls, size: int, planes: bytes, directories: bytes
    ) -> "WaveletMatrix":
        """Deserialise the output of :meth:`to_bytes` without copying the buffers."""
        blocks = np.frombuffer(planes, "<u8").reshape(
            -1, _block_count(size), BLOCK_WORDS
        )
        return cls(
            size,
            tuple(
                map(
                    BitPlane,
                    blocks,
                    np.frombuffer(directories, "<u4").reshape(len(blocks), -1),
                )
            ),
        )

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions from the lowest plane up."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits(self.size)
            n_zeros = self._zeros(plane)
            restored = np.empty_like(values)
            restored[np.flatnonzero(~bits)] = values[:n_zeros]
            restored[np.flatnonzero(bits)] = values[n_zeros:] | (1 << shift)
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = self._descend(plane, bits, positions)
        return values

    def count(
        self, values: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each of ``values`` in the position range ``[start, stop)``."""
        starts, stops = self._lowest_ranges(
            values, start, self.size if stop is None else stop
        )
        return stops - starts

    def positions(self, value: int) -> np.ndarray:
        """Return all positions of a value in ascending order."""
        (start,), (stop,) = self._lowest_ranges(np.array([value]), 0, self.size)
        positions = np.arange(start, stop)
        for offset in range(0, len(positions), SELECT_BATCH_SIZE):
            batch = positions[offset : offset + SELECT_BATCH_SIZE]
            for shift, plane in enumerate(reversed(self.planes)):
                bit = bool(value >> shift & 1)
                batch[:] = plane.select(bit, batch - bit * self._zeros(plane))
        return positions

    def _zeros(self, plane: BitPlane) -> int:
        return self.size - int(plane.ones_before[-1])

    def _descend(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _lowest_ranges(
        self, values: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the contiguous range that each value's occurrences occupy after partitioning by the last plane."""
        starts = np.full(len(values), start)
        stops = np.where(values >> len(self.planes) == 0, stop, start)
        for level, plane in enumerate(self.planes, 1):
            bits = values >> (len(self.planes) - level) & 1
            starts = self._descend(plane, bits, starts)
            stops = self._descend(plane, bits, stops)
        return starts, stops


def _block_count(n_bits: int) -> int:
    return -(-n_bits // BLOCK_BITS) + 1
