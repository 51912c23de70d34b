"""Vectorised word splitting, hashing and span marking in NumPy, with words stored as byte ranges of a shared buffer."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# Lookup tables that flag which of the 256 byte values are word characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
LONG_WORD = 64
BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:stops[i]]``; text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], word_char_table: bytes = NOT_SPACE):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.origins = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        is_word_char = np.frombuffer(self.data.translate(word_char_table), bool)
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        self.starts = boundaries[0::2] + 1
        self.stops = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each byte position."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[positions]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        sizes = self.stops - self.starts
        hashes = mix(
            (self.eight_bytes(self.starts) & LOW_BYTES[np.minimum(sizes, 8)]) + BASE
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, LONG_WORD, 8):
            lane = (
                self.eight_bytes(self.starts[pending] + offset)
                & LOW_BYTES[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ lane)
            pending = pending[sizes[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.slices(pending, 1)), np.uint64
        )
        return hashes

    def slices(self, start_idx: np.ndarray, length: int) -> list[bytes]:
        """Return the bytes of the ``length`` words starting at each word index, including separators."""
        starts = self.starts[start_idx].tolist()
        stops = self.stops[start_idx + length - 1].tolist()
        return [
            self.data[start:stop] for start, stop in zip(starts, stops, strict=True)
        ]

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the polynomial rolling hash, and the inverse powers that normalise a window to degree 0."""
        powers, inverses = (
            np.full(len(self), base, np.uint64).cumprod()
            for base in (BASE, pow(BASE, -1, 1 << 64))
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverses,
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every n-gram of ``length`` words within a single text."""
        n_windows = max(len(self) - length + 1, 0)
        start_idx = np.flatnonzero(self.owners[:n_windows] == self.owners[length - 1 :])
        prefix_sums, inverses = self._rolling
        return start_idx, mix(
            (prefix_sums[start_idx + length] - prefix_sums[start_idx])
            * inverses[start_idx]
        )

    def cover(
        self, start_idx: np.ndarray, stop_idx: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Merge overlapping or adjacent word ranges and return each text's covered word count and byte spans."""
        size = len(self) + 1
        covered = (
            np.cumsum(
                np.bincount(start_idx, minlength=size)
                - np.bincount(stop_idx, minlength=size)
            )[:-1]
            > 0
        )
        boundaries = np.append(
            np.flatnonzero(run_starts(covered, self.owners)), len(self)
        )
        is_covered_run = covered[boundaries[:-1]]
        first_words = boundaries[:-1][is_covered_run]
        last_words = boundaries[1:][is_covered_run] - 1
        text_offsets = self.origins[self.owners[first_words]]
        ranges = [
            self.starts[first_words] - text_offsets,
            self.stops[last_words] - text_offsets,
        ]
        spans = pa.StructArray.from_arrays(ranges, ["start", "stop"])
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(first_words, self.bounds).astype(np.int32), spans
        )
        return np.diff(sizes_to_offsets(covered)[self.bounds]), spans_per_text


class HashSet:
    """Sorted 64-bit hashes, with a bitmap prefilter on their leading bits to reject most non-members in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self.shift = 64 - min(len(sorted_hashes).bit_length() + 6, 25)
        self.occupied = np.zeros(1 << (64 - self.shift), bool)
        self.occupied[sorted_hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` found in the set, and the index of each one's first match in the set."""
        candidates = np.flatnonzero(
            self.occupied[(hashes >> self.shift).view(np.int64)]
        )
        set_idx = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[set_idx] == hashes[candidates]
        return candidates[is_match], set_idx[is_match]
