"""Serialise large arrays for a shuffle as one binary payload per destination.

Encoding and decoding are vectorised across payloads, so small payloads add no extra Python overhead.
"""

import numpy as np
import pyarrow as pa

from linepulse.llm.words import sizes_to_offsets, run_starts

LIMB_BITS = 15
CONTINUATION_BIT = 1 << LIMB_BITS


def find_runs(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the boundaries of their runs."""
    starts = np.flatnonzero(run_starts(destinations))
    return destinations[starts].astype(np.int64), np.append(starts, len(destinations))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes) + np.arange(
        sizes.sum()
    )


def pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of fixed-width values into a binary payload."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_values(
    payloads: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_values` into a flat array and the boundaries of each payload's slice."""
    if not len(payloads):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    payloads = payloads.cast(pa.large_binary())
    _, offsets, data = payloads.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(payloads) + 1, 8 * payloads.offset)
    bounds = (offsets - offsets[0]) // np.dtype(dtype).itemsize
    return np.frombuffer(data, dtype, bounds[-1], offsets[0]), bounds


def delta_encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each slice of ascending integers below 2**30. Deltas take two bytes, or four if large."""
    deltas = np.diff(values, prepend=0)
    starts = bounds[bounds < len(values)]
    deltas[starts] = values[starts]
    large_idx = np.flatnonzero(deltas >= CONTINUATION_BIT)
    limbs = np.insert(
        (deltas % CONTINUATION_BIT).astype("<u2"),
        large_idx,
        deltas[large_idx] >> LIMB_BITS | CONTINUATION_BIT,
    )
    return pack_values(limbs, bounds + np.searchsorted(large_idx, bounds))


def delta_decode(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`delta_encode` into a flat array and the boundaries of each payload's slice."""
    limbs, bounds = unpack_values(payloads, "<u2")
    deltas = limbs.astype(np.int64)
    high_limb_idx = np.flatnonzero(limbs >= CONTINUATION_BIT)
    deltas[high_limb_idx] = deltas[high_limb_idx] - CONTINUATION_BIT << LIMB_BITS
    prefix_sums = sizes_to_offsets(deltas)
    values = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return np.delete(values, high_limb_idx), bounds - np.searchsorted(
        high_limb_idx, bounds
    )


def pack_flags(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Bit-pack each slice of booleans into a binary payload."""
    bounds = sizes_to_offsets(-(-sizes // 8))
    padded = np.zeros(8 * bounds[-1], bool)
    padded[ranges(8 * bounds[:-1], sizes)] = flags
    return pack_values(np.packbits(padded), bounds)


def unpack_flags(payloads: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`pack_flags`, given the number of booleans in each payload."""
    packed, bounds = unpack_values(payloads, "u1")
    return np.unpackbits(packed).view(bool)[ranges(8 * bounds[:-1], sizes)]
