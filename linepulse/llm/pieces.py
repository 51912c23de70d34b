"""Batch tokenisation that encodes each distinct piece of text only once.

Byte-level BPE pre-tokenises text with a regex and encodes each match independently. A text can therefore be split
at any guaranteed match boundary, and most of the resulting pieces are cache hits.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from linepulse.llm.words import sizes_to_offsets
from linepulse.toolkit import files

# Pre-tokenisation regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
REMEMBERED_PIECES = 500_000
LONGEST_REMEMBERED = 64
PIECES_PER_STRING = 128

ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
OTHER_ASCII = bytes(byte < 0x80 and not ALPHANUMERIC[byte] for byte in range(256))
DEFINITE_NON_WHITESPACE = bytes(
    byte > 0x20 and byte not in MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)
)


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read a file from a URI or a path local to the caller. Bare file names resolve against ``$TOKENIZER_DIR``."""
    if "://" in path:
        return files.read_text(spark, path)
    base_dir = "" if os.sep in path else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text("utf-8")


def pack_token_ids(token_ids: pa.Array) -> pa.Array:
    """Pack each list of token ids as little-endian unsigned 32-bit integers."""
    sizes = 4 * token_ids.value_lengths().fill_null(0).to_numpy()
    return binary_array(
        token_ids.flatten().to_numpy().astype("<u4"), sizes_to_offsets(sizes)
    ).cast(pa.binary())


def binary_array(data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def gather_bytes(
    values: pa.Array, indices: pa.Array, bounds: np.ndarray
) -> tuple[pa.Buffer, np.ndarray]:
    """Concatenate the large binary values at ``indices``. Return the buffer and the byte offsets at ``bounds``."""
    _, offsets, data = values.take(indices).buffers()
    return data, np.frombuffer(offsets, np.int64, len(indices) + 1)[bounds]


def find_piece_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets, including ``text_offsets``, where the texts can be split without changing pre-tokenisation."""

    def build_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    raw = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    precedes_non_space = build_mask(DEFINITE_NON_WHITESPACE)[1:] & ~is_boundary[1:-1]
    # The last character of a whitespace run is split off: a space prefixes the next match, a newline matches alone.
    is_last_newline = (raw[:-1] == ord("\n")) & precedes_non_space
    is_boundary[:-2] |= is_last_newline | (raw[:-1] == ord(" ")) & precedes_non_space
    is_boundary[1:-1] |= (
        is_last_newline | build_mask(ALPHANUMERIC)[:-1] & build_mask(OTHER_ASCII)[1:]
    )
    return np.flatnonzero(is_boundary)


def concatenate_pieces(pieces: Sequence[bytes]) -> Iterator[bytes]:
    """Yield the pieces in order, concatenating them where the next piece's leading space preserves pre-tokenisation."""
    start = 0
    for i, piece in enumerate(pieces):
        if (
            i - start == PIECES_PER_STRING
            or len(piece) < 2
            or piece[0] != ord(" ")
            or not DEFINITE_NON_WHITESPACE[piece[1]]
        ):
            yield b"".join(pieces[start:i])
            start = i
    yield b"".join(pieces[start:])


class PieceCache:
    """Caching text encoder that calls ``encode_new`` to map uncached pieces to their packed 32-bit token ids."""

    def __init__(
        self,
        encode_new: Callable[[list[bytes]], list[bytes]],
        capacity: int = REMEMBERED_PIECES,
    ):
        self.encode_new = encode_new
        self.capacity = capacity
        self.known = {}

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        boundaries = find_piece_boundaries(data, text_offsets)
        pieces = binary_array(data, boundaries).dictionary_encode()
        encoded = self._recall(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = gather_bytes(
            pa.array(encoded, pa.large_binary()),
            pieces.indices,
            np.searchsorted(boundaries, text_offsets),
        )
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32),
            np.frombuffer(ids, np.int32, offsets[-1] // 4),
        )

    def _recall(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self.known.get, pieces))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self.known) + len(miss_indices) > self.capacity:
            # Evict the newest entries first (LIFO), since frequent pieces tend to be cached early.
            for _ in range(len(self.known) - 3 * self.capacity // 4):
                self.known.popitem()
        uncached = [pieces[i] for i in miss_indices]
        for i, piece, ids in zip(
            miss_indices, uncached, self.encode_new(uncached), strict=True
        ):
            encoded[i] = ids
            if len(piece) <= LONGEST_REMEMBERED:
                self.known[piece] = ids
        return encoded
