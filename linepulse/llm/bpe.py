"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its own, yields the
same two tokens (Berglund and van der Merwe, 2023). Each prefix of a text therefore has one valid last token: the only
token that ends there and is compatible with the last token of the preceding prefix. A table of these tokens stores
the encoding of every prefix. Appending never changes an entry, and an edit changes only nearby entries.
"""

import base64
import math
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8

from linepulse.llm.pieces import (
    SPLIT_PATTERN,
    PieceCache,
    binary_array,
    gather_bytes,
    pack_token_ids,
    find_piece_boundaries,
    read_vocabulary_file,
)
from linepulse.llm.words import sizes_to_offsets
from linepulse.llm.workers import BATCH_BYTES, prepare_workers, make_text_udf

NO_TOKEN = -1
STEP_CACHE_SIZE = 1 << 17
BYTES = [bytes([byte]) for byte in range(256)]


class BytePairCodec:
    """BPE column functions backed by a rank file with one base64 token and its rank per line.

    Rows are processed independently, so document ids, duplicate rows, extra columns and empty tables need no special
    handling. The file is read on the driver and broadcast; its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        prepare_workers(spark)
        self.spark = spark
        self.shared = spark.sparkContext.broadcast(
            _parse_ranks(read_vocabulary_file(spark, ranks_path))
        )

    def encode(self, text: Column) -> Column:
        """Encode text of any length as token ids. Null or empty text yields an empty array.

        Special tokens are not recognised, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self.shared

        def encode(texts: Sequence[bytes]) -> pa.Array:
            return broadcast_vocab.value.encoder.encode(texts)

        return make_text_udf(self.spark, encode, "array<int>", 2 * BATCH_BYTES)(
            make_valid_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null arrays and null ids decode to empty bytes; an unknown id raises an error."""
        broadcast_vocab = self.shared

        def decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token ``ids``, the ids ``packed`` as 32-bit integers, and the ``decoded`` bytes.

        Selecting these separately would make Spark re-encode the text for each one.
        """
        broadcast_vocab = self.shared

        def build_struct(ids: pa.Array) -> pa.Array:
            fields = {
                "ids": ids,
                "packed": pack_token_ids(ids),
                "decoded": broadcast_vocab.value.decode(ids),
            }
            return pa.record_batch(fields).to_struct_array()

        return arrow_udf(
            build_struct, "struct<ids: array<int>, packed: binary, decoded: binary>"
        )(self.encode(text))

    def edit(self, ids: Column, start: Column, stop: Column, text: Column) -> Column:
        """Return the ids after replacing bytes ``start`` to ``stop`` with ``text``, re-encoding only near the edit.

        Both offsets must be on character boundaries. An offset that is null or past the end means the end of the text.
        """
        broadcast_vocab = self.shared

        def edit(texts: Sequence[bytes], *columns: pa.Array) -> pa.Array:
            edited = map(
                broadcast_vocab.value.encoder.edit,
                *(column.to_pylist() for column in columns),
                texts,
            )
            return pa.array(list(edited), pa.list_(pa.int32()))

        return make_text_udf(self.spark, edit, "array<int>")(
            text, ids, start.cast("long"), stop.cast("long")
        )

    def append(self, ids: Column, text: Column) -> Column:
        """Return the token ids of the original text with ``text`` appended."""
        return self.edit(ids, lit(None), lit(None), text)


class Vocabulary:
    """Tokens indexed by rank, with the merge pair that produces each one."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or not all(
            byte in ranks for byte in BYTES
        ):
            raise ValueError(
                "ranks must run from 0 without gaps and cover all 256 bytes"
            )
        self.ranks = dict(ranks)
        self.tokens = sorted(ranks, key=ranks.get)
        self.longest = max(map(len, ranks))
        merged = {rank: self.merge(token, stop_at=2) for token, rank in ranks.items()}
        self.halves = {
            rank: tuple(map(ranks.get, parts))
            for rank, parts in merged.items()
            if len(parts) == 2
        }
        self.in_order = all(
            part < rank
            for rank, pair in self.halves.items()
            for part in pair
            if part in self.halves
        )

    def merge(self, data: bytes, stop_at: int = 1) -> list[bytes]:
        """Run naive BPE, repeatedly merging the leftmost lowest-ranked pair. Intended for one or two tokens."""
        parts = [BYTES[byte] for byte in data]
        while len(parts) > stop_at:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [self.tokens[min_rank]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as the same two tokens."""
        if left == NO_TOKEN:
            return True
        tokens = self.tokens
        merge_pairs = self.halves
        rank_limit = math.inf
        if not self.in_order:
            return self.merge(tokens[left] + tokens[right]) == [
                tokens[left],
                tokens[right],
            ]
        # Undo merges at the token boundary in reverse order. No cross-boundary merge may precede the one undone.
        while self.ranks.get(tokens[left] + tokens[right], math.inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return binary_array(
            *gather_bytes(self._token_array, id_lists.flatten(), offsets)
        ).cast(pa.binary())

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    @cached_property
    def encoder(self) -> "Encoder":
        """The per-process encoder, whose piece cache is reused across tasks."""
        return Encoder(self)


class Encoder:
    """Encodes texts using prefix tables, with bounded caches for pieces and state transitions."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.sizes = [len(token) for token in vocabulary.tokens]
        self.beginnings = {
            token[:size]
            for token in vocabulary.tokens
            for size in range(1, len(token) + 1)
        }
        self.fits = lru_cache(STEP_CACHE_SIZE)(vocabulary.fits)
        self.step = lru_cache(STEP_CACHE_SIZE)(self._step)
        self.encode = PieceCache(self._encode_pieces).encode

    def _step(
        self, suffix: bytes, byte: int
    ) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """Consume a byte; return the longest suffix that is a token prefix, and each (token, size) ending here."""
        ranks, merge_pairs, suffix = (
            self.vocabulary.ranks,
            self.vocabulary.halves,
            suffix + BYTES[byte],
        )
        while suffix not in self.beginnings:
            suffix = suffix[1:]
        candidates = (
            (ranks.get(suffix[-size:]), size) for size in range(len(suffix), 0, -1)
        )
        return suffix, tuple(
            (token, size)
            for token, size in candidates
            if size == 1 or token in merge_pairs
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces, sorting their regex matches so that consecutive matches reuse their common prefix."""
        piece_matches = [
            [match.encode() for match in self.split(piece.decode())] for piece in pieces
        ]
        table = PrefixTable(self)
        ranks = self.vocabulary.ranks
        encoded = {}
        for match in sorted({match for matches in piece_matches for match in matches}):
            if match in ranks:
                encoded[match] = array("i", [ranks[match]]).tobytes()
                continue
            prefix_length = 0
            for old_byte, new_byte in zip(table.data, match):
                if old_byte != new_byte:
                    break
                prefix_length += 1
            table.truncate(prefix_length)
            table.append(match[prefix_length:])
            encoded[match] = array("i", table.ids()).tobytes()
        return [
            b"".join([encoded[match] for match in matches]) for matches in piece_matches
        ]

    def edit(
        self, ids: list[int] | None, start: int | None, stop: int | None, text: bytes
    ) -> list[int]:
        """Apply an edit, re-encoding only between the nearest piece boundaries common to the old and new text."""
        ids = ids or []
        old = b"".join(self.vocabulary.tokens[token] for token in ids)
        start, stop = (
            len(old) if offset is None else min(offset, len(old))
            for offset in (start, stop)
        )
        if not 0 <= start <= stop:
            raise ValueError(f"cannot edit bytes {start} to {stop}")
        new = old[:start] + text + old[stop:]
        size_delta = len(text) - (stop - start)
        old_boundaries, new_boundaries = (
            find_piece_boundaries(data, np.array([0, len(data)])) for data in (old, new)
        )
        left = np.intersect1d(
            old_boundaries[old_boundaries < max(start, 1)], new_boundaries
        )[-1]
        right = np.intersect1d(
            old_boundaries[old_boundaries >= stop], new_boundaries - size_delta
        )[0]
        token_start, token_stop = np.searchsorted(
            sizes_to_offsets([self.sizes[token] for token in ids]), [left, right]
        )
        return (
            ids[:token_start]
            + self.encode([new[left : right + size_delta]])[0].as_py()
            + ids[token_stop:]
        )


class PrefixTable:
    """Prefix encodings of a single regex match: ``last[n]`` is the last token in the encoding of ``data[:n]``."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.data = bytearray()
        self.last = [NO_TOKEN]
        self.tails = [b""]

    def append(self, data: bytes) -> None:
        """Extend the table in time linear in the length of ``data``."""
        step = self.encoder.step
        is_compatible = self.encoder.fits
        last_tokens = self.last
        suffixes = self.tails
        self.data += data
        for byte in data:
            suffix, candidates = step(suffixes[-1], byte)
            suffixes.append(suffix)
            for token, size in candidates:
                if is_compatible(last_tokens[-size], token):
                    last_tokens.append(token)
                    break

    def truncate(self, size: int) -> None:
        """Keep the first ``size`` bytes. Their entries stay valid."""
        del self.data[size:], self.last[size + 1 :], self.tails[size + 1 :]

    def replace(self, start: int, stop: int, replacement: bytes) -> None:
        """Replace a byte range and recompute the affected entries.

        Once a run of entries as long as the longest token is unchanged, all later entries can be reused.
        """
        trailing_data = self.data[stop:]
        old_last_tokens = self.last[stop + 1 :]
        old_suffixes = self.tails[stop + 1 :]
        self.truncate(start)
        self.append(replacement)
        max_token_size = self.encoder.vocabulary.longest
        for offset in range(
            max_token_size, len(trailing_data) + max_token_size, max_token_size
        ):
            self.append(trailing_data[offset - max_token_size : offset])
            if (
                self.last[-max_token_size:]
                == old_last_tokens[offset - max_token_size : offset]
            ):
                self.data += trailing_data[offset:]
                self.last += old_last_tokens[offset:]
                self.tails += old_suffixes[offset:]
                break

    def ids(self) -> list[int]:
        """Return the token ids for all bytes by backtracking through the table."""
        ids = []
        offset = len(self.data)
        last_tokens = self.last
        sizes = self.encoder.sizes
        while offset:
            ids.append(last_tokens[offset])
            offset -= sizes[last_tokens[offset]]
        return ids[::-1]


@lru_cache(maxsize=2)
def _parse_ranks(content: str) -> Vocabulary:
    lines = (line.rpartition(" ") for line in content.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, _, rank in lines})
