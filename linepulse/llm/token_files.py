"""On-disk storage for a tokenised corpus, with one wavelet matrix per shard.

``shards/`` has one zstd-compressed Parquet file per shard. Its single row holds the ids and lengths of consecutive
whole documents, and the bit-planes and rank directories of their tokens. Tokens can be read by position, counted and
located without decoding the shard. Spark commits the files, so an executor failure leaves no partial output.

Each shard stores its partition id (``part``) and its token ``offset`` within that partition. ``manifest.json``,
written last, records the start position of each partition in the corpus.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linepulse.llm.columns import document_id, document_text
from linepulse.llm.pieces import (
    PieceCache,
    binary_array,
    pack_token_ids,
    read_vocabulary_file,
    concatenate_pieces,
)
from linepulse.llm.wavelet import WaveletMatrix
from linepulse.llm.words import sizes_to_offsets
from linepulse.llm.workers import (
    BATCH_BYTES,
    iter_chunk_slices,
    prepare_workers,
    encode_utf8,
)
from linepulse.toolkit import files
from linepulse.toolkit.small_tables import create_local_dataframe

SHARD_TOKENS = 4 << 20
TOKENS_PER_BATCH = 1 << 20
SHARD_SCHEMA = "part long, offset long, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, planes binary, ranks binary"

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenFiles":
    """Tokenise each text with a ``tokenizers`` JSON file, append ``end_id``, and write shards sorted by document id.

    No special tokens are added, and special token strings in the input are encoded as plain text. A null or empty
    text yields only the end id, and invalid UTF-8 is replaced with U+FFFD. A shard is flushed after the document that
    brings it to ``shard_tokens``, so documents are never split. Null ids sort last; rows with duplicate ids are all
    kept, ordered by text hash. Other columns are ignored, empty input produces a corpus with no tokens, and the write
    fails if the folder already contains shards.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(
            "the end id must fit a signed 32-bit integer and not be negative"
        )
    spark = documents_df.sparkSession
    prepare_workers(spark)
    tokenizer = spark.sparkContext.broadcast(
        TextTokenizer(read_vocabulary_file(spark, tokenizer_path))
    )
    texts_df = documents_df.select(
        document_id(), make_valid_utf8(document_text()).alias("text")
    )
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = sorted_df.mapInArrow(
        partial(_build_shards, tokenizer, end_id, shard_tokens), SHARD_SCHEMA
    )
    shards_df.write.options(maxRecordsPerFile=1, compression="zstd").parquet(
        f"{folder}/shards"
    )

    # Safe to collect: one row per shuffle partition.
    part_sizes = sorted(
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    *starts, total_tokens = accumulate((size for _, size in part_sizes), initial=0)
    part_starts = [
        [part, start] for (part, _), start in zip(part_sizes, starts, strict=True)
    ]
    manifest = {"end_id": end_id, "n_tokens": total_tokens, "part_starts": part_starts}
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenFiles(spark, folder)


class Shard(NamedTuple):
    """A shard loaded by a task. Document ``i`` spans shard positions ``bounds[i]:bounds[i + 1]``."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


class TokenFiles:
    """Query interface for the output of :func:`write_token_files`. Positions are zero-based and corpus-wide."""

    def __init__(self, spark: SparkSession, folder: str):
        prepare_workers(spark)
        manifest = files.read_json(spark, f"{folder}/manifest.json")
        self.n_tokens = manifest["n_tokens"]
        self.end_id = manifest["end_id"]
        parts_df = create_local_dataframe(
            spark, "part long, part_start long", manifest["part_starts"]
        )
        shards_df = (
            spark.read.schema(SHARD_SCHEMA)
            .parquet(f"{folder}/shards")
            .join(broadcast(parts_df), "part")
        )
        self.shards = shards_df.withColumn("start", col("part_start") + col("offset"))

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (first token position) and ``ids``, including the end id.

        The ids are an array or, if ``packed``, little-endian uint32 bytes as expected by training data loaders.
        """

        def decode_shard(shard: Shard) -> Batches:
            ids = pa.ListArray.from_arrays(
                shard.bounds.astype(np.int32), shard.matrix.values().astype(np.int32)
            )
            starts = shard.start + shard.bounds[:-1]
            table = pa.table(
                {
                    "doc_id": shard.doc_ids,
                    "start": starts,
                    "ids": pack_token_ids(ids) if packed else ids,
                }
            )
            yield from table.to_batches(
                1 + len(table) * TOKENS_PER_BATCH // shard.matrix.size
            )

        return _map_shards(
            self.shards,
            decode_shard,
            f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``doc_id`` and ``token`` at each distinct ``position``, skipping out-of-range positions."""
        targets = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard) -> Batches:
            shard_targets = targets[
                slice(
                    *np.searchsorted(
                        targets, [shard.start, shard.start + shard.matrix.size]
                    )
                )
            ]
            doc_idx = (
                np.searchsorted(shard.bounds, shard_targets - shard.start, "right") - 1
            )
            tokens = shard.matrix.access(shard_targets - shard.start)
            yield pa.record_batch(
                {
                    "position": shard_targets,
                    "doc_id": shard.doc_ids.take(doc_idx),
                    "token": tokens,
                }
            )

        return _map_shards(
            self.shards, lookup_tokens, "position long, doc_id long, token long"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each distinct ``token``. Returns no rows if the corpus is empty."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> Batches:
            yield pa.record_batch(
                {
                    "token": unique_tokens,
                    "occurrences": shard.matrix.count(unique_tokens),
                }
            )

        counts_df = _map_shards(
            self.shards, count_tokens, "token long, occurrences long"
        )
        return counts_df.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def locate_token(shard: Shard) -> Batches:
            positions = shard.matrix.positions(token)
            doc_idx = np.searchsorted(shard.bounds, positions, "right") - 1
            columns = [
                shard.start + positions,
                shard.doc_ids.take(doc_idx),
                positions - shard.bounds[doc_idx],
            ]
            yield pa.record_batch(columns, ["position", "doc_id", "offset"])

        return _map_shards(
            self.shards, locate_token, "position long, doc_id long, offset long"
        )


class TextTokenizer:
    """A ``tokenizers`` wrapper, loaded once per process. Plain byte-level BPE encodings are cached per piece."""

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.splits_by_pattern = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and config["model"]["type"] == "BPE"
            and not (
                config["model"].get("continuing_subword_prefix")
                or config["model"].get("end_of_word_suffix")
            )
            and all(
                character in config["model"]["vocab"]
                for character in ByteLevel.alphabet()
            )
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> PieceCache:
        return PieceCache(self._encode_pieces)

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode concatenated pieces to amortise per-call overhead, then split the ids by piece byte length."""
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, concatenate_pieces(pieces))), np.int32
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]),
            sizes_to_offsets(list(map(len, pieces))),
        )
        return binary_array(ids, 4 * offsets).to_numpy(zero_copy_only=False).tolist()

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if self.splits_by_pattern:
            return self._memory.encode(texts)
        return pa.array(list(map(self._ids, texts)), pa.list_(pa.int32()))


def _build_shards(
    tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    def build_shard() -> pa.RecordBatch:
        planes, ranks = WaveletMatrix.of(
            np.concatenate([chunk for ids in buffer for chunk in (ids, eos)])
        ).to_bytes()
        columns = {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [n_tokens],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [[len(ids) + 1 for ids in buffer]],
        }
        return pa.record_batch({**columns, "planes": [planes], "ranks": [ranks]})

    eos, doc_ids, buffer, offset, n_tokens = np.array([end_id], np.int32), [], [], 0, 0
    for doc_id, ids in _encode_documents(tokenizer.value, batches):
        doc_ids.append(doc_id)
        buffer.append(ids)
        n_tokens += len(ids) + 1
        if n_tokens >= shard_tokens:
            yield build_shard()
            doc_ids, buffer, offset, n_tokens = [], [], offset + n_tokens, 0
    if n_tokens:
        yield build_shard()


def _encode_documents(
    tokenizer: TextTokenizer, batches: Batches
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        texts = encode_utf8(batch["text"])
        for chunk in iter_chunk_slices(texts, 2 * BATCH_BYTES):
            ids = tokenizer.encode(texts[chunk])
            yield from zip(
                doc_ids[chunk],
                np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1]),
            )


def _map_shards(
    shards_df: DataFrame, shard_fn: Callable[[Shard], Batches], schema: str
) -> DataFrame:
    """Apply ``shard_fn`` to every shard and return the results as a DataFrame."""

    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                start, *matrix_fields = (
                    batch[name][row].as_py()
                    for name in ("start", "n_tokens", "planes", "ranks")
                )
                doc_ids = batch["doc_ids"][row].values
                bounds = sizes_to_offsets(batch["lengths"][row].values.to_numpy())
                yield from shard_fn(
                    Shard(
                        start, doc_ids, bounds, WaveletMatrix.from_bytes(*matrix_fields)
                    )
                )

    return shards_df.mapInArrow(map_partition, schema)
