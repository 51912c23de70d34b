"""Substring deduplication with a count-min sketch prefilter.

The corpus is materialized once as compressed blocks of consecutive rows, so skewed ids or texts cannot inflate a
block. Blocks, sketch strips and buckets are few and large, so they are assigned to tasks round-robin; hash
partitioning would give some tasks several.

1. Each block counts its word windows in a count-min sketch. The sketch is sized for the whole corpus, so per-block
   sketches are sparse and the merged sketch stays distributed: each task sums one strip (a range of cells) and reports
   which of each block's cells stayed below two. Nothing is broadcast, and the error rate is independent of corpus size.
2. A window with such a cell is guaranteed to be unique. Only the remaining candidates are grouped, by a 128-bit digest
   of their words, to find the first occurrence of each. Each block deduplicates its windows before the shuffle.
3. Every candidate window that is not a first occurrence is removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from linepulse.llm import parcels
from linepulse.llm.columns import SPANS_SCHEMA, document_id, document_text, remove_spans
from linepulse.llm.words import Words, mix, sizes_to_offsets, run_starts
from linepulse.llm.workers import prepare_workers, encode_utf8
from linepulse.toolkit.scratch import materialize

WINDOW_WORDS = 20
BLOCK_BYTES, ROW_BYTES = 2 << 20, 12
TASK_WINDOWS = 2 << 20
MOST_TASK_WINDOWS = 64 << 20
BACKLOG, DIGESTS_AT_ONCE = 500_000, 50_000
SKETCH_ROWS, CELLS_PER_WINDOW = 2, 8
MAX_DOC_ID = np.iinfo(np.int64).max
# A block id stores its position within the input partition in this many low bits, and the partition id above them.
POSITION_BITS = 33
# Blocks are large and already compressed, so Parquet should buffer only a few of them in memory at a time.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
OCCURRENCE_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
        ("block", "<i8"),
        ("word", "<i8"),
    ]
)

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    task_windows: int = TASK_WINDOWS,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are delimited by ASCII whitespace. Occurrences are ordered by document id, then by position within the
    document. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed UTF-8 byte
    ranges) and ``text`` (the remaining text, with its original whitespace).

    Null texts are returned empty, and texts shorter than a window unchanged; a very long text gets a larger block.
    Null ids sort last. Rows with the same id are separate documents in read order, so the text of a duplicated row is
    kept once. Other columns are ignored, and empty input gives an empty result.

    ``block_bytes`` and ``task_windows`` bound task memory and do not affect the result. Every block writes to every
    task, so beyond a terabyte both should scale with the square root of the corpus size to avoid tiny shuffle records.
    """
    if window < 1 or not 1 <= task_windows <= MOST_TASK_WINDOWS:
        raise ValueError(
            f"a window has at least one word, and a task 1 to {MOST_TASK_WINDOWS} windows"
        )
    prepare_workers(documents.sparkSession)
    packed_df = documents.select(
        document_id(), document_text().alias("text")
    ).mapInArrow(partial(_pack_blocks, block_bytes), "n_windows long, documents binary")
    materialized_df = materialize(
        packed_df.withColumn("block", monotonically_increasing_id()),
        BLOCK_WRITE_OPTIONS,
    )
    stats = materialized_df.agg(
        F.sum("n_windows"), F.count("*"), F.max(shiftright("block", POSITION_BITS)) + 1
    ).first()
    total_windows, num_blocks, num_partitions = (value or 1 for value in stats)
    layout = _BlockSlotLayout(num_blocks, num_partitions)
    buckets = -(-total_windows // task_windows)
    blocks_df = layout.seated(materialized_df.select("block", "documents"))
    sketch = CountMinSketch(
        window,
        width=CELLS_PER_WINDOW * total_windows,
        strip=SKETCH_ROWS * CELLS_PER_WINDOW * task_windows,
    )

    def merge(batches: Batches) -> Batches:
        return sketch.merge(batches)

    strips = blocks_df.mapInArrow(sketch.count, "strip long, block long, cells binary")
    strips = _repartition_by_slot(strips, col("strip"), buckets).groupBy("seat")
    unique_flags_df = strips.applyInArrow(
        merge, "strip long, block long, single binary"
    )
    with_flags_df = layout.beside(
        blocks_df,
        unique_flags_df,
        collect_list(struct("strip", "single")).alias("answers"),
    )
    candidates_df = with_flags_df.mapInArrow(
        sketch.estimate, "block long, suspects binary"
    )
    with_candidates_df = layout.beside(
        blocks_df, candidates_df, first("suspects").alias("suspects")
    )

    occurrences = with_candidates_df.mapInArrow(
        partial(_emit_duplicate_candidates, window, buckets),
        "bucket long, block long, digests binary, doc_ids binary, words binary",
    )
    occurrences = _repartition_by_slot(occurrences, col("bucket"), buckets).groupBy(
        "seat"
    )
    first_occurrences_df = occurrences.applyInArrow(
        _reduce_to_first_occurrences, "block long, words binary"
    )
    with_spans_df = layout.beside(
        with_candidates_df, first_occurrences_df, collect_list("words").alias("firsts")
    ).mapInArrow(
        partial(_mark_duplicates, window),
        f"doc_id long, n_words long, n_removed long, spans {SPANS_SCHEMA}, text string",
    )
    return with_spans_df.withColumn("text", remove_spans(col("text"), col("spans")))


class CountMinSketch:
    """A count-min sketch of word windows whose counters saturate at two, partitioned into strips of ``strip`` cells."""

    def __init__(self, window: int, width: int, strip: int):
        self.window = window
        self.width = width
        self.strip = strip

    def _cells(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each window in a block, and the window's cell in each sketch row."""
        window_starts, hashes = Words(
            encode_utf8(_deserialize_block(block)["text"])
        ).windows(self.window)
        cells_by_row = [
            row * self.width + mix(hashes + row) % self.width
            for row in range(SKETCH_ROWS)
        ]
        return window_starts, np.concatenate(cells_by_row).view(np.int64)

    def count(self, blocks: Batches) -> Batches:
        """Yield each block's sparse sketch as one cell list per strip, repeating each cell by its counter value."""
        for block in _rows(blocks):
            cells, counts = np.unique(self._cells(block)[1], return_counts=True)
            strips, cells = np.divmod(
                np.repeat(cells, np.minimum(counts, 2)), self.strip
            )
            strips, bounds = parcels.find_runs(strips)
            block_ids = pa.repeat(block["block"][0], len(strips))
            yield pa.record_batch(
                {
                    "strip": strips,
                    "block": block_ids,
                    "cells": parcels.delta_encode(cells, bounds),
                }
            )

    def merge(self, lists: Batches) -> Batches:
        """Sum one strip across all sketches and flag the entries in each block's cell list whose total count is one.

        Lists whose cells are all saturated are dropped immediately with no output, so frequent windows use no memory.
        """
        counters = np.zeros(self.strip, np.uint8)
        pending_batches = []
        for batch in lists:
            entries, bounds = parcels.delta_decode(batch["cells"])
            cells, counts = np.unique(entries.astype(np.int32), return_counts=True)
            counters[cells] = np.minimum(counters[cells] + counts, 2)
            pending_batches.append(
                batch.filter(
                    np.logical_or.reduceat(counters[entries] == 1, bounds[:-1])
                )
            )
        for batch in pending_batches:
            entries, bounds = parcels.delta_decode(batch["cells"])
            unique_flags = parcels.pack_flags(counters[entries] == 1, np.diff(bounds))
            yield batch.select(["strip", "block"]).append_column("single", unique_flags)

    def estimate(self, blocks: Batches) -> Batches:
        """Yield the starting word indices of candidate duplicates: windows whose minimum merged counter is two."""
        for block in _rows(blocks):
            (window_starts, cells), strip_results = (
                self._cells(block),
                block["answers"].flatten(),
            )
            cells, inverse, counts = np.unique(
                cells, return_inverse=True, return_counts=True
            )
            entry_offsets = sizes_to_offsets(np.minimum(counts, 2))
            strip_starts = strip_results.field("strip").to_numpy() * self.strip
            starts, stops = entry_offsets[
                np.searchsorted(cells, [strip_starts, strip_starts + self.strip])
            ]
            is_unique = np.zeros(entry_offsets[-1], bool)
            sizes = stops - starts
            is_unique[parcels.ranges(starts, sizes)] = parcels.unpack_flags(
                strip_results.field("single"), sizes
            )
            candidates = window_starts[
                ~is_unique[entry_offsets[inverse]].reshape(SKETCH_ROWS, -1).any(axis=0)
            ]
            encoded = parcels.delta_encode(candidates, np.array([0, len(candidates)]))
            yield pa.record_batch({"block": block["block"], "suspects": encoded})


def _pack_blocks(block_bytes: int, documents: Batches) -> Batches:
    """Pack consecutive rows into compressed blocks, each with an upper bound on its window count."""

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(batches)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_batch(rows)
        compressed = zstandard.compress(sink.getvalue())
        return pa.record_batch(
            {
                "n_windows": [len(Words(encode_utf8(rows["text"])))],
                "documents": [compressed],
            }
        )

    buffer, buffered_bytes = [], 0
    for batch in documents:
        start = 0
        for stop, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            buffered_bytes += length + ROW_BYTES
            if buffered_bytes >= block_bytes:
                yield serialize_block([*buffer, batch[start:stop]])
                buffer, buffered_bytes, start = [], 0, stop
        buffer.append(batch[start:])
    if buffered_bytes:
        yield serialize_block(buffer)


def _emit_duplicate_candidates(window: int, buckets: int, blocks: Batches) -> Batches:
    """Yield the earliest occurrence of each candidate window within each block, bucketed by digest."""
    for block in _rows(blocks):
        documents, (window_starts, _) = _deserialize_block(block), parcels.delta_decode(
            block["suspects"]
        )
        words = Words(
            [b" ".join(text.split()) for text in encode_utf8(documents["text"])]
        )
        digests = b"".join(
            b"".join(map(xxhash.xxh3_128_digest, words.slices(chunk, window)))
            for chunk in np.array_split(
                window_starts, 1 + len(window_starts) // DIGESTS_AT_ONCE
            )
        )
        doc_ids = (
            documents["doc_id"]
            .fill_null(MAX_DOC_ID)
            .to_numpy()[words.owners[window_starts]]
        )
        occurrences = _deduplicate_by_digest(
            _occurrences(
                np.frombuffer(digests, "<u8"),
                doc_ids,
                block["block"].to_numpy(),
                window_starts,
            )
        )
        occurrences = occurrences[
            np.lexsort((occurrences["word"], occurrences["low"] % buckets))
        ]
        bucket_ids, bounds = parcels.find_runs(occurrences["low"] % buckets)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "block": pa.repeat(block["block"][0], len(bucket_ids)),
                "digests": parcels.pack_values(
                    np.column_stack((occurrences["high"], occurrences["low"])),
                    2 * bounds,
                ),
                "doc_ids": parcels.pack_values(occurrences["doc_id"], bounds),
                "words": parcels.delta_encode(occurrences["word"], bounds),
            }
        )


def _reduce_to_first_occurrences(lists: Batches) -> Batches:
    """Incrementally reduce a bucket to the first occurrence of each window, and group the results by block."""
    buffer, num_unsorted = [], 0
    for batch in lists:
        digests, _ = parcels.unpack_values(batch["digests"], "<u8")
        doc_ids, bounds = parcels.unpack_values(batch["doc_ids"], "<i8")
        source_block_ids = np.repeat(batch["block"].to_numpy(), np.diff(bounds))
        buffer.append(
            _occurrences(
                digests,
                doc_ids,
                source_block_ids,
                parcels.delta_decode(batch["words"])[0],
            )
        )
        num_unsorted += len(buffer[-1])
        if num_unsorted > max(BACKLOG, len(buffer[0])):
            buffer = [_deduplicate_by_digest(np.concatenate(buffer))]
            num_unsorted = 0
    first_occurrences = _deduplicate_by_digest(np.concatenate(buffer))
    first_occurrences = first_occurrences[
        np.lexsort((first_occurrences["word"], first_occurrences["block"]))
    ]
    block_ids, bounds = parcels.find_runs(first_occurrences["block"])
    yield pa.record_batch(
        {
            "block": block_ids,
            "words": parcels.delta_encode(first_occurrences["word"], bounds),
        }
    )


def _mark_duplicates(window: int, blocks: Batches) -> Batches:
    for block in _rows(blocks):
        documents = _deserialize_block(block)
        words = Words(encode_utf8(documents["text"]))
        is_duplicate = np.zeros(len(words), bool)
        is_duplicate[parcels.delta_decode(block["suspects"])[0]] = True
        is_duplicate[parcels.delta_decode(block["firsts"].flatten())[0]] = False
        duplicate_starts = np.flatnonzero(is_duplicate)
        removed_counts, spans = words.cover(duplicate_starts, duplicate_starts + window)
        columns = [
            documents["doc_id"],
            words.counts,
            removed_counts,
            spans,
            documents["text"],
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "spans", "text"]
        )


def _occurrences(
    digests: np.ndarray,
    doc_ids: np.ndarray,
    blocks: np.ndarray,
    window_starts: np.ndarray,
) -> np.ndarray:
    occurrences = np.empty(len(window_starts), OCCURRENCE_DTYPE)
    occurrences["high"], occurrences["low"] = digests.reshape(-1, 2).T
    occurrences["doc_id"], occurrences["block"], occurrences["word"] = (
        doc_ids,
        blocks,
        window_starts,
    )
    return occurrences


def _deduplicate_by_digest(occurrences: np.ndarray) -> np.ndarray:
    """Return the first occurrence of each digest."""
    columns = {field: occurrences[field] for field in OCCURRENCE_DTYPE.names}
    order = pc.sort_indices(
        pa.table(columns), [(field, "ascending") for field in columns]
    )
    occurrences = occurrences.take(order.to_numpy().view(np.int64))
    return occurrences.compress(run_starts(occurrences["high"], occurrences["low"]))


def _repartition_by_slot(df: DataFrame, slot: Column, num_slots: int) -> DataFrame:
    """Add ``slot`` as the ``seat`` column and distribute the roughly ``num_slots`` slots round-robin across partitions."""
    num_partitions = min(
        num_slots, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.withColumn("seat", slot.cast("int")).repartitionById(
        num_partitions, "seat"
    )


@dataclass(frozen=True)
class _BlockSlotLayout:
    """Maps ``count`` blocks to slots: the first block of each of the input ``partitions``, then the second, and so on."""

    count: int
    partitions: int

    def seated(self, df: DataFrame) -> DataFrame:
        """Repartition rows by the slot of their ``block``."""
        partition = shiftright("block", POSITION_BITS)
        position = col("block") % (1 << POSITION_BITS)
        return _repartition_by_slot(
            df, partition + self.partitions * position, self.count
        )

    def beside(
        self, blocks: DataFrame, metadata_df: DataFrame, agg_expr: Column
    ) -> DataFrame:
        """Left-join aggregated metadata to each block. Forcing a sort-merge join lets all passes reuse one block shuffle."""
        return blocks.join(
            self.seated(metadata_df).groupBy("seat").agg(agg_expr).hint("merge"),
            "seat",
            "left",
        )


def _deserialize_block(block: pa.RecordBatch) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        zstandard.decompress(block["documents"][0].as_buffer())
    ).read_next_batch()


def _rows(batches: Batches) -> Batches:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))
