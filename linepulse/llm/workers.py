"""Helpers for running NumPy code on executors, processing text in chunks to bound memory usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from linepulse.toolkit import files
from linepulse.toolkit.scratch import get_shared_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
ARCHIVE = "linepulse-for-workers.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if not any(path.endswith(ARCHIVE) for path in spark.sparkContext.listFiles):
        # Replacement executors fetch the archive again, so it must outlive any scratch scope.
        folder = f"{get_shared_folder(spark)}/linepulse-{uuid.uuid4().hex}"
        files.create_temp_folder(spark, folder)
        files.write_bytes(spark, f"{folder}/{ARCHIVE}", _build_library_archive())
        spark.sparkContext.addPyFile(f"{folder}/{ARCHIVE}")


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_chunk_slices(
    texts: Sequence[bytes], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes without splitting any text. Empty input yields one empty slice."""
    start = current_bytes = 0
    for idx, text in enumerate(texts):
        if current_bytes >= chunk_bytes:
            yield slice(start, idx)
            start, current_bytes = idx, 0
        current_bytes += len(text) + 1
    yield slice(start, len(texts))


def make_text_udf(
    spark: SparkSession,
    chunk_fn: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``chunk_fn(texts, *other_arrays)``, which must return one value per UTF-8 text."""
    prepare_workers(spark)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        texts = encode_utf8(arrays[0])
        return pa.concat_arrays(
            [
                chunk_fn(texts[chunk], *(array[chunk] for array in arrays[1:]))
                for chunk in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    return arrow_udf(process_batch, return_type)
