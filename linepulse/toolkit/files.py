"""Helpers for small files and commit markers on any Hadoop-compatible file system available to the session."""

import hashlib
import json
from typing import Any

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"

Listing = dict[str, list[int]]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` below the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_data_files(spark: SparkSession, path: str) -> Listing:
    """Return the size and modification time of each data file at or under ``path``, keyed by its path suffix."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return {"": [status.getLen(), status.getModificationTime()]}
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    rows = files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime)"
    ).collect()
    root = str(status.getPath())
    return {
        file_path.removeprefix(root): [size, mtime]
        for file_path, size, mtime in sorted(rows)
    }


def fingerprint(listing: Listing) -> str:
    """Return a short hash of a :func:`list_data_files` result, for change detection."""
    return hashlib.sha256(json.dumps(listing).encode()).hexdigest()[:32]


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by :func:`create_temp_folder` in this run. Other paths are ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document without escaping non-ASCII characters."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_text(spark, path))


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a folder as fully written. The commit marker is empty, so it cannot be partially written."""
    write_text(spark, f"{folder}/{COMMIT_MARKER}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the marker written by :func:`commit`."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed folders directly under ``parent``."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{parent}/*/{COMMIT_MARKER}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(glob_path) or ()
    )
