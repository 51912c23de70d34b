"""Intermediate tables stored in a folder shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linepulse.toolkit import files

_SCOPE: ContextVar[list[str] | None] = ContextVar(
    "scratch folders of the current scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``, which only local sessions may leave unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linepulse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when the application or current :func:`scratch_scope` exits."""
    folder = f"{get_shared_folder(spark)}/linepulse-{uuid.uuid4().hex}"
    files.create_temp_folder(spark, folder)
    if (scope_folders := _SCOPE.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the context. Results must be stored elsewhere."""
    scope_folders = []
    token = _SCOPE.set(scope_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in scope_folders:
            files.delete_temp_folder(spark, folder)


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits, for jobs that run indefinitely."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        files.delete_temp_folder(spark, folder)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` for iterative jobs. Its tables are deleted when the context exits."""
    with short_lived_folder(spark) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame, options: Mapping[str, str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a shared Parquet table and read it back, which truncates lineage and survives executor loss.

    ``options`` are passed to the writer, and ``by`` lists the partition columns.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", options, by
    )


def _materialize_to_parquet(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    rows.write.options(**options or {}).parquet(path, partitionBy=list(by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
