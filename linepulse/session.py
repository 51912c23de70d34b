"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger("linepulse")

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Speed up small jobs by preserving shuffle parallelism and reducing planning and codegen overhead.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "linepulse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config plus ``conf``; ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items in a thread pool, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)
