"""SparkSession setup and helpers for running independent job steps concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One name can account for a third of a report, so splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions Spark averages the sizes of shuffle blocks, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Text compresses so well that even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Jobs share most of their generated code, and the default codegen cache is too small for even one job.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Artifact isolation gives each session its own class loader, which slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, use the one from spark-submit."""
    builder = SparkSession.builder.appName("musterbook").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Steps inherit the caller's job group and scheduler pool. If one fails, the rest finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_in_threads(func: Callable, items: Iterable, max_workers: int = 16) -> Iterator:
    """Map an I/O-bound function over items in a thread pool, in batches to limit memory use."""
    with ThreadPoolExecutor(max_workers) as pool:
        for batch in batched(items, 4 * max_workers):
            yield from pool.map(func, batch)
