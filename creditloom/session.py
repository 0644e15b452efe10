"""Spark session setup and helpers for partition counts and concurrent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the cost of building one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds, batches and iterations repeat the same plans; cache generated code to avoid recompiles.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
CONCURRENT_ACTIONS = 6


def get_spark(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("creditloom")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        # Over TCP, delayed ACKs stall many short Python tasks for 40 ms each.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map={**DEFAULT_SETTINGS, **(conf or {})}).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot size, such as stateful ones.

    Uses `spark.sql.shuffle.partitions` if set, otherwise the default parallelism (a task per core).
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(shuffle_partitions or spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrapper = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        # With pinned thread mode off there is nothing to inherit, and `wrapper` is the session.
        futures = [
            pool.submit(wrapper(action) if callable(wrapper) else action)
            for action in actions
        ]
        return [future.result() for future in futures]
