"""SparkSession setup for the CLI, and a helper for running steps concurrently in one session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a popular page's skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression dominates planning in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has hundreds of generated classes; evicted ones would be recompiled on each iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on local disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC SparkSession. ``master`` defaults to the launcher's setting."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        **DEFAULT_SPARK_CONF,
        **(overrides or {}),
    }
    builder = SparkSession.builder.appName("seealso").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small stages do not leave cores idle.

    The steps inherit the caller's job group. Errors are raised only after all steps finish.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
