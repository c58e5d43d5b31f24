"""SparkSession helpers for temporary config overrides, concurrent jobs and shuffle cleanup."""

import gc
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring the original on exit."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many small files per task.

    By default, Spark runs one listing task per directory and assumes a 4 MB open cost per file.
    """
    n_tasks = str(4 * spark.sparkContext.defaultParallelism)
    with (
        setting(
            spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_tasks
        ),
        setting(spark, "spark.sql.files.openCostInBytes", "32k"),
    ):
        yield


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` for each item in a thread pool, since one job may not saturate the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so Spark deletes unreferenced shuffle files.

    Spark only cleans them up after a driver GC, which may otherwise not run for 30 minutes.
    """
    gc.collect()
    # Py4J releases JVM references from a background thread that polls once per second.
    time.sleep(1.2)
    spark._jvm.System.gc()
