"""Spark session helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import keytally

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Avoid recompiling generated code: a micro-batch with timers exceeds the default codegen cache of
# 100 classes, and artifact isolation would create a new class loader on every stream start.
_CODEGEN_CACHE_CONF = {
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder tuned for this library's jobs, which rerun the same query plans."""
    builder = SparkSession.builder.appName(name).config(map=_CODEGEN_CACHE_CONF)
    return builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_task_slots(spark: SparkSession) -> int:
    """Estimate how many tasks can run concurrently, allowing for executors not yet registered."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))


def compute_task_count(spark: SparkSession, total_bytes: int, task_bytes: int) -> int:
    """Return the minimum number of tasks of at most ``task_bytes`` that keeps all cores busy.

    The result is capped at ``estimate_task_slots``. More tasks would not finish sooner, and each
    one sends metrics to the driver regardless of its input size.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(total_bytes / cores / task_bytes))
    return min(waves * cores, estimate_task_slots(spark))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is very large without statistics."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def scoped_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(keytally)
