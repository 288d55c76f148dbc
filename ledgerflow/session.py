"""Utilities for creating and configuring a SparkSession and running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ledgerflow.sources.filesystem import Location

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Compressed Parquet expands to several times its on-disk size in memory.
INPUT_BYTES_PER_PARTITION = 64 << 20
MAX_PARTITIONS = 200_000

# Results do not depend on these settings, so the library also works with an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above 2,000 partitions Spark reports average block sizes, which hides skew from adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same expressions across stages and micro-batches. These two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "ledgerflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the default configuration, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, paths: Iterable[str]) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    The estimate errs on the high side: AQE can coalesce small partitions but cannot split those of an aggregation.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = (
            sum(Location(spark, path).size() for path in paths)
            // INPUT_BYTES_PER_PARTITION
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            min(
                max(num_partitions, spark.sparkContext.defaultParallelism),
                MAX_PARTITIONS,
            ),
        )


@contextmanager
def temporarily(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Override a session setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``jobs``. If a job fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
