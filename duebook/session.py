"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# A single vendor or installment can account for a large share of all rows. By default Spark does
# not split a skewed join partition if that adds a shuffle; here the extra shuffle is worthwhile.
_REQUIRED_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Above this partition count, a map task reports only its average block size. That hides skewed
# partitions from adaptive query execution (AQE) unless the skew factor is set at startup.
_MAX_MEASURED_PARTITIONS = 2000
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

_RECOMMENDED_CONF = {
    _SKEWED_BLOCK_FACTOR_KEY: "5",
    "spark.ui.enabled": "false",
    # The jobs have most stages in common, so reuse compiled code through the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For jobs that rewrite the full accounting dataset.
PARQUET_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# For jobs that materialize the result of each step. Without this, a step's shuffle files stay on
# disk until JVM garbage collection runs.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def start_session(
    name: str = "duebook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs; ``settings`` override the defaults."""
    conf = {**_REQUIRED_CONF, **_RECOMMENDED_CONF, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Apply the required settings to an existing session, preserving any values already set."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    has_accurate_sizes = get_shuffle_partitions(spark) <= _MAX_MEASURED_PARTITIONS
    if (
        not has_accurate_sizes
        and spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, None) is None
    ):
        warnings.warn(
            f"hot keys can go unnoticed without {_SKEWED_BLOCK_FACTOR_KEY}",
            stacklevel=2,
        )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``settings`` that are not already set, for the duration of the ``with`` block."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run one Spark job per item concurrently to make use of idle executor cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
