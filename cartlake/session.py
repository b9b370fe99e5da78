"""Spark session helpers: recommended configuration, library settings and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Results never depend on the session time zone; UTC just avoids conversions and makes printed times match labels.
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps no statistics for Spark's default INT96, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column dominates plan construction time in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def session_builder(app_name: str = "cartlake") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and partition counts are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


def get_setting(name: str, default: str) -> str:
    """Return the value of ``spark.cartlake.<name>`` in the active session."""
    return SparkSession.active().conf.get(f"spark.cartlake.{name}", default)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item: each thread needs its own copy of the caller's job group, tags and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
