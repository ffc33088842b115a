"""Spark session setup for the CLI, and helpers for running independent actions concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Set when spark-submit has already started the JVM.
GATEWAY_PORT_ENV_VAR = "PYSPARK_GATEWAY_PORT"
# These settings do not affect results; they only help with data skew and planning time.
DEFAULT_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, applying ``conf_overrides`` on top of the library defaults."""
    builder = SparkSession.builder.appName("trackspark").config(map=DEFAULT_SPARK_CONF)
    if GATEWAY_PORT_ENV_VAR not in os.environ:
        # The default 1 GB of driver memory is not enough to write Parquet on every core.
        builder = builder.config("spark.driver.memory", f"{os.cpu_count() or 1}g")
    return builder.config(map=dict(conf_overrides or {})).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def using_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value within the block and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
