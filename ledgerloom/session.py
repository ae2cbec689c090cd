"""Spark session creation, configuration and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import fields
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ledgerloom.settings import Settings

Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A refresh generates far more classes than the default 100, and evicted ones must be recompiled and warmed up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A task writes to this many partition directories concurrently before falling back to a sort-based write.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, opening and listing files is cheap compared with launching a job to do it.
LOCAL_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.hive.gatherFastStats": "false",
    # Keeps all cores busy after a shuffle of a few megabytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark regenerates the plan description after every stage, so use the cheapest format.
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("ledgerloom").config(map=SESSION_OPTIONS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_OPTIONS if is_local(master) else {}
        )
    return builder.config(map=dict(options or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.split("[")[0] == "local"


def option_name(setting: str) -> str:
    """Return the Spark config key for a ledgerloom setting."""
    return f"spark.ledgerloom.{setting}"


def session_settings(spark: SparkSession) -> Settings:
    """Return the settings, overriding defaults with any `spark.ledgerloom.<name>` values in the session config."""
    overrides = {}
    for field in fields(Settings):
        if (raw_value := spark.conf.get(option_name(field.name), None)) is not None:
            overrides[field.name] = getattr(field.type, "fromisoformat", field.type)(
                raw_value
            )
    return Settings(**overrides)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set options on a running session, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Results are returned in the order of `actions`. If one fails, the others still finish before the
    error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
