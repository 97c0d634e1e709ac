"""SparkSession configuration and a helper for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    # Use RocksDB: the daily quality metrics have no watermark, so their state can exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying SQL defaults not overridden by ``options`` or the cluster.

    Job results do not depend on these settings, so any existing session works too.
    """
    options = {**_STARTUP_OPTIONS, **(options or {})}
    builder = SparkSession.builder.appName("meterflow").config(map=options)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if name not in options and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def sql_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL options. The overrides affect all threads using the session."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    changed_keys = [name for name in options if previous_values[name] != options[name]]
    try:
        for name in changed_keys:
            spark.conf.set(name, options[name])
        yield
    finally:
        for name in changed_keys:
            if previous_values[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_values[name])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
