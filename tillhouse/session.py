"""SparkSession configuration and concurrent execution of independent Spark actions."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs rely on at scale. By default Spark skips skew join optimization if it adds a
# shuffle, keeps all streaming state on the heap, and checkpoints state snapshots instead of changelogs.
SCALE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **SCALE_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative jobs and micro-batches reuse more plans than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_ACTIONS = 6

K = TypeVar("K")
V = TypeVar("V")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply any `SCALE_SETTINGS` not already set on the session. They do not affect query results."""
    for name, value in SCALE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' PYTHONPATH in local mode. On a cluster, ship it with --py-files."""
    sc = spark.sparkContext
    root = str(Path(__file__).parents[1])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def run_concurrently(
    spark: SparkSession, action: Callable[[K], V], names: Iterable[K]
) -> dict[K, V]:
    """Run `action` for each name concurrently, so that small tables don't leave the cluster idle.

    The actions inherit the caller's job group and scheduler pool. The first failure is raised
    after all actions have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
