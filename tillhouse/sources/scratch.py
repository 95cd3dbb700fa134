"""Intermediate tables stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, use a temporary folder in local mode and raise otherwise."""
    configured_folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).subfolder_until_exit("tillhouse")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for temporary data that is needed only while this application runs."""
    folder = _scoped_scratch_folder.get() or _get_application_folder(
        spark, get_checkpoint_folder(spark)
    )
    return f"{folder}/{label}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope a scratch folder to the `with` block and delete it on exit. Intended for long-running applications."""
    with Folder(
        spark, _get_application_folder(spark, get_checkpoint_folder(spark))
    ).subfolder_for_block("block") as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back, computing it once and truncating its lineage.

    Unlike `checkpoint()`, this allows downstream column pruning and gives the planner accurate size
    statistics; estimates propagated through iterative joins grow without bound.

    The table is read back in the `spark` session, if given. Stateful streaming micro-batches need this:
    their own session has adaptive query execution disabled, so it neither rebalances nor splits skewed joins.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, label: str, agg_expr: str, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of one SQL aggregate, such as a convergence check."""
    materialized_df = materialize(df, label, spark)
    # An Observation would avoid this scan, but in Spark 4.1 it leaves the session unusable for Spark ML.
    return materialized_df, materialized_df.selectExpr(agg_expr).collect()[0][0]
