"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss, enables column pruning
downstream, and gives the optimizer accurate size statistics for join planning.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It gets a new temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="meterflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch root."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_scratch_root(spark)}/meterflow-{app_id}/{prefix}-{uuid4().hex}"
    scoped_paths = _scoped_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(
    df: DataFrame,
    prefix: str,
    spark: SparkSession | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back in ``spark`` (default: its own session)."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and row order within partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that ``new_scratch_path`` generated inside the block.

    DataFrames built inside the block can't be used after it exits.
    """
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
