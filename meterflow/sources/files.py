"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move_all(
    spark: SparkSession, names: Collection[str], source: str, target: str
) -> None:
    """Move the named entries from ``source`` to ``target``, where they must not already exist."""
    if not names:
        return
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst)
    for name in names:
        if not fs.rename(src.suffix(f"/{name}"), dst.suffix(f"/{name}")):
            raise OSError(f"{name} couldn't be moved from {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")
