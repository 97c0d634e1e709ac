"""Readers that validate the input tables and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_millis

from meterflow.functions.values import nan_to_null
from meterflow.sources import files
from meterflow.sources.schemas import SOURCES, TABLES


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` missing from ``df``."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast columns to the table's declared types and replace NaN with null.

    Extra columns pass through, so a table can supply its own estimate or features.
    """
    expected_types = TABLES[table_name]
    require_columns(df, expected_types, f"Table {table_name}")
    cast_exprs = {}
    for name, dtype in df.dtypes:
        if expected_types.get(name, dtype) == "double":
            cast_exprs[name] = nan_to_null(df[f"`{name}`"].cast("double"))
        elif expected_types.get(name, dtype) != dtype:
            cast_exprs[name] = df[name].cast(expected_types[name])
    return df.withColumns(cast_exprs) if cast_exprs else df


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``; it may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and conform it to its declared schema.

    The schema is applied after reading, because passing it to the reader would silently fill
    missing columns with nulls.
    """
    path = table_path(data_dir, table_name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no {table_name} table at {path}")
    return conform_to_schema(spark.read.parquet(path), table_name)


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five source tables, keyed by short name."""
    return {
        source.name: read_table(spark, data_dir, source.table) for source in SOURCES
    }


def source_file() -> Column:
    """Identify a row's source ``file`` by path, size and modification time, to detect rewrites."""
    metadata = col("_metadata")
    modified_ms = unix_millis(metadata["file_modification_time"])
    return concat_ws(
        " ", metadata["file_path"], metadata["file_size"], modified_ms
    ).alias("file")


def source_files(sources: Mapping[str, DataFrame]) -> DataFrame:
    """List each non-empty source ``file`` using its first row. The sources must be unfiltered."""
    is_first_row = col("_metadata.row_index") == 0
    file_dfs = (
        df.filter(is_first_row).select(source_file()) for df in sources.values()
    )
    return reduce(DataFrame.union, file_dfs).distinct()
