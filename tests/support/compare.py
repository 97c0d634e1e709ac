"""Helpers for comparing job results with each other and with reference SQL output."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow import catalog

statements = cache(catalog.statements)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return pa.table(connection.sql(statement))


def expected_result(data_dir: str, job_name: str) -> pa.Table:
    """Compute a job's expected output by running its reference SQL."""
    return run_sql(data_dir, statements()[job_name])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    left = _sort_table(actual)
    right = _sort_table(expected)
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert len(left) == len(right)
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert (
                left[name].is_null() == right[name].is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name], right[name], 1e-9, 1e-12, err_msg=name
            )
        else:
            assert left[name] == right[name], f"values differ in {name}"


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
