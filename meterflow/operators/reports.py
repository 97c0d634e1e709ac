"""Shared report helpers: multi-row aggregates, top-k rows and the latest row per group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, max_by, row_number, struct

from meterflow.functions.values import alias_columns

RowSpec = Mapping[str, Column]


def _to_struct_array(row_specs: Iterable[RowSpec]) -> Column:
    return array(*(struct(*alias_columns(spec)) for spec in row_specs))


def explode_rows(
    df: DataFrame, keep_cols: Sequence[str], row_specs: Iterable[RowSpec]
) -> DataFrame:
    """Explode each row into one row per spec. All specs must have the same column names."""
    return df.select(*keep_cols, inline(_to_struct_array(row_specs)))


def aggregate_report(
    df: DataFrame, keys: Sequence[str], row_specs: Iterable[RowSpec]
) -> DataFrame:
    """Aggregate in a single pass, returning one row per group and row spec.

    Input rows are not duplicated. With no keys, every spec yields a row even if the input is empty.
    """
    return (
        df.groupBy(*keys)
        .agg(_to_struct_array(row_specs).alias("_lines"))
        .select(*keys, inline("_lines"))
    )


def top(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``rank``.

    ``order_by`` must define a total order. Spark limits each task to ``k`` rows per group before
    the shuffle, so no task receives a whole group.
    """
    candidates_df = df if keys else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, using partial aggregation before the shuffle.

    ``order_by`` must define a total order.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)
