"""Exact quantiles and order statistics for groups of any size.

Spark's built-in exact quantiles hold all values of a group in one task's memory, so they are used
only for groups measured to be small. For a large group, a first pass counts the rows in coarse,
ordered bins to locate the bin containing each target rank. A second pass sorts the distinct values
of only those bins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    percentile,
    size,
    sort_array,
    when,
)

from meterflow.functions.values import magnitude_bin, alias_columns
from meterflow.operators.groups import Groups, lookup
from meterflow.operators.timeline import build_timeline
from meterflow.sources.scratch import materialize

AnyGroups = TypeVar("AnyGroups", bound=Groups)
Ranks = Callable[[Column], Sequence[Column]]


def order_statistics(
    groups: Groups, order_by: Sequence[str], bin_expr: Column, ranks_fn: Ranks
) -> DataFrame:
    """Find the rows at given ranks of each large group without sorting the group.

    Args:
        order_by: the sort columns, which must be non-null. Ties are allowed.
        bin_expr: a coarse bin that is non-decreasing in ``order_by`` and has bounded cardinality.
        ranks_fn: maps a group's row count to the target 0-based ranks.

    Returns:
        One row per group and rank, with the keys, the ``order_by`` columns, ``_rank`` and the
        row count ``_n``.
    """
    bin_keys = [*groups.keys, "_bin"]
    binned_df = groups.large.select(*groups.keys, *order_by, bin_expr.alias("_bin"))
    group_window = Window.partitionBy(*groups.keys)
    bins_df = (
        binned_df.groupBy(*bin_keys)
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_n": F.sum("_rows").over(group_window),
                "_start": F.sum("_rows").over(group_window.orderBy("_bin"))
                - col("_rows"),
            }
        )
    )

    def get_ranks_in_range(start: Column) -> Column:
        target_ranks = array_distinct(array(*ranks_fn(col("_n"))))
        return F.filter(
            target_ranks, lambda rank: (rank >= start) & (rank < start + col("_rows"))
        )

    target_bins_df = bins_df.filter(size(get_ranks_in_range(col("_start"))) > 0).drop(
        "_rows"
    )
    candidates_df = materialize(
        lookup(binned_df, groups.per_large_group(target_bins_df), bin_keys, "inner")
        .groupBy(*bin_keys, "_n", "_start", *order_by)
        .agg(count("*").alias("_rows")),
        "rank-candidates",
    )
    ranked_df = (
        build_timeline(candidates_df, bin_keys, order_by)
        .running("_before", F.sum, col("_rows"))
        .rows
    )
    start = col("_start") + coalesce("_before", lit(0))
    return ranked_df.select(
        *groups.keys, *order_by, "_n", explode(get_ranks_in_range(start)).alias("_rank")
    )


def interpolate(
    n: Column, probability: float, value_at: Callable[[Column], Column]
) -> Column:
    """Interpolate the quantile at 0-based index ``probability * (n - 1)`` of ``n`` sorted values."""
    index = (n - 1) * probability
    lower = value_at(floor(index))
    upper = value_at(ceil(index))
    return lower + (index - floor(index)) * (upper - lower)


def summarize(
    groups: Groups,
    value: Column,
    quantiles: Mapping[str, float],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group with ``aggregates`` and exact, linearly interpolated quantiles.

    Quantiles ignore nulls and are null for a group with no non-null values.
    """
    keys = groups.keys

    def summarize_small_groups(df: DataFrame) -> DataFrame:
        sorted_values = sort_array(collect_list(value)).alias("_sorted")
        quantile_exprs = {
            name: interpolate(
                size("_sorted"), p, lambda rank: get("_sorted", rank.cast("int"))
            )
            for name, p in quantiles.items()
        }
        summary_df = df.groupBy(*keys).agg(*alias_columns(aggregates), sorted_values)
        return summary_df.select(*keys, *aggregates, *alias_columns(quantile_exprs))

    def summarize_large_groups(df: DataFrame) -> DataFrame:
        summary_df = df.groupBy(*keys).agg(*alias_columns(aggregates))
        return groups.lookup_large(
            summary_df, _large_group_quantiles(groups, value, quantiles)
        )

    return groups.route(summarize_small_groups, summarize_large_groups).rows


def attach_quantiles(
    groups: AnyGroups, value: Column, quantiles: Mapping[str, float]
) -> AnyGroups:
    """Add the exact per-group quantiles of ``value`` to every row."""

    def attach_to_small_groups(df: DataFrame) -> DataFrame:
        quantile_array = percentile(value, list(quantiles.values())).over(
            Window.partitionBy(*groups.keys)
        )
        columns = {
            name: get("_quantiles", index) for index, name in enumerate(quantiles)
        }
        return (
            df.withColumn("_quantiles", quantile_array)
            .withColumns(columns)
            .drop("_quantiles")
        )

    def attach_to_large_groups(df: DataFrame) -> DataFrame:
        return groups.lookup_large(df, _large_group_quantiles(groups, value, quantiles))

    return groups.route(attach_to_small_groups, attach_to_large_groups)


def _large_group_quantiles(
    groups: Groups, value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    def get_bounding_ranks(n: Column) -> list[Column]:
        return [
            round_fn((n - 1) * p)
            for p in quantiles.values()
            for round_fn in (floor, ceil)
        ]

    def value_at(rank: Column) -> Column:
        return F.max(when(col("_rank") == rank, col("_x")))

    non_null = groups.map(
        lambda df: df.withColumn("_x", value).filter(col("_x").isNotNull())
    )
    order_stats_df = order_statistics(
        non_null, ["_x"], magnitude_bin(col("_x")), get_bounding_ranks
    )
    quantile_exprs = {
        name: interpolate(col("_n"), p, value_at) for name, p in quantiles.items()
    }
    return (
        order_stats_df.groupBy(*groups.keys, "_n")
        .agg(*alias_columns(quantile_exprs))
        .drop("_n")
    )
