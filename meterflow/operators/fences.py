"""Upper IQR (Tukey) fences, fitted on absolute training residuals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterflow.operators.groups import Groups
from meterflow.operators.quantiles import (
    AnyGroups,
    attach_quantiles,
    interpolate,
    summarize,
)
from meterflow.operators.timeline import order_groups
from meterflow.settings import SENSITIVE_MULTIPLIER
from meterflow.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}

_ITERATED_FENCE_SCHEMA = pa.schema(
    [
        ("n_values", pa.int64()),
        ("n_kept", pa.int64()),
        ("n_rounds", pa.int32()),
        ("first_threshold", pa.float64()),
        ("final_threshold", pa.float64()),
    ]
)


def upper_fence(q1, q3, multiplier: float):
    """Return Q3 plus ``multiplier`` times the interquartile range. Accepts columns or scalars."""
    return q3 + multiplier * (q3 - q1)


def fit_fence(
    groups: Groups, value: Column, multiplier: float = SENSITIVE_MULTIPLIER
) -> DataFrame:
    """Compute ``n_values``, ``q1``, ``q3``, ``iqr`` and ``threshold`` per group, ignoring nulls."""
    q1, q3 = col("q1"), col("q3")
    quartiles_df = summarize(groups, value, QUARTILES, {"n_values": count(value)})
    return quartiles_df.withColumns(
        {"iqr": q3 - q1, "threshold": upper_fence(q1, q3, multiplier)}
    )


def pooled_threshold(df: DataFrame, value: Column, multiplier: float) -> float | None:
    """Return one exact fence over all rows, as a scalar that can be stored with a model."""
    return fit_fence(Groups.of(df, ()), value, multiplier).first()["threshold"]


def attach_fence(groups: AnyGroups, value: Column, multiplier: float) -> AnyGroups:
    """Add the group's ``threshold`` to each row. Rows with a null ``value`` don't affect the fit."""
    threshold = upper_fence(col("q1"), col("q3"), multiplier)
    return attach_quantiles(groups, value, QUARTILES).map(
        lambda df: df.withColumn("threshold", threshold).drop(*QUARTILES)
    )


def iterate_fence(
    groups: Groups, value: Column, multiplier: float = SENSITIVE_MULTIPLIER
) -> DataFrame:
    """Repeatedly drop the values above each group's fence and refit, until none are dropped.

    The values remaining after any iteration are a prefix of the sorted values, so each group is
    sorted once and an iteration only has to find the new prefix length.
    """
    value_groups = groups.map(
        lambda df: df.select(*groups.keys, value.alias("_x")).where(
            col("_x").isNotNull()
        )
    )
    return value_groups.route(
        lambda df: _iterate_small_groups(df, groups.keys, multiplier),
        lambda df: _iterate_large_groups(value_groups, multiplier),
    ).rows


def _iterate_small_groups(
    df: DataFrame, keys: Sequence[str], multiplier: float
) -> DataFrame:
    def fit_until_converged(group: pa.Table) -> pa.Table:
        inliers = np.sort(group["_x"].to_numpy())
        fences = []
        while True:
            fences.append(
                upper_fence(*np.quantile(inliers, list(QUARTILES.values())), multiplier)
            )
            if inliers[-1] <= fences[-1]:
                break
            inliers = inliers[: np.searchsorted(inliers, fences[-1], side="right")]
        stats = (len(group), len(inliers), len(fences), fences[0], fences[-1])
        result = group.select(keys).slice(0, 1)
        for field, stat in zip(_ITERATED_FENCE_SCHEMA, stats):
            result = result.append_column(field, pa.array([stat], field.type))
        return result

    schema = StructType(
        [*df.select(*keys).schema, *from_arrow_schema(_ITERATED_FENCE_SCHEMA)]
    )
    return df.groupBy(*keys).applyInArrow(fit_until_converged, schema)


def _iterate_large_groups(groups: Groups, multiplier: float) -> DataFrame:
    """Refit all large groups together, scanning their ranked distinct values in each iteration."""
    keys = groups.keys
    value_counts_df = groups.large.groupBy(*keys, "_x").agg(count("*").alias("_copies"))
    ordered = order_groups(
        Groups(keys, None, value_counts_df, groups.few_large), ["_x"]
    )
    ranked_df = materialize(
        ordered.running("_below", F.sum, col("_copies")).rows.fillna(0, ["_below"]),
        "ranked",
    )
    value, n_kept = col("_x"), col("n_kept")

    def value_at(rank: Column) -> Column:
        return F.max(when(col("_below") <= rank, value))

    def group_inliers(state_df: DataFrame) -> GroupedData:
        inliers_df = groups.lookup_large(ranked_df, state_df).where(
            col("_below") < n_kept
        )
        return inliers_df.groupBy(*state_df.columns)

    fence = upper_fence(
        *(interpolate(n_kept, p, value_at) for p in QUARTILES.values()), multiplier
    )
    sizes_df = (
        ranked_df.groupBy(*keys)
        .agg(F.sum("_copies").alias("n_values"))
        .where("n_values > 0")
    )
    state_df = sizes_df.withColumns(
        {
            "n_kept": col("n_values"),
            "n_rounds": lit(0),
            "first_threshold": lit(None).cast("double"),
            "final_threshold": lit(None).cast("double"),
            "_active": lit(True),
        }
    )
    while not (active_df := state_df.where("_active")).isEmpty():
        refitted_df = group_inliers(active_df.drop("final_threshold")).agg(
            fence.alias("final_threshold")
        )
        n_inliers = F.sum(when(value <= col("final_threshold"), col("_copies")))
        updated_df = (
            group_inliers(refitted_df)
            .agg(n_inliers.alias("_inside"))
            .withColumns(
                {
                    "n_kept": col("_inside"),
                    "n_rounds": col("n_rounds") + 1,
                    "first_threshold": coalesce("first_threshold", "final_threshold"),
                    "_active": col("_inside") < n_kept,
                }
            )
        )
        converged_df = state_df.where(~col("_active"))
        state_df = materialize(
            converged_df.unionByName(updated_df.drop("_inside")), "fences"
        )
    return state_df.drop("_active")
