"""Join the five sources into the modelling table and derive each model's dataset from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.functions.values import all_not_null
from meterflow.operators import features as derived
from meterflow.operators.alignment import filter_by_year, regrid
from meterflow.operators.groups import Groups
from meterflow.operators.joins import JoinSizes, salted_join
from meterflow.operators.leakage import check_features
from meterflow.operators.splits import split_at_cutoff, split_at_rank
from meterflow.operators.timeline import order_groups, build_timeline
from meterflow.session import run_concurrently, sql_options
from meterflow.settings import (
    BOOSTED_FEATURES,
    D2,
    D3,
    FOREST_FEATURES,
    SETTLED,
    STUDY_YEAR,
    TRAIN_SHARE,
)
from meterflow.sources.schemas import PLAUS, PV, SMART, TARGET, WEATHER
from meterflow.sources.tables import require_columns


@dataclass(frozen=True)
class SourceKeys:
    """Join keys and row identifiers of the sources.

    Attributes:
        series: keys for joining labels and meter inputs to readings.
        area: keys for joining solar and weather data to readings. If empty, all series
            share one solar and one weather curve.
        row_ids: the columns that distinguish rows with duplicate timestamps in the readings,
            labels and meter inputs, respectively.
    """

    series: tuple[str, ...] = ("series_id",)
    area: tuple[str, ...] = ("area_id",)
    row_ids: tuple[str, str, str] = ("reading_id", "check_id", "input_id")


def filter_settled_rows(df: DataFrame, target: str = SETTLED) -> DataFrame:
    """Keep rows with a non-null ``target`` (the settled value by default) to train or evaluate on."""
    return df.filter(col(target).isNotNull())


def join_sources(
    sources: Mapping[str, DataFrame],
    year: int = STUDY_YEAR,
    keys: SourceKeys = SourceKeys(),
) -> DataFrame:
    """Left-join a year's readings to labels, meter inputs, solar and weather; add derived columns.

    Unmatched readings get nulls; a reading with multiple matches appears once per combination.
    """
    return _join_sources(sources, year, keys, numbered=False)


def prepare_dataset(
    sources: Mapping[str, DataFrame],
    year: int = STUDY_YEAR,
    keys: SourceKeys = SourceKeys(),
) -> DataFrame:
    """Return the ``join_sources`` result with each row's chronological ``position`` in its series.

    For best performance, write the result inside ``preparation_scope``.
    """
    return _join_sources(sources, year, keys, numbered=True)


def preparation_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writing the ``prepare_dataset`` result takes less time and disk.

    Joins accept inputs partitioned by a subset of their keys, so one shuffle by series serves two
    joins and the row numbering. Shuffle files are cleaned up as soon as the write finishes.
    """
    return sql_options(
        spark,
        {
            "spark.sql.requireAllClusterKeysForCoPartition": "false",
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        },
    )


def _join_sources(
    sources: Mapping[str, DataFrame], year: int, keys: SourceKeys, numbered: bool
) -> DataFrame:
    """Join the sources, detecting series and timestamp skew from counts so each join runs once."""
    join_keys = [*keys.series, "ts"]
    sides = [filter_by_year(sources[TARGET.name], year)] + [
        filter_by_year(sources[source.name], year).select(
            *join_keys, row_id, *source.values
        )
        for source, row_id in zip((PLAUS, SMART), keys.row_ids[1:])
    ]
    area_day_keys = [*keys.area, "_day"]
    jobs = [
        partial(JoinSizes.of_readings, sides, keys.series),
        partial(Groups.of, _with_day(sides[0]), area_day_keys),
    ] + [
        partial(regrid, sources[source.name], keys.area, list(source.values), year)
        for source in (PV, WEATHER)
    ]
    sizes, day_groups, *grids = run_concurrently(sides[0].sparkSession, jobs)
    joined_df = salted_join(sides, join_keys, "left", sizes.crowded_keys)
    if numbered:
        series = sizes.groups(joined_df)
        if series.small is not None:
            copartitioned = [
                sizes.groups(side).small.repartition(*keys.series) for side in sides
            ]
            series = replace(
                series, small=salted_join(copartitioned, join_keys, "left", None)
            )
        # The grid joins add no rows, so number the rows first, while they are still narrow.
        joined_df = order_groups(series.pinned(), ["ts", *keys.row_ids]).numbered().rows
    grids = [grid.drop("source_ts") for grid in grids]
    if (
        numbered
        and day_groups.large is None
        and not sizes.largest_groups
        and not sizes.crowded_times
    ):
        # Co-locating consecutive readings greatly improves shuffle and file compression.
        sides_by_day = [
            _with_day(side).repartition(*area_day_keys) for side in (joined_df, *grids)
        ]
        joined_df = salted_join(
            sides_by_day, [*area_day_keys, "ts"], "left", None
        ).drop("_day")
    else:
        for grid in grids:
            joined_df = salted_join(
                [joined_df, grid], [*keys.area, "ts"], "left", sizes.crowded_times
            )
    return joined_df.withColumns(
        {**derived.snapshot_delta(), **derived.calendar_parts()}
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("_day", col("ts").cast("date"))


def forest_rows(
    prepared: DataFrame,
    keys: Sequence[str] = ("series_id",),
    features: Sequence[str] = FOREST_FEATURES,
    share: float = TRAIN_SHARE,
    target: str = SETTLED,
) -> DataFrame:
    """Build the forest's dataset: rows with a target and all features, split by global rank.

    Rows with null features are dropped after the split, so they count towards its size.
    """
    check_features(features, target)
    require_columns(prepared, [*features, target], "The prepared table")
    split_df = split_at_rank(
        filter_settled_rows(prepared, target), (), ["ts", *keys, "position"], share
    )
    return split_df.filter(all_not_null(features))


def boosted_rows(
    prepared: DataFrame,
    keys: Sequence[str] = ("series_id",),
    features: Sequence[str] = BOOSTED_FEATURES,
    share: float = TRAIN_SHARE,
) -> DataFrame:
    """Build the boosted model's dataset: settled rows with all features, split at one cutoff time.

    History features are computed across the split, so the first test rows derive theirs from
    training rows.
    """
    check_features(features)
    split_df = split_at_cutoff(filter_settled_rows(prepared), (), share).drop(
        "cutoff_ts"
    )
    # A single completeness flag lets Spark prune unselected base features before the shuffle.
    history_cols = derived.history_names([D2, D3])
    base_features = [
        name
        for name in features
        if name in split_df.columns and name not in history_cols
    ]
    split_df = split_df.withColumn("_complete", all_not_null(base_features))
    lagged_df = derived.add_history_features(
        build_timeline(split_df, keys, ["position"]), [D2, D3]
    ).rows
    require_columns(lagged_df, features, "The lagged table")
    has_history = all_not_null(name for name in features if name not in base_features)
    return lagged_df.filter(col("_complete") & has_history).drop("_complete")
