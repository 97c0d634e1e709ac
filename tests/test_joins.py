"""Joins spread skewed timestamps across partitions with AQE and automatic broadcast disabled."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from meterflow.functions import clock
from meterflow.operators import datasets
from meterflow.operators.alignment import regrid
from meterflow.operators.groups import BLOCK_ROWS_OPTION, Groups
from meterflow.operators.joins import JoinSizes, salted_join
from meterflow.sources.tables import read_sources
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BLOCK_ROWS_OPTION, "2000")
    return session


def largest_partition_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "how, copies", [("inner", (90, 80, 3)), ("left", (2, 9_000, 0))]
)
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(plain, how, copies):
    def make_side(index, count):
        # Exact duplicate rows leave some salt buckets empty.
        ts = greatest(col("id") - count + 1, lit(0))
        value = col("id") % (2 if index == 2 else 10**6)
        return plain.range(count + 50 - index).select(
            lit(1).alias("key"), ts.alias("ts"), value.alias(f"v{index}")
        )

    sides = [make_side(*args) for args in enumerate(copies)]
    hot_keys = JoinSizes.of(sides, ["key"]).crowded_keys
    salted_df, unsalted_df = (
        salted_join(sides, ["key", "ts"], how, keys) for keys in (hot_keys, None)
    )
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df)
        < 0.4
        < 0.9
        < largest_partition_share(unsalted_df)
    )


def test_measuring_group_sizes_does_not_execute_joins(spark, fleet, monkeypatch):
    original_of, measured_plans = Groups.of, []

    def spy_of(df, keys):
        measured_plans.append(df._jdf.queryExecution().logical().toString())
        return original_of(df, keys)

    monkeypatch.setattr(Groups, "of", staticmethod(spy_of))
    plan = (
        datasets.prepare_dataset(read_sources(spark, fleet))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("Join LeftOuter") == 4
    assert not any("Join" in plan_text for plan_text in measured_plans)


def test_regrid_spreads_long_gap_across_partitions(plain):
    readings = [(1, datetime(year, 1, 1), 1.0) for year in (2025, 2035)]
    df = plain.createDataFrame(readings, "key int, ts timestamp_ntz, v double")
    assert largest_partition_share(regrid(df, ["key"], ["v"])) < 0.4


def test_counts_readings_per_timestamp_only_if_duplicates_could_cause_skew(
    plain, monkeypatch
):
    def make_sides(n_duplicates):
        ts = clock.timestamp_literal("2025-03-01") + clock.quarter_hours_interval(
            greatest("id", lit(0))
        )
        return [
            plain.range(-n_duplicates, 1_500).select(
                lit(1).alias("key"), ts.alias("ts")
            )
        ] * 3

    expected = JoinSizes.of(make_sides(6), ["key"])
    largest_groups = JoinSizes.of_readings(make_sides(7), ["key"]).largest_groups
    assert [group["size"] for group in largest_groups] == [1_499 + 8**3]
    monkeypatch.setattr(JoinSizes, "of", lambda *_: pytest.fail("Counted per time"))
    assert JoinSizes.of_readings(make_sides(6), ["key"]) == expected


def shuffle_keys(df) -> list[str]:
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return sorted(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan))


def test_regrid_shuffles_unskewed_areas_once(plain, fleet):
    grid_df = regrid(read_sources(plain, fleet)["pv"], ["area_id"], ["pv_d2"], 2025)
    assert shuffle_keys(grid_df) == ["area_id"]


def test_joins_and_row_numbering_reuse_series_partitioning(plain, fleet):
    original_conf = plain.conf.getAll
    with datasets.preparation_scope(plain):
        keys = shuffle_keys(datasets.prepare_dataset(read_sources(plain, fleet)))
    assert keys == ["area_id"] * 2 + ["area_id, _day"] * 3 + ["series_id"] * 3
    assert plain.conf.getAll == original_conf
