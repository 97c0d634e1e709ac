"""Timeline operations give the same result whether or not a group is split into blocks."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, row_number

from meterflow.operators import groups as grouping
from meterflow.operators.groups import Groups
from meterflow.operators.timeline import SIZE, build_timeline

# Skewed data: one group holds most rows, many with tied timestamps. Another has a null key.
GROUP_SIZES = {1: 83, 2: 6, 3: 5, 4: 1, None: 12}


@pytest.fixture(scope="module")
def records():
    rng = Random(3)
    keys = [key for key, size in GROUP_SIZES.items() for _ in range(size)]
    rng.shuffle(keys)
    return [
        (key, rng.choice([7, 7, rng.randrange(20)]), i, rng.choice([None, *range(9)]))
        for i, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, records):
    return spark.createDataFrame(records, "key int, t int, id bigint, v bigint")


def collect_row_stats(timeline):
    def add_window_columns(df, window):
        return df.withColumns(
            {
                "back_12": lag("id", 12).over(window),
                "near": count("v").over(window.rowsBetween(-2, 7)),
            }
        )

    with_stats = (
        timeline.numbered()
        .with_columns({"n": col(SIZE)})
        .slide(add_window_columns, before=12, after=7)
        .running("sum_before", F.sum, col("v"))
        .running("min_after", F.min, col("v"), backwards=True)
        .attach({"last_id": F.max("id")})
    )
    stat_columns = [
        "position",
        "n",
        "back_12",
        "near",
        "sum_before",
        "min_after",
        "last_id",
    ]
    return sorted(map(tuple, with_stats.rows.select("id", *stat_columns).collect()))


def compute_expected_timeline(records, key_func, skip=0):
    expected = []
    for _, group in groupby(
        sorted(records, key=lambda r: (key_func(r), r[1], r[2])), key_func
    ):
        remaining = list(group)[skip:]
        ids = [record[2] for record in remaining]
        for i in range(len(remaining)):
            in_window, preceding, following = (
                [record[3] for record in frame if record[3] is not None]
                for frame in (
                    remaining[max(i - 2, 0) : i + 8],
                    remaining[:i],
                    remaining[i + 1 :],
                )
            )
            expected.append(
                (
                    ids[i],
                    i,
                    len(remaining),
                    ids[i - 12] if i >= 12 else None,
                    len(in_window),
                    sum(preceding) if preceding else None,
                    min(following, default=None),
                    max(ids),
                )
            )
    return sorted(expected)


def test_keyed_timeline_equals_brute_force(rows, records, both_routes):
    timeline = build_timeline(rows, ["key"], ["t", "id"])
    assert collect_row_stats(timeline) == compute_expected_timeline(
        records, lambda record: str(record[0])
    )


def test_timeline_without_keys_equals_brute_force(rows, records, block_rows):
    block_rows(9)
    assert collect_row_stats(
        build_timeline(rows, [], ["t", "id"])
    ) == compute_expected_timeline(records, lambda _: 0)


def test_skipped_rows_are_excluded_from_later_windows(rows, records, both_routes):
    timeline = build_timeline(rows, ["key"], ["t", "id"]).skip(lit(4))
    assert collect_row_stats(timeline) == compute_expected_timeline(
        records, lambda record: str(record[0]), skip=4
    )


def test_only_groups_above_the_limit_are_split(rows, block_rows):
    assert Groups.of(rows, ["key"]).large is None
    block_rows(5)
    groups = Groups.of(rows, ["key"])
    assert {row.key for row in groups.large.collect()} == {1, 2, None}
    assert {row.key for row in groups.small.collect()} == {3, 4}


def test_splits_all_groups_when_large_group_count_exceeds_broadcast_limit(
    rows, records, block_rows, monkeypatch
):
    monkeypatch.setattr(grouping, "MAX_LISTED_GROUPS", 1)
    block_rows(4)
    timeline = build_timeline(rows, ["key"], ["t", "id"])
    assert timeline.small is None and not timeline.few_large
    assert collect_row_stats(timeline) == compute_expected_timeline(
        records, lambda record: str(record[0])
    )


def test_window_partition_size_is_bounded_by_block_size_plus_overlap(rows, block_rows):
    block_rows(10)

    def add_row_number(df, window):
        return df.withColumn("seen", row_number().over(window))

    numbered_df = (
        build_timeline(rows, ["key"], ["t", "id"]).slide(add_row_number, before=3).rows
    )
    assert numbered_df.agg(F.max("seen")).first()[0] == 13


def test_empty_input_returns_no_rows(rows):
    for keys in ([], ["key"]):
        assert collect_row_stats(build_timeline(rows.limit(0), keys, ["t", "id"])) == []
