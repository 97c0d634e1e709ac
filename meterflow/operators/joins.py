"""Salted joins on key and timestamp that stay parallel when a timestamp is heavily duplicated.

Duplicates multiply in a join, so a few thousand on each side can overload a task even though its
input is tiny. Adaptive query execution only considers input sizes and misses this skew. This module
counts the rows on each side first, splits each side of a skewed key into salt buckets, and joins
each combination of buckets (a cell) separately. Without skewed keys, a plain join is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from meterflow.functions import clock
from meterflow.functions.values import alias_columns
from meterflow.operators.groups import (
    MAX_LISTED_GROUPS,
    Groups,
    block_rows,
    task_count,
    union_all,
)
from meterflow.operators.reports import explode_rows, top


@dataclass(frozen=True)
class JoinSizes:
    """Output sizes of a join on ``keys`` and ``ts``, computed from input row counts alone.

    Attributes:
        keys: the join keys, excluding ``ts``.
        largest_groups: the keys with the most joined rows, in the format ``Groups.listing`` takes.
        crowded_keys: salt counts per side, for skewed key and timestamp pairs that need more than
            one task.
        crowded_times: salt counts for joining the result to a table with one row per key and
            timestamp.

    Each holds at most ``MAX_LISTED_GROUPS`` entries; any omitted entry accounts for less than a
    thousandth of the result.
    """

    keys: tuple[str, ...]
    largest_groups: list[Row]
    crowded_keys: DataFrame | None
    crowded_times: DataFrame | None

    @staticmethod
    def of(sides: Sequence[DataFrame], keys: Sequence[str]) -> JoinSizes:
        """Count in one pre-aggregated pass over the key columns. The first side drives the join."""
        spark = sides[0].sparkSession
        join_keys = [*keys, "ts"]
        count_cols = [f"_rows{i}" for i in range(len(sides))]
        tagged_df = union_all(
            side.select(*join_keys, lit(i).alias("_side"))
            for i, side in enumerate(sides)
        )
        per_key_df = tagged_df.groupBy(*join_keys).agg(
            *(
                count_if(col("_side") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
        output_size = col(count_cols[0]) * math.prod(
            greatest(name, lit(1)) for name in count_cols[1:]
        )
        per_key_df = per_key_df.withColumns(
            {"size": output_size, "group": Groups.hash_of(keys)}
        )

        grouping_sets = {
            "key": [*join_keys, *count_cols],
            "time": ["ts"],
            "group": ["group"],
            "all": [],
        }
        columns = [*join_keys, *count_cols, "group"]
        row_specs = [
            {
                "level": lit(level),
                **{c: when(lit(c in group_cols), col(c)) for c in columns},
            }
            for level, group_cols in grouping_sets.items()
        ]
        is_large = col("size") > block_rows(spark)
        sizes_df = explode_rows(per_key_df, ["size"], row_specs).filter(
            (col("level") != "key") | is_large
        )
        sizes_df = (
            sizes_df.groupBy("level", *columns)
            .agg(F.sum("size").alias("size"))
            .filter(is_large)
        )
        largest_by_level = {level: [] for level in grouping_sets}
        for row in top(
            sizes_df, ["level"], [desc("size"), *columns], MAX_LISTED_GROUPS
        ).collect():
            largest_by_level[row["level"]].append(row)

        max_cell_rows = _max_rows_per_cell(
            spark, sum(row["size"] for row in largest_by_level["all"])
        )

        def build_salt_table(
            level: str, key_cols: list[str], size_cols: list[str], n_unsalted: int
        ) -> DataFrame | None:
            records = []
            for row in (
                row for row in largest_by_level[level] if row["size"] > max_cell_rows
            ):
                salt_counts = (
                    _compute_salt_counts(
                        [row[name] for name in size_cols], max_cell_rows
                    )
                    + [1] * n_unsalted
                )
                records.append((*(row[name] for name in key_cols), salt_counts))
            schema = per_key_df.select(*key_cols, array(lit(1)).alias("_shares")).schema
            return spark.createDataFrame(records, schema) if records else None

        return JoinSizes(
            tuple(keys),
            largest_by_level["group"],
            build_salt_table("key", join_keys, count_cols, n_unsalted=0),
            build_salt_table("time", ["ts"], ["size"], n_unsalted=1),
        )

    @staticmethod
    def of_readings(sides: Sequence[DataFrame], keys: Sequence[str]) -> JoinSizes:
        """Like ``of`` for 15-minute data, but skip per-timestamp counts if duplicates are rare."""
        if _fits_plain_join(sides, keys):
            return JoinSizes(tuple(keys), [], None, None)
        return JoinSizes.of(sides, keys)

    def groups(self, joined_df: DataFrame) -> Groups:
        """Group the joined rows by key using the precomputed sizes, without executing the join."""
        return Groups.listing(joined_df, self.keys, self.largest_groups)


def salted_join(
    sides: Sequence[DataFrame],
    on: Sequence[str],
    how: str,
    skewed_keys_df: DataFrame | None,
) -> DataFrame:
    """Join the other sides to the first (``inner`` or ``left``), salting the skewed keys."""
    if skewed_keys_df is None:
        joined_df = sides[0]
        for side in sides[1:]:
            joined_df = joined_df.join(side, list(on), how)
        return joined_df

    def salt_side(side_index: int) -> DataFrame:
        side, cell_id = sides[side_index], lit(0)
        salted_df = side.join(
            broadcast(skewed_keys_df), skewed_keys_df.columns[:-1], "left"
        )
        for i in range(len(sides)):
            hash_salt = pmod(xxhash64(*side.columns), _salt_count(i))
            all_salts = explode(sequence(lit(0), _salt_count(i) - 1))
            salted_df = salted_df.withColumn(
                f"_share{i}", hash_salt if i == side_index else all_salts
            )
            cell_id = cell_id * _salt_count(i) + col(f"_share{i}")
        return salted_df.select(*side.columns, "_shares", cell_id.alias("_cell"))

    joined_df = salt_side(0)
    for side_index in range(1, len(sides)):
        side = salt_side(side_index).withColumnRenamed("_shares", "_matched")
        # A side is only split for keys it contains, so an empty salt bucket doesn't mean "no match".
        is_valid = col("_matched").isNotNull() | (_salt_count(side_index) == 1)
        joined_df = (
            joined_df.join(side, [*on, "_cell"], how).filter(is_valid).drop("_matched")
        )
    return joined_df.drop("_cell", "_shares")


def _fits_plain_join(sides: Sequence[DataFrame], keys: Sequence[str]) -> bool:
    """Return whether upper bounds on the join size rule out large groups and skewed timestamps.

    Only a count and a bitmask are shuffled per key and bin of 64 quarter hours. The bounds assume
    the worst case, in which all duplicate rows in a bin share the same timestamp.
    """
    spark = sides[0].sparkSession
    tick = clock.floor_tick(col("ts")).alias("tick")
    tagged_df = union_all(
        side.select(Groups.hash_of(keys).alias("group"), tick, lit(i).alias("side"))
        for i, side in enumerate(sides)
    )
    tick_bit = expr("shiftleft(1L, int(tick % 64))")
    side_filters = [col("side") == i for i in range(len(sides))]
    row_counts = [count_if(is_side) for is_side in side_filters]
    tick_counts = [
        bit_count(bit_or(when(is_side, tick_bit).otherwise(0)))
        for is_side in side_filters
    ]
    peak_rows = math.prod(
        n_rows - n_ticks + 1.0 for n_rows, n_ticks in zip(row_counts, tick_counts)
    )
    bins_df = tagged_df.groupBy("group", shiftright("tick", 6).alias("stretch")).agg(
        *alias_columns(
            {
                "least": row_counts[0],
                "most": tick_counts[0] - 1 + peak_rows,
                "peak": peak_rows,
            }
        )
    )
    row_specs = [
        {"is_group": lit(True), "name": col("group"), "most": col("most")},
        {"is_group": lit(False), "name": col("stretch"), "most": col("peak")},
    ]
    bounds_df = (
        explode_rows(bins_df.filter("least > 0"), ["least"], row_specs)
        .groupBy("is_group", "name")
        .agg(F.sum("least").alias("least"), F.sum("most").alias("most"))
        .groupBy("is_group")
        .agg(F.sum("least"), F.max("most"))
    )
    return all(
        upper_bound
        <= (block_rows(spark) if is_group else _max_rows_per_cell(spark, total_rows))
        for is_group, total_rows, upper_bound in bounds_df.collect()
    )


def _max_rows_per_cell(spark: SparkSession, total_rows: int) -> float:
    return max(block_rows(spark), total_rows / (4 * task_count(spark)))


def _salt_count(side_index: int) -> Column:
    return coalesce(col("_shares")[side_index], lit(1))


def _compute_salt_counts(row_counts: list[int], max_cell_rows: float) -> list[int]:
    """Return salt counts per side, halving the largest buckets until a cell fits ``max_cell_rows``."""
    salt_counts = [1] * len(row_counts)
    bucket_sizes = [max(count, 1) for count in row_counts]
    while math.prod(bucket_sizes) > max_cell_rows:
        largest_index = bucket_sizes.index(max(bucket_sizes))
        salt_counts[largest_index] *= 2
        bucket_sizes[largest_index] /= 2
    return salt_counts
