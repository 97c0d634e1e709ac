"""Per-group operations that stay parallel under data skew.

A window partitioned by series needs one shuffle and is usually fastest, but it processes each series
in a single task. ``Groups.of`` therefore counts the rows per key first and splits the groups into
two DataFrames: small groups, which use the plain window, and large groups, which operators
distribute across tasks. When no group is large, the query plan has no skew handling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct, xxhash64

from meterflow.functions.values import alias_columns
from meterflow.sources.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

BLOCK_ROWS_OPTION = "spark.meterflow.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Maximum number of large groups collected to the driver. Further groups are left unsplit if they
# are at most MAX_WHOLE_BLOCKS blocks long; otherwise every group is treated as large.
MAX_LISTED_GROUPS = 1_000
MAX_WHOLE_BLOCKS = 20

# Average number of row blocks per partition after ``Groups.spread``.
BLOCKS_PER_SORT = 10


def block_rows(spark: SparkSession) -> int:
    """Return the block size in rows, which is also the threshold above which a group is split."""
    return int(spark.conf.get(BLOCK_ROWS_OPTION, str(DEFAULT_BLOCK_ROWS)))


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union the DataFrames by column name, skipping ``None`` entries."""
    return reduce(DataFrame.unionByName, [df for df in dfs if df is not None])


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per group, adding its non-key columns.

    The join is null-safe, so null keys form a group as in ``groupBy``. Without keys, ``lookup_df``
    has at most one row, which is attached as a scalar subquery.
    """
    if not keys:
        scalar_subquery = lookup_df.select(struct(*lookup_df.columns)).scalar()
        return df.withColumn("_found", scalar_subquery).select(*df.columns, "_found.*")
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys`` and split by whether a group fits in one task.

    Attributes:
        keys: the grouping columns; if empty, all rows form one large group.
        small: rows of the groups measured to fit in one task, or ``None`` if there can be none.
        large: rows of all other groups, or ``None`` if there can be none.
        few_large: whether the number of large groups is known to be bounded.
    """

    keys: tuple[str, ...]
    small: DataFrame | None
    large: DataFrame | None
    few_large: bool = True

    @staticmethod
    def of(df: DataFrame, keys: Sequence[str]) -> Groups:
        """Classify groups by row count, using one pre-aggregated pass over the key columns."""
        if not keys:
            return Groups((), None, df)
        sizes_df = df.groupBy(Groups.hash_of(keys).alias("group")).agg(
            count("*").alias("size")
        )
        oversized_df = sizes_df.filter(col("size") > block_rows(df.sparkSession))
        largest_groups = oversized_df.orderBy(desc("size"), "group").take(
            MAX_LISTED_GROUPS
        )
        return Groups.listing(df, keys, largest_groups)

    @staticmethod
    def hash_of(keys: Sequence[str]) -> Column:
        """Hash the group keys. A collision only causes a small group to be treated as large."""
        return xxhash64(*keys) if keys else lit(0)

    @staticmethod
    def listing(
        df: DataFrame, keys: Sequence[str], largest_groups: Sequence[Row]
    ) -> Groups:
        """Classify groups, given the ``group`` hash and ``size`` of the largest exceeding a block."""
        keys = tuple(keys)
        if not keys:
            return Groups(keys, None, df)
        if not largest_groups:
            return Groups(keys, df, None)
        max_unsplit_rows = MAX_WHOLE_BLOCKS * block_rows(df.sparkSession)
        if len(largest_groups) == MAX_LISTED_GROUPS and all(
            row["size"] > max_unsplit_rows for row in largest_groups
        ):
            return Groups(keys, None, df, few_large=False)
        is_large = Groups.hash_of(keys).isin([row["group"] for row in largest_groups])
        return Groups(keys, df.filter(~is_large), df.filter(is_large))

    @property
    def rows(self) -> DataFrame:
        """All rows in one DataFrame."""
        return union_all([self.small, self.large])

    def route(self, small: Step, large: Step) -> Self:
        """Apply separate transforms to small and large groups. Both must return the same columns."""
        return replace(
            self,
            small=None if self.small is None else small(self.small),
            large=None if self.large is None else large(self.large),
        )

    def map(self, step: Step) -> Self:
        """Apply a transform that preserves the keys and doesn't significantly grow any group."""
        return self.route(step, step)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns computed from row-level expressions."""
        return self.map(lambda df: df.withColumns(dict(columns)))

    def subdivide(self, *keys: str) -> Groups:
        """Add grouping keys, which must have a fixed, low cardinality."""
        return Groups((*self.keys, *keys), self.small, self.large, self.few_large)

    def per_large_group(self, df: DataFrame) -> DataFrame:
        """Broadcast a table with a bounded number of rows per large group, if those groups are few.

        Otherwise materialize it: adaptive query execution splits a skewed join only if both of its
        sides come directly from a shuffle.
        """
        return broadcast(df) if self.few_large else materialize(df, "per-group")

    def spread(self, n_rows: int) -> Self:
        """Repartition the small groups so that each partition holds a few blocks of rows.

        Adaptive query execution (AQE) sizes partitions by compressed bytes, a poor estimate of the
        memory needed to sort narrow, regular rows. Inputs that fit one partition are left to AQE.
        """
        if self.small is None:
            return self
        n_partitions = math.ceil(
            n_rows / (BLOCKS_PER_SORT * block_rows(self.small.sparkSession))
        )
        if n_partitions <= 1:
            return self
        n_partitions = max(
            n_partitions, self.small.sparkSession.sparkContext.defaultParallelism
        )
        return replace(self, small=self.small.repartition(n_partitions, *self.keys))

    def pinned(self) -> Self:
        """Materialize the large groups to avoid expensive recomputation across multiple passes."""
        return self.route(lambda df: df, lambda df: materialize(df, "large-groups"))

    def attach(self, aggregates: Mapping[str, Column]) -> Self:
        """Add group-level aggregates to every row."""
        group_window = Window.partitionBy(*self.keys)

        def attach_by_window(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: agg.over(group_window) for name, agg in aggregates.items()}
            )

        def attach_by_join(df: DataFrame) -> DataFrame:
            return self.lookup_large(
                df, df.groupBy(*self.keys).agg(*alias_columns(aggregates))
            )

        return self.route(attach_by_window, attach_by_join)

    def lookup_large(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Run ``lookup`` against a table with one row per large group."""
        return lookup(
            df, self.per_large_group(lookup_df) if self.keys else lookup_df, self.keys
        )
