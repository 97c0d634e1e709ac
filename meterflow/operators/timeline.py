"""Row positions, sliding windows and running aggregates for ordered groups of any size.

Small groups share one shuffle and one sort for all their windows. A large group is numbered using
range partitioning and then split into blocks of consecutive positions. Each block receives the
overlapping rows or partial aggregates it needs from other blocks, so the results match a single
window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from meterflow.operators.groups import Groups, block_rows, lookup
from meterflow.sources.scratch import materialize

POSITION = "_position"
SIZE = "_size"

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class Timeline(Groups):
    """Ordered groups with a 0-based ``POSITION`` and the group ``SIZE`` on every row.

    Transforms passed to ``map`` must keep every row, because blocks rely on contiguous positions.
    Use ``skip`` to drop leading rows safely.
    """

    order: tuple[str, ...] = ()

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame, without the internal position and size columns."""
        return self.unordered().rows

    def unordered(self) -> Groups:
        """Return the same groups without ordering, so they can be filtered safely."""
        groups = Groups(self.keys, self.small, self.large, self.few_large)
        return groups.map(lambda df: df.drop(POSITION, SIZE))

    def numbered(self, name: str = "position") -> Timeline:
        """Expose the row position as an output column."""
        return self.with_columns({name: col(POSITION)})

    def skip(self, count: Column) -> Timeline:
        """Drop the first ``count`` rows of each group. ``count`` must be constant per group."""
        shifted_cols = {POSITION: col(POSITION) - count, SIZE: col(SIZE) - count}
        return self.map(
            lambda df: df.filter(col(POSITION) >= count).withColumns(shifted_cols)
        )

    def slide(self, step: WindowStep, before: int = 0, after: int = 0) -> Timeline:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        ``step`` receives the DataFrame and an ordered window specification without a frame.
        """

        def apply_in_blocks(df: DataFrame) -> DataFrame:
            first_block = _block_index(df, greatest(col(POSITION) - after, lit(0)))
            last_block = _block_index(df, col(POSITION) + before)
            with_overlap_df = df.withColumn(
                "_block", explode(sequence(first_block, last_block))
            )
            window = Window.partitionBy(*self.keys, "_block").orderBy(POSITION)
            is_own_block = col("_block") == _block_index(df, col(POSITION))
            return step(with_overlap_df, window).filter(is_own_block).drop("_block")

        return self.route(lambda df: step(df, self._window()), apply_in_blocks)

    def running(
        self,
        name: str,
        agg_fn: Callable[[Column], Column],
        value: Column,
        backwards: bool = False,
    ) -> Timeline:
        """Add the aggregate of ``value`` over all preceding rows (following rows if ``backwards``).

        The current row is excluded. ``agg_fn`` must be able to merge its own partial results:
        ``sum``, ``min`` or ``max``.
        """
        direction = desc if backwards else asc

        def agg_preceding(column: Column, window: WindowSpec) -> Column:
            return agg_fn(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def apply_per_group(df: DataFrame) -> DataFrame:
            desc_window = Window.partitionBy(*self.keys).orderBy(desc(POSITION))
            return df.withColumn(
                name, agg_preceding(value, desc_window if backwards else self._window())
            )

        def apply_in_blocks(df: DataFrame) -> DataFrame:
            blocks_df = df.withColumns(
                {
                    "_block": _block_index(df, col(POSITION)),
                    "_value": value,
                    "_real": lit(True),
                }
            )
            partials_df = blocks_df.groupBy(*self.keys, "_block").agg(
                agg_fn(value).alias("_value")
            )
            cross_block_window = Window.partitionBy(*self.keys).orderBy(
                direction("_block")
            )
            # Prepend a synthetic row to each block holding the aggregate of all preceding blocks.
            carry_df = partials_df.withColumns(
                {
                    "_value": agg_preceding(col("_value"), cross_block_window),
                    "_real": lit(False),
                }
            )
            block_window = Window.partitionBy(*self.keys, "_block").orderBy(
                "_real", direction(POSITION)
            )
            return (
                blocks_df.unionByName(carry_df, allowMissingColumns=True)
                .withColumn(name, agg_preceding(col("_value"), block_window))
                .filter("_real")
                .drop("_block", "_value", "_real")
            )

        return self.route(apply_per_group, apply_in_blocks)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


def build_timeline(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Timeline:
    """Order the rows of each group. ``order_by`` must be unique within each group."""
    return order_groups(Groups.of(df, keys), order_by)


def order_groups(groups: Groups, order_by: Sequence[str]) -> Timeline:
    """Build a timeline from groups that are already classified by size."""
    window = Window.partitionBy(*groups.keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        POSITION: row_number().over(window).cast("bigint") - 1,
        SIZE: F.count("*").over(unbounded_window),
    }
    numbered = groups.route(
        lambda df: df.withColumns(position_cols),
        lambda df: _assign_positions_by_range(groups, order_by),
    )
    return Timeline(
        groups.keys, numbered.small, numbered.large, groups.few_large, tuple(order_by)
    )


def _assign_positions_by_range(groups: Groups, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the large groups, then number rows using per-partition offsets.

    Range boundaries are sampled, so the sorted rows are materialized before anything depends on
    their partition IDs.
    """
    keys = groups.keys
    sorted_df = materialize(
        groups.large.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_serial", monotonically_increasing_id()),
        "sorted",
    )
    partition_stats_df = sorted_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = partition_stats_df.select(
        *keys,
        "_range",
        (cumulative_count - col("_rows") - col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias(SIZE),
    )
    return (
        lookup(
            sorted_df, groups.per_large_group(offsets_df), [*keys, "_range"], "inner"
        )
        .withColumn(POSITION, col("_serial") + col("_shift"))
        .drop("_range", "_serial", "_shift")
    )


def _block_index(df: DataFrame, position: Column) -> Column:
    return call_function("div", position, lit(block_rows(df.sparkSession)))
