"""Align the five sources to a common 15-minute grid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from meterflow.functions import clock
from meterflow.functions.values import alias_columns
from meterflow.operators.groups import Groups, task_count, union_all
from meterflow.operators.timeline import POSITION, order_groups, build_timeline
from meterflow.sources.scratch import materialize

# Long gaps are filled in chunks of this many ticks to keep array sizes bounded.
_TICKS_PER_CHUNK = 4_096


def filter_by_year(rows: DataFrame, year: int) -> DataFrame:
    """Return the rows whose ``ts`` falls in the given calendar year."""
    return rows.filter(clock.in_year(col("ts"), year))


def mean_per_timestamp(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and each value column's mean per key and timestamp, ignoring nulls."""
    means = [avg(name).alias(name) for name in values]
    timestamped_df = rows.filter(col("ts").isNotNull())
    return timestamped_df.groupBy(*keys, "ts").agg(F.count("*").alias("n_rows"), *means)


def regrid(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], year: int | None = None
) -> DataFrame:
    """Resample irregular readings to the 15-minute grid using forward fill.

    Readings with duplicate timestamps are averaged first. Ticks run from a key's first to its last
    timestamp, both rounded down. Each tick copies all values of the latest reading at or before it,
    including nulls; ``source_ts`` is that reading's timestamp. A first tick that precedes every
    reading has null values.

    Each reading generates the ticks up to the next one, so no as-of join is needed. With ``year``
    only that year's ticks are generated, though earlier readings still fill them.
    """
    # Repartition small groups once, so the aggregation and the window share a single shuffle.
    groups = Groups.of(rows, keys).route(
        lambda df: df.repartition(*keys), lambda df: df
    )
    readings = groups.map(lambda df: mean_per_timestamp(df, keys, values))
    spans_df = order_groups(readings, ["ts"]).slide(_with_tick_range, after=1).rows
    if year is not None:
        start = clock.floor_tick(clock.timestamp_literal(date(year, 1, 1)))
        end = clock.floor_tick(clock.timestamp_literal(date(year + 1, 1, 1)))
        spans_df = spans_df.withColumns(
            {"_from": greatest("_from", start), "_to": least("_to", end - 1)}
        )
    return _explode_ticks(spans_df, keys, values, bounded=year is not None)


def regrid_around(
    means_df: DataFrame, new_df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Incrementally ``regrid`` from the reading before each new timestamp to the one after it.

    ``means_df`` has one row per key and timestamp. It must include each timestamp in ``new_df``
    along with the previous and next readings.
    """
    is_new = col("_new").isNotNull()

    def mark_affected_spans(df: DataFrame, window: WindowSpec) -> DataFrame:
        return _with_tick_range(df, window).withColumns(
            {
                # Only a new reading is known to be its key's first, and so to need a leading null tick.
                "_from": when(is_new, col("_from")).otherwise(
                    clock.ceil_tick(col("ts"))
                ),
                "_wanted": is_new | lead(is_new, default=False).over(window),
            }
        )

    markers_df = new_df.select(*keys, "ts", lit(True).alias("_new"))
    marked_df = materialize(
        means_df.join(markers_df, [*keys, "ts"], "left"), "neighbours"
    )
    spans_df = (
        build_timeline(marked_df, keys, ["ts"]).slide(mark_affected_spans, after=1).rows
    )
    return _explode_ticks(spans_df.filter("_wanted"), keys, values, bounded=False)


def _with_tick_range(readings: DataFrame, window: WindowSpec) -> DataFrame:
    ts = col("ts")
    floor_tick = clock.floor_tick(ts)
    ceil_tick = clock.ceil_tick(ts)
    return readings.withColumns(
        {
            "_from": when(col(POSITION) == 0, floor_tick).otherwise(ceil_tick),
            "_to": coalesce(clock.ceil_tick(lead(ts).over(window)) - 1, floor_tick),
        }
    )


def _explode_ticks(
    spans_df: DataFrame, keys: Sequence[str], values: Sequence[str], bounded: bool
) -> DataFrame:
    """Explode spans into ticks, repartitioning by chunk unless span length is ``bounded``."""
    chunk_start = col("_piece")
    last_tick = col("_to")
    tick_ts = clock.tick_to_timestamp(col("_tick"))
    chunk_starts = sequence("_from", last_tick, lit(_TICKS_PER_CHUNK).cast("bigint"))
    chunks_df = spans_df.filter(col("_from") <= last_tick).withColumn(
        "_piece", explode(chunk_starts)
    )
    if not bounded:
        chunks_df = chunks_df.repartition(
            task_count(spans_df.sparkSession), *keys, chunk_start
        )
    ticks = sequence(
        chunk_start, least(chunk_start + (_TICKS_PER_CHUNK - 1), last_tick)
    )
    is_filled = tick_ts >= col("ts")
    return chunks_df.withColumn("_tick", explode(ticks)).select(
        *keys,
        tick_ts.alias("ts"),
        when(is_filled, col("ts")).alias("source_ts"),
        *(when(is_filled, col(name)).alias(name) for name in values),
    )


def find_affected_spans(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the grid interval that each new reading can affect, per key and timestamp.

    The interval runs from the previous timestamp (``span_start``) to the next (``span_end``) in
    either input, falling back to the reading's own timestamp. ``existing_df`` must include each
    key's first and last timestamp; omitting others only widens the interval.
    """
    ts = col("ts")
    combined_df = union_all(
        df.filter(ts.isNotNull()).select(*keys, ts, lit(is_new).alias("_new"))
        for df, is_new in ((existing_df, False), (new_df, True))
    )
    timestamps = Groups.of(combined_df, keys).map(
        lambda df: df.groupBy(*keys, ts).agg(F.max("_new").alias("_new"))
    )

    def with_span_bounds(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "span_start": coalesce(lag(ts).over(window), ts),
                "span_end": coalesce(lead(ts).over(window), ts),
            }
        )

    spans_df = (
        order_groups(timestamps, ["ts"]).slide(with_span_bounds, before=1, after=1).rows
    )
    return spans_df.filter("_new").drop("_new")


def explode_span_dates(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per date it overlaps, with ``ts`` set to midnight."""
    start_date = col("span_start").cast("date")
    end_date = col("span_end").cast("date")
    days_df = spans_df.withColumn(
        "_day", explode(sequence(lit(0), datediff(end_date, start_date)))
    )
    return days_df.select(
        date_add(start_date, "_day").cast("timestamp_ntz").alias("ts")
    )


def find_gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs of missing 15-minute intervals between each key's grid-aligned readings."""
    tick = col("_tick")
    prev_tick = col("_previous")
    ticks_df = rows.filter(clock.is_on_grid(col("ts"))).select(
        *keys, clock.floor_tick(col("ts")).alias("_tick")
    )
    distinct_ticks = order_groups(
        Groups.of(ticks_df, keys).map(lambda df: df.distinct()), ["_tick"]
    )
    lagged_ticks = distinct_ticks.slide(
        lambda df, window: df.withColumn("_previous", lag(tick).over(window)), before=1
    )
    return lagged_ticks.rows.filter(tick - prev_tick > 1).select(
        *keys,
        clock.tick_to_timestamp(prev_tick + 1).alias("gap_start"),
        clock.tick_to_timestamp(tick - 1).alias("gap_end"),
        (tick - prev_tick - 1).alias("n_missing"),
    )


def audit_merge(sources: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Report per-key fan-out and unmatched rows for a join of readings, labels and meter inputs.

    Only per-timestamp counts are combined, so the audit stays cheap even if the join would explode.
    """
    source_names = ("target", "plaus", "smart")
    tagged_df = union_all(
        sources[n].select(*keys, "ts", lit(n).alias("_source")) for n in source_names
    )
    counts_df = tagged_df.groupBy(*keys, "ts").agg(
        *(count_if(col("_source") == name).alias(name) for name in source_names)
    )
    n_readings, n_labels, n_inputs = (col(name) for name in source_names)

    def match_count(count: Column) -> Column:
        return when(col("ts").isNotNull(), count).otherwise(0)

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    fan_out = greatest(match_count(n_labels), lit(1)) * greatest(
        match_count(n_inputs), lit(1)
    )
    return counts_df.groupBy(*keys).agg(
        *alias_columns(
            {
                "n_readings": F.sum(n_readings),
                "n_merged": F.sum(n_readings * fan_out),
                "n_multiplied": sum_if(n_readings, fan_out > 1),
                "n_without_label": sum_if(n_readings, match_count(n_labels) == 0),
                "n_without_inputs": sum_if(n_readings, match_count(n_inputs) == 0),
                "n_orphan_labels": sum_if(n_labels, match_count(n_readings) == 0),
                "n_orphan_inputs": sum_if(n_inputs, match_count(n_readings) == 0),
            }
        )
    )
