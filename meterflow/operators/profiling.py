"""Data quality profiles: coverage, missing values, zeros, distributions and arrival order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from meterflow.functions import clock
from meterflow.functions.values import alias_columns, percent, ratio
from meterflow.operators.groups import Groups, lookup
from meterflow.operators.quantiles import summarize
from meterflow.operators.reports import aggregate_report
from meterflow.operators.timeline import build_timeline
from meterflow.sources.schemas import VALUE_COLUMNS
from meterflow.sources.scratch import materialize

MEASURES = (*VALUE_COLUMNS, "delta_d3_d2")
PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
}


def coverage(df: DataFrame, key: str, year: int) -> DataFrame:
    """Return one row with the table's row and column counts, distinct key count and time range."""
    ts = col("ts")
    return df.agg(
        *alias_columns(
            {
                "n_rows": count("*"),
                "n_cols": lit(len(df.columns)).cast("bigint"),
                "n_keys": count_distinct(key),
                "n_missing_ts": count_if(ts.isNull()),
                f"n_rows_{year}": count_if(clock.in_year(ts, year)),
                "min_ts": F.min(ts),
                "max_ts": F.max(ts),
            }
        )
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count null, zero and negative values per group and column. Rates are over all group rows."""
    is_numeric = {
        name: dtype in ("int", "bigint", "float", "double") for name, dtype in df.dtypes
    }

    def build_row_spec(name: str) -> dict[str, Column]:
        numeric_col = col(name) if is_numeric[name] else lit(None).cast("double")
        n_missing = count_if(col(name).isNull())
        n_zero = count_if(numeric_col == 0)
        return {
            "column_name": lit(name),
            "n_rows": count("*"),
            "n_missing": n_missing,
            "n_zero": n_zero,
            "n_negative": count_if(numeric_col < 0),
            "missing_share": ratio(n_missing, count("*")),
            "zero_pct": percent(n_zero, count("*")),
        }

    return aggregate_report(df, keys, map(build_row_spec, columns))


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot to long format using column indexes, which group twice as fast as column names."""
    values = array(*(col(name).cast("double") for name in columns))
    return df.select(*keys, posexplode(values).alias("_column", "value"))


def _column_name_expr(columns: Sequence[str]) -> Column:
    return get(lit(list(columns)), "_column").alias("column_name")


def describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles per group and column."""
    value = col("value")
    unpivoted = Groups.of(df, keys).map(
        lambda subset_df: _long(subset_df, keys, columns)
    )
    summary_df = summarize(
        unpivoted.subdivide("_column"),
        value,
        quantiles,
        {
            "n_values": count(value),
            "mean": avg(value),
            "std": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        },
    )
    stat_cols = ["n_values", "mean", "std", "min_value", *quantiles, "max_value"]
    return summary_df.select(*keys, _column_name_expr(columns), *stat_cols)


def quality_report(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return ``value_counts`` and the five-number summary of each column over the whole table."""
    stats_df = describe(df, (), columns, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return value_counts(df, (), columns).join(
        stats_df.drop("n_values"), "column_name", "left"
    )


def equal_width_bins(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Build a histogram for each group and column over its own range, including empty bins.

    The last bin includes its upper edge. A constant column's range is padded by 0.5 on both sides.
    """
    group_keys = [*keys, "_column"]
    value = col("value")
    low = col("_low")
    high = col("_high")
    values_df = _long(df, keys, columns).filter(value.isNotNull())
    padding = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy(*group_keys).agg(
        (F.min(value) - padding).alias("_low"), (F.max(value) + padding).alias("_high")
    )
    bin_expr = least(floor(ratio(n_bins * (value - low), high - low)), lit(n_bins - 1))
    counts_df = (
        lookup(values_df, materialize(ranges_df, "ranges"), group_keys)
        .groupBy(*group_keys, low, high, bin_expr.cast("int").alias("bin_no"))
        .count()
        .groupBy(*group_keys, low, high)
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("_counts"))
    )
    bin_no = col("bin_no")
    all_bins_df = counts_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(n_bins - 1)))
    )
    return all_bins_df.select(
        *keys,
        _column_name_expr(columns),
        bin_no,
        (low + bin_no * (high - low) / n_bins).alias("bin_lo"),
        (low + (bin_no + 1) * (high - low) / n_bins).alias("bin_hi"),
        coalesce(try_element_at("_counts", bin_no), lit(0)).alias("n_values"),
    )


def count_out_of_order(
    df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Count rows that arrived out of timestamp order and their maximum lateness, per group."""
    ts, latest_ts = col("ts"), col("_latest")

    def add_previous_ts(subset_df: DataFrame, window: WindowSpec) -> DataFrame:
        return subset_df.withColumn("_previous", lag(ts).over(window))

    # Sort null timestamps first so they never separate two consecutive non-null timestamps.
    arrivals_df = df.select(*keys, arrival_col, ts, ts.isNotNull().alias("_timed"))
    timeline = (
        build_timeline(arrivals_df, keys, ["_timed", arrival_col])
        .running("_latest", F.max, ts)
        .slide(add_previous_ts, before=1)
    )
    n_missing_ts = count_if(ts.isNull())
    n_decreases = count_if(ts < col("_previous"))
    lateness = when(
        ts < latest_ts, clock.duration_to_seconds(latest_ts - ts)
    ).otherwise(0)
    return timeline.rows.groupBy(*keys).agg(
        *alias_columns(
            {
                "n_rows": count("*"),
                "n_missing_ts": n_missing_ts,
                "n_decreases": n_decreases,
                "n_late": count_if(ts < latest_ts),
                "max_late_seconds": F.max(lateness),
                "is_monotonic": n_decreases + n_missing_ts == 0,
            }
        )
    )
