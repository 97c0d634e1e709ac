"""Data quality jobs that report missing, duplicate, late-arriving or unstable data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    stddev_samp,
)

from meterflow.functions.clock import month_start
from meterflow.functions.values import ratio
from meterflow.operators import profiling
from meterflow.operators.alignment import audit_merge, find_gaps
from meterflow.operators.datasets import join_sources
from meterflow.operators.features import DERIVED_COLUMNS, snapshot_delta
from meterflow.operators.groups import Groups, union_all
from meterflow.operators.quantiles import summarize
from meterflow.operators.reports import top
from meterflow.plans.inputs import (
    AREA,
    SERIES,
    load_readings,
    load_timestamped_readings,
)
from meterflow.settings import CONSUMPTION_COLUMNS, SETTLED, STUDY_YEAR
from meterflow.sources.outputs import Output
from meterflow.sources.schemas import (
    PLAUS,
    SMART,
    SOURCES,
    TARGET,
    VALUE_COLUMNS,
    Source,
)
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import read_sources, read_table


def source_coverage(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Report the shape and time range of each of the five raw sources."""

    def compute_coverage(source: Source) -> DataFrame:
        coverage_df = profiling.coverage(
            read_table(spark, data_dir, source.table), source.key, year
        )
        return coverage_df.select(lit(source.name).alias("source_name"), "*")

    return union_all(map(compute_coverage, SOURCES))


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Profile each measure of the modelling table: missing values, zeros, negatives and spread.

    Writes ``quality_report``.
    """
    joined_df = join_sources(read_sources(spark, data_dir), year)
    measures_df = materialize(joined_df.select(*profiling.MEASURES), "measures")
    return Output(spark, output).save(
        "quality_report", profiling.quality_report(measures_df)
    )


def missing_rates(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, k: int = 15
) -> DataFrame:
    """Return the ``k`` modelling table columns with the most missing values in each area."""
    joined_df = join_sources(read_sources(spark, data_dir), year)
    counts_df = profiling.value_counts(
        joined_df, AREA, ["ts", *VALUE_COLUMNS, *DERIVED_COLUMNS]
    )
    top_missing_df = top(counts_df, AREA, [desc("n_missing"), "column_name"], k)
    return top_missing_df.select(
        *AREA, "rank", "column_name", "n_missing", "missing_share"
    )


def zero_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact zeros per series, which indicate meters that haven't reported yet."""
    counts_df = profiling.value_counts(
        load_readings(spark, data_dir), SERIES, CONSUMPTION_COLUMNS
    )
    return counts_df.select(*SERIES, "column_name", "n_rows", "n_zero", "zero_pct")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the consumption columns per area, with exact quartiles and upper percentiles."""
    return profiling.describe(load_readings(spark, data_dir), AREA, CONSUMPTION_COLUMNS)


def histogram(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute per-area histograms of settled consumption and the delta between snapshots."""
    readings_df = load_readings(spark, data_dir).withColumns(snapshot_delta())
    return profiling.equal_width_bins(
        readings_df, AREA, [SETTLED, "delta_d3_d2"], n_bins
    )


def monthly_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics per area to find unstable periods to exclude from training."""
    readings_df = load_timestamped_readings(spark, data_dir).select(
        *AREA, month_start(), *SERIES, SETTLED
    )
    groups = Groups.of(readings_df, [*AREA, "month_start"])
    monthly_stats_df = summarize(
        groups,
        col(SETTLED),
        {"gt_median": 0.5},
        {
            "n_rows": count("*"),
            "n_series": count_distinct(*SERIES),
            "n_settled": count(SETTLED),
            "gt_mean": avg(SETTLED),
            "gt_std": stddev_samp(SETTLED),
            "gt_max": F.max(SETTLED),
        },
    )
    return monthly_stats_df.select(
        *AREA,
        "month_start",
        "n_rows",
        "n_series",
        "n_settled",
        "gt_mean",
        "gt_std",
        "gt_median",
        "gt_max",
        ratio(col("gt_max"), col("gt_median")).alias("peak_ratio"),
    )


def monotonic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series' readings arrived in time order and count out-of-order rows."""
    return profiling.count_out_of_order(
        load_readings(spark, data_dir), SERIES, "reading_id"
    )


def grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each series' time grid, which row-based lags and windows would span."""
    return find_gaps(load_readings(spark, data_dir), SERIES)


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fan-out, unmatched and dropped rows per series when joining the 15-minute sources."""
    sources = {
        s.name: read_table(spark, data_dir, s.table) for s in (TARGET, PLAUS, SMART)
    }
    return audit_merge(sources, SERIES)
