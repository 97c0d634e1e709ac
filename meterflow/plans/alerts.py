"""Jobs that turn the consensus detectors' flags into alert reports for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from meterflow.operators import cases, validation
from meterflow.operators.detectors import (
    CLEAN_FLAGS,
    EXCLUSIVE_SETS,
    OVERLAP_SETS,
    RAW_FLAGS,
)
from meterflow.operators.features import snapshot_residuals
from meterflow.operators.groups import Groups
from meterflow.plans.inputs import (
    READING,
    SERIES,
    load_flagged_series,
    load_timestamped_readings,
    verdicts,
)
from meterflow.settings import D3, STUDY_YEAR
from meterflow.sources.outputs import Output
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import read_table


def flag_rates(spark: SparkSession, data_dir: str, year: int = STUDY_YEAR) -> DataFrame:
    """Count each detector's flags per series, and how many the run-length filter removes."""
    flagged_df = load_flagged_series(spark, data_dir, year).rows
    return validation.flag_counts(flagged_df, SERIES, RAW_FLAGS, CLEAN_FLAGS)


def detector_set_counts(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Measure the overlap between the two detectors' cleaned flags per series."""
    return validation.set_sizes(
        load_flagged_series(spark, data_dir, year).rows, SERIES, OVERLAP_SETS
    )


def anomaly_overlay(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return each detector's residuals with the flagged points marked, for plotting."""
    return cases.build_detector_overlay(
        load_flagged_series(spark, data_dir, year).rows, READING
    )


def first_case_per_set(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, hours: int = 12
) -> DataFrame:
    """Summarise the time window around the first case of each series and overlap set."""
    columns = [*READING, "abs_residual_d2", *EXCLUSIVE_SETS.values()]
    flagged_df = materialize(
        load_flagged_series(spark, data_dir, year).rows.select(*columns), "flags"
    )
    return cases.summarise_first_cases(flagged_df, SERIES, "reading_id", hours)


def case_context(
    spark: SparkSession, data_dir: str, estimate: str = D3, hours: int = 12
) -> DataFrame:
    """Return the readings in a time window around each timestamp in ``case_anchors``."""
    readings_df = load_timestamped_readings(spark, data_dir).withColumns(
        snapshot_residuals(estimate)
    )
    context_df = cases.join_time_window(
        readings_df, read_table(spark, data_dir, "case_anchors"), SERIES, hours
    )
    columns = ["case_id", *READING, "abs_residual_d2"]
    is_anchor = (col("ts") == col("center_ts")).alias("is_anchor")
    context_df = materialize(context_df.select(*columns, is_anchor), "case-windows")
    windows = Groups.of(context_df, ["case_id"]).attach(
        {"window_mean": avg("abs_residual_d2")}
    )
    return windows.rows.select(*columns, "window_mean", "is_anchor")


def alert_episodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Group consecutive flagged readings into episodes and mark those the rules missed.

    An episode is missed if it has at least one plausibility verdict and none is implausible.
    Writes ``episodes``.
    """
    flagged_series = load_flagged_series(spark, data_dir, year)
    episodes_df = cases.summarise_episodes(
        flagged_series, verdicts(spark, data_dir, year), "reading_id"
    )
    return Output(spark, output).save("episodes", episodes_df)
