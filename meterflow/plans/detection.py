"""Model-free anomaly detection jobs that use an early snapshot as the estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, percentile_approx, when

from meterflow.functions.errors import error
from meterflow.operators import detectors, fences
from meterflow.operators.features import snapshot_residuals
from meterflow.operators.groups import Groups
from meterflow.operators.reports import aggregate_report
from meterflow.operators.rolling import rolling_stats
from meterflow.operators.splits import held_out, is_test, is_train
from meterflow.plans.inputs import (
    AREA,
    READING,
    SERIES,
    load_flagged_series,
    load_readings,
    load_series_history,
    load_split_series,
)
from meterflow.settings import (
    D2,
    D3,
    FROZEN_THRESHOLD,
    SENSITIVE_MULTIPLIER,
    SETTLED,
    STRICT_MULTIPLIER,
    STUDY_YEAR,
    DetectorSettings,
)
from meterflow.sources.outputs import Output

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_QUARTILE_ACCURACY = 10_000


def consensus_anomalies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Detect test-period D+2 anomalies by consensus of a rolling z-score and an IQR fence.

    Writes every test row with its flags to ``flagged_rows``, and the rows flagged by both
    detectors after run-length filtering to ``alerts``.
    """
    flagged_df = load_flagged_series(
        spark, data_dir, year, estimate, detector
    ).rows.select(
        "reading_id",
        *SERIES,
        *AREA,
        "ts",
        "residual_d2",
        "threshold",
        "anomaly_z",
        "anomaly_iqr",
        "anomaly_z_clean",
        "anomaly_iqr_clean",
        *detectors.OVERLAP_SETS.values(),
    )
    store = Output(spark, output)
    saved_df = store.save("flagged_rows", flagged_df)
    store.save("alerts", saved_df.filter("anomaly_both"))
    return saved_df


def zscore_flags(
    spark: SparkSession,
    data_dir: str,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Flag outlying D+2 residuals by rolling z-score over each series' full history."""
    series = load_series_history(spark, data_dir).with_columns(
        snapshot_residuals(estimate)
    )
    flagged_df = detectors.flag_zscore(series, "residual_d2", detector).rows
    return flagged_df.select(
        *READING, "residual_d2", "res_mean", "res_std", "z", "anomaly_z"
    )


def causal_rolling_stats(
    spark: SparkSession,
    data_dir: str,
    estimate: str = D3,
    window: int = DetectorSettings.window,
) -> DataFrame:
    """Compute the rolling mean and standard deviation of residuals from preceding rows only."""
    series = load_series_history(spark, data_dir).with_columns(
        snapshot_residuals(estimate)
    )
    stats = rolling_stats(
        series, "residual_d2", window, include_current=False, suffix="_past"
    )
    stats_df = stats.pinned().attach({"n_with_stats": count("res_mean_past")}).rows
    return stats_df.select(
        *READING, "residual_d2", "res_mean_past", "res_std_past", "n_with_stats"
    )


def iqr_fence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    multiplier: float = SENSITIVE_MULTIPLIER,
) -> DataFrame:
    """Fit each series' upper IQR fence on its training residuals.

    Writes ``thresholds``, with the name of the ``estimate``, for later scoring.
    """
    series = load_split_series(spark, data_dir, year)
    thresholds_df = fences.fit_fence(series, _training_residual(estimate), multiplier)
    thresholds_df = thresholds_df.filter(col("n_values") > 0).withColumn(
        "estimate", lit(estimate)
    )
    return Output(spark, output).save("thresholds", thresholds_df).drop("estimate")


def unsettled_fence_flags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    estimate: str = D3,
) -> DataFrame:
    """Flag unsettled readings whose absolute residual exceeds their series' stored IQR fence.

    Planners still depend on these readings. Fences are read from the ``thresholds`` table that
    ``iqr_fence`` wrote to ``output``; if it is missing, they are fitted on ``year`` first. A series
    without a fence gets null flags. Fences fitted for another estimate raise ``ValueError``.
    """
    store = Output(spark, output)
    if not store.table("thresholds").exists():
        iqr_fence(spark, data_dir, store.folder, year, estimate)
    thresholds_df = store.read("thresholds")
    if (fence := thresholds_df.first()) and fence["estimate"] != estimate:
        raise ValueError(
            f"The stored fences were learned for {fence['estimate']}, not {estimate}"
        )
    residual = snapshot_residuals(estimate)["abs_residual_d2"]
    unsettled_df = load_readings(spark, data_dir).filter(col(SETTLED).isNull())
    return unsettled_df.join(
        thresholds_df.select(*SERIES, "threshold"), list(SERIES), "left"
    ).select(
        *READING,
        residual.alias("abs_residual_d2"),
        "threshold",
        (residual > col("threshold")).alias("anomaly_iqr"),
    )


def iterated_iqr_fence(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    multiplier: float = SENSITIVE_MULTIPLIER,
) -> DataFrame:
    """Refit each series' fence excluding its outliers, so bad training data doesn't inflate it."""
    series = load_split_series(spark, data_dir, year).unordered()
    return fences.iterate_fence(series, _training_residual(estimate), multiplier)


def approx_iqr_fence(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, estimate: str = D3
) -> DataFrame:
    """Fit global sensitive and strict IQR fences from single-pass approximate quartiles."""
    residual = _training_residual(estimate)
    quartiles = percentile_approx(
        residual, list(fences.QUARTILES.values()), _QUARTILE_ACCURACY
    )
    q1, q3 = get(quartiles, 0), get(quartiles, 1)
    row_exprs = (
        {
            "detector": lit(name),
            "multiplier": lit(multiplier),
            "n_values": count(residual),
            "q1": q1,
            "q3": q3,
            "threshold": fences.upper_fence(q1, q3, multiplier),
        }
        for name, multiplier in [
            ("sensitive", SENSITIVE_MULTIPLIER),
            ("strict", STRICT_MULTIPLIER),
        ]
    )
    return aggregate_report(
        load_split_series(spark, data_dir, year).rows, (), row_exprs
    )


def iqr_flags(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    multiplier: float = SENSITIVE_MULTIPLIER,
) -> DataFrame:
    """Flag test readings above an IQR fence pooled per area, so short series can be scored too."""
    columns = ["reading_id", *SERIES, *AREA, "ts", "abs_residual_d2"]
    residual = col("abs_residual_d2")
    residuals_df = (
        load_split_series(spark, data_dir, year)
        .with_columns(snapshot_residuals(estimate))
        .rows
    )
    area_groups = Groups.of(residuals_df.select(*columns, "split"), AREA).pinned()
    with_threshold_df = fences.attach_fence(
        area_groups, when(is_train(), residual), multiplier
    ).rows
    return with_threshold_df.filter(is_test()).select(
        *columns, "threshold", (residual > col("threshold")).alias("anomaly_iqr")
    )


def settled_iqr_flags(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D2,
    multiplier: float = STRICT_MULTIPLIER,
) -> DataFrame:
    """Fit and apply a strict per-series fence to the absolute error against the settled value."""
    abs_error = F.abs(error(estimate))
    series = load_split_series(spark, data_dir, year)
    series_with_threshold = fences.attach_fence(
        series, when(is_train(), abs_error), multiplier
    )
    flag = detectors.threshold_flag(abs_error, col("threshold"))
    return held_out(series_with_threshold).rows.select(
        *READING,
        abs_error.alias("abs_residual"),
        "threshold",
        flag.alias("anomaly_flag"),
    )


def fixed_threshold_flags(
    spark: SparkSession,
    data_dir: str,
    estimate: str = D2,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Score every reading against a fixed threshold, without training data."""
    abs_error = F.abs(error(estimate))
    flag = detectors.threshold_flag(abs_error, threshold)
    return load_readings(spark, data_dir).select(
        *READING, abs_error.alias("abs_residual"), flag.alias("anomaly_flag")
    )


def persistent_flags(
    spark: SparkSession,
    data_dir: str,
    estimate: str = D3,
    threshold: float = FROZEN_THRESHOLD,
    min_run: int = DetectorSettings.min_run,
) -> DataFrame:
    """Compute run lengths of fixed-threshold flags and mark runs of at least ``min_run`` rows."""
    raw_flag = snapshot_residuals(estimate)["abs_residual_d2"] > threshold
    run_length = col("run_length")
    runs_df = detectors.add_run_lengths(
        load_series_history(spark, data_dir), raw_flag
    ).rows
    return runs_df.select(
        *READING,
        raw_flag.alias("raw_flag"),
        run_length,
        (run_length >= max(min_run, 1)).alias("clean_flag"),
    )


def _training_residual(estimate: str) -> Column:
    return when(is_train(), snapshot_residuals(estimate)["abs_residual_d2"])
