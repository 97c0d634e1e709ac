"""Residual-based anomaly detectors, short-run filtering and the consensus rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from meterflow.functions.values import is_set, ratio
from meterflow.operators.features import snapshot_residuals
from meterflow.operators.fences import attach_fence
from meterflow.operators.rolling import rolling_stats
from meterflow.operators.splits import held_out, is_train
from meterflow.operators.timeline import POSITION, SIZE, Timeline
from meterflow.settings import DetectorSettings

# Flag column names for each detector and each overlap set of ``flag_consensus``.
RAW_FLAGS = {"z": "anomaly_z", "iqr": "anomaly_iqr"}
CLEAN_FLAGS = {
    "z": "anomaly_z_clean",
    "iqr": "anomaly_iqr_clean",
    "both": "anomaly_both",
}
EXCLUSIVE_SETS = {"both": "anomaly_both", "only_z": "only_z", "only_iqr": "only_iqr"}
OVERLAP_SETS = {**EXCLUSIVE_SETS, "any": "any_anom"}


def threshold_flag(value: Column, threshold: Column | float) -> Column:
    """Return 1 where ``value`` exceeds ``threshold``, and 0 otherwise or if either is null."""
    return when(value > threshold, 1).otherwise(0)


def flag_zscore(
    series: Timeline, column: str, settings: DetectorSettings = DetectorSettings()
) -> Timeline:
    """Add ``z`` and ``anomaly_z``. Both are null where the window is incomplete or constant."""
    z = ratio(col(column) - col("res_mean"), col("res_std"))
    return rolling_stats(series, column, settings.window).with_columns(
        {"z": z, "anomaly_z": F.abs(z) > settings.z_limit}
    )


def drop_short_runs(
    series: Timeline, flags: Mapping[str, Column], min_run: int
) -> Timeline:
    """Add a column for each entry in ``flags``, clearing runs shorter than ``min_run`` rows.

    A null flag ends a run. A row stays flagged if it or one of the next ``min_run - 1`` rows
    completes ``min_run`` consecutive flags, so window frames stay small regardless of run length.
    """
    if min_run < 1:
        raise ValueError("The shortest kept run must be at least 1 row")
    offset = min_run - 1

    def clean_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(-offset, 0)
        following = window.rowsBetween(0, offset)
        meets_min_run = {
            name: count_if(flag).over(preceding) == min_run
            for name, flag in flags.items()
        }
        return df.withColumns(meets_min_run).withColumns(
            {name: F.max(name).over(following) for name in flags}
        )

    return series.slide(clean_flags, before=offset, after=offset)


def mark_runs(series: Timeline, flag: Column) -> Timeline:
    """Add ``run_start``, the position at which a flagged row's run begins; null on other rows."""
    break_position = when(~is_set(flag), col(POSITION))
    run_start = when(flag, coalesce(col("run_start") + 1, lit(0)))
    return series.running("run_start", F.max, break_position).with_columns(
        {"run_start": run_start}
    )


def add_run_lengths(series: Timeline, flag: Column) -> Timeline:
    """Add ``run_start`` and ``run_length``, which is 0 on rows that aren't flagged."""
    break_position = when(~is_set(flag), col(POSITION))
    run_length = coalesce("_run_end", SIZE) - col("run_start")
    return (
        mark_runs(series, flag)
        .running("_run_end", F.min, break_position, backwards=True)
        .map(lambda df: df.withColumn("run_length", coalesce(run_length, lit(0))))
        .map(lambda df: df.drop("_run_end"))
    )


def overlap_flags(z_flag: Column, iqr_flag: Column) -> dict[str, Column]:
    """Return the intersection, both differences and union of two detectors' flags."""
    z, iqr = is_set(z_flag), is_set(iqr_flag)
    return {
        "anomaly_both": z & iqr,
        "only_z": z & ~iqr,
        "only_iqr": iqr & ~z,
        "any_anom": z | iqr,
    }


def flag_consensus(
    series: Timeline, settings: DetectorSettings = DetectorSettings()
) -> Timeline:
    """Run both detectors on rows that have ``residual_d2`` and a ``threshold``.

    The z-score flags residuals that are unusual for the last day; the IQR fence flags those that
    are large relative to the training period. Short runs are removed from each before they are
    combined, and ``anomaly_both`` is the high-confidence alert.
    """
    flagged = flag_zscore(series, "residual_d2", settings).with_columns(
        {"anomaly_iqr": F.abs("residual_d2") > col("threshold")}
    )
    flags_to_clean = {
        CLEAN_FLAGS[detector]: col(flag) for detector, flag in RAW_FLAGS.items()
    }
    return drop_short_runs(flagged, flags_to_clean, settings.min_run).with_columns(
        overlap_flags(col("anomaly_z_clean"), col("anomaly_iqr_clean"))
    )


def detect_consensus(
    series: Timeline, estimate_col: str, settings: DetectorSettings = DetectorSettings()
) -> Timeline:
    """Fit each group's IQR fence on its training rows and flag its test rows."""
    scored = series.with_columns(snapshot_residuals(estimate_col))
    training_residual = when(is_train(), col("abs_residual_d2"))
    with_threshold = attach_fence(scored, training_residual, settings.multiplier)
    return flag_consensus(held_out(with_threshold), settings)
