"""Jobs that evaluate alerts against the utility's plausibility verdicts.

Verdicts are used only as evaluation labels, never as detector inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from meterflow.functions.errors import error
from meterflow.functions.values import alias_columns, percent, ratio
from meterflow.operators import fences, validation
from meterflow.operators.detectors import (
    CLEAN_FLAGS,
    OVERLAP_SETS,
    detect_consensus,
    drop_short_runs,
)
from meterflow.operators.features import snapshot_residuals
from meterflow.operators.groups import union_all
from meterflow.operators.quantiles import attach_quantiles
from meterflow.operators.reports import aggregate_report
from meterflow.operators.splits import held_out, is_train
from meterflow.plans.inputs import (
    AREA,
    READING,
    SERIES,
    load_flagged_series,
    load_split_series,
    load_timestamped_readings,
    verdicts,
)
from meterflow.settings import (
    D2,
    D3,
    FROZEN_THRESHOLD,
    LABEL_D2,
    LABEL_D3,
    STRICT_MULTIPLIER,
    STUDY_YEAR,
    DetectorSettings,
)
from meterflow.sources.outputs import Output
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import read_table

_CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
_ALL_FLAGS = {**CLEAN_FLAGS, "settled_iqr": "settled_iqr"}


def plausibility_labels(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return labelled test readings with their confusion matrix category, for error analysis.

    ``n_verdicts`` counts a reading's D+2 verdicts and ``n_failed`` the implausible ones.
    ``outcome`` treats a reading as implausible if any of its verdicts is implausible.
    """
    verdict_counts_df = validation.count_verdicts(verdicts(spark, data_dir, year))
    flagged_df = load_flagged_series(spark, data_dir, year).rows
    outcome = validation.confusion_category(col("anomaly_both"), col("n_failed") > 0)
    return flagged_df.join(
        materialize(verdict_counts_df, "verdicts"), [*SERIES, "ts"]
    ).select(
        *READING, "anomaly_both", "n_verdicts", "n_failed", outcome.alias("outcome")
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    label: str = LABEL_D2,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Compute the confusion matrix of the consensus alerts for each series."""
    flagged_df = load_flagged_series(spark, data_dir, year, estimate, detector).rows
    weighted_df = _join_verdicts(flagged_df, data_dir, year, label, ["anomaly_both"])
    scores_df = validation.score_detectors(
        weighted_df, SERIES, {"both": "anomaly_both"}
    )
    return scores_df.select(*SERIES, *_CONFUSION_CELLS)


def classification_report(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    label: str = LABEL_D2,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Report per-class precision, recall and F1 for each cleaned flag across all series."""
    flagged_df = load_flagged_series(spark, data_dir, year, estimate, detector).rows
    weighted_df = _join_verdicts(
        flagged_df, data_dir, year, label, CLEAN_FLAGS.values()
    )
    confusion_df = validation.score_detectors(weighted_df, (), CLEAN_FLAGS)
    return validation.class_report(confusion_df, ["detector"])


def detector_set_quality(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    label: str = LABEL_D2,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Evaluate each overlap set of the two detectors against the verdicts, per area."""
    flagged_df = load_flagged_series(spark, data_dir, year, estimate, detector).rows
    weighted_df = _join_verdicts(
        flagged_df, data_dir, year, label, [*AREA, *OVERLAP_SETS.values()]
    )
    return validation.set_quality(weighted_df, AREA, OVERLAP_SETS)


def detector_comparison(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    label: str = LABEL_D2,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Compare the consensus rule, its two component detectors and the second-stage IQR fence.

    Only the second-stage fence requires the settled value, so its flags are available later.
    """
    flagged_df = _with_all_flags(spark, data_dir, year, estimate, detector)
    weighted_df = _join_verdicts(flagged_df, data_dir, year, label, _ALL_FLAGS.values())
    return validation.score_detectors(weighted_df, (), _ALL_FLAGS).select(
        "detector",
        "n_rows",
        "n_implausible",
        "n_alerts",
        col("tp").alias("n_hits"),
        "precision",
        "recall",
    )


def verdict_transitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    label: str = LABEL_D2,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Summarise D+2 to D+3 verdict transitions per area, with each detector's flag counts.

    Also writes each detector's ``detector_confusion`` and ``detector_classes`` against ``label``.
    """
    store = Output(spark, output)
    flag_columns = list(_ALL_FLAGS.values())
    flagged_df = _with_all_flags(spark, data_dir, year, estimate, detector)
    abs_errors = {"d2": F.abs(error(D2)), "d3": F.abs(error(D3))}
    agg_exprs = {"n_rows": count("*")}
    for stage, abs_error in abs_errors.items():
        agg_exprs |= {f"n_{stage}": count(abs_error), f"miss_{stage}": F.sum(abs_error)}
    label_columns = list(dict.fromkeys([LABEL_D2, LABEL_D3, label]))
    pairs_df = validation.aggregate_verdict_pairs(
        flagged_df,
        verdicts(spark, data_dir, year),
        [*AREA, *flag_columns],
        label_columns,
        agg_exprs,
    )
    pairs_df = materialize(pairs_df, "verdict-pairs")

    labelled_df = validation.with_own_verdict(pairs_df, label, col("n_rows"))
    confusion_df = validation.score_detectors(labelled_df, (), _ALL_FLAGS)
    class_report_df = validation.class_report(confusion_df, ["detector"])
    store.save_all(
        {"detector_confusion": confusion_df, "detector_classes": class_report_df}
    )

    verdict_exprs = {
        "verdict_d2": validation.verdict_name(LABEL_D2),
        "verdict_d3": validation.verdict_name(LABEL_D3),
    }
    metrics = {}
    for name, flag in _ALL_FLAGS.items():
        metrics[f"n_{name}"] = validation.sum_weight_where("n_rows", col(flag))
    for stage in abs_errors:
        metrics[f"mae_{stage}"] = ratio(F.sum(f"miss_{stage}"), F.sum(f"n_{stage}"))
    n_rows = F.sum("n_rows").alias("n_rows")
    transitions_df = pairs_df.groupBy(*AREA, *alias_columns(verdict_exprs)).agg(
        n_rows, *alias_columns(metrics)
    )
    share_pct = percent(
        col("n_rows"), F.sum("n_rows").over(Window.partitionBy(*AREA, "verdict_d2"))
    )
    return transitions_df.select(
        *AREA, *verdict_exprs, "n_rows", share_pct.alias("share_pct"), *metrics
    )


def alert_coverage(
    spark: SparkSession, data_dir: str, threshold: float = FROZEN_THRESHOLD
) -> DataFrame:
    """Evaluate each snapshot's fixed-threshold alerts against its verdicts, per area."""
    readings_df = load_timestamped_readings(spark, data_dir)
    labels_df = read_table(spark, data_dir, "plausibility")

    def score_snapshot(stage: str, snapshot: str, label: str) -> DataFrame:
        flagged_df = readings_df.withColumn("alert", F.abs(error(snapshot)) > threshold)
        weighted_df = validation.with_verdicts(
            flagged_df, labels_df, [*AREA, "alert"], label=label
        )
        return validation.score_detectors(weighted_df, AREA, {stage: "alert"})

    return union_all(
        [score_snapshot("d2", D2, LABEL_D2), score_snapshot("d3", D3, LABEL_D3)]
    ).select(
        *AREA,
        col("detector").alias("stage"),
        "n_rows",
        "n_implausible",
        "n_alerts",
        col("tp").alias("n_hits"),
        "implausible_pct",
        "alert_pct",
        "precision",
        "recall",
    )


def fence_multiplier_sweep(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    multipliers: Sequence[float] = (1.0, 1.5, 2.0, 2.5, 3.0),
    min_runs: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Compute precision and recall over a grid of IQR multipliers and minimum run lengths.

    All combinations share one quartile computation, one sort and one join with the verdicts.
    """
    residual = snapshot_residuals(estimate)["abs_residual_d2"]
    series = load_split_series(spark, data_dir, year)
    series = held_out(
        attach_quantiles(series, when(is_train(), residual), fences.QUARTILES)
    )
    params_by_flag = {}
    for min_run in min_runs:
        multiplier_by_flag = {
            f"_alert_{min_run}_{index}": float(m) for index, m in enumerate(multipliers)
        }
        raw_flags = {
            name: residual > fences.upper_fence(col("q1"), col("q3"), multiplier)
            for name, multiplier in multiplier_by_flag.items()
        }
        series = drop_short_runs(series, raw_flags, min_run)
        params_by_flag |= {
            name: (multiplier, min_run)
            for name, multiplier in multiplier_by_flag.items()
        }
    weighted_df = validation.with_verdicts(
        series.rows, verdicts(spark, data_dir, year), params_by_flag
    )
    row_exprs = (
        {"multiplier": lit(m), "min_run": lit(k), **validation.alert_metrics(col(name))}
        for name, (m, k) in params_by_flag.items()
    )
    scores_df = aggregate_report(weighted_df, (), row_exprs)
    return scores_df.select(
        "multiplier", "min_run", *_CONFUSION_CELLS, "precision", "recall"
    )


def _with_all_flags(
    spark: SparkSession,
    data_dir: str,
    year: int,
    estimate: str,
    detector: DetectorSettings,
) -> DataFrame:
    abs_error = F.abs(error(D2))
    series = load_split_series(spark, data_dir, year)
    series_with_threshold = fences.attach_fence(
        series, when(is_train(), abs_error), STRICT_MULTIPLIER
    )
    flagged_series = series_with_threshold.with_columns(
        {"settled_iqr": abs_error > col("threshold")}
    )
    return detect_consensus(flagged_series, estimate, detector).rows


def _join_verdicts(
    df: DataFrame, data_dir: str, year: int, label: str, columns: Iterable[str]
) -> DataFrame:
    labels_df = verdicts(df.sparkSession, data_dir, year)
    return validation.with_verdicts(df, labels_df, columns, label=label)
