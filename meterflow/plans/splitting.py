"""Jobs that create and audit chronological train/test splits of the settled readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterflow.operators import leakage, splits
from meterflow.operators.reports import explode_rows
from meterflow.operators.timeline import build_timeline
from meterflow.plans.inputs import (
    AREA,
    READING,
    SERIES,
    TIME_ORDER,
    load_settled_readings,
    load_split_series,
)
from meterflow.settings import (
    BOOSTED_FEATURES,
    FOREST_FEATURES,
    N_FOLDS,
    STUDY_YEAR,
    TRAIN_SHARE,
)
from meterflow.sources.outputs import Output


def split_by_position(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    share: float = TRAIN_SHARE,
) -> DataFrame:
    """Split each series chronologically, using the first ``share`` of settled rows for training."""
    split_df = load_split_series(spark, data_dir, year, share).numbered().rows
    return split_df.select(*READING, "position", "split_index", "split")


def split_by_cutoff(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    share: float = TRAIN_SHARE,
) -> DataFrame:
    """Split each area at one cutoff timestamp to prevent temporal leakage between its series."""
    split_df = splits.split_at_cutoff(
        load_settled_readings(spark, data_dir, year), AREA, share
    )
    return split_df.select("reading_id", *SERIES, *AREA, "ts", "cutoff_ts", "split")


def expanding_folds(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign each area's settled readings to expanding-window cross-validation folds."""
    readings_df = load_settled_readings(spark, data_dir, year).select(
        *AREA, *TIME_ORDER
    )
    folds_df = splits.fold_timeline(
        build_timeline(readings_df, AREA, TIME_ORDER).numbered(), n_folds
    )
    return folds_df.select("fold", "reading_id", *AREA, "position", "ts", "fold_role")


def split_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    features: Sequence[str] = (*FOREST_FEATURES, *BOOSTED_FEATURES),
    strict: bool = False,
) -> DataFrame:
    """Verify per series that training ends before testing starts, and check features for leakage.

    Writes each feature name's leakage class to ``feature_audit`` and warns about suspicious ones.
    With ``strict``, a forbidden feature or a timestamp in both train and test fails the job.
    """
    row_exprs = (
        {"feature": lit(name), "verdict": lit(leakage.classify_feature(name))}
        for name in dict.fromkeys(features)
    )
    Output(spark, output).save(
        "feature_audit", explode_rows(spark.range(0, 1, 1, 1), (), row_exprs)
    )
    leakage.warn_suspicious_features(features)
    audit_df = splits.audit_split(load_split_series(spark, data_dir, year).rows, SERIES)
    if strict:
        leakage.check_features(features)
        splits.check_split_order(audit_df)
    return audit_df
