"""Tests for chronological train/test splits, cross-validation folds and leakage detection."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterflow.functions import clock
from meterflow.operators import leakage, splits
from meterflow.operators.timeline import build_timeline
from meterflow.plans.splitting import split_audit
from meterflow.settings import BOOSTED_FEATURES, D2_ONLY_FEATURES, FOREST_FEATURES
from meterflow.sources.outputs import Output
from tests.support.compare import assert_same_rows, column


def make_quarter_hour_df(spark, n_rows):
    ts = clock.timestamp_literal("2025-01-01") + clock.quarter_hours_interval(col("id"))
    return spark.range(n_rows).select("id", ts.alias("ts"))


@pytest.fixture
def tied(spark):
    """Return two series: one with its last two timestamps tied and one with all of them tied."""
    days = [(1, day) for day in (1, 2, 3, 4, 4)] + [(2, 9)] * 12
    rows = [
        (key, index, datetime(2025, 1, day)) for index, (key, day) in enumerate(days)
    ]
    return spark.createDataFrame(rows, "key int, id int, ts timestamp_ntz")


def test_train_size_rounds_down(spark):
    audit_df = splits.audit_split(
        splits.split_at_rank(make_quarter_hour_df(spark, 29_209), [], ["ts"])
    )
    assert tuple(audit_df.select("n_train", "n_test", "is_causal").first()) == (
        23_367,
        5_842,
        True,
    )


def test_rank_split_separates_ties_but_cutoff_split_does_not(tied, both_routes):
    rank_audit_df = splits.audit_split(
        splits.split_at_rank(tied, ["key"], ["ts", "id"]), ["key"]
    )
    cutoff_audit_df = splits.audit_split(splits.split_at_cutoff(tied, ["key"]), ["key"])
    assert column(rank_audit_df, "n_train", "key") == [4, 9]
    assert column(cutoff_audit_df, "n_train", "key") == [3, 0]
    splits.check_split_order(cutoff_audit_df)
    splits.check_split_order(rank_audit_df, allow_ties=True)
    with pytest.raises(leakage.LeakageError, match="doesn't end before"):
        splits.check_split_order(rank_audit_df)


def test_rejects_out_of_range_train_fraction(tied):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split_at_cutoff(tied, ["key"], share=1.0)


def test_folds_use_expanding_window_and_validate_on_later_rows(spark):
    folds_df = splits.fold_at_ranks(make_quarter_hour_df(spark, 23_367), [], ["ts"])
    ranges_df = folds_df.groupBy("fold", "fold_role").agg(
        F.min("id"), F.max("id"), count("*")
    )
    expected = []
    for fold, n in enumerate([4_675, 9_348, 14_021, 18_694]):
        expected += [
            (fold, "train", 0, n - 1, n),
            (fold, "validate", n, n + 4_672, 4_673),
        ]
    assert sorted(map(tuple, ranges_df.collect())) == expected


def test_fold_at_ranks_matches_fold_timeline(tied, both_routes):
    folds_df = splits.fold_timeline(
        build_timeline(tied, ["key"], ["ts", "id"]), n_folds=5
    )
    assert_same_rows(
        splits.fold_at_ranks(tied, ["key"], ["ts", "id"], n_folds=5), folds_df
    )
    assert set(column(folds_df, "key")) == {2}


@pytest.mark.parametrize(
    "name",
    [
        "consumption_gt",
        "consumption_gt_lag1",
        "GroundTruth",
        "pred_gt",
        "abs_residual_d2",
        "anomaly_iqr_clean",
        "only_z",
        "plaus_d3_15m",
        "plausibility",
        "consumption_forecast_rf",
    ],
)
def test_rejects_targets_predictions_residuals_flags_and_labels_as_features(name):
    with pytest.raises(leakage.LeakageError, match=name):
        leakage.check_features(["hour", name])


def test_suspicious_feature_names_only_warn():
    with pytest.warns(UserWarning, match="day_length, TargetZone"):
        leakage.check_features(["hour", "day_length", "TargetZone", "zone"])


@pytest.mark.filterwarnings("error")
def test_default_feature_lists_pass_leakage_checks():
    leakage.check_features([*FOREST_FEATURES, *BOOSTED_FEATURES])
    leakage.check_known_at_d2(D2_ONLY_FEATURES)
    with pytest.raises(leakage.LeakageError, match="delta_d3_d2, temp_d3"):
        leakage.check_known_at_d2(BOOSTED_FEATURES)


def test_audit_reports_features_and_raises_on_overlap_in_strict_mode(
    spark, fleet, tmp_path
):
    with pytest.warns(UserWarning, match="length"):
        split_audit(spark, fleet, tmp_path, features=["hour", "length", "pred_gt"])
    audit_df = Output(spark, tmp_path).read("feature_audit")
    assert column(audit_df, "verdict", "feature") == ["ok", "suspicious", "forbidden"]
    with pytest.raises(leakage.LeakageError, match="'series_id': 11"):
        split_audit(spark, fleet, strict=True)
