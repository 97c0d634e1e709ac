"""Tests that compare exact and approximate quantiles and IQR fences against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from meterflow.operators import fences
from meterflow.operators.groups import Groups
from meterflow.operators.quantiles import attach_quantiles, summarize
from meterflow.plans.accuracy import approx_residual_tails
from meterflow.plans.detection import approx_iqr_fence
from meterflow.sources.outputs import Output
from tests.support.fleet import STEP, write_tables

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}

random = np.random.default_rng(5)
SAMPLES = {
    "signed": random.normal(size=200),
    "mostly_zero": np.r_[np.zeros(60), -np.zeros(20), random.normal(size=30)],
    "one_bin": 1 + random.permutation(90) * 2.0**-40,
    "extremes": np.array([5e-324, -5e-324, 1e300, -1e300, 0.0, 1.0, 2.0, 0.5]),
    "heavy_tail": random.pareto(1.5, size=60),
    "constant": np.full(9, 0.1),
    "single": np.array([3.0]),
}


def make_samples_df(spark, names):
    value_rows = [(name, float(value)) for name in names for value in SAMPLES[name]]
    null_rows = [(name, None) for name in (names[0], "no_values") for _ in range(7)]
    return spark.createDataFrame(value_rows + null_rows, "name string, v double")


def test_quantiles_match_numpy(spark, both_routes):
    groups = Groups.of(make_samples_df(spark, list(SAMPLES)), ["name"])
    summary_df = summarize(groups, col("v"), QUANTILES, {"n": count("v")})
    attached_df = (
        attach_quantiles(groups, col("v"), QUANTILES).rows.drop("v").distinct()
    )
    for result_df in (summary_df, attached_df):
        actual = {
            row["name"]: [row[name] for name in QUANTILES]
            for row in result_df.collect()
        }
        assert actual.pop("no_values") == [None] * len(QUANTILES)
        for name, values in SAMPLES.items():
            expected = np.quantile(values, list(QUANTILES.values()))
            np.testing.assert_allclose(actual[name], expected, rtol=1e-14, err_msg=name)


def test_fence_interpolates_between_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    fence = fences.fit_fence(Groups.of(df, []), col("v")).first()
    assert tuple(fence) == (4, 1.75, 5.5, 3.75, 11.125)
    assert fences.pooled_threshold(df, col("v"), 2.5) == 14.875
    assert fences.pooled_threshold(df.limit(0), col("v"), 2.5) is None


def test_iterated_fence_matches_iterative_outlier_trimming(spark, both_routes):
    def compute_expected_stats(values):
        inliers, thresholds = values, []
        while True:
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            thresholds.append(q3 + 1.5 * (q3 - q1))
            if inliers.max() <= thresholds[-1]:
                return (
                    len(values),
                    len(inliers),
                    len(thresholds),
                    thresholds[0],
                    thresholds[-1],
                )
            inliers = inliers[inliers <= thresholds[-1]]

    names = ["heavy_tail", "mostly_zero", "constant", "single"]
    result_df = fences.iterate_fence(
        Groups.of(make_samples_df(spark, names), ["name"]), col("v")
    )
    actual = {name: tuple(stats) for name, *stats in result_df.collect()}
    assert actual == {
        name: pytest.approx(compute_expected_stats(SAMPLES[name])) for name in names
    }
    assert actual["heavy_tail"][2] > 2


@pytest.fixture(scope="module")
def crowded_month(tmp_path_factory):
    """Write ten days of one series with enough residuals to force quantile sketch compression."""
    residuals = np.random.default_rng(6).lognormal(size=100_000)
    start = np.datetime64("2025-03-01", "us").item()
    readings = [
        {"reading_id": i, "series_id": 1, "area_id": 1, "ts": start + i // 100 * STEP}
        | {"consumption_gt": 0.0, "consumption_d2": residual, "consumption_d3": 0.0}
        for i, residual in enumerate(residuals)
    ]
    invalid = [{**readings[0], "reading_id": -1, "ts": None}]
    invalid += [
        {
            **readings[0],
            "reading_id": -2,
            "series_id": 2,
            "consumption_d2": float("nan"),
        }
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("month"), {"consumption": readings + invalid}
    )
    return data_dir, residuals


def test_approximate_fence_is_within_rank_error(spark, crowded_month):
    data_dir, residuals = crowded_month
    train_residuals = residuals[:80_000]
    sensitive, strict = (
        approx_iqr_fence(spark, data_dir).orderBy("multiplier").collect()
    )
    assert (sensitive.detector, strict.detector) == ("sensitive", "strict")
    assert sensitive.n_values == len(train_residuals)
    assert np.mean(train_residuals <= strict.q1) == pytest.approx(0.25, abs=0.001)
    assert np.mean(train_residuals <= strict.q3) == pytest.approx(0.75, abs=0.001)
    assert strict.threshold == strict.q3 + 2.5 * (strict.q3 - strict.q1)


def test_monthly_quantiles_from_daily_sketches_are_within_rank_error(
    spark, crowded_month, tmp_path
):
    data_dir, residuals = crowded_month
    (month_stats,) = approx_residual_tails(spark, data_dir, tmp_path).collect()
    assert (month_stats.n_values, month_stats.max_value) == (
        len(residuals),
        residuals.max(),
    )
    for name, probability in {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}.items():
        assert np.mean(residuals <= month_stats[name]) == pytest.approx(
            probability, abs=0.005
        )
    sketches_df = Output(spark, tmp_path).read("daily_sketches")
    assert sketches_df.count() == 11
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 50_000
