"""Tests that one forest is trained per full series, either in a single task or distributed."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, pmod, when, xxhash64

from meterflow.models import per_key
from meterflow.models.ensembles import Forecaster, ForestSettings
from meterflow.models.per_key import (
    forecast_per_key,
    fit_predict_forest,
    fit_predict_trees,
)
from tests.support.compare import assert_same_rows

SMALL_FOREST = ForestSettings(n_trees=10)


@pytest.fixture(scope="module")
def points(spark):
    """Return skewed data where key 0 has a third of the rows and every fifth row is held out."""
    a, b = (pmod(xxhash64("id", lit(seed)), lit(1024)) / 1024 for seed in (1, 2))
    key = when(col("id") < 3_000, 0).otherwise(floor(col("id") / 300))
    return spark.range(9_000).select(
        key.alias("key"),
        col("id").alias("position"),
        a.alias("a"),
        b.alias("b"),
        (a + b + key).alias("consumption_gt"),
        when(col("id") % 5 == 0, "test").otherwise("train").alias("split"),
    )


def exhaustive_fit(bins, y, weights, settings, depth=0):
    """Fit a regression tree by exhaustive split search and return each row's fitted value."""

    def squared_error(mask):
        return np.sum(
            weights[mask] * (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [feature <= value for feature in bins for value in np.unique(feature)]
    splits = [
        left
        for left in splits
        if min(weights[left].sum(), weights[~left].sum()) >= settings.min_leaf
    ]
    fitted = np.full(len(y), np.average(y, weights=weights))
    if splits and depth < settings.depth_limit and weights.sum() >= settings.min_split:
        left = min(splits, key=lambda mask: squared_error(mask) + squared_error(~mask))
        for mask in (left, ~left):
            fitted[mask] = exhaustive_fit(
                bins[:, mask], y[mask], weights[mask], settings, depth + 1
            )
    return fitted


@pytest.mark.parametrize(
    "options", [{"max_depth": 0}, {"max_depth": 3}, {"min_split": 12, "min_leaf": 4}]
)
def test_tree_matches_exhaustive_search_on_bootstrap_sample(options):
    rng = np.random.default_rng(0)
    settings = ForestSettings(**options)
    bins = rng.integers([[30], [30], [3], [1]], size=(4, 150))
    y = np.sin(bins[0] / 5) + bins[2] + rng.normal(0, 0.1, 150)
    weights = rng.poisson(size=150)
    in_bag = weights > 0
    actual = fit_predict_trees(np.hstack([bins, bins[:, in_bag]]), y, weights, settings)
    np.testing.assert_allclose(
        actual, exhaustive_fit(bins[:, in_bag], y[in_bag], weights[in_bag], settings)
    )


def test_single_row_or_constant_target_predicts_training_value():
    x_test = np.array([[-5.0, 9.0]])
    assert list(
        fit_predict_forest(np.array([[1.0]]), np.array([0.5]), x_test, SMALL_FOREST)
    ) == [0.5, 0.5]
    assert list(
        fit_predict_forest(np.array([[1.0, 2.0]]), np.zeros(2), x_test, SMALL_FOREST)
    ) == [0, 0]


def test_skewed_key_uses_single_distributed_forest(points, block_rows):
    block_rows(100)
    result_df = forecast_per_key(points, "key", ["a", "b"], SMALL_FOREST)
    hot_key_df = points.filter("key = 0")
    model = Forecaster.fit(
        hot_key_df.filter("split = 'train'"), ["a", "b"], SMALL_FOREST, ["position"]
    )
    assert_same_rows(
        result_df.filter("n_train = 2400").drop("n_train"),
        model.score(hot_key_df.filter("split = 'test'")),
    )
    mae_df = result_df.groupBy("key").agg(
        avg(F.abs(col("pred_gt") - col("consumption_gt")))
    )
    assert (
        len(mae_by_key := dict(mae_df.collect())) == 21
        and max(mae_by_key.values()) < 0.1
    )


@pytest.mark.parametrize("limit", [100, 50_000], ids=["across tasks", "in a task"])
def test_depth_two_tree_predicts_four_values_regardless_of_block_size(
    points, block_rows, limit
):
    block_rows(limit)
    result_df = forecast_per_key(
        points, "key", ["a", "b"], ForestSettings(n_trees=1, max_depth=2)
    )
    assert result_df.filter("key = 0").select("pred_gt").distinct().count() == 4


def test_forest_is_independent_of_other_keys(points):
    isolated_df, combined_df = (
        forecast_per_key(df, "key", ["a", "b"], SMALL_FOREST).filter("key = 12")
        for df in (points.filter("key = 12"), points.repartition(3))
    )
    assert_same_rows(isolated_df, combined_df)


def test_batched_tree_tie_breaking_matches_per_node_summation(monkeypatch):
    rng = np.random.default_rng(1)
    settings = ForestSettings(max_depth=0)
    bins = rng.integers(20, size=(6, 260))
    y = rng.normal(size=200).clip(0)
    weights = rng.poisson(size=(8, 200))
    batched = fit_predict_trees(bins, y, weights, settings)
    monkeypatch.setattr(per_key, "_ROUNDING", np.inf)
    np.testing.assert_array_equal(
        batched, [fit_predict_trees(bins, y, w, settings) for w in weights]
    )
