"""Binned training on large datasets matches Spark ML without its per-row, per-tree cache."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import col, lit, pmod, sin, when, xxhash64

from meterflow.models import binned
from meterflow.models.ensembles import BoostingSettings, Forecaster, ForestSettings

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points(spark):
    a, b, c, noise = (pmod(xxhash64("id", lit(n)), lit(n)) for n in (40, 7, 3, 1000))
    target = sin(a / 6) + b * c / 10 + noise / 5000
    return spark.range(4_000).withColumns(
        {"a": a, "b": b, "c": c, "consumption_gt": target}
    )


@pytest.fixture
def fit_large(block_rows, monkeypatch):
    """Return a function that fits on the large-dataset path, which must avoid Spark ML's caches."""

    def fit(df, settings, features=FEATURES):
        block_rows(10)
        for regressor in (GBTRegressor, RandomForestRegressor):
            monkeypatch.setattr(
                regressor, "fit", lambda *_: pytest.fail("Cached row by row")
            )
        return Forecaster.fit(df, features, settings, ["id"])

    return fit


def predict(model, df):
    return model.score(df).toArrow().sort_by("id")["pred_gt"].to_numpy()


def test_boosting_without_subsampling_matches_spark_ml(
    spark, points, fit_large, tmp_path
):
    settings = BoostingSettings(
        12, max_depth=3, min_leaf=30, row_share=1.0, feature_share=1.0
    )
    baseline = Forecaster.fit(points, FEATURES, settings, ["id"])
    fit_large(points, settings).save(spark, str(tmp_path))
    model = Forecaster.load(spark, str(tmp_path))
    np.testing.assert_allclose(
        predict(model, points), predict(baseline, points), atol=1e-10
    )
    np.testing.assert_allclose(
        *(m.losses_by_round(points, "squared") for m in (model, baseline))
    )
    np.testing.assert_allclose(
        *(m.pipeline.stages[-1].featureImportances.toArray() for m in (model, baseline))
    )


def test_each_boosting_round_resamples_rows_and_features(points, fit_large):
    model = fit_large(points, BoostingSettings(8, max_depth=1, feature_share=0.3))
    roots = [tree._java_obj.rootNode() for tree in model.pipeline.stages[-1].trees]
    sizes = [root.impurityStats().rawCount() for root in roots]
    assert sizes == pytest.approx([0.8 * 4_000] * 8, rel=0.04) and len(set(sizes)) > 4
    assert len({root.split().featureIndex() for root in roots}) > 1


def test_forest_bootstraps_all_rows_and_matches_spark_ml_accuracy(
    spark, points, fit_large, tmp_path
):
    settings = ForestSettings(20, min_split=150, min_leaf=20)
    baseline = Forecaster.fit(points, FEATURES, settings, ["id"])
    model = fit_large(points, settings)
    targets = points.toArrow().sort_by("id")["consumption_gt"].to_numpy()
    mae, baseline_mae = (
        np.abs(predict(m, points) - targets).mean() for m in (model, baseline)
    )
    assert mae == pytest.approx(baseline_mae, rel=0.1)

    model.pipeline.stages[-1].save(str(tmp_path / "forest"))
    nodes = (
        spark.read.parquet(str(tmp_path / "forest" / "data"))
        .select("nodeData.*")
        .collect()
    )
    sizes = [node.rawCount for node in nodes if node.id == 0]
    assert sizes == pytest.approx([4_000] * 20, rel=0.06) and len(set(sizes)) > 10
    assert all(node.rawCount >= (150 if node.leftChild >= 0 else 20) for node in nodes)


def test_fit_is_partition_independent_and_stays_in_target_range(
    points, fit_large, monkeypatch
):
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 300)
    mostly_zero = when(col("a") < 25, 0.0).otherwise(col("consumption_gt") + 3)
    df = points.withColumn("consumption_gt", mostly_zero)
    first, second = (
        predict(
            fit_large(train_df, ForestSettings(2, max_depth=10), [*FEATURES, "id"]), df
        )
        for train_df in (df, df.repartition(3, "b"))
    )
    assert list(first) == list(second) and first.min() == 0


def test_rejects_infinite_target(points, fit_large):
    invalid_target = when(col("id") == 7, float("inf")).otherwise(col("consumption_gt"))
    with pytest.raises(Exception, match="must be finite"):
        fit_large(
            points.withColumn("consumption_gt", invalid_target), BoostingSettings(1)
        )


def test_reduce_preserves_order_and_limits_fan_in(spark, monkeypatch):
    def concat(parts):
        assert len(parts) <= 3
        return "".join(parts)

    monkeypatch.setattr(binned, "_FAN_IN", 3)
    assert (
        binned._reduce_in_order(spark.sparkContext.parallelize("abcdefgh", 11), concat)
        == "abcdefgh"
    )


def test_residual_update_applies_only_new_trees(points, fit_large, monkeypatch):
    tree_counts = []

    def spy_partial(func, *args):
        if func is binned._after:
            tree_counts.append(len(args[0]))
        return partial(func, *args)

    settings = BoostingSettings(9, max_depth=1, row_share=1.0, feature_share=1.0)
    baseline = Forecaster.fit(points, FEATURES, settings, ["id"])
    monkeypatch.setattr(binned, "partial", spy_partial)
    monkeypatch.setattr(binned, "_ROUNDS_PER_CACHE", 2)
    monkeypatch.setattr(binned, "_ROUNDS_PER_LINEAGE", 6)
    model = fit_large(points, settings)
    assert tree_counts == [2, 2, 6, 2]
    np.testing.assert_allclose(
        predict(model, points), predict(baseline, points), atol=1e-10
    )


def test_fit_cleans_up_shuffle_files(points, new_shuffle_files):
    binned.fit_binned(
        points.repartition(2, "id"), FEATURES, ForestSettings(1, 1).regressor()
    )
    assert not new_shuffle_files()


def test_masked_sample_matches_subset_of_full_sample():
    sampler = binned._Sampler(
        7, np.repeat(np.arange(4, dtype=np.uint8), binned._SAMPLING_BUCKETS // 4)
    )
    block = ((3, 1), None, None)
    mask = np.arange(1_001) % 3 == 0
    buckets = np.frombuffer(
        np.random.default_rng([7, 5, 1, 3, 1]).bytes(2 * len(mask)), "<u2"
    )
    expected = sampler.copies[buckets] * mask
    indices, counts = sampler.draw(5, block, mask)
    assert list(indices) == list(np.flatnonzero(expected)) and list(counts) == list(
        expected[indices]
    )


def test_coalescing_partitions_produces_same_trees(points, monkeypatch):
    def fit_and_predict():
        df = points.repartition(6, "id").sortWithinPartitions("id")
        model = binned.fit_binned(df, FEATURES, ForestSettings(2, 2).regressor())
        return [model.predict(Vectors.dense(a, a % 7, a % 3)) for a in range(40)]

    def spy_bag(blocks, forest):
        n_tasks.append(blocks.getNumPartitions())
        return original_bag(blocks, forest)

    n_tasks, original_bag = [], binned._bag
    monkeypatch.setattr(binned, "_bag", spy_bag)
    expected = fit_and_predict()
    monkeypatch.setattr(binned, "_FAN_IN", 3)
    monkeypatch.setattr(binned, "_PACKED_TASKS", 2)
    assert fit_and_predict() == pytest.approx(expected, abs=1e-12) and n_tasks == [6, 2]


@pytest.mark.parametrize("n_features", [1, 4, 5])
def test_pairwise_root_histograms_match_per_feature_histograms(n_features):
    rng = np.random.default_rng(0)
    block = (
        (3, 1),
        rng.integers(64, size=(n_features, 999), dtype=np.uint8),
        rng.random(999),
    )
    sampler = binned._Sampler(
        7, np.repeat(np.arange(4, dtype=np.uint8), binned._SAMPLING_BUCKETS // 4)
    )
    args = 64, sampler, [([(0, 0, 30, 1.0)], np.array([0.0, 0.2, 0.7]))], block
    expected = binned._histograms([(tree, [], [0]) for tree in (2, 5)], *args)
    np.testing.assert_allclose(
        binned._root_histograms([2, 5], *args), expected, rtol=1e-13
    )


def test_fit_reads_and_shuffles_input_once(spark, points):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = points.mapInArrow(count_rows, points.schema).repartition(2, "id")
    binned.fit_binned(df, FEATURES, ForestSettings(1, 1).regressor())
    assert rows_read.value == 4_000


def test_boosting_runs_one_task_per_core_and_produces_same_trees(
    spark, points, monkeypatch
):
    def fit_and_predict(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        df = points.repartition(6, "id").sortWithinPartitions("id")
        model = binned.fit_binned(df, FEATURES, BoostingSettings(2, 2).regressor())
        return [model.predict(Vectors.dense(a, a % 7, a % 3)) for a in range(40)]

    def spy_boost(blocks, *args):
        n_tasks.append(blocks.getNumPartitions())
        return original_boost(blocks, *args)

    n_tasks, original_boost = [], binned._boost
    monkeypatch.setattr(binned, "_boost", spy_boost)
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 300)
    assert fit_and_predict(8) == fit_and_predict(2) and n_tasks == [6, 2]
