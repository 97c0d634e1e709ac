"""Models trained on large datasets match Spark ML's results using batched tree evaluation."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import col, lit, pmod, sin, when, xxhash64

from meterflow.models.ensembles import BoostingSettings, Forecaster, ForestSettings

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def points(spark):
    a, b = (pmod(xxhash64("id", lit(n)), lit(n)) for n in (40, 30))
    return spark.range(2_000).withColumns(
        {"a": a, "b": b, "consumption_gt": sin(a / 6) + b / 9}
    )


@pytest.fixture
def saved_large(spark, points, block_rows, tmp_path):
    """Return a function that fits a model on the large-dataset path, then saves and reloads it."""

    def fit(settings):
        block_rows(10)
        Forecaster.fit(points, FEATURES, settings, ["id"]).save(spark, str(tmp_path))
        return Forecaster.load(spark, str(tmp_path))

    return fit


def test_batched_losses_by_round_match_spark_ml(points, saved_large, monkeypatch):
    model = saved_large(BoostingSettings(4, max_depth=3))
    assembler, gbt_model = model.pipeline.stages
    expected = {
        loss: list(gbt_model.evaluateEachIteration(assembler.transform(points), loss))
        for loss in ("squared", "absolute")
    }
    monkeypatch.setattr(
        GBTRegressionModel,
        "evaluateEachIteration",
        lambda *_: pytest.fail("Walked row by row"),
    )
    with_empty_partitions = points.repartition(5, col("a") < 7)
    for loss, means in expected.items():
        np.testing.assert_allclose(
            model.losses_by_round(with_empty_partitions, loss), means, rtol=1e-12
        )


@pytest.mark.parametrize(
    ("settings", "rounding"),
    [
        (BoostingSettings(4, max_depth=3), 1e-14),
        (ForestSettings(3, max_depth=10), 0),
        (ForestSettings(2, max_depth=2, min_split=5_000), 0),
    ],
    ids=["boosted", "hundreds of leaves", "no split"],
)
def test_batched_predictions_match_spark_ml(
    points, saved_large, monkeypatch, settings, rounding
):
    model = saved_large(settings)
    # Half-integer values fall exactly on the split thresholds.
    edge_cases = when(col("id") % 9 == 1, float("nan")).when(
        col("id") % 9 > 1, col("a") / 2
    )
    df = points.withColumn("a", edge_cases)
    expected = (
        model.pipeline.transform(df).select("id", "_prediction").toArrow().sort_by("id")
    )
    monkeypatch.setattr(
        PipelineModel, "transform", lambda *_: pytest.fail("Walked row by row")
    )
    scored = model.score(df).toArrow().sort_by("id")
    not_null = scored["a"].is_valid()
    assert scored.column_names == [*df.columns, "pred_gt"]
    assert scored["pred_gt"].is_valid().equals(not_null)
    np.testing.assert_allclose(
        scored["pred_gt"].filter(not_null),
        expected["_prediction"].filter(not_null),
        0,
        rounding,
    )
