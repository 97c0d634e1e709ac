"""Tests that the hyperparameters in ForestSettings are applied to the fitted forest."""

import numpy as np
import pytest
from pyspark.sql.functions import col, sin

from meterflow.models.ensembles import Forecaster, ForestSettings

PARAM_GRID = {
    "n_trees": [6],
    "max_depth": [2, 0],
    "min_split": [2, 10],
    "min_leaf": [3],
}
KEY_COLUMNS = ["series_id", "position"]


@pytest.fixture(scope="module")
def points(spark):
    return spark.range(5_000).select("id", sin(col("id") / 300).alias("consumption_gt"))


def test_depth_three_tree_yields_eight_distinct_predictions(points):
    model = Forecaster.fit(
        points, ["id"], ForestSettings(n_trees=1, max_depth=3), ["id"]
    )
    assert model.score(points).select("pred_gt").distinct().count() == 2**3


def test_node_is_split_iff_row_count_reaches_min_split(spark, points, tmp_path):
    model = Forecaster.fit(
        points, ["id"], ForestSettings(3, max_depth=0, min_split=1_000), ["id"]
    )
    model.pipeline.stages[-1].save(str(tmp_path / "forest"))
    nodes = (
        spark.read.parquet(str(tmp_path / "forest" / "data"))
        .select("nodeData.*")
        .collect()
    )
    assert len(nodes) > 30
    assert all((node.leftChild >= 0) == (node.rawCount >= 1_000) for node in nodes)
