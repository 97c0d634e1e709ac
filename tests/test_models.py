"""Check the fleet-wide models' holdout accuracy and recompute each report from the scored rows.

The jobs share one output folder, so each model is fitted once. Small ensembles keep the tests fast.
"""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sin

from meterflow import catalog
from meterflow.models.ensembles import (
    CHALLENGER,
    BoostingSettings,
    Forecaster,
    ForestSettings,
)
from meterflow.operators.features import add_history_features
from meterflow.sources.outputs import Output
from meterflow.streaming.scoring import stream_forecast_scoring
from tests.support.compare import assert_same_rows, expected_result
from tests.support.fleet import (
    write_table,
)

FOREST = {"forest": ForestSettings(n_trees=8)}
BOOSTING = {"boosting": BoostingSettings(n_rounds=6)}
KEY = ["series_id", "position"]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Output(spark, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def run(spark, fleet, output):
    @cache
    def run_job(job, **settings):
        return to_pandas(
            catalog.discover_jobs()[job](
                spark, fleet, output.folder, **settings
            ).toArrow()
        )

    return run_job


@pytest.fixture(scope="module")
def expected(fleet):
    return cache(lambda job: to_pandas(expected_result(fleet, job)))


def to_pandas(table) -> pd.DataFrame:
    pdf = table.to_pandas()
    return pdf.set_index(KEY).sort_index() if set(KEY) <= set(pdf) else pdf


def mae(pdf, predictions):
    return (pdf.consumption_gt - predictions).abs().mean()


def reference_fence(values, multiplier):
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return q3 + multiplier * (q3 - q1)


def drop_isolated_flags(flags):
    by_series = flags.groupby("series_id")
    return flags & (
        by_series.shift(1, fill_value=False) | by_series.shift(-1, fill_value=False)
    )


def confusion_counts(flags, labels):
    predicted = flags.astype(bool)[labels.notna()]
    actual = labels.dropna() == -1
    return [
        (~predicted & ~actual).sum(),
        (predicted & ~actual).sum(),
        (~predicted & actual).sum(),
        (predicted & actual).sum(),
    ]


def test_default_settings_are_passed_to_regressors(spark):
    forest = ForestSettings().regressor()
    gbt = BoostingSettings().regressor()
    assert (forest.getNumTrees(), forest.getFeatureSubsetStrategy()) == (200, "all")
    assert (gbt.getMaxIter(), gbt.getSubsamplingRate()) == (200, 0.8)
    assert (gbt.getMaxDepth(), CHALLENGER.regressor().getMaxDepth()) == (5, 6)
    assert forest.getSeed() == gbt.getSeed() == 42


def test_boosting_scales_tree_contribution_by_learning_rate(spark):
    points = [(a, b, 10.0 * a + b) for a in (0, 1) for b in (0, 1)]
    df = spark.createDataFrame(points, "a int, b int, consumption_gt double")
    settings = BoostingSettings(
        2, max_depth=1, min_leaf=1, row_share=1.0, feature_share=1.0
    )
    model = Forecaster.fit(df, ["a", "b"], settings, ["a", "b"])
    assert model.losses_by_round(df, "absolute") == pytest.approx(
        [0.5, 0.5 * (1 - 0.1)]
    )


def test_fit_is_independent_of_core_count(spark, monkeypatch):
    def fit_and_predict(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        df = spark.range(0, 20_000, 1, n_cores).withColumn(
            "consumption_gt", sin(col("id") / 900)
        )
        return Forecaster.fit(df, ["id"], ForestSettings(3, max_depth=3), ["id"]).score(
            df
        )

    assert_same_rows(fit_and_predict(2), fit_and_predict(7))
