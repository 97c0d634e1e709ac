"""Two-stage study on a prepared table: a random forest for planning, boosted trees for alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from meterflow.functions.errors import error
from meterflow.functions.values import all_not_null
from meterflow.models.ensembles import (
    PREDICTION,
    BoostingSettings,
    Forecaster,
    ForestSettings,
    Settings,
)
from meterflow.operators import datasets
from meterflow.operators.detectors import flag_consensus, threshold_flag
from meterflow.operators.features import history_names, snapshot_residuals
from meterflow.operators.fences import pooled_threshold
from meterflow.operators.splits import audit_split, check_split_order, is_test, is_train
from meterflow.operators.timeline import build_timeline
from meterflow.session import run_concurrently
from meterflow.settings import (
    BOOSTED_FEATURES,
    D2,
    D3,
    FOREST_FEATURES,
    FROZEN_THRESHOLD,
    LABEL_D2,
    SETTLED,
    STRICT_MULTIPLIER,
    TRAIN_SHARE,
    DetectorSettings,
)
from meterflow.sources.outputs import (
    Label,
    Output,
    VersionedFolder,
    count_and_fingerprint,
)
from meterflow.sources.scratch import materialize

FOREST_PREDICTION = "consumption_forecast_rf"
BOOSTED_PREDICTION = "consumption_forecast_xgb"

_RARELY_USED_FEATURES = frozenset(
    [*datasets.SourceKeys().row_ids, *history_names([D3])]
)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its storage path and its train/test dataset."""

    model: Forecaster
    path: str
    rows: DataFrame

    def test_forecast(self) -> DataFrame:
        """Return the test rows with the model's predictions."""
        return self.model.score(self.rows.filter(is_test()))


@dataclass(frozen=True)
class Study:
    """Builds and validates each model's dataset, trains the models and writes to ``output``.

    Attributes:
        prepared: the modelling table; it is read several times, so it should be materialized.
        output: the destination for datasets, split reports and models.
        keys: the columns that identify a series.
        label: an optional identifier of the inputs and settings. Tables completed by an earlier
            run with the same label are loaded instead of rebuilt.
        share: the fraction of settled rows used for training.
        keeps_rows: whether to write each model's train/test dataset to ``output``. If false,
            datasets are stored only where that avoids recomputation.
    """

    prepared: DataFrame
    output: Output
    keys: tuple[str, ...] = ("series_id",)
    label: Label = None
    share: float = TRAIN_SHARE
    keeps_rows: bool = True

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, "position"]

    @property
    def flag_inputs(self) -> list[str]:
        """The columns of a scored row needed to compute and evaluate anomaly flags."""
        return [*self.row_key, "ts", "split", D2, SETTLED, LABEL_D2, PREDICTION]

    def forest_rows(
        self,
        features: Sequence[str] = FOREST_FEATURES,
        target: str = SETTLED,
        name: str = "forest",
    ) -> DataFrame:
        """Build a forest's dataset, split by rank. Tied timestamps may fall in both splits."""
        build_dataset = partial(
            datasets.forest_rows, self.prepared, self.keys, features, self.share, target
        )
        return self._checked(name, build_dataset, self.keeps_rows, allow_ties=True)

    def boosted_rows(
        self, features: Sequence[str] = BOOSTED_FEATURES, fit_on: Sequence[str] = ()
    ) -> DataFrame:
        """Build the boosted model's dataset, with training rows strictly before test rows.

        Training reads the dataset several times, so it is always stored if ``fit_on`` lists columns
        to fit on. In that case unused ID and history columns are dropped, unless ``keeps_rows``.
        """
        unused_cols = (
            _RARELY_USED_FEATURES.difference(fit_on)
            if fit_on and not self.keeps_rows
            else ()
        )

        def build_dataset() -> DataFrame:
            df = datasets.boosted_rows(self.prepared, self.keys, features, self.share)
            return df.drop(*unused_cols)

        return self._checked(
            "boosted", build_dataset, self.keeps_rows or bool(fit_on), allow_ties=False
        )

    def train(
        self,
        name: str,
        df: DataFrame,
        features: Sequence[str],
        settings: Settings,
        target: str = SETTLED,
    ) -> TrainingResult:
        """Fit a model on the training split of ``df`` and save it as ``<name>_model``.

        If the saved model was fitted on the same rows with the same settings, it is loaded instead.
        """
        spark = self.output.spark
        path = self.output.path(f"{name}_model")
        train_df = df.filter(is_train() & all_not_null([*features, target]))
        train_df = train_df.select(*self.row_key, *features, target)
        n_rows, fingerprint = count_and_fingerprint(train_df, settings)
        if VersionedFolder(spark, path).is_at(fingerprint):
            return TrainingResult(Forecaster.load(spark, path), path, df)
        model = Forecaster.fit(
            train_df, features, settings, self.row_key, target, n_rows
        )
        model.save(spark, path, fingerprint, settings)
        return TrainingResult(model, path, df)

    def forest(self, settings: ForestSettings = ForestSettings()) -> TrainingResult:
        """Train the first stage, the random forest."""
        return self.train("forest", self.forest_rows(), FOREST_FEATURES, settings)

    def boosted(
        self, settings: BoostingSettings = BoostingSettings()
    ) -> TrainingResult:
        """Train the second stage, the gradient-boosted trees."""
        df = self.boosted_rows(fit_on=BOOSTED_FEATURES)
        return self.train("boosted", df, BOOSTED_FEATURES, settings)

    def both(
        self, forest_settings: ForestSettings, boosting_settings: BoostingSettings
    ) -> list[TrainingResult]:
        """Train both stages concurrently."""
        stages = [
            lambda: self.forest(forest_settings),
            lambda: self.boosted(boosting_settings),
        ]
        return run_concurrently(self.output.spark, stages)

    def consensus_flags(
        self,
        result: TrainingResult,
        settings: DetectorSettings = DetectorSettings(),
        columns: Sequence[str] = ("*",),
        test_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Score all rows, save the threshold with the model, and flag the test rows by consensus.

        Only ``columns`` of the scored rows are materialized and passed through. If
        ``test_columns`` is given, the test rows keep those columns instead.
        """
        df = result.model.score(result.rows)
        projected_df = df.select(*columns)
        if test_columns:
            test_df = df.filter(is_test()).select(*test_columns)
            projected_df = test_df.unionByName(
                projected_df.filter(is_train()), allowMissingColumns=True
            )
        scored_df = materialize(projected_df, "scored")
        flagged_df, threshold = flag_by_consensus(scored_df, self.keys, settings)
        self._save_threshold(result, threshold)
        return flagged_df

    def fence_flags(
        self,
        result: TrainingResult,
        observed_col: str = SETTLED,
        multiplier: float = STRICT_MULTIPLIER,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Score all rows, save the threshold with the model, and flag test rows that exceed it.

        ``residual`` is ``observed_col`` minus the prediction. Only ``columns`` of the scored
        rows are materialized and passed through.
        """
        residual = error(PREDICTION, observed_col)
        scored_df = materialize(
            result.model.score(result.rows).select(*columns), "scored"
        )
        threshold = pooled_threshold(
            scored_df.filter(is_train()), F.abs(residual), multiplier
        )
        self._save_threshold(result, threshold)
        return scored_df.withColumns(
            {
                "residual": residual,
                "abs_residual": F.abs(residual),
                "threshold": _number(threshold),
                "anomaly_flag": when(
                    is_test(), threshold_flag(F.abs(residual), _number(threshold))
                ),
            }
        )

    def _checked(
        self,
        name: str,
        build_dataset: Callable[[], DataFrame],
        store: bool,
        allow_ties: bool,
    ) -> DataFrame:
        df = (
            self.output.stage(f"{name}_rows", self.label, build_dataset)
            if store
            else build_dataset()
        )
        audit_df = self.output.stage(
            f"{name}_split", self.label, lambda: audit_split(df)
        )
        check_split_order(audit_df, allow_ties)
        return df

    def _save_threshold(self, result: TrainingResult, threshold: float | None) -> None:
        Forecaster.save_threshold(self.output.spark, result.path, threshold)


def flag_by_consensus(
    scored_df: DataFrame, keys: Sequence[str], settings: DetectorSettings
) -> tuple[DataFrame, float | None]:
    """Flag each series' test rows against a single threshold pooled over all training rows.

    Returns the flagged DataFrame and the threshold. Training rows are included with null flags.
    """
    residuals_df = scored_df.withColumns(snapshot_residuals(PREDICTION))
    train_df = residuals_df.filter(is_train())
    threshold = pooled_threshold(train_df, col("abs_residual_d2"), settings.multiplier)
    threshold_df = residuals_df.withColumn("threshold", _number(threshold))
    flagged_df = flag_consensus(
        build_timeline(threshold_df.filter(is_test()), keys, ["position"]), settings
    ).rows
    return (
        flagged_df.unionByName(
            threshold_df.filter(is_train()), allowMissingColumns=True
        ),
        threshold,
    )


def combine_stages(
    forest: TrainingResult, boosted: TrainingResult, threshold: float = FROZEN_THRESHOLD
) -> DataFrame:
    """Run ``score_stages`` on the boosted model's test rows that have all forest features."""
    test_df = boosted.rows.filter(is_test() & all_not_null(forest.model.features))
    return score_stages(forest.model, boosted.model, test_df, threshold)


def score_stages(
    forest: Forecaster,
    boosted: Forecaster,
    df: DataFrame,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Add both models' predictions and flag the boosted residual against a fixed threshold.

    Scoring the same DataFrame twice keeps the two predictions aligned without a join.
    """
    scored_df = boosted.score(forest.score(df, FOREST_PREDICTION), BOOSTED_PREDICTION)
    residual = F.abs(error(BOOSTED_PREDICTION))
    return scored_df.withColumns(
        {"residual_xgb": residual, "anomaly_flag": threshold_flag(residual, threshold)}
    )


def _number(value: float | None) -> Column:
    return lit(value).cast("double")
