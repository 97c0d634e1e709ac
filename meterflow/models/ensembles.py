"""Fleet-wide random forests and gradient-boosted trees, as Spark ML models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from meterflow.functions.values import all_not_null
from meterflow.models.batched import BatchedTrees
from meterflow.models.binned import MAX_BINNED_DEPTH, SharedBins, fit_binned
from meterflow.operators.groups import block_rows
from meterflow.operators.leakage import check_features
from meterflow.settings import SEED, SETTLED
from meterflow.sources.outputs import Label, VersionedFolder
from meterflow.sources.scratch import checkpoint, new_scratch_path
from meterflow.sources.tables import require_columns

PREDICTION = "pred_gt"

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": SETTLED,
    "predictionCol": "_prediction",
}
_MAX_SPARK_TREE_DEPTH = 30

# Training scales up to this many partitions, and beyond only to stay within the per-task row limit.
_DEFAULT_NUM_TASKS = 8
_MAX_TASK_ROWS = 250_000

# Above this many blocks, training rows are cached as binned arrays, allowing more rows per task.
_MAX_UNBINNED_BLOCKS = 5
_MAX_BINNED_TASK_ROWS = 750_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All trees must fit in one process, which limits their depth.

    A ``max_depth`` of 0 uses Spark ML's maximum. A node is split only if it has at least
    ``min_split`` rows of its tree's bootstrap sample and each child gets at least ``min_leaf``.
    ``max_features`` is ``all``, ``sqrt`` or a fraction given as a string.
    """

    n_trees: int = 200
    max_depth: int = 6
    max_bins: int = 64
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "all"
    seed: int = SEED

    min_task_rows: ClassVar[int] = 2_000

    @property
    def depth_limit(self) -> int:
        """The effective maximum tree depth."""
        return self.max_depth or _MAX_SPARK_TREE_DEPTH

    def regressor(self) -> RandomForestRegressor:
        """Build the Spark ML estimator from these settings, except for ``min_split``."""
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.depth_limit,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.max_features,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with squared error loss and no early stopping."""

    n_rounds: int = 200
    max_depth: int = 5
    max_bins: int = 64
    min_leaf: int = 2
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED

    min_task_rows: ClassVar[int] = 10_000

    @property
    def depth_limit(self) -> int:
        """The effective maximum tree depth."""
        return self.max_depth

    def regressor(self) -> GBTRegressor:
        """Build the Spark ML estimator from these settings."""
        return GBTRegressor(
            lossType="squared",
            maxIter=self.n_rounds,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf,
            # Spark fits each tree to twice the residual, so halve the learning rate to compensate.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


CHALLENGER = BoostingSettings(max_depth=6, min_leaf=1)

Settings = ForestSettings | BoostingSettings


@dataclass(frozen=True)
class Forecaster:
    """A fitted model with its feature list and optional anomaly threshold.

    A forecaster fitted on empty input has no pipeline and scores no rows, so a job on an empty
    period produces empty tables instead of failing. A model with shallow trees trained on a large
    dataset is ``batched``: it scores Arrow batches instead of individual rows.
    """

    features: tuple[str, ...]
    pipeline: PipelineModel | None
    threshold: float | None = None
    target: str = SETTLED
    batched: bool = False

    @staticmethod
    def fit(
        df: DataFrame,
        features: Sequence[str],
        settings: Settings,
        row_key: Sequence[str],
        target: str = SETTLED,
        n_rows: int | None = None,
        bin_cache: SharedBins | None = None,
    ) -> Forecaster:
        """Train on all rows with non-null features and target. Pass ``n_rows`` to skip a count.

        Trees sample per partition, so rows are first repartitioned and sorted by the unique
        ``row_key``. This makes the model independent of input file layout, cluster and retries.
        Fits of the same model type on the same rows, features and target may share ``bin_cache``.
        """
        check_features(features, target)
        require_columns(df, [*features, target], "The training input")
        df = df.filter(all_not_null([*features, target]))
        n_rows = df.count() if n_rows is None else n_rows
        if n_rows == 0:
            return Forecaster(tuple(features), None, target=target)
        min_partitions = min(
            _DEFAULT_NUM_TASKS, math.ceil(n_rows / settings.min_task_rows)
        )
        assembler = VectorAssembler(
            inputCols=list(features), outputCol="_features", handleInvalid="keep"
        )
        regressor = settings.regressor().setLabelCol(target)
        is_forest = isinstance(settings, ForestSettings)

        def repartition_and_sort(max_task_rows: int, *sort_cols: str) -> DataFrame:
            n_partitions = max(min_partitions, math.ceil(n_rows / max_task_rows))
            return df.repartition(n_partitions, *row_key).sortWithinPartitions(
                *sort_cols, *row_key
            )

        is_large = n_rows > _MAX_UNBINNED_BLOCKS * block_rows(df.sparkSession)
        batched = is_large and settings.depth_limit <= MAX_BINNED_DEPTH
        if batched:
            trees = fit_binned(
                repartition_and_sort(_MAX_BINNED_TASK_ROWS),
                features,
                regressor,
                bin_cache,
            )
        else:
            # Rows with similar targets reach the same nodes, which keeps the histograms in cache.
            train_df = assembler.transform(repartition_and_sort(_MAX_TASK_ROWS, target))
            train_df = train_df.select("_features", target)
            # Boosting runs many small jobs; checkpoint so they don't each carry the full lineage.
            train_df = train_df.persist() if is_forest else checkpoint(train_df)
            try:
                trees = regressor.fit(train_df)
            finally:
                train_df.unpersist()
        pipeline = PipelineModel([assembler, trees])
        model = Forecaster(tuple(features), pipeline, target=target, batched=batched)
        return model.pruned(settings.min_split) if is_forest else model

    def pruned(self, min_split: int) -> Forecaster:
        """Return this forest with nodes of fewer than ``min_split`` rows pruned to leaves.

        Spark ML has no such parameter, so this edits the saved model. A forest is saved as a table
        of nodes with their row counts, and a node without child IDs is loaded as a leaf.
        """
        if self.pipeline is None:
            return self
        assembler, forest = self.pipeline.stages
        if min_split <= 2 * forest.getMinInstancesPerNode():
            return self
        spark = SparkSession.active()
        unpruned_path = new_scratch_path(spark, "grown-forest")
        pruned_path = new_scratch_path(spark, "pruned-forest")
        forest.save(unpruned_path)
        node = col("nodeData")
        leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
        node = when(node["rawCount"] < min_split, leaf).otherwise(node)
        nodes_df = spark.read.parquet(f"{unpruned_path}/data")
        nodes_df.withColumn("nodeData", node).write.parquet(f"{pruned_path}/data")
        spark.read.parquet(f"{unpruned_path}/treesMetadata").write.parquet(
            f"{pruned_path}/treesMetadata"
        )
        spark.read.text(f"{unpruned_path}/metadata").write.text(
            f"{pruned_path}/metadata"
        )
        return replace(
            self, pipeline=PipelineModel([assembler, type(forest).load(pruned_path)])
        )

    def score(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add predictions to a batch or streaming DataFrame, null where any feature is missing."""
        require_columns(df, self.features, "The input to score")
        if self.pipeline is None:
            return df.filter(lit(False)).withColumn(
                output_col, lit(None).cast("double")
            )
        if self.batched:
            scored_df = df.withColumn(
                "_prediction", self._batched_trees.estimate(self.features)
            )
        else:
            scored_df = self.pipeline.transform(df)
        prediction = when(all_not_null(self.features), col("_prediction"))
        return scored_df.select(*df.columns, prediction.alias(output_col))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by gain-based importance. The result is empty if there are no splits."""
        trees = self.pipeline.stages[-1] if self.pipeline else None
        scores = trees.featureImportances.toArray().tolist() if trees else []
        ranked = sorted(
            zip(self.features, scores), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [
            (rank, *pair) for rank, pair in enumerate(ranked, start=1) if any(scores)
        ]
        return spark.createDataFrame(
            rows, "rank int, feature string, importance double"
        )

    def losses_by_round(self, df: DataFrame, loss: str) -> list[float]:
        """Return a boosted model's mean ``squared`` or ``absolute`` error after each round."""
        if self.pipeline is None or df.isEmpty():
            return []
        if self.batched:
            return self._batched_trees.losses(df, self.features, self.target, loss)
        assembler, trees = self.pipeline.stages
        return list(trees.evaluateEachIteration(assembler.transform(df), loss))

    @cached_property
    def _batched_trees(self) -> BatchedTrees:
        return BatchedTrees.of(self.pipeline.stages[-1])

    def save(
        self,
        spark: SparkSession,
        path: str,
        label: Label = None,
        settings: Settings | None = None,
    ) -> None:
        """Save the model and its metadata as the latest version under ``path``."""
        store = VersionedFolder(spark, path)
        version = None if self.pipeline is None else store.new_version()
        if version:
            self.pipeline.save(f"{path}/{version}")
        store.publish(
            label=label,
            model=version,
            features=self.features,
            target=self.target,
            threshold=self.threshold,
            batched=self.batched,
            settings=asdict(settings) if settings else {},
        )

    @staticmethod
    def save_threshold(spark: SparkSession, path: str, threshold: float | None) -> None:
        """Set the threshold of the model saved under ``path`` without rewriting its trees."""
        store = VersionedFolder(spark, path)
        store.require()
        store.publish(**{**store.note, "threshold": threshold})

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forecaster:
        """Load the latest model version under ``path``."""
        store = VersionedFolder(spark, path)
        store.require()
        version = store.note["model"]
        pipeline = PipelineModel.load(f"{path}/{version}") if version else None
        metadata = store.note
        features = tuple(metadata["features"])
        batched = metadata.get("batched", False)
        return Forecaster(
            features, pipeline, metadata["threshold"], metadata["target"], batched
        )
