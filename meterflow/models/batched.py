"""Vectorized tree ensemble inference on Arrow batches.

Spark ML builds a vector per row and traverses every tree with it. Shallow trees repeat the same few
split conditions, so this module evaluates each one once per batch and reuses it across trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from meterflow.sources.scratch import new_scratch_path

_LOSSES = {"squared": np.square, "absolute": np.abs}

# A leaf index, or ((feature, threshold), left subtree, right subtree).
Node = int | tuple
# (root node, weighted leaf predictions)
Tree = tuple[Node, np.ndarray]


@dataclass(frozen=True)
class BatchedTrees:
    """The trees of an ensemble, and the divisor applied to their summed predictions."""

    trees: list[Tree]
    divisor: int

    @staticmethod
    def of(model: GBTRegressionModel | RandomForestRegressionModel) -> BatchedTrees:
        """Extract the trees by saving the Spark ML model and reading its node table."""
        spark = SparkSession.active()
        model_path = new_scratch_path(spark, "nodes")
        model.save(model_path)
        nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

        def build_node(tree_id: int, node_id: int, leaves: list[float]) -> Node:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                leaves.append(node.prediction)
                return len(leaves) - 1
            split = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
            return (
                split,
                build_node(tree_id, node.leftChild, leaves),
                build_node(tree_id, node.rightChild, leaves),
            )

        trees = []
        for tree_id, weight in enumerate(model.treeWeights):
            root = build_node(tree_id, 0, leaves := [])
            trees.append((root, weight * np.array(leaves)))
        return BatchedTrees(
            trees, 1 if isinstance(model, GBTRegressionModel) else len(trees)
        )

    def estimate(self, features: Sequence[str]) -> Column:
        """Return the ensemble's prediction from the given feature columns."""
        trees, divisor = self.trees, self.divisor

        @arrow_udf("double")
        def tree_estimate(*columns: pa.Array) -> pa.Array:
            *_, sums = _iter_staged_sums(trees, _to_numpy_arrays(columns))
            return pa.array(sums / divisor)

        return tree_estimate(*_cast_to_double(features))

    def losses(
        self, df: DataFrame, features: Sequence[str], target: str, loss: str
    ) -> list[float]:
        """Return the mean ``squared`` or ``absolute`` error of the running sum after each tree."""
        if loss not in _LOSSES:
            raise ValueError(f"The loss must be squared or absolute, not {loss}")
        trees, loss_fn = self.trees, _LOSSES[loss]

        def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, n_rows = np.zeros(len(trees)), 0
            for batch in batches:
                *values, actual = _to_numpy_arrays(batch.columns)
                if not np.isfinite(actual).all():
                    raise ValueError("Targets must be finite")
                totals += [
                    loss_fn(actual - sums).sum()
                    for sums in _iter_staged_sums(trees, values)
                ]
                n_rows += len(batch)
            tree_ids = np.arange(len(totals))
            counts = np.full(len(totals), n_rows)
            yield pa.record_batch(
                [tree_ids, totals, counts], ["tree", "total", "n_rows"]
            )

        input_df = df.select(*_cast_to_double([*features, target]))
        partial_sums_df = input_df.mapInArrow(
            sum_losses, "tree bigint, total double, n_rows bigint"
        )
        means_df = partial_sums_df.groupBy("tree").agg(F.sum("total") / F.sum("n_rows"))
        return [mean for _, mean in sorted(means_df.collect())]


def route(node: Node, goes_right: Callable[..., np.ndarray], dtype: type) -> np.ndarray:
    """Return the leaf index for each row, or a scalar if ``node`` is itself a leaf."""
    if isinstance(node, int):
        return dtype(node)
    split, left, right = node
    left = route(left, goes_right, dtype)
    # The unsigned subtraction may wrap around; adding ``left`` wraps it back.
    leaf_ids = np.subtract(route(right, goes_right, dtype), left) * goes_right(
        *split
    ).view(np.uint8)
    leaf_ids += left
    return leaf_ids


def _iter_staged_sums(
    trees: Sequence[Tree], values: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each row's running sum after every tree. The same array is updated in place."""

    @cache
    def goes_right(feature: int, threshold: float) -> np.ndarray:
        # A missing value goes right, as in Spark ML.
        return ~(values[feature] <= threshold)

    sums = np.zeros(len(values[0]))
    for root, leaf_values in trees:
        sums += leaf_values.take(
            route(root, goes_right, np.min_scalar_type(len(leaf_values) - 1).type)
        )
        yield sums


def _cast_to_double(names: Sequence[str]) -> list[Column]:
    return [col(name).cast("double") for name in names]


def _to_numpy_arrays(columns: Iterable[pa.Array]) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in columns]
