"""Train a separate random forest for each key.

Spark ML fits one model at a time, which is too slow for a million short series. Keys small enough
for a single task are therefore trained in one grouped pass, and only larger keys get their own
distributed fit. Both paths build the same kind of tree, using quantile bins and a Poisson bootstrap
of all the key's training rows; only their random numbers differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from meterflow.models.ensembles import PREDICTION, Forecaster, ForestSettings
from meterflow.operators.groups import block_rows, task_count, union_all
from meterflow.operators.leakage import check_features
from meterflow.operators.splits import TEST, TRAIN, is_test, is_train
from meterflow.session import run_concurrently
from meterflow.settings import SETTLED

_BLOCKS_PER_TASK = 4

# Trees are trained in batches, sized so that their arrays stay in the CPU cache.
_TREE_BATCH_SIZE = 8
_ROW_BATCH_SIZE = 40_000
_NODE_BATCH_SIZE = 32

_MIN_GAIN = 1e-24
# Conservative bound on a sum's floating-point error, relative to the sum of its absolute terms.
_ROUNDING = 1e-12


def forecast_per_key(
    df: DataFrame, key: str, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit a forest per key and return the test rows with ``n_train`` and a prediction.

    Predictions are null for keys without training rows. ``df`` should be materialized and must
    contain ``split``, all features and each row's ``position`` within its key.
    """
    check_features(features)
    if settings.max_features != "all":
        raise ValueError("Forests per key offer all features to every split")
    spark = df.sparkSession

    def fit_predict_local(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        train, test = (
            group.filter(pc.field("split") == split) for split in (TRAIN, TEST)
        )
        predictions = pa.nulls(len(test), pa.float64())
        if len(train) and len(test):
            x_train, x_test = (
                np.array([table[name] for name in features], float)
                for table in (train, test)
            )
            predictions = pa.array(
                fit_predict_forest(x_train, train[SETTLED].to_numpy(), x_test, settings)
            )
        test = test.append_column("n_train", pa.repeat(len(train), len(test)))
        return test.append_column(PREDICTION, predictions)

    def fit_predict_distributed(key_value: object, n_train: int) -> DataFrame:
        group_df = df.filter(col(key) == key_value)
        model = Forecaster.fit(
            group_df.filter(is_train()),
            features,
            settings,
            ["position"],
            n_rows=n_train,
        )
        test_df = group_df.filter(is_test()).withColumn(
            "n_train", lit(n_train).cast("bigint")
        )
        return (
            model.score(test_df)
            if n_train
            else test_df.withColumn(PREDICTION, lit(None))
        )

    sizes_df = df.groupBy(key).agg(
        count_if(is_train()).alias("n_train"), F.count("*").alias("size")
    )
    large_groups = (
        sizes_df.filter(col("size") > _BLOCKS_PER_TASK * block_rows(spark))
        .drop("size")
        .collect()
    )
    small_groups_df = df.filter(~col(key).isin([row[key] for row in large_groups]))
    output_cols = {
        "n_train": lit(None).cast("bigint"),
        PREDICTION: lit(None).cast("double"),
    }
    # The groups are small but slow to fit, so AQE must not coalesce them into a few partitions.
    grouped = small_groups_df.repartition(4 * task_count(spark), key).groupBy(key)
    return union_all(
        [
            grouped.applyInArrow(fit_predict_local, df.withColumns(output_cols).schema),
            *run_concurrently(
                spark, [partial(fit_predict_distributed, *row) for row in large_groups]
            ),
        ]
    )


def fit_predict_forest(
    x_train: np.ndarray,
    target: np.ndarray,
    x_test: np.ndarray,
    settings: ForestSettings,
) -> np.ndarray:
    """Fit a forest on ``x_train`` and predict ``x_test``, both shaped (n_features, n_samples)."""
    quantiles = np.arange(1, settings.max_bins) / settings.max_bins
    bins = []
    for feature in np.hstack([x_train, x_test]):
        train_values = feature[: len(target)]
        distinct = np.unique(train_values)
        lows = np.unique(np.quantile(train_values, quantiles, method="lower"))
        highs = np.append(distinct, np.inf)[np.searchsorted(distinct, lows, "right")]
        bins.append(np.searchsorted((lows + highs) / 2, feature))
    bins = np.array(bins, np.min_scalar_type(settings.max_bins))
    rng = np.random.default_rng(settings.seed)
    prediction_sum = 0
    batch_size = max(1, min(_TREE_BATCH_SIZE, _ROW_BATCH_SIZE // bins.shape[1]))
    for batch_start in range(0, settings.n_trees, batch_size):
        weights = rng.poisson(
            size=(min(batch_size, settings.n_trees - batch_start), len(target))
        )
        weights[~weights.any(axis=1)] = 1
        prediction_sum = sum(
            fit_predict_trees(bins, target, weights, settings), prediction_sum
        )
    return np.clip(prediction_sum / settings.n_trees, target.min(), target.max())


def fit_predict_trees(
    bins: np.ndarray, target: np.ndarray, weights: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Fit one tree, or one per row of ``weights``, and predict ``bins[:, len(target):]``.

    Uses histogram subtraction: each level builds a histogram only for the smaller child of each
    split and derives the sibling's from the parent. If floating-point error in that subtraction
    could change a split, the sibling's histogram is recomputed directly.
    """
    tree_weights = np.atleast_2d(weights)
    test_idx = np.arange(len(target), bins.shape[1])
    (tree_idx, train_idx), level_nodes = np.nonzero(tree_weights > 0), np.arange(
        len(tree_weights)
    )
    stats = tree_weights[tree_idx, train_idx].astype(complex)
    stats.imag = stats.real * target[train_idx]
    row_idx = np.concatenate([train_idx, np.tile(test_idx, len(level_nodes))])
    row_nodes, n_nodes = np.concatenate(
        [tree_idx, level_nodes.repeat(len(test_idx))]
    ), len(level_nodes)
    # A histogram is a flat array of all features' bins; consecutive offsets delimit each feature.
    offsets = np.append(0, np.cumsum(bins.max(axis=1).astype(int) + 1))
    bins_by_row = bins.T.copy()

    def build_histograms(node_ids: np.ndarray) -> np.ndarray:
        starts = np.full(n_nodes, -1)
        starts[node_ids] = np.arange(len(node_ids)) * offsets[-1]
        starts = starts.take(row_nodes[: len(train_idx)])
        members = np.flatnonzero(starts >= 0)
        starts = starts.take(members)
        member_stats = stats.take(members)
        histograms = np.zeros(len(node_ids) * offsets[-1], complex)
        for feature_bins, offset in zip(
            bins_by_row.take(train_idx.take(members), axis=0).T.copy(), offsets
        ):
            np.add.at(histograms[offset:], starts + feature_bins, member_stats)
        return histograms.reshape(len(node_ids), offsets[-1])

    histograms, tolerance = (
        build_histograms(level_nodes),
        _ROUNDING * np.abs(stats.imag).sum(),
    )
    n_exact = len(level_nodes)
    for depth in range(1, settings.depth_limit + 1):
        best_bins, gain, margin, left_is_smaller = _find_best_splits(
            histograms, offsets, settings
        )
        ambiguous = n_exact + np.flatnonzero(~(margin[n_exact:] > tolerance))
        if len(ambiguous):
            histograms[ambiguous] = build_histograms(level_nodes[ambiguous])
            exact_splits = _find_best_splits(histograms[ambiguous], offsets, settings)
            best_bins[ambiguous], gain[ambiguous], _, left_is_smaller[ambiguous] = (
                exact_splits
            )
        splits = np.flatnonzero(gain > _MIN_GAIN)
        if not len(splits):
            break
        # A left child reuses its parent's node ID.
        left = level_nodes[splits]
        right = n_nodes + np.arange(len(splits))
        feature, threshold, right_offset = np.zeros((3, n_nodes), np.intp)
        feature[left] = offsets.searchsorted(best_bins[splits], "right") - 1
        threshold[left], right_offset[left] = (
            best_bins[splits] - offsets[feature[left]],
            right - left,
        )
        values = bins.take((feature * bins.shape[1]).take(row_nodes) + row_idx)
        row_nodes += right_offset.take(row_nodes) * (values > threshold.take(row_nodes))
        n_nodes, n_exact = n_nodes + len(splits), len(splits)
        if depth < settings.depth_limit:
            level_nodes = np.where(
                left_is_smaller[splits], [left, right], [right, left]
            ).ravel()
            smaller_child = build_histograms(level_nodes[:n_exact])
            histograms = np.concatenate(
                [smaller_child, histograms[splits] - smaller_child]
            )
    count, total = (
        np.bincount(row_nodes[: len(train_idx)], a, n_nodes)
        for a in (stats.real, stats.imag)
    )
    return (total / count)[row_nodes[len(train_idx) :]].reshape(
        *weights.shape[:-1], len(test_idx)
    )


def _find_best_splits(
    histograms: np.ndarray, offsets: np.ndarray, settings: ForestSettings
) -> tuple[np.ndarray, ...]:
    """Return each node's best split bin, gain, margin, and whether the left child is smaller.

    The margin is the difference in sqrt(gain) between the best and second-best splits.
    ``histograms`` holds, per node and bin, the row count (real) and the target sum (imaginary).
    """
    if len(histograms) > _NODE_BATCH_SIZE:
        batches = np.split(
            histograms, range(_NODE_BATCH_SIZE, len(histograms), _NODE_BATCH_SIZE)
        )
        return tuple(
            map(
                np.concatenate,
                zip(*(_find_best_splits(b, offsets, settings) for b in batches)),
            )
        )
    left = np.empty_like(histograms)
    for start, end in pairwise(offsets.tolist()):
        np.add.accumulate(histograms[:, start:end], axis=1, out=left[:, start:end])
    totals = left[:, offsets[1:] - 1]
    # Splitting after an empty bin duplicates the previous split, so only evaluate non-empty bins.
    nonempty_bins = np.flatnonzero(histograms.real > 0)
    feature_starts = nonempty_bins.searchsorted(
        np.arange(len(histograms))[:, None] * offsets[-1] + offsets
    )
    node_starts = feature_starts[:, 0]
    n_candidates = feature_starts[:, -1] - feature_starts[:, 0]
    left = left.take(nonempty_bins)
    size = totals.real[:, 0].repeat(n_candidates)
    left_count = left.real.copy()
    right_count = size - left.real
    gain = (
        left.imag
        - left_count * totals.imag.repeat(np.diff(feature_starts).ravel()) / size
    ) ** 2
    gain /= np.maximum(left_count * right_count, 1)
    gain *= (np.minimum(left_count, right_count) >= settings.min_leaf) & (
        size >= settings.min_split
    )
    best_gain = np.maximum.reduceat(gain, node_starts)
    best = np.flatnonzero(~(gain < best_gain.repeat(n_candidates)))
    best = best[best.searchsorted(node_starts)]
    gain[best] = _MIN_GAIN
    margin = np.sqrt(best_gain) - np.sqrt(np.maximum.reduceat(gain, node_starts))
    return (
        nonempty_bins[best] % offsets[-1],
        best_gain,
        margin,
        left_count[best] < right_count[best],
    )
