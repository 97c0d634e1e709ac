"""Forests and boosted trees on many rows, with one Spark aggregation per tree level.

Spark ML caches a count per row and tree for a forest, and two new objects per row in every round of
boosting. Here the rows are cached once, as arrays with one byte per feature, and a tree's sample is
drawn again from its seed. A level sums only the smaller child of each split; the other child is
what remains of their parent.

The trees follow Spark ML's rules and become an ordinary Spark ML model. Only the random numbers
differ, and the bins, which come from all rows instead of a sample.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from meterflow.models.batched import route
from meterflow.sources.scratch import new_scratch_path

# Every row is compared with every split of its tree, which pays only while trees are shallow.
MAX_BINNED_DEPTH = 10

_BLOCK_ROWS = 65_536
_SUMMARY_POINTS = 1_024
# The most histograms that a task returns, and the most task results that meet in one process.
_NODES_PER_JOB = 256
_FAN_IN = 32
# Once in bins, the rows of neighbouring tasks are put together, down to about this many tasks.
_PACKED_TASKS = 24
_MAX_COALESCE_FACTOR = 6
# The cached residuals are renewed after this many rounds; until then tasks apply the newer trees.
_ROUNDS_PER_CACHE = 5
# They are renewed from the last ones, but this often from the targets, to keep the lineage short.
_ROUNDS_PER_LINEAGE = 100
# With no more bins than this, a table of sums by two features still fits the processor's cache.
_MAX_PAIRED_BINS = 128
# Rows are drawn with 16 random bits each.
_SAMPLING_BUCKETS = 2**16

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""

Regressor = GBTRegressor | RandomForestRegressor
Model = GBTRegressionModel | RandomForestRegressionModel
# A node, its feature, the last bin that goes left, and the gain per row. The children of a tree's
# split number k are its nodes 2k + 1 and 2k + 2.
Split = tuple[int, int, int, float]
# A tree's splits, and each node's row count and mean.
Tree = tuple[list[Split], np.ndarray, np.ndarray]
# A tree's splits, and what each node adds to the estimate.
BoostingStep = tuple[list[Split], np.ndarray]
# A block's task and number, its bins by feature and row, and its targets.
Block = tuple[tuple[int, int], np.ndarray, np.ndarray]
# A number of rows, each feature's values at evenly spaced ranks, and the least and greatest target.
QuantileSummary = tuple[int, np.ndarray, float, float]
# A block's features, each as its distinct values and every row's place among them, and its targets.
EncodedBlock = tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]
# Sums a function over all blocks, with rounding that doesn't depend on the cluster.
BlockAggregator = Callable[[RDD, Callable[[Block], np.ndarray]], np.ndarray]
# The cached blocks, how to sum them, each feature's bin edges, and the least and greatest target.
BinnedDataset = tuple[RDD, BlockAggregator, list[np.ndarray], float, float]


class SharedBins(ExitStack):
    """Keeps binned rows until it is left, for fits of one kind on equally laid out rows."""

    def __init__(self) -> None:
        super().__init__()
        self._lock = Lock()
        self._by_size: dict[int, BinnedDataset] = {}
        self.callback(self._by_size.clear)

    def of(self, rows: DataFrame, regressor: Regressor) -> BinnedDataset:
        """The rows in bins. The first fit that asks makes them, and the others wait for it."""
        n_bins = regressor.getMaxBins()
        with self._lock:
            if n_bins not in self._by_size:
                self._by_size[n_bins] = self.enter_context(
                    _cached_bins(rows, regressor)
                )
            return self._by_size[n_bins]


def fit_binned(
    rows: DataFrame,
    features: Sequence[str],
    regressor: Regressor,
    bins: SharedBins | None = None,
) -> Model:
    """Fit ``regressor`` under squared error. Equal partitions in equal order give equal models."""
    rows = rows.select(*features, regressor.getLabelCol())
    with SharedBins() as own:
        blocks, total, edges, least, greatest = (bins or own).of(rows, regressor)
        if isinstance(regressor, GBTRegressor):
            trees = _boost(blocks, regressor, total)
        else:
            # Rounding must not carry a mean beyond the targets.
            trees = [
                (*tree, mean.clip(least, greatest))
                for *tree, mean in _bag(blocks, regressor)
            ]
    return _to_spark_model(rows.sparkSession, trees, edges, regressor)


@contextmanager
def _cached_bins(rows: DataFrame, regressor: Regressor) -> Iterator[BinnedDataset]:
    """The rows in bins. They are read once, and wait on disk until the edges are known."""
    coded = _map_blocks(rows, _coded).persist(StorageLevel.DISK_ONLY)
    blocks = coded
    try:
        _, points, least, greatest = _reduce_in_order(
            coded.map(_summary), _merge_summaries
        )
        edges = [
            _compute_bin_edges(feature, regressor.getMaxBins()) for feature in points
        ]
        named = coded.map(partial(_in_bins, edges)).mapPartitionsWithIndex(_named)
        if isinstance(regressor, GBTRegressor) and named.getNumPartitions() <= _FAN_IN:
            # Boosting's tasks are so short that starting one costs about as much as its work.
            blocks, total = (
                _coalesce_blocks(named, named.context.defaultParallelism),
                _total_by_origin,
            )
        else:
            blocks, total = _compact_partitions(named), _total_by_task
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        coded.unpersist()
        yield blocks, total, edges, least, greatest
    finally:
        coded.unpersist()
        blocks.unpersist()
    # Otherwise the shuffled rows stay on disk until the JVM happens to collect their plan.
    blocks.cleanShuffleDependencies(blocking=True)


@dataclass(frozen=True)
class _Sampler:
    """Draws each tree's rows. ``copies`` says how often a row counts for each of the lots."""

    seed: int
    copies: np.ndarray

    @staticmethod
    def of(regressor: Regressor, chances: Sequence[float]) -> _Sampler:
        """From the chances that a row is drawn 0, 1, 2, ... times."""
        copies = np.cumsum(chances).searchsorted(
            (np.arange(_SAMPLING_BUCKETS) + 0.5) / _SAMPLING_BUCKETS
        )
        return _Sampler(regressor.getSeed() % 2**64, copies.astype(np.uint8))

    def draw(
        self, tree: int, block: Block, among: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Which of the marked rows count in the tree and how often, the same in every call."""
        lots = self._lots(tree, block, len(among))
        drawn = np.flatnonzero(
            among & (lots >= _SAMPLING_BUCKETS - int(np.count_nonzero(self.copies)))
        )
        return drawn, _take_unchecked(self.copies, _take_unchecked(lots, drawn))

    def counts(self, tree: int, block: Block) -> np.ndarray:
        """How often each of the block's rows counts in the tree."""
        return _take_unchecked(self.copies, self._lots(tree, block, len(block[2])))

    def _lots(self, tree: int, block: Block, n_rows: int) -> np.ndarray:
        bits = np.random.PCG64([self.seed, tree, 1, *block[0]]).random_raw(
            n_rows // 4 + 1
        )
        return bits.astype("<u8", copy=False).view("<u2")[:n_rows]


def _bag(blocks: RDD, forest: RandomForestRegressor) -> Iterator[Tree]:
    """A forest's trees, each on a Poisson bootstrap of all rows."""
    sampler = _Sampler.of(forest, [1 / (math.e * math.factorial(k)) for k in range(12)])
    numbers = range(forest.getNumTrees())
    at_once = max(1, _NODES_PER_JOB >> max(0, forest.getMaxDepth() - 2))
    for first in numbers[::at_once]:
        yield from _grow_trees(
            blocks, _total_by_task, forest, sampler, numbers[first : first + at_once]
        )


def _boost(blocks: RDD, boosting: GBTRegressor, total: BlockAggregator) -> list[Tree]:
    """One tree per round on the residuals of the earlier ones. The first counts in full."""
    share = boosting.getSubsamplingRate()
    sampler = _Sampler.of(boosting, [1 - share, share])
    caches = [blocks]
    steps = []
    trees = []
    try:
        for number in range(boosting.getMaxIter()):
            n_cached = number - number % _ROUNDS_PER_CACHE
            if number and number == n_cached:
                first = (
                    number - _ROUNDS_PER_CACHE if number % _ROUNDS_PER_LINEAGE else 0
                )
                renewed = (caches[-1] if first else blocks).map(
                    partial(_after, steps[first:])
                )
                caches.append(renewed.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            trees += _grow_trees(
                caches[-1], total, boosting, sampler, [number], steps[n_cached:]
            )
            splits, _, means = trees[-1]
            steps.append(
                (splits, means * (2 * boosting.getStepSize() if number else 1))
            )
            if len(caches) > 2:
                caches.pop(1).unpersist()
    finally:
        for residuals in caches[1:]:
            residuals.unpersist()
    return trees


def _map_blocks(rows: DataFrame, condense: Callable[[np.ndarray], object]) -> RDD:
    """What ``condense`` makes of each block's values, which it gets by column and row."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches):
            values = np.empty((block.num_columns, block.num_rows))
            for line, column in zip(values, block.columns):
                line[:] = column.to_numpy()
            yield pa.record_batch(
                [pa.array([pickle.dumps(condense(values))])], ["block"]
            )

    return rows.mapInArrow(pack, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks that end at the same rows whatever Arrow's batch size."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        while sum(map(len, waiting)) >= _BLOCK_ROWS:
            table = pa.Table.from_batches(waiting)
            waiting = table.slice(_BLOCK_ROWS).to_batches()
            yield table.slice(0, _BLOCK_ROWS)
    if any(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def _reduce_in_order(items: RDD, merge: Callable):
    """``merge`` all items in their order, so that rounding doesn't depend on the tasks' timing."""

    def per_task(task: int, part: Iterable) -> list:
        return [(task, merge(found))] if (found := list(part)) else []

    def in_order(numbered: Iterable):
        return merge([item for _, item in sorted(numbered, key=lambda pair: pair[0])])

    parts = items.mapPartitionsWithIndex(per_task)
    while (n_parts := parts.getNumPartitions()) > _FAN_IN:
        neighbours = parts.groupBy(
            lambda pair: pair[0] // _FAN_IN, math.ceil(n_parts / _FAN_IN)
        )
        parts = neighbours.mapValues(in_order)
    return in_order(parts.collect())


def _total_by_task(blocks: RDD, count: Callable[[Block], np.ndarray]) -> np.ndarray:
    return _reduce_in_order(
        blocks.map(count).mapPartitions(lambda found: [sum(found)]), sum
    )


def _total_by_origin(blocks: RDD, count: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Sums by the few tasks that made the blocks, however those were put together since."""

    def by_origin(part: Iterable[Block]) -> list[np.ndarray]:
        return [
            sum(map(count, own)) for _, own in groupby(part, lambda block: block[0][0])
        ]

    return sum(blocks.mapPartitions(by_origin).collect())


def _coded(values: np.ndarray) -> EncodedBlock:
    if not np.isfinite(values).all():
        raise ValueError("Features and targets must be finite")
    features = []
    for feature in values[:-1]:
        column = pa.array(feature).dictionary_encode()
        kind = np.min_scalar_type(len(column.dictionary) - 1)
        features.append(
            (column.dictionary.to_numpy(), column.indices.to_numpy().astype(kind))
        )
    return features, values[-1]


def _summary(block: EncodedBlock) -> QuantileSummary:
    features, targets = block
    ranks = _quantile_ranks(len(targets)).astype(int)
    points = np.array(
        [np.sort(_take_unchecked(*feature))[ranks] for feature in features]
    )
    return len(targets), points, targets.min(), targets.max()


def _merge_summaries(summaries: list[QuantileSummary]) -> QuantileSummary:
    sizes, points, least, greatest = zip(*summaries)
    weights = np.repeat(sizes, _SUMMARY_POINTS) / _SUMMARY_POINTS
    merged = []
    for feature in np.hstack(points):
        order = feature.argsort(kind="stable")
        merged.append(
            feature[order][
                weights[order].cumsum().searchsorted(_quantile_ranks(sum(sizes)))
            ]
        )
    return sum(sizes), np.array(merged), min(least), max(greatest)


def _quantile_ranks(n_rows: int) -> np.ndarray:
    return (np.arange(_SUMMARY_POINTS) + 0.5) * n_rows / _SUMMARY_POINTS


def _compute_bin_edges(points: np.ndarray, n_bins: int) -> np.ndarray:
    """Cuts halfway between a quantile and the next value, or between all values if they are few."""
    lows = distinct = np.unique(points)
    if len(distinct) > n_bins:
        lows = np.unique(points[np.arange(1, n_bins) * len(points) // n_bins])
    lows = lows[lows < distinct[-1]]
    return (lows + distinct[distinct.searchsorted(lows, "right")]) / 2


def _in_bins(
    edges: list[np.ndarray], block: EncodedBlock
) -> tuple[np.ndarray, np.ndarray]:
    features, targets = block
    kind = np.min_scalar_type(max(map(len, edges)))
    bins = [
        _take_unchecked(cuts.searchsorted(distinct).astype(kind), places)
        for cuts, (distinct, places) in zip(edges, features)
    ]
    return np.array(bins), targets


def _named(
    task: int, blocks: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[Block]:
    return (((task, number), *block) for number, block in enumerate(blocks))


def _compact_partitions(blocks: RDD) -> RDD:
    """The blocks in their order but in fewer tasks, since every level pays for each task.

    Sorting the raw rows takes small tasks. In bins they have a sixth of the size.
    """
    return (
        blocks
        if blocks.getNumPartitions() <= _FAN_IN
        else _coalesce_blocks(blocks, _PACKED_TASKS)
    )


def _coalesce_blocks(blocks: RDD, n_wanted: int) -> RDD:
    """The blocks of neighbouring tasks put together, down to about ``n_wanted`` tasks."""
    n_tasks = blocks.getNumPartitions()
    per_pack = min(math.ceil(n_tasks / n_wanted), _MAX_COALESCE_FACTOR)
    if per_pack <= 1:
        return blocks
    packs = blocks.keyBy(lambda block: block[0]).repartitionAndSortWithinPartitions(
        math.ceil(n_tasks / per_pack), lambda name: name[0] // per_pack
    )
    return packs.values()


def _assign_leaves(
    splits: list[Split], bins: np.ndarray, labels: Sequence[int] = ()
) -> np.ndarray:
    """The node in which each row ends, or its label if the nodes have ``labels``."""
    nodes = list(labels or range(2 * len(splits) + 1))
    kind = np.min_scalar_type(max(nodes)).type
    for number, (node, feature, cut, _) in reversed(list(enumerate(splits))):
        nodes[node] = (feature, cut), nodes[2 * number + 1], nodes[2 * number + 2]
    reached = route(nodes[0], lambda feature, cut: bins[feature] > cut, kind)
    return reached if splits else np.full(bins.shape[1], reached)


def _after(steps: Sequence[BoostingStep], block: Block) -> Block:
    """The block with what is left of its targets once each step's estimates are taken off."""
    name, bins, targets = block
    residuals = targets.copy()
    for splits, estimates in steps:
        residuals -= estimates.take(_assign_leaves(splits, bins))
    return name, bins, residuals


def _histograms(
    wanted: list[tuple[int, list[Split], list[int]]],
    n_bins: int,
    sampler: _Sampler,
    steps: Sequence[BoostingStep],
    block: Block,
) -> np.ndarray:
    """By wanted node of each tree, feature and bin: the row count plus i times the targets' sum.

    As complex numbers, both are added up in one pass. ``steps`` are taken off only those targets
    that are summed.
    """
    (name, bins, targets), found = block, []
    for tree, splits, nodes in wanted:
        labels = [0] * (2 * len(splits) + 1)
        for label, node in enumerate(nodes, start=1):
            labels[node] = label
        reached = _assign_leaves(splits, bins, labels)
        members, copies = sampler.draw(tree, block, reached > 0)
        _, own, residuals = _after(
            steps,
            (name, _take_unchecked(bins, members), _take_unchecked(targets, members)),
        )
        n_cells = len(nodes) * n_bins
        amounts = _pack_histogram_weights(copies, residuals)
        starts = (
            _take_unchecked(reached, members).astype(np.min_scalar_type(n_cells)) - 1
        ) * n_bins
        sums = np.zeros((len(bins), n_cells), complex)
        for cells, histogram in zip(own + starts, sums):
            np.add.at(histogram, cells.astype(np.intp), amounts)
        found.append(sums.reshape(len(bins), len(nodes), n_bins).swapaxes(0, 1))
    return np.concatenate(found)


def _root_histograms(
    trees: Sequence[int],
    n_bins: int,
    sampler: _Sampler,
    steps: Sequence[BoostingStep],
    block: Block,
) -> np.ndarray:
    """``_histograms`` of the trees' roots.

    Most rows count there, so none are picked out, and one pass sums by two features at once.
    """
    _, bins, residuals = _after(steps, block)
    pairs = [(first, min(first + 1, len(bins) - 1)) for first in range(0, len(bins), 2)]
    joint_bins = [
        bins[first].astype(np.uint16) * n_bins + bins[second] for first, second in pairs
    ]
    found = np.empty((len(trees), len(bins), n_bins), complex)
    for tree, histograms in zip(trees, found):
        amounts = _pack_histogram_weights(sampler.counts(tree, block), residuals)
        for (first, second), cells in zip(pairs, joint_bins):
            joint = np.zeros((n_bins, n_bins), complex)
            np.add.at(joint.reshape(-1), cells.astype(np.intp), amounts)
            histograms[first], histograms[second] = joint.sum(axis=1), joint.sum(axis=0)
    return found


def _pack_histogram_weights(copies: np.ndarray, targets: np.ndarray) -> np.ndarray:
    amounts = copies.astype(complex)
    np.multiply(amounts.real, targets, out=amounts.imag)
    return amounts


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[..., places]`` for valid places, in about half the time."""
    return values.take(places, axis=-1, mode="wrap")


def _grow_trees(
    blocks: RDD,
    total: BlockAggregator,
    regressor: Regressor,
    sampler: _Sampler,
    numbers: Sequence[int],
    steps: Sequence[BoostingStep] = (),
) -> list[Tree]:
    """Grow the trees with these numbers side by side, on what ``steps`` leave of the targets."""
    splits = {tree: [] for tree in numbers}
    n_bins = regressor.getMaxBins()

    def summed(histograms: Callable, wanted: Sequence) -> np.ndarray:
        return total(blocks, partial(histograms, wanted, n_bins, sampler, steps))

    def measure(nodes: list[tuple[int, int]]) -> np.ndarray:
        by_tree = {}
        for tree, node in nodes:
            by_tree.setdefault(tree, []).append(node)
        return summed(
            _histograms, [(tree, splits[tree], own) for tree, own in by_tree.items()]
        )

    roots = [(tree, 0) for tree in numbers]
    at_roots = (
        summed(_root_histograms, numbers)
        if n_bins <= _MAX_PAIRED_BINS
        else measure(roots)
    )
    level = dict(zip(roots, at_roots))
    totals = {tree: [level[tree, 0][0].sum()] for tree in numbers}
    for depth in range(1, regressor.getMaxDepth() + 1):
        families = []
        for (tree, node), histogram in level.items():
            random = np.random.default_rng([sampler.seed, tree, 2, node])
            if best := _find_best_split(histogram, regressor, random):
                (feature, cut, _), first = best, len(totals[tree])
                left, right = map(np.sum, np.split(histogram[feature], [cut + 1]))
                splits[tree].append((node, *best))
                totals[tree] += [left, right]
                children = [(tree, first), (tree, first + 1)]
                families.append(
                    (*children[:: 1 if left.real < right.real else -1], histogram)
                )
        if not families or depth == regressor.getMaxDepth():
            break
        level, measured = {}, measure([smaller for smaller, _, _ in families])
        for (smaller, larger, parent), histogram in zip(families, measured):
            level |= {smaller: histogram, larger: parent - histogram}
    totals = {tree: np.array(nodes) for tree, nodes in totals.items()}
    return [
        (splits[tree], t.real, t.imag / t.real.clip(1)) for tree, t in totals.items()
    ]


def _find_best_split(
    histogram: np.ndarray, regressor: Regressor, random: np.random.Generator
) -> tuple[int, int, float] | None:
    """The feature, bin and gain of the best cut among the features drawn for a node."""
    left = histogram.cumsum(axis=1)
    count = left.real
    total = left.imag
    size = max(left[0, -1].real, 1)
    gain = (total - count * total[:, -1:] / size) ** 2 / np.maximum(
        count * (size - count), 1
    )
    gain *= np.minimum(count, size - count) >= regressor.getMinInstancesPerNode()
    # A cut after an empty bin repeats the one before, and could win only by rounding.
    gain *= histogram.real > 0
    gain[
        random.permutation(len(gain))[_feature_subset_size(regressor, len(gain)) :]
    ] = 0
    feature, cut = divmod(int(gain.argmax()), gain.shape[1])
    return (feature, cut, float(gain.max())) if gain.max() > 1e-24 else None


def _feature_subset_size(regressor: Regressor, n: int) -> int:
    """How many of ``n`` features a node may choose from."""
    rule = regressor.getFeatureSubsetStrategy().lower()
    named = {
        "all": n,
        "sqrt": n**0.5,
        "log2": math.log2(n),
        "onethird": n / 3,
        "auto": n / 3,
    }
    if rule in named:
        return max(1, math.ceil(named[rule]))
    return int(rule) if rule.isdigit() else math.ceil(float(rule) * n)


def _to_spark_model(
    spark: SparkSession,
    trees: list[Tree],
    edges: list[np.ndarray],
    regressor: Regressor,
) -> Model:
    """Write the trees as the tables that Spark ML loads. Variances aren't measured, and are NaN."""
    is_boosted = isinstance(regressor, GBTRegressor)
    model = GBTRegressionModel if is_boosted else RandomForestRegressionModel

    def about(kind: str, **more) -> str:
        header = {"timestamp": 0, "sparkVersion": spark.version, "uid": regressor.uid}
        header |= {"class": f"org.apache.spark.ml.regression.{kind}"}
        return json.dumps(header | {"paramMap": {}, "defaultParamMap": {}} | more)

    def table(rows: list[tuple], schema: str):
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write

    nodes, weights = [], []
    for tree, (splits, counts, means) in enumerate(trees):
        # Spark ML fits every boosted tree but the first to twice the residual.
        scale, weight = (
            (2, regressor.getStepSize()) if is_boosted and tree else (1, 1.0)
        )
        weights.append((tree, about("DecisionTreeRegressionModel"), weight))
        inner = {
            node: (
                scale**2 * gain,
                2 * k + 1,
                2 * k + 2,
                (column, [edges[column].item(cut)], -1),
            )
            for k, (node, column, cut, gain) in enumerate(splits)
        }
        for node, (count, mean) in enumerate(
            zip(counts.tolist(), (scale * means).tolist())
        ):
            figures = mean, math.nan, [count, count * mean, math.nan], int(count)
            nodes.append(
                (tree, (node, *figures, *inner.get(node, (-1.0, -1, -1, (-1, [], -1)))))
            )
    settings = {
        param.name: value for param, value in regressor.extractParamMap().items()
    }
    header = about(
        model.__name__, paramMap=settings, numFeatures=len(edges), numTrees=len(trees)
    )
    folder = new_scratch_path(spark, "trees")
    table(nodes, _NODE_SCHEMA).parquet(f"{folder}/data")
    table(weights, "treeID int, metadata string, weights double").parquet(
        f"{folder}/treesMetadata"
    )
    table([(header,)], "value string").text(f"{folder}/metadata")
    return model.load(folder)
