"""Exact top-k search by inner product on a pivot-distance index (after iDistance, Jagadish et al.).

Every vector is keyed by its nearest pivot and its distance to that pivot. A query first probes one
shard of its own cell to get a lower bound on its k-th best score. It then probes only the cells,
and the annuli within them, that the triangle inequality can't prune. How clustered the vectors are
affects performance but never the result. Only the pivots and their cells' radii are broadcast, so
the query set can be as large as the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from meterflow.llm.annuli import (
    NO_SCORE,
    Shard,
    pairwise_distances,
    score_upper_bounds,
    squared_norms,
)
from meterflow.llm.arrays import lengths_to_offsets, concat_ranges
from meterflow.llm.samples import sample_by_hash
from meterflow.llm.workers import CachedBroadcast, group_offsets, spread
from meterflow.sources.scratch import materialize

_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IndexSettings:
    """At most ``max_pivots`` pivots are fitted on a sample of at most ``sample_rows`` vectors.

    Cells larger than ``shard_rows`` are sharded by id, which also distributes identical vectors.
    """

    max_pivots: int = 1024
    sample_rows: int = 8_192
    shard_rows: int = 16_384
    annulus_rows: int = 256


@dataclass(frozen=True)
class VoronoiCells:
    """Per-cell pivot vector, inner and outer radii, maximum squared norm and shard count."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """``entries`` holds ``id``, ``vector``, ``pivot``, ``shard`` and ``radius`` of every vector."""

    entries: DataFrame
    cells: VoronoiCells
    settings: IndexSettings


def quantise(
    df: DataFrame, *, key: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """Return ``id`` and the ``vector`` quantised to integers as floor(scale * x).

    Integer scores are exact regardless of summation order. Rows with a null key, a null vector or
    a null or non-finite component are dropped, as are vectors whose norm (2^31 or more after
    scaling) could overflow a 64-bit score. Other columns are dropped too.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return df.filter(col(key).isNotNull() & (squared_norm < 2.0**62)).select(
        col(key).cast("long").alias("id"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PivotIndex:
    """Index every row returned by ``quantise``. Shorter vectors are treated as zero-padded."""
    count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    sample = sample_by_hash(vectors, settings.sample_rows, count).toArrow()
    n_pivots = min(settings.max_pivots, int(np.ceil(count**0.5 / 4)))
    pivots = _fit_pivots(
        _to_matrix(sample["vector"].combine_chunks(), dim or 0), n_pivots
    )
    keyed = materialize(_with_nearest_pivot(vectors, pivots), "pivot-index")

    summary = np.zeros((len(pivots), 4))
    n_shards = ceil(F.count("*") / settings.shard_rows)
    agg_exprs = F.min("radius"), F.max("radius"), F.max("norm"), n_shards
    for pivot, *values in keyed.groupBy("pivot").agg(*agg_exprs).collect():
        summary[pivot] = values
    cells = VoronoiCells(pivots, *summary.T[:3], summary[:, 3].astype(np.int64))
    return PivotIndex(
        keyed.withColumn("shard", _assign_shard(cells)).drop("norm"), cells, settings
    )


def search(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank``, ``id``, ``score``.

    ``queries`` must come from ``quantise``. A query never matches its own id, and ties go to the
    smaller id. Fewer than ``k`` candidates give fewer rows; an empty index or query set gives none.
    Duplicate index rows are separate candidates, while queries are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    cells = index.cells
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    queries = _with_nearest_pivot(queries, cells.pivots).withColumn(
        "shard", _assign_shard(cells)
    )
    queries = materialize(queries.drop("norm"), "queries")
    initial_hits = materialize(
        _probe(index, queries.withColumn("floor", lit(NO_SCORE)), k), "near-hits"
    )

    lower_bounds = initial_hits.groupBy(col("query_id").alias("id")).agg(
        when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    lower_bound = coalesce("floor", lit(NO_SCORE))
    bounded_queries = queries.join(lower_bounds, "id", "left").withColumn(
        "floor", lower_bound
    )
    hits = initial_hits.union(
        _probe(index, _build_additional_probes(bounded_queries, cells), k)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int, n_iterations: int = 8) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm, or return the origin for an empty sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sample = sample.astype(float)
    pivots = np.unique(sample[:n_pivots], axis=0)
    for _ in range(n_iterations):
        nearest = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _with_nearest_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    broadcast_pivots = CachedBroadcast(vectors.sparkSession, pivots)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            matrix = _to_matrix(batch["vector"], broadcast_pivots.get().shape[1])
            distances = pairwise_distances(matrix, broadcast_pivots.get())
            new_columns = (
                distances.argmin(axis=1),
                distances.min(axis=1),
                squared_norms(matrix),
            )
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                ["id", "vector", "pivot", "radius", "norm"],
            )

    schema = "id long, vector array<long>, pivot long, radius double, norm double"
    return vectors.select("id", "vector").mapInArrow(assign_pivots, schema)


def _assign_shard(cells: VoronoiCells) -> Column:
    shard_counts = lit(np.maximum(cells.shards, 1))
    return pmod(xxhash64("id"), shard_counts[col("pivot").cast("int")])


def _build_additional_probes(queries: DataFrame, cells: VoronoiCells) -> DataFrame:
    """Fan out each query to the unprobed shards of all cells that could contain a better match."""
    broadcast_cells = CachedBroadcast(queries.sparkSession, cells)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_stats = broadcast_cells.get()
        for batch in _slice_batches(batches):
            matrix = _to_matrix(batch["vector"], cell_stats.pivots.shape[1])
            distances = pairwise_distances(matrix, cell_stats.pivots)
            bounds = score_upper_bounds(
                matrix,
                distances,
                cell_stats.inner,
                cell_stats.outer,
                cell_stats.longest,
            )
            should_probe = (bounds >= batch["floor"].to_numpy()[:, None]) & (
                cell_stats.shards > 0
            )
            pivots = np.nonzero(should_probe)[1]
            visits = pa.StructArray.from_arrays(
                [pivots, distances[should_probe], cell_stats.shards[pivots]],
                ["cell", "reach", "shards"],
            )
            offsets = lengths_to_offsets(should_probe.sum(axis=1))
            yield batch.append_column(
                "visits", pa.ListArray.from_arrays(offsets, visits)
            )

    visits = lit(None).cast("array<struct<cell: long, reach: double, shards: long>>")
    routed = queries.mapInArrow(route, queries.withColumn("visits", visits).schema)
    routed = routed.select(*queries.columns, inline("visits"))
    routed = routed.withColumn("part", explode(sequence(lit(0), col("shards") - 1)))
    return routed.filter("cell != pivot OR part != shard").selectExpr(
        "id", "vector", "cell AS pivot", "part AS shard", "reach AS radius", "floor"
    )


def _probe(index: PivotIndex, probes: DataFrame, k: int) -> DataFrame:
    """Return the top hits per probe. Each task loads one shard at a time and streams its probes."""
    dim = index.cells.pivots.shape[1]
    annulus_rows = index.settings.annulus_rows
    rows = index.entries.unionByName(probes, allowMissingColumns=True)
    rows = spread(rows.withColumn("asks", col("floor").isNotNull()), "pivot", "shard")

    def to_arrays(group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            group["id"].to_numpy(),
            _to_matrix(group["vector"], dim),
            group["radius"].to_numpy(),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, entries, shard = None, [], None
        for batch in _slice_batches(batches):
            offsets = group_offsets(batch, "pivot", "shard", "asks")
            for group in (
                batch[start:stop] for start, stop in zip(offsets, offsets[1:])
            ):
                shard_key = group["pivot"][0].as_py(), group["shard"][0].as_py()
                if shard_key != current_key:
                    current_key, entries, shard = shard_key, [], None
                if not group["asks"][0].as_py():
                    entries.append(group)
                elif entries:
                    shard = shard or Shard(
                        *to_arrays(pa.concat_batches(entries)), annulus_rows
                    )
                    query_indices, ids, scores = shard.search(
                        *to_arrays(group), group["floor"].to_numpy(), k
                    ).T
                    yield pa.record_batch(
                        {
                            "query_id": group["id"].take(query_indices),
                            "id": ids,
                            "score": scores,
                        }
                    )

    ordered = rows.sortWithinPartitions("pivot", "shard", "asks", "radius")
    return ordered.mapInArrow(search_partition, "query_id long, id long, score long")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield batch.slice(start, _ROW_BATCH_SIZE)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating each to ``dim`` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    clipped_lengths = np.minimum(lengths, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    components = vectors.flatten().to_numpy()[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    matrix[np.arange(dim) < clipped_lengths[:, None]] = components
    return matrix
