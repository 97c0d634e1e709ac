"""Tests for top-k search with the pivot index against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import top_k
from meterflow.llm.annuli import NO_SCORE, Shard, pairwise_distances
from tests.llm.corpus import make_df_with_conflicting_columns


def make_embeddings_df(spark, rows):
    return make_df_with_conflicting_columns(
        spark,
        {
            "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
            "embedding": pa.array(
                [vector for _, vector in rows], pa.list_(pa.float64())
            ),
        },
    )


def brute_force_top_k(rows, k=5):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query_vector in dict(valid_rows).items():
        scores = [
            (-sum(map(int.__mul__, query_vector, candidate)), vec_id)
            for vec_id, candidate in valid_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def run_search(spark, rows, settings=top_k.IndexSettings()):
    vectors_df = top_k.quantise(make_embeddings_df(spark, rows))
    return sorted(
        map(
            tuple,
            top_k.search(top_k.build_index(vectors_df, settings), vectors_df).collect(),
        )
    )


@pytest.mark.parametrize("spread", [0.0, 3.0], ids=["similar lengths", "any lengths"])
def test_search_matches_brute_force_with_ties_skew_and_edge_cases(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6, 4))[rng.integers(6, size=300)] + rng.normal(
        0, 0.1, (300, 4)
    )
    vectors *= (
        np.exp(spread * rng.normal(size=(300, 1)))
        / np.linalg.norm(vectors, axis=1)[:, None]
    )
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan] * 4,
        [-math.inf, 0.0],
        [0.5, -0.5],
    ]
    rows = [*enumerate([*vectors.tolist(), *[[0.5] * 4] * 150, *edge_cases])]
    rows += [rows[0], (None, [1.0] * 4)]
    settings = top_k.IndexSettings(shard_rows=40, annulus_rows=8)
    assert run_search(spark, rows, settings) == brute_force_top_k(rows)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors_and_keeps_large_scores_exact(spark, count):
    rows = [(vec_id, [3_000_001.01 + vec_id, -2_000_003.3]) for vec_id in range(count)]
    assert run_search(spark, rows) == brute_force_top_k(rows)


def test_bounds_prune_most_annuli():
    angles = np.linspace(0, 3, 2_000)
    vectors = np.floor(
        10_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    ids = np.arange(2_000)
    radii = pairwise_distances(vectors, vectors[:1].astype(float))[:, 0]
    shard = Shard(ids, vectors, radii, annulus_rows=20)
    hits = shard.search(
        ids[::50], vectors[::50], radii[::50], np.full(40, NO_SCORE), k=5
    )
    scores = vectors[::50] @ vectors.T
    scores[np.arange(40), ids[::50]] = NO_SCORE
    assert hits[:, 2].tolist() == np.sort(scores)[:, :-6:-1].ravel().tolist()
    assert shard.scored < 0.05 * scores.size
