"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from meterflow.llm.components import find_connected_components
from meterflow.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from meterflow.llm.minhash import JaccardSettings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(mutate_text(generate_text(1, 120), seed, seed % 5) for seed in range(90)),
    *(f"{generate_text(2, 80)} {generate_text(100 + seed, 30)}" for seed in range(40)),
    *(numbered(1_000 + 4 * step, 1_050 + 4 * step) for step in range(40, 0, -1)),
    numbered(0, 12),
    numbered(0, 14),
    numbered(100, 111),
    numbered(100, 113),
    "la " * 9,
    "LA " * 40,
    generate_text(3, 30_000),
    mutate_text(generate_text(3, 30_000), 0, 300),
    generate_text(3, 15_000) + generate_text(4, 15_000),
]


def brute_force_jaccard(texts):
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for tokens in tokenized_texts
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(cluster_ids, link_counts))


@pytest.mark.parametrize(
    "block_rows", [512, 12], ids=["whole buckets", "tiled buckets"]
)
def test_clusters_and_link_counts_match_brute_force(spark, block_rows):
    rows = collect_sorted(
        cluster_near_duplicates(make_documents_df(spark, TEXTS), block_rows=block_rows)
    )
    assert [(row.class_id, row.n_links) for row in rows] == brute_force_jaccard(TEXTS)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def test_clusters_match_brute_force_without_link_counting(spark):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, TEXTS), count_links=False, block_rows=1
    )
    assert [row.class_id for row in collect_sorted(clusters_df)] == [
        cluster_id for cluster_id, _ in brute_force_jaccard(TEXTS)
    ]


def test_keeps_one_document_per_cluster_and_rows_with_null_keys(spark):
    text = generate_text(1, 200)
    texts = [
        text,
        mutate_text(text, 1, 1),
        mutate_text(text, 1, 1),
        text,
        None,
        "",
        generate_text(2, 50),
    ]
    docs_df = make_documents_df(spark, texts, [5, 8, 8, None, 1, 2, 3])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == [1, 3, 5, None]


def test_bayesian_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    settings = JaccardSettings()
    pairs = np.arange(1_000).reshape(-1, 2).T
    hash_pool = np.random.default_rng(0).integers(0, 2**64, (500, 180), np.uint64)

    def count_retained_pairs(shift):
        hashes = np.hstack(
            [hash_pool[:, :90], hash_pool[:, shift : shift + 90]]
        ).ravel()
        return settings.plausible(
            settings.sign(hashes, 90 * np.arange(1_001)), pairs
        ).shape[1]

    assert (count_retained_pairs(10), count_retained_pairs(40)) == (500, 0)


def test_finds_connected_components_in_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
