"""Tests for the toxicity and quality models: numerical correctness, held-out accuracy, edge cases."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from meterflow.llm import quality, toxicity
from meterflow.llm.boosting import BoostingSettings, fit_boosted_trees
from meterflow.llm.crf import LinearChainCRF, SequenceBatch
from meterflow.llm.samples import sample_by_hash, sample_training_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    make_labels_df,
    generate_text,
)

# Synthetic insults and word corruptions for generating toxic and low-quality text.
INSULTS = ["zorgle", "Blargh", "grümpf"]
WORD_CORRUPTERS = [
    lambda word: f"{word}###",
    lambda word: f"{word.upper()}!!",
    lambda word: "buy",
]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    return " ".join(
        map(WORD_CORRUPTERS[seed % 3], generate_text(seed, 20 + seed).split())
    )


def test_forward_backward_matches_brute_force_enumeration():
    weights = np.random.default_rng(0).normal(0, 2, 12)
    batch = SequenceBatch(np.array([0, 7, 7, 8, 12]), np.arange(12), np.arange(12))
    tag_sequences = np.array(list(product((0, 1), repeat=12)))
    pair_counts = (
        tag_sequences[:, 1:] * tag_sequences[:, :-1] * batch.linked()[1:-1]
    ).sum(axis=1)
    potentials = np.exp(tag_sequences @ (weights - 1) + 1.5 * pair_counts)
    marginals, expected_pairs, log_partition = LinearChainCRF(
        -1, 1.5, weights
    ).forward_backward(batch)
    assert marginals == pytest.approx(potentials @ tag_sequences / potentials.sum())
    assert (expected_pairs, log_partition) == pytest.approx(
        (potentials @ pair_counts / potentials.sum(), np.log(potentials.sum()))
    )


def test_fit_from_spans_learns_toxic_phrases_of_non_toxic_words():
    texts = [
        f"{generate_text(n, 9)} {['rotten egg', 'rotten log', 'an egg'][n % 3]}"
        for n in range(150)
    ]
    spans = [
        [(len(text) - 10, len(text))] * (n % 3 == 0) for n, text in enumerate(texts)
    ]
    _, predicted_spans = toxicity.fit_from_spans(texts, spans).score(
        pa.array(["é ROTTEN egg", "egg or rotten"])
    )
    assert predicted_spans.to_pylist() == [[{"start": 2, "end": 12}], []]


def test_detects_toxic_documents_and_spans_in_held_out_data(spark):
    labels = [int(n % 5 == 0) for n in range(400)]
    texts = [
        generate_toxic_text(n) if label else generate_text(n, 60)
        for n, label in enumerate(labels)
    ]
    long_text = generate_text(999, 120_000)
    texts += [f"İ😀 {long_text} ZORGLE and blargh", long_text, *EDGE_CASE_TEXTS]
    docs_df = make_documents_df(spark, texts)
    model = toxicity.fit_toxicity_model(
        docs_df, make_labels_df(spark, "toxic", labels[:300])
    )
    rows = collect_sorted(toxicity.score_toxicity(docs_df, model))
    assert [row.predicted for row in rows] == [
        *labels,
        1,
        0,
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert [texts[400][start:end] for start, end in rows[400].toxic_spans] == [
        "ZORGLE",
        "blargh",
    ]


def test_hot_key_does_not_dominate_training_sample(spark):
    labels = [int(n % 5 == 0) for n in range(300)]
    texts = [
        generate_toxic_text(n) if label else generate_text(n, 60)
        for n, label in enumerate(labels)
    ]
    min_hash_id = spark.range(300).orderBy(xxhash64("id")).first().id
    ids = [*range(300), *[min_hash_id] * 2_000]
    docs_df = make_documents_df(spark, [texts[n] for n in ids], ids)
    model = toxicity.fit_toxicity_model(
        docs_df, make_labels_df(spark, "toxic", labels), max_bytes=200_000
    )
    scores, _ = model.score(
        pa.array([generate_toxic_text(999), generate_text(999, 60)])
    )
    assert scores[0] >= 0.3 > scores[1]


def test_boosted_trees_learn_interaction_and_match_per_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((samples[:, 0] > 0.3) & (samples[:, 1] < 0)) | (samples[:, 2] > 1)
    model = fit_boosted_trees(samples[:2_000], labels[:2_000], BoostingSettings())
    assert ((model.predict(samples[2_000:]) > 0.5) == labels[2_000:]).mean() > 0.97

    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert model.predict(samples[:1]) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_filters_only_low_quality_documents_in_held_out_data(spark):
    labels = [int(n % 4 > 0) for n in range(400)]
    texts = [
        generate_text(n, 20 + n) if label else generate_low_quality_text(n)
        for n, label in enumerate(labels)
    ]
    docs_df = make_documents_df(
        spark, [*texts, generate_text(0, 120_000), *EDGE_CASE_TEXTS]
    )
    train_labels_df = make_labels_df(
        spark,
        "quality",
        [None if n % 5 == 0 else label for n, label in enumerate(labels)],
    )
    model = quality.fit_quality_model(docs_df, train_labels_df)
    rows = collect_sorted(quality.score_quality(docs_df, model))
    assert [row.predicted for row in rows[:401]] == [*labels, 1]
    assert (
        all(0 <= row.score <= 1 for row in rows) and rows[401].score == rows[402].score
    )
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted(filtered_df)] == [
        row.doc_id for row in rows if row.predicted
    ]


def test_sample_by_hash_returns_rows_with_smallest_hashes(spark):
    df = spark.range(50_000)
    expected = df.orderBy(xxhash64("id")).take(30)
    assert sample_by_hash(df, 30, 50_000).drop("draw").collect() == expected


def test_training_sample_is_bounded_and_handles_invalid_or_conflicting_labels(spark):
    docs_df = make_documents_df(spark, [None, "b", "c", "d", "e"], [0, 1, 2, 3, None])
    labels = [(0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (9, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    samples = [
        sample_training_examples(docs_df, labels, "toxic", n, key="doc_id", text="text")
        for n in (9, 1)
    ]
    assert sorted((row.text, row.label) for row in samples[0].collect()) == [
        ("", 1),
        ("b", 1),
    ]
    assert samples[1].count() == 1


@pytest.mark.parametrize(
    "texts", [[], [None, "some text"]], ids=["no documents", "no labels"]
)
def test_models_accept_all_documents_without_training_examples(spark, texts):
    docs_df = make_documents_df(spark, texts)
    toxicity_model = toxicity.fit_toxicity_model(
        docs_df, make_labels_df(spark, "toxic", [])
    )
    quality_model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, "quality", [])
    )
    assert [
        row.predicted
        for row in toxicity.score_toxicity(docs_df, toxicity_model).collect()
    ] == [0] * len(texts)
    assert [
        row.predicted for row in quality.score_quality(docs_df, quality_model).collect()
    ] == [1] * len(texts)
