"""Tests for both exact deduplication code paths against a dictionary-based reference."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from meterflow.llm import exact_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "Ä",
    "ä",
    generate_text(0, 100_000),
    generate_text(0, 100_000).upper(),
    generate_text(0, 100_000) + ".",
    *(["Hot", "hot", f"rare {n // 12}", f"single {n}"][n % 4] for n in range(600)),
    "twice",
    "twice",
    "keyless",
    "hot",
]
IDS = [*range(len(TEXTS) - 4), 9_000, 9_000, None, None]


def groups() -> dict[str, list]:
    keys_by_digest = defaultdict(list)
    for key, text in zip(IDS, TEXTS):
        keys_by_digest[
            hashlib.sha256((text or "").encode().lower()).hexdigest()
        ].append(key)
    return keys_by_digest


def winner(keys):
    return max((key for key in keys if key is not None), default=None)


@pytest.mark.parametrize("counters", [8, exact_dedup.SKETCH_COUNTERS])
def test_find_duplicates_assigns_keep_id_to_every_row(spark, counters):
    result_df = exact_dedup.find_duplicates(
        make_documents_df(spark, TEXTS, IDS), counters=counters
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (key, winner(keys), len(keys), key == winner(keys), digest)
        for digest, keys in groups().items()
        for key in keys
    )


@pytest.mark.parametrize("counters", [8, exact_dedup.SKETCH_COUNTERS])
def test_drop_duplicates_keeps_one_full_row_per_text(spark, counters):
    docs_df = make_documents_df(spark, TEXTS, IDS)
    deduplicated_df = exact_dedup.drop_duplicates(docs_df, counters=counters)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        map(winner, groups().values())
    )
    assert (
        "Python" not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_small_sketch_finds_heavy_hitter_with_exact_count(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    digests_df = spark.range(30_000).withColumn("digest", exact_dedup.text_digest(text))
    heavy_hitters = exact_dedup.find_heavy_hitters(digests_df, counters=32).collect()
    assert [(row.keep_id, row.group_size) for row in heavy_hitters] == [
        (29_997, 10_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_duplicates(make_documents_df(spark, [])).collect() == []
    assert exact_dedup.drop_duplicates(make_documents_df(spark, [])).collect() == []
