"""Integration tests for the corpus jobs and pipeline on the supplied tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterflow.llm import jobs, statements
from meterflow.llm.__main__ import main
from meterflow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text
from tests.llm.test_jaccard_join import brute_force_jaccard as all_pairs
from tests.llm.test_secret_scans import HEX
from tests.llm.test_secret_scans import brute_force as plain_scan


@pytest.fixture(scope="module")
def tables(supplied_tables):
    return supplied_tables("sf0.01")


def column(data_dir, table_name, column_name, key="doc_id"):
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by(key)[column_name]
        .to_pylist()
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_duplicates, statements.EXACT_DUPLICATES),
        (jobs.nearest_embeddings, statements.NEAREST_EMBEDDINGS),
    ],
    ids=["exact duplicates", "nearest embeddings"],
)
def test_jobs_match_reference_sql(spark, tables, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
    expected = connection.sql(statement)
    actual_df = job(spark, tables)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")]
)
def test_classifiers_meet_per_class_accuracy_on_holdout(spark, tables, job, label):
    holdout_df = (
        job(spark, tables)
        .where("held_out")
        .join(jobs.read(spark, tables, "labels"), "doc_id")
    )
    holdout_df = holdout_df.select(label, "predicted").toPandas()
    assert (holdout_df[label] == holdout_df.predicted).groupby(
        holdout_df[label]
    ).mean().min() >= 0.9


def test_secret_findings_report_spans_hashes_and_counts(spark, tables):
    rows = collect_sorted(jobs.secret_findings(spark, tables))
    for row, findings in zip(
        rows, map(plain_scan, column(tables, "documents", "text")), strict=True
    ):
        spans = ",".join(":".join(map(str, span)) for span in findings)
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert row.n_assign + row.n_access + row.n_hex == len(findings)


def test_near_duplicate_classes_match_brute_force(spark, supplied_tables):
    data_dir = supplied_tables("sf0.001")
    rows = collect_sorted(jobs.near_duplicate_classes(spark, data_dir))
    assert [(row.class_id, row.n_links) for row in rows] == all_pairs(
        column(data_dir, "documents", "text")
    )


def test_page_main_texts_match_article_content(spark, tables):
    def extract_article(page):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = collect_sorted(jobs.page_main_texts(spark, tables), "page_id")
    assert [row.text for row in rows] == list(
        map(extract_article, column(tables, "pages", "html", "page_id"))
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(n, 100) for n in range(60)]
    # Synthetic texts, deliberately corrupted for this test.
    noisy_texts = [text.replace(" ", "### ") for text in clean_texts[:20]]
    edge_cases = [
        clean_texts[0].title(),
        clean_texts[1] + " more",
        f"{generate_text(77, 100)} {HEX}",
        generate_text(78, 9_000),
        None,
    ]
    labels = pa.table({"doc_id": range(85), "quality": [1] * 60 + [0] * 20 + [1] * 5})
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs_df, rows_by_stage = (
        make_documents_df(
            spark,
            [*clean_texts, *noisy_texts, *edge_cases, clean_texts[5]],
            [*range(85), 5],
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = [
            row for row in collect_sorted(docs_df) if row.doc_id != 84
        ]

    ids = {name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()}
    assert ids["quality"] == sorted([*range(60), 5, 80, 81, 82, 83])
    assert ids["exact_dedup"] == [*range(1, 60), 80, 81, 82, 83]
    assert (
        ids["near_dedup"]
        == ids["secrets"]
        == sorted(set(ids["packing"]))
        == [*range(1, 60), 80, 82, 83]
    )
    masked_row = rows_by_stage["secrets"][-2]
    assert (masked_row.text, masked_row.n_chars) == (
        f"{generate_text(77, 100)} [REDACTED]",
        len(masked_row.text),
    )


def test_pipeline_handles_empty_tables(spark, tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{tables}/{name}").slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_token_jobs_match_reference_tokenizer_and_source_texts(
    spark, supplied_tables, tmp_path
):
    data_dir = supplied_tables("sf0.001")
    texts = column(data_dir, "documents", "text")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    token_ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    main(["document_token_counts", "--data", data_dir, "--output", str(tmp_path)])
    counts = collect_sorted(spark.read.parquet(str(tmp_path / "document_token_counts")))
    assert [row[2:] for row in counts] == [
        (len(row), len(row) > 1024) for row in token_ids
    ]

    for piece in jobs.packed_pieces(spark, data_dir).collect():
        expected_ids = [*token_ids[piece.doc_id], 1][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))

    decoded_hashes = [
        row.decoded_sha256
        for row in collect_sorted(jobs.byte_pair_round_trip(spark, data_dir))
    ]
    assert decoded_hashes == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]
