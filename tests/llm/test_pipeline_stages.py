"""Tests for each pipeline stage in isolation on edge-case rows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterflow.llm import jobs
from meterflow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    collect_sorted,
    make_labels_df,
    generate_text,
    make_df_with_conflicting_columns,
)

LONG_TEXT = generate_text(1, 60_000)
# This password is a fake test value.
TEXT_WITH_SECRET = "use password=opensesame here"
ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, f"{LONG_TEXT} more"),
    (5, "Same"),
    (6, "same"),
    (7, TEXT_WITH_SECRET),
    (7, TEXT_WITH_SECRET),
    (8, " "),
    (None, "a text without an id"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a directory with ``ROWS`` as ``documents`` (other columns null) and empty ``labels``."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    ids, texts = zip(*ROWS)
    make_df_with_conflicting_columns(
        spark,
        {
            "doc_id": pa.array(ids),
            "text": pa.array(texts),
            "n_chars": pa.nulls(len(ROWS), pa.int64()),
            **dict.fromkeys(
                ["lang", "source", "piece", "row.text"],
                pa.nulls(len(ROWS), pa.string()),
            ),
        },
    ).write.parquet(str(data_dir / "documents.parquet"))
    make_labels_df(spark, "quality", []).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture
def docs(spark, folder):
    return jobs.read(spark, folder, "documents")


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.filter_quality, [1, 2, 3, 4, 5, 6, 7, 7, 8, None]),
        (corpus_pipeline.drop_exact_copies, [2, 3, 4, 6, 7, 8, None]),
        (corpus_pipeline.drop_near_copies, [1, 3, 5, 7, 7, None]),
    ],
    ids=["quality", "exact copies", "near copies"],
)
def test_filters_leave_retained_rows_unchanged(spark, docs, folder, stage, kept):
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted(result_df) == [rows_by_id[doc_id] for doc_id in kept]


def test_masking_preserves_all_rows(spark, docs, folder):
    masked_df = corpus_pipeline.mask_secrets(spark, docs, folder)
    expected = [
        (doc_id, "use [REDACTED] here" if text == TEXT_WITH_SECRET else text)
        for doc_id, text in ROWS
    ]
    assert masked_df.dtypes == docs.dtypes
    assert [
        (row.doc_id, row.text, row.n_chars) for row in collect_sorted(masked_df)
    ] == [(doc_id, text, len(text or "")) for doc_id, text in expected]


def test_packing_fits_all_tokens_in_fewest_sequences(spark, docs, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    expected_counts = Counter()
    actual_counts = Counter()
    for doc_id, text in ROWS:
        expected_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    for piece in pieces:
        actual_counts[piece.doc_id] += piece.length
    assert actual_counts == expected_counts
    assert len({piece.sequence_id for piece in pieces}) == -(
        -expected_counts.total() // 2048
    )
