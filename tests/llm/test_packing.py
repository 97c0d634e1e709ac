"""Tests for sum-of-squares bin packing: placement rules and lossless round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterflow.llm import packing
from meterflow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = packing.SumOfSquaresPacker(20)
    fill_levels = []

    def sum_of_squares(fills):
        return sum(count**2 for fill, count in Counter(fills).items() if 0 < fill < 20)

    for length in rng.choices(range(1, 21), k=300):
        candidates = [*fill_levels, 0]
        min_cost = min(
            sum_of_squares([*candidates[:i], fill + length, *candidates[i + 1 :]])
            for i, fill in enumerate(candidates)
            if fill + length <= 20
        )
        window, offset = packer.place(length)
        fill_levels += [0] * (window + 1 - len(fill_levels))
        assert offset == fill_levels[window]
        fill_levels[window] += length
        assert sum_of_squares(fill_levels) == min_cost


def test_long_stream_has_low_padding_ratio(spark):
    lengths = random.Random(1).choices(range(1, 1_500), k=20_000)
    pieces = pa.table(
        {"doc_id": range(20_000), "start": [0] * 20_000, "length": lengths}
    )
    sequence_ids_df = (
        packing.place_pieces(spark.createDataFrame(pieces), 1)
        .select("sequence_id")
        .distinct()
    )
    assert sum(lengths) > 0.985 * 2048 * sequence_ids_df.count()


def test_packer_splits_pieces_only_at_max_windows():
    packer = packing.SumOfSquaresPacker(10, max_windows=2)
    assert [list(packer.place_parts(length)) for length in (7, 6, 6, 1)] == [
        [(0, 7, 0, 0)],
        [(0, 6, 1, 0)],
        [(0, 4, 1, 6), (4, 2, 0, 7)],
        [(0, 1, 0, 9)],
    ]
    with pytest.raises(ValueError, match="doesn't fit"):
        list(packer.place_parts(1))


@pytest.mark.parametrize(
    "choices", [[1_100], range(1, 2_049)], ids=["none pair up", "mixed"]
)
def test_splitting_keeps_padding_below_one_sequence_per_stream(spark, choices):
    lengths = random.Random(2).choices(choices, k=900)
    pieces = pa.table({"doc_id": range(900), "start": [0] * 900, "length": lengths})
    placements_df = packing.place_pieces(
        spark.createDataFrame(pieces), 3, max_padding=0
    ).toPandas()
    fill_levels = placements_df.groupby("sequence_id").length.sum()
    assert placements_df.groupby("doc_id").length.sum().tolist() == lengths
    assert fill_levels.max() <= 2048 and (2048 - fill_levels).sum() < 3 * 2048


@pytest.mark.parametrize(
    "max_padding, sequences, cut", [(0.05, 565, True), (0.5, 1_000, False)]
)
def test_pieces_are_split_only_as_needed_to_meet_max_padding(
    spark, max_padding, sequences, cut
):
    pieces_df = spark.range(1_000).selectExpr("id", "0 AS start", "1100 AS length")
    placements_df = packing.place_pieces(
        pieces_df, 1, max_padding=max_padding
    ).toPandas()
    assert (placements_df.sequence_id.nunique(), len(placements_df) > 1_000) == (
        sequences,
        cut,
    )


def test_rejects_out_of_range_max_padding(spark):
    with pytest.raises(ValueError, match="max_padding"):
        packing.place_pieces(spark.range(1), 1, max_padding=1)


def test_documents_with_same_key_are_distributed_across_streams(spark, path):
    docs_df = make_documents_df(
        spark, [generate_text(n, 20) for n in range(200)], [None] * 200
    )
    placements = packing.pack_documents(docs_df, path, docs_per_stream=50).collect()
    assert max(Counter(row.sequence_id % 4 for row in placements).values()) < 80


@pytest.mark.parametrize("max_padding", [None, 0])
def test_sequences_contain_every_token_exactly_once(spark, path, max_padding):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    docs_df = make_documents_df(spark, texts)
    placements_df = packing.pack_documents(
        docs_df, path, capacity=64, max_padding=max_padding
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(placements_df, capacity=64).collect()
    }
    tokens_by_doc = defaultdict(list)
    fill_levels = Counter()
    for piece in sorted(placements_df.collect(), key=lambda row: row.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    for piece in sorted(placements_df.collect(), key=lambda row: row.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        fill_levels[piece.sequence_id] += piece.length
    placements_df.unpersist()

    tokenizer = Tokenizer.from_file(path)
    for key, text in enumerate(texts):
        assert tokens_by_doc[key] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    for key, n_tokens in fill_levels.items():
        assert len(sequences[key].token_ids) == 4 * (
            n_tokens if n_tokens.bit_count() == 1 else 64
        )


@pytest.mark.parametrize("max_padding", [None, 0])
def test_placement_is_independent_of_partitioning_with_null_and_duplicate_keys(
    spark, path, max_padding
):
    docs_df = make_documents_df(
        spark, [generate_text(n, n) for n in range(60)], [None, None, 7, *range(57)]
    )
    pieces_df = packing.tokenize_and_split(docs_df, path, capacity=64)
    place = partial(
        packing.place_pieces, streams=3, capacity=64, max_padding=max_padding
    )
    results = [
        Counter(place(pieces_df.repartition(n_partitions)).collect())
        for n_partitions in (1, 5)
    ]
    assert results[0] == results[1]
    assert sum(row.start == 0 for row in results[0]) == 60
    assert (
        len({(row.sequence_id, row.offset) for row in results[0]}) == results[0].total()
    )


def test_plan_checksums_match_split_pieces_with_null_and_duplicate_keys(spark, path):
    texts = [f"{letter}{' a' * 38}" for letter in "abcdefghijkk"]
    keys = [None] * 6 + [7] * 6
    rows = packing.plan_packing(
        make_documents_df(spark, texts, keys), path, capacity=64, max_padding=0
    ).collect()
    encoded = [[*ids.ids, 1] for ids in Tokenizer.from_file(path).encode_batch(texts)]
    assert len(rows) > len(texts) and sum(row.length for row in rows) == sum(
        map(len, encoded)
    )
    first_piece_sources = []
    for row in rows:
        sources = [
            (key, text)
            for key, text, ids in zip(keys, texts, encoded)
            if key == row.doc_id
            and zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4"))
            == row.ids_crc32
        ]
        assert sources
        first_piece_sources += sources[:1] * (row.start == 0)
    assert Counter(first_piece_sources) == Counter(zip(keys, texts))


def test_empty_input_returns_no_pieces(spark, path):
    assert packing.pack_documents(make_documents_df(spark, []), path).collect() == []
