"""Tests for pre-tokenization, token counts and byte-pair encoding against reference tokenizers."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from meterflow.llm import byte_pairs
from meterflow.llm.frequent_pieces import find_frequent_pretokens
from meterflow.llm.key_table import MISSING, KeyHashTable
from meterflow.llm.prefix_bpe import MergeTable, PrefixTable
from meterflow.llm.pretokens import SPLIT_PATTERN, PretokenCache
from meterflow.llm.texts import DIGIT, LETTER, SPACE, TextBatch, character_classes
from meterflow.llm.token_counts import count_tokens, build_token_count_table
from meterflow.llm.vocabularies import (
    ByteLevelTokenizer,
    read_ranks,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 200), generate_text(2, 150_000)]
FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "\n",
    "　",
    "\xa0",
    "é",
    "1",
    "!",
    "aa",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def json_path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def by_tokenizers(json_path):
    tokenizer = Tokenizer.from_file(json_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def merges(ranks_path):
    return MergeTable(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def by_tiktoken(merges):
    encoding = make_encoding(SPLIT_PATTERN, merges.ranks)
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def codec(ranks_path):
    return byte_pairs.Codec(ranks_path)


@pytest.fixture(scope="module")
def tokenizer(json_path):
    return ByteLevelTokenizer(json_path)


def make_encoding(pattern, ranks):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def unpacked(ids) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    "kind, pattern", [(LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    encoding = make_encoding(pattern, {bytes([byte]): byte for byte in range(256)})
    matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert np.flatnonzero(character_classes() == kind).tolist() == list(
        map(ord, matched_chars)
    )


def test_full_hash_table_finds_only_inserted_keys():
    low = np.arange(2_000, dtype=np.uint64) % 50
    high = np.arange(2_000, dtype=np.uint64) // 50
    table = KeyHashTable.of(low[:1_024], high[:1_024], np.arange(1_024))
    assert table.lookup(low, high).tolist() == [*range(1_024), *[MISSING] * 976]


@settings(deadline=None, max_examples=150)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_encoding_matches_reference_tokenizers_on_arbitrary_text(
    tokenizer, codec, by_tokenizers, by_tiktoken, texts
):
    text_array = pa.array(texts, pa.string())
    small_cache = PretokenCache(tokenizer.encode_pieces, capacity=4)
    for _ in range(2):
        ids, offsets = small_cache.encode(
            tokenizer.splitter.split(TextBatch(text_array))
        )
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(by_tokenizers, texts))
    assert list(map(unpacked, codec.encode(text_array).to_pylist())) == list(
        map(by_tiktoken, texts)
    )


@pytest.mark.parametrize(
    "frequent", [None, KeyHashTable(0)], ids=["both tiers", "cache only"]
)
def test_token_counts_match_reference_without_shuffle(
    spark, json_path, by_tokenizers, frequent
):
    counts_df = count_tokens(
        make_documents_df(spark, TEXTS), json_path, frequent=frequent
    )
    assert [(row.n_bytes, row.n_tokens) for row in collect_sorted(counts_df)] == [
        (len((text or "").encode()), len(by_tokenizers(text))) for text in TEXTS
    ]
    simple_counts_df = count_tokens(
        spark.range(3).selectExpr("'a b' AS text"), json_path, frequent=frequent
    )
    assert (
        "Exchange"
        not in simple_counts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_finds_frequent_pretokens_regardless_of_position(spark, tokenizer):
    texts = [
        None,
        *(generate_text(seed, 20) for seed in range(2_500)),
        " latecomers" * 3_000,
    ]
    counts = Counter(tokenizer.splitter.split(TextBatch(pa.array(texts))).contents())
    heavy_hitters = {
        pretoken for pretoken, count in counts.items() if count > counts.total() / 50
    }
    actual = find_frequent_pretokens(
        make_documents_df(spark, texts), tokenizer.splitter, 50, fan_in=2
    )
    assert b" latecomers" in heavy_hitters and heavy_hitters <= set(actual) <= set(
        counts
    )
    assert len(set(actual)) == len(actual) <= 50


def test_token_count_table_stores_exact_counts(spark, tokenizer, by_tokenizers):
    table = build_token_count_table(
        make_documents_df(spark, [" the zqxjkv"] * 5), tokenizer
    )
    pretokens = tokenizer.splitter.split(TextBatch(pa.array([" the zqxjkv other"])))
    assert table.lookup(*pretokens.keys()).tolist() == [
        1,
        len(by_tokenizers(" zqxjkv")),
        MISSING,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_prefix_table_matches_tiktoken_for_every_prefix(merges):
    reference = make_encoding(r"(?s).+", merges.ranks)
    table = PrefixTable(merges)
    word = "aaaaaaaunbelievablenessesthethethe"
    for end, letter in enumerate(word, 1):
        previous_last_tokens = list(table.last)
        table.append(letter.encode())
        assert table.last[:-1] == previous_last_tokens
        assert table.ids() == reference.encode_ordinary(word[:end])
    table.rewrite(b"aaaaaaaunbearable")
    assert table.ids() == reference.encode_ordinary("aaaaaaaunbearable")


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks_path, by_tiktoken):
    docs_df = make_documents_df(spark, TEXTS)
    two_step_df = byte_pairs.decode(byte_pairs.encode(docs_df, ranks_path), ranks_path)
    for rows in (
        collect_sorted(two_step_df),
        collect_sorted(byte_pairs.round_trip(docs_df, ranks_path)),
    ):
        assert [unpacked(row.token_ids) for row in rows] == list(
            map(by_tiktoken, TEXTS)
        )
        assert [row.decoded.decode() for row in rows] == [text or "" for text in TEXTS]


def test_decode_treats_null_as_empty_and_rejects_out_of_vocabulary_ids(codec):
    assert codec.decode(pa.array([None], pa.binary())).to_pylist() == [b""]
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(pa.array([b"\xff" * 4]))


def test_edits_and_appends_match_full_reencoding(spark, ranks_path, by_tiktoken):
    rng = random.Random(3)
    edits = [(None, None, None, None), ("abc", -5, 99, "x")]
    for _ in range(400):
        text = "".join(rng.choices(FRAGMENTS + [" the", " word"], k=20))
        start = rng.choice([None, rng.randrange(len(text))])
        edits.append(
            (
                text,
                start,
                start and start + rng.randrange(4),
                rng.choice([*FRAGMENTS, ""]),
            )
        )
    edits_df = spark.createDataFrame(
        edits, "text string, start int, end int, insert string"
    )
    encoded_df = byte_pairs.encode(edits_df.coalesce(1), ranks_path)
    for row in byte_pairs.apply_text_edit(
        encoded_df, ranks_path, *map(col, ("insert", "start", "end"))
    ).collect():
        text = row.text or ""
        start, end = (
            len(text) if pos is None else max(pos, 0) for pos in (row.start, row.end)
        )
        assert unpacked(row.token_ids) == by_tiktoken(
            text[:start] + (row.insert or "") + text[end:]
        )


def test_invalid_utf8_is_read_as_replacement_characters(spark, ranks_path):
    # Synthetic text, deliberately corrupted with an invalid UTF-8 byte.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        byte_pairs.round_trip(invalid_df, ranks_path).first().decoded.decode()
        == "a\ufffdb"
    )


def test_empty_input_returns_no_rows(spark, json_path, ranks_path):
    empty_df = make_documents_df(spark, [])
    assert count_tokens(empty_df, json_path).collect() == []
    assert byte_pairs.round_trip(empty_df, ranks_path).collect() == []
