"""Small test corpora and DataFrame builders. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "same",
    "same",
    "SAME",
    "it's I'LL we'll 'tis ''s",
    "x  \n  y 　z\xa0",
    "Ünïcödé ÄÖÜ İß 中文没有空格 😀😀 \U0001e4d0\U00011db0",
    "\x00\x1c tab\there 12 345٣",
    "one<|endoftext|>two <|endoftext|><|endoftext|>'s <|endof",
    "text|>",
    "a" * 3_000,
]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "score",
    "predicted",
    "n_tokens",
    "token_ids",
    "digest",
    "blob",
    "place",
    "start",
    "length",
    "kept",
    "keep_id",
    "variant",
    "label",
    "secrets",
    "sequence_id",
    "page",
    "vector",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, weighted towards short words."""
    rng = random.Random(seed)
    syllables = "an er in on re th ea ou ti st ble ing".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3))))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents_df(
    spark, texts: Sequence[str | None], ids: Sequence[int | None] | None = None
):
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and null conflicting columns."""
    return make_df_with_conflicting_columns(
        spark,
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        },
    )


def make_df_with_conflicting_columns(spark, columns: dict[str, pa.Array]):
    """Build a three-partition DataFrame with ``columns`` and all-null ``CONFLICTING_COLUMNS``."""
    nulls = pa.nulls(len(next(iter(columns.values()))), pa.string())
    return spark.createDataFrame(
        pa.table(dict.fromkeys(CONFLICTING_COLUMNS, nulls) | columns)
    ).repartition(3)


def make_labels_df(spark, label_column: str, labels: Sequence[int | None]):
    """Build a DataFrame of labels with sequential document IDs starting at 0."""
    ids = pa.array(range(len(labels)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, label_column: pa.array(labels, pa.int32())})
    )


def collect_sorted(df, key: str = "doc_id") -> list:
    """Collect the rows and sort them by ``key``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
