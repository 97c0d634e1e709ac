"""Exact token counts using a two-tier map-side lookup.

A text's count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a broadcast
table of token counts; the rest are tokenized once per worker and cached there. No shuffle is
required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.arrays import reduce_rows
from meterflow.llm.frequent_pieces import find_frequent_pretokens
from meterflow.llm.key_table import MISSING, KeyHashTable
from meterflow.llm.pretokens import PretokenCache
from meterflow.llm.texts import Spans, TextBatch
from meterflow.llm.vocabularies import ByteLevelTokenizer
from meterflow.llm.workers import sanitize_text, with_computed_columns


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    frequent: KeyHashTable | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed over each full text.

    ``tokenizer_path`` points to a byte-level BPE ``tokenizer.json``. ``frequent`` is the first-tier
    lookup table, built by ``build_token_count_table`` with the same tokenizer. Which pre-tokens it
    contains does not affect the counts.

    Null or empty text counts as 0. Rows are counted independently, including duplicates, and empty
    input returns no rows. Other columns pass through; existing output columns are overwritten.
    """
    tokenizer = ByteLevelTokenizer(tokenizer_path)
    if frequent is None:
        frequent = build_token_count_table(docs, tokenizer, text=text)
    cache = PretokenCache(tokenizer.encode_pieces)

    def count(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBatch(chunk)
        pretokens = tokenizer.splitter.split(texts)
        low, high = pretokens.keys()
        token_counts = frequent.lookup(low, high)
        misses = np.flatnonzero(token_counts == MISSING)
        token_counts[misses] = cache.lengths(
            pretokens, misses, low[misses], high[misses]
        )
        return np.diff(texts.offsets), reduce_rows(
            np.add, token_counts, pretokens.offsets
        )

    return with_computed_columns(
        docs, sanitize_text(text), "n_bytes long, n_tokens long", count
    )


def build_token_count_table(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    *,
    text: str = "text",
    size: int = 32_768,
) -> KeyHashTable:
    """Build a token count lookup table for up to ``size`` frequent pre-tokens (1.3 MB by default).

    This requires a full scan of ``docs``. Reuse the table for similar texts to skip that scan.
    """
    frequent = find_frequent_pretokens(docs, tokenizer.splitter, size, text=text)
    batch = TextBatch(pa.array(frequent, pa.binary()))
    pretokens = Spans(batch, batch.offsets[:-1], batch.offsets[1:])
    return KeyHashTable.of(*pretokens.keys(), tokenizer.encode_pieces(frequent)[1])
