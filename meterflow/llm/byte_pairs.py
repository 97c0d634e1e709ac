"""Encode text as byte-level BPE token ids, decode it, and apply edits to encoded text.

Token ids are stored as BINARY, four little-endian bytes each, the format training loaders expect.
All operators work row by row without a shuffle: duplicate rows produce duplicate results and empty
input produces empty output. Null text and null token ids are treated as empty. Other columns pass
through, except that an existing column with the same name as an output column is overwritten.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, octet_length

from meterflow.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
)
from meterflow.llm.prefix_bpe import MergeTable
from meterflow.llm.pretokens import TOKEN_ID_DTYPE, PretokenCache, Pretokenizer
from meterflow.llm.texts import TextBatch
from meterflow.llm.vocabularies import read_ranks
from meterflow.llm.workers import CachedBroadcast, sanitize_text, with_computed_columns

# There is always a pre-token boundary between these two bytes, regardless of context.
_SAFE_BOUNDARY = re.compile(rb"[!-~][ \n]")
_LAST_SAFE_BOUNDARY = re.compile(rb".*" + _SAFE_BOUNDARY.pattern, re.DOTALL)


class Codec:
    """Batch BPE encoder and decoder that uses the merge ranks in a ``.tiktoken`` file."""

    def __init__(self, ranks_path: str) -> None:
        tokens = read_ranks(ranks_path)
        self._splitter = Pretokenizer()
        self._cache = PretokenCache(MergeTable(tokens).encode_pieces)
        self._bytes, offsets = flatten_bytes(pa.array(tokens, pa.binary()))
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return to_binary_array(
            *self._cache.encode(self._splitter.split(TextBatch(texts)))
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        raw, offsets = flatten_bytes(packed)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any() or (
            raw.view(TOKEN_ID_DTYPE) >= len(self._starts)
        ).any():
            raise ValueError("these aren't ids of this vocabulary")
        ids = raw.view(TOKEN_ID_DTYPE).astype(np.int64)
        lengths = self._lengths.take(ids)
        data = self._bytes.take(concat_ranges(self._starts.take(ids), lengths))
        return to_binary_array(
            data, lengths_to_offsets(lengths)[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    def splice(
        self, packed: bytes, start: int | None, end: int | None, replacement: str
    ) -> bytes:
        """Apply a text edit, re-encoding only the span between the nearest safe boundaries."""
        ids = np.frombuffer(packed, TOKEN_ID_DTYPE)
        data = self.decode(pa.array([packed], pa.binary()))[0].as_py()
        text = data.decode()
        start = len(text) if start is None else max(start, 0)
        end = start if end is None else max(end, start)
        start = len(text[:start].encode())
        end = len(text[:end].encode())
        prev_match = _LAST_SAFE_BOUNDARY.match(data, 0, start)
        next_match = _SAFE_BOUNDARY.search(data, end)
        left = prev_match.end() - 1 if prev_match else 0
        right = next_match.end() - 1 if next_match else len(data)
        edited_span = data[left:start] + replacement.encode() + data[end:right]
        token_start, token_end = np.searchsorted(
            lengths_to_offsets(self._lengths[ids]), [left, right]
        )
        encoded_span = self.encode(pa.array([edited_span], pa.binary()))[0].as_py()
        return ids[:token_start].tobytes() + encoded_span + ids[token_end:].tobytes()


def encode(docs: DataFrame, ranks_path: str, *, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, the encoding of each full text, matching tiktoken without special tokens."""
    codec = Codec(ranks_path)
    texts = sanitize_text(text_col)
    return with_computed_columns(
        docs, texts, "token_ids binary", lambda batch: [codec.encode(batch)]
    )


def decode(df: DataFrame, ranks_path: str, *, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. Truncated ids may yield invalid UTF-8.

    An out-of-vocabulary id fails the job, since it means the wrong ranks file was given.
    """
    codec = Codec(ranks_path)
    return with_computed_columns(
        df, ids_col, "decoded binary", lambda packed: [codec.decode(packed)]
    )


def round_trip(
    docs: DataFrame, ranks_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass through the Python worker."""
    codec = Codec(ranks_path)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        "token_ids binary, decoded binary",
        encode_and_decode,
    )


def apply_text_edit(
    df: DataFrame,
    ranks_path: str,
    replacement: Column,
    start: Column | None = None,
    end: Column | None = None,
    *,
    ids_col: str = "token_ids",
) -> DataFrame:
    """Replace code points ``[start, end)`` of the text encoded in ``ids_col`` with ``replacement``.

    The result is identical to encoding the edited text. Omit ``start`` to append, or ``end`` to
    insert. Out-of-range positions are clamped to the bounds of the text.
    """
    codec = CachedBroadcast(df.sparkSession, Codec(ranks_path))

    def splice_batch(
        packed: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        columns = packed.fill_null(b""), starts, ends, replacements.fill_null("")
        edits = zip(*(column.to_pylist() for column in columns))
        return pa.array([codec.get().splice(*edit) for edit in edits], pa.binary())

    bounds = [lit(bound).cast("long") for bound in (start, end)]
    return df.withColumn(
        ids_col,
        arrow_udf(splice_batch, "binary")(ids_col, *bounds, replacement.cast("string")),
    )


def count_token_ids(ids_col: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(ids_col) / TOKEN_ID_DTYPE.itemsize).cast("long")
