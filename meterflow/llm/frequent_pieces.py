"""Find the most frequent pre-tokens in a corpus without a shuffle.

Each task reduces its texts to one Misra-Gries summary of bounded size. The summaries are
materialized and merged by tree reduction. Counts are stored in arrays with three rows: the low and
high halves of each pre-token's key, and its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.arrays import splitmix64
from meterflow.llm.pretokens import Pretokenizer
from meterflow.llm.texts import KEY_BYTES, TextBatch
from meterflow.llm.workers import CachedBroadcast, iter_chunks, sanitize_text
from meterflow.sources.scratch import materialize

_SUMMARY_SCHEMA = "summary binary"


def find_frequent_pretokens(
    docs: DataFrame,
    pretokenizer: Pretokenizer,
    size: int,
    *,
    text: str = "text",
    fan_in: int = 64,
) -> list[bytes]:
    """Return up to ``size`` pre-tokens, including all with a relative frequency above ``1 / size``.

    Pre-tokens longer than ``KEY_BYTES`` bytes are excluded. Null texts and empty inputs yield none.
    """
    broadcast = CachedBroadcast(docs.sparkSession, pretokenizer)

    def iter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch.column(0))
        ):
            pretokens = broadcast.get().split(TextBatch(chunk))
            low, high = pretokens.only(pretokens.lengths <= KEY_BYTES).keys()
            yield np.stack([low, high, np.ones_like(low)])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_summary(_build_summary(iter_counts(batches), size))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_summary(_build_summary(_deserialize_summaries(batches), size))

    summaries = materialize(
        docs.select(sanitize_text(text)).mapInArrow(summarize, _SUMMARY_SCHEMA),
        "summaries",
    )
    n_tasks = summaries.count()
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / max(fan_in, 2))
        summaries = materialize(
            summaries.coalesce(n_tasks).mapInArrow(merge, _SUMMARY_SCHEMA), "summaries"
        )
    keys = _build_summary(
        _deserialize_summaries(summaries.toArrow().to_batches()), size
    )[:2].T.astype("<u8")
    return [key[: key[KEY_BYTES]] for key in map(np.ndarray.tobytes, keys)]


def _build_summary(partial_counts: Iterable[np.ndarray], size: int) -> np.ndarray:
    buffer = [np.zeros((3, 0), np.uint64)]
    n_pending = 0
    for counts in partial_counts:
        buffer.append(counts)
        n_pending += counts.shape[1]
        if n_pending > 8 * size:
            buffer = [_merge_and_prune_counts(buffer, size)]
            n_pending = 0
    return _merge_and_prune_counts(buffer, size)


def _merge_and_prune_counts(partial_counts: list[np.ndarray], size: int) -> np.ndarray:
    """Sum counts by key, then decrement them all until at most ``size`` remain positive."""
    low, high, counts = np.concatenate(partial_counts, axis=1)
    codes, unique_hashes = pd.factorize(splitmix64(low) + high)
    totals = np.bincount(codes, counts, len(unique_hashes))
    if len(totals) > size:
        totals -= np.partition(totals, -size - 1)[-size - 1]
    indices = np.empty(len(unique_hashes), np.int64)
    indices[codes] = np.arange(len(codes))
    mask = totals > 0
    return np.stack(
        [low[indices[mask]], high[indices[mask]], totals[mask].astype(np.uint64)]
    )


def _serialize_summary(summary: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"summary": pa.array([summary.astype("<u8").tobytes()], pa.binary())}
    )


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for serialized in batch.column(0):
            yield np.frombuffer(serialized.as_py(), "<u8").reshape(3, -1)
