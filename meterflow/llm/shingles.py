"""Word shingles (n-grams). A text shorter than the shingle size produces a single shingle."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from meterflow.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
    concat_ranges,
)
from meterflow.llm.texts import SPACE, Spans, TextBatch


def split_words(texts: pa.Array, char_classes: np.ndarray) -> Spans:
    """Lowercase the texts and split them on whitespace."""
    lowered = TextBatch(texts, lower=True)
    return lowered.runs(lowered.classes(char_classes) != SPACE)


def hash_shingles(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's 64-bit hash in order, including duplicates, and per-text offsets."""
    padded, starts, offsets = _pad_texts(words.hashes(), words.offsets, size)
    hashes = padded[: len(padded) - size + 1].copy()
    for step in range(1, size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[step : step + len(hashes)]
    return splitmix64(hashes[starts]), offsets


def assign_shingle_ids(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but return collision-free ids, comparable only within ``words``."""
    word_bytes = words.texts.data[concat_ranges(words.starts, words.lengths)]
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(words.lengths)
    ).dictionary_encode()
    vocab_size = len(encoded.dictionary) + 1
    padded, starts, offsets = _pad_texts(
        encoded.indices.to_numpy() + 1, words.offsets, size
    )
    ids, bound = np.zeros(len(starts), np.int64), 1
    for step in range(size):
        ids = ids * vocab_size + padded[starts + step]
        bound = bound * vocab_size
        if step == size - 1 or bound * vocab_size >= 1 << 63:
            ids, bound = pd.factorize(ids)[0], len(ids)
    return ids, offsets


def _pad_texts(values: np.ndarray, offsets: np.ndarray, size: int):
    """Return the words with ``size`` zeros after each text, shingle starts and per-text offsets."""
    n_texts = len(offsets) - 1
    padded = np.zeros(len(values) + size * (n_texts + 1), values.dtype)
    padded[np.arange(len(values)) + size * offsets_to_row_indices(offsets)] = values
    counts = np.maximum(np.diff(offsets) - size + 1, 1)
    return (
        padded,
        concat_ranges(offsets[:-1] + size * np.arange(n_texts), counts),
        lengths_to_offsets(counts),
    )
