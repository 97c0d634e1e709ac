"""Per-task candidate pair generation and verification for tiles of MinHash buckets.

A tile compares one block of a bucket with itself or with another block. The ``tile`` and ``right``
columns identify each row's tile and side. Pairs are held only in bounded-size arrays and are never
materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_chunks,
    run_offsets,
)
from meterflow.llm.minhash import JaccardSettings
from meterflow.llm.shingles import split_words, assign_shingle_ids
from meterflow.llm.workers import CHUNK_BYTES, group_offsets

TILE_KEYS = ("bucket", "tile")

_PAIR_BATCH_SIZE = 1 << 17
_SHINGLE_BATCH_SIZE = 4096


def find_candidate_pairs(
    rows: pa.RecordBatch, settings: JaccardSettings
) -> Iterator[np.ndarray]:
    """Yield row pairs that first collide in their tile's LSH band and pass the Bayesian test.

    ``rows`` must contain complete tiles, each with its left block first.
    """
    signatures = flatten_bytes(rows["signature"])[0].reshape(rows.num_rows, -1)
    keys = np.ascontiguousarray(settings.band_keys(signatures).T)
    bucket = rows["bucket"].to_numpy()
    offsets = group_offsets(rows, *TILE_KEYS)
    tile_index = offsets_to_row_indices(offsets)
    is_right = rows["right"].to_numpy(zero_copy_only=False)
    ends = offsets[1:][tile_index]
    right_counts = np.add.reduceat(is_right, offsets[:-1], dtype=np.int64)[tile_index]
    tile_id = rows["tile"].to_numpy()
    is_diagonal = tile_id >> 32 == tile_id & 0xFFFFFFFF
    pair_counts = np.where(
        is_diagonal, ends - np.arange(rows.num_rows) - 1, right_counts * ~is_right
    )

    for first, last in row_chunks(lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE):
        counts = pair_counts[first:last]
        a = np.repeat(np.arange(first, last), counts)
        b = concat_ranges(ends[first:last] - counts, counts)
        bucket_pairs = []
        for band_keys in keys:
            collides = band_keys[a] == band_keys[b]
            collisions = np.stack([a[collides], b[collides]])
            bucket_pairs.append(
                collisions[:, band_keys[collisions[0]] == bucket[collisions[0]]]
            )
            a, b = a[~collides], b[~collides]
        yield settings.plausible(signatures, np.concatenate(bucket_pairs, axis=1))


def filter_candidate_rows(
    rows: pa.RecordBatch, settings: JaccardSettings
) -> pa.RecordBatch:
    """Return the rows that appear in at least one candidate pair."""
    is_candidate = np.zeros(rows.num_rows, bool)
    for pairs in find_candidate_pairs(rows, settings):
        is_candidate[pairs.ravel()] = True
    return rows.filter(is_candidate)


def verify_links(
    rows: pa.RecordBatch, settings: JaccardSettings, char_classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity; yield one row per tile and linked ``id``.

    ``links`` is the row's link count, and ``least`` is the minimum id in its connected component.
    """
    offsets = group_offsets(rows, *TILE_KEYS)
    byte_offsets = lengths_to_offsets(
        pc.binary_length(rows["text"]).fill_null(0).to_numpy()
    )
    for first, last in row_chunks(byte_offsets[offsets], 2 * CHUNK_BYTES):
        chunk = rows.slice(offsets[first], offsets[last] - offsets[first])
        pairs = np.concatenate(list(find_candidate_pairs(chunk, settings)), axis=1)
        shingles = assign_shingle_ids(
            split_words(chunk["text"], char_classes), settings.shingle_words
        )
        similarity = jaccard_similarity(
            *shingles, group_offsets(chunk, *TILE_KEYS), pairs
        )
        a, b = pairs[:, similarity >= settings.threshold]
        copies = chunk["copies"].to_numpy()
        links = np.bincount(np.r_[a, b], copies[np.r_[b, a]], chunk.num_rows).astype(
            np.int64
        )
        roots = _find_component_roots(a, b, pc.sort_indices(chunk["id"]).to_numpy())
        result = chunk.select(["id", "variant"]).append_column(
            "least", chunk["id"].take(roots)
        )
        yield result.append_column("links", pa.array(links)).filter(links > 0)


def jaccard_similarity(
    shingles: np.ndarray,
    offsets: np.ndarray,
    tile_offsets: np.ndarray,
    pairs: np.ndarray,
):
    """Compute the exact Jaccard similarity of row ``pairs``. Each pair must lie within one tile."""
    distinct = np.sort(offsets_to_row_indices(offsets) << 32 | shingles)
    distinct = distinct[run_offsets(distinct)[:-1]]
    rows = distinct >> 32
    shingles = distinct & 0xFFFFFFFF
    offsets = np.searchsorted(rows, np.arange(len(offsets)))
    order = np.argsort(pairs[0])
    pair_offsets = np.searchsorted(pairs[0, order], tile_offsets)
    intersection = np.zeros(len(order))
    for first, last, start, stop in zip(
        tile_offsets, tile_offsets[1:], pair_offsets, pair_offsets[1:]
    ):
        tile_slice = slice(offsets[first], offsets[last])
        pair_indices = order[start:stop]
        overlaps = _count_shared_shingles(
            rows[tile_slice] - first, shingles[tile_slice], last - first
        )
        intersection[pair_indices] = overlaps[
            pairs[0, pair_indices] - first, pairs[1, pair_indices] - first
        ]
    return intersection / (np.diff(offsets)[pairs].sum(axis=0) - intersection)


def _count_shared_shingles(
    rows: np.ndarray, shingles: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count shared shingles for each pair of distinct rows by multiplying incidence matrices."""
    entries = np.sort(shingles << 32 | rows)
    doc_freq = np.diff(run_offsets(entries >> 32))
    overlaps = np.full((n_rows, n_rows), float(np.count_nonzero(doc_freq == n_rows)))
    partly_shared = (doc_freq > 1) & (doc_freq < n_rows)
    rows = entries[np.repeat(partly_shared, doc_freq)] & 0xFFFFFFFF
    offsets = lengths_to_offsets(doc_freq[partly_shared])
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        batch_offsets = offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((n_rows, len(batch_offsets) - 1), np.float32)
        incidence[
            rows[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_row_indices(batch_offsets),
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_component_roots(
    a: np.ndarray, b: np.ndarray, id_order: np.ndarray
) -> np.ndarray:
    """Map each row to the minimum-id row of its connected component, given edges ``(a, b)``."""
    ranks = np.argsort(id_order)
    a = ranks[a]
    b = ranks[b]
    labels = np.arange(len(ranks))
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return id_order[labels[ranks]]
