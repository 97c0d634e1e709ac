"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags words using word-hash and byte-prefix features. It trains on word-level labels; when
only document labels are available, words that discriminate between toxic and clean documents are
weakly labelled first. A document's score combines its highest word marginals with those of its most
toxic passage, so long clean text neither dilutes a toxic passage nor adds up to a false positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, octet_length

from meterflow.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
)
from meterflow.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from meterflow.llm.optimise import fit_logistic, sigmoid
from meterflow.llm.samples import sample_training_examples
from meterflow.llm.shingles import hash_shingles
from meterflow.llm.texts import BYTE_MASKS, DIGIT, Spans, TextBatch, character_classes
from meterflow.llm.workers import iter_chunks, sanitize_text, with_computed_columns
from meterflow.sources.scratch import materialize

_PREFIX_BYTES = (4, 5, 6, 7)
_SCORE_SCHEMA = "score double, toxic_spans array<struct<start: long, end: long>>"
_PASSAGE_WORDS = 200

# Under the prior, one high-confidence toxic word is enough to push a document's score above 0.5.
_PRIOR_AGGREGATION_WEIGHTS = np.array([-4.0, 4.0, 4.0, 4.0, 4.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF, its feature vocabulary, and the weights that aggregate marginals into a score."""

    classes: np.ndarray
    features: pd.Index
    field: LinearChainCRF
    aggregate: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and its spans of consecutive words with marginals above 0.5."""
        words = _tokenize_words(texts, self.classes)
        sequences = _build_sequences(words, self.features)
        marginals = self.field.marginals(sequences)
        is_toxic = np.r_[False, marginals > 0.5, False]
        continues_span = is_toxic[:-1] & is_toxic[1:] & sequences.linked()
        first_words = np.flatnonzero(is_toxic[1:] & ~continues_span)
        last_words = np.flatnonzero(is_toxic[:-1] & ~continues_span) - 1
        rows = np.searchsorted(words.offsets, first_words, "right") - 1
        bounds = words.starts[first_words], words.ends[last_words]
        spans = pa.StructArray.from_arrays(
            [words.texts.code_point_offsets(bound, rows) for bound in bounds],
            ["start", "end"],
        )
        return (
            sigmoid(_aggregate_marginals(marginals, words.offsets) @ self.aggregate),
            pa.ListArray.from_arrays(
                np.searchsorted(first_words, words.offsets), spans
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= ``threshold``) and ``toxic_spans``.

    Spans have ``start`` and ``end`` in code points, end exclusive. The score depends only on the
    full text; null and empty texts score the same as a text without toxic words. There is no
    shuffle, so duplicate rows get the same score and an empty table stays empty. Other columns pass
    through, and existing columns with the same names as the new ones are replaced.
    """
    scored_df = with_computed_columns(
        docs, sanitize_text(text), _SCORE_SCHEMA, model.score
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 4_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    Keys whose rows exceed a quarter of ``max_bytes`` are excluded, so a very long or heavily
    duplicated text can't dominate the sample. See ``sample_training_examples`` for label edge
    cases. Without toxic examples, every text scores near 0.
    """
    examples = sample_training_examples(
        docs, labels, label, max_rows, key=key, text=text
    )
    text_bytes = greatest(octet_length("text"), lit(1))
    examples = materialize(
        examples.withColumn("bytes", text_bytes), "toxicity-examples"
    )
    sizes = examples.groupBy("draw").agg(F.sum("bytes").alias("bytes"))
    sizes = sizes.where(col("bytes") <= max_bytes // 4)
    totals = sizes.select(
        "draw", F.sum("bytes").over(Window.orderBy("draw")).alias("total")
    )
    within_budget = broadcast(totals.where(col("total") <= max_bytes))
    sample = examples.join(within_budget, "draw", "left_semi").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return fit_from_documents(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
    )


def fit_from_documents(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Fit on weak labels: tag the words in toxic texts that have a discriminative feature."""
    classes = character_classes()
    keep_mask = _deduplicate_examples(texts, is_toxic, classes)
    texts, is_toxic = texts.filter(keep_mask), is_toxic[keep_mask]
    batches = [_tokenize_words(chunk, classes) for chunk in iter_chunks(texts)]
    labels = np.split(
        is_toxic, lengths_to_offsets([len(words.texts) for words in batches])[1:-1]
    )
    features = _select_discriminative_features(list(zip(batches, labels)))
    candidate_masks = [
        np.bincount(_build_sequences(words, features).tokens, minlength=len(words)) > 0
        for words in batches
    ]
    tags = [
        is_candidate & doc_labels[offsets_to_row_indices(words.offsets)]
        for words, is_candidate, doc_labels in zip(batches, candidate_masks, labels)
    ]
    return _fit_model(classes, batches, candidate_masks, tags, is_toxic)


def fit_from_spans(
    texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int]]]
) -> ToxicityModel:
    """Fit on annotated texts: a word is toxic if it starts in one of its text's spans."""
    classes = character_classes()
    words = _tokenize_words(pa.array(texts, pa.string()), classes)
    starts = words.texts.code_point_offsets(
        words.starts, offsets_to_row_indices(words.offsets)
    )
    tags = np.zeros(len(words), bool)
    for first, last, doc_spans in zip(words.offsets, words.offsets[1:], spans):
        for start, end in doc_spans:
            tags[first:last] |= (start <= starts[first:last]) & (
                starts[first:last] < end
            )
    return _fit_model(
        classes,
        [words],
        [tags],
        [tags],
        np.array([len(doc_spans) > 0 for doc_spans in spans]),
    )


def _fit_model(
    classes: np.ndarray,
    batches: list[Spans],
    candidate_masks: list[np.ndarray],
    tags: list[np.ndarray],
    is_toxic: np.ndarray,
) -> ToxicityModel:
    """Fit the CRF and the aggregation weights.

    Only features of words in ``candidate_masks`` get a weight; all other words share the bias.
    """
    batch_features = [
        _extract_features(words.only(mask))[1]
        for words, mask in zip(batches, candidate_masks)
    ]
    features = pd.Index(
        np.unique(np.concatenate([np.zeros(0, np.uint64), *batch_features]))
    )
    sequences = [_build_sequences(words, features) for words in batches]
    crf = fit_crf(list(zip(sequences, tags)), len(features))
    doc_features = [
        _aggregate_marginals(crf.marginals(seq), seq.offsets) for seq in sequences
    ]
    doc_features = np.concatenate(
        [np.zeros((0, len(_PRIOR_AGGREGATION_WEIGHTS))), *doc_features]
    )
    weights = fit_logistic(
        doc_features, is_toxic.astype(float), _PRIOR_AGGREGATION_WEIGHTS, l2=0.2
    )
    return ToxicityModel(classes, features, crf, weights)


def _tokenize_words(texts: pa.Array, classes: np.ndarray) -> Spans:
    """Return lower-cased alphanumeric runs. Lower-casing preserves the number of code points."""
    lowered = TextBatch(texts, lower=True)
    return lowered.runs(lowered.classes(classes) <= DIGIT)


def _extract_features(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and features (word hashes and byte prefixes)."""
    prefixes = words.texts.eight_bytes(words.starts, words.lengths)
    word_indices = [np.arange(len(words))]
    features = [words.hashes()]
    for n_bytes in _PREFIX_BYTES:
        word_indices.append(np.flatnonzero(words.lengths >= n_bytes))
        features.append(prefixes[word_indices[-1]] & BYTE_MASKS[n_bytes])
    return np.concatenate(word_indices), np.concatenate(features)


def _build_sequences(words: Spans, vocabulary: pd.Index) -> SequenceBatch:
    word_indices, features = _extract_features(words)
    feature_ids = vocabulary.get_indexer(features)
    matched = np.flatnonzero(feature_ids >= 0)
    return SequenceBatch(words.offsets, word_indices[matched], feature_ids[matched])


def _aggregate_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, the top three marginals and peak passage toxicity."""
    n_texts = len(offsets) - 1
    candidates = np.flatnonzero(marginals > 1e-3)
    rows = np.searchsorted(offsets, candidates, "right") - 1
    probs = marginals[candidates]

    top_probs = np.zeros((n_texts, 3))
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    sorted_probs = probs[np.lexsort((-probs, rows))]
    top_probs[rows[rank < 3], rank[rank < 3]] = sorted_probs[rank < 3]

    prefix_sums = np.r_[0, probs.cumsum()]
    max_passage_sums = np.zeros(n_texts)
    ends = np.searchsorted(
        candidates, np.minimum(candidates + _PASSAGE_WORDS, offsets[rows + 1])
    )
    np.maximum.at(
        max_passage_sums, rows, (prefix_sums[ends] - prefix_sums[:-1]).round(6)
    )
    toxic_percent = (
        100 * max_passage_sums / np.clip(np.diff(offsets), 1, _PASSAGE_WORDS)
    )
    return np.column_stack([np.ones(n_texts), top_probs, np.tanh(toxic_percent / 2)])


def _deduplicate_examples(
    texts: pa.Array, is_toxic: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask that keeps one text per label from each group of near-duplicates.

    Duplicates of a toxic text would make all its rare words look toxic. Near-duplicates almost
    always share their minimum or maximum shingle hash.
    """
    shingles = [
        hash_shingles(_tokenize_words(chunk, classes), 5)
        for chunk in iter_chunks(texts)
    ]
    is_duplicate = np.zeros(len(texts), bool)
    for reducer in (np.minimum, np.maximum):
        signatures = [
            reduce_rows(reducer, hashes.view(np.int64), offsets)
            for hashes, offsets in shingles
        ]
        is_duplicate |= pd.Index(
            np.concatenate([np.zeros(0, np.int64), *signatures]) ^ is_toxic
        ).duplicated()
    return ~is_duplicate


def _select_discriminative_features(
    batches: list[tuple[Spans, np.ndarray]], min_ratio: float = 15
) -> pd.Index:
    """Select features whose rate in toxic texts is at least ``min_ratio`` times that in clean ones.

    A word counts once per text. The difference must pass a likelihood-ratio test whose threshold
    rises with the number of features frequent enough to pass it (a multiple-testing correction).
    """
    by_label = {True: [np.zeros(0, np.uint64)], False: [np.zeros(0, np.uint64)]}
    for words, doc_labels in batches:
        rows = offsets_to_row_indices(words.offsets)
        is_first = ~pd.Index(
            words.hashes() + splitmix64(rows.astype(np.uint64))
        ).duplicated()
        for label, features in by_label.items():
            mask = is_first & (doc_labels[rows] == label)
            features.append(_extract_features(words.only(mask))[1])
    features, n_toxic = np.unique(np.concatenate(by_label[True]), return_counts=True)
    base_rate = (n_toxic.sum() + 1) / (
        n_toxic.sum() + sum(map(len, by_label[False])) + 2
    )
    features, n_toxic = pd.Index(features[n_toxic >= 3]), n_toxic[n_toxic >= 3]
    clean_ids = (features.get_indexer(clean) + 1 for clean in by_label[False])
    n_clean = sum(
        np.bincount(ids, minlength=len(features) + 1)[1:] for ids in clean_ids
    )
    total = n_toxic + n_clean
    log_likelihood_ratio = n_toxic * np.log(n_toxic / (total * base_rate))
    log_likelihood_ratio += n_clean * np.log(
        np.maximum(n_clean, 1) / (total * (1 - base_rate))
    )
    meets_min_ratio = n_toxic * (1 - base_rate) >= min_ratio * base_rate * n_clean
    return features[
        meets_min_ratio & (log_likelihood_ratio >= np.log(len(features) + 1))
    ]
