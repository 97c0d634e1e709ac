"""Document quality classifier using gradient-boosted trees on language-agnostic text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from meterflow.llm.arrays import (
    splitmix64,
    offsets_to_row_indices,
    reduce_rows,
    run_offsets,
)
from meterflow.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from meterflow.llm.samples import sample_training_examples
from meterflow.llm.texts import (
    DIGIT,
    LETTER,
    SPACE,
    SYMBOL,
    Spans,
    TextBatch,
    character_classes,
)
from meterflow.llm.workers import sanitize_text, with_computed_columns

# Prior quality score. It is high so that a model with no labels doesn't reject documents.
_PRIOR_QUALITY = 0.9


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit the quality model on a sample of at most ``max_rows`` labelled documents.

    Features are computed on the executors, so the texts are never collected to the driver. See
    ``sample_training_examples`` for how invalid or conflicting labels are handled. With no labels,
    every text scores 0.9.
    """
    classes = character_classes()
    feature_names = list(compute_document_statistics(pa.array([""]), classes))
    examples = with_computed_columns(
        sample_training_examples(docs, labels, label, max_rows, key=key, text=text),
        "text",
        ", ".join(f"{name} double" for name in feature_names),
        lambda texts: list(compute_document_statistics(texts, classes).values()),
    )
    sample = (
        examples.drop("text").orderBy("draw", *feature_names).limit(max_rows).toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in feature_names])
    return fit_boosted_trees(
        features, sample["label"].to_numpy(), settings, _PRIOR_QUALITY
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, *, text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

    A score depends only on the document's full text. Null text is scored as empty text, whose
    features are all 0. There is no shuffle: duplicate rows get the same score and empty input
    produces empty output. Existing ``score`` and ``predicted`` columns are overwritten, and other
    columns pass through.
    """
    classes = character_classes()

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            model.predict(
                np.column_stack(
                    list(compute_document_statistics(texts, classes).values())
                )
            )
        ]

    scored = with_computed_columns(
        docs, sanitize_text(text), "score double", score_batch
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, *, text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, preserving the input schema."""
    wrapped = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        score_quality(wrapped, model, threshold=threshold)
        .filter("predicted = 1")
        .select("row.*")
    )


def compute_document_statistics(
    chunk: pa.Array, classes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute length, character ratio and repetition features for each text.

    Ratios with a zero denominator are 0.
    """
    texts = TextBatch(chunk)
    byte_classes = texts.classes(classes)
    data = texts.data
    words = texts.runs(byte_classes != SPACE)
    lines = texts.runs(data != ord("\n"))
    n_bytes, n_words, n_lines = (
        np.diff(part.offsets) for part in (texts, words, lines)
    )

    def mean_per_byte(mask: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, mask, texts.offsets) / np.maximum(n_bytes, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, values, words.offsets) / np.maximum(n_words, 1)

    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_other_symbol = (byte_classes == SYMBOL) & ~is_period_or_comma
    hashes = words.hashes()
    repeats_previous = np.r_[False, hashes[1:] == hashes[:-1], False]
    repeats_previous[words.offsets] = False
    distinct_words, top_word_count = _repetition_stats(words, hashes)
    distinct_lines, _ = _repetition_stats(lines, lines.hashes())
    return {
        "words": n_words.astype(float),
        "word_length": mean_per_word(words.lengths),
        "line_length": n_words / np.maximum(n_lines, 1),
        "letters": mean_per_byte(byte_classes == LETTER),
        "capitals": mean_per_byte((data >= ord("A")) & (data <= ord("Z"))),
        "digits": mean_per_byte(byte_classes == DIGIT),
        "stray_marks": mean_per_byte(is_other_symbol),
        "words_ending_in_prose_marks": mean_per_word(
            is_period_or_comma[words.ends - 1]
        ),
        "words_ending_in_stray_marks": mean_per_word(is_other_symbol[words.ends - 1]),
        "words_starting_with_letters": mean_per_word(
            byte_classes[words.starts] == LETTER
        ),
        "short_words": mean_per_word(
            (words.lengths <= 3) & (byte_classes[words.starts] == LETTER)
        ),
        "echoed_words": mean_per_word(repeats_previous[: len(words)]),
        "repeated_words": (n_words - distinct_words) / np.maximum(n_words, 1),
        "top_word_repeats": np.maximum(top_word_count - 1, 0) / np.maximum(n_words, 1),
        "repeated_lines": (n_lines - distinct_lines) / np.maximum(n_lines, 1),
    }


def _repetition_stats(
    spans: Spans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct spans and the count of its most frequent span."""
    keys = np.sort(
        offsets_to_row_indices(spans.offsets) << 40
        | (splitmix64(hashes) >> np.uint64(24)).view(np.int64)
    )
    runs = run_offsets(keys)
    offsets = np.searchsorted(runs, spans.offsets)
    return np.diff(offsets), reduce_rows(np.maximum, np.diff(runs), offsets)
