"""Deterministic, size-limited sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from meterflow.llm.workers import sanitize_text


def held_out(key: str) -> Column:
    """Return whether a document is in the fixed 25% holdout set used for model evaluation."""
    return crc32(col(key).cast("string")) % 4 == 2


def sample_by_hash(df: DataFrame, sample_size: int, row_count: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``id`` hash, which is added as ``draw``.

    ``row_count`` is the number of rows in ``df``. The sample is independent of row order and
    partitioning. Hashes well above the expected cutoff are filtered out first; otherwise every
    task would emit a full sample of its own.
    """
    max_hash = (
        min(2**64, (2 * sample_size + 100) * 2**64 // max(row_count, 1)) - 2**63 - 1
    )
    hashed = df.withColumn("draw", xxhash64("id"))
    return hashed.filter(col("draw") <= max_hash).orderBy("draw").limit(sample_size)


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    *,
    key: str,
    text: str,
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for a sample of at most ``max_rows`` labelled keys.

    Labels other than 0 and 1, and labels with no matching document, are ignored. If a key has both
    labels, 1 takes precedence.
    """
    texts = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    doc_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = doc_labels.join(texts, "id", "left_semi")
    sampled_labels = broadcast(
        sample_by_hash(matched_labels, max_rows, matched_labels.count())
    )
    return texts.join(sampled_labels, "id").select("draw", "text", "label")
