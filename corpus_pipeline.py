"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last returns documents
and preserves all input columns, regardless of name. All stages process texts without truncation,
read only ``doc_id`` and ``text``, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from meterflow.llm import exact_dedup, jaccard_join, jobs, quality, secret_scans
from meterflow.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. If there are no labels, keep all documents.

    Null text is treated as empty. The score depends only on the text, so duplicate rows get the
    same result and null ids have no effect.
    """
    model = quality.fit_quality_model(docs, jobs.training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, null ids sort lowest, and duplicate rows are kept only once.
    """
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by shingle similarity >= 0.8.

    Null, empty and blank texts form one cluster. Rows that share an id are kept or dropped
    together, and rows with a null id are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars``.

    All rows are kept, including duplicates and rows with a null id. Null text stays null and gets
    a length of 0.
    """
    redacted_df = secret_scans.redact_secrets(docs)
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, returning one row per document chunk.

    Null or empty text yields only the end token. All rows are packed, including duplicates and
    rows with a null id.
    """
    return jobs.packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
