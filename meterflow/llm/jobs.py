"""Jobs that run the corpus operators on a data directory with production settings.

The directory holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html) as Parquet. Jobs return
digests of large outputs, such as token IDs; the underlying operators return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from meterflow.llm import (
    byte_pairs,
    exact_dedup,
    jaccard_join,
    packing,
    quality,
    secret_scans,
    style_tree,
    token_counts,
    top_k,
    toxicity,
)
from meterflow.llm.samples import held_out
from meterflow.llm.vocabularies import resolve_tokenizer_path
from meterflow.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").filter(~held_out("doc_id"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizers: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    docs = read(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizers)
    )
    over_limit = col("n_tokens") > limit
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate the toxic spans."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        "predicted",
        "toxic_spans",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """List every document's secrets as kind:start:end, with counts and a digest of the base kinds.

    Runs that share a ``ledger`` directory are incremental and scan only new texts.
    """
    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return secret_scans.scan_secrets(read(spark, data_dir, "documents"), ledger).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and hash both outputs."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizers)
    return byte_pairs.round_trip(read(spark, data_dir, "documents"), ranks_path).select(
        "doc_id",
        byte_pairs.count_token_ids("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return exact_dedup.find_duplicates(read(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    return packing_plan(read(spark, data_dir, "documents"), tokenizers)


def packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` with up to 0.5% padding, reporting a CRC-32 of each piece's token IDs."""
    return packing.plan_packing(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizers), max_padding=0.005
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each vector whose ID is divisible by ``query_every``."""
    index = top_k.build_index(top_k.quantise(read(spark, data_dir, "embeddings")))
    queries = index.entries.filter(col("id") % query_every == 0)
    return top_k.search(index, queries, k).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join.cluster_near_duplicates(read(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page."""
    return style_tree.extract_main_text(read(spark, data_dir, "pages"))


JOBS = (
    page_main_texts,
    quality_scores,
    toxicity_scores,
    secret_findings,
    exact_duplicates,
    near_duplicate_classes,
    nearest_embeddings,
    document_token_counts,
    byte_pair_round_trip,
    packed_pieces,
)
