"""Skew-aware exact deduplication using only DataFrame functions.

A Misra-Gries sketch finds candidate heavy hitters among the digests. An exact aggregation verifies
them and picks the key to keep for each. That result is broadcast, so duplicates of a frequent text
are resolved without a shuffle. Only the remaining digests are shuffled, and the sketch guarantees
that none of them accounts for a large share of the rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
)

from meterflow.sources.scratch import materialize

# A sketch with k counters has an error of at most 3.5 n / k, and reports every digest whose count
# exceeds twice that bound.
SKETCH_COUNTERS = 16_384
_MERGE_BUCKETS = 256


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 of the text with A-Z lowercased. Null is treated as empty."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return unhex(sha2(lowercased, 256))


def find_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows are grouped by ``text_digest``, so null and empty texts form one group. The largest key in
    each group is kept. Repeated rows each count towards ``group_size`` and get the same ``kept``
    flag. A null key is kept only if its group has no other key. Other columns are dropped, and an
    empty input returns no rows.
    """
    digests = _materialize_digests(docs, key, text)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent_rows)
        .select(
            col("id").alias(key),
            "keep_id",
            "group_size",
            col("id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns.

    Repeated rows are returned once. Duplicates of frequent texts are dropped before the shuffle.
    """
    heavy_hitters = broadcast(
        find_heavy_hitters(_materialize_digests(docs, key, text), counters)
    )
    rows = docs.select(
        struct("*").alias("row"),
        col(key).alias("id"),
        # A generator keeps the optimizer from hashing the text again for each use of the digest.
        explode(array(text_digest(text))).alias("digest"),
    )
    candidates = rows.join(heavy_hitters, "digest", "left").filter(
        col("group_size").isNull() | col("id").eqNullSafe(col("keep_id"))
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy(desc("id")))
    return (
        candidates.select("row", row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(
    digests: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and exact ``group_size`` for up to ``counters`` heavy hitters.

    Spark's ``approx_top_k`` is a mergeable Misra-Gries sketch: when all counters are in use, it
    decrements them and evicts those that reach zero. Each task sketches its own rows, and the
    sketches are merged in two stages so that no task reads them all.
    """
    size = lit(counters)
    sketches = digests.groupBy(spark_partition_id() % _MERGE_BUCKETS).agg(
        call_function("approx_top_k_accumulate", F.hex("digest"), size).alias("summary")
    )
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "summary", size).alias("summary")
    )
    candidates = merged.select(
        inline(call_function("approx_top_k_estimate", "summary", size))
    )
    candidates = candidates.filter("count > 1").select(unhex("item").alias("digest"))
    verified = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), count("*").alias("group_size"))
    )
    # The sketch depends on merge order, so materialize to give all consumers the same result.
    return materialize(
        verified.filter("group_size > 1").repartition(1), "frequent-digests"
    )


def _materialize_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    digests = docs.select(col(key).alias("id"), text_digest(text).alias("digest"))
    return materialize(digests, "digests")
