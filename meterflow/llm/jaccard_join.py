"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Documents with the same words are deduplicated, so exact duplicates add no further work.
2. Texts that match on a MinHash band share an LSH bucket. Large buckets are split into blocks, and
   each pair of blocks forms a tile of bounded size that any task can process.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once it is unlikely to
   reach the threshold. No text is shuffled up to this point.
4. Only texts in a remaining candidate pair are fetched, and those pairs are verified on the words.
5. Tiles emit link counts and a spanning forest, whose connected components are the clusters.

Buckets and candidate lists are never truncated, and pairs are never materialized as rows. Counting
the links among m distinct near-duplicates still takes m^2 comparisons, distributed over the tiles.
When only the clusters are needed, each block of a large bucket is first compared with itself, which
connects most of such a group. Pairs within the bucket's largest cluster are then skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from meterflow.llm import tiles
from meterflow.llm.arrays import flatten_bytes, to_binary_array
from meterflow.llm.components import find_connected_components
from meterflow.llm.hot_keys import HotKeys
from meterflow.llm.minhash import JaccardSettings
from meterflow.llm.shingles import split_words, hash_shingles
from meterflow.llm.texts import character_classes
from meterflow.llm.workers import (
    CachedBroadcast,
    sanitize_text,
    spread,
    rebatch_by_group,
    with_computed_columns,
)
from meterflow.sources.scratch import materialize

# A text counts as one block row per this many shingles, which bounds a tile's memory use.
_SHINGLES_PER_ROW = 1_000

# ``variant`` is a hash of the text that distinguishes different texts with the same key.
_TEXT_KEY = ["id", "variant"]
_TILE_MEMBER_COLUMNS = [*_TEXT_KEY, "copies", "signature"]


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``key``, ``class_id``, ``n_links``, ``copy_of`` and ``kept`` for each document.

    Texts are lowercased and split on whitespace. Two documents are linked if the Jaccard similarity
    of their word shingles reaches the threshold. ``n_links`` counts a document's links.
    ``class_id`` is the smallest key in its connected component, and that document is ``kept``.
    ``copy_of`` is the smallest key with exactly the same words. With ``count_links=False`` the
    clusters are the same, but ``n_links`` is omitted.

    A text shorter than a shingle is linked only to its exact duplicates. Null and blank texts are
    duplicates of each other. A repeated row counts as another duplicate, and different texts with
    the same key belong to one cluster. Rows with a null key are not matched: they have no cluster
    or links, and are kept. Other columns are dropped, and an empty input returns no rows.
    """
    rows = docs.select(col(key).alias("id"), col(text).alias("text"))
    rows = rows.withColumn("variant", xxhash64("text"))
    signatures = materialize(_compute_signatures(rows, settings), "signatures")
    representative = F.min(struct("id", "variant", "weight", "signature"))
    texts = (
        signatures.filter(col("id").isNotNull())
        .groupBy("digest")
        .agg(representative.alias("first"), count("*").alias("copies"))
    )
    texts = materialize(texts.select("digest", "first.*", "copies"), "distinct-texts")

    def find_links(tile_rows: DataFrame) -> DataFrame:
        return materialize(
            _verify_candidates(_filter_candidates(tile_rows, settings), rows, settings),
            "tile-links",
        )

    buckets = _find_candidate_buckets(texts, settings, block_rows)
    hot_buckets = HotKeys.of(buckets, "bucket", "texts")
    block = _assign_block(col("blocks"))
    n_blocks = col("blocks")
    paired_blocks = sequence(lit(0), n_blocks - 1) if count_links else array(block)
    links = find_links(
        _replicate_to_tiles(
            _get_bucket_members(buckets, hot_buckets, texts, settings),
            block,
            paired_blocks,
        )
    )
    roots = find_connected_components(links.select("id", "least"))
    if not count_links and not buckets.filter(n_blocks > 1).isEmpty():
        members = _get_bucket_members(
            buckets.filter(n_blocks > 1), hot_buckets, texts, settings
        )
        extra_links = find_links(
            _build_unresolved_tiles(members, hot_buckets, roots, block_rows)
        )
        roots = find_connected_components(
            roots.union(extra_links.select("id", "least"))
        )
    clusters = _propagate_to_documents(
        signatures, texts, links, roots
    ).withColumnRenamed("id", key)
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows whose key ``cluster_near_duplicates`` keeps, with all their columns.

    Rows with the same key are kept or dropped together. Rows with a null key are always kept.
    """
    clusters = cluster_near_duplicates(
        docs, settings, key=key, text=text, count_links=False
    )
    duplicates = materialize(
        clusters.filter(~col("kept")).select(key), "near-duplicates"
    )
    return docs.join(
        duplicates.hint("shuffle_hash"), docs[key] == duplicates[key], "left_anti"
    )


def _compute_signatures(rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    char_classes = character_classes()

    def hash_batch(texts: pa.Array) -> tuple[list[bytes], np.ndarray, pa.Array]:
        hashes, offsets = hash_shingles(
            split_words(texts, char_classes), settings.shingle_words
        )
        digests = [
            hashlib.sha256(hashes[a:b]).digest()[:16]
            for a, b in zip(offsets, offsets[1:])
        ]
        signatures = settings.sign(hashes, offsets)
        packed = to_binary_array(
            signatures.ravel(), signatures.shape[1] * np.arange(len(offsets))
        )
        return digests, -(-np.diff(offsets) // _SHINGLES_PER_ROW), packed

    schema = "digest binary, weight long, signature binary"
    return with_computed_columns(rows, sanitize_text("text"), schema, hash_batch).drop(
        "text"
    )


def _explode_bands(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row of ``bucket``, ``id`` and ``weight`` per text and LSH band."""

    def compute_band_keys(signatures: pa.Array) -> list[pa.Array]:
        keys = settings.band_keys(
            flatten_bytes(signatures)[0].reshape(len(signatures), -1)
        )
        return [
            pa.ListArray.from_arrays(
                settings.bands * np.arange(len(keys) + 1), keys.ravel()
            )
        ]

    bucketed = with_computed_columns(
        texts, "signature", "buckets array<long>", compute_band_keys
    )
    return bucketed.select(explode_outer("buckets").alias("bucket"), "id", "weight")


def _find_candidate_buckets(
    texts: DataFrame, settings: JaccardSettings, block_rows: int
) -> DataFrame:
    """Return each ``bucket`` with more than one text, and its ``texts`` and ``blocks`` counts."""
    n_blocks = ceil(F.sum("weight") / block_rows).alias("blocks")
    sizes = (
        _explode_bands(texts, settings)
        .groupBy("bucket")
        .agg(count("*").alias("texts"), n_blocks)
    )
    return materialize(sizes.filter("texts > 1"), "buckets")


def _get_bucket_members(
    buckets: DataFrame,
    hot_buckets: HotKeys,
    texts: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Return one row per bucket and text, joining each signature once for all its buckets."""
    bands = _explode_bands(texts, settings)
    memberships = hot_buckets.join(
        bands, buckets.hint("shuffle_hash"), "bucket", spread_by="id"
    )
    memberships = memberships.groupBy("id").agg(
        collect_set(struct("bucket", "blocks")).alias("places")
    )
    return texts.join(memberships, "id").select(
        *_TILE_MEMBER_COLUMNS, "weight", inline("places")
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("id", "bucket"), n_blocks)


def _replicate_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its ``block`` with each of ``paired_blocks``."""
    other_block = col("other")
    tile = shiftleft(least(block, other_block), 32) + greatest(block, other_block)
    replicated = members.withColumn("other", explode(paired_blocks))
    return replicated.select(
        *_TILE_MEMBER_COLUMNS,
        "bucket",
        tile.alias("tile"),
        (block > other_block).alias("right"),
    )


def _build_unresolved_tiles(
    members: DataFrame, hot_buckets: HotKeys, roots: DataFrame, block_rows: int
) -> DataFrame:
    """Tile all pairs in a bucket except those within its largest cluster, whose blocks are last."""
    members = members.join(roots.withColumnRenamed("node", "id"), "id", "left")
    members = materialize(
        members.withColumn("root", coalesce("root", "id")), "bucket-members"
    )
    cluster_sizes = members.groupBy("bucket", "root").agg(F.sum("weight").alias("rows"))
    plans = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("rows", "root"))["root"].alias("largest"),
        ceil(F.max("rows") / block_rows).alias("settled"),
        ceil((F.sum("rows") - F.max("rows")) / block_rows).alias("open"),
    )
    plans = materialize(plans.filter("open > 0"), "bucket-plans")
    members = hot_buckets.join(members, plans, "bucket", spread_by="id")
    n_unresolved = col("open")
    n_resolved = col("settled")
    is_unresolved = col("root") != col("largest")
    block = when(is_unresolved, _assign_block(n_unresolved)).otherwise(
        n_unresolved + _assign_block(n_resolved)
    )
    n_paired_blocks = when(is_unresolved, n_unresolved + n_resolved).otherwise(
        n_unresolved
    )
    return _replicate_to_tiles(members, block, sequence(lit(0), n_paired_blocks - 1))


def _filter_candidates(tile_rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Keep the rows that have a candidate match in their tile after Bayesian pruning."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, *tiles.TILE_KEYS):
            yield tiles.filter_candidate_rows(batch, settings)

    return _partition_by_tile(tile_rows).mapInArrow(prune, tile_rows.schema)


def _verify_candidates(
    candidates: DataFrame, rows: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Fetch each candidate's text once, replicate it to its tiles, and verify its links."""
    memberships = collect_list(struct(*tiles.TILE_KEYS, "right")).alias("places")
    unique_candidates = materialize(
        candidates.groupBy(*_TILE_MEMBER_COLUMNS).agg(memberships), "suspects"
    )
    texts = rows.join(unique_candidates.hint("shuffle_hash"), _TEXT_KEY).dropDuplicates(
        _TEXT_KEY
    )
    tile_rows = texts.select(
        *_TILE_MEMBER_COLUMNS, sanitize_text("text").alias("text"), inline("places")
    )
    char_classes = CachedBroadcast(rows.sparkSession, character_classes())

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, *tiles.TILE_KEYS):
            yield from tiles.verify_links(batch, settings, char_classes.get())

    key_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {key_type}, variant long, least {key_type}, links long"
    return _partition_by_tile(tile_rows).mapInArrow(verify, schema)


def _propagate_to_documents(
    signatures: DataFrame, texts: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Propagate each linked text's cluster ID and link count to its exact duplicates."""
    link_counts = links.groupBy(*_TEXT_KEY).agg(F.sum("links").alias("links"))
    roots = roots.withColumnRenamed("node", "id")
    linked = (
        texts.join(link_counts, _TEXT_KEY, "left")
        .join(roots, "id", "left")
        .select(
            "digest",
            coalesce("root", "id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            col("id").alias("copy_of"),
        )
    )
    linked = materialize(
        linked.filter("n_links > 0 OR class_id != copy_of"), "linked-texts"
    )
    members = signatures.select(
        "id", when(col("id").isNotNull(), col("digest")).alias("digest")
    )
    class_id = coalesce("class_id", "id")
    hot_digests = HotKeys.of(texts, "digest", "copies")
    return hot_digests.join(members, linked, "digest", "left", spread_by="id").select(
        "id",
        class_id.alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("copy_of", "id").alias("copy_of"),
        class_id.eqNullSafe(col("id")).alias("kept"),
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return spread(rows, *tiles.TILE_KEYS).sortWithinPartitions(
        *tiles.TILE_KEYS, "right"
    )
