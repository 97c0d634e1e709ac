"""Main-text extraction with a site style tree (after Yi, Liu and Li, 2003).

The pages of a host are merged into one tree by the paths of their layout elements. A node's
importance reflects how much it varies across pages, both in content (the entropy of each phrase
over the pages) and in presentation (the entropy of its layouts). Low-importance subtrees are
treated as the site's template and pruned from every page.

Entropy can't detect boilerplate on single-page hosts, in rotating ads or in reader comments, so
subtrees that the markup identifies as boilerplate are downweighted.

The tree is stored only as pre-aggregated rows per node, and the joins back to the pages are
salted, so no task has to hold an entire host.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    log,
    posexplode,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterflow.llm.hot_keys import HotKeys
from meterflow.llm.page_trees import ARTICLE, FURNITURE, UNMARKED, parse_page
from meterflow.llm.workers import iter_chunks, sanitize_text
from meterflow.sources.scratch import materialize

_PARSED_SCHEMA = (
    "nodes array<struct<path: long, parent: int, role: int, layout: long, chars: long>>, "
    "phrases array<struct<path: long, phrase: long, chars: long>>, "
    "blocks array<struct<node: int, text: string>>"
)

# Decay factor: each additional layout of a node shifts weight from content to presentation.
_ATTENUATION = 0.9
_BOILERPLATE_WEIGHT = 0.25


def extract_main_text(
    pages: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    threshold: float = 0.4,
) -> DataFrame:
    """Return each page's ``key``, ``url``, main ``text`` and length in code points (``n_chars``).

    Subtrees whose importance (0 to 1) is below ``threshold`` are pruned, as are scripts, styles
    and hidden elements. The remaining blocks are joined with newlines, with character references
    decoded and whitespace collapsed.

    Null and empty pages produce empty text, and malformed HTML is parsed on a best-effort basis. A
    page without a parseable host is treated as its own site. Duplicate rows each get a result, and
    duplicates of a page don't cause its article to be pruned. Other columns are dropped, and empty
    input returns no rows.
    """
    pages = pages.select(
        struct(key, url).alias("page"), sanitize_text(html).alias("html")
    )
    # Pages with the same tree shape are pruned identically, so compute one mask per shape.
    shape = transform(
        "nodes",
        lambda node: struct(
            node.path.alias("path"),
            node.parent.alias("parent"),
            node.role.alias("role"),
            (node.chars > 0).alias("has_text"),
        ),
    )
    parsed = _parse_pages(pages, url).withColumn("shape", xxhash64(shape))
    parsed = materialize(parsed, "parsed-pages", compression="zstd")

    shapes = parsed.select(
        "shape", posexplode(shape).alias("number", "node")
    ).distinct()
    tree = materialize(build_style_tree(parsed), "style-tree")
    nodes = shapes.select("shape", "number", "node.*")
    nodes = HotKeys.of(tree, "path", "pages").join(
        nodes, tree, "path", spread_by="shape"
    )
    node_stats = struct(
        "number",
        "parent",
        "role",
        "has_text",
        "chars",
        "content",
        "layouts",
        "presentation",
    )

    def prune(shapes: pa.Array) -> pa.Array:
        masks = [compute_content_mask(nodes.as_py(), threshold) for nodes in shapes]
        return pa.array(masks, pa.list_(pa.bool_()))

    shape_masks = nodes.groupBy("shape").agg(
        array_sort(collect_list(node_stats)).alias("nodes")
    )
    shape_masks = shape_masks.select(
        "shape", arrow_udf(prune, "array<boolean>")("nodes").alias("kept")
    )
    shape_masks = materialize(shape_masks, "pruned-shapes")
    text = array_join(
        F.filter("blocks", lambda block: col("kept")[block.node])["text"], "\n"
    )
    hot_shapes = HotKeys.of(parsed.groupBy("shape").count(), "shape")
    pages_with_masks = hot_shapes.join(parsed, shape_masks, "shape", spread_by="page")
    texts = pages_with_masks.select("page.*", text.alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def build_style_tree(parsed: DataFrame) -> DataFrame:
    """Aggregate ``pages``, mean ``chars``, ``layouts`` and two importance scores per site node.

    Entropies use the node's page count as the logarithm base, so they lie between 0 and 1.
    ``presentation`` is the entropy of its layouts. ``content`` is one minus the length-weighted
    mean entropy of its phrases: 0 if the text is identical on all pages, 1 if no phrase is shared.
    """
    styles = (
        parsed.select(inline("nodes"))
        .groupBy("path", "layout")
        .agg(count("*").alias("pages"), count_if(col("chars") > 0).alias("written"))
    )
    pages = F.sum("pages")
    layout_entropy = log(pages) - F.sum(col("pages") * log("pages")) / pages
    layout_stats = styles.groupBy("path").agg(
        pages.alias("pages"),
        F.sum("written").alias("written"),
        count("*").alias("layouts"),
        _rounded_ratio(layout_entropy, log(pages)).alias("presentation"),
    )
    phrases = (
        parsed.select(inline("phrases"))
        .groupBy("path", "phrase")
        .agg(count("*").alias("pages"), F.sum("chars").alias("chars"))
    )
    content_stats = phrases.groupBy("path").agg(
        F.sum("chars").alias("chars"),
        (F.sum(col("chars") * log("pages")) / F.sum("chars")).alias("entropy"),
    )
    return layout_stats.join(content_stats, "path", "left").select(
        "path",
        "pages",
        _rounded_ratio(col("chars"), col("written")).alias("chars"),
        (1 - _rounded_ratio(col("entropy"), log("written"))).alias("content"),
        "layouts",
        "presentation",
    )


def compute_content_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep the direct text of each page node, given its site-level statistics.

    A subtree's importance is the length-weighted mean over its text, boosted by layout diversity.
    A subtree or text with most of the page's informative content is kept however often it recurs.
    """
    chars = [node["chars"] * node["has_text"] for node in nodes]
    article_chars = sum(
        size for size, node in zip(chars, nodes) if node["role"] == ARTICLE
    )
    max_unmarked_chars = max(
        (size for size, node in zip(chars, nodes) if node["role"] == UNMARKED),
        default=0,
    )
    boilerplate_roles = (
        {FURNITURE, UNMARKED} if article_chars > max_unmarked_chars else {FURNITURE}
    )
    node_scores = [
        node["content"]
        * (_BOILERPLATE_WEIGHT if node["role"] in boilerplate_roles else 1)
        for node in nodes
    ]
    node_signal = [
        size * max(node["content"], 0.01) * (node["role"] not in boilerplate_roles)
        for size, node in zip(chars, nodes)
    ]

    weight = list(chars)
    subtree_signal = list(node_signal)
    weighted_sum = [size * score for size, score in zip(chars, node_scores)]
    importance = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        content = weighted_sum[index] / weight[index] if weight[index] else 0.0
        layout_diversity = (1 - _ATTENUATION ** node["layouts"]) * node["presentation"]
        importance[index] = content + (1 - content) * layout_diversity
        if index:
            weighted_sum[node["parent"]] += weight[index] * importance[index]
            weight[node["parent"]] += weight[index]
            subtree_signal[node["parent"]] += subtree_signal[index]

    keep_subtree = [True] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_important = (
            importance[index] >= threshold
            or subtree_signal[index] > subtree_signal[0] / 2
        )
        keep_subtree[index] = keep_subtree[node["parent"]] and is_important
    return [
        keep and (score >= threshold or signal > subtree_signal[0] / 2)
        for keep, score, signal in zip(keep_subtree, node_scores, node_signal)
    ]


def _parse_pages(pages: DataFrame, url: str) -> DataFrame:
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_row(page_url: str | None, html: str) -> tuple[list, list, list]:
        nodes, blocks = parse_page(_extract_hostname(page_url) or html, html)
        return (
            [
                (n.path, n.parent, n.role, n.layout, sum(n.phrases.values()))
                for n in nodes
            ],
            [(node.path, *phrase) for node in nodes for phrase in node.phrases.items()],
            blocks,
        )

    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for urls, html_docs in batches:
            urls = iter(urls.to_pylist())
            for chunk in iter_chunks(html_docs):
                parsed_rows = [
                    parse_row(next(urls), html or "") for html in chunk.to_pylist()
                ]
                yield pa.array(parsed_rows, arrow_type)

    parsed = arrow_udf(parse, schema)(col("page")[url], "html")
    return pages.select("page", parsed.alias("parsed")).select("page", "parsed.*")


def _extract_hostname(url: str | None) -> str | None:
    try:
        return urlsplit(url or "").hostname
    except ValueError:
        return None


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if undefined, rounded so that summation order can't affect pruning."""
    return F.round(coalesce(try_divide(numerator, denominator), lit(0.0)), 9)
