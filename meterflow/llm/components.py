"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from meterflow.llm.hot_keys import HotKeys
from meterflow.sources.scratch import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` is a two-column list of undirected edges. Each step pre-aggregates a minimum per
    node and joins it back, so adjacency lists are never collected and the edge count never grows.
    Joins on high-degree nodes are spread across tasks to handle skew. The number of steps is
    logarithmic in the component size, and each step's result is materialized.
    """
    edges_df = _orient_edges(pairs_df)
    while True:
        edges_df = materialize(edges_df.distinct(), "links")
        bidirectional_df = edges_df.union(edges_df.select("root", "node"))
        nodes_df = materialize(
            bidirectional_df.groupBy("node").agg(
                least(F.min("root"), "node").alias("least"),
                count("*").alias("degree"),
            ),
            "linked-nodes",
        )
        if nodes_df.filter("least < node AND degree > 1").isEmpty():
            return edges_df
        hot_keys = HotKeys.of(nodes_df, "node", "degree")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        centres_df = nodes_df.select(col("node").alias("root"), "least")
        joined_df = hot_keys.join(edges_df, centres_df, "root", spread_by="node")
        edges_df = materialize(
            joined_df.select("node", col("least").alias("root")), "links"
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
        source_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        joined_df = hot_keys.join(edges_df, min_neighbour_df, "node", spread_by="root")
        edges_df = _orient_edges(joined_df.select(source_node, "least"))


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    return (
        pairs_df.toDF("a", "b")
        .filter("a != b")
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
    )
