"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cutsmith.llm.scratch import Scratch


def connected_components(raw_edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``raw_edges_df`` has two integer columns; direction, duplicates and self-loops are ignored. Each step computes a
    per-node minimum using partial aggregation and joins it back from a materialized table, so Spark can split a skewed
    node's edges across tasks. Adjacency lists are never collected. The step count is logarithmic in the longest path.
    """
    edges_df = scratch.table(_canonicalize_edges(raw_edges_df.toDF("a", "b")))
    while True:
        nodes_df = scratch.table(
            edges_df.selectExpr(
                "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
            )
            .groupBy("node")
            .agg(F.min("other").alias("least"), count("*").alias("degree"))
            .filter("least < node")
        )
        if nodes_df.filter("degree > 1").isEmpty():
            return edges_df.selectExpr("high AS node", "low AS root")
        # Link each node's larger neighbours to its minimum neighbour (large-star), then its smaller ones (small-star).
        edges_df = edges_df.join(nodes_df, expr("low = node"), "left").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        min_neighbour_df = scratch.table(
            edges_df.groupBy("high").agg(F.min("low").alias("least"))
        )
        small_star_df = edges_df.join(min_neighbour_df, "high").selectExpr(
            "if(low = least, high, low) AS a", "least AS b"
        )
        edges_df = scratch.table(_canonicalize_edges(small_star_df))


def add_root_rows(components_df: DataFrame) -> DataFrame:
    """Extend the output of ``connected_components`` with a row mapping each root to itself."""
    return components_df.union(
        components_df.selectExpr("root AS node", "root").distinct()
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
