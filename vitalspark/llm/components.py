"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.frames import checkpoint_table, skew_aware_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Self-loops are ignored. Each step preserves connectivity and never increases the edge count;
    even long chains converge to stars in about log(n) steps.
    """
    node_cols = edge_list.columns
    edges = checkpoint_table(
        edge_list.select(
            F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_table(_small_star(_large_star(edges)))
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = skew_aware_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    ends = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0
