"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.frames import lookup_table, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no output row. No step increases the edge count or collects a node's adjacency
    list, and the number of steps is roughly logarithmic in the size of the largest component.
    """
    edges_df = materialize(
        pairs_df.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return lookup_table(
        edges_df.groupBy(F.col("node").alias("centre")).agg(
            F.min("root").alias("smallest")
        )
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges_df.join(
        _min_neighbours(edges_df), F.col("root") == F.col("centre"), "left"
    ).select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(_min_neighbours(edges_df), F.col("node") == F.col("centre"))
        .select(relinked_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees_df.filter((F.col("has_root") == 1) & (F.col("degree") > 1)).isEmpty()
