"""Skew-aware join of a large table to a per-key aggregate."""

from pyspark.sql import DataFrame

# At two narrow rows per series, this limit corresponds to a broadcast of about 100 MB.
MAX_BROADCAST_SERIES = 500_000


def skew_join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on, how: str = "inner"
) -> DataFrame:
    """Join to a table aggregated by the join key, allowing skewed partitions to be split.

    When the aggregate is too large to broadcast, adaptive query execution splits skewed partitions
    across tasks, but only if both sides read directly from a shuffle. An aggregate would reuse its
    existing partitioning, so a rebalance hint forces an extra shuffle on this smaller side.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)
