"""Distributed prefix sums that scale to arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.llm.frames import lookup_table, materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_key: Column,
    order_by: list[Column | str],
    sum_cols: dict[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``sum_cols``, add ``name`` as the per-group exclusive prefix sum of ``column``.

    A plain window would sort an entire group in a single task. Instead, rows are range-partitioned,
    each partition is summed independently, and only the partition totals are combined. The result
    is independent of partition boundaries, provided that ``order_by`` has no ties.
    """
    partitioned = materialize(
        df.withColumn("_group", F.struct(group_key.alias("value")))
        .repartitionByRange("_group", *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_partitions), F.lit(0))
                for name in sum_cols
            }
        )
    )
    local_sums = {
        name: F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))
        for name, column in sum_cols.items()
    }
    return (
        partitioned.join(lookup_table(offsets), ["_group", "_range"])
        .withColumns({name: F.col(name) + local_sums[name] for name in sum_cols})
        .drop("_group", "_range")
    )
