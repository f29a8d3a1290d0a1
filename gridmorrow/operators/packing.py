"""Pack consecutive timestamps into arrays and unpack them into rows.

The cost of shuffles, joins and windows depends far more on row count than on data size. Packing
stores a day of load or a span of a point's weather in one row, which is exploded only when needed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridmorrow.functions import clock

# Must divide 24 so that no span crosses UTC midnight. Larger values would exceed codegen limits.
SPAN_HOURS = 8
SPAN_KEY = ["series_id", "point", "span"]
UTC_DAY_KEY = ["series_id", "day_utc"]


def hourly_array_expr(template: str) -> Column:
    """Build an array by expanding a SQL template for each hour ``{n}`` of a span.

    Unlike ``transform``, this supports whole-stage code generation.
    """
    return F.expr(
        f"array({', '.join(template.format(n=n) for n in range(SPAN_HOURS))})"
    )


def pack_hours(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate by series, point and hour, returning one row per ``span`` of ``SPAN_HOURS`` hours.

    Each SQL aggregate becomes an array with one element per hour. Pivoting keeps the aggregation
    buffer at a fixed size regardless of duplicate hours, and reduces the row count before the shuffle.
    """
    epoch_hour = F.floor(F.unix_seconds("ts_utc") / clock.HOUR_SECONDS)
    return (
        rows.withColumns(
            {
                "span": F.floor(epoch_hour / SPAN_HOURS),
                "hour_no": F.pmod(epoch_hour, SPAN_HOURS),
            }
        )
        .groupBy(*SPAN_KEY)
        .agg(
            F.expr("bit_or(shiftleft(1, int(hour_no))) AS present"),
            *(
                hourly_array_expr(aggregate + " FILTER (WHERE hour_no = {n})").alias(
                    name
                )
                for name, aggregate in aggregates.items()
            ),
        )
    )


def span_hour_timestamp(hour_offset: Column | int) -> Column:
    """Return the timestamp at the given hour offset within a row's span."""
    return F.timestamp_seconds(
        (F.col("span") * SPAN_HOURS + hour_offset) * clock.HOUR_SECONDS
    )


def unpack_hours(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per present hour, with its ``ts_utc`` and its value from each array."""
    array_cols = [
        field.name for field in spans.schema if isinstance(field.dataType, ArrayType)
    ]
    hour_offset = F.col("hour_no")
    return (
        spans.selectExpr("*", f"explode(sequence(0, {SPAN_HOURS - 1})) AS hour_no")
        .filter("getbit(present, hour_no) = 1")
        .withColumns(
            {
                "ts_utc": span_hour_timestamp(hour_offset),
                **elements(array_cols, hour_offset),
            }
        )
        .drop("present", "hour_no")
    )


def elements(array_cols: Iterable[str], index: Column) -> dict[str, Column]:
    """Map each array column name to its element at ``index``."""
    return {name: F.get(name, index) for name in array_cols}


def pack_entries(
    rows: DataFrame, key_cols: list[str], value_cols: Iterable[str]
) -> DataFrame:
    """Collect each day's rows into a time-ordered ``entries`` array. Expects at most one row per timestamp."""
    entries = F.sort_array(F.collect_list(F.struct("ts_utc", *value_cols)))
    return rows.groupBy(*key_cols).agg(entries.alias("entries"))


def join_aligned_entries(
    days: DataFrame, packed: DataFrame, join_keys: list[str], timestamps: Column
) -> DataFrame:
    """Left-join ``entries`` to the days, aligned to ``timestamps`` with null for missing entries.

    Packed tables are far larger than their source files suggest, so the merge hint stops Spark
    from broadcasting one based on its size estimate.
    """
    right = packed.selectExpr("*", "entries.ts_utc AS held").hint("merge")
    entry_timestamps = F.col("held")
    entries = F.col("entries")
    matched = F.transform(
        timestamps,
        lambda ts: F.get(entries, F.array_position(entry_timestamps, ts) - 1),
    )
    aligned = F.when(entry_timestamps == timestamps, entries).when(
        entry_timestamps.isNotNull(), matched
    )
    return days.join(right, join_keys, "left").withColumn("entries", aligned)
