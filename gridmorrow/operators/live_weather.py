"""Derive the weather inputs for the day-ahead prediction from archived live forecast snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.operators.weather import POINT_HOUR_KEY, POINT_KEY
from gridmorrow.protocol import WEATHER_VARIABLES
from gridmorrow.session import estimate_num_partitions
from gridmorrow.skew import skew_join_aggregate

SNAPSHOT_KEY = ["series_id", "issued_at"]
# One megabyte of the archive holds about 300,000 hourly rows, enough for one aggregation task.
ARCHIVE_EXPANSION_FACTOR = 16


def get_latest_forecasts(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot's full row and the snapshot count for each point and hour.

    Rows are repartitioned before grouping so that no task has to aggregate an entire file.
    """
    repartitioned = snapshots.repartition(
        estimate_num_partitions(snapshots, ARCHIVE_EXPANSION_FACTOR), *POINT_HOUR_KEY
    )
    return repartitioned.groupBy(*POINT_HOUR_KEY).agg(
        F.max("issued_at").alias("issued_at"),
        *(F.max_by(name, "issued_at").alias(name) for name in WEATHER_VARIABLES),
        F.count("*").alias("n_snapshots"),
    )


def compute_latest_snapshot_means(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the weighted hourly means of each series' latest snapshot.

    A mean is null if any point in the snapshot is missing its value or weight.
    """

    def compute_weighted_mean(variable: str) -> Column:
        weighted_value = F.col(variable) * F.col("weight")
        return F.when(
            F.count(weighted_value) == F.count("*"),
            F.sum(weighted_value) / F.sum("weight"),
        )

    latest_snapshot_keys = snapshots.groupBy("series_id").agg(
        F.max("issued_at").alias("issued_at")
    )
    return (
        skew_join_aggregate(snapshots, latest_snapshot_keys, SNAPSHOT_KEY, "left_semi")
        .join(points.select(*POINT_KEY, "weight"), POINT_KEY, "left")
        .groupBy(*SNAPSHOT_KEY, "ts_utc")
        .agg(
            *(
                compute_weighted_mean(name).alias(short_name)
                for name, short_name in WEATHER_VARIABLES.items()
            )
        )
    )


def interpolate_half_hours(hourly: DataFrame) -> DataFrame:
    """Upsample an hourly snapshot to the half-hourly grid, filling one step after each non-null value.

    That step is linearly interpolated towards the next non-null value, or forward-filled if there is
    none. Window partitions hold one row per hour of a snapshot, so the forecast horizon bounds their size.
    """
    descending_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc("hour"))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    hour, step = F.col("hour"), F.col("step")
    variables = WEATHER_VARIABLES.values()

    def interpolate_next_step(name: str) -> Column:
        value = F.col(name)
        next_value = F.last(value, ignorenulls=True).over(lookahead_window)
        next_hour = F.min(F.when(value.isNotNull(), hour)).over(lookahead_window)
        return F.coalesce(value + (next_value - value) / (next_hour - hour), value)

    def get_step_value(name: str) -> Column:
        return F.when(step == hour, F.col(name)).when(
            step == hour + 1, F.col(f"{name}_half_past")
        )

    return (
        hourly.withColumn("hour", clock.timestamp_to_step("ts_utc"))
        .select(
            "*",
            F.coalesce(F.min(hour).over(lookahead_window) - 1, hour).alias("last_step"),
            *(
                interpolate_next_step(name).alias(f"{name}_half_past")
                for name in variables
            ),
        )
        .withColumn("step", F.explode(F.sequence(hour, "last_step")))
        .select(
            "series_id",
            clock.step_to_timestamp(step).alias("ts_utc"),
            "issued_at",
            *(get_step_value(name).alias(name) for name in variables),
        )
    )
