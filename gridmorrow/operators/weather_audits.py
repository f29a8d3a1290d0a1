"""Audits of weather input completeness and of the potential leakage from more recent forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.errors import rmse, share
from gridmorrow.operators.packing import SPAN_KEY, unpack_hours
from gridmorrow.operators.weather import (
    POINT_KEY,
    VINTAGES,
    aggregate_point_totals,
    with_morning_flags,
    with_utc_year,
)


def archive_gaps(day_ahead_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Count the gap-filled and still-null forecast hours per point and UTC month."""
    weights_df = points_df.join(aggregate_point_totals(points_df), "series_id").select(
        *POINT_KEY, (F.col("weight") / F.col("total_weight")).alias("weight_share")
    )
    month_start = F.trunc(clock.to_utc_date("ts_utc"), "month")
    return (
        day_ahead_df.groupBy(*POINT_KEY, month_start.alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if("filled").alias("n_filled"),
            F.count_if(F.col("temperature_2m").isNull()).alias("n_empty"),
            share("filled").alias("filled_share"),
        )
        .join(weights_df, POINT_KEY, "left")
    )


def vintage_errors(
    vintages_df: DataFrame, observations_df: DataFrame, config_df: DataFrame
) -> DataFrame:
    """Compute each forecast vintage's temperature error metrics for local mornings and afternoons."""
    actuals_df = observations_df.select(
        *SPAN_KEY, F.col("temperature_2m").alias("actual")
    )
    joined_df = vintages_df.join(actuals_df.hint("merge"), SPAN_KEY)
    error = F.col("forecast") - F.col("actual")
    return (
        unpack_hours(with_morning_flags(joined_df, config_df))
        .withColumn(
            "day_half", F.when(F.col("morning"), "morning").otherwise("afternoon")
        )
        .unpivot(["series_id", "day_half", "actual"], VINTAGES, "vintage", "forecast")
        .filter(error.isNotNull())
        .groupBy("series_id", "vintage", "day_half")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            rmse("forecast").alias("rmse"),
        )
    )


def yearly_coverage(observed_df: DataFrame) -> DataFrame:
    """Compute each raw variable's non-null count and unweighted mean per series and UTC year."""
    columns_by_alias = {
        "temp": "temperature_2m",
        "cloud": "cloud_cover",
        "wind": "wind_speed_10m",
    }
    return (
        with_utc_year(observed_df)
        .groupBy("series_id", "utc_year")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count(name).alias(f"n_{alias}")
                for alias, name in columns_by_alias.items()
            ),
            *(
                F.avg(name).alias(f"mean_{alias}")
                for alias, name in columns_by_alias.items()
            ),
        )
    )
