"""Queries for staged load data, weather data and the feature mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.jobs import warehouse
from gridmorrow.operators import consumption, mart, weather, weather_audits
from gridmorrow.operators.packing import unpack_hours
from gridmorrow.plans import reading, open_writable_workspace
from gridmorrow.protocol import FORECAST_D1, WEATHER_VARIABLES, WEATHER_VIEWS
from gridmorrow.sources import catalog


def stage_consumption(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one load row per series and half-hour, reconciled from both feeds."""
    return reading(spark, data_dir, **options).consumption()


def upsert_consumption(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert today's exports into the staged consumption table and return the changes.

    If the table does not exist, it is first initialized from the exports fetched before today.
    """
    ws = open_writable_workspace(spark, data_dir, **options)
    if not ws.holds(catalog.CONSUMPTION):
        prior_exports = ws.exports().filter(
            F.col("fetched_at") < clock.midnight_utc(F.lit(ws.run_date))
        )
        feeds = consumption.configured_feeds(prior_exports, ws.config(), ws.few_series)
        ws.table(catalog.CONSUMPTION).replace(
            consumption.stage_consumption(feeds, ws.config())
        )
    return warehouse.update_consumption(ws)


def stage_weather(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage observed and forecast weather for every point and return one row per view, point and hour."""
    hourly_df = unpack_hours(
        warehouse.stage_point_weather(
            open_writable_workspace(spark, data_dir, **options)
        )
    )
    return hourly_df.select(
        "weather_view", *weather.POINT_HOUR_KEY, *WEATHER_VARIABLES, "filled"
    )


def national_weather(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return population-weighted hourly weather per series, both observed and forecast."""
    return reading(spark, data_dir, **options).national_weather()


def build_mart(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build and validate the warehouse, and return the stored feature mart."""
    ws = open_writable_workspace(spark, data_dir, **options)
    warehouse.build_warehouse(ws)
    return ws.mart()


def live_weather_halfhourly(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest live weather snapshot per series as weighted half-hourly values."""
    return reading(spark, data_dir, **options).live_weather()


def overlay_live_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the mart with forecast weather replaced by the latest live snapshot where available."""
    ws = reading(spark, data_dir, **options)
    forecast_columns = [f"{name}_fc" for name in WEATHER_VARIABLES.values()]
    days = ws.days(WEATHER_VIEWS)
    return mart.half_hours(
        mart.overlay_forecast(days, ws.live_weather(), ws.config())
    ).select(
        "series_id",
        "ts_utc",
        "day_local",
        "slot",
        "y",
        "temp_obs",
        *forecast_columns,
        "overlaid",
    )


def weather_archive_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report filled and still-missing values in the forecast archive by point and month."""
    ws = reading(spark, data_dir, **options)
    return weather_audits.archive_gaps(ws.point_weather(FORECAST_D1), ws.points())


def weather_vintage_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return temperature forecast errors against observations for each forecast vintage."""
    ws = reading(spark, data_dir, **options)
    observations = weather.get_latest_observations(ws.landing.read("weather_observed"))
    return weather_audits.vintage_errors(
        ws.forecast_vintages(), observations, ws.config()
    )
