"""Explicit schemas for the landing-zone tables. Schemas are never inferred from the files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WEATHER_VALUES = """
    temperature_2m double, cloud_cover double, shortwave_radiation double, wind_speed_10m double
"""

LANDED_SCHEMAS = {
    "series_config": """
        series_id bigint, label string, timezone string, holidays_code string,
        history_start date, backtest_start date,
        exclude_from_training array<struct<start_day: date, end_day: date, reason: string>>
    """,
    "load_feed": """
        series_id bigint, feed string, fetched_at timestamp, date_heure timestamp,
        consommation string, prevision_j1 string, prevision_j string
    """,
    "weather_points": "series_id bigint, point string, lat double, lon double, weight double",
    "weather_observed": f"""
        series_id bigint, point string, ts_utc timestamp, fetched_at timestamp, {WEATHER_VALUES}
    """,
    "weather_runs": """
        series_id bigint, point string, ts_utc timestamp,
        temperature_2m_previous_day1 double, temperature_2m_previous_day2 double
    """,
    "weather_fallback": "series_id bigint, point string, ts_utc timestamp, temperature_2m double",
    "weather_payloads": """
        payload_id bigint, series_id bigint, issued_at timestamp, points array<string>, body string
    """,
    "backtest_forecasts": """
        series_id bigint, ts_utc timestamp, target_day date,
        actual double, bench double, model double, model_perfect_weather double
    """,
    "forecast_issues": """
        series_id bigint, target_day date, ts_utc timestamp, issued_at timestamp,
        model_version string, pred_raw double, pred double, lo double, hi double,
        bench double, actual double, actual_source string
    """,
    "training_runs": """
        run_id bigint, series_id bigint, decided_at timestamp, model_version string,
        holdout_end date, forced boolean, challenger_mape double, replica_mape double,
        params struct<num_rounds: int, learning_rate: double, num_leaves: int>
    """,
    "holiday_rules": """
        holidays_code string, holiday_name string, month_no int, day_no int, easter_offset int
    """,
    "school_holidays": """
        holidays_code string, zones string, population string, description string,
        start_date string, end_date string
    """,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to ``schema`` by name: cast types, add missing columns as null and drop extras."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def create_single_row_df(
    spark: SparkSession, *columns: Column, **values: object
) -> DataFrame:
    """Create a single-row DataFrame from column expressions and named literal values."""
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*literals, *columns)
