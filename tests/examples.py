"""Synthetic feature data with a known pattern for tests."""

from pyspark.sql import DataFrame, SparkSession
from gridmorrow.operators.features import FEATURE_VIEWS, FEATURES, view_column_name


def make_feature_df(
    spark: SparkSession, n_series: int, n_days: int, ratio_expr: str, **features: str
) -> DataFrame:
    """Build half-hourly rows from 2025-01-01 with level 100. Features default to 1 unless given as SQL.

    Feature expressions and ``ratio_expr`` may reference ``slot``, ``series_id``, ``day_no`` and the unique ``id``.
    """
    feature_exprs = {
        name: features.get(name, "1") for name in FEATURES if name != "slot"
    }
    columns = {
        view_column_name(view, name): expr
        for name, expr in feature_exprs.items()
        for view in FEATURE_VIEWS
    }
    return spark.range(n_series * n_days * 48, numPartitions=2).selectExpr(
        f"id div {n_days * 48} AS series_id",
        f"int(id div 48 % {n_days}) AS day_no",
        "int(id % 48) AS slot",
        "date_add('2025-01-01', day_no) AS day_local",
        "timestamp_seconds(86400L * unix_date(day_local) + 1800 * slot) AS ts_utc",
        *(f"double({expr}) AS {name}" for name, expr in columns.items()),
        f"double({ratio_expr}) AS y_ratio",
        "100D AS level",
        "level * y_ratio AS y",
    )
