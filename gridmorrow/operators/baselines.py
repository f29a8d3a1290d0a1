"""Simple baseline forecasts that any model must outperform."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.errors import mape, rmse
from gridmorrow.operators.splits import get_fold_test_rows
from gridmorrow.protocol import KNOWN_LAG_DAYS

NAIVE_FORECASTS = ("naive_d7", "seasonal_d7_d14")


def with_naive_forecasts(features_df: DataFrame) -> DataFrame:
    """Add seasonal naive forecasts: the slot's 7-day lagged load, and the mean of its 7- and 14-day lags."""
    load_d7 = F.col("lag_d7_r") * F.col("level")
    load_d14 = F.col("lag_d14_r") * F.col("level")
    return features_df.withColumns(
        {"naive_d7": load_d7, "seasonal_d7_d14": (load_d7 + load_d14) / 2}
    )


def naive_vs_benchmark(features_df: DataFrame) -> DataFrame:
    """Compute error metrics for the 7-day naive and grid operator forecasts, per series and local year."""
    forecasts = {"naive": "naive_d7", "bench": "bench"}
    return (
        with_naive_forecasts(features_df)
        .filter(F.col("y") != 0)
        .groupBy("series_id", F.year("day_local").alias("local_year"))
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count(column).alias(f"n_{name}") for name, column in forecasts.items()),
            *(
                mape(column, "y").alias(f"mape_{name}")
                for name, column in forecasts.items()
            ),
            *(
                rmse(column, "y").alias(f"rmse_{name}")
                for name, column in forecasts.items()
            ),
        )
    )


def profile_backtest(features_df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Build a walk-forward backtest that predicts from the mean ``y_ratio`` per series, weekday and slot.

    The training window expands with each fold, so profiles are cumulative sums over months and rows
    are not duplicated per fold. Each window partition grows by one row per week.
    """
    day = F.col("day_local")
    profile_window = Window.partitionBy("series_id", "weekday", "slot").orderBy(
        "month_no"
    )
    ratio = F.when(F.col("trainable"), F.col("y_ratio"))
    available_next_month = F.date_add(day, KNOWN_LAG_DAYS - 1) <= F.last_day(day)

    def aggregate_training_rows(agg_func) -> Column:
        earlier_months = agg_func(ratio).over(
            profile_window.rangeBetween(Window.unboundedPreceding, -2)
        )
        last_month = agg_func(F.when(available_next_month, ratio)).over(
            profile_window.rangeBetween(-1, -1)
        )
        return F.zeroifnull(earlier_months) + F.zeroifnull(last_month)

    profiles_df = features_df.withColumns(
        {"weekday": F.weekday(day), "month_no": clock.month_index(day)}
    ).withColumns(
        {
            "n_train": aggregate_training_rows(F.count),
            "total": aggregate_training_rows(F.sum),
        }
    )
    return get_fold_test_rows(profiles_df, folds_df).select(
        "series_id",
        "ts_utc",
        "day_local",
        "slot",
        "fold",
        F.col("y").alias("actual"),
        "n_train",
        (F.try_divide("total", "n_train") * F.col("level")).alias("pred"),
    )
