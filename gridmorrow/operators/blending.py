"""Blend the model and benchmark forecasts, with weights fitted on the errors available at the cutoff.

Given relative errors a and b, the blend's error is b + w(a - b). The least-squares weight is
w = sum(b(b - a)) / sum((a - b)^2), so each day contributes only two sums to the rolling windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions.errors import mape, relative_error
from gridmorrow.functions.numbers import is_strictly_less
from gridmorrow.operators.blocks import DayBlocks
from gridmorrow.operators.calibration import MIN_DAYS
from gridmorrow.protocol import KNOWN_LAG_DAYS

WINDOW_DAYS = 56
# Forecasts are treated as identical if the mean squared difference of their errors is below this.
MIN_FORECAST_DIFF = 1e-12
DEFAULT_WEIGHT = 0.5

BLOCKS = DayBlocks("target_day", back=WINDOW_DAYS + KNOWN_LAG_DAYS - 1)
_VALUE_COLUMNS = ("actual", "model_cal", "bench_cal")


def _forecast_diff() -> Column:
    """Return the relative error difference a - b. Null unless the row has both forecasts and a nonzero actual."""
    return relative_error("model_cal") - relative_error("bench_cal")


def blend_forecasts(backtest_df: DataFrame) -> DataFrame:
    """Return each calibrated row with the model's ``weight``, the ``n_days`` used to fit it, and the ``blend``.

    The forecasts are weighted equally if there is too little history or they are indistinguishable.
    If one forecast is null, the blend falls back to the other.
    """
    error_diff = _forecast_diff()
    history_window = BLOCKS.window(-BLOCKS.back, -KNOWN_LAG_DAYS)
    daily_df = (
        BLOCKS.spread(
            backtest_df.select("series_id", "target_day", "ts_utc", *_VALUE_COLUMNS)
        )
        .groupBy(*BLOCKS.day_key)
        .agg(
            F.collect_list(F.struct("ts_utc", *_VALUE_COLUMNS)).alias("rows"),
            F.count(error_diff).alias("n_usable"),
            F.sum(error_diff * error_diff).alias("squares"),
            F.sum(-error_diff * relative_error("bench_cal")).alias("products"),
        )
    )
    n_days = F.count_if(F.col("n_usable") > 0).over(history_window)
    n_usable, sum_squares, sum_products = (
        F.sum(name).over(history_window) for name in ("n_usable", "squares", "products")
    )
    optimal_weight = F.least(
        F.greatest(F.try_divide(sum_products, sum_squares), F.lit(0.0)), F.lit(1.0)
    )
    can_fit_weight = (n_days >= MIN_DAYS) & (
        F.try_divide(sum_squares, n_usable) >= MIN_FORECAST_DIFF
    )
    weighted_df = daily_df.withColumns(
        {
            "n_days": n_days,
            "weight": F.when(can_fit_weight, optimal_weight).otherwise(DEFAULT_WEIGHT),
        }
    )
    blend = F.expr(
        "coalesce(weight * model_cal + (1 - weight) * bench_cal, model_cal, bench_cal) AS blend"
    )
    return (
        BLOCKS.gather(weighted_df)
        .select("*", F.inline("rows"))
        .select(
            "series_id",
            "ts_utc",
            "target_day",
            *_VALUE_COLUMNS,
            "n_days",
            "weight",
            blend,
        )
    )


def score_blend(blended_df: DataFrame) -> DataFrame:
    """Compute blend, model and benchmark MAPE on each series' valid rows, and flag where the blend beats both."""
    forecasts = {"blend": "blend", "model": "model_cal", "bench": "bench_cal"}
    return (
        blended_df.filter(_forecast_diff().isNotNull())
        .groupBy("series_id")
        .agg(
            F.count("*").alias("half_hours"),
            *(mape(column).alias(f"mape_{name}") for name, column in forecasts.items()),
            F.avg("weight").alias("mean_weight"),
        )
        .withColumn(
            "beats_both",
            is_strictly_less("mape_blend", F.least("mape_model", "mape_bench")),
        )
    )
