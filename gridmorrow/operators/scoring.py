"""Score a backtest against the grid operator's benchmark.

All metrics are rolled up from ``aggregate_daily_totals``, so a report that combines pooled
row-level errors with daily win counts scans the half-hourly rows only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import errors
from gridmorrow.functions.numbers import round_for_comparison, is_strictly_less
from gridmorrow.operators.baselines import NAIVE_FORECASTS, with_naive_forecasts
from gridmorrow.protocol import MIN_SLOTS_PER_DAY

FORECASTS = (
    "model_cal",
    "bench_cal",
    "model",
    "bench",
    *NAIVE_FORECASTS,
    "model_perfect_weather",
)
DAY_KEY = ["series_id", "target_day"]


def build_comparable_rows(
    backtest: DataFrame, features: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the naive forecasts and exclude days that used filled weather, for all forecasts alike.

    Filled weather is more recent than the data the benchmark had, which would give the model an unfair
    advantage. ``extra_cols`` names columns to pass through from ``features``, which has one row per half-hour.

    Rows are matched by timestamp but filtered by day. Partitioning both tables by series lets both steps
    and the downstream per-series metrics share one shuffle. The size of a series is bounded by its date range.
    """
    feature_cols = ["temp_fc_filled", *NAIVE_FORECASTS, *extra_cols]
    baselines = with_naive_forecasts(features).select(
        "series_id", "ts_utc", *feature_cols
    )
    is_relevant = (
        F.col("temp_fc_filled") | F.coalesce("naive_d7", *extra_cols).isNotNull()
    )
    timestamp_window = Window.partitionBy("series_id", "ts_utc")
    has_filled_weather = (
        F.count_if("temp_fc_filled").over(Window.partitionBy(*DAY_KEY)) > 0
    )
    return (
        backtest.drop(*NAIVE_FORECASTS)
        .withColumn("is_forecast", F.lit(True))
        .unionByName(baselines.filter(is_relevant), allowMissingColumns=True)
        .repartition("series_id")
        .withColumns(
            {name: F.max(name).over(timestamp_window) for name in feature_cols}
        )
        .filter("is_forecast")
        .withColumn("tainted", has_filled_weather)
        .filter(~F.col("tainted"))
        .select(
            "series_id",
            "ts_utc",
            "target_day",
            "actual",
            *FORECASTS,
            "lo",
            "hi",
            *extra_cols,
        )
    )


def has_all_forecasts() -> Column:
    """Check that a row has a nonzero actual and a value for every forecast."""
    return F.expr(
        " AND ".join(["actual != 0", *(f"{name} IS NOT NULL" for name in FORECASTS)])
    )


def aggregate_daily_totals(scored: DataFrame) -> DataFrame:
    """Sum each forecast's errors per series and day, and compare model and benchmark on rows with all forecasts.

    A day is ``complete`` when enough rows have all the forecasts. Only complete days have a winner.
    """
    is_comparable = has_all_forecasts()
    has_interval = F.col("lo").isNotNull()
    aggregates = {
        "half_hours": F.count("*"),
        "n_common": F.count_if(is_comparable),
        "n_intervals": F.count_if(has_interval),
        "n_inside": F.count_if(errors.is_within_interval()),
    }
    for name in FORECASTS:
        relative_error = errors.relative_error(name)
        squared_error = errors.squared_error(name)
        abs_pct_error = F.abs(relative_error) * 100
        aggregates |= {
            f"n_relative_{name}": F.count(relative_error),
            f"sum_relative_{name}": F.sum(relative_error),
            f"sum_percent_{name}": F.sum(abs_pct_error),
            f"n_squared_{name}": F.count(squared_error),
            f"sum_squared_{name}": F.sum(squared_error),
            f"mape_{name}": F.avg(F.when(is_comparable, abs_pct_error)),
        }
    is_complete = F.col("n_common") >= MIN_SLOTS_PER_DAY
    return (
        scored.groupBy(*DAY_KEY)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                "complete": is_complete,
                "model_wins": F.when(
                    is_complete, is_strictly_less("mape_model_cal", "mape_bench_cal")
                ),
                "model_wins_raw": F.when(
                    is_complete, is_strictly_less("mape_model", "mape_bench")
                ),
            }
        )
    )


def _pooled_mean(sum_col: str, count_col: str) -> Column:
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def _pooled_mape(name: str) -> Column:
    return _pooled_mean(f"sum_percent_{name}", f"n_relative_{name}")


def _pooled_bias(name: str) -> Column:
    return _pooled_mean(f"sum_relative_{name}", f"n_relative_{name}") * 100


def _pooled_rmse(name: str) -> Column:
    return F.sqrt(_pooled_mean(f"sum_squared_{name}", f"n_squared_{name}"))


def win_counts() -> list[Column]:
    """Return the ``n_days``, ``days_won`` and ``win_rate`` aggregates over days with a non-null result."""
    return [
        F.count("model_wins").alias("n_days"),
        F.count_if("model_wins").alias("days_won"),
        errors.share("model_wins").alias("win_rate"),
    ]


def daily_errors(totals: DataFrame) -> DataFrame:
    """Return the complete days, with each forecast's MAPE over the same half-hours and the win flags."""
    return totals.filter("complete").select(
        *DAY_KEY,
        F.col("n_common").alias("n_rows"),
        *(f"mape_{name}" for name in FORECASTS),
        "model_wins",
        "model_wins_raw",
    )


def forecast_accuracy(totals: DataFrame) -> DataFrame:
    """Compute error metrics and MAPE rank per series and forecast, over all rows that have that forecast."""
    scores = [
        F.struct(
            F.lit(name).alias("forecast"),
            F.sum(f"n_squared_{name}").alias("n_rows"),
            _pooled_mape(name).alias("mape"),
            _pooled_rmse(name).alias("rmse"),
            _pooled_bias(name).alias("bias"),
        )
        for name in FORECASTS
    ]
    rank_window = Window.partitionBy("series_id").orderBy(
        round_for_comparison("mape").asc_nulls_last()
    )
    return (
        totals.groupBy("series_id")
        .agg(F.array(*scores).alias("scores"))
        .select("series_id", F.inline("scores"))
        .withColumn(
            "mape_rank", F.when(F.col("mape").isNotNull(), F.rank().over(rank_window))
        )
    )


def yearly_scorecard(totals: DataFrame) -> DataFrame:
    """Compute pooled errors and win counts per series and ``period`` (each calendar year, plus 'all')."""
    periods = F.array(F.year("target_day").cast("string"), F.lit("all"))
    return (
        totals.withColumn("period", F.explode(periods))
        .groupBy("series_id", "period")
        .agg(
            F.sum("half_hours").alias("half_hours"),
            _pooled_mape("model_cal").alias("mape_model"),
            _pooled_mape("bench_cal").alias("mape_bench"),
            _pooled_mape("bench").alias("mape_bench_raw"),
            _pooled_mape("naive_d7").alias("mape_naive_d7"),
            *win_counts(),
        )
    )


def overall_scorecard(totals: DataFrame, backtest: DataFrame) -> DataFrame:
    """Compute each series' published metrics and the number of backtest days excluded for filled weather."""
    day_counts = backtest.groupBy("series_id").agg(
        F.count_distinct("target_day").alias("all_days")
    )
    metrics = {"mape": _pooled_mape, "rmse": _pooled_rmse}
    return (
        totals.groupBy("series_id")
        .agg(
            F.min("target_day").alias("first_day"),
            F.max("target_day").alias("last_day"),
            F.sum("half_hours").alias("half_hours"),
            F.count("*").alias("scored_days"),
            *win_counts(),
            errors.share("model_wins_raw").alias("win_rate_raw"),
            _pooled_bias("bench").alias("bench_bias"),
            _pooled_mean("n_inside", "n_intervals").alias("coverage"),
            *(
                metric_fn(name).alias(f"{metric}_{name}")
                for name in FORECASTS
                for metric, metric_fn in metrics.items()
            ),
        )
        .join(day_counts, "series_id")
        .withColumn("scored_days", F.col("all_days") - F.col("scored_days"))
        .withColumnRenamed("scored_days", "days_excluded")
        .drop("all_days")
    )
