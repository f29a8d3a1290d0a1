"""Bias correction and conformal intervals from the errors known at the forecast cutoff.

Both use exact quantiles of all errors in a trailing window. Each day's rows are packed into one
array, so a quantile costs one primitive sort per day rather than per row, and the second window
(over calibrated errors) runs after the first without another shuffle.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName, as_column
from gridmorrow.functions.errors import mape, relative_error, share
from gridmorrow.functions.statistics import quantile_of_sorted
from gridmorrow.operators.blocks import DayBlocks
from gridmorrow.protocol import KNOWN_LAG_DAYS

BIAS_WINDOW_DAYS = 28
INTERVAL_WINDOW_DAYS = 56
# Minimum number of days with data in the window before a backtest is calibrated.
MIN_DAYS = 14
TARGET_COVERAGE = 0.8
# Approximate half-width: days per quantile sketch, and minimum errors in a window to use sketches.
SUMMARY_DAYS = 14
MIN_SUMMARIZED_ERRORS = 2000
# Clamp quantile levels this far from 0 and 1 so that a single outlier cannot determine the result.
MIN_TAIL_PROBABILITY = 0.01


def _lookback_days(window_days: int) -> int:
    return window_days + KNOWN_LAG_DAYS - 1


# An interval depends on calibrated errors, each of which depends on its own bias window.
LOOKBACK_DAYS = _lookback_days(INTERVAL_WINDOW_DAYS) + _lookback_days(BIAS_WINDOW_DAYS)
BLOCKS = DayBlocks("target_day", back=LOOKBACK_DAYS)


def remove_bias(forecast: ColumnOrName, bias: ColumnOrName) -> Column:
    """Return the forecast corrected for a relative bias."""
    return F.try_divide(forecast, 1 + as_column(bias))


def interval_bounds(forecast: ColumnOrName) -> dict[str, Column]:
    """Return the ``lo`` and ``hi`` bounds of a forecast from the relative ``half_width`` column."""
    forecast = as_column(forecast)
    half_width = F.col("half_width")
    return {"lo": forecast * (1 - half_width), "hi": forecast * (1 + half_width)}


def _known_days_window(window_days: int) -> WindowSpec:
    return BLOCKS.window(-_lookback_days(window_days), -KNOWN_LAG_DAYS)


def _pack_days(df: DataFrame) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in ("series_id", "target_day")
    ]
    grouped_by_day = BLOCKS.spread(df).groupBy(*BLOCKS.day_key)
    return grouped_by_day.agg(F.collect_list(F.struct(*value_cols)).alias("rows"))


def _unpack_days(daily_df: DataFrame) -> DataFrame:
    return BLOCKS.gather(daily_df).select("*", F.inline("rows")).drop("rows")


def _collect_window_errors(
    daily_df: DataFrame, errors: Column, window_days: int
) -> DataFrame:
    """Add the window's non-null errors (``pool``), their count (``n_errors``) and days with data (``n_days``)."""
    return _with_window_errors(
        daily_df.withColumn("errors", F.array_compact(errors)), window_days
    )


def _with_window_errors(daily_df: DataFrame, window_days: int) -> DataFrame:
    window = _known_days_window(window_days)
    return daily_df.withColumns(
        {
            "pool": F.flatten(F.collect_list("errors").over(window)),
            "n_days": F.count("*").over(window),
            "n_errors": F.coalesce(
                F.sum(F.array_size("errors")).over(window), F.lit(0)
            ),
        }
    )


def _with_quantile(
    pooled_errors: DataFrame, output_col: str, q: float, min_days: int
) -> DataFrame:
    return (
        pooled_errors.withColumn(
            "pool", F.when(F.col("n_days") >= min_days, F.sort_array("pool"))
        )
        .withColumn(output_col, quantile_of_sorted("pool", q))
        .drop("errors", "pool")
    )


def _with_daily_bias(
    daily_df: DataFrame, forecast_col: str, min_days: int
) -> DataFrame:
    bias_col = f"{forecast_col}_bias"
    errors = F.transform(
        "rows", lambda row: relative_error(row[forecast_col], row["actual"])
    )
    medians = _with_quantile(
        _collect_window_errors(daily_df, errors, BIAS_WINDOW_DAYS),
        bias_col,
        0.5,
        min_days,
    )
    return medians.withColumn(bias_col, F.coalesce(bias_col, F.lit(0.0))).drop(
        "n_days", "n_errors"
    )


def _calibrated_errors() -> Column:
    def abs_relative_error(row: Column) -> Column:
        return F.abs(
            relative_error(remove_bias(row["model"], "model_bias"), row["actual"])
        )

    return F.transform("rows", abs_relative_error)


def _with_daily_half_width(daily_df: DataFrame, min_days: int) -> DataFrame:
    pooled_errors = _collect_window_errors(
        daily_df, _calibrated_errors(), INTERVAL_WINDOW_DAYS
    )
    return _with_quantile(pooled_errors, "half_width", TARGET_COVERAGE, min_days)


def _calibrated_columns(*forecast_cols: str) -> dict[str, Column]:
    return {f"{name}_cal": remove_bias(name, f"{name}_bias") for name in forecast_cols}


def correct_bias(df: DataFrame, *forecast_cols: str) -> DataFrame:
    """Add the trailing median bias ``<name>_bias`` and corrected ``<name>_cal`` for each forecast column.

    ``df`` must include ``series_id``, ``target_day`` and ``actual``. The bias is 0 during warm-up.
    """
    daily_df = _pack_days(df)
    for forecast_col in forecast_cols:
        daily_df = _with_daily_bias(daily_df, forecast_col, MIN_DAYS)
    return _unpack_days(daily_df).withColumns(_calibrated_columns(*forecast_cols))


def conformal_half_widths(predictions: DataFrame) -> DataFrame:
    """Compute each day's relative half-width: the 80th percentile of the calibrated model's recent errors."""
    daily_df = _pack_days(
        predictions.select("series_id", "target_day", "actual", "model")
    )
    daily_df = _with_daily_half_width(
        _with_daily_bias(daily_df, "model", MIN_DAYS), MIN_DAYS
    )
    return BLOCKS.gather(daily_df).select(
        "series_id", "target_day", "n_days", "n_errors", "half_width"
    )


def approx_conformal_half_widths(
    predictions: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Approximate ``conformal_half_widths`` with two-week quantile sketches, each reused by four windows.

    A sketch samples every ``stride``-th sorted error, so its rank error is at most half a stride.
    A few windows fall back to a full sort: those with too few errors, and those missing a sketch
    because its end date has no rows.
    """
    lags = range(KNOWN_LAG_DAYS, KNOWN_LAG_DAYS + INTERVAL_WINDOW_DAYS, SUMMARY_DAYS)
    max_error_strides = (len(lags) + 1) / 2
    stride = max(int(rank_error * MIN_SUMMARIZED_ERRORS / max_error_strides), 1)
    daily_df = _pack_days(
        predictions.select("series_id", "target_day", "actual", "model")
    )
    sorted_errors = F.sort_array(
        F.flatten(F.collect_list("errors").over(BLOCKS.window(1 - SUMMARY_DAYS, 0)))
    )
    size = F.array_size("fortnight")
    first_rank = F.lit((stride + 1) // 2)
    sample_ranks = F.when(
        size >= first_rank, F.sequence(first_rank, size, F.lit(stride))
    ).otherwise(F.array())
    sampled_errors = F.transform(
        sample_ranks, lambda rank: F.element_at("fortnight", rank)
    )
    lagged_sketches = [
        F.first("summary").over(BLOCKS.window(-lag, -lag)) for lag in lags
    ]
    n_errors = F.col("n_errors")
    merged_samples = F.sort_array(F.flatten("parts.kept"))
    can_approximate = (n_errors >= MIN_SUMMARIZED_ERRORS) & (
        F.aggregate("parts.size", F.lit(0), lambda acc, x: acc + x) == n_errors
    )
    estimate = F.element_at(
        merged_samples, F.round(TARGET_COVERAGE * n_errors / stride).cast("int")
    )
    exact = F.try_element_at(
        F.sort_array("pool"), F.floor(TARGET_COVERAGE * n_errors).cast("int") + 1
    )
    half_width = F.when(
        F.col("n_days") >= MIN_DAYS, F.when(can_approximate, estimate).otherwise(exact)
    )
    sketches_df = (
        _with_daily_bias(daily_df, "model", MIN_DAYS)
        .withColumn("errors", F.array_compact(_calibrated_errors()))
        .withColumn("fortnight", sorted_errors)
        .withColumn(
            "summary", F.struct(size.alias("size"), sampled_errors.alias("kept"))
        )
    )
    windowed_df = _with_window_errors(sketches_df, INTERVAL_WINDOW_DAYS).withColumn(
        "parts", F.array(*lagged_sketches)
    )
    return BLOCKS.gather(windowed_df).select(
        "series_id", "target_day", "n_days", "n_errors", half_width.alias("half_width")
    )


def with_trailing_quantiles(
    df: DataFrame, error_col: str, quantiles: dict[str, float], min_days: int
) -> DataFrame:
    """Add each day's named predictive quantiles of ``error_col``, from the eight weeks known at the cutoff.

    Errors within a day are correlated, so n days give an effective sample size of about n. Empirical
    quantiles of so small a sample undercover by a factor of (n - 1) / (n + 1), so the quantile
    levels are widened to compensate.
    """
    n_days = F.col("n_days")

    def predictive_quantile(q: float) -> Column:
        widened_q = 0.5 + (q - 0.5) * (n_days + 1) / F.greatest(n_days - 1, F.lit(1))
        clamped_q = F.least(
            F.greatest(widened_q, F.lit(MIN_TAIL_PROBABILITY)),
            F.lit(1 - MIN_TAIL_PROBABILITY),
        )
        return quantile_of_sorted("pool", clamped_q)

    pooled_errors = _collect_window_errors(
        _pack_days(df), F.col("rows")[error_col], INTERVAL_WINDOW_DAYS
    )
    daily_df = pooled_errors.withColumn(
        "pool", F.when(n_days >= min_days, F.sort_array("pool"))
    ).withColumns({name: predictive_quantile(q) for name, q in quantiles.items()})
    return _unpack_days(daily_df.drop("errors", "pool", "n_days", "n_errors"))


def calibrate_backtest(predictions: DataFrame, config: DataFrame) -> DataFrame:
    """Calibrate both model and benchmark, add prediction intervals, then drop the warm-up period.

    The benchmark targets real-time load while the model is trained on revised load, so both need
    the same correction or the difference in definitions would favour the model. Rows with a null
    actual or benchmark cannot be compared and are also dropped.
    """
    daily_df = _pack_days(predictions)
    for forecast_col in ("bench", "model"):
        daily_df = _with_daily_bias(daily_df, forecast_col, MIN_DAYS)
    evaluation_days = (
        _with_daily_half_width(daily_df, MIN_DAYS)
        .join(config.select("series_id", "backtest_start"), "series_id")
        .filter(F.col("target_day") >= F.col("backtest_start"))
    )
    return (
        _unpack_days(evaluation_days)
        .withColumns(_calibrated_columns("model", "bench"))
        .withColumns(interval_bounds("model_cal"))
        .dropna(subset=["actual", "bench"])
        .select(*predictions.columns, "model_cal", "bench_cal", "lo", "hi")
    )


def replay_live_calibration(predictions: DataFrame) -> DataFrame:
    """Replay live calibration over stored predictions day by day, starting with no history.

    Each day depends on the forecasts published before it. The bias depends only on raw errors,
    though, so the replay runs as two consecutive windows and needs no loop.
    """
    daily_df = _pack_days(
        predictions.select("series_id", "target_day", "actual", "model")
    )
    daily_df = _with_daily_half_width(_with_daily_bias(daily_df, "model", 0), 0)
    return (
        _unpack_days(daily_df)
        .withColumns(_calibrated_columns("model"))
        .withColumns(interval_bounds("model_cal"))
        .groupBy(
            "series_id", "target_day", F.col("model_bias").alias("bias"), "half_width"
        )
        .agg(
            mape("model_cal").alias("mape"),
            share(F.col("actual").between(F.col("lo"), F.col("hi"))).alias("coverage"),
        )
    )


def build_error_history(journal: DataFrame, backtest: DataFrame) -> DataFrame:
    """Return scored live forecasts, falling back to backtest rows for days that have none."""
    key_cols = ["series_id", "target_day", "ts_utc"]
    live = journal.filter(F.col("actual").isNotNull())
    live_days = live.select("series_id", "target_day").distinct()
    backtest_fallback = backtest.join(
        live_days, ["series_id", "target_day"], "left_anti"
    ).select(
        *key_cols,
        F.lit("backtest").alias("origin"),
        "actual",
        F.col("model").alias("pred_raw"),
        F.col("model_cal").alias("pred"),
    )
    return backtest_fallback.unionByName(
        live.withColumn("origin", F.lit("live")).select(*backtest_fallback.columns)
    )


def first_error_day(target_day: dt.date) -> dt.date:
    """Return the earliest day whose errors affect the calibration of ``target_day``."""
    return target_day - dt.timedelta(days=_lookback_days(INTERVAL_WINDOW_DAYS))


def live_calibration(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the bias and half-width for each series' ``target_day``. No minimum history is required."""
    targets = targets.select("series_id", "target_day")

    def is_in_window(window_days: int) -> Column:
        return F.date_diff("target_day", "error_day").between(
            KNOWN_LAG_DAYS, _lookback_days(window_days)
        )

    raw_error = F.when(is_in_window(BIAS_WINDOW_DAYS), relative_error("pred_raw"))
    published_error = F.abs(relative_error("pred"))
    calibration_stats = (
        history.withColumnRenamed("target_day", "error_day")
        .join(targets, "series_id")
        .filter(is_in_window(INTERVAL_WINDOW_DAYS))
        .groupBy("series_id")
        .agg(
            F.sort_array(F.collect_list(raw_error)).alias("raw"),
            F.sort_array(F.collect_list(published_error)).alias("published"),
        )
        .select(
            "series_id",
            quantile_of_sorted("raw", 0.5).alias("bias"),
            F.array_size("raw").cast("bigint").alias("n_bias"),
            quantile_of_sorted("published", TARGET_COVERAGE).alias("half_width"),
            F.array_size("published").cast("bigint").alias("n_width"),
        )
    )
    return targets.join(calibration_stats, "series_id", "left").fillna(
        0, ["bias", "n_bias", "n_width"]
    )


def apply_live_calibration(predictions: DataFrame) -> DataFrame:
    """Build journal rows from raw predictions already joined with their series' ``live_calibration``."""
    return (
        predictions.withColumn("pred", remove_bias("pred_raw", "bias"))
        .withColumns({**interval_bounds("pred"), "bias_applied": F.col("bias")})
        .select(
            "series_id",
            "target_day",
            "ts_utc",
            "slot",
            "model_version",
            "pred_raw",
            "bias_applied",
            "pred",
            "lo",
            "hi",
            "bench",
        )
    )
