"""Forecast error breakdowns by time, calendar and weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock, errors
from gridmorrow.functions.days import in_christmas_period, is_weekend
from gridmorrow.functions.numbers import round_for_comparison, holds
from gridmorrow.operators import features
from gridmorrow.operators.scoring import DAY_KEY, win_counts
from gridmorrow.protocol import KNOWN_LAG_DAYS, OBSERVED, MIN_SLOTS_PER_DAY

# Thresholds, in degrees, for a day's deviation from the baseline week used for the level features.
MILD_TEMP_DEVIATION = 2
LARGE_TEMP_DEVIATION = 5

FLEET_PERCENTILES = (50, 80, 95, 99)


def _month_start() -> Column:
    return F.trunc("target_day", "month").alias("month_start")


def _mean_daily_errors() -> list[Column]:
    return [
        F.avg("mape_model_cal").alias("mape_model"),
        F.avg("mape_bench_cal").alias("mape_bench"),
    ]


def _with_timezone(df: DataFrame, config: DataFrame) -> DataFrame:
    return df.join(config.select("series_id", "timezone"), "series_id")


def _with_day_context(daily_errors: DataFrame, context: DataFrame) -> DataFrame:
    by_target_day = context.withColumnRenamed("day_local", "target_day")
    return daily_errors.join(by_target_day.hint("merge"), DAY_KEY, "left")


def with_temperatures(daily_errors: DataFrame, days: DataFrame) -> DataFrame:
    """Add each day's observed mean temperature and its deviation from the baseline week."""
    daily_features = features.derive_daily_features(
        days, features.temperature_group(OBSERVED)
    )
    columns = ["series_id", "day_local", "temp_daymean", "temp_minus_level"]
    return _with_day_context(
        daily_errors,
        features.select_weather_view(daily_features, OBSERVED).select(*columns),
    )


def quarterly_bias(consumption: DataFrame, config: DataFrame) -> DataFrame:
    """Compute the benchmark's bias and MAPE by quarter and source feed.

    A bias against only one feed reflects different load definitions rather than forecast skill.
    """
    # Time zone conversion is slow and only matters within a day of a month boundary.
    utc_day = clock.to_utc_date("ts_utc")
    non_boundary_day = F.when(F.dayofmonth(F.date_add(utc_day, 1)) > 2, utc_day)
    quarter = F.trunc(
        non_boundary_day.otherwise(clock.to_local_date("ts_utc", "timezone")), "quarter"
    )
    return (
        _with_timezone(
            consumption.filter(F.col("bench").isNotNull() & (F.col("y") != 0)), config
        )
        .groupBy("series_id", quarter.alias("quarter_start"), "source")
        .agg(
            F.count("*").alias("n_rows"),
            errors.mean_bias("bench", "y").alias("bias"),
            errors.mape("bench", "y").alias("mape"),
        )
    )


def daily_benchmark_errors(first_seen: DataFrame) -> DataFrame:
    """Compute the benchmark's error per series and ``day_local`` from the earliest observations."""
    bench = F.col("bench.value")
    actual = F.col("actual.value")
    return (
        first_seen.filter(bench.isNotNull() & (actual != 0))
        .groupBy("series_id", "day_local")
        .agg(
            F.count("*").alias("n_rows"),
            errors.mape(bench, actual).alias("mape"),
            errors.mean_bias(bench, actual).alias("bias"),
            (F.count("*") >= MIN_SLOTS_PER_DAY).alias("complete"),
        )
    )


def interval_coverage(scored: DataFrame, journal: DataFrame) -> DataFrame:
    """Compute monthly prediction interval coverage.

    Backtest rows without an interval are excluded. Live rows without one count as misses.
    """

    def select_with_origin(df: DataFrame, origin: str, required_col: str) -> DataFrame:
        valid_df = df.filter(F.col(required_col).isNotNull())
        return valid_df.select(
            "series_id",
            F.lit(origin).alias("origin"),
            _month_start(),
            "actual",
            "lo",
            "hi",
        )

    actual = F.col("actual")
    lo = F.col("lo")
    hi = F.col("hi")
    return (
        select_with_origin(scored, "backtest", "lo")
        .unionByName(select_with_origin(journal, "live", "actual"))
        .groupBy("series_id", "origin", "month_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(errors.is_within_interval()).alias("n_inside"),
            F.count_if(actual < lo).alias("n_below"),
            F.count_if(actual > hi).alias("n_above"),
            errors.share(errors.is_within_interval()).alias("coverage"),
            F.avg(hi - lo).alias("mean_width"),
        )
    )


def monthly_error(scored: DataFrame) -> DataFrame:
    """Average the calibrated forecasts' daily errors by month, including gap months with no data."""
    month = F.col("month")
    monthly_scores = (
        scored.groupBy(*DAY_KEY)
        .agg(
            *(
                errors.mape(name).alias(f"mape_{name}")
                for name in ("model_cal", "bench_cal")
            )
        )
        .groupBy("series_id", clock.month_index("target_day").alias("month"))
        .agg(
            F.struct(F.count("*").alias("n_days"), *_mean_daily_errors()).alias(
                "scores"
            )
        )
    )
    next_month = F.lead(month).over(Window.partitionBy("series_id").orderBy(month))
    return (
        monthly_scores.withColumn("through", F.coalesce(next_month - 1, month))
        .withColumn("shown", F.explode(F.sequence(month, "through")))
        .withColumn("scores", F.when(F.col("shown") == month, F.col("scores")))
        .select(
            "series_id", clock.month_start("shown").alias("month_start"), "scores.*"
        )
        .fillna(0, ["n_days"])
    )


def error_by_hour(scored: DataFrame, config: DataFrame) -> DataFrame:
    """Compute the calibrated forecasts' MAPE by local hour."""
    return (
        _with_timezone(scored, config)
        .groupBy(
            "series_id",
            clock.hour(clock.to_local_timestamp("ts_utc", "timezone")).alias(
                "local_hour"
            ),
        )
        .agg(
            F.count("*").alias("n_rows"),
            errors.mape("model_cal").alias("mape_model"),
            errors.mape("bench_cal").alias("mape_bench"),
        )
    )


def error_by_day_type(daily_errors: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate daily errors by calendar day type and, separately, by weekday versus weekend."""
    special_days = calendar.filter(F.col("is_holiday") | F.col("is_bridge"))
    splits = {
        "calendar": F.when(F.col("is_holiday"), "holiday")
        .when(F.col("is_bridge"), "bridge")
        .when(in_christmas_period("target_day"), "christmas")
        .otherwise("ordinary"),
        "week": F.when(is_weekend("target_day"), "weekend").otherwise("weekday"),
    }
    return (
        _with_day_context(daily_errors, special_days)
        .withColumns(splits)
        .unpivot(daily_errors.columns, list(splits), "split", "day_type")
        .groupBy("series_id", "split", "day_type")
        .agg(*win_counts(), *_mean_daily_errors())
    )


def worst_days(
    daily_errors: DataFrame, calendar: DataFrame, count: int = 10
) -> DataFrame:
    """Return each series' ``count`` highest-MAPE days with calendar and temperature context.

    ``daily_errors`` must include the columns added by ``with_temperatures``.
    """
    rank_window = Window.partitionBy("series_id").orderBy(
        round_for_comparison("mape_model_cal").desc(), "target_day"
    )
    ranked = daily_errors.withColumn("day_rank", F.row_number().over(rank_window))
    worst = ranked.filter(F.col("day_rank") <= count)
    return _with_day_context(worst, calendar).select(
        "series_id",
        "day_rank",
        "target_day",
        F.col("mape_model_cal").alias("mape_model"),
        F.col("mape_bench_cal").alias("mape_bench"),
        "holiday_name",
        holds("is_bridge").alias("is_bridge"),
        "temp_daymean",
        "temp_minus_level",
    )


def cold_snap_errors(daily_errors: DataFrame) -> DataFrame:
    """Aggregate daily errors across all series by temperature deviation band.

    ``daily_errors`` must include the columns added by ``with_temperatures``.
    """
    temp_deviation = round_for_comparison("temp_minus_level")
    band = (
        F.when(temp_deviation.isNull(), "unknown")
        .when(temp_deviation <= -LARGE_TEMP_DEVIATION, "cold_snap")
        .when(temp_deviation <= -MILD_TEMP_DEVIATION, "colder")
        .when(temp_deviation < MILD_TEMP_DEVIATION, "steady")
        .when(temp_deviation < LARGE_TEMP_DEVIATION, "warmer")
        .otherwise("warm_spell")
    )
    return daily_errors.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_days"),
        F.count_distinct("series_id").alias("n_series"),
        *_mean_daily_errors(),
        errors.share("model_wins").alias("win_rate"),
    )


def clock_change_errors(daily_errors: DataFrame, config: DataFrame) -> DataFrame:
    """Aggregate daily errors by time zone for DST transition days and the days that follow them."""

    def day_length(days_ago: Column | int) -> Column:
        return clock.day_length_seconds(F.date_sub("target_day", days_ago), "timezone")

    level_lags = F.sequence(
        F.lit(KNOWN_LAG_DAYS), F.lit(KNOWN_LAG_DAYS + features.LEVEL_DAYS - 1)
    )
    day_type = (
        F.when(day_length(0) < clock.DAY_SECONDS, "short_day")
        .when(day_length(0) > clock.DAY_SECONDS, "long_day")
        .when(day_length(1) != clock.DAY_SECONDS, "day_after")
        .when(
            F.exists(level_lags, lambda lag: day_length(lag) != clock.DAY_SECONDS),
            "week_after",
        )
        .otherwise("other")
    )
    return (
        _with_timezone(daily_errors, config)
        .withColumn("day_type", day_type)
        .groupBy("timezone", "day_type")
        .agg(
            F.count("*").alias("n_days"),
            *_mean_daily_errors(),
            errors.share("model_wins").alias("win_rate"),
        )
    )


def perfect_weather_cost(scored: DataFrame) -> DataFrame:
    """Compute the monthly MAPE reduction from using observed instead of forecast temperatures.

    ``scored`` must include the mart's ``temp_obs`` and ``temp_fc`` columns.
    """
    forecast_temp_mape = errors.mape("model")
    observed_temp_mape = errors.mape("model_perfect_weather")
    return (
        scored.dropna(subset=["model", "model_perfect_weather"])
        .filter(F.col("actual") != 0)
        .groupBy("series_id", _month_start())
        .agg(
            F.count("*").alias("n_rows"),
            forecast_temp_mape.alias("mape_model"),
            observed_temp_mape.alias("mape_perfect"),
            (forecast_temp_mape - observed_temp_mape).alias("weather_cost"),
            F.avg(F.abs(F.col("temp_fc") - F.col("temp_obs"))).alias("temp_mae"),
        )
    )


def peak_errors(backtest: DataFrame) -> DataFrame:
    """Compute each forecast's peak magnitude and timing errors for every complete day.

    Reserves are sized for the peak, which a forecast can miss despite a low daily mean error. Only
    rows with both calibrated forecasts are used. Tied peaks resolve to the earliest timestamp.
    """

    def peak_time(name: str) -> Column:
        return F.min_by("ts_utc", F.struct(-F.col(name), "ts_utc"))

    error_aggs = []
    for label, name in (("model", "model_cal"), ("bench", "bench_cal")):
        error_pct = errors.relative_error(F.max(name), F.max("actual")) * 100
        minutes_late = (
            F.unix_seconds(peak_time(name)) - F.unix_seconds(peak_time("actual"))
        ) / 60
        error_aggs += [
            error_pct.alias(f"{label}_error_pct"),
            minutes_late.cast("int").alias(f"{label}_minutes_late"),
        ]
    return (
        backtest.dropna(subset=["model_cal", "bench_cal"])
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            peak_time("actual").alias("peak_ts"),
            F.max("actual").alias("peak_load"),
            *error_aggs,
        )
        .filter(F.col("n_rows") >= MIN_SLOTS_PER_DAY)
    )


def fleet_error_quantiles(
    predictions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate monthly percentiles of the percentage errors across all series.

    A month of fleet-wide data is too large for one task, so each task reduces its rows to a small
    mergeable quantile sketch. The rank error of each estimate is at most ``rank_error``.
    """
    probabilities = [pct / 100 for pct in FLEET_PERCENTILES]
    estimates = F.percentile_approx("error", probabilities, round(2 / rank_error))
    return (
        predictions.select(
            _month_start(),
            *(errors.percentage_error(name).alias(name) for name in ("model", "bench")),
        )
        .unpivot("month_start", ["model", "bench"], "forecast", "error")
        .filter(F.col("error").isNotNull())
        .groupBy("month_start", "forecast")
        .agg(F.count("*").alias("n_errors"), estimates.alias("estimates"))
        .withColumn(
            "estimates", F.map_from_arrays(F.lit(list(FLEET_PERCENTILES)), "estimates")
        )
        .select("*", F.explode("estimates").alias("pct", "error_pct"))
        .select("month_start", "forecast", "pct", "n_errors", "error_pct")
    )
