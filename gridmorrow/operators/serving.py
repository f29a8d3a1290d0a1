"""Serving views for forecast consumers. Forecasts are returned as issued and never recomputed."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.operators.journal import DAY_KEY, ROW_KEY
from gridmorrow.protocol import MIN_SLOTS_PER_DAY


def _published_columns() -> list[Column]:
    rounded = [F.round(name, 1).alias(name) for name in ("pred", "lo", "hi")]
    return [*rounded, F.col("bench"), F.col("actual")]


def on_day(forecasts: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Filter to one target day, by default the latest of each series. Rows are not deduplicated."""
    if day is not None:
        return forecasts.filter(F.col("target_day") == day)
    latest_days = forecasts.groupBy("series_id").agg(
        F.max("target_day").alias("target_day")
    )
    return forecasts.join(latest_days, DAY_KEY, "left_semi")


def to_published_format(journal: DataFrame) -> DataFrame:
    """Number each day's half-hours and round the forecasts. Expects whole days of the journal."""
    step_no = F.row_number().over(Window.partitionBy(*DAY_KEY).orderBy("ts_utc"))
    return journal.select(
        *ROW_KEY,
        step_no.alias("step_no"),
        "issued_at",
        "model_version",
        *_published_columns(),
    )


def forecast_documents(journal: DataFrame) -> DataFrame:
    """Build one nested document per series and issued day, with its half-hours in time order."""
    iso_timestamp = F.concat(clock.format_utc_timestamp("ts_utc"), F.lit("+00:00"))
    slot = F.struct(iso_timestamp.alias("ts_utc"), *_published_columns())
    return journal.groupBy(*DAY_KEY).agg(
        F.min("issued_at").alias("issued_at"),
        F.min_by("model_version", "ts_utc").alias("model_version"),
        F.count("*").cast("int").alias("n_slots"),
        F.sort_array(F.collect_list(slot)).alias("slots"),
    )


def get_daily_peaks(journal: DataFrame, config: DataFrame) -> DataFrame:
    """Return the peak forecast of each issued day, breaking ties by earliest timestamp."""
    peak_window = Window.partitionBy(*DAY_KEY).orderBy(F.desc("pred"), "ts_utc")
    local_time = F.substring(
        clock.format_utc_timestamp(clock.to_local_timestamp("ts_utc", "timezone")),
        -8,
        5,
    )
    return (
        journal.filter(F.col("pred").isNotNull())
        .withColumn("position", F.row_number().over(peak_window))
        .filter(F.col("position") == 1)
        .join(config.select("series_id", "timezone"), "series_id", "left")
        .select(
            *DAY_KEY,
            F.col("ts_utc").alias("peak_ts"),
            local_time.alias("peak_local"),
            F.col("pred").alias("peak_pred"),
            "lo",
            "hi",
            "model_version",
        )
    )


def service_health(
    config: DataFrame, champions: DataFrame, journal: DataFrame
) -> DataFrame:
    """Return each series' champion and journal date range. Status is 'degraded' if any series has no champion."""
    series = config.select("series_id").join(
        champions.select("series_id", "model_version"), "series_id", "left"
    )
    n_missing_champions = series.agg(
        F.count_if(F.col("model_version").isNull())
    ).scalar()
    journal_stats = journal.groupBy("series_id").agg(
        F.count_distinct("target_day").alias("days_issued"),
        F.min("target_day").alias("first_day"),
        F.max("target_day").alias("last_day"),
        F.max("issued_at").alias("last_issued_at"),
    )
    return (
        series.join(journal_stats, "series_id", "left")
        .fillna(0, ["days_issued"])
        .withColumn(
            "service_status",
            F.when(n_missing_champions == 0, "ok").otherwise("degraded"),
        )
    )


def metrics_overview(
    config: DataFrame, backtest: DataFrame, live: DataFrame, drift: DataFrame
) -> DataFrame:
    """Join the key backtest, live and drift metrics per series, with nulls where a report has no entry."""
    backtest_metrics = backtest.select(
        "series_id",
        F.col("mape_model_cal").alias("backtest_mape_model"),
        F.col("mape_bench_cal").alias("backtest_mape_bench"),
        F.col("win_rate").alias("backtest_win_rate"),
        F.col("coverage").alias("backtest_coverage"),
    )
    live_metrics = live.select(
        "series_id",
        F.col("n_days").alias("live_days"),
        *(
            F.col(name).alias(f"live_{name}")
            for name in ("mape_model", "mape_bench", "win_rate")
        ),
    )
    return (
        config.select("series_id")
        .join(backtest_metrics, "series_id", "left")
        .join(live_metrics, "series_id", "left")
        .join(drift.select("series_id", "drift_share", "retrain"), "series_id", "left")
    )


def get_due_forecasts(
    targets: DataFrame, days: DataFrame, champions: DataFrame, issued: DataFrame
) -> DataFrame:
    """Return the time grid coverage, champion and issue status for each row of ``target_days``."""
    grid_stats = days.select(
        "series_id",
        F.col("day_local").alias("target_day"),
        F.array_size("ts_utc").cast("bigint").alias("n_rows"),
        F.array_min("ts_utc").alias("first_ts"),
        F.array_max("ts_utc").alias("last_ts"),
    )
    status = (
        F.when(F.col("is_issued"), "already_issued")
        .when(F.col("n_rows") < MIN_SLOTS_PER_DAY, "short_grid")
        .when(F.col("model_version").isNull(), "no_champion")
        .otherwise("due")
    )
    output_cols = (
        "run_time",
        "run_local",
        "target_day",
        "n_rows",
        "first_ts",
        "last_ts",
        "model_version",
    )
    return (
        targets.join(grid_stats, DAY_KEY, "left")
        .fillna(0, ["n_rows"])
        .join(
            issued.select(*DAY_KEY, F.lit(True).alias("is_issued")).distinct(),
            DAY_KEY,
            "left",
        )
        .join(champions.select("series_id", "model_version"), "series_id", "left")
        .select("series_id", *output_cols, status.alias("status"))
    )


def target_days(config: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """Return the local run time and ``target_day`` (the next local day) per series and ``run_time``."""
    local_run_time = clock.to_local_timestamp("run_time", "timezone")
    runs = config.select(
        "series_id", "timezone", F.explode(F.lit(run_times)).alias("run_time")
    )
    next_day = F.date_add(clock.to_utc_date(local_run_time), 1)
    return runs.withColumns(
        {"run_local": clock.wall_clock(local_run_time), "target_day": next_day}
    )
