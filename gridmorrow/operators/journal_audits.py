"""Audit the forecast journal for timeliness, revisions to actuals and error by model version."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock, errors
from gridmorrow.operators.calendars import explode_date_range
from gridmorrow.operators.consumption import TIMESTAMP_KEY
from gridmorrow.operators.journal import DAY_KEY
from gridmorrow.protocol import CONSOLIDATED, CUTOFF_HOUR, REALTIME, STEP_SECONDS


def issue_punctuality(
    journal: DataFrame, config: DataFrame, run_date: dt.date
) -> DataFrame:
    """Classify each day since a series went live as 'missed', 'late', 'incomplete' or 'on_time'.

    A forecast issued after the cutoff may have used data unavailable to the benchmark, and missed
    days never appear in the scores. Tomorrow is included only once its forecast has been issued.
    """
    issued_days = journal.groupBy(*DAY_KEY).agg(
        F.min("issued_at").alias("issued_at"), F.count("pred").alias("n_forecasts")
    )
    live_spans = journal.groupBy("series_id").agg(
        F.min("target_day").alias("went_live"), F.max("target_day").alias("latest")
    )
    expected_days = explode_date_range(
        live_spans.join(config.select("series_id", "timezone"), "series_id"),
        "went_live",
        F.greatest("latest", F.lit(run_date)),
        "target_day",
    )
    local_cutoff = clock.add_seconds(
        clock.midnight_utc(F.date_sub("target_day", 1)),
        CUTOFF_HOUR * clock.HOUR_SECONDS,
    )
    cutoff = F.to_utc_timestamp(local_cutoff, F.col("timezone"))
    n_expected = (
        clock.day_length_seconds("target_day", "timezone") / STEP_SECONDS
    ).cast("bigint")
    status = (
        F.when(F.col("issued_at").isNull(), "missed")
        .when(F.col("issued_at") > cutoff, "late")
        .when(F.col("n_forecasts") < n_expected, "incomplete")
        .otherwise("on_time")
    )
    return expected_days.join(issued_days, DAY_KEY, "left").select(
        *DAY_KEY,
        cutoff.alias("cutoff"),
        "issued_at",
        F.zeroifnull("n_forecasts").alias("n_forecasts"),
        n_expected.alias("n_expected"),
        status.alias("status"),
    )


def error_by_version(journal: DataFrame) -> DataFrame:
    """Compute the raw, published and benchmark live MAPE per series and model version.

    Versions are live in different weeks, so the benchmark error on the same rows shows how hard
    each period was to forecast.
    """
    return (
        journal.dropna(subset=["pred_raw", "pred", "bench"])
        .filter(F.col("actual") != 0)
        .groupBy("series_id", "model_version")
        .agg(
            F.min("target_day").alias("first_day"),
            F.max("target_day").alias("last_day"),
            F.count("*").alias("n_rows"),
            errors.mape("pred_raw").alias("mape_raw"),
            errors.mape("pred").alias("mape_published"),
            errors.mape("bench").alias("mape_bench_raw"),
        )
    )


def frozen_actual_revisions(journal: DataFrame, consumption: DataFrame) -> DataFrame:
    """Compare frozen real-time actuals with consolidated values by month, including the live MAPE against each."""
    frozen_actuals = journal.filter(
        (F.col("actual_source") == REALTIME)
        & (F.col("actual") != 0)
        & F.col("pred").isNotNull()
    )
    revised_actuals = consumption.filter(
        (F.col("source") == CONSOLIDATED) & (F.col("y") != 0)
    )
    return (
        frozen_actuals.join(
            revised_actuals.select(*TIMESTAMP_KEY, "y").hint("merge"), TIMESTAMP_KEY
        )
        .groupBy("series_id", F.trunc("target_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.median(errors.relative_error("y") * 100).alias("median_revision"),
            errors.mape("pred").alias("mape_frozen"),
            errors.mape("pred", "y").alias("mape_revised"),
        )
    )
