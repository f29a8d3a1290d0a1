"""Replay the retraining signal for every past day to measure how often and for how long it fires.

A single day's alarm cannot distinguish persistent drift from a cold week. Each ``check_day`` is
evaluated with the ``drift`` rules as if it were the series' last full day, using the current data.

Half-hourly rows are aggregated to days once. Only the daily rows are exploded into check windows,
so no group holds more than two windows of days, regardless of the length of the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions.errors import share
from gridmorrow.functions.numbers import round_for_comparison
from gridmorrow.functions.statistics import ks_distance, ks_p_value
from gridmorrow.operators import drift
from gridmorrow.operators.drift import CURRENT, MONITORED, WINDOW_DAYS, YEAR_AGO

CHECK_KEY = ["series_id", "check_day"]
# These columns fully determine the p-value of a KS test.
_KS_TEST_COLUMNS = ["distance", "n", "m"]


def generate_check_days(spans: DataFrame) -> DataFrame:
    """Generate one row per series and day from ``history_start`` through ``last_full_day``."""
    days = F.explode(F.sequence("history_start", "last_full_day"))
    return spans.filter("history_start <= last_full_day").select(
        "series_id", days.alias("check_day")
    )


def explode_to_check_windows(
    daily_rows: DataFrame, day: str, spans: DataFrame, period: str
) -> DataFrame:
    """Replicate each daily row for every ``check_day`` whose ``period`` window contains its ``day``."""
    first_check_day = F.col(day) if period == CURRENT else F.add_months(day, 12)
    # Include one extra candidate because 28 and 29 February map to the same date a year earlier.
    candidate_days = F.sequence(
        first_check_day,
        F.least(F.date_add(first_check_day, WINDOW_DAYS), "last_full_day"),
    )
    return (
        daily_rows.join(spans, "series_id")
        .filter(first_check_day <= F.col("last_full_day"))
        .withColumn("check_day", F.explode(candidate_days))
        .withColumns(drift.bounds_until(F.col("check_day")))
        .filter(drift.within(day, period))
        .select(*daily_rows.columns, "check_day", F.lit(period).alias("period"))
    )


def compute_ks_distances(daily_means: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute the KS ``distance`` and sample sizes n and m per check and ``feature`` with data in both windows."""
    current, year_ago = (
        explode_to_check_windows(daily_means, "day_local", spans, period)
        for period in (CURRENT, YEAR_AGO)
    )
    feature_values = F.struct(
        *(round_for_comparison(name).alias(name) for name in MONITORED)
    )

    def collect_sample(period: str) -> Column:
        return F.collect_list(F.when(F.col("period") == period, feature_values)).alias(
            period
        )

    def compute_feature_distance(name: str) -> Column:
        distance = ks_distance(F.col(CURRENT)[name], F.col(YEAR_AGO)[name])
        return F.struct(F.lit(name).alias("feature"), distance.alias("distance"))

    return (
        current.unionByName(year_ago)
        .groupBy(*CHECK_KEY)
        .agg(collect_sample(CURRENT), collect_sample(YEAR_AGO))
        .withColumns(
            {"n": F.array_size(F.col(CURRENT)), "m": F.array_size(F.col(YEAR_AGO))}
        )
        .filter("n > 0 AND m > 0")
        .select(
            *CHECK_KEY,
            "n",
            "m",
            F.inline(F.array(*map(compute_feature_distance, MONITORED)))
        )
    )


def compute_drift_shares(distances: DataFrame) -> DataFrame:
    """Return the share and names of drifted features per check. ``distances`` is read twice.

    Exact p-values are expensive, so they are computed once per distinct test. The window lengths allow
    fewer than 100,000 distinct tests for any number of series and days, which bounds the broadcast size.
    """
    num_partitions = distances.sparkSession.sparkContext.defaultParallelism
    distinct_tests = (
        distances.select(*_KS_TEST_COLUMNS)
        .distinct()
        .repartition(num_partitions, *_KS_TEST_COLUMNS)
    )
    test_results = distinct_tests.withColumn(
        "drifted", drift.is_significant(ks_p_value(*_KS_TEST_COLUMNS))
    )
    drifted_features = F.sort_array(
        F.collect_list(F.when(F.col("drifted"), F.col("feature")))
    )
    return (
        distances.join(F.broadcast(test_results), _KS_TEST_COLUMNS)
        .groupBy(*CHECK_KEY)
        .agg(
            share("drifted").alias("drift_share"),
            F.array_join(drifted_features, ",").alias("drifted_features"),
        )
    )


def replay_retrain_signal(
    spans: DataFrame,
    drift_shares: DataFrame,
    live_errors: DataFrame,
    backtest_errors: DataFrame,
) -> DataFrame:
    """Compute each check's retraining decision and the count of consecutive ``alarm_days``.

    ``live_errors`` and ``backtest_errors`` are the ``journal.daily_error_sums`` of the forecasts to
    compare. A check without data has null metrics and raises no alarm. Each series' window partition
    holds one row per day.
    """

    def compute_window_mape(
        error_sums: DataFrame, period: str, output_col: str
    ) -> DataFrame:
        window_rows = explode_to_check_windows(
            error_sums.filter("scored"), "target_day", spans, period
        )
        return window_rows.groupBy(*CHECK_KEY).agg(
            drift.pooled_mape().alias(output_col)
        )

    checks = generate_check_days(spans)
    mape_dfs = compute_window_mape(
        live_errors, CURRENT, "mape_live"
    ), compute_window_mape(backtest_errors, YEAR_AGO, "mape_backtest")
    for metric_df in (drift_shares, *mape_dfs):
        checks = checks.join(metric_df.hint("merge"), CHECK_KEY, "left")
    cumulative_window = Window.partitionBy("series_id").orderBy("check_day")
    day = F.col("check_day")
    last_day_without_alarm = F.coalesce(
        F.max(F.when(~F.col("retrain"), day)).over(cumulative_window),
        F.date_sub(F.min(day).over(cumulative_window), 1),
    )
    return drift.with_verdict(checks).withColumn(
        "alarm_days", F.datediff(day, last_day_without_alarm)
    )


def build_alarm_periods(history: DataFrame) -> DataFrame:
    """Group consecutive retraining alarm days into one row per period and summarize the triggers.

    An alarm is ``ongoing`` if it includes the series' latest check.
    """
    latest_check_day = F.max("check_day").over(Window.partitionBy("series_id"))
    first_day = F.date_sub("check_day", F.col("alarm_days") - 1)
    return (
        history.withColumn("is_latest", F.col("check_day") == latest_check_day)
        .filter("retrain")
        .groupBy("series_id", first_day.alias("first_day"))
        .agg(
            F.max("check_day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.count_if(drift.data_drifted()).alias("days_drifted"),
            F.count_if("degraded").alias("days_degraded"),
            F.max("drift_share").alias("peak_drift_share"),
            F.max(F.try_divide("mape_live", "mape_backtest")).alias(
                "peak_error_growth"
            ),
            F.bool_or("is_latest").alias("ongoing"),
        )
    )
