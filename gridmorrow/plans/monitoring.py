"""Queries for drift detection and service health."""

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.jobs import backtest, live, monitoring
from gridmorrow.operators import drift, journal, serving, splits
from gridmorrow.operators.drift_history import build_alarm_periods
from gridmorrow.plans import reading, open_writable_workspace
from gridmorrow.session import run_concurrently


def seasonal_windows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return daily means of the monitored features over the last four weeks and a year earlier."""
    return monitoring.seasonal_windows(reading(spark, data_dir, **options))


def ks_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test each series' monitored features for year-over-year drift (Kolmogorov-Smirnov)."""
    return drift.ks_drift(seasonal_windows(spark, data_dir, **options))


def drift_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish and return each series' retraining recommendation and the reasons for it."""
    return monitoring.report_drift(
        open_writable_workspace(spark, data_dir, **options)
    ).drop("p_values")


def drift_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Replay each series' retraining recommendation and its reasons for every past day."""
    return monitoring.replay_drift(open_writable_workspace(spark, data_dir, **options))


def drift_alarms(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each period in which retraining would have been recommended, and whether it is ongoing."""
    return build_alarm_periods(drift_history(spark, data_dir, **options))


def rolling_live_mape(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the rolling MAPEs used by the drift and promotion rules for every live day."""
    journal_df = reading(spark, data_dir, **options).completed_journal()
    return journal.rolling_mape(journal_df, drift.WINDOW_DAYS, splits.HOLDOUT_DAYS)


def service_health(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each series' champion and journal freshness, with the service status."""
    ws = reading(spark, data_dir, **options)
    return serving.service_health(ws.config(), ws.champions(), ws.journal())


def metrics_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the backtest, live and drift reports, and read them back into one overview."""
    ws = open_writable_workspace(spark, data_dir, **options)

    def publish_live_report() -> None:
        live.import_journal(ws)
        live.score_live(ws)

    run_concurrently(
        spark,
        [
            lambda: backtest.publish_scores(ws),
            lambda: monitoring.report_drift(ws),
            publish_live_report,
        ],
    )
    return monitoring.read_overview(ws)
