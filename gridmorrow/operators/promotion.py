"""Champion/challenger evaluation: promotion decisions and the current champion of each series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions.numbers import is_strictly_less
from gridmorrow.operators.journal import DAY_KEY, rolling_mape
from gridmorrow.operators.splits import HOLDOUT_DAYS

# Minimum scored holdout days needed to evaluate the champion on its live forecasts. With fewer, a
# retrained replica is evaluated instead, because the deployed model has already seen the holdout.
MIN_LIVE_DAYS = HOLDOUT_DAYS // 2
LIVE, REPLICA = "live", "replica"


def with_live_metrics(runs: DataFrame, journal: DataFrame) -> DataFrame:
    """Add ``live_days`` and ``live_mape`` over the holdout that ends on each run's ``holdout_end``.

    Holdout end dates are unioned into the journal as null-valued rows, so the rolling sums are
    computed for them too. This avoids joining every run of a series to every one of its days.
    """
    holdout_ends = runs.select("series_id", F.col("holdout_end").alias("target_day"))
    scored = journal.select(*DAY_KEY, "actual", "pred").unionByName(
        holdout_ends, allowMissingColumns=True
    )
    live_metrics = rolling_mape(scored, HOLDOUT_DAYS).toDF(
        "series_id", "holdout_end", "live_days", "live_mape"
    )
    return runs.join(live_metrics, ["series_id", "holdout_end"])


def basis() -> Column:
    """Return the champion's evaluation basis (live or replica), or null if ``has_champion`` is false."""
    has_enough_live_days = F.col("live_days") >= MIN_LIVE_DAYS
    return F.when(
        F.col("has_champion"), F.when(has_enough_live_days, LIVE).otherwise(REPLICA)
    )


def with_verdict(comparisons: DataFrame) -> DataFrame:
    """Add ``basis``, ``champion_mape`` and ``promoted``. A challenger must be strictly better to win."""
    champion_mape = F.when(basis() == LIVE, F.col("live_mape")).when(
        basis() == REPLICA, F.col("replica_mape")
    )
    challenger_wins = is_strictly_less("challenger_mape", champion_mape)
    return comparisons.withColumns(
        {
            "basis": basis(),
            "champion_mape": champion_mape,
            "promoted": F.col("forced") | ~F.col("has_champion") | challenger_wins,
        }
    )


def evaluate_logged_runs(runs: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the promotion decision for each logged training run. A series' first run has no champion."""
    sort_key = F.struct("decided_at", "run_id")
    first_runs = runs.groupBy("series_id").agg(
        F.min(sort_key)["run_id"].alias("run_id")
    )
    return with_verdict(
        with_live_metrics(runs, journal)
        .join(
            first_runs.select("run_id", F.lit(True).alias("is_first")), "run_id", "left"
        )
        .withColumn("has_champion", F.col("is_first").isNull())
    )


def champions(decisions: DataFrame) -> DataFrame:
    """Return each series' latest promoted run, with the series' run and promotion counts."""
    run_details = F.struct(
        "run_id",
        "model_version",
        F.col("decided_at").alias("promoted_at"),
        F.col("holdout_end").alias("trained_until"),
        F.col("challenger_mape").alias("holdout_mape"),
        "params.*",
    )
    sort_key = F.when(F.col("promoted"), F.struct("decided_at", "run_id"))
    return (
        decisions.groupBy("series_id")
        .agg(
            F.max_by(run_details, sort_key).alias("entry"),
            F.count("*").alias("n_runs"),
            F.count_if("promoted").alias("n_promotions"),
        )
        .filter(F.col("n_promotions") > 0)
        .select("series_id", "entry.*", "n_runs", "n_promotions")
    )
