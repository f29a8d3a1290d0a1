"""Diebold-Mariano test on daily losses, to check if the model significantly outperforms the benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import errors
from gridmorrow.functions.numbers import round_for_comparison
from gridmorrow.operators.blocks import DayBlocks
from gridmorrow.operators.scoring import DAY_KEY, has_all_forecasts
from gridmorrow.protocol import MIN_SLOTS_PER_DAY

LOSSES = {"mape": errors.percentage_error, "mse": errors.squared_error}
# Errors are autocorrelated, so the variance includes lags of up to a week, with Bartlett weights.
MAX_LAG_DAYS = 7
MIN_DAYS = 14
# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_VALUE = 1.96

BLOCKS = DayBlocks("target_day", back=MAX_LAG_DAYS)


def daily_loss_differences(scored: DataFrame) -> DataFrame:
    """Compute the calibrated model's loss minus the calibrated benchmark's, per complete day and ``loss``."""
    differences = [
        F.avg(loss_fn("model_cal") - loss_fn("bench_cal")).alias(name)
        for name, loss_fn in LOSSES.items()
    ]
    return (
        scored.filter(has_all_forecasts())
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("n_rows"), *differences)
        .filter(F.col("n_rows") >= MIN_SLOTS_PER_DAY)
        .unpivot(DAY_KEY, list(LOSSES), "loss", "difference")
    )


def compute_significance(differences: DataFrame) -> DataFrame:
    """Compute the mean difference, its standard error and the test result per series and loss."""
    key_cols = ["series_id", "loss"]
    deviation = F.col("difference") - F.col("mean_diff")

    def compute_weighted_lag(lag: int) -> Column:
        lagged_deviation = F.first(deviation).over(BLOCKS.window(-lag, -lag, "loss"))
        return 2 * (1 - lag / (MAX_LAG_DAYS + 1)) * F.zeroifnull(lagged_deviation)

    means = differences.groupBy(*key_cols).agg(F.avg("difference").alias("mean_diff"))
    variance_term = deviation * sum(
        map(compute_weighted_lag, range(1, MAX_LAG_DAYS + 1)), deviation
    )
    terms = BLOCKS.gather(
        BLOCKS.spread(differences.join(means, key_cols)).withColumn(
            "term", variance_term
        )
    )
    n_days = F.count("*")
    margin = CRITICAL_VALUE * F.col("std_error")
    std_error = F.when(
        n_days >= MIN_DAYS, F.sqrt(F.greatest(F.sum("term"), F.lit(0.0))) / n_days
    )
    verdict = (
        F.when(margin.isNull(), "too_few")
        .when(round_for_comparison(F.col("mean_diff") + margin) < 0, "model")
        .when(round_for_comparison(F.col("mean_diff") - margin) > 0, "bench")
        .otherwise("tie")
    )
    return (
        terms.groupBy(*key_cols)
        .agg(
            n_days.alias("n_days"),
            F.max("mean_diff").alias("mean_diff"),
            std_error.alias("std_error"),
        )
        .withColumn("verdict", verdict)
    )
