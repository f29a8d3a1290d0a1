"""Training, validation and holdout splits, and walk-forward backtest folds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.numbers import holds
from gridmorrow.protocol import KNOWN_LAG_DAYS

HOLDOUT_DAYS = 56
VALIDATION_DAYS = 28
# Months predicted before a backtest's official start, to provide history for calibration.
WARM_UP_MONTHS = 6


def last_full_days(last_known: DataFrame) -> DataFrame:
    """Return each series' ``last_full_day``: the day before the local date of its last known load."""
    latest_day = clock.to_local_date("last_known", "timezone")
    return last_known.select(
        "series_id", F.date_sub(latest_day, 1).alias("last_full_day")
    )


def with_exclusions(days: DataFrame, config: DataFrame) -> DataFrame:
    """Flag days in a series' abnormal periods as ``excluded``. They are still used for later lag features."""
    day = F.col("day_local")
    is_excluded = F.exists(
        "exclude_from_training",
        lambda period: day.between(period["start_day"], period["end_day"]),
    )
    periods = config.select("series_id", "exclude_from_training")
    return (
        days.join(
            periods.filter(F.array_size("exclude_from_training") > 0),
            "series_id",
            "left",
        )
        .withColumn("excluded", holds(is_excluded))
        .drop("exclude_from_training")
    )


def with_trainable(features: DataFrame) -> DataFrame:
    """Flag rows as ``trainable`` if they have a target and a week of history and are not excluded."""
    is_complete = F.col("y_ratio").isNotNull() & F.col("lag_d7_r").isNotNull()
    return features.withColumn("trainable", is_complete & ~F.col("excluded")).drop(
        "excluded"
    )


def holdout_start() -> Column:
    """Return the first day of the holdout period that ends on ``last_full_day``."""
    return F.date_sub("last_full_day", HOLDOUT_DAYS - 1)


def with_holdout_role(features: DataFrame) -> DataFrame:
    """Add each row's ``role`` ('holdout', 'train' or null) based on its ``last_full_day``.

    Training ends two days before the holdout, as it would for a forecast made at the cutoff.
    """
    day = F.col("day_local")
    is_holdout = (
        day.between(holdout_start(), F.col("last_full_day")) & F.col("y").isNotNull()
    )
    is_train = F.col("trainable") & (day <= F.date_sub(holdout_start(), KNOWN_LAG_DAYS))
    role = F.when(is_holdout, "holdout").when(is_train, "train")
    return features.withColumn("role", role)


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows with the role 'train'."""
    return df.filter(F.col("role") == "train")


def get_holdout_rows(df: DataFrame) -> DataFrame:
    """Return the holdout rows of series that also have training rows."""
    train_series = train_rows(df).select("series_id").distinct()
    return df.filter(F.col("role") == "holdout").join(
        train_series, "series_id", "left_semi"
    )


def with_tuning_role(train: DataFrame) -> DataFrame:
    """Split training rows into a 'fit' set and a four-week 'validate' set, with the same gap as the holdout."""
    day = F.col("day_local")
    validation_start = F.date_sub(holdout_start(), KNOWN_LAG_DAYS + VALIDATION_DAYS - 1)
    is_fit_day = day <= F.date_sub(validation_start, KNOWN_LAG_DAYS)
    return train.withColumn(
        "role", F.when(day >= validation_start, "validate").when(is_fit_day, "fit")
    )


def walk_forward_folds(features: DataFrame, config: DataFrame) -> DataFrame:
    """Build one fold per series and month, from the warm-up through the last full day.

    Each fold tests on its month and trains on all data up to two days before the month starts. Rows are
    aggregated by day, and then by month, so the per-series windows only run over aggregated rows.
    """
    day = F.col("day_local")
    month = F.col("month")
    last_day = F.col("last_full_day")
    series_window = Window.partitionBy("series_id")
    latest_load_day = F.max(F.when(F.col("n_loads") > 0, day)).over(series_window)
    is_known_by_next_fold = F.date_add(day, KNOWN_LAG_DAYS - 1) <= F.last_day(day)
    monthly_counts = (
        features.groupBy("series_id", "day_local")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("y").alias("n_loads"),
            F.count_if("trainable").alias("n_train"),
        )
        .withColumn("last_full_day", F.date_sub(latest_load_day, 1))
        .groupBy("series_id", "last_full_day", clock.month_index(day).alias("month"))
        .agg(
            F.sum(F.when(day <= last_day, F.col("n_rows"))).alias("n_test"),
            F.sum("n_train").alias("n_train"),
            F.sum(F.when(is_known_by_next_fold, F.col("n_train"))).alias("n_known"),
        )
        .join(config.select("series_id", "backtest_start"), "series_id")
    )
    # The first month with data also generates the folds for any empty warm-up months before it.
    month_window = series_window.orderBy("month")
    warm_up_start = F.add_months("backtest_start", -WARM_UP_MONTHS)
    first_fold = clock.month_index(F.date_sub(warm_up_start, 1)) + 1
    covers_from = F.when(F.lag(month).over(month_window).isNotNull(), month)
    n_train_rows = F.zeroifnull(
        F.sum("n_train").over(month_window.rangeBetween(Window.unboundedPreceding, -2))
    ) + F.zeroifnull(F.sum("n_known").over(month_window.rangeBetween(-1, -1)))
    test_start = clock.month_start("fold_month")
    test_end = F.least(F.last_day(test_start), last_day)
    return (
        monthly_counts.withColumns(
            {"train_rows": n_train_rows, "covers_from": covers_from}
        )
        .withColumn(
            "fold_month",
            F.explode(clock.ascending(F.greatest("covers_from", first_fold), month)),
        )
        .filter(test_start <= last_day)
        .select(
            "series_id",
            F.substring(test_start.cast("string"), 1, 7).alias("fold"),
            F.date_sub(test_start, KNOWN_LAG_DAYS).alias("train_end"),
            test_start.alias("test_start"),
            test_end.alias("test_end"),
            "train_rows",
            F.zeroifnull(F.when(F.col("fold_month") == month, F.col("n_test"))).alias(
                "test_rows"
            ),
            (test_end < F.col("backtest_start")).alias("warm_up"),
        )
    )


def get_fold_test_rows(features: DataFrame, folds: DataFrame) -> DataFrame:
    """Return the test rows of every fold that has training data, tagged with their fold."""
    trainable_folds = folds.filter(F.col("train_rows") > 0).select(
        "series_id", "fold", "train_end", "test_start", "test_end"
    )
    return (
        features.withColumn("test_start", F.trunc("day_local", "month"))
        .join(trainable_folds, ["series_id", "test_start"])
        .filter(F.col("day_local") <= F.col("test_end"))
        .drop("test_start", "test_end")
    )
