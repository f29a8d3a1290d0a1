"""Maintain the write-once forecast journal and compute live performance metrics from it.

Journal values are immutable: the first forecast issued for a day is never replaced, and each
actual is frozen at its first-seen value, regardless of later load revisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import errors
from gridmorrow.functions.numbers import is_strictly_less
from gridmorrow.operators.blocks import DayBlocks
from gridmorrow.operators.calibration import correct_bias
from gridmorrow.operators.consumption import TIMESTAMP_KEY
from gridmorrow.protocol import MIN_SLOTS_PER_DAY
from gridmorrow.skew import skew_join_aggregate

DAY_KEY = ["series_id", "target_day"]
ROW_KEY = [*DAY_KEY, "ts_utc"]


def first_issues(issues: DataFrame) -> DataFrame:
    """Return all rows of the earliest forecast issued per series and day, even if it is incomplete.

    The aggregation deduplicates repeats and reissues, so the window sees each half-hour only once.
    """
    value_cols = [name for name in issues.columns if name not in ROW_KEY]
    first_issued_at = F.min("row.issued_at").over(Window.partitionBy(*DAY_KEY))
    return (
        issues.groupBy(*ROW_KEY)
        .agg(F.min_by(F.struct(*value_cols), "issued_at").alias("row"))
        .withColumn("stands", F.col("row.issued_at") == first_issued_at)
        .filter("stands")
        .select(*ROW_KEY, "row.*")
    )


def get_new_journal_rows(issues: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the earliest forecast in ``issues`` for each series and day not yet in the journal."""
    return first_issues(
        skew_join_aggregate(
            issues, journal.select(*DAY_KEY).distinct(), DAY_KEY, "left_anti"
        )
    )


def freeze_actuals(journal: DataFrame, consumption: DataFrame) -> DataFrame:
    """Fill null actuals and null benchmarks independently, without overwriting existing values.

    Adds ``newly_frozen`` and ``bench_filled`` to flag filled actuals and benchmarks, respectively.
    """
    latest_values = consumption.select(
        *TIMESTAMP_KEY, "y", "source", F.col("bench").alias("latest_bench")
    )
    newly_frozen = F.col("actual").isNull() & F.col("y").isNotNull()
    return (
        journal.join(latest_values.hint("merge"), TIMESTAMP_KEY, "left")
        .withColumns(
            {
                "actual": F.coalesce("actual", "y"),
                "actual_source": F.when(newly_frozen, F.col("source")).otherwise(
                    F.col("actual_source")
                ),
                "bench": F.coalesce("bench", "latest_bench"),
                "newly_frozen": newly_frozen,
                "bench_filled": F.col("bench").isNull()
                & F.col("latest_bench").isNotNull(),
            }
        )
        .select(*journal.columns, "newly_frozen", "bench_filled")
    )


def freeze_first_seen_actuals(journal: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Apply ``freeze_actuals`` using the first value seen in any export instead of the latest load."""
    consumption = first_seen.select(
        *TIMESTAMP_KEY,
        F.col("actual.value").alias("y"),
        F.col("actual.feed").alias("source"),
        F.col("bench.value").alias("bench"),
    )
    return freeze_actuals(journal, consumption).select(*journal.columns)


def with_frozen_values(forecasts: DataFrame, frozen_values: DataFrame) -> DataFrame:
    """Merge subsequently frozen actuals and benchmarks into the issued forecasts."""
    frozen_by_key = frozen_values.groupBy(*ROW_KEY).agg(
        *(
            F.max(name).alias(f"frozen_{name}")
            for name in ("bench", "actual", "actual_source")
        )
    )
    return (
        forecasts.join(frozen_by_key, ROW_KEY, "left")
        .withColumns(
            {
                name: F.coalesce(f"frozen_{name}", name)
                for name in ("bench", "actual", "actual_source")
            }
        )
        .select(*forecasts.columns)
    )


def get_newly_frozen_values(updated_journal: DataFrame) -> DataFrame:
    """Return only the values added by ``freeze_actuals``, so that each is stored exactly once."""
    return updated_journal.filter(F.col("newly_frozen") | F.col("bench_filled")).select(
        *ROW_KEY,
        F.when(F.col("bench_filled"), F.col("bench")).alias("bench"),
        *(
            F.when(F.col("newly_frozen"), F.col(name)).alias(name)
            for name in ("actual", "actual_source")
        ),
    )


def live_daily_scores(journal: DataFrame) -> DataFrame:
    """Score each complete day against the raw and bias-corrected benchmarks."""
    calibrated = correct_bias(
        journal.select(*DAY_KEY, "actual", "pred", "lo", "hi", "bench"), "bench"
    )
    is_scorable = (
        F.col("pred").isNotNull()
        & F.col("bench_cal").isNotNull()
        & (F.col("actual") != 0)
    )
    forecast_cols_by_metric = {
        "mape_model": "pred",
        "mape_bench": "bench_cal",
        "mape_bench_raw": "bench",
    }
    is_covered = F.when(F.col("actual").isNotNull(), errors.is_within_interval())
    return (
        calibrated.groupBy(*DAY_KEY)
        .agg(
            F.count_if(is_scorable).alias("n_scorable"),
            *(
                errors.mape(F.when(is_scorable, F.col(column))).alias(metric)
                for metric, column in forecast_cols_by_metric.items()
            ),
            errors.share(is_covered).alias("coverage"),
        )
        .filter(F.col("n_scorable") >= MIN_SLOTS_PER_DAY)
        .withColumn("model_wins", is_strictly_less("mape_model", "mape_bench"))
        .drop("n_scorable")
    )


def live_summary(daily_scores: DataFrame) -> DataFrame:
    """Summarize live performance per series, weighting all days equally."""
    return daily_scores.groupBy("series_id").agg(
        F.count("*").alias("n_days"),
        F.min("target_day").alias("first_day"),
        F.max("target_day").alias("last_day"),
        *(
            F.avg(name).alias(name)
            for name in ("mape_model", "mape_bench", "mape_bench_raw")
        ),
        F.count_if("model_wins").alias("days_won"),
        errors.share("model_wins").alias("win_rate"),
    )


def daily_error_sums(df: DataFrame, forecast_col: str) -> DataFrame:
    """Compute the ``scored`` flag and the sum and count of percentage errors per series and day."""
    error = errors.percentage_error(forecast_col)
    return df.groupBy(*DAY_KEY).agg(
        (F.count("actual") > 0).alias("scored"),
        F.sum(error).alias("error_sum"),
        F.count(error).alias("n_errors"),
    )


def rolling_mape(journal: DataFrame, *window_lengths: int) -> DataFrame:
    """Compute each journal day's scored-day count ``days_<n>`` and pooled ``mape_<n>`` over the last n days.

    The MAPE is null unless at least half of the days in the window are scored.
    """
    blocks = DayBlocks("target_day", back=max(window_lengths) - 1)
    columns: dict[str, Column] = {}
    for length in window_lengths:
        window = blocks.window(1 - length, 0)
        n_scored_days = F.count_if("scored").over(window)
        pooled_mape = F.try_divide(
            F.sum("error_sum").over(window), F.sum("n_errors").over(window)
        )
        columns |= {
            f"days_{length}": n_scored_days,
            f"mape_{length}": F.when(n_scored_days * 2 >= length, pooled_mape),
        }
    rolling_metrics = blocks.spread(daily_error_sums(journal, "pred")).withColumns(
        columns
    )
    return blocks.gather(rolling_metrics).select(*DAY_KEY, *columns)
