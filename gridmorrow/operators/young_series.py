"""Features and masked training examples for cold-start series with only days of history.

The standard level requires five known days, and a standard training row requires a week of history.
A cold-start series computes its level from the days available. All load features are ratios to the
level, so a model trained on established series also applies to it, regardless of its scale.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.operators import features, splits
from gridmorrow.operators.baselines import with_naive_forecasts
from gridmorrow.protocol import KNOWN_LAG_DAYS, OBSERVED

# Features that are unavailable in a series' first and second week, respectively.
MISSING_FEATURES_BY_WEEK = (
    ("lag_d7_r", "lag_d14_r", "morning_trend", "temp_minus_d7", "temp_minus_level"),
    ("lag_d14_r",),
)
# For each of those weeks, one day in this many is masked to simulate it.
MASKING_PERIOD = 5


def build_cold_start_frame(days_df: DataFrame) -> DataFrame:
    """Build all features for the mart's days, using a level computed from the ``n_days`` available.

    This level equals the standard level wherever that exists. Only those rows can be ``trainable``
    or have a ``naive_d7``.
    """
    features_df = splits.with_trainable(
        features.build_all_features(days_df, load=features.starting_load_group)
    )
    has_min_history = F.col("n_days") >= features.MIN_LEVEL_DAYS
    overrides = {
        "trainable": F.col("trainable") & has_min_history,
        "naive_d7": F.when(has_min_history, F.col("naive_d7")),
    }
    return with_naive_forecasts(features_df).withColumns(overrides)


def get_training_rows(df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the trainable rows on or before the cutoff. A series with none is a cold-start series."""
    return df.filter(F.col("trainable") & (F.col("day_local") <= cutoff))


def mask_history_features(df: DataFrame) -> DataFrame:
    """Null out the features that cold-start series lack on a deterministic sample of whole days.

    Training rows always have last week's load, so without masking a model would never learn to
    handle its absence.
    """
    bucket = F.pmod(F.hash("series_id", "day_local"), MASKING_PERIOD)
    for week_index, missing_features in enumerate(MISSING_FEATURES_BY_WEEK):
        columns = (
            features.view_column_name(OBSERVED, name) for name in missing_features
        )
        df = df.withColumns(
            {column: F.when(bucket != week_index, F.col(column)) for column in columns}
        )
    return df


def get_cold_start_rows(df: DataFrame, cutoff: dt.date, last_day: dt.date) -> DataFrame:
    """Return the half-hourly rows of cold-start series that have a nonzero level.

    The date range runs from ``KNOWN_LAG_DAYS`` after the cutoff through ``last_day``.
    """
    established_series_df = get_training_rows(df, cutoff).select("series_id").distinct()
    in_date_range = F.col("day_local").between(
        cutoff + dt.timedelta(days=KNOWN_LAG_DAYS), last_day
    )
    cold_start_df = df.filter(in_date_range & (F.col("level") != 0)).join(
        established_series_df, "series_id", "left_anti"
    )
    return cold_start_df.withColumns(
        {"start_level": F.col("level"), "actual": F.col("y")}
    )
