"""Audit features on real data for leakage of values published after the forecast cutoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.operators import features
from gridmorrow.protocol import LAST_KNOWN_SLOT

TOLERANCE = 1e-9
PERTURBATIONS = {
    "y": lambda load: load * 3,
    "bench": lambda _: F.lit(-1.0),
    "temp_obs": lambda temperature: temperature + 20,
}


def get_audit_date_range() -> tuple[Column, Column]:
    """Return the first and last day the audit reads: ``last_full_day`` minus and plus the feature lookback."""
    lookback_days = features.HISTORY_DAYS
    return F.date_sub("last_full_day", lookback_days), F.date_add(
        "last_full_day", lookback_days
    )


def leakage_audit(days: DataFrame, last_full_days: DataFrame) -> DataFrame:
    """Perturb the data after the cutoff for each series' last full day and compare the features.

    Counts that day's changed rows per series, view and feature. Any change in the forecast view
    indicates leakage. The perturbed copy runs through the regular feature code as a separate
    series, so the original and perturbed features are computed in one pass.
    """
    audited_day = F.col("last_full_day")
    day = F.col("day_local")
    cutoff_day = F.date_sub(audited_day, 1)

    def perturb_column(name: str) -> Column:
        def perturb_after_cutoff(value: Column, slot: Column) -> Column:
            is_after_cutoff = (day > cutoff_day) | (day == cutoff_day) & (
                slot > LAST_KNOWN_SLOT
            )
            return F.when(
                F.col("corrupted") & is_after_cutoff, PERTURBATIONS[name](value)
            ).otherwise(value)

        return F.zip_with(name, "slot", perturb_after_cutoff)

    original_and_perturbed = (
        days.join(last_full_days, "series_id")
        .filter(day >= F.date_sub(audited_day, features.HISTORY_DAYS))
        .withColumn("corrupted", F.explode(F.lit([False, True])))
        .withColumns({name: perturb_column(name) for name in PERTURBATIONS})
        .withColumn("series_id", F.struct("series_id", "last_full_day", "corrupted"))
    )
    # Include the next day, which has the latest load, so a series whose grid starts then is still reported.
    feature_rows = (
        features.build_all_features(original_and_perturbed)
        .filter(
            day.between(
                F.col("series_id.last_full_day"),
                F.date_add("series_id.last_full_day", 1),
            )
        )
        .withColumn(
            "ts_utc", F.when(day == F.col("series_id.last_full_day"), F.col("ts_utc"))
        )
        .withColumn("series_id", F.col("series_id.series_id"))
    )
    has_changed = (F.count("value") == 1) | (
        F.max("value") - F.min("value") > TOLERANCE
    )
    return (
        features.unpivot_weather_views(feature_rows)
        .unpivot(
            ["series_id", "weather_view", "ts_utc"],
            features.FEATURES,
            "feature",
            "value",
        )
        .groupBy("series_id", "weather_view", "feature", "ts_utc")
        .agg((F.col("ts_utc").isNotNull() & has_changed).alias("changed"))
        .groupBy("series_id", "weather_view", "feature")
        .agg(
            F.count("ts_utc").alias("rows_compared"),
            F.count_if("changed").alias("rows_changed"),
        )
    )
