"""Compute point-in-time load features as of each cutoff, before later exports revised the load.

A *version* of a series is a run of consecutive days with the same two exports in effect at their
cutoffs. Each version goes through the regular staging and feature code as a separate series,
limited to its lookback window. This avoids replaying exports or copying the history for each day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName, clock
from gridmorrow.operators import consumption, features, mart
from gridmorrow.operators.calendars import explode_date_range
from gridmorrow.operators.consumption import EXPORT_KEY, TIMESTAMP_KEY, LOAD
from gridmorrow.operators.packing import UTC_DAY_KEY
from gridmorrow.protocol import CUTOFF_HOUR, FEEDS

REPLAYED_FEATURES = ("level", *features.LOAD_FEATURES)
TOLERANCE = 1e-6


def cutoff(day: ColumnOrName) -> Column:
    """Return the UTC timestamp at which a local day's forecast is due, given the row's ``timezone``."""
    local_cutoff = clock.add_seconds(
        clock.midnight_utc(F.date_sub(day, 1)), CUTOFF_HOUR * clock.HOUR_SECONDS
    )
    return F.to_utc_timestamp(local_cutoff, F.col("timezone"))


def _first_available_day(ts_col: str) -> Column:
    next_day = F.date_add(clock.to_local_date(ts_col, "timezone"), 1)
    return F.when(F.col(ts_col) <= cutoff(next_day), next_day).otherwise(
        F.date_add(next_day, 1)
    )


def build_feed_versions(load_feed: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each series' versions up to its ``target_day``, with their date range and each feed's fetch time."""
    timezones = targets.select("series_id", "timezone")
    sort_key = F.struct(
        consumption.export_precedence().alias("precedence"), "fetched_at"
    )
    best_daily_exports = (
        consumption.export_reach(consumption.normalize_feed(load_feed))
        .join(timezones, "series_id")
        .groupBy("series_id", _first_available_day("fetched_at").alias("day_local"))
        .agg(
            *(
                F.max(F.when(F.col("feed") == feed, sort_key)).alias(feed)
                for feed in FEEDS
            )
        )
    )
    first_fetches = load_feed.groupBy("series_id").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    days = explode_date_range(
        first_fetches.join(targets, "series_id"),
        _first_available_day("fetched_at"),
        "target_day",
    )
    running_window = Window.partitionBy("series_id").orderBy("day_local")
    return (
        days.join(best_daily_exports, mart.DAY_KEY, "left")
        .withColumns(
            {feed: F.max(feed).over(running_window)["fetched_at"] for feed in FEEDS}
        )
        .groupBy("series_id", *FEEDS)
        .agg(
            F.min("day_local").alias("first_day"), F.max("day_local").alias("last_day")
        )
    )


def compute_features_at_cutoffs(
    versions: DataFrame, exports: DataFrame, grid: DataFrame, config: DataFrame
) -> DataFrame:
    """Compute ``REPLAYED_FEATURES`` for every half-hour of the given ``versions`` on the UTC grid."""
    version = F.struct("series_id", "first_day", "last_day")
    start_day = F.date_sub("first_day", features.HISTORY_DAYS + 1)
    end_day = F.date_add("last_day", 1)
    required_days = explode_date_range(
        versions, start_day, end_day, "day_utc"
    ).withColumn("version", version)

    def rekey_by_version(df: DataFrame) -> DataFrame:
        return df.withColumn("series_id", F.col("version")).drop("version")

    active_exports = required_days.unpivot(
        [*UTC_DAY_KEY, "version"], list(FEEDS), "feed", "fetched_at"
    )
    feeds = exports.withColumn("day_utc", clock.to_utc_date("ts_utc")).join(
        active_exports, [*EXPORT_KEY, "day_utc"]
    )
    configs = versions.withColumn("version", version).join(config, "series_id")
    loads = consumption.build_daily_loads(
        rekey_by_version(feeds), rekey_by_version(configs), LOAD
    )
    grids = grid.join(required_days.select(*UTC_DAY_KEY, "version"), UTC_DAY_KEY)
    days = mart.to_local_days(mart.with_load(rekey_by_version(grids), loads, LOAD))
    return (
        features.derive_half_hourly_features(days, features.load_group())
        .filter(
            F.col("day_local").between(
                F.col("series_id.first_day"), F.col("series_id.last_day")
            )
        )
        .select("series_id.series_id", "ts_utc", "day_local", *REPLAYED_FEATURES)
    )


def compare_with_revised(
    as_of: DataFrame, revised: DataFrame, config: DataFrame
) -> DataFrame:
    """Add each row's ``cutoff``, its revised level and the number of features changed by revisions."""

    def has_changed(name: str) -> Column:
        old, new = F.col(name), F.col("now")[name]
        return F.coalesce(
            F.abs(old - new) > TOLERANCE, old.isNull() != new.isNull()
        ).cast("int")

    return (
        as_of.join(
            revised.select(
                *TIMESTAMP_KEY, F.struct(*REPLAYED_FEATURES).alias("now")
            ).hint("merge"),
            TIMESTAMP_KEY,
        )
        .join(config.select("series_id", "timezone"), "series_id")
        .select(
            *TIMESTAMP_KEY,
            "day_local",
            cutoff("day_local").alias("cutoff"),
            *REPLAYED_FEATURES,
            F.col("now.level").alias("level_now"),
            sum(map(has_changed, REPLAYED_FEATURES)).alias("n_changed"),
        )
    )
