"""Reconcile the grid operator's exports into one load value per series and half-hour.

An export is a full snapshot of a feed at fetch time. The consolidated feed is revised and
authoritative but lags by days; the real-time feed covers the rest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.numbers import parse_number
from gridmorrow.operators.packing import UTC_DAY_KEY
from gridmorrow.protocol import (
    CONSOLIDATED,
    FEEDS,
    REALTIME,
    SLOTS_PER_DAY,
    STEP_SECONDS,
)

FEED_KEY = ["series_id", "feed"]
EXPORT_KEY = [*FEED_KEY, "fetched_at"]
TIMESTAMP_KEY = ["series_id", "ts_utc"]

# The export's string columns: the load, the operator's day-ahead forecast and its same-day forecast.
MEASURES = {"consommation": "y", "prevision_j1": "bench", "prevision_j": "bench_d0"}
STAGED_VALUE_COLUMNS = [*MEASURES.values(), "source"]
# Each measure is only a tiebreaker for the preceding ones, so trailing columns can be pruned.
LOAD, LOAD_AND_BENCH, ALL_MEASURES = (
    tuple(MEASURES.values())[:count] for count in (1, 2, 3)
)


def normalize_feed(load_feed: DataFrame) -> DataFrame:
    """Parse the timestamped rows of the two known feeds. Non-numeric values become null."""
    return load_feed.filter(
        F.col("feed").isin(*FEEDS) & F.col("date_heure").isNotNull()
    ).select(
        *EXPORT_KEY,
        F.col("date_heure").alias("ts_utc"),
        *(
            parse_number(source_col).alias(target_col)
            for source_col, target_col in MEASURES.items()
        ),
    )


def export_reach(rows: DataFrame) -> DataFrame:
    """Return one row per export, with its maximum timestamp as ``ts_utc``."""
    return rows.groupBy(*EXPORT_KEY).agg(F.max("ts_utc").alias("ts_utc"))


def export_precedence(force: bool = False) -> Column:
    """Return a sort key for a feed's ``export_reach`` rows. The effective export has the highest value."""
    rank_by_coverage = (F.col("feed") == CONSOLIDATED) & F.lit(not force)
    # Encode the sort key as one number, since ordering by a struct would prevent hash aggregation.
    coverage_sort_key = F.expr("unix_micros(ts_utc) * 1E18BD - unix_micros(fetched_at)")
    return F.when(rank_by_coverage, coverage_sort_key).otherwise(
        F.unix_micros("fetched_at")
    )


def get_effective_exports(export_coverage: DataFrame, force: bool = False) -> DataFrame:
    """Return the ``export_reach`` row of each feed's effective export.

    In fetch order, a real-time export always replaces its predecessor, and a consolidated one only
    if its maximum timestamp is later or ``force`` is set. That leaves the latest real-time export and
    the first consolidated export with the latest maximum timestamp, so no replay is needed.
    """
    effective_aggs = [
        F.max_by(name, export_precedence(force)).alias(name)
        for name in ("fetched_at", "ts_utc")
    ]
    return export_coverage.groupBy(*FEED_KEY).agg(*effective_aggs)


def get_newer_export_keys(
    incoming: DataFrame, stored: DataFrame, force: bool = False
) -> DataFrame:
    """Return the keys of incoming exports that replace a stored feed or add a new one."""
    exports = get_effective_exports(export_reach(incoming), force)
    if not force:
        consolidated = stored.filter(F.col("feed") == CONSOLIDATED)
        high_watermarks = consolidated.groupBy(*FEED_KEY).agg(
            F.max("ts_utc").alias("reached")
        )
        exports = exports.join(high_watermarks, FEED_KEY, "left").filter(
            F.col("reached").isNull() | (F.col("ts_utc") > F.col("reached"))
        )
    return exports.select(*EXPORT_KEY)


def get_effective_feed_rows(exports: DataFrame) -> DataFrame:
    """Return the rows of the effective export for each series and feed."""
    effective_keys = get_effective_exports(export_reach(exports)).select(*EXPORT_KEY)
    return exports.join(effective_keys, EXPORT_KEY, "left_semi")


def configured_feeds(
    exports: DataFrame, config: DataFrame, broadcast_keys: bool = False
) -> DataFrame:
    """Return ``get_effective_feed_rows`` restricted to the configured series.

    Each series has at most two effective exports. Callers that know the series count is small can
    set ``broadcast_keys`` so that the rows of superseded exports are never shuffled.
    """
    effective_exports = get_effective_exports(export_reach(exports)).join(
        config, "series_id", "left_semi"
    )
    keys = effective_exports.select(*EXPORT_KEY)
    return exports.join(
        F.broadcast(keys) if broadcast_keys else keys, EXPORT_KEY, "left_semi"
    )


def build_daily_loads(
    feeds: DataFrame, config: DataFrame, measures: tuple[str, ...]
) -> DataFrame:
    """Reconcile the feeds into one row per configured series and UTC day, with an ``entries`` array.

    Rows are deduplicated per half-hour, preferring a non-null load, then consolidated over
    real-time. The values break any remaining tie, so the result is independent of input order.
    Quarter-hour rows are dropped. Each day holds one reading for each of its 48 half-hours
    regardless of the number of duplicates, and is packed before its only shuffle.
    """
    measures_sql = ", ".join(measures)
    ranked_reading_sql = f"struct(y IS NOT NULL AS measured, feed = '{CONSOLIDATED}' AS revised, {measures_sql})"
    slot_aggs_sql = ", ".join(
        f"max(reading) FILTER (WHERE slot = {slot})" for slot in range(SLOTS_PER_DAY)
    )
    entry_sql = f"""struct(
        timestamp_seconds((bigint(unix_date(day_utc)) * {SLOTS_PER_DAY} + slot) * {STEP_SECONDS}) AS ts_utc,
        {", ".join(f"best.{name} AS {name}" for name in ("measured", "revised", *measures))},
        if(best.revised, '{CONSOLIDATED}', '{REALTIME}') AS source
    )"""
    entries_sql = f"filter(transform(winners, (best, slot) -> {entry_sql}), entry -> entry.measured IS NOT NULL)"
    return (
        feeds.filter(clock.is_half_hour_aligned("ts_utc"))
        .withColumns(
            {
                "reading": F.expr(ranked_reading_sql),
                "slot": F.pmod(clock.timestamp_to_step("ts_utc"), SLOTS_PER_DAY),
            }
        )
        .groupBy("series_id", clock.to_utc_date("ts_utc").alias("day_utc"))
        .agg(F.expr(f"array({slot_aggs_sql}) AS winners"))
        .withColumn("entries", F.expr(entries_sql))
        .join(config.select("series_id", "history_start"), "series_id")
        .filter("day_utc >= history_start")
        .select(*UTC_DAY_KEY, "entries")
    )


def stage_consumption(
    feeds: DataFrame, config: DataFrame, measures: tuple[str, ...] = ALL_MEASURES
) -> DataFrame:
    """Deduplicate the feeds, keeping one whole source row per configured series and half-hour."""
    # The array is never empty. inline_outer stops Spark from evaluating it again in a non-empty filter.
    exploded = build_daily_loads(feeds, config, measures).select(
        "series_id", F.inline_outer("entries")
    )
    return exploded.select(*TIMESTAMP_KEY, *measures, "source")


def last_known_load(feeds: DataFrame, config: DataFrame) -> DataFrame:
    """Return each series' latest staged half-hour with a load as ``last_known``, and its ``timezone``.

    Deduplication always prefers a non-null load, so the feeds need not be reconciled first.
    """
    return (
        feeds.filter(clock.is_half_hour_aligned("ts_utc") & F.col("y").isNotNull())
        .groupBy("series_id")
        .agg(F.max("ts_utc").alias("last_known"))
        .join(config, "series_id")
        .filter(F.col("last_known") >= clock.midnight_utc("history_start"))
        .select("series_id", "last_known", "timezone")
    )


def consumption_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the half-hourly rows inserted, updated or deleted between two staged snapshots."""

    def pack_values(snapshot: DataFrame, side: str) -> DataFrame:
        return snapshot.select(
            *TIMESTAMP_KEY, F.struct(*STAGED_VALUE_COLUMNS).alias(side)
        )

    before, after = F.col("old"), F.col("new")
    change_type = F.when(before.isNull(), "inserted").when(after.isNull(), "deleted")
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), TIMESTAMP_KEY, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *TIMESTAMP_KEY,
            change_type.otherwise("updated").alias("change_type"),
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in STAGED_VALUE_COLUMNS
                for side in ("old", "new")
            ),
        )
    )


def build_refresh_log(load_feed: DataFrame) -> DataFrame:
    """Return each export's data quality counts and whether it was written, skipped or ignored."""
    is_unparseable = (
        F.col("consommation").isNotNull() & parse_number("consommation").isNull()
    )
    export_stats = load_feed.groupBy(*EXPORT_KEY).agg(
        F.count("*").alias("rows_in"),
        F.count_if(F.col("date_heure").isNull()).alias("undated"),
        F.count_if(is_unparseable).alias("unreadable"),
        F.max("date_heure").alias("max_ts"),
    )
    consolidated = normalize_feed(load_feed).filter(F.col("feed") == CONSOLIDATED)
    action = (
        F.when(F.col("max_ts").isNull() | ~F.col("feed").isin(*FEEDS), "ignored")
        .when(F.col("max_ts") <= F.col("reached_before"), "skipped")
        .otherwise("written")
    )
    rows_written = F.when(
        action == "written", F.col("rows_in") - F.col("undated")
    ).otherwise(0)
    return (
        export_stats.join(
            _get_prior_export_coverage(export_reach(consolidated)), EXPORT_KEY, "left"
        )
        .withColumns({"action": action, "rows_written": rows_written})
        .drop("reached_before")
    )


def _get_prior_export_coverage(export_coverage: DataFrame) -> DataFrame:
    """Return, for each export, the maximum timestamp of the same feed's earlier exports.

    A feed can be polled any number of times, so to limit window partition size the running maximum
    is computed within each fetch day, and then across one row per day.
    """

    def prior_max_timestamp(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*FEED_KEY, *partition_cols).orderBy(order_col)
        return F.max("ts_utc").over(window.rowsBetween(Window.unboundedPreceding, -1))

    export_coverage = export_coverage.withColumn(
        "fetch_day", clock.to_utc_date("fetched_at")
    )
    daily_watermarks = (
        export_coverage.groupBy(*FEED_KEY, "fetch_day")
        .agg(F.max("ts_utc").alias("ts_utc"))
        .select(
            *FEED_KEY, "fetch_day", prior_max_timestamp("fetch_day").alias("before_day")
        )
    )
    high_watermark = F.greatest(
        "before_day", prior_max_timestamp("fetched_at", "fetch_day")
    )
    return export_coverage.join(daily_watermarks, [*FEED_KEY, "fetch_day"]).select(
        *EXPORT_KEY, high_watermark.alias("reached_before")
    )


def extract_observations(feeds: DataFrame) -> DataFrame:
    """Return each row's load (``actual``) and benchmark, tagged with the fetch time and source feed."""

    def build_observation(measure: str) -> Column:
        value = F.col(measure)
        return F.when(
            value.isNotNull(), F.struct("fetched_at", "feed", value.alias("value"))
        )

    return feeds.select(
        *TIMESTAMP_KEY,
        build_observation("y").alias("actual"),
        build_observation("bench").alias("bench"),
    )


def first_sightings(seen: DataFrame) -> DataFrame:
    """Keep the earliest observed load and, separately, the earliest benchmark per timestamp.

    ``seen`` is the output of ``extract_observations``. Ties on fetch time prefer the consolidated
    feed, then the greater value. Merging the result with further observations is order-independent
    and idempotent.
    """

    def earliest_observation(name: str) -> Column:
        observation = F.col(name)
        sort_key = F.struct(
            observation["fetched_at"],
            observation["feed"] == REALTIME,
            -observation["value"],
        )
        return F.min_by(observation, F.when(observation.isNotNull(), sort_key)).alias(
            name
        )

    key_cols = [name for name in seen.columns if name not in ("actual", "bench")]
    return seen.groupBy(*key_cols).agg(
        earliest_observation("actual"), earliest_observation("bench")
    )
