"""Streaming jobs for the grid operator's load exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmorrow.functions import clock
from gridmorrow.operators import breakdowns, consumption
from gridmorrow.operators.consumption import EXPORT_KEY, FEED_KEY, TIMESTAMP_KEY
from gridmorrow.protocol import REALTIME
from gridmorrow.sources import catalog
from gridmorrow.sources.files import scratch_tables
from gridmorrow.streaming.runner import Pace, merge_into_state, filter_by_keys, start
from gridmorrow.workspace import Workspace


def stream_consumption(ws: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Incrementally update the reconciled half-hourly load, replacing earlier values with revisions.

    An export may span several batches and only take effect with the last, so all rows are retained.
    When a batch contains rows of an effective export, only two sets of timestamps are restaged:
    those the export covers and those previously sourced from its feed.
    """
    exports_table = ws.table(catalog.STREAM_EXPORTS)
    staged_table = ws.table(catalog.STREAM_CONSUMPTION)

    def process_batch(batch_df: DataFrame) -> None:
        batch_coverage_df = consumption.export_reach(
            exports_table.append(consumption.normalize_feed(batch_df))
        )
        coverage_df = merge_into_state(
            ws.table(catalog.STREAM_EXPORT_COVERAGE),
            batch_coverage_df,
            consumption.export_reach,
        )
        effective_df = consumption.get_effective_exports(coverage_df)
        changed_df = effective_df.join(batch_coverage_df, EXPORT_KEY, "left_semi")
        with scratch_tables(ws.spark) as materialize:
            affected_keys_df = materialize(
                _get_keys_to_restage(
                    changed_df, exports_table.read(), staged_table.read()
                )
            )
            feeds_df = filter_by_keys(
                exports_table.read(),
                effective_df.join(changed_df, "series_id", "left_semi"),
                EXPORT_KEY,
            )
            restaged_df = consumption.stage_consumption(
                filter_by_keys(feeds_df, affected_keys_df, TIMESTAMP_KEY), ws.config()
            )
            staged_table.upsert(restaged_df, withdrawn=affected_keys_df)

    source_df = ws.landing.stream("load_feed", pace.files_per_batch)
    return start(ws, "consumption", source_df, process_batch, pace)


def _get_keys_to_restage(
    changed_df: DataFrame, exports_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    covered_df = filter_by_keys(exports_df, changed_df, EXPORT_KEY).filter(
        clock.is_half_hour_aligned("ts_utc")
    )
    existing_df = staged_df.withColumnRenamed("source", "feed").join(
        changed_df, FEED_KEY, "left_semi"
    )
    return (
        covered_df.select(*TIMESTAMP_KEY)
        .union(existing_df.select(*TIMESTAMP_KEY))
        .distinct()
    )


def stream_benchmark_errors(ws: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Incrementally update the operator's daily forecast errors using first-seen real-time values."""
    state_table = ws.table(catalog.STREAM_REALTIME)
    errors_table = ws.table(catalog.STREAM_BENCHMARK)

    def process_batch(batch_df: DataFrame) -> None:
        realtime_df = consumption.normalize_feed(
            batch_df.filter(F.col("feed") == REALTIME)
        )
        observations_df = (
            consumption.first_sightings(
                consumption.extract_observations(
                    realtime_df.filter(clock.is_half_hour_aligned("ts_utc"))
                )
            )
            .join(ws.config().select("series_id", "timezone"), "series_id")
            .withColumn("day_local", clock.to_local_date("ts_utc", "timezone"))
            .drop("timezone")
        )
        affected_days_df = merge_into_state(
            state_table, observations_df, consumption.first_sightings
        )
        errors_table.upsert(
            breakdowns.daily_benchmark_errors(affected_days_df),
            withdrawn=affected_days_df,
        )

    source_df = ws.landing.stream("load_feed", pace.files_per_batch)
    return start(ws, "benchmark", source_df, process_batch, pace)
