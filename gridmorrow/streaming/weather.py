"""Streaming jobs for weather observations and live weather API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridmorrow.jobs.ingest import archive_parsed
from gridmorrow.operators import live_weather, payloads, weather
from gridmorrow.operators.packing import unpack_hours
from gridmorrow.protocol import OBSERVED
from gridmorrow.sources import catalog
from gridmorrow.sources.files import scratch_tables
from gridmorrow.streaming.runner import Pace, merge_into_state, filter_by_keys, start
from gridmorrow.workspace import Workspace


def stream_national_weather(ws: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Incrementally update the weighted hourly weather observations for each series.

    An hour is inserted once all points report, updated on corrections, and deleted if one removes a value.
    """
    state_table = ws.table(catalog.STREAM_POINTS)
    national_table = ws.table(catalog.STREAM_NATIONAL)

    def merge_observations(spans_df: DataFrame) -> DataFrame:
        return weather.get_latest_observations(unpack_hours(spans_df))

    def process_batch(batch_df: DataFrame) -> None:
        spans_df = merge_into_state(
            state_table, weather.get_latest_observations(batch_df), merge_observations
        )
        means_df = weather.national_weather(spans_df, ws.points(), OBSERVED)
        national_table.upsert(means_df, withdrawn=unpack_hours(spans_df))

    source_df = ws.landing.stream("weather_observed", pace.files_per_batch)
    return start(ws, "weather", source_df, process_batch, pace)


def stream_live_weather(ws: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Archive live weather responses and maintain the latest forecast per point and hour."""
    latest_table = ws.table(catalog.STREAM_LATEST_WEATHER)

    def process_batch(batch_df: DataFrame) -> None:
        with scratch_tables(ws.spark) as materialize:
            parsed_df = materialize(payloads.parse_payloads(batch_df))
            archive_parsed(ws, parsed_df)
            snapshots_df = ws.table(catalog.SNAPSHOTS).read()
            if latest_table.exists():
                snapshots_df = filter_by_keys(
                    snapshots_df,
                    payloads.extract_snapshot_rows(parsed_df),
                    latest_table.key,
                )
            latest_table.upsert(live_weather.get_latest_forecasts(snapshots_df))

    source_df = ws.landing.stream("weather_payloads", pace.files_per_batch)
    return start(ws, "live_weather", source_df, process_batch, pace)
