"""Test that streams produce the same table regardless of row order, batching, duplicates or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridmorrow.plans import sql, open_writable_workspace
from gridmorrow.sources import catalog
from gridmorrow.sources.store import Table
from gridmorrow.streaming import journal, load, weather
from gridmorrow.streaming.runner import Pace
from tests.support import (
    assert_same_rows,
    at,
    day,
    connect_duckdb,
    half_hours,
    append_landing_file,
    values,
)

STREAMS = {
    "stream_stage_consumption": (
        load.stream_consumption,
        catalog.STREAM_CONSUMPTION,
        ["load_feed"],
    ),
    "stream_benchmark_errors": (
        load.stream_benchmark_errors,
        catalog.STREAM_BENCHMARK,
        ["load_feed"],
    ),
    "stream_journal": (
        journal.stream_journal,
        catalog.STREAM_JOURNAL,
        ["load_feed", "forecast_issues"],
    ),
    "stream_live_weather": (
        weather.stream_live_weather,
        catalog.STREAM_LATEST_WEATHER,
        ["weather_payloads"],
    ),
    "stream_national_weather": (
        weather.stream_national_weather,
        catalog.STREAM_NATIONAL,
        ["weather_observed"],
    ),
}


def split_into_overlapping_batches(table):
    shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
    first, second, third = np.array_split(shuffled_indices, 3)
    return [
        table.take(indices)
        for indices in (first, second, np.concatenate([third, first[:20]]))
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_reference_sql_after_restart(
    spark, fleet, tmp_path, monkeypatch, name
):
    start_stream, sink_spec, source_tables = STREAMS[name]
    for static_table in ("series_config", "weather_points"):
        append_landing_file(
            tmp_path, static_table, pq.read_table(f"{fleet}/{static_table}.parquet")
        )
    batches = {
        table: split_into_overlapping_batches(pq.read_table(f"{fleet}/{table}.parquet"))
        for table in source_tables
    }
    ws = open_writable_workspace(spark, str(tmp_path), store_dir=f"{tmp_path}/store")
    original_upsert = Table.upsert

    def ingest_batch(batch_index):
        for table in source_tables:
            append_landing_file(tmp_path, table, batches[table][batch_index])
        start_stream(ws, Pace(files_per_batch=1)).awaitTermination()

    def fail_on_sink_upsert(table, *args, **kwargs):
        if table.spec == sink_spec:
            raise RuntimeError("stopped on purpose")
        return original_upsert(table, *args, **kwargs)

    ingest_batch(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", fail_on_sink_upsert)
        ingest_batch(1)
    ingest_batch(2)
    assert_same_rows(
        ws.table(sink_spec).read(),
        connect_duckdb(fleet).sql(sql.build_standalone_query(name)).to_arrow_table(),
    )


def test_realtime_poll_replaces_previous_poll_without_rewriting_earlier_months(
    spark, tmp_path
):
    append_landing_file(
        tmp_path,
        "series_config",
        [(1, None, "UTC", "A", day("2025-01-01"), day("2025-01-01"))],
    )
    ws = open_writable_workspace(spark, str(tmp_path), store_dir=f"{tmp_path}/store")
    timestamps = half_hours("2025-01-01", 96) + half_hours("2025-06-01", 3)

    def ingest_poll(
        feed: str, fetched_at: str, ts_slice: slice, value: str
    ) -> set[str]:
        append_landing_file(
            tmp_path,
            "load_feed",
            [(1, feed, at(fetched_at), ts, value) for ts in timestamps[ts_slice]],
        )
        load.stream_consumption(ws).awaitTermination()
        return set(ws.table(catalog.STREAM_CONSUMPTION).read().inputFiles())

    append_landing_file(
        tmp_path,
        "load_feed",
        [(1, "consolidated", at("2025-02-01"), ts, "1") for ts in timestamps[:96]],
    )
    files_before = ingest_poll("realtime", "2025-06-02", slice(96, 98), "2")
    files_after = ingest_poll("realtime", "2025-06-03", slice(97, 99), "3")
    assert (
        values(spark.read.parquet(*files_after - files_before), "ts_utc", "ts_utc")
        == timestamps[97:]
    )
    assert values(ws.table(catalog.STREAM_CONSUMPTION).read(), "y", "ts_utc") == [
        1
    ] * 96 + [3, 3]
