"""Queries that run a stream to completion and return its sink table from the store."""

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.plans import open_writable_workspace
from gridmorrow.sources import catalog
from gridmorrow.streaming import journal, load, weather


def stream_journal(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the write-once journal, keeping the first value seen in any export for each actual."""
    ws = open_writable_workspace(spark, data_dir, **options)
    journal.stream_journal(ws).awaitTermination()
    return ws.table(catalog.STREAM_JOURNAL).read()


def stream_stage_consumption(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the reconciled half-hourly load, updated incrementally as exports arrive."""
    ws = open_writable_workspace(spark, data_dir, **options)
    load.stream_consumption(ws).awaitTermination()
    return ws.table(catalog.STREAM_CONSUMPTION).read()


def stream_benchmark_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the operator's daily forecast errors against first-seen real-time values."""
    ws = open_writable_workspace(spark, data_dir, **options)
    load.stream_benchmark_errors(ws).awaitTermination()
    return ws.table(catalog.STREAM_BENCHMARK).read()


def stream_national_weather(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each series' weighted hourly observations, updated as corrections arrive."""
    ws = open_writable_workspace(spark, data_dir, **options)
    weather.stream_national_weather(ws).awaitTermination()
    return ws.table(catalog.STREAM_NATIONAL).read()


def stream_live_weather(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest live forecast for every point and hour."""
    ws = open_writable_workspace(spark, data_dir, **options)
    weather.stream_live_weather(ws).awaitTermination()
    return ws.table(catalog.STREAM_LATEST_WEATHER).read()
