"""Tests for the physical plans, which determine how the queries perform on a cluster."""

import re

import pytest

from gridmorrow import session, workspace
from gridmorrow.cli import discover_queries
from gridmorrow.plans import sql
from tests.support import assert_same_rows, connect_duckdb

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, fleet, capsys):
    def explain(name, **options):
        QUERIES[name](spark, fleet, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_SERIES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "build_features",
        "check_forecast_inputs",
        "ks_drift",
        "live_calibration",
        "worst_days",
    ],
)
def test_large_inputs_avoid_broadcast_cartesian_single_partition_and_python_udfs(
    plan, nothing_is_small, name
):
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan(name))


def test_results_match_with_broadcast_joins_disabled(spark, fleet, nothing_is_small):
    expected = (
        connect_duckdb(fleet)
        .sql(sql.build_standalone_query("scored_backtest"))
        .to_arrow_table()
    )
    assert_same_rows(QUERIES["scored_backtest"](spark, fleet), expected)


def test_build_features_prunes_unused_columns(plan):
    assert not re.findall("cloud_cover|prevision", plan("build_features"))


def test_series_filter_is_pushed_down_to_every_scan(plan):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan("scored_backtest", series_id=2)
    )
    assert pushed_filters and all(
        "EqualTo(series_id,2)" in filters for filters in pushed_filters
    )


def test_day_ahead_features_scan_only_recent_history(plan):
    plan_text = plan("check_forecast_inputs")
    assert "GreaterThanOrEqual(date_heure,2026-01-0" in plan_text
    assert "GreaterThanOrEqual(ts_utc,2026-01-0" in plan_text


@pytest.mark.parametrize("name", ["ks_drift", "leakage_audit"])
def test_monitoring_pushes_date_range_down_to_weather_scan(plan, name):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*fetched_at.*temperature_2m", plan(name)
    )
    assert (
        "GreaterThanOrEqual(ts_utc" in pushed_filters
        and "LessThan(ts_utc" in pushed_filters
    )


@pytest.mark.parametrize("name", ["worst_days", "cold_snap_errors", "profile_backtest"])
def test_reused_dataframes_are_materialized(plan, name):
    assert "consommation" not in plan(name)


def test_shuffle_partition_count_scales_with_input_size(spark, fleet, monkeypatch):
    load_counts_df = (
        spark.read.parquet(f"{fleet}/load_feed.parquet").groupBy("series_id").count()
    )
    default_partitions = session.estimate_num_partitions(load_counts_df)
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 100)
    assert session.estimate_num_partitions(load_counts_df) > 10 * default_partitions
