"""Definitions of all tables that the jobs persist in a store."""

from gridmorrow.operators.packing import SPAN_HOURS
from gridmorrow.sources.schemas import LANDED_SCHEMAS, WEATHER_VALUES
from gridmorrow.sources.store import TableSpec

_TIMESTAMP_KEY = ("series_id", "ts_utc")
_TARGET_DAY_KEY = ("series_id", "target_day")
_YEAR_KEY = ("series_id", "utc_year")
_LOCAL_DAY_KEY = ("series_id", "day_local")

# Tables with frequent updates to recent rows are partitioned by time to avoid rewriting older data.
_DAY_FROM_TIMESTAMP_SQL = "unix_seconds(ts_utc) div 86400"
_DAY_FROM_SPAN_SQL = f"span * {SPAN_HOURS} div 24"
_BY_TARGET_DAY = "unix_date(target_day)"
_BY_LOCAL_DAY = "unix_date(day_local)"

_POINT_HOUR_DDL = "series_id bigint, point string, ts_utc timestamp"
_POINT_SPAN_DDL = """
    series_id bigint, point string, span bigint, present int,
    temperature_2m array<double>, cloud_cover array<double>,
    shortwave_radiation array<double>, wind_speed_10m array<double>
"""
_EXPORT_DDL = "series_id bigint, feed string, fetched_at timestamp, ts_utc timestamp"
_LOAD_DDL = "y double, bench double, bench_d0 double"
_CONSUMPTION_DDL = f"series_id bigint, ts_utc timestamp, {_LOAD_DDL}, source string"
_NATIONAL_WEATHER_DDL = "temp double, cloud double, radiation double, wind double"
_CALENDAR_DDL = """
    series_id bigint, day_local date, holiday_name string,
    is_holiday boolean, is_bridge boolean, school_zones_off int
"""
_OBSERVATION_TYPE = "struct<fetched_at: timestamp, feed: string, value: double>"
_OBSERVATIONS_DDL = f"series_id bigint, ts_utc timestamp, actual {_OBSERVATION_TYPE}, bench {_OBSERVATION_TYPE}"
_HOLDOUT_DDL = (
    "ts_utc timestamp, day_local date, actual double, level double, naive_d7 double"
)
_QUANTILES_DDL = "q10 double, q50 double, q90 double"
_SETTINGS_DDL = """
    num_rounds int, learning_rate double, num_leaves int, min_rows_per_leaf int,
    row_share double, feature_share double, seed int, max_bins int, speedup int,
    stop_early boolean, min_gain double, max_rounds int, rate_used double
"""
_RAW_BACKTEST = """
    series_id bigint, ts_utc timestamp, target_day date, slot int, fold string,
    actual double, bench double, model double, model_perfect_weather double,
    naive_d7 double, seasonal_d7_d14 double
"""

# Raw tables written during ingestion.

RAW_LOAD = TableSpec(
    "raw/load",
    f"{_EXPORT_DDL}, {_LOAD_DDL}",
    key=("series_id", "feed"),
    folders=("series_id", "feed"),
)
RAW_OBSERVED = TableSpec(
    "raw/observed",
    f"{_POINT_HOUR_DDL}, utc_year int, {WEATHER_VALUES}, written_on date",
    key=_YEAR_KEY,
    folders=_YEAR_KEY,
)
RAW_FORECAST = TableSpec(
    "raw/forecast_d1",
    f"{_POINT_HOUR_DDL}, utc_year int, {WEATHER_VALUES}, filled boolean",
    key=_YEAR_KEY,
    folders=_YEAR_KEY,
)
RAW_POINTS = TableSpec("raw/points", LANDED_SCHEMAS["weather_points"])
RAW_CALENDAR = TableSpec("raw/calendar", _CALENDAR_DDL)
SNAPSHOTS = TableSpec(
    "raw/live_snapshots",
    f"""
    series_id bigint, issued_at timestamp, point string, ts_utc timestamp, {WEATHER_VALUES},
    payload_id bigint, issue_minute string
    """,
    key=("series_id", "issued_at", "point", "ts_utc"),
    folders=("issue_minute",),
)
REJECTED_PAYLOADS = TableSpec(
    "raw/rejected_payloads",
    "payload_id bigint, series_id bigint, issued_at timestamp, n_points int, reason string",
    key=("series_id", "payload_id"),
)
INGEST_LOG = TableSpec(
    "reports/ingest_log",
    """
    series_id bigint, run_time timestamp, source string, rows_written bigint,
    rows_filled bigint, holidays bigint, bridge_days bigint
    """,
    format="json",
)

# Warehouse tables.

CONSUMPTION = TableSpec(
    "warehouse/consumption",
    _CONSUMPTION_DDL,
    _TIMESTAMP_KEY,
    day_number=_DAY_FROM_TIMESTAMP_SQL,
)
CONSUMPTION_CHANGES = TableSpec(
    "warehouse/consumption_changes",
    """
    series_id bigint, ts_utc timestamp, change_type string, old_y double, new_y double,
    old_bench double, new_bench double, old_bench_d0 double, new_bench_d0 double,
    old_source string, new_source string
    """,
)
POINT_WEATHER = TableSpec(
    "warehouse/point_weather",
    f"weather_view string, {_POINT_SPAN_DDL}, filled array<boolean>",
    folders=("weather_view",),
)
CALENDAR = TableSpec("warehouse/calendar", _CALENDAR_DDL)
NATIONAL_WEATHER = TableSpec(
    "warehouse/national_weather",
    f"""
    series_id bigint, weather_view string, ts_utc timestamp, {_NATIONAL_WEATHER_DDL},
    clean_share double, filled boolean
    """,
)
FEATURE_MART = TableSpec(
    "warehouse/mart",
    f"""
    series_id bigint, ts_utc timestamp, ts_local timestamp_ntz, day_local date, slot int,
    {_LOAD_DDL}, source string,
    temp_obs double, cloud_obs double, radiation_obs double, wind_obs double,
    temp_fc double, cloud_fc double, radiation_fc double, wind_fc double, temp_fc_filled boolean,
    is_holiday boolean, holiday_name string, is_bridge boolean, school_zones_off int
    """,
)
QUALITY_REPORT = TableSpec(
    "reports/quality",
    "series_id bigint, check_name string, failures bigint, passed boolean",
    format="json",
)

# Backtest tables.

BACKTEST = TableSpec(
    "backtest/predictions",
    f"{_RAW_BACKTEST}, model_cal double, bench_cal double, lo double, hi double",
)
FOLD_PREDICTIONS = TableSpec("predictions", _RAW_BACKTEST)
FOLD_METADATA = TableSpec(
    "card",
    "fold string, n_train bigint, rounds int, feature_importance map<string, double>",
    key=(),
    format="json",
)
FOLD_REPORT = TableSpec(
    "reports/backtest_folds",
    """
    series_id bigint, fold string, train_end date, warm_up boolean, n_train bigint, rounds int,
    refitted boolean, mape_model double, mape_bench double, mape_naive_d7 double
    """,
    format="json",
)
SCORED_BACKTEST = TableSpec(
    "backtest/scored",
    """
    series_id bigint, ts_utc timestamp, target_day date, actual double,
    model_cal double, bench_cal double, model double, bench double,
    naive_d7 double, seasonal_d7_d14 double, model_perfect_weather double, lo double, hi double
    """,
)
BACKTEST_IMPORTANCE = TableSpec(
    "backtest/feature_importance",
    "series_id bigint, fold string, feature_importance map<string, double>",
    format="json",
)
BACKTEST_RUNS = TableSpec(
    "backtest/runs",
    f"run_time timestamp, only_series bigint, {_SETTINGS_DDL}",
    key=(),
    format="json",
)
BACKTEST_REPORT = TableSpec(
    "reports/backtest",
    """
    series_id bigint, first_day date, last_day date, half_hours bigint, days_excluded bigint,
    n_days bigint, days_won bigint, win_rate double, win_rate_raw double,
    bench_bias double, coverage double,
    mape_model_cal double, rmse_model_cal double, mape_bench_cal double, rmse_bench_cal double,
    mape_model double, rmse_model double, mape_bench double, rmse_bench double,
    mape_naive_d7 double, rmse_naive_d7 double,
    mape_seasonal_d7_d14 double, rmse_seasonal_d7_d14 double,
    mape_model_perfect_weather double, rmse_model_perfect_weather double,
    by_year array<struct<
        period: string, half_hours: bigint, mape_model: double, mape_bench: double,
        mape_bench_raw: double, mape_naive_d7: double,
        n_days: bigint, days_won: bigint, win_rate: double
    >>,
    feature_importance map<string, double>, generated_at timestamp
    """,
    format="json",
)
BLENDED_BACKTEST = TableSpec(
    "backtest/blended",
    """
    series_id bigint, ts_utc timestamp, target_day date, actual double, model_cal double, bench_cal double,
    n_days bigint, weight double, blend double
    """,
)
BLEND_REPORT = TableSpec(
    "reports/blend",
    """
    series_id bigint, half_hours bigint, mape_blend double, mape_model double, mape_bench double,
    mean_weight double, beats_both boolean
    """,
    format="json",
)

# Model tables.

MODEL_CARD = TableSpec(
    "card",
    f"trained_until date, n_rows bigint, rounds_used int, {_SETTINGS_DDL}",
    (),
    format="json",
)
QUANTILE_OFFSETS = TableSpec("offsets", _QUANTILES_DDL, (), format="json")
MODEL_FILES = TableSpec(
    "models/files",
    "series_id bigint, model_version string, trained_until date, folder string",
    key=("series_id", "model_version", "trained_until"),
)
PROMOTION_DECISIONS = TableSpec(
    "models/decisions",
    """
    run_id bigint, series_id bigint, decided_at timestamp, model_version string,
    holdout_end date, params struct<num_rounds: int, learning_rate: double, num_leaves: int>,
    forced boolean, live_days bigint, basis string,
    challenger_mape double, champion_mape double, bench_mape double, promoted boolean
    """,
    format="json",
)
CHAMPIONS = TableSpec(
    "models/champions",
    """
    series_id bigint, run_id bigint, model_version string, promoted_at timestamp,
    trained_until date, holdout_mape double, num_rounds int, learning_rate double, num_leaves int,
    n_runs bigint, n_promotions bigint
    """,
)
HOLDOUT_PREDICTIONS = TableSpec(
    "models/holdout_predictions", f"series_id bigint, {_HOLDOUT_DDL}, pred double"
)
HOLDOUT_QUANTILES = TableSpec(
    "models/holdout_quantiles", f"series_id bigint, {_HOLDOUT_DDL}, {_QUANTILES_DDL}"
)
OUTAGE_PREDICTIONS = TableSpec(
    "models/outage_predictions",
    f"series_id bigint, outage string, {_HOLDOUT_DDL}, n_missing int, pred double",
)
OUTAGE_REPORT = TableSpec(
    "reports/outages",
    "series_id bigint, outage string, mape double, mape_naive double",
    format="json",
)
TUNING_LOG = TableSpec(
    "models/tuning",
    f"""
    series_id bigint, run_time timestamp, candidate int, rounds_used int, {_SETTINGS_DDL},
    n_fit bigint, n_valid bigint, mape double, mape_naive double, chosen boolean
    """,
    format="json",
)
TUNED_SETTINGS = TableSpec(
    "models/tuned_settings",
    "series_id bigint, num_rounds int, learning_rate double, num_leaves int",
)
LEARNING_CURVE = TableSpec(
    "reports/learning_curve",
    "rounds int, rmse_fitted double, rmse_validation double, chosen boolean",
    key=("rounds",),
    format="json",
)
TREES_SCHEMA = """
    trees array<array<struct<
        feature: int, left: int, threshold: double, value: double, weight: double, count: double, gain: double
    >>>
"""
SERIES_TREES = TableSpec(
    "series", f"series_id bigint, {MODEL_CARD.schema}, {TREES_SCHEMA}"
)
SERIES_MODELS = TableSpec(
    "models/per_series/files",
    "series_id bigint, folder string, trained_until date, n_train bigint, rounds int, digest bigint",
)
SERIES_PREDICTIONS = TableSpec(
    "models/per_series/holdout_predictions",
    """
    series_id bigint, ts_utc timestamp, day_local date, n_train bigint,
    actual double, level double, naive_d7 double, pred double
    """,
)
COLD_START_MODELS = TableSpec(
    "models/cold_start/files", "cutoff date, folder string", key=("cutoff",)
)
COLD_START_FORECASTS = TableSpec(
    "models/cold_start/forecasts",
    """
    series_id bigint, ts_utc timestamp, day_local date, n_days bigint, start_level double,
    actual double, naive_d7 double, pred double
    """,
)
IMPORTANCE_REPORT = TableSpec(
    "reports/feature_importance",
    "feature string, share double, importance_rank int, top_ten boolean",
    key=("feature",),
    format="json",
)
PERMUTATION_REPORT = TableSpec(
    "reports/permutation_importance",
    """
    series_id bigint, feature string, is_family boolean, n_rows bigint, mape double,
    mape_increase double, importance_rank int
    """,
    format="json",
)

# Live forecasting and monitoring tables.

ISSUED_FORECASTS = TableSpec(
    "journal/forecasts",
    f"{LANDED_SCHEMAS['forecast_issues']}, slot int, bias_applied double",
    key=_TARGET_DAY_KEY,
)
FROZEN_VALUES = TableSpec(
    "journal/frozen_values",
    """
    series_id bigint, target_day date, ts_utc timestamp,
    bench double, actual double, actual_source string
    """,
    key=_TARGET_DAY_KEY,
)
LIVE_SCORES = TableSpec(
    "journal/daily_scores",
    """
    series_id bigint, target_day date, mape_model double, mape_bench double, mape_bench_raw double,
    coverage double, model_wins boolean
    """,
)
LIVE_REPORT = TableSpec(
    "reports/live",
    """
    series_id bigint, n_days bigint, first_day date, last_day date,
    mape_model double, mape_bench double, mape_bench_raw double, days_won bigint, win_rate double
    """,
    format="json",
)
DRIFT_REPORT = TableSpec(
    "reports/drift",
    """
    series_id bigint, current_start date, current_end date, reference_start date,
    reference_end date, drift_share double, mape_live double, mape_backtest double,
    degraded boolean, retrain boolean, p_values map<string, double>
    """,
    format="json",
)
DRIFT_HISTORY = TableSpec(
    "monitoring/drift_history",
    """
    series_id bigint, check_day date, drift_share double, drifted_features string,
    mape_live double, mape_backtest double, degraded boolean, retrain boolean, alarm_days int
    """,
)
EXPLANATIONS = TableSpec(
    "journal/explanations",
    """
    series_id bigint, target_day date, ts_utc timestamp, model_version string, pred_raw double,
    base double, time_of_day double, calendar double, load_history double, temperature double,
    leading_feature string, leading_effect double
    """,
    key=_TARGET_DAY_KEY,
    day_number=_BY_TARGET_DAY,
)
READINESS_REPORT = TableSpec(
    "reports/readiness",
    """
    series_id bigint, target_day date, status string, n_rows bigint,
    missing_level double, missing_lag_d2_r double, missing_morning_d1_r double, missing_temp double
    """,
    format="json",
)
CYCLE_REPORT = TableSpec(
    "reports/daily_cycle",
    """
    series_id bigint, status string, mart_rows bigint, checks_failed bigint, days_scored bigint,
    retrain boolean, rows_issued bigint, peak_pred double
    """,
    format="json",
)
LAUNCH_REPORT = TableSpec(
    "reports/go_live",
    """
    series_id bigint, status string, half_hours bigint,
    mape_model_cal double, mape_bench_cal double, mape_naive_d7 double,
    bias double, n_bias bigint, half_width double, trained_until date, rows_issued bigint, peak_pred double
    """,
    format="json",
)
FORECAST_DOCUMENTS = TableSpec(
    "reports/forecast_documents",
    """
    series_id bigint, target_day date, issued_at timestamp, model_version string, n_slots int,
    slots array<struct<
        ts_utc: string, pred: double, lo: double, hi: double, bench: double, actual: double
    >>
    """,
    format="json",
)

# Streaming state and output tables. Each stream is the only writer of its own tables.

STREAM_EXPORTS = TableSpec("streams/consumption/exports", f"{_EXPORT_DDL}, {_LOAD_DDL}")
STREAM_EXPORT_COVERAGE = TableSpec(
    "streams/consumption/reach", _EXPORT_DDL, key=("series_id",)
)
STREAM_CONSUMPTION = TableSpec(
    "streams/consumption/staged",
    _CONSUMPTION_DDL,
    _TIMESTAMP_KEY,
    day_number=_DAY_FROM_TIMESTAMP_SQL,
)

_ISSUES = LANDED_SCHEMAS["forecast_issues"]
STREAM_ISSUES = TableSpec(
    "streams/journal/issues", _ISSUES, _TARGET_DAY_KEY, day_number=_BY_TARGET_DAY
)
STREAM_OBSERVATIONS = TableSpec(
    "streams/journal/sightings",
    _OBSERVATIONS_DDL,
    _TIMESTAMP_KEY,
    day_number=_DAY_FROM_TIMESTAMP_SQL,
)
STREAM_JOURNAL = TableSpec(
    "streams/journal/journal", _ISSUES, _TARGET_DAY_KEY, day_number=_BY_TARGET_DAY
)

STREAM_POINTS = TableSpec(
    "streams/weather/point_spans",
    f"{_POINT_SPAN_DDL}, fetched_at array<timestamp>",
    key=("series_id", "span"),
    day_number=_DAY_FROM_SPAN_SQL,
)
STREAM_NATIONAL = TableSpec(
    "streams/weather/national",
    f"series_id bigint, ts_utc timestamp, {_NATIONAL_WEATHER_DDL}, last_fetched_at timestamp",
    key=_TIMESTAMP_KEY,
    day_number=_DAY_FROM_TIMESTAMP_SQL,
)

STREAM_LATEST_WEATHER = TableSpec(
    "streams/live_weather/freshest",
    f"{_POINT_HOUR_DDL}, issued_at timestamp, {WEATHER_VALUES}, n_snapshots bigint",
    key=("series_id", "point", "ts_utc"),
    day_number=_DAY_FROM_TIMESTAMP_SQL,
)

STREAM_REALTIME = TableSpec(
    "streams/benchmark/sightings",
    f"{_OBSERVATIONS_DDL}, day_local date",
    _LOCAL_DAY_KEY,
    day_number=_BY_LOCAL_DAY,
)
STREAM_BENCHMARK = TableSpec(
    "streams/benchmark/daily_errors",
    "series_id bigint, day_local date, n_rows bigint, mape double, bias double, complete boolean",
    key=_LOCAL_DAY_KEY,
    day_number=_BY_LOCAL_DAY,
)
