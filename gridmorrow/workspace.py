"""Data access for a run: landing tables, stored tables and the datasets derived from them."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.operators import (
    calendars,
    calibration,
    consumption,
    features,
    journal,
    live_weather,
    mart,
    payloads,
    promotion,
    scoring,
    serving,
    splits,
    weather,
)
from gridmorrow.operators.consumption import ALL_MEASURES, LOAD, LOAD_AND_BENCH
from gridmorrow.operators.packing import unpack_hours
from gridmorrow.protocol import FORECAST_D1, OBSERVED, WEATHER_VARIABLES, WEATHER_VIEWS
from gridmorrow.skew import MAX_BROADCAST_SERIES, skew_join_aggregate
from gridmorrow.sources import catalog
from gridmorrow.sources.landing import LandingReader
from gridmorrow.sources.periods import Periods
from gridmorrow.sources.selection import SeriesSelection
from gridmorrow.sources.store import Table, TableSpec

RAW_WEATHER = {
    OBSERVED: (catalog.RAW_OBSERVED, tuple(WEATHER_VARIABLES)),
    FORECAST_D1: (catalog.RAW_FORECAST, ("temperature_2m", "filled")),
}

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Workspace:
    """Provides the datasets for the selected series as of ``run_time``.

    Each series' rows are read from the store once a job has written them. Until then they are
    derived lazily from the landing tables, so any dataset can be queried without running the jobs
    first. If ``same_date_everywhere`` is set, the run date is treated as today in all time zones.
    Landing tables listed in ``ignored_tables`` are read as empty. ``scans`` is the file listing
    cache shared by the stored tables.
    """

    spark: SparkSession
    data_dir: str
    run_time: dt.datetime
    store_dir: str | None = None
    selection: SeriesSelection = SeriesSelection()
    same_date_everywhere: bool = False
    ignored_tables: frozenset[str] = frozenset()
    scans: dict = field(default_factory=dict, repr=False, compare=False)

    def __post_init__(self):
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def run_date(self) -> dt.date:
        """The UTC date of the run."""
        return self.run_time.astimezone(dt.timezone.utc).date()

    @property
    def first_target_day(self) -> dt.date:
        """The earliest possible target day across all time zones."""
        return self.run_date + dt.timedelta(days=self.same_date_everywhere)

    @property
    def landing(self) -> LandingReader:
        """The reader for the landing tables."""
        return LandingReader(
            self.spark, self.data_dir, self.selection, self.ignored_tables
        )

    def only(self, series: DataFrame) -> "Workspace":
        """Return a copy of this workspace restricted to the series in a small materialized table."""
        series_ids_df = self.selection.apply(series.select("series_id"))
        return replace(self, selection=replace(self.selection, listed=series_ids_df))

    def table(self, spec: TableSpec) -> Table:
        """Return the stored table defined by ``spec``."""
        if self.store_dir is None:
            raise ValueError(f"{spec.name} needs a workspace with a store_dir")
        return Table(self.spark, self.store_dir, spec, self.selection, self.scans)

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table has been written for all selected series."""
        return self.store_dir is not None and self.table(spec).is_complete()

    def _stored_or(
        self,
        spec: TableSpec,
        derive: Callable[[], DataFrame],
        transform: Transform = _identity,
    ) -> DataFrame:
        """Read the stored series and apply ``transform`` to them; fall back to ``derive`` for the rest."""
        if self.holds(spec):
            return transform(self.table(spec).read())
        derived_df = derive()
        if self.store_dir is None or not (
            stored_ids := self.table(spec).series_written_alone()
        ):
            return derived_df
        is_stored = F.col("series_id").isin(stored_ids)
        stored_df = transform(self.table(spec).read().filter(is_stored))
        return stored_df.unionByName(
            derived_df.filter(~is_stored), allowMissingColumns=True
        )

    def config(self) -> DataFrame:
        """Return one row per series with its time zone, calendar, start dates and excluded periods."""
        return self.landing.read("series_config")

    @cached_property
    def few_series(self) -> bool:
        """Whether a table with a few rows per configured series is small enough to broadcast."""
        return self.config().count() <= MAX_BROADCAST_SERIES

    def target_days(self) -> DataFrame:
        """Return each series' ``timezone`` and ``target_day``, the day after the run in local time."""
        targets_df = serving.target_days(self.config(), [self.run_time]).drop(
            "run_time", "run_local"
        )
        if self.same_date_everywhere:
            return targets_df.withColumn("target_day", F.lit(self.first_target_day))
        return targets_df

    def on_target_day(self, rows: DataFrame, day: str = "target_day") -> DataFrame:
        """Filter to rows where the ``day`` column equals the series' target day."""
        if self.same_date_everywhere:
            return rows.filter(F.col(day) == self.first_target_day)
        targets_df = self.target_days().select(
            "series_id", F.col("target_day").alias(day)
        )
        return rows.filter(F.col(day) >= self.first_target_day).join(
            targets_df, ["series_id", day], "left_semi"
        )

    def periods(self, bounds_df: DataFrame, *ranges: tuple[Column, Column]) -> Periods:
        """Build date ranges from (start, end) column pairs of a materialized per-series table."""
        return Periods.of_series(bounds_df, list(ranges), self.few_series)

    def points(self) -> DataFrame:
        """Return the weather locations and their weights for each series."""
        return self.landing.read("weather_points")

    def exports(self) -> DataFrame:
        """Return the normalized rows of all landed load exports."""
        return consumption.normalize_feed(self.landing.read("load_feed"))

    def feeds(self) -> DataFrame:
        """Return the rows of the effective export for each series and feed."""
        return self._stored_or(
            catalog.RAW_LOAD,
            lambda: consumption.get_effective_feed_rows(self.exports()),
        )

    def configured_feeds(self) -> DataFrame:
        """Return feeds for at least the configured series, which is cheaper than resolving all feeds."""
        return self._stored_or(
            catalog.RAW_LOAD,
            lambda: consumption.configured_feeds(
                self.exports(), self.config(), self.few_series
            ),
        )

    def load_rows(self) -> DataFrame:
        """Return the input for ``build_daily_loads``: the staged load if stored, otherwise the feeds."""
        return self._stored_or(
            catalog.CONSUMPTION,
            self.configured_feeds,
            lambda df: df.withColumnRenamed("source", "feed"),
        )

    def consumption(
        self, measures: tuple[str, ...] = ALL_MEASURES, during: Periods = Periods()
    ) -> DataFrame:
        """Return the reconciled load per series and half-hour, with at least the given measures."""

        def stage() -> DataFrame:
            feeds_df = during.instants(self.configured_feeds())
            return consumption.stage_consumption(feeds_df, self.config(), measures)

        return self._stored_or(catalog.CONSUMPTION, stage, during.instants)

    def last_known_load(self) -> DataFrame:
        """Return the latest half-hour with a load value for each series."""
        return consumption.last_known_load(self.load_rows(), self.config())

    def last_full_days(self) -> DataFrame:
        """Return the last day on which each series can be evaluated."""
        return splits.last_full_days(self.last_known_load())

    def calendar(self) -> DataFrame:
        """Return holidays, bridge days and school holidays per series and day."""
        return self._stored_or(catalog.CALENDAR, self.ingested_calendar)

    def ingested_calendar(self) -> DataFrame:
        """Return the calendar that the next warehouse build will use."""
        return self._stored_or(catalog.RAW_CALENDAR, self.calendar_from_rules)

    def calendar_from_rules(self) -> DataFrame:
        """Build the calendar from the landed holiday rules and school holiday records."""
        rules_df = self.landing.read("holiday_rules")
        school_holidays_df = self.landing.read("school_holidays")
        return calendars.build_calendar(
            self.config(), rules_df, school_holidays_df, self.run_date
        )

    def forecast_vintages(self, during: Periods = Periods()) -> DataFrame:
        """Return all landed temperature forecasts as spans of hours per point."""
        source_dfs = (
            self.landing.read(name) for name in ("weather_runs", "weather_fallback")
        )
        return weather.forecast_vintages(*map(during.instants, source_dfs))

    def _landed_spans(self, view: str, during: Periods = Periods()) -> DataFrame:
        if view == OBSERVED:
            return weather.get_latest_observations(
                during.instants(self.landing.read("weather_observed"))
            )
        return weather.day_ahead_temperature(
            self.forecast_vintages(during), self.config()
        )

    def weather_spans(self, view: str, during: Periods = Periods()) -> DataFrame:
        """Return a weather view as spans of hours per point."""
        spec, columns = RAW_WEATHER[view]
        return self._stored_or(
            spec,
            lambda: self._landed_spans(view, during).drop("fetched_at"),
            lambda df: weather.pack_spans(during.instants(df), *columns),
        )

    def point_weather(self, view: str) -> DataFrame:
        """Return a weather view with one row per point and hour."""
        spec, columns = RAW_WEATHER[view]
        hourly_df = self._stored_or(
            spec, lambda: unpack_hours(self._landed_spans(view))
        )
        return hourly_df.select(*weather.POINT_HOUR_KEY, *columns)

    def _weighted_view(self, view: str, during: Periods = Periods()) -> DataFrame:
        return weather.national_weather(
            self.weather_spans(view, during), self.points(), view
        )

    def national_view(self, view: str, during: Periods = Periods()) -> DataFrame:
        """Return a weather view with one row per series and hour."""
        return self._stored_or(
            catalog.NATIONAL_WEATHER,
            partial(self._weighted_view, view, during),
            lambda df: during.instants(df).filter(F.col("weather_view") == view),
        )

    def national_weather(self) -> DataFrame:
        """Return both weather views per series and hour."""
        return self._stored_or(
            catalog.NATIONAL_WEATHER,
            lambda: reduce(
                DataFrame.unionByName, map(self._weighted_view, WEATHER_VIEWS)
            ),
        )

    def utc_grid(self) -> DataFrame:
        """Return each series' UTC date grid, from its start date to the horizon."""
        horizon = clock.midnight_utc(F.lit(mart.day_after_horizon(self.run_date)))
        beyond_horizon_df = self.load_rows().filter(
            (F.col("ts_utc") >= horizon) & clock.is_half_hour_aligned("ts_utc")
        )
        return mart.utc_grid(self.config(), beyond_horizon_df, self.run_date)

    def assemble_days(
        self,
        weather_columns: dict[str, dict[str, str]] = mart.ALL_WEATHER,
        measures: tuple[str, ...] = ALL_MEASURES,
        calendar: bool = True,
        during: Periods = Periods(),
    ) -> DataFrame:
        """Build the mart at daily grain, reading and joining only the requested sources and dates."""
        grid_df = during.days(self.utc_grid(), "day_utc", margin=1)
        daily_loads_df = consumption.build_daily_loads(
            during.instants(self.load_rows()), self.config(), measures
        )
        grid_df = mart.with_load(grid_df, daily_loads_df, measures)
        for view, column_mapping in weather_columns.items():
            grid_df = mart.with_weather(
                grid_df, self.national_view(view, during), column_mapping
            )
        days_df = mart.to_local_days(
            mart.with_calendar(grid_df, self.calendar()) if calendar else grid_df
        )
        return mart.with_all_weather_columns(during.days(days_df))

    def mart(self) -> DataFrame:
        """Return the feature mart, with one row per series and half-hour."""
        return self._stored_or(
            catalog.FEATURE_MART, lambda: mart.half_hours(self.assemble_days())
        )

    def measurements(self, *variables: str) -> DataFrame:
        """Return the mart with at least the load, the calendar and the given observed weather variables."""
        columns = {
            OBSERVED: {name: mart.ALL_WEATHER[OBSERVED][name] for name in variables}
        }
        return self._stored_or(
            catalog.FEATURE_MART,
            lambda: mart.half_hours(self.assemble_days(columns, LOAD)),
        )

    def days(
        self,
        views: tuple[str, ...] = (),
        measures: tuple[str, ...] = LOAD,
        calendar: bool = False,
        during: Periods = Periods(),
    ) -> DataFrame:
        """Return the mart at daily grain with ``measures``, temperatures for ``views`` and an optional calendar."""
        temperature_columns = {
            view: mart.TEMPERATURE_COLUMNS_BY_VIEW[view] for view in views
        }
        columns = [*mart.DAY_KEY, "ts_utc", "slot", *measures]
        columns += [
            name
            for column_mapping in temperature_columns.values()
            for name in column_mapping.values()
        ]
        columns += mart.CALENDAR_COLUMNS if calendar else ()
        return self._stored_or(
            catalog.FEATURE_MART,
            partial(
                self.assemble_days, temperature_columns, measures, calendar, during
            ),
            lambda df: mart.with_all_weather_columns(
                mart.pack_days(during.days(df).select(*columns))
            ),
        )

    def load_features(
        self, views: tuple[str, ...] = (), measures: tuple[str, ...] = LOAD
    ) -> DataFrame:
        """Return half-hourly rows with the load level, ratio target and load history features."""
        return features.derive_half_hourly_features(
            self.days(views, measures), features.load_group()
        )

    def model_frame(
        self, views: tuple[str, ...], series_df: DataFrame | None = None
    ) -> DataFrame:
        """Return all features for the given views, with the ``trainable`` flag.

        If ``series_df`` is given, inner-join it to keep only its series and add its columns.
        """
        days_df = splits.with_exclusions(
            self.days(WEATHER_VIEWS, LOAD_AND_BENCH, calendar=True), self.config()
        )
        if series_df is not None:
            days_df = days_df.join(series_df, "series_id")
        return splits.with_trainable(features.build_all_features(days_df, views))

    def split_frame(self) -> DataFrame:
        """Return the ``model_frame`` through each series' last full day, with each row's split ``role``."""
        split_df = splits.with_holdout_role(
            self.model_frame(features.FEATURE_VIEWS, self.last_full_days())
        )
        return split_df.filter(F.col("day_local") <= F.col("last_full_day"))

    def snapshots(self) -> DataFrame:
        """Return the live weather forecasts per issue time, point and hour."""
        return self._stored_or(
            catalog.SNAPSHOTS,
            lambda: payloads.extract_snapshot_rows(
                payloads.parse_payloads(self.landing.read("weather_payloads"))
            ),
            lambda df: df.drop("issue_minute"),
        )

    def live_weather(self) -> DataFrame:
        """Return each series' latest snapshot as weighted half-hourly values."""
        hourly_df = live_weather.compute_latest_snapshot_means(
            self.snapshots(), self.points()
        )
        return live_weather.interpolate_half_hours(hourly_df)

    def backtest(self, during: Periods = Periods()) -> DataFrame:
        """Return each series' calibrated backtest predictions from the store, falling back to landing data."""
        lookback_periods = during.with_lead_in(calibration.LOOKBACK_DAYS)
        landed_df = lookback_periods.days(
            self.landing.read("backtest_forecasts"), "target_day"
        )
        calibrated_df = calibration.calibrate_backtest(landed_df, self.config())
        if self.store_dir is not None and self.table(catalog.BACKTEST).exists():
            stored_df = (
                self.table(catalog.BACKTEST).read().select(*calibrated_df.columns)
            )
            unmatched_df = skew_join_aggregate(
                landed_df,
                stored_df.select("series_id").distinct(),
                "series_id",
                "left_anti",
            )
            calibrated_df = stored_df.unionByName(
                calibration.calibrate_backtest(unmatched_df, self.config())
            )
        return during.days(calibrated_df, "target_day")

    def scored_backtest(self, days: DataFrame | None = None) -> DataFrame:
        """Return the backtest rows eligible for scoring, joined with the naive baseline forecasts.

        Pass ``days`` to reuse daily mart rows that already include the forecast view.
        """

        def score() -> DataFrame:
            days_df = self.days((FORECAST_D1,)) if days is None else days
            return scoring.build_comparable_rows(
                self.backtest(),
                features.derive_half_hourly_features(days_df, features.load_group()),
            )

        return self._stored_or(catalog.SCORED_BACKTEST, score)

    def journal(self, day_filter: Transform = _identity) -> DataFrame:
        """Return each day's first issued forecast, with the values frozen so far.

        ``day_filter`` is applied before the forecasts are deduplicated and must keep whole days.
        """
        return self._stored_or(
            catalog.ISSUED_FORECASTS,
            lambda: journal.first_issues(
                day_filter(self.landing.read("forecast_issues"))
            ),
            lambda df: journal.with_frozen_values(
                day_filter(df), self._frozen_values()
            ),
        )

    def _frozen_values(self) -> DataFrame:
        return self.table(catalog.FROZEN_VALUES).read()

    def issued_day(self, day: dt.date | None = None) -> DataFrame:
        """Return one day of the journal as published, defaulting to each series' latest day."""
        return serving.to_published_format(
            self.journal(partial(serving.on_day, day=day))
        )

    def completed_journal(self, during: Periods = Periods()) -> DataFrame:
        """Return the journal with missing actuals filled from the latest load data."""
        forecasts_df = self.journal(partial(during.days, day="target_day"))
        return journal.freeze_actuals(
            forecasts_df, self.consumption(LOAD_AND_BENCH, during)
        )

    def live_calibration(self) -> DataFrame:
        """Return the bias and prediction interval half-width for each series' target-day forecast."""
        lookback_periods = Periods.since(
            calibration.first_error_day(self.first_target_day)
        )
        history_df = calibration.build_error_history(
            self.completed_journal(lookback_periods), self.backtest(lookback_periods)
        )
        return calibration.live_calibration(history_df, self.target_days())

    def landed_decisions(self) -> DataFrame:
        """Return promotion decisions for the landed training runs, evaluated on the landed forecasts."""
        issues_df = journal.first_issues(self.landing.read("forecast_issues"))
        return promotion.evaluate_logged_runs(
            self.landing.read("training_runs"), issues_df
        )

    def champions(self) -> DataFrame:
        """Return the current champion model for each series that has one."""
        return self._stored_or(
            catalog.CHAMPIONS, lambda: promotion.champions(self.landed_decisions())
        )
