"""Named queries. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

All queries accept the keyword options of ``reading``. Those that run a job write to a new store
in the cluster's shared directory, unless a ``store_dir`` is given.
"""

import datetime as dt

from pyspark.sql import SparkSession

from gridmorrow.sources.files import new_temp_path
from gridmorrow.sources.selection import SeriesSelection
from gridmorrow.workspace import Workspace

# For reproducibility, queries never read the system clock. The CLI passes the current time.
# A run that is given only a date uses this time of day.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 20, 10, 55, tzinfo=dt.timezone.utc)


def reading(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: dt.datetime | dt.date = DEFAULT_RUN_TIME.date(),
    series_id: int | None = None,
    store_dir: str | None = None,
) -> Workspace:
    """Open a workspace for one or all series over the landing tables and an optional store.

    If ``run_time`` is a datetime, each series forecasts the next day in its own time zone. If it is
    a date, all series forecast the day after that date.
    """
    is_date = not isinstance(run_time, dt.datetime)
    run_timestamp = (
        dt.datetime.combine(run_time, DEFAULT_RUN_TIME.timetz())
        if is_date
        else run_time
    )
    return Workspace(
        spark,
        data_dir,
        run_timestamp,
        store_dir,
        SeriesSelection(series_id),
        same_date_everywhere=is_date,
    )


def open_writable_workspace(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, **options
) -> Workspace:
    """Open a workspace as ``reading`` does, defaulting to a new, empty store."""
    return reading(
        spark, data_dir, store_dir=store_dir or new_temp_path(spark, "store"), **options
    )
