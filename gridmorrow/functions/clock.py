"""Column expressions for timestamps, local dates and half-hour slots.

Everything is computed from seconds since the epoch and an explicit time zone, so the session
time zone never affects a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName, as_column
from gridmorrow.protocol import STEP_SECONDS

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# ISO 8601 capture groups: date and optional time, then the offset's sign, hours and minutes.
ISO_TIMESTAMP_PATTERN = (
    r"^ *(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)? *\z"
)


def _epoch_timestamp_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def add_seconds(instant: ColumnOrName, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_seconds(F.unix_seconds(instant) + seconds)


def midnight_utc(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY_SECONDS)


def local_midnight(day: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Return the UTC timestamp of local midnight on the given date."""
    return F.to_utc_timestamp(midnight_utc(day), as_column(timezone))


def day_length_seconds(day: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Return the length of a local day in seconds: 24 hours unless the UTC offset changes (DST)."""
    next_midnight = local_midnight(F.date_add(day, 1), timezone)
    return F.unix_seconds(next_midnight) - F.unix_seconds(local_midnight(day, timezone))


def to_utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int")
    )


def to_local_timestamp(instant: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Shift a timestamp so that its UTC value equals the wall-clock time in ``timezone``.

    Spark resolves a time zone column once per row, which makes this slow on large tables.
    """
    return F.from_utc_timestamp(instant, as_column(timezone))


def to_local_date(instant: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return to_utc_date(to_local_timestamp(instant, timezone))


def wall_clock(instant: ColumnOrName) -> Column:
    """Return the UTC wall-clock time as a ``timestamp_ntz``, truncated to seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch_timestamp_ntz())


def hour(instant: ColumnOrName) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), DAY_SECONDS) / HOUR_SECONDS).cast("int")


def slot(instant: ColumnOrName) -> Column:
    """Return the UTC half-hour slot, 0 to 47. In local time, DST transitions skip or repeat slots."""
    return (F.pmod(F.unix_seconds(instant), DAY_SECONDS) / STEP_SECONDS).cast("int")


def is_half_hour_aligned(instant: ColumnOrName) -> Column:
    """Return whether a timestamp falls exactly on a UTC hour or half-hour."""
    return F.unix_micros(instant) % (STEP_SECONDS * 1_000_000) == 0


def timestamp_to_step(instant: ColumnOrName) -> Column:
    """Convert a timestamp to half-hour steps since the epoch, rounding up."""
    return F.ceil(F.unix_seconds(instant) / STEP_SECONDS)


def step_to_timestamp(step: ColumnOrName) -> Column:
    """Convert half-hour steps since the epoch to a timestamp."""
    return F.timestamp_seconds(as_column(step) * STEP_SECONDS)


def timestamp_range(step_seconds: int, start: Column, end: Column) -> Column:
    """Return an array of timestamps from ``start`` to ``end`` inclusive, ``step_seconds`` apart."""
    return F.sequence(start, end, F.expr(f"INTERVAL {step_seconds} SECONDS"))


def month_index(day: ColumnOrName) -> Column:
    """Convert a date to a month index that is consecutive across years."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given month index."""
    index = as_column(index)
    return F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1))


def ascending(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive, or null if ``sequence`` would descend."""
    return F.when(start <= end, F.sequence(start, end))


def epoch_day_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an inclusive date range as an array of days since the epoch."""
    return ascending(F.unix_date(start), F.unix_date(end))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string without an offset as UTC. Malformed input returns null."""
    naive_ts = as_column(text).try_cast("timestamp_ntz")
    # ``timestamp_diff`` would convert through the session time zone and shift times in a DST gap.
    seconds = (
        F.hour(naive_ts) * HOUR_SECONDS + F.minute(naive_ts) * 60 + F.second(naive_ts)
    )
    return add_seconds(midnight_utc(naive_ts.cast("date")), seconds)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no offset. Malformed input returns null."""
    ts_text, sign, *offset = (
        F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3, 4)
    )
    hours, minutes = (F.lpad(digits, 2, "0").cast("int") for digits in offset)
    seconds_to_utc = (60 * hours + minutes) * F.when(sign == "-", 60).otherwise(-60)
    return add_seconds(parse_utc_timestamp(ts_text), seconds_to_utc)


def format_utc_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp in UTC, for example ``2026-01-20T23:30:00``."""
    return F.replace(wall_clock(instant).cast("string"), F.lit(" "), F.lit("T"))
