"""Column expressions for calendar dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName, as_column

SATURDAY = 5

# The Christmas period, as month * 100 + day: 24 December through 1 January.
CHRISTMAS_START_MMDD = 1224
CHRISTMAS_END_MMDD = 101


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= SATURDAY


def in_christmas_period(day: ColumnOrName) -> Column:
    """Return whether a date falls between 24 December and 1 January, inclusive."""
    month_and_day = F.month(day) * 100 + F.dayofmonth(day)
    return (month_and_day >= CHRISTMAS_START_MMDD) | (
        month_and_day <= CHRISTMAS_END_MMDD
    )


def easter_sunday(year: ColumnOrName) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, using Gauss's algorithm."""
    year = as_column(year)
    century = F.floor(year / 100)
    metonic_year = year % 19
    lunar_correction = (
        15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    )
    days_after_equinox = (19 * metonic_year + lunar_correction) % 30
    day_correction = F.floor((days_after_equinox + F.floor(metonic_year / 11)) / 29)
    equinox = F.make_date(year, F.lit(3), F.lit(21))
    full_moon = F.date_add(equinox, (days_after_equinox - day_correction).cast("int"))
    return F.next_day(full_moon, "Sunday")
