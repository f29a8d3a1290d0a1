"""Numeric parsing and comparison. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName, as_column

# Spark's cast validates numeric syntax, but also accepts "NaN", "1d", "0x1p3" and tabs.
DECIMAL_CHARS_PATTERN = r"^[0-9.eE +-]++\z"

COMPARISON_DECIMALS = 9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. Invalid input such as ``ND``, ``NaN`` or ``48 250`` returns null."""
    text = as_column(text)
    return F.when(
        text.rlike(DECIMAL_CHARS_PATTERN), finite_or_null(text.try_cast("double"))
    )


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round off floating-point error so that the order of a distributed sum never breaks a tie."""
    return F.round(value, COMPARISON_DECIMALS)


def is_strictly_less(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether ``left < right`` after rounding. Ties and nulls return false."""
    return holds(round_for_comparison(left) < round_for_comparison(right))


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))
