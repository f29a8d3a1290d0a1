"""Forecast error metrics.

Relative errors are undefined where the actual is zero. Aggregates skip rows with an undefined
error and return null if no rows remain.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName, as_column
from gridmorrow.functions.numbers import holds


def relative_error(forecast: ColumnOrName, actual: ColumnOrName = "actual") -> Column:
    """Return the signed error as a fraction of the actual; positive when the forecast is too high."""
    return F.try_divide(as_column(forecast) - as_column(actual), F.abs(actual))


def percentage_error(forecast: ColumnOrName, actual: ColumnOrName = "actual") -> Column:
    """Return the absolute error as a percentage of the actual."""
    return F.abs(relative_error(forecast, actual)) * 100


def squared_error(forecast: ColumnOrName, actual: ColumnOrName = "actual") -> Column:
    """Return the squared forecast error."""
    error = as_column(forecast) - as_column(actual)
    return error * error


def is_within_interval() -> Column:
    """Return whether ``lo <= actual <= hi``, or false if either bound is null."""
    return holds(F.col("actual").between(F.col("lo"), F.col("hi")))


def mape(forecast: ColumnOrName, actual: ColumnOrName = "actual") -> Column:
    """Aggregate: mean absolute percentage error."""
    return F.avg(percentage_error(forecast, actual))


def mean_bias(forecast: ColumnOrName, actual: ColumnOrName = "actual") -> Column:
    """Aggregate: mean signed percentage error."""
    return F.avg(relative_error(forecast, actual)) * 100


def rmse(forecast: ColumnOrName, actual: ColumnOrName = "actual") -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(F.avg(squared_error(forecast, actual)))


def share(condition: ColumnOrName) -> Column:
    """Aggregate: fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(as_column(condition).cast("int"))
