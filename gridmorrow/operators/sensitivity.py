"""Estimate load sensitivity (MW) to heating, cooling, solar radiation and days off, by time of day.

A separate regression is fitted for each series and slot. All fits come from a single aggregation of
means and covariances, which combines map-side, and are solved with column expressions.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions.days import is_weekend
from gridmorrow.operators.features import COOLING_BASE_TEMP, HEATING_BASE_TEMP

MIN_ROWS = 28
# Too small to noticeably bias a fit, but ensures that a constant feature gets a coefficient of 0.
RIDGE_PENALTY = 0.001


def weather_sensitivity(half_hours: DataFrame) -> DataFrame:
    """Return load coefficients and ``rmse`` for each series and slot with at least ``MIN_ROWS`` observations.

    ``temp_min`` and ``temp_max`` give the temperature range over which the fit is valid.
    """
    temp = F.col("temp_obs")
    regressors = {
        "heating": F.greatest(HEATING_BASE_TEMP - temp, F.lit(0.0)),
        "cooling": F.greatest(temp - COOLING_BASE_TEMP, F.lit(0.0)),
        "solar": F.col("radiation_obs"),
        "day_off": (is_weekend("day_local") | F.col("is_holiday")).cast("double"),
    }
    observations = half_hours.dropna(
        subset=["y", "temp_obs", "radiation_obs"]
    ).withColumns(regressors)
    temp_bounds = [F.min(temp).alias("temp_min"), F.max(temp).alias("temp_max")]
    key_cols = ["series_id", "slot"]
    base_load = F.col("intercept").alias("base_load")
    fits = fit_ridge_regressions(
        observations, key_cols, list(regressors), "y", RIDGE_PENALTY, *temp_bounds
    )
    return fits.filter(F.col("n_rows") >= MIN_ROWS).select(
        *key_cols, "n_rows", base_load, *regressors, "rmse", "temp_min", "temp_max"
    )


def fit_ridge_regressions(
    df: DataFrame,
    key_cols: list[str],
    feature_cols: list[str],
    target_col: str,
    penalty: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Fit one ridge regression per key, penalizing all coefficients except the ``intercept``.

    The input must not contain nulls. In the result, each feature column holds its coefficient,
    alongside ``n_rows``, ``rmse`` and ``extra_aggs``. The penalty makes the normal equations
    positive definite, so Gaussian elimination needs no pivoting.
    """
    col_names = [*feature_cols, target_col]
    n_features = len(feature_cols)
    upper_triangle = list(combinations_with_replacement(range(len(col_names)), 2))

    def get_cell(i: int, j: int) -> Column:
        return F.col(f"_cell_{i}_{j}")

    def compute_scatter(i: int, j: int) -> Column:
        scatter = F.covar_pop(col_names[i], col_names[j]) * F.count("*")
        return (scatter + penalty * (i == j < n_features)).alias(f"_cell_{i}_{j}")

    moments = [F.avg(c).alias(f"_mean_{c}") for c in col_names] + [
        compute_scatter(*idx) for idx in upper_triangle
    ]
    fits = df.groupBy(*key_cols).agg(
        F.count("*").alias("n_rows"), *extra_aggs, *moments
    )
    for pivot in range(n_features):
        fits = fits.withColumns(
            {
                f"_cell_{i}_{j}": get_cell(i, j)
                - get_cell(pivot, i) * get_cell(pivot, j) / get_cell(pivot, pivot)
                for i, j in upper_triangle
                if i > pivot
            }
        )
    for i in reversed(range(n_features)):
        solved_terms = sum(
            get_cell(i, j) * F.col(col_names[j]) for j in range(i + 1, n_features)
        )
        fits = fits.withColumn(
            col_names[i], (get_cell(i, n_features) - solved_terms) / get_cell(i, i)
        )
    # After elimination, the last cell holds the residual sum of squares plus the penalty term.
    rss = get_cell(n_features, n_features) - penalty * sum(
        F.col(c) * F.col(c) for c in feature_cols
    )
    intercept = F.col(f"_mean_{target_col}") - sum(
        F.col(c) * F.col(f"_mean_{c}") for c in feature_cols
    )
    return fits.select(
        *(c for c in fits.columns if not c.startswith("_")),
        intercept.alias("intercept"),
        F.sqrt(F.greatest(rss, F.lit(0.0)) / F.col("n_rows")).alias("rmse"),
    )
