import datetime as dt

import numpy as np
import pytest

from gridmorrow.operators.sensitivity import weather_sensitivity
from gridmorrow.plans import features, sql
from tests.support import sample_data_folder, day, connect_duckdb, make_df

DRIVERS = ["heating", "cooling", "solar", "day_off"]
SCHEMA = """
    series_id bigint, slot int, day_local date, is_holiday boolean, temp_obs double, radiation_obs double,
    y double
"""


def test_recovers_known_coefficients_and_zero_for_constant_feature(spark):
    rows = []
    for n in range(28):
        date = day("2025-01-01") + dt.timedelta(days=n)
        temp = float(n)
        is_holiday = n == 0
        is_day_off = is_holiday or date.weekday() > 4
        load = (
            5000.0 + 70 * max(15 - temp, 0) + 30 * max(temp - 20, 0) - 400 * is_day_off
        )
        rows += [
            (1, 0, date, is_holiday, temp, 55.5, load),
            (1, 1, date, is_holiday, temp or None, 0, load),
        ]
    (fit,) = weather_sensitivity(make_df(spark, SCHEMA, rows)).collect()
    assert tuple(fit) == pytest.approx(
        (1, 0, 28, 5000, 70, 30, 0, -400, 0, 0, 27), abs=0.1
    )


@pytest.mark.parametrize("data", ["fleet", "sf0.01"])
def test_fits_match_numpy_ridge_regression_on_reference_rows(spark, fleet, data):
    data_dir = fleet if data == "fleet" else sample_data_folder(data)
    expected = []
    for key, group in (
        connect_duckdb(data_dir)
        .sql(sql.build_standalone_query("sensitivity_rows"))
        .df()
        .groupby(["series_id", "slot"])
    ):
        design_matrix = np.column_stack([np.ones(len(group)), group[DRIVERS]])
        penalty = np.sqrt(0.001) * np.eye(5)[1:]
        coefficients = np.linalg.lstsq(
            np.vstack([design_matrix, penalty]), np.append(group.y, np.zeros(4))
        )[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - group.y) ** 2))
        if len(group) >= 28:
            expected.append(
                (
                    *key,
                    len(group),
                    *coefficients,
                    rmse,
                    group.temp_obs.min(),
                    group.temp_obs.max(),
                )
            )
    actual = sorted(features.weather_sensitivity(spark, data_dir).collect())
    # Spark and DuckDB round the weighted weather values differently, and constant radiation amplifies the error.
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-4)
