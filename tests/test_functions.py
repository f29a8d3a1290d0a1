import itertools
import math

import numpy as np
import pytest

from gridmorrow.functions import clock, errors
from gridmorrow.functions.days import easter_sunday
from gridmorrow.functions.numbers import parse_number, is_strictly_less
from gridmorrow.functions.statistics import (
    array_mean,
    ks_distance,
    ks_p_value,
    quantile_of_sorted,
)
from tests.support import at, day, make_df, values


def evaluate(spark, schema, rows, expression):
    indexed_df = make_df(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(rows)]
    )
    return values(indexed_df.withColumn("result", expression), "result", "n")


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "51230": 51230,
        " 51230 ": 51230,
        "+1.5e3": 1500,
        "-.5": -0.5,
        "7.": 7,
        "1E-2": 0.01,
    }
    # Synthetic malformed values.
    invalid = [
        "",
        " ",
        "ND",
        "NaN",
        "Infinity",
        "1e999",
        "48 250",
        "1,5",
        "5d",
        "0x1p3",
        "\t5",
        "5\n",
    ]
    invalid += ["-", ".", "e5", "1e", "1-2", "1.2.3", "٥", None]
    parsed = evaluate(
        spark, "t string", [(t,) for t in [*valid, *invalid]], parse_number("t")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_iso_timestamp_defaults_to_utc_without_offset(spark):
    valid = {
        "2025-03-09T02:30:00": "2025-03-09T02:30",
        "2025-01-01T00:00:00+01:00": "2024-12-31T23:00",
        "2025-01-01T00:00-03:30": "2025-01-01T03:30",
        "2025-01-01 05:45:00+0545": "2025-01-01T00:00",
        "2025-01-01T00:00:00Z": "2025-01-01T00:00",
        "2025-01-01": "2025-01-01T00:00",
    }
    invalid = [
        "2025",
        "2025-02-30T00:00:00",
        "2025-01-01T00:00:00+99:00",
        "soon",
        "",
        None,
    ]
    rows = [(text,) for text in [*valid, *invalid]]
    parsed = evaluate(spark, "t string", rows, clock.parse_iso_timestamp("t"))
    assert parsed == [*map(at, valid.values()), *[None] * len(invalid)]


def test_easter_sunday_handles_edge_case_years(spark):
    sundays = [
        "1954-04-18",
        "1981-04-19",
        "2008-03-23",
        "2025-04-20",
        "2038-04-25",
        "2285-03-22",
    ]
    result = evaluate(
        spark, "y int", [(int(text[:4]),) for text in sundays], easter_sunday("y")
    )
    assert result == [day(text) for text in sundays]


def test_error_metrics_skip_nulls_and_zero_actuals(spark):
    rows = [(100.0, 110.0), (-200.0, -220.0), (None, 5.0), (100.0, None), (0.0, 10.0)]
    scores_df = make_df(spark, "actual double, pred double", rows).agg(
        errors.mape("pred"), errors.mean_bias("pred"), errors.rmse("pred")
    )
    assert tuple(scores_df.first()) == pytest.approx((10, 0, math.sqrt(200)))


def test_is_strictly_less_is_false_for_ties_rounding_errors_and_nulls(spark):
    pairs = [(1.0, 1.1), (1.0, 1.0), (1.0, 1.0 + 1e-12), (None, 1.0), (1.0, None)]
    result = evaluate(spark, "a double, b double", pairs, is_strictly_less("a", "b"))
    assert result == [True, False, False, False, False]


def test_array_mean_skips_nulls(spark):
    arrays = [([1.0, 3.0],), ([1.0, None, 2.0],), ([None],), ([],), (None,)]
    assert evaluate(spark, "a array<double>", arrays, array_mean("a")) == [
        2,
        1.5,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("q", [0.5, 0.8])
def test_quantile_interpolation_matches_numpy(spark, q):
    samples = [
        sorted(np.random.default_rng(n).normal(size=n).tolist()) for n in range(12)
    ]
    result = evaluate(
        spark, "a array<double>", [(s,) for s in samples], quantile_of_sorted("a", q)
    )
    assert result[0] is None
    assert result[1:] == pytest.approx(
        [np.quantile(sample, q) for sample in samples[1:]]
    )


def test_ks_distance_handles_ties(spark):
    samples = [
        ([0.0] * 3, [0.0] * 4),
        ([1.0, 2.0], [3.0]),
        ([1.0, 2.0, 2.0], [2.0, 3.0]),
    ]
    schema = "a array<double>, b array<double>"
    assert evaluate(spark, schema, samples, ks_distance("a", "b")) == [0, 2, 3]


def test_ks_p_values_match_exact_permutation_test(spark):
    cases = {}
    for n, m in [(1, 1), (2, 5), (4, 4), (7, 5)]:
        distances = [
            max(
                abs(
                    np.cumsum(
                        [
                            m if rank in first_sample_ranks else -n
                            for rank in range(n + m)
                        ]
                    )
                )
            )
            for first_sample_ranks in itertools.combinations(range(n + m), n)
        ]
        cases |= {
            (d, n, m): np.mean(np.array(distances) >= d) for d in range(n * m + 1)
        }
    result = evaluate(
        spark, "d int, a int, b int", list(cases), ks_p_value("d", "a", "b")
    )
    assert result == pytest.approx(list(cases.values()))


def test_ks_p_values_for_two_28_day_samples(spark):
    cases = [(steps * 28, 28, 28) for steps in (10, 11, 28)]
    result = evaluate(spark, "d int, a int, b int", cases, ks_p_value("d", "a", "b"))
    assert result[:2] == pytest.approx([0.0555, 0.0256], abs=5e-5)
    assert result[2] * math.comb(56, 28) == pytest.approx(2)
