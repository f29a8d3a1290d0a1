"""Exact statistics over short arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""

    def mean_or_null(array: ColumnOrName) -> Column:
        total = F.aggregate(array, F.lit(0.0), lambda acc, value: acc + value)
        return F.try_divide(total, F.array_size(array))

    # Fast path: most arrays have no nulls and can skip the ``array_compact`` pass.
    return F.coalesce(mean_or_null(values), mean_or_null(F.array_compact(values)))


def quantile_of_sorted(values: ColumnOrName, q: float | Column) -> Column:
    """Return the linearly interpolated ``q``-quantile of an ascending array, or null if it is empty."""
    position = (F.array_size(values) - 1) * q
    lower = F.get(values, F.floor(position).cast("int"))
    upper = F.get(values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))


def ks_distance(sample_a: ColumnOrName, sample_b: ColumnOrName) -> Column:
    """Return the two-sample Kolmogorov-Smirnov statistic, scaled by the product of the sample sizes.

    Scaling makes it an integer, which ``ks_p_value`` can compare without rounding.
    """

    def count_up_to(sample: ColumnOrName, bound: Column) -> Column:
        return F.array_size(F.filter(sample, lambda value: value <= bound))

    def scaled_ecdf_diff(bound: Column) -> Column:
        return F.abs(
            count_up_to(sample_a, bound) * F.array_size(sample_b)
            - count_up_to(sample_b, bound) * F.array_size(sample_a)
        )

    return F.array_max(F.transform(F.array_union(sample_a, sample_b), scaled_ecdf_diff))


def ks_p_value(distance: ColumnOrName, n: ColumnOrName, m: ColumnOrName) -> Column:
    """Return the exact two-sided p-value of a ``ks_distance`` between samples of sizes n and m.

    Each interleaving of the samples is a lattice path from (0, 0) to (n, m). The fraction of paths
    to a point that have deviated at least ``distance`` from the diagonal is a weighted mean of the
    fractions at its two predecessors (Viehmann, 2021), which is numerically stable for tiny p-values.
    """
    zero = F.lit(0)
    empty_row = F.array().cast("array<double>")

    def compute_p_value(inputs: Column) -> Column:
        threshold, n, m = inputs[0], inputs[1], inputs[2]

        def compute_row(previous_row: Column, i: Column) -> Column:
            def append_cell(row: Column, j: Column) -> Column:
                above = F.zeroifnull(F.get(previous_row, j))
                left = F.zeroifnull(F.get(row, j - 1))
                weighted_mean = (above * i + left * j) / F.greatest(i + j, F.lit(1))
                exceedance_prob = F.when(
                    F.abs(i * m - j * n) >= threshold, 1.0
                ).otherwise(weighted_mean)
                return F.array_append(row, exceedance_prob)

            return F.aggregate(F.sequence(zero, m), empty_row, append_cell)

        return F.get(F.aggregate(F.sequence(zero, n), empty_row, compute_row), m)

    # Bind the inputs to a lambda variable so Spark does not recompute them at every lattice point.
    return F.transform(F.array(F.array(distance, n, m)), compute_p_value)[0]
