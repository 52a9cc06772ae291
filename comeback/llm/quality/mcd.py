"""Minimum-covariance-determinant estimates for many groups at once, in SQL alone.

The estimate is the mean and covariance of the share of a group's vectors whose covariance has the
smallest determinant, so the other vectors cannot pull it, however far out they lie. It is found by
concentration steps (Rousseeuw and Van Driessen, 1999) from the coordinate-wise median: keep the
vectors nearest to the present estimate, and estimate again.

A step is one aggregation. Vectors are summed by group and narrow ring of distance, and the rings,
not the vectors, are ranked. So no group is ever sorted or gathered, whatever its size.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from comeback.functions import exprs
from comeback.llm.staging import materialize
from comeback.operators.joins import broadcast_if_small, lookup_join

_BINS_PER_LOG_UNIT = 32
_TOLERANCE = 0.01
_MAX_STEPS = 100


def fit(points: DataFrame, min_spreads: Sequence[float], support: float) -> DataFrame:
    """For each `scope` of the vectors `x`: `n` vectors, `center`, `precision` and `log_det`.

    The square of each coordinate's least spread is added to its variance. That keeps a covariance
    invertible where most vectors agree exactly, and says which differences are too small to matter.
    """
    dimensions = range(len(min_spreads))
    # Rounding bounds the number of values that an exact median has to count.
    medians = _sql_array(f"median(round(x[{i}], 2))" for i in dimensions)
    spherical = _sql_array(
        f"{(i == j) / min_spreads[i] ** 2}D"
        for i, j in _upper_triangle_indices(dimensions)
    )
    start = points.groupBy("scope").agg(*exprs(f"{medians} AS center"))
    start = start.selectExpr(
        "*", f"{spherical} AS precision", "DOUBLE('inf') AS log_det"
    )
    estimates = materialize(start)
    for _ in range(_MAX_STEPS):
        estimates = materialize(
            _concentration_step(points, estimates, min_spreads, support)
        )
        if estimates.filter(f"gain > {_TOLERANCE}").isEmpty():
            return estimates.drop("gain")
    raise RuntimeError(f"The covariance estimates did not settle in {_MAX_STEPS} steps")


def squared_mahalanobis(n_dimensions: int) -> str:
    """The squared Mahalanobis distance of `x` under the columns `center` and `precision`."""
    return " + ".join(
        f"{1 + (i != j)} * precision[{k}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for k, (i, j) in enumerate(_upper_triangle_indices(range(n_dimensions)))
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The squared distance that normal vectors stay below with the given probability."""
    low, high = 0.0, 500.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_tail(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _chi_square_tail(value: float, degrees: int) -> float:
    powers = (degrees / 2 + k for k in range(600))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    min_spreads: Sequence[float],
    support: float,
) -> DataFrame:
    size = len(min_spreads)
    pairs = _upper_triangle_indices(range(size))
    moments = {f"m{i}": f"x[{i}]" for i in range(size)}
    moments |= {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}
    ring = (
        f"floor({_BINS_PER_LOG_UNIT} * ln(1e-6 + {squared_mahalanobis(size)})) AS ring"
    )
    rings = (
        lookup_join(points, broadcast_if_small(estimates), ["scope"], "inner")
        .selectExpr("scope", "log_det AS earlier", "x", ring)
        .groupBy("scope", "earlier", "ring")
        .agg(
            *exprs(
                "count(*) AS k", *(f"avg({m}) AS {name}" for name, m in moments.items())
            )
        )
    )
    nearer = "sum(k) OVER (PARTITION BY scope ORDER BY ring) - k"
    nearest = (
        rings.selectExpr(
            "*", "sum(k) OVER (PARTITION BY scope) AS n", f"{nearer} AS nearer"
        )
        .selectExpr("*", f"greatest(0, least(k, {support}D * n - nearer)) AS taken")
        .groupBy("scope", "earlier", "n")
        .agg(
            *exprs(*(f"sum(taken * {name}) / sum(taken) AS {name}" for name in moments))
        )
    )
    # The nearest vectors of a normal distribution spread less than all of them, by this factor.
    widening = support / _chi_square_tail(chi_square_quantile(support, size), size + 2)
    covariances = (
        f"{widening}D * (m{i}_{j} - m{i} * m{j}) + {(i == j) * min_spreads[i] ** 2}D AS c{i}_{j}"
        for i, j in pairs
    )
    kept = ("scope", "earlier", "n", "center")
    center = f"{_sql_array(f'm{i}' for i in range(size))} AS center"
    swept = nearest.selectExpr(*kept[:-1], center, "0D AS log_det", *covariances)
    for pivot in range(size):
        log_det = f"log_det + ln(c{pivot}_{pivot}) AS log_det"
        swept = swept.selectExpr(
            *kept, log_det, *(_sweep_entry(i, j, pivot) for i, j in pairs)
        )
    precision = f"{_sql_array(f'-c{i}_{j}' for i, j in pairs)} AS precision"
    # Gains count against the best step so far, so a group that sways between two rings settles.
    progress = ("earlier - log_det AS gain", "least(earlier, log_det) AS log_det")
    return swept.selectExpr("scope", "n", "center", precision, *progress)


def _sweep_entry(i: int, j: int, pivot: int) -> str:
    """An entry after a sweep. Sweeping every pivot turns a matrix into its negated inverse."""

    def entry(row: int, column: int) -> str:
        return f"c{min(row, column)}_{max(row, column)}"

    if i == j == pivot:
        value = "-1"
    elif pivot in (i, j):
        value = entry(i, j)
    else:
        value = f"{entry(i, j)} - {entry(i, pivot)} * {entry(j, pivot)}"
    return f"{value} / {entry(pivot, pivot)} AS {entry(i, j)}"


def _upper_triangle_indices(dimensions: range) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(dimensions, 2))


def _sql_array(elements) -> str:
    return f"array({', '.join(elements)})"
