"""Probability density, mass and tail functions that Spark SQL does not provide."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    exp,
    get,
    greatest,
    least,
    lit,
    log1p,
    pandas_udf,
    sqrt,
    transform,
    try_divide,
    when,
)

from datalathe.functions.columns import ColumnLike, as_column, constant_array

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this many standard deviations the normal density underflows double precision.
NORMAL_MAX_Z = 39.0

# MacKinnon's (1994) response surface coefficients for the Dickey-Fuller statistic with a constant, highest power
# first, followed by the cutoff between the two polynomials and the range in which they are valid.
_UNIT_ROOT_SMALL_P_COEFFS = (0.038269, 1.4412, 2.1659)
_UNIT_ROOT_LARGE_P_COEFFS = (-0.010368, -0.12745, 0.93202, 1.7339)
_UNIT_ROOT_CUTOFF = -1.61
_UNIT_ROOT_RANGE = (-18.83, 2.74)

_STIRLING_SERIES = (-1 / 1680, 1 / 1260, -1 / 360, 1 / 12)
_STIRLING_SERIES_MIN_N = 32
_BETA_FRACTION_TERMS = 400
_NORMAL_APPROX_MIN_DOF = 1e5


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )


def normal_pdf(column: ColumnLike, mean: Column | float, std: Column | float) -> Column:
    """Compute the normal probability density."""
    z = (as_column(column) - mean) / std
    return exp(-0.5 * z * z) / (std * math.sqrt(2 * math.pi))


def normal_cdf(column: ColumnLike) -> Column:
    """Compute the standard normal CDF, with an absolute error of about 1e-15."""
    z = as_column(column)
    abs_z = least(F.abs(z), lit(NORMAL_MAX_Z))
    tail = (
        exp(-0.5 * abs_z * abs_z)
        * _evaluate_polynomial(abs_z, _TAIL_NUMERATOR)
        / _evaluate_polynomial(abs_z, _TAIL_DENOMINATOR)
    )
    return F.abs((z > 0).cast("double") - tail)


def _stirling_error(n: Column) -> Column:
    """Compute ln(n!) minus its Stirling approximation, for integer n >= 1."""
    exact_errors = [
        math.lgamma(k + 1) - (k + 0.5) * math.log(k) + k - 0.5 * math.log(2 * math.pi)
        for k in range(1, _STIRLING_SERIES_MIN_N)
    ]
    series = _evaluate_polynomial(F.pow(n, -2.0), _STIRLING_SERIES) * F.pow(n, -1.0)
    index = least(n, lit(_STIRLING_SERIES_MIN_N)).cast("int") - 1
    return coalesce(get(constant_array(exact_errors, "double"), index), series)


def _deviance(count: Column, mean: Column) -> Column:
    return greatest(
        count * log1p(try_divide(count - mean, mean)) - (count - mean), lit(0.0)
    )


def poisson_pmf(count: ColumnLike, mean: ColumnLike) -> Column:
    """Compute the Poisson PMF using the saddle-point form of Loader (2000), which stays finite for any count."""
    k = as_column(count).cast("double")
    rate = as_column(mean)
    pmf = exp(-_stirling_error(k) - _deviance(k, rate)) * F.pow(2 * math.pi * k, -0.5)
    return when(k == 0, exp(-rate)).when((k < 0) | (rate == 0), 0.0).when(rate > 0, pmf)


def binomial_pmf(
    count: ColumnLike, trials: ColumnLike, probability: ColumnLike
) -> Column:
    """Compute the binomial PMF using the same saddle-point form as ``poisson_pmf``."""
    k = as_column(count).cast("double")
    n = as_column(trials).cast("double")
    p = as_column(probability)
    exponent = _stirling_error(n) - _stirling_error(k) - _stirling_error(n - k)
    exponent = exponent - _deviance(k, n * p) - _deviance(n - k, n * (1 - p))
    return (
        when((k < 0) | (k > n), 0.0)
        .when(k == 0, F.pow(1 - p, n))
        .when(k == n, F.pow(p, n))
        .when((p <= 0) | (p >= 1), 0.0)
        .when(p > 0, exp(exponent) * sqrt(try_divide(n, 2 * math.pi * k * (n - k))))
    )


def kolmogorov_sf(column: ColumnLike) -> Column:
    """Compute the survival function of the limiting Kolmogorov distribution, using the faster-converging series."""
    x = as_column(column)
    inverse_square = F.pow(x, -2.0)
    small_x_series = reduce(
        add, (exp(-((k * math.pi) ** 2) / 8 * inverse_square) for k in (1, 3, 5))
    )
    large_x_series = reduce(
        add, (2.0 * (-1) ** (k - 1) * exp(-2.0 * k * k * x * x) for k in (1, 2, 3, 4))
    )
    return (
        when(x <= 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) * try_divide(small_x_series, x))
        .otherwise(large_x_series)
    )


def unit_root_p_value(column: ColumnLike) -> Column:
    """Approximate the p-value of a Dickey-Fuller statistic from a regression with a constant and no trend."""
    statistic = as_column(column)
    min_statistic, max_statistic = _UNIT_ROOT_RANGE
    small_p_z = _evaluate_polynomial(statistic, _UNIT_ROOT_SMALL_P_COEFFS)
    large_p_z = _evaluate_polynomial(statistic, _UNIT_ROOT_LARGE_P_COEFFS)
    z = when(statistic <= _UNIT_ROOT_CUTOFF, small_p_z).otherwise(large_p_z)
    # A one-element ``transform`` binds z to a lambda variable; otherwise the CDF would inline it in every term.
    p_value = transform(array(z), normal_cdf)[0]
    return (
        when(statistic < min_statistic, 0.0)
        .when(statistic > max_statistic, 1.0)
        .otherwise(p_value)
    )


def _incomplete_beta(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, complement: np.ndarray
) -> np.ndarray:
    """Compute the regularised incomplete beta function by evaluating its continued fraction (DLMF 8.17.22) backwards."""
    use_symmetry = x > (a + 1) / (a + b + 2)
    a, b = np.where(use_symmetry, b, a), np.where(use_symmetry, a, b)
    x, complement = np.where(use_symmetry, complement, x), np.where(
        use_symmetry, x, complement
    )
    fraction = np.ones_like(x)
    for term in range(_BETA_FRACTION_TERMS, 0, -1):
        m = term // 2
        numerator = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        fraction = 1 + numerator * x / ((a + term - 1) * (a + term) * fraction)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_prefactor = (
        a * np.log(x)
        + b * np.log(complement)
        + log_gamma(a + b)
        - log_gamma(a)
        - log_gamma(b)
    )
    value = np.exp(log_prefactor) / (a * fraction)
    return np.where(use_symmetry, 1 - value, value)


def _two_sided_t_p_value(statistic: pd.Series, degrees: pd.Series) -> pd.Series:
    t = np.minimum(np.abs(statistic.to_numpy(float)), 1e100)
    dof = degrees.to_numpy(float)
    dof = np.where(dof > 0, dof, np.nan)
    with np.errstate(all="ignore"):
        exact_p = _incomplete_beta(
            dof / 2, np.full_like(dof, 0.5), dof / (dof + t * t), t * t / (dof + t * t)
        )
        # Log-gamma differences lose precision on very large samples, where one Edgeworth term is accurate enough.
        normal_p = np.vectorize(math.erfc, otypes=[float])(t / math.sqrt(2))
        edgeworth_p = normal_p + np.exp(-t * t / 2) / math.sqrt(2 * math.pi) * (
            t**3 + t
        ) / (2 * dof)
    return pd.Series(
        np.where(
            np.isinf(statistic),
            0.0,
            np.where(dof > _NORMAL_APPROX_MIN_DOF, edgeworth_p, exact_p),
        )
    )


def student_t_p_value(statistic: ColumnLike, degrees: ColumnLike) -> Column:
    """Compute the two-sided p-value of a Student's t statistic. Intended for already aggregated rows."""
    return pandas_udf(_two_sided_t_p_value, "double")(
        as_column(statistic).cast("double"), as_column(degrees).cast("double")
    )
