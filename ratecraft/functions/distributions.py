"""Tail probabilities and quantiles of the chi-square, Poisson and normal distributions.

Spark has no error or gamma function, so these run as Arrow-batched pandas UDFs. They are intended
for tables of aggregated statistics.
"""

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, struct, when

from ratecraft.functions.columns import ColumnOrName, column

SMALLEST_P_VALUE = 1e-12

# At or above this shape, the cube root of a gamma variable is normal to eight digits (Wilson and Hilferty, 1931).
_NORMAL_APPROX_THRESHOLD = 1e6
_PRECISION = 1e-15


def _apply_elementwise(
    function: Callable[[float], float], values: np.ndarray
) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([function(value) for value in unique_values], dtype=float)[
        inverse
    ].reshape(np.shape(values))


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Return the natural log of the gamma function for positive values."""
    return _apply_elementwise(math.lgamma, values)


def _normal_upper_tail(z: np.ndarray) -> np.ndarray:
    return _apply_elementwise(math.erfc, z / math.sqrt(2)) / 2


def _gamma_kernel(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.exp(shape * np.log(x) - x - log_gamma(shape))


def _gamma_lower_series(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    term = total = 1 / shape
    step = 0
    while np.any(term > _PRECISION * total):
        step += 1
        term = term * x / (shape + step)
        total = total + term
    return total * _gamma_kernel(shape, x)


def _gamma_upper_continued_fraction(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    tail = np.zeros_like(x)
    for depth in range(120 + int(3 * math.sqrt(shape.max(initial=0))), 0, -1):
        tail = depth * (shape - depth) / (x - shape + 2 * depth + 1 + tail)
    return _gamma_kernel(shape, x) / (x - shape + 1 + tail)


def gamma_upper_tail(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return P(G > x) for a gamma variable G with unit scale."""
    result = np.where(x <= 0, 1.0, 0.0)
    in_domain = (x > 0) & np.isfinite(x) & (shape > 0)
    large = in_domain & (shape >= _NORMAL_APPROX_THRESHOLD)
    use_series = in_domain & ~large & (x < shape + 1)
    use_fraction = in_domain & ~large & ~use_series
    variance = 1 / (9 * shape[large])
    result[large] = _normal_upper_tail(
        (np.cbrt(x[large] / shape[large]) - 1 + variance) / np.sqrt(variance)
    )
    result[use_series] = 1 - _gamma_lower_series(shape[use_series], x[use_series])
    result[use_fraction] = _gamma_upper_continued_fraction(
        shape[use_fraction], x[use_fraction]
    )
    return result


def gamma_quantile(shape: np.ndarray, probability: float) -> np.ndarray:
    """Return the quantile of a gamma distribution with unit scale, or 0 for shape 0."""
    unique_shapes, inverse = np.unique(shape, return_inverse=True)
    a = np.where(unique_shapes > 0, unique_shapes, 1.0)
    cube_root = 1 - 1 / (9 * a) + NormalDist().inv_cdf(probability) / np.sqrt(9 * a)
    x = np.maximum(
        a * cube_root**3, np.exp((math.log(probability) + log_gamma(a + 1)) / a)
    )
    unconverged = a < _NORMAL_APPROX_THRESHOLD
    for _ in range(50):
        residual = gamma_upper_tail(a[unconverged], x[unconverged]) - (1 - probability)
        log_step = np.clip(
            residual / _gamma_kernel(a[unconverged], x[unconverged]), -1, 1
        )
        x[unconverged] *= np.exp(log_step)
        unconverged[unconverged] = np.abs(log_step) > 1e-9
        if not unconverged.any():
            break
    return np.where(unique_shapes > 0, x, 0.0)[inverse]


def _apply_vectorised_udf(
    function: Callable[..., np.ndarray], *arguments: Column
) -> Column:
    @pandas_udf("double")
    def evaluate(batch: pd.DataFrame) -> pd.Series:
        non_null = batch.dropna()
        values = function(*(non_null[name].to_numpy(float) for name in non_null))
        return pd.Series(values, index=non_null.index, dtype=float).reindex(batch.index)

    return evaluate(
        struct(
            *(value.cast("double").alias(f"x{i}") for i, value in enumerate(arguments))
        )
    )


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square p-value, floored at ``SMALLEST_P_VALUE``, or 1 for zero degrees of freedom."""
    dof = column(dof)
    chi2 = when(dof > 0, column(statistic)).otherwise(0.0)
    return _apply_vectorised_udf(
        lambda a, x: np.maximum(gamma_upper_tail(a, x), SMALLEST_P_VALUE),
        dof / 2,
        chi2 / 2,
    )


def chi_square_quantile(probability: float, dof: ColumnOrName) -> Column:
    """Return the chi-square quantile, or 0 for zero degrees of freedom."""
    return 2 * _apply_vectorised_udf(
        lambda shape: gamma_quantile(shape, probability), column(dof) / 2
    )


def poisson_bounds(
    count: ColumnOrName, confidence: float = 0.95
) -> tuple[Column, Column]:
    """Return the exact confidence interval for a Poisson mean, given an observed count (Garwood, 1936)."""
    tail_prob = (1 - confidence) / 2
    dof = 2 * column(count)
    return (
        chi_square_quantile(tail_prob, dof) / 2,
        chi_square_quantile(1 - tail_prob, dof + 2) / 2,
    )


def two_sided_normal_tail(z: ColumnOrName) -> Column:
    """Return P(|Z| > |z|) for a standard normal Z."""
    return 2 * _apply_vectorised_udf(_normal_upper_tail, F.abs(z))


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile, or null outside the open interval (0, 1)."""
    p = column(probability)
    return _apply_vectorised_udf(
        lambda values: _apply_elementwise(NormalDist().inv_cdf, values),
        when((p > 0) & (p < 1), p),
    )
