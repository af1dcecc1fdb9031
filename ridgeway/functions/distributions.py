"""Tail probabilities not available in Spark SQL. These are evaluated per model or term, never per data row."""

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller p-values are reported as 0, since at that scale they reflect the model's assumptions more than the data.
MIN_P_VALUE = 1e-12


def apply_to_columns(func: Callable[..., np.ndarray], *exprs: str) -> Column:
    """Apply a function from this module to SQL expressions as a pandas UDF. Non-finite inputs produce null."""

    @F.pandas_udf("double")
    def apply(*columns: pd.Series) -> pd.Series:
        values = np.array(
            [column.to_numpy(float, na_value=np.nan) for column in columns]
        )
        is_finite = np.isfinite(values).all(axis=0)
        result = np.full(is_finite.shape, np.nan)
        result[is_finite] = func(*values[:, is_finite])
        return pd.Series(result)

    return apply(*map(F.expr, exprs))


def p_value(tail_func: Callable[..., np.ndarray], *exprs: str) -> Column:
    """Compute a tail probability with `apply_to_columns`, reporting values below `MIN_P_VALUE` as 0."""

    def compute_p_value(*values: np.ndarray) -> np.ndarray:
        probability = tail_func(*values)
        return np.where(probability < MIN_P_VALUE, 0.0, probability)

    return apply_to_columns(compute_p_value, *exprs)


def normal_two_sided(z: np.ndarray) -> np.ndarray:
    return _erfc(np.abs(z) / math.sqrt(2))


def chi_squared_tail(statistic: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Compute the chi-squared upper-tail probability as a finite sum. Requires integer degrees of freedom."""
    half_stat = np.maximum(statistic / 2, np.finfo(float).tiny)
    tail = np.where(df % 2 == 1, _erfc(np.sqrt(half_stat)), 0.0)
    for term in range(int(df.max(initial=0)) // 2):
        power = term + df % 2 / 2
        tail += (term < df // 2) * np.exp(
            power * np.log(half_stat) - half_stat - _log_gamma(power + 1)
        )
    return np.minimum(tail, 1.0)


def f_tail(
    statistic: np.ndarray, df_model: np.ndarray, df_resid: np.ndarray
) -> np.ndarray:
    """Compute the upper-tail probability of the F distribution using the regularised incomplete beta function."""
    odds = np.maximum(statistic * df_model / df_resid, np.finfo(float).tiny)
    a = df_resid / 2
    b = df_model / 2
    x = 1 / (1 + odds)
    prefactor = np.exp(b * np.log(odds) - (a + b) * np.log1p(odds) - _log_beta(a, b))
    # The continued fraction converges quickly below the mean, so compute the complementary tail above it.
    use_complement = x > (a + 1) / (a + b + 2)
    a, b, x = (
        np.where(use_complement, b, a),
        np.where(use_complement, a, b),
        np.where(use_complement, odds * x, x),
    )
    probability = prefactor / (a * _beta_continued_fraction(a, b, x))
    return np.where(use_complement, 1 - probability, probability)


def t_two_sided(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    return f_tail(t * t, np.ones_like(df), df)


def t_critical(confidence: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Compute the two-sided Student's t critical value by Newton's method, starting from the normal quantile."""
    (confidence, df), inverse_indices = np.unique(
        [confidence, df], axis=1, return_inverse=True
    )
    t = np.array([NormalDist().inv_cdf((1 + level) / 2) for level in confidence])
    log_scale = -_log_beta(df / 2, np.full_like(df, 0.5)) - np.log(df) / 2
    for _ in range(100):
        density = np.exp(log_scale - (df + 1) / 2 * np.log1p(t * t / df))
        step = (t_two_sided(t, df) - (1 - confidence)) / (2 * density)
        t += step
        if np.all(np.abs(step) <= 1e-8 * t):
            break
    return t[inverse_indices]


def _erfc(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, values), float)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values), float)


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    small, large = np.minimum(a, b), np.maximum(a, b)
    # For very large samples, use the asymptotic form of the log-gamma difference to avoid catastrophic cancellation.
    asymptotic = small * np.log(large + (small - 1) / 2)
    exact = _log_gamma(a + b) - _log_gamma(large)
    return _log_gamma(small) - np.where(large > 1e6 * small, asymptotic, exact)


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction 1 + d1 / (1 + d2 / ...) of DLMF 8.17.22, doubling the depth until convergence."""
    depth, previous = 8, np.zeros_like(x)
    while True:
        value = np.ones_like(x)
        for m in range(depth, -1, -1):
            even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
            odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            value = 1 + odd_term / (1 + even_term / value)
        if depth >= 4096 or np.allclose(value, previous, rtol=1e-13, atol=1e-15):
            return value
        depth, previous = 2 * depth, value
