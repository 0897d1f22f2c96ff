"""Regression diagnostics from aggregates: Wald test, residual shape, serial
correlation and collinearity."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.operators.ordering import previous_in_order, quantile_bucket


def regularized_beta(a: float, b: float, x: float, steps: int = 20_000) -> float:
    """I_x(a, b), the regularised incomplete beta function, for a > 0 and b >= 1/2.

    With t = x exp(-v^2 / a) the integral of t^(a-1) (1-t)^(b-1) becomes a smooth integral
    over v from 0, which Simpson's rule evaluates with full relative accuracy in the tail.
    """
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    v = np.linspace(0.0, 27.0, steps + 1)
    rest = -np.expm1(math.log(x) - v * v / a)
    heights = 2 * v * np.exp(-v * v) * rest ** (b - 1)
    area = (heights[0] + heights[-1] + 4 * heights[1:-1:2].sum() + 2 * heights[2:-1:2].sum()) * v[1] / 3
    scale = math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b) + a * math.log(x)
    return min(1.0, math.exp(scale) * float(area))


def f_survival(f: float, d1: float, d2: float) -> float:
    """Upper tail probability of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or not math.isfinite(f):
        return 0.0 if f is not None and f > 0 else None
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def wald_test(beta: np.ndarray, cov: np.ndarray, idx: Sequence[int], df_denom: int) -> dict:
    """F = b' pinv(V_b) b / q over the coefficients at idx, on (q, df_denom) d.o.f."""
    idx = list(idx)
    b = beta[idx]
    v = cov[np.ix_(idx, idx)]
    q = len(idx)
    f = float(b @ np.linalg.pinv(v, rcond=1e-12, hermitian=True) @ b / q)
    return dict(f_stat=f, df_num=q, df_denom=df_denom, p_value=f_survival(f, q, df_denom))


def central_moments(df: DataFrame, col: str) -> dict:
    """N, mean and central moments m2, m3, m4 of a column, in two distributed passes."""
    first = df.agg(F.count(F.col(col)).alias("n"), F.avg(F.col(col)).alias("mean")).collect()[0]
    n, mean = int(first["n"]), float(first["mean"] or 0.0)
    d = F.col(col) - F.lit(mean)
    row = df.agg(F.avg(d * d).alias("m2"), F.avg(d * d * d).alias("m3"),
                 F.avg(d * d * d * d).alias("m4")).collect()[0]
    return dict(n=n, mean=mean, m2=float(row["m2"] or 0.0), m3=float(row["m3"] or 0.0),
                m4=float(row["m4"] or 0.0))


def skew_z(skew: float, n: int) -> float:
    """Normal score of a sample skewness, by D'Agostino's approximation with a Johnson S_U curve."""
    standardised = skew / math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    kurtosis_of_skew = 3 * (n + 1) * (n + 3) * (n**2 + 27 * n - 70) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = math.sqrt(2 * kurtosis_of_skew - 2) - 1
    return math.asinh(standardised * math.sqrt((w_squared - 1) / 2)) / math.sqrt(math.log(w_squared) / 2)


def kurtosis_z(kurt: float, n: int) -> float:
    """Normal score of a sample kurtosis, by Anscombe and Glynn's cube-root transformation."""
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    third = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / third * (2 / third + math.sqrt(1 + 4 / third**2))
    ratio = (1 - 2 / freedom) / (1 + (kurt - mean) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4)))
    spread = 2 / (9 * freedom)
    return (1 - spread - float(np.cbrt(ratio))) / math.sqrt(spread)


def normality(moments: dict) -> dict:
    """Skew, kurtosis, Jarque-Bera and the D'Agostino-Belanger-D'Agostino omnibus test."""
    n, m2, m3, m4 = moments["n"], moments["m2"], moments["m3"], moments["m4"]
    if n < 8:
        raise ValueError(f"residual normality tests need at least 8 residuals, got {n}")
    skew = m3 / m2 ** 1.5
    kurt = m4 / m2 ** 2
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    omni = skew_z(skew, n) ** 2 + kurtosis_z(kurt, n) ** 2
    return dict(skew=skew, kurtosis=kurt, jarque_bera=jb, jb_p=math.exp(-jb / 2.0),
                omnibus=omni, omnibus_p=math.exp(-omni / 2.0))


def durbin_watson(df: DataFrame, order_cols: Sequence[str], resid: str,
                  n_buckets: int = 64) -> dict:
    """sum (e_i - e_(i-1))^2 / sum e_i^2 with rows in the given order.

    The order is global, but no task holds more than one bucket of rows.
    """
    bucket = quantile_bucket(df, order_cols[0], n_buckets)
    with_prev = previous_in_order(df, order_cols, resid, bucket, name="_prev")
    d = F.col(resid) - F.col("_prev")
    row = with_prev.agg(
        F.sum(F.when(F.col("_prev").isNotNull(), d * d).otherwise(0.0)).alias("num"),
        F.sum(F.col(resid) * F.col(resid)).alias("den"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    den = row["den"] or 0.0
    return dict(dw=(row["num"] / den) if den > 0 else None, n=int(row["n"]))


def condition_number(xtx: np.ndarray) -> dict:
    """sqrt(largest / smallest eigenvalue) of X'X; infinite for a singular design."""
    eig = np.linalg.eigvalsh(xtx)
    lo, hi = float(eig.min()), float(eig.max())
    tol = hi * xtx.shape[0] * np.finfo(float).eps
    if lo <= tol:
        cond = float("inf")
        lo = max(lo, 0.0) if lo > -tol else lo
    else:
        cond = math.sqrt(hi / lo)
    return dict(condition_number=cond, min_eigenvalue=lo, max_eigenvalue=hi)


def residual_column(beta, terms: Sequence[str], target: str) -> Column:
    expr = F.col(target)
    for t, b in zip(terms, beta):
        expr = expr - F.col(t) * F.lit(float(b))
    return expr
