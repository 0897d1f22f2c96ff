"""Least squares with patient-clustered covariance, computed from aggregates.

Row data never leaves the executors. One aggregation gives means and centred cross products
of all columns, which tasks merge without losing digits; the K x K solve happens on the Spark
driver, on columns scaled to equal length, so a predictor in the millions does no harm.
Clustered errors need a second pass: per-cluster score sums s_g = sum x_i e_i (grouped with
partial aggregation, so a patient with a third of all rows is no straggler) and then the sum
of their outer products.

A singular design, such as a flag that is always 0, gets the minimum-norm solution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONST = "const"


def design_columns(features: Sequence[str], add_constant: bool = True) -> list[Column]:
    """The design matrix X as double columns; the constant term always comes first."""
    cols = [F.lit(1.0).alias(CONST)] if add_constant else []
    return cols + [F.col(f).cast("double").alias(f) for f in features]


def design_matrix(df: DataFrame, features: Sequence[str], target: str,
                  extra: Sequence[str] = ()) -> DataFrame:
    """const, the features and the target as doubles, plus extra columns unchanged."""
    return df.select(*design_columns(features), F.col(target).cast("double").alias(target),
                     *[F.col(c) for c in extra])


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Whether none of the named columns is NULL or NaN."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return cond


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only the named columns, only rows where none is NULL or NaN."""
    return df.where(is_complete(df, columns)).select(*columns)


@dataclass
class Moments:
    """Row count, means and centred cross products of the terms after the constant, and of the target as last column."""

    terms: list[str]
    n: int
    mean: np.ndarray
    centred: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        apart = other.mean - self.mean
        return Moments(self.terms, n, self.mean + apart * (other.n / max(n, 1)),
                       self.centred + other.centred + np.outer(apart, apart) * (self.n * other.n / max(n, 1)))

    @property
    def xtx(self) -> np.ndarray:
        """X'X with the constant first."""
        x = np.append(1.0, self.mean[:-1])
        out = self.n * np.outer(x, x)
        out[1:, 1:] += self.centred[:-1, :-1]
        return out


def _moment_aggs(terms: Sequence[str], target: str) -> list[Column]:
    columns = [*terms[1:], target]
    aggs = [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(a, columns[j]).alias(f"cov_{i}_{j}") for i, a in enumerate(columns) for j in range(i, len(columns))]
    return [*aggs, F.count(F.lit(1)).alias("n")]


def _moments_from_row(row, terms: Sequence[str]) -> Moments:
    k = len(terms)
    centred = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            centred[i, j] = centred[j, i] = (row[f"cov_{i}_{j}"] or 0.0) * row["n"]
    return Moments(list(terms), int(row["n"]), np.array([row[f"mean_{i}"] or 0.0 for i in range(k)]), centred)


def cross_moments(design: DataFrame, terms: Sequence[str], target: str) -> Moments:
    """Moments of a design in one distributed aggregation; terms begin with the constant."""
    return _moments_from_row(design.agg(*_moment_aggs(terms, target)).collect()[0], terms)


def grouped_cross_moments(design: DataFrame, terms: Sequence[str], target: str,
                          group: str) -> dict:
    """Moments per value of a low-cardinality column (such as a fold number)."""
    rows = design.groupBy(group).agg(*_moment_aggs(terms, target)).collect()
    return {r[group]: _moments_from_row(r, terms) for r in rows}


#: Eigenvalues of the scaled cross products below this share of the largest count as zero, and so does a spread below this share of the mean.
PINV_CUTOFF = 1e-12


@dataclass
class Solution:
    """The minimum-norm least-squares solution of some moments.

    The columns z of the solved design are the constant and (x - mean) / length. inverse is the
    pseudo-inverse of Z'Z, and to_terms turns coefficients of z into those of the terms, so
    pinv(X'X) = to_terms inverse to_terms'.
    """

    beta: np.ndarray
    rank: int
    mean: np.ndarray
    length: np.ndarray
    inverse: np.ndarray
    to_terms: np.ndarray

    def columns(self, terms: Sequence[str]) -> list[Column]:
        """The columns z of a design."""
        return [F.lit(1.0), *((F.col(t) - float(m)) / float(d) for t, m, d in zip(terms[1:], self.mean, self.length))]


def unscaling(mean: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The matrix that turns coefficients of the columns z into those of the terms."""
    matrix = np.diag(np.append(1.0, 1 / length))
    matrix[0, 1:] = -mean / length
    return matrix


def solve(m: Moments) -> Solution:
    k = len(m.terms)
    mean, spread = m.mean[:-1], np.diag(m.centred)[:-1]
    varies = spread > m.n * (PINV_CUTOFF * mean) ** 2
    length = np.sqrt(np.where(varies, spread, 1.0))
    scaled = np.where(np.outer(varies, varies), m.centred[:-1, :-1] / np.outer(length, length), 0.0)
    values, vectors = np.linalg.eigh(scaled)
    used = values > PINV_CUTOFF * max(values.max(initial=0.0), 0.5)
    inverse = np.zeros((k, k))
    inverse[0, 0] = 1 / max(m.n, 1)
    inverse[1:, 1:] = (vectors[:, used] / values[used]) @ vectors[:, used].T
    to_terms = unscaling(mean, length)
    # Directions that change no fitted value are taken out, which leaves the shortest solution.
    idle = to_terms[:, 1:] @ vectors[:, ~used]
    basis = np.linalg.qr(idle)[0]
    to_terms -= basis @ (basis.T @ to_terms)
    z_y = np.append(m.n * m.mean[-1], m.centred[:-1, -1] / length * varies)
    return Solution(to_terms @ inverse @ z_y, 1 + int(used.sum()), mean, length, inverse, to_terms)


def prediction(beta: Sequence[float], terms: Sequence[str]) -> Column:
    """x'beta as a column expression over the design columns."""
    expr = F.lit(0.0)
    for t, b in zip(terms, beta):
        expr = expr + F.col(t) * F.lit(float(b))
    return expr


@dataclass
class ClusteredFit:
    """A least-squares fit with cluster-robust covariance and residual aggregates."""

    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    n: int
    n_groups: int
    rank: int
    sse: float
    sst: float
    xtx: np.ndarray
    extra: dict = field(default_factory=dict)


def fit_clustered_ols(design: DataFrame, terms: Sequence[str], target: str,
                      group: str) -> ClusteredFit:
    """OLS of target on terms with covariance clustered by `group`.

    V = G/(G-1) * (N-1)/(N-K) * B (sum_g s_g s_g') B with B = pinv(X'X) and
    s_g the sum of x_i e_i over the rows of cluster g. Needs G > 1 and N > K.
    """
    terms = list(terms)
    k = len(terms)
    m = cross_moments(design, terms, target)
    solution = solve(m)
    resid = F.col(target) - prediction(solution.beta, terms)
    scores = design.groupBy(group).agg(
        *[F.sum(z * resid).alias(f"s_{i}") for i, z in enumerate(solution.columns(terms))],
        F.sum(resid * resid).alias("_sse"),
    )
    row = scores.agg(*outer_sums([f"s_{i}" for i in range(k)]), F.count(F.lit(1)).alias("g"), F.sum("_sse").alias("sse")).collect()[0]
    meat = solution.inverse @ outer_matrix(row, k) @ solution.inverse
    cov = cluster_scale(int(row["g"]), m.n, k) * solution.to_terms @ meat @ solution.to_terms.T
    return ClusteredFit(terms, solution.beta, (cov + cov.T) / 2, m.n, int(row["g"]), solution.rank,
                        max(float(row["sse"] or 0.0), 0.0), float(m.centred[-1, -1]), m.xtx)


def outer_sums(columns: Sequence[str]) -> list[Column]:
    """Aggregates that sum the products of all pairs of columns; outer_matrix puts them together."""
    return [F.sum(F.col(a) * F.col(columns[j])).alias(f"m_{i}_{j}") for i, a in enumerate(columns) for j in range(i, len(columns))]


def outer_matrix(row, k: int) -> np.ndarray:
    return np.array([[row[f"m_{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(k)] for i in range(k)])


def cluster_scale(groups: int, n: int, k: int) -> float:
    """Small-sample factor of a covariance from `groups` clusters, n rows and k terms."""
    if groups < 2:
        raise ValueError(f"clustered covariance needs at least 2 clusters, got {groups}")
    if n <= k:
        raise ValueError(f"clustered covariance needs more rows than terms ({n} <= {k})")
    return groups / (groups - 1) * (n - 1) / (n - k)


def coefficient_rows(fit: ClusteredFit) -> list[tuple]:
    """(term, coef, std_err, z, p_value, ci_low, ci_high) with normal-theory tests."""
    out = []
    for i, t in enumerate(fit.terms):
        coef = float(fit.beta[i])
        se = math.sqrt(max(float(fit.cov[i, i]), 0.0))
        if se > 0:
            z = coef / se
            p = math.erfc(abs(z) / math.sqrt(2.0))
        else:
            z = p = None
        out.append((t, coef, se, z, p, coef - 1.959964 * se, coef + 1.959964 * se))
    return out


def fit_statistics(fit: ClusteredFit) -> dict:
    """Size, degrees of freedom, R squared, log-likelihood and information criteria."""
    n, rank = fit.n, fit.rank
    df_resid = n - rank
    r2 = 1.0 - fit.sse / fit.sst if fit.sst > 0 else (1.0 if fit.sse == 0 else 0.0)
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else None
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.sse / n) + 1.0) if fit.sse > 0 else None
    aic = -2 * llf + 2 * rank if llf is not None else None
    bic = -2 * llf + rank * math.log(n) if llf is not None else None
    return dict(n=n, n_groups=fit.n_groups, rank=rank, df_model=rank - 1, df_resid=df_resid,
                r2=r2, adj_r2=adj, llf=llf, aic=aic, bic=bic)
