"""Regression, folds, quantiles, splits and ROC against worked cases and brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayframe.operators import diagnostics, linear, profile


def test_clustered_ols_worked_case(spark):
    rows = [(float(x), float(y), g) for x, y, g in zip(range(6), [1, 3, 2, 5, 4, 8], [1, 1, 2, 2, 3, 3])]
    df = spark.createDataFrame(rows, "x double, y double, g int")
    design = df.select(*linear.design_columns(["x"]), "y", "g")
    fit = linear.fit_clustered_ols(design, ["const", "x"], "y", "g")
    assert np.allclose(fit.beta, [0.904762, 1.171429], atol=1e-6)
    assert np.allclose(np.sqrt(np.diag(fit.cov)), [0.678482, 0.156024], atol=1e-6)
    assert math.isclose(linear.fit_statistics(fit)["r2"], 0.778842, abs_tol=1e-6)
    resid = design.withColumn("e", diagnostics.residual_column(fit.beta, fit.terms, "y"))
    dw = diagnostics.durbin_watson(resid.withColumn("o", F.col("x")), ["o"], "e", n_buckets=3)
    assert math.isclose(dw["dw"], 3.147247, abs_tol=1e-6)


def test_clustered_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n, g = 400, 37
    x1 = rng.normal(size=n)
    x2 = (rng.random(n) < 0.3).astype(float)
    grp = rng.integers(0, g, size=n)
    y = 1.0 + 0.5 * x1 - 0.3 * x2 + rng.normal(size=n) + grp * 0.01
    df = spark.createDataFrame(
        [(float(a), float(b), float(c), int(d)) for a, b, c, d in zip(x1, x2, y, grp)],
        "x1 double, x2 double, y double, grp long",
    ).repartition(5)
    design = df.select(*linear.design_columns(["x1", "x2"]), "y", "grp")
    fit = linear.fit_clustered_ols(design, ["const", "x1", "x2"], "y", "grp")
    X = np.column_stack([np.ones(n), x1, x2])
    b = np.linalg.pinv(X) @ y
    e = y - X @ b
    bread = np.linalg.pinv(X.T @ X)
    meat = sum(np.outer(X[grp == k].T @ e[grp == k], X[grp == k].T @ e[grp == k]) for k in np.unique(grp))
    G = len(np.unique(grp))
    V = G / (G - 1) * (n - 1) / (n - 3) * bread @ meat @ bread
    assert np.allclose(fit.beta, b, rtol=1e-9)
    assert np.allclose(fit.cov, V, rtol=1e-7)
    assert math.isclose(fit.sse, float(e @ e), rel_tol=1e-9)
    norm = diagnostics.normality(diagnostics.central_moments(
        design.withColumn("e", diagnostics.residual_column(fit.beta, fit.terms, "y")), "e"))
    m2 = np.mean((e - e.mean()) ** 2)
    assert math.isclose(norm["skew"], np.mean((e - e.mean()) ** 3) / m2 ** 1.5, rel_tol=1e-7)


def test_singular_design_gives_minimum_norm_and_infinite_condition(spark):
    rows = [(float(i), 0.0, float(2 * i + 1), i % 3) for i in range(12)]
    df = spark.createDataFrame(rows, "x double, z double, y double, g int")
    design = df.select(*linear.design_columns(["x", "z"]), "y", "g")
    fit = linear.fit_clustered_ols(design, ["const", "x", "z"], "y", "g")
    assert np.allclose(fit.beta, [1.0, 2.0, 0.0], atol=1e-8)
    assert fit.rank == 2
    assert diagnostics.condition_number(fit.xtx)["condition_number"] == float("inf")


def test_f_survival_known_values():
    # Upper tails of F(5, 968) and F(2, 10) against closed forms.
    assert math.isclose(diagnostics.f_survival(1.0, 2, 10), (1 + 2 * 1.0 / 10) ** -5, rel_tol=1e-9)
    assert math.isclose(diagnostics.f_survival(0.0, 5, 968), 1.0)


def test_exact_quantiles_worked_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    q = profile.exact_quantiles(df, ["v"], [0.5, 0.9])["v"]
    assert math.isclose(q[0.5], 2.5) and math.isclose(q[0.9], 7.9)
    out = profile.describe_tail(df, ["v"], [0.5]).collect()[0]
    assert math.isclose(out["std"], 4.082483, abs_tol=1e-6)


@pytest.mark.parametrize("few_rows", [20_000, 50])
def test_exact_quantiles_match_numpy_with_ties(spark, monkeypatch, few_rows):
    monkeypatch.setattr(profile, "FEW_ROWS", few_rows)
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.exponential(size=3000), np.zeros(500), np.full(200, 7.0)])
    wide = np.concatenate([10.0 ** rng.integers(-300, 300, 3600), [np.inf] * 60, [-np.inf] * 40])
    df = spark.createDataFrame([(float(v), float(w), None) for v, w in zip(vals, wide)] + [(None, math.nan, None)], "v double, w double, none double").repartition(6)
    probs = [0.0, 0.5, 0.9, 0.95, 0.99, 0.999, 1.0]
    q = profile.exact_quantiles(df, ["v", "w", "none"], probs)
    for p in probs:
        assert math.isclose(q["v"][p], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)
    wide.sort()
    assert [q["w"][p] for p in (0.0, 1.0)] == [-np.inf, np.inf]
    assert math.isclose(q["w"][0.5], float(np.quantile(wide, 0.5)))
    assert set(q["none"].values()) == {None}
