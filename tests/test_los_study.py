"""The length-of-stay study on real test tables against NumPy on the same design."""

import math

import numpy as np

from stayframe.plans import modelling


def _design(spark, data_dir):
    return modelling.los_target(spark, data_dir).toPandas().dropna(subset=["age", "sex", "subject_id"])


def _numpy_fit(d):
    X = np.column_stack([np.ones(len(d)), d[["age", "sex", "has_ecoli", "has_staph_aureus", "has_flu"]]
                         .to_numpy(float)])
    y = d["log_los"].to_numpy(float)
    g = d["subject_id"].to_numpy()
    b = np.linalg.pinv(X) @ y
    e = y - X @ b
    bread = np.linalg.pinv(X.T @ X)
    groups = np.unique(g)
    meat = np.zeros((6, 6))
    for k in groups:
        s = X[g == k].T @ e[g == k]
        meat += np.outer(s, s)
    n, G = len(y), len(groups)
    V = G / (G - 1) * (n - 1) / (n - 6) * bread @ meat @ bread
    return X, y, g, b, e, V


def test_coefficients_errors_and_fit_stats(spark, sf01):
    d = _design(spark, sf01)
    X, y, g, b, e, V = _numpy_fit(d)
    coef = {r["term"]: r for r in modelling.los_coef_table(spark, sf01).collect()}
    for i, t in enumerate(modelling.DEFAULT_STUDY.terms):
        assert math.isclose(coef[t]["coef"], b[i], rel_tol=1e-8, abs_tol=1e-12)
        assert math.isclose(coef[t]["std_err"], math.sqrt(V[i, i]), rel_tol=1e-7)
    stats = modelling.los_fit_stats(spark, sf01).collect()[0]
    r2 = 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))
    assert stats["n"] == len(y) and stats["n_groups"] == len(np.unique(g)) and stats["rank"] == 6
    assert math.isclose(stats["r2"], r2, rel_tol=1e-9)


def test_durbin_watson_in_stay_order(spark, sf01):
    d = _design(spark, sf01)
    X, y, g, b, e, V = _numpy_fit(d)
    d = d.assign(e=e).sort_values(["hadm_id", "log_los", "age", "sex"], kind="stable")
    r = d["e"].to_numpy()
    want = float(np.sum(np.diff(r) ** 2) / np.sum(r ** 2))
    got = modelling.durbin_watson(spark, sf01).collect()[0]
    assert got["n"] == len(r) and math.isclose(got["dw"], want, rel_tol=1e-9)


def test_cross_validation_matches_numpy(spark, sf01):
    d = _design(spark, sf01)
    X, y, g, b, e, V = _numpy_fit(d)
    folds = {r["subject_id"]: r["fold"] for r in modelling.group_folds(spark, sf01).collect()}
    f = np.array([folds[s] for s in g])
    rows = {r["fold"]: r for r in modelling.group_kfold_cv(spark, sf01).collect()}
    for k in range(1, 6):
        tr, te = f != k, f == k
        bk = np.linalg.pinv(X[tr]) @ y[tr]
        err = y[te] - X[te] @ bk
        sst = ((y[te] - y[te].mean()) ** 2).sum()
        assert rows[k]["n_test"] == te.sum() and rows[k]["n_train"] == tr.sum()
        assert math.isclose(rows[k]["r2"], 1 - (err @ err) / sst, rel_tol=1e-8)
        assert math.isclose(rows[k]["rmse"], math.sqrt((err @ err) / te.sum()), rel_tol=1e-8)
