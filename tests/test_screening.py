"""Flag screens, influence of patients and scaled least squares against NumPy fits."""

import math

import numpy as np
import pytest

from stayframe.operators import influence, linear, screening
from stayframe.plans import features, modelling


def numpy_fit(x, y, groups):
    """Coefficients and clustered covariance of the minimum-norm solution."""
    inverse = np.linalg.pinv(x)
    beta = inverse @ y
    residual = y - x @ beta
    names, place = np.unique(groups, return_inverse=True)
    scores = np.stack([np.bincount(place, column * residual, len(names)) for column in x.T], axis=1)
    bread = inverse @ inverse.T
    n, k, g = len(y), x.shape[1], len(names)
    return beta, g / (g - 1) * (n - 1) / (n - k) * bread @ scores.T @ scores @ bread


@pytest.mark.parametrize("size,offset", [(1.0, 0.0), (1e7, 0.0), (1e7, 1e7), (1e-6, 3.0)])
def test_predictors_of_any_size(spark, size, offset):
    rng = np.random.default_rng(5)
    a, b, groups = rng.random(300), rng.integers(0, 2, 300).astype(float), rng.integers(0, 40, 300)
    y = 2 + 3 * a - b + rng.normal(size=300)
    table = spark.createDataFrame(list(zip((offset + size * a).tolist(), b.tolist(), y.tolist(), groups.tolist())), "a double, b double, y double, g int").repartition(4)
    fit = linear.fit_clustered_ols(table.select(*linear.design_columns(["a", "b"]), "y", "g"), ["const", "a", "b"], "y", "g")
    # NumPy fits the same model on the plain predictor; slopes and constant follow from that.
    beta, cov = numpy_fit(np.column_stack([np.ones(300), a, b]), y, groups)
    back = np.array([[1, -offset / size, 0], [0, 1 / size, 0], [0, 0, 1]])
    assert fit.rank == 3
    assert np.allclose(fit.beta, back @ beta, rtol=1e-7)
    assert np.allclose(np.sqrt(np.diag(fit.cov)), np.sqrt(np.diag(back @ cov @ back.T)), rtol=1e-6)


def test_minimum_norm_beside_a_large_predictor(spark):
    rng = np.random.default_rng(6)
    a, b = 1e6 * rng.random(60), rng.integers(0, 3, 60).astype(float)
    x = np.column_stack([np.ones(60), a, b, 2 * b, np.zeros(60), np.ones(60)])
    y = 1 + 1e-6 * a + b + rng.normal(size=60)
    table = spark.createDataFrame([(*row.tolist(), float(v), i % 9) for i, (row, v) in enumerate(zip(x, y))], "const double, a double, b double, c double, d double, e double, y double, g int")
    fit = linear.fit_clustered_ols(table, ["const", "a", "b", "c", "d", "e"], "y", "g")
    # Scaled to like size, NumPy can tell which columns repeat; the large one takes no part in that.
    scaled = x / np.array([1, 1e6, 1, 1, 1, 1])
    beta, cov = numpy_fit(scaled, y, np.arange(60) % 9)
    assert fit.rank == 3
    assert np.allclose(fit.beta * [1, 1e6, 1, 1, 1, 1], beta, atol=1e-7)
    assert np.allclose(np.diag(fit.cov) * np.array([1, 1e6, 1, 1, 1, 1]) ** 2, np.diag(cov), atol=1e-8)


def test_every_organism_equals_its_own_fit(spark, odd):
    rows = modelling.los_target(spark, odd).toPandas().dropna(subset=["age", "sex", "subject_id"])
    matches = features.stay_event_matches(spark, odd).select("hadm_id", "org_name_l").distinct().toPandas()
    got = {r["org_name_l"]: r for r in modelling.organism_los_screen(spark, odd).collect()}
    labels = set(matches[matches.hadm_id.isin(rows.hadm_id)].org_name_l)
    assert set(got) == labels and len(labels) > 10
    for label in labels:
        flag = rows.hadm_id.isin(matches[matches.org_name_l == label].hadm_id).to_numpy(float)
        x = np.column_stack([np.ones(len(rows)), rows[["age", "sex"]].to_numpy(float), flag])
        beta, cov = numpy_fit(x, rows.log_los.to_numpy(float), rows.subject_id.to_numpy())
        row = got[label]
        assert row["n_rows"] == flag.sum()
        assert row["coef"] == pytest.approx(beta[3], rel=1e-7, abs=1e-10)
        assert row["std_err"] == pytest.approx(math.sqrt(cov[3, 3]), rel=1e-6)
        assert row["p_value"] == pytest.approx(math.erfc(abs(row["z"]) / math.sqrt(2)))


def test_flags_that_the_controls_explain(spark):
    """Flags of all rows, of one value of a control, of one row and of one group, and a control that never varies."""
    rng = np.random.default_rng(9)
    n = 60
    sex, still, groups, y = np.arange(n) % 2.0, np.full(n, 4.0), np.arange(n) % 7, rng.normal(size=n)
    flags = {"all": np.ones(n), "men": sex, "one": np.eye(n)[3], "group": (groups == 2) * 1.0, "some": (rng.random(n) < 0.3) * 1.0}
    table = spark.createDataFrame([(i, float(sex[i]), float(still[i]), float(y[i]), int(groups[i])) for i in range(n)], "id int, sex double, still double, y double, g int")
    carriers = spark.createDataFrame([(i, name) for name, flag in flags.items() for i in range(n) if flag[i]] + [(999, "nobody")], "id int, flag string")
    got = {r["flag"]: r for r in screening.flag_screen(table, carriers, ["sex", "still"], "y", "g", "id", "flag").collect()}
    assert set(got) == set(flags)
    for name, flag in flags.items():
        beta, cov = numpy_fit(np.column_stack([np.ones(n), sex, still, flag]), y, groups)
        assert got[name]["coef"] == pytest.approx(beta[3], abs=1e-9), name
        assert got[name]["std_err"] == pytest.approx(math.sqrt(cov[3, 3]), abs=1e-7), name


def test_influence_equals_fits_without_each_group(spark):
    rng = np.random.default_rng(10)
    n = 80
    groups = np.arange(n) % 11
    x = np.column_stack([np.ones(n), 1e5 * rng.random(n), (groups == 4) * 1.0, np.arange(n) % 2.0])
    y = x[:, 1] * 1e-5 + x[:, 3] + rng.normal(size=n)
    terms = ["const", "a", "only_4", "b"]
    table = spark.createDataFrame([(*row.tolist(), float(v), int(g)) for row, v, g in zip(x, y, groups)], "const double, a double, only_4 double, b double, y double, g int")
    got = {r["g"]: r for r in influence.group_influence(table, terms, "y", "g").collect()}
    size = np.array([1, 1e5, 1, 1])
    beta, _ = numpy_fit(x / size, y, groups)
    unit = 4 * ((y - x / size @ beta) ** 2).sum() / (n - 4)
    for g in range(11):
        rest = groups != g
        without, _ = numpy_fit(x[rest] / size, y[rest], groups[rest])
        assert np.allclose([got[g][t] for t in terms] * size, without, atol=1e-8)
        assert got[g]["n_rows"] == (~rest).sum()
        assert got[g]["distance"] == pytest.approx(((x / size @ (beta - without)) ** 2).sum() / unit)
