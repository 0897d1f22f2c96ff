"""Cohort guards, the logistic optimum and classifier laws."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayframe.operators import checks
from stayframe.operators import cohort as cohort_ops
from stayframe.plans import readmission
from stayframe.sources import store
from stayframe.sources.tables import read_table


def _tables(spark):
    # Made-up patients, outcomes and notes for the guard tests.
    cohort = spark.createDataFrame(
        [(1, 50, "M", 1, 0, 2.0), (2, 60, "F", 2, 1, 3.5), (3, 70, "m", 0, 2, 1.0)],
        "patient_id long, age long, sex string, comorbidity_count long, prior_admits long, los_days double")
    outcomes = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "patient_id long, readmit_30d int")
    notes = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "patient_id long, note_text string")
    return cohort, outcomes, notes


def test_cohort_codes_sex_exactly(spark):
    rows = {r["patient_id"]: r["sex"] for r in cohort_ops.labelled_cohort(*_tables(spark)).collect()}
    assert rows == {1: 1, 2: 0, 3: None}


@pytest.mark.parametrize("case", ["repeated_id", "disjoint", "no_note", "no_column"])
def test_each_guard_fails(spark, case):
    cohort, outcomes, notes = _tables(spark)
    if case == "repeated_id":
        cohort = cohort.unionByName(cohort.limit(1))
    elif case == "disjoint":
        outcomes = outcomes.withColumn("patient_id", F.col("patient_id") + 100)
    elif case == "no_note":
        notes = notes.filter("patient_id != 2")
    else:
        cohort = cohort.drop("los_days")
    with pytest.raises(checks.CheckFailed):
        cohort_ops.labelled_cohort(cohort, outcomes, notes)
    found = {r["check"] for r in cohort_ops.cohort_violations(cohort, outcomes, notes).collect()}
    expected = {"repeated_id": "duplicate_id", "disjoint": "empty_join", "no_note": "missing_note",
                "no_column": "missing_columns"}[case]
    assert expected in found


def test_violations_report_missing_features(spark):
    rows = cohort_ops.cohort_violations(*_tables(spark)).collect()
    assert [(r["check"], r["patient_id"], r["detail"]) for r in rows] == [("missing_feature", 3, "sex")]


def test_violations_despite_missing_columns(spark):
    """A missing column silences only the checks that need it."""
    cohort, outcomes, notes = _tables(spark)
    everything = {tuple(r) for r in cohort_ops.cohort_violations(cohort, outcomes, notes.limit(0)).collect()}
    assert {r[0] for r in everything} == {"missing_note", "missing_feature"}
    for lost, silent in ((("cohort", "age"), set()), (("cohort", "sex"), {"missing_feature"}), (("notes", "note_text"), {"missing_note"}), (("notes", "patient_id"), {"missing_note"}), (("outcomes", "readmit_30d"), set())):
        tables = {"cohort": cohort, "outcomes": outcomes, "notes": notes.limit(0)}
        tables[lost[0]] = tables[lost[0]].drop(lost[1])
        found = {tuple(r) for r in cohort_ops.cohort_violations(*tables.values()).collect()}
        assert found == {r for r in everything if r[0] not in silent} | {("missing_columns", lost[0], None, lost[1])}


def _newton(X, y, c=1.0):
    Xi = np.column_stack([np.ones(len(X)), X])
    w = np.zeros(Xi.shape[1])
    pen = np.eye(Xi.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xi @ w))
        grad = pen @ w + c * Xi.T @ (p - y)
        hess = pen + c * (Xi * (p * (1 - p))[:, None]).T @ Xi
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_fit_reaches_the_penalised_optimum(spark, sf01):
    got = {r["term"]: r["coefficient"] for r in readmission.readmit_logistic_fit(spark, sf01).collect()}
    lab = readmission.labelled_cohort(spark, sf01).toPandas()
    X = lab[["age", "sex", "comorbidity_count", "prior_admits", "los_days"]].to_numpy(float)
    w = _newton(X, lab["readmit_30d"].to_numpy(float))
    names = ["intercept", "age", "sex", "comorbidity_count", "prior_admits", "los_days"]
    for name, want in zip(names, w):
        assert math.isclose(got[name], want, rel_tol=1e-3, abs_tol=1e-5), (name, got[name], want)


def test_new_patients_are_scored_unless_a_predictor_is_missing(spark, sf001, scratch):
    rows = readmission.score_new_patients(spark, sf001, scratch).collect()
    cohort, outcomes, notes = (read_table(spark, sf001, t) for t in ("cohort", "outcomes", "notes"))
    known = {r[0] for r in outcomes.select("patient_id").collect()}
    assert sorted(r["patient_id"] for r in rows) == sorted(
        r[0] for r in cohort.select("patient_id").collect() if r[0] not in known)
    assert all((r["score"] is None) == (r["missing"] is not None) for r in rows)


def test_classifier_comparison_shares_one_holdout(spark, sf001):
    rows = readmission.classifier_comparison(spark, sf001).collect()
    assert {r["model"] for r in rows} == {"structured", "text", "combined"}
    assert len({(r["n_test"], r["test_positives"]) for r in rows}) == 1
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in rows)


def test_csv_folders_have_files_of_bounded_length(spark, scratch):
    from stayframe.sources import csv_io

    csv_io.write_csv(spark.range(0, 10, 1, 1).selectExpr("concat(id, '\n') AS line"), f"{scratch}/csv", rows_per_file=4)
    found = csv_io.read_csv_text(spark, f"{scratch}/csv")
    assert len(found.inputFiles()) == 3 and {r["line"] for r in found.collect()} == {f"{i}\n" for i in range(10)}


def test_combined_model_learns_from_every_labelled_patient(spark, scratch):
    # Made-up notes; each of the first 40 patients has a word of their own.
    labelled = spark.range(120_000).select(
        F.col("id").alias("patient_id"), (F.col("id") % 3 == 0).cast("int").alias("readmit_30d"),
        *[F.lit(0.0).alias(c) for c in readmission.NUMERIC_FEATURES],
        F.when(F.col("id") < 40, F.concat(F.lit("word"), "id")).otherwise("stable").alias("note_text"))
    readmission.save_combined_model(labelled, scratch)
    saved = store.read_table(spark, scratch, "combined_model").where("block = 'term'")
    assert {r["feature"] for r in saved.collect()} == {"stable", *(f"word{i}" for i in range(40))}
