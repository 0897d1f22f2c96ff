"""Wide measurements, readmission labels and stored study reports."""

from datetime import datetime

from stayframe.operators import observations
from stayframe.plans import features, modelling


def test_measurements_of_a_day_become_columns(spark):
    # Made-up measurements.
    staged = spark.createDataFrame(
        [(1, 10, "blood pressure", "120/80"), (1, 10, "blood pressure", "130/x"), (1, 10, "bmi (kg/m2)", "20"),
         (1, 10, "bmi (kg/m2)", "23"), (1, None, "weight", "1/2"), (2, 10, "pulse", "70")],
        "subject_id long, obs_date long, result_name_l string, value_raw string").selectExpr(
            "subject_id", "obs_date", "result_name_l", "CAST(NULL AS DOUBLE) AS value_num", "value_raw")
    got = observations.daily_measurements(staged, ["blood pressure", "bmi (kg/m2)", "weight"])
    assert got.columns == ["subject_id", "obs_date", "blood_pressure", "blood_pressure_diastolic", "bmi_kg_m2", "weight"]
    assert {tuple(r) for r in got.collect()} == {
        (1, 10, 120.0, 80.0, 21.5, None), (1, None, None, None, None, None), (2, 10, None, None, None, None)}


def test_readmissions_match_a_comparison_of_all_stays(spark, sf001):
    stays = {}
    for r in features.staged_admissions(spark, sf001).where("subject_id IS NOT NULL").collect():
        begin, end = ((datetime.fromisoformat(t.strip()) - datetime(1970, 1, 1)).total_seconds()
                      for t in (r["admittime"], r["dischtime"]))
        old = stays.get((r["subject_id"], r["hadm_id"]), (begin, end))
        stays[r["subject_id"], r["hadm_id"]] = (min(begin, old[0]), max(end, old[1]))
    want = {}
    for (patient, stay), (begin, end) in stays.items():
        others = [b for (p, s), (b, _) in stays.items() if p == patient and s != stay]
        want[patient, stay] = (sum(b < begin for b in others), (end - begin) / 86400,
                               int(any(end <= b <= end + 30 * 86400 for b in others)))
    rows = features.stay_readmissions(spark, sf001).collect()
    assert len(rows) == len(want)
    assert {(r["subject_id"], r["hadm_id"]): (r["prior_admits"], r["los_days"], r["readmit_30d"]) for r in rows} == want


def test_study_reports_are_stored_and_replaced(spark, sf001, scratch):
    rows = modelling.los_study_reports(spark, sf001, store_root=scratch).collect()
    assert len(rows) == len({(r["report"], r["item"], r["figure"]) for r in rows}) == 74
    found = {(r["report"], r["figure"]): r["value"] for r in rows if r["item"] == ""}
    stats = modelling.los_fit_stats(spark, sf001).collect()[0]
    assert all(abs(found["los_fit_stats", c] - stats[c]) < 1e-9 * max(1, abs(stats[c])) for c in stats.asDict())
