"""Stay features, matches and reports against plain Python over the staged rows."""

from collections import Counter, defaultdict

import pytest

from stayframe.operators import diagnostics, staging
from stayframe.operators.episodes import DEFAULT_FLAGS
from stayframe.plans import build, features, reports

FLAGS = list(DEFAULT_FLAGS)


@pytest.fixture(scope="module")
def expected(spark, odd):
    """(base rows, matched pairs, feature rows) worked out row by row."""
    people, events = defaultdict(list), defaultdict(list)
    for p in features.staged_patients(spark, odd).collect():
        people[p["subject_id"]].append((p["sex"], p["anchor_age"]))
    for e in features.staged_micro_events(spark, odd).collect():
        events[e["subject_id"]].append((e["event_day"], e["org_name_l"]))
    base, pairs, found = [], [], defaultdict(list)
    for s in features.staged_admissions(spark, odd).collect():
        known = people.get(s["subject_id"], []) if s["subject_id"] is not None else []
        for sex, age in known or [(None, None)]:
            base.append((s["hadm_id"], s["subject_id"], s["race"], sex, age, s["length_of_stay_days"]))
            for day, name in events.get(s["subject_id"], []) if s["subject_id"] is not None else []:
                if day is not None and s["admitday"] <= day <= s["dischday"]:
                    pairs.append((s["hadm_id"], s["subject_id"], day, name))
                    found[s["hadm_id"]].append(name)
    rows = []
    for hadm, subject, race, sex, age, los in base:
        names = found.get(hadm, [])
        flags = [int(any(word in name for name in names for word in words)) for words in DEFAULT_FLAGS.values()]
        rows.append((hadm, subject, race, sex, age, len(names), *flags, los))
    return base, pairs, rows


def test_matches_and_features(spark, odd, expected):
    _, pairs, rows = expected
    assert Counter(map(tuple, features.stay_event_matches(spark, odd).collect())) == Counter(pairs)
    assert Counter(map(tuple, features.episode_features(spark, odd).collect())) == Counter(rows)


def test_builds_end_with_the_same_features(spark, odd, expected):
    for job in (build.build_feature_table, build.feature_refresh_upsert):
        assert Counter(map(tuple, job(spark, odd).collect())) == Counter(expected[2])


def test_most_matched_stays(spark, odd, expected):
    counts = sorted((r[5] for r in expected[2]), reverse=True)[:20]
    assert [r["n_micro_events"] for r in reports.top_stays_by_events(spark, odd).collect()] == counts


def test_sql_steps_keep_null_columns(spark, odd):
    rows = build.sql_script_steps(spark, odd, [("one", "SELECT 1 AS a, CAST(NULL AS STRING) AS b")]).collect()
    assert [r["row"] for r in rows] == ['{"a":1,"b":null}']


def test_normal_scores_and_tails():
    assert diagnostics.skew_z(0.0, 50) == 0.0
    assert diagnostics.skew_z(0.5, 50) == -diagnostics.skew_z(-0.5, 50) > 0
    # With one numerator degree of freedom and two others, P(F > f) = 1 - sqrt(f / (f + 2)).
    for f in (0.01, 1.0, 30.0):
        assert diagnostics.f_survival(f, 1, 2) == pytest.approx(1 - (f / (f + 2)) ** 0.5, rel=1e-8)
    # With two numerator degrees of freedom, P(F > f) = (1 + 2 f / d) ** (-d / 2).
    for f, d in ((0.5, 7), (12.0, 400), (80.0, 3000)):
        assert diagnostics.f_survival(f, 2, d) == pytest.approx((1 + 2 * f / d) ** (-d / 2), rel=1e-8)


def test_tasks_that_find_copies_grow_with_the_table(spark, monkeypatch):
    from stayframe.operators import integrity

    monkeypatch.setattr(integrity, "ROWS_PER_TASK", 5)
    lines = spark.createDataFrame([(str(i % 100), "x") for i in range(150)] + [(None, "y")] * 2, "id string, line string")
    once = integrity.dedup_by_key(lines, "id")
    assert once.rdd.getNumPartitions() == 31 and once.count() == 101


def test_staging_works_a_label_out_once_to_drop_it(spark):
    lines = spark.createDataFrame([("1", "2150-01-01", " E. COLI "), ("1", "2150-01-01", " Cancelled"), ("1", "2150-01-01", " "), ("1", "", None)],
                                  "subject_id string, chartdate string, org_name string")
    staged = staging.stage_micro_events(lines)
    assert [r["org_name_l"] for r in staged.collect()] == ["e. coli"]
    dropped = next(line for line in staged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line)
    assert dropped.count("translate(") == 1
