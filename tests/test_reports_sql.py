"""CSV, cohort and text jobs agree with their DuckDB statements."""

import pytest

from stayframe.plans import build, readmission, readmission_sql as RS

ODD_CASES = [
    (build.typed_csv_load, RS.TYPED_CSV_LOAD_SQL),
    (readmission.cohort_violations, RS.COHORT_VIOLATIONS_SQL),
    (readmission.roc_auc_by_feature, RS.ROC_AUC_BY_FEATURE_SQL),
    (readmission.note_ngrams, RS.NOTE_NGRAMS_SQL),
    (readmission.tfidf_vocabulary, RS.TFIDF_VOCABULARY_SQL),
    (readmission.tfidf_weights, RS.TFIDF_WEIGHTS_SQL),
    (readmission.tfidf_holdout_transform, RS.TFIDF_HOLDOUT_TRANSFORM_SQL),
]

CLEAN_CASES = [
    (readmission.labelled_cohort, RS.LABELLED_COHORT_SQL),
    (readmission.combined_feature_rows, RS.COMBINED_FEATURE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_duckdb_on_odd_tables(spark, odd, compare_sql, job, sql):
    compare_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CLEAN_CASES, ids=[c[0].__name__ for c in CLEAN_CASES])
def test_matches_duckdb_at_small_scale(spark, sf001, compare_sql, job, sql):
    compare_sql(job(spark, sf001), sql, sf001)
