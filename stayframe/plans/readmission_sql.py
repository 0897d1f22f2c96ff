"""DuckDB SQL stating what the cohort, ROC and text jobs return, over the
cohort, outcomes and notes tables registered as views under their own names."""

from stayframe.functions.stopwords import ENGLISH_STOP_WORDS
from stayframe.sources.csv_io import NA_TOKENS

LABELLED_CTE = """labelled AS (
  SELECT c.patient_id, c.age,
         CAST(CASE WHEN c.sex = 'M' THEN 1 WHEN c.sex = 'F' THEN 0 END AS INTEGER) AS sex,
         c.comorbidity_count, c.prior_admits, c.los_days, o.readmit_30d, n.note_text
  FROM cohort c
  JOIN outcomes o ON c.patient_id IS NOT DISTINCT FROM o.patient_id
  LEFT JOIN notes n ON c.patient_id IS NOT DISTINCT FROM n.patient_id
)"""

LABELLED_COHORT_SQL = f"WITH {LABELLED_CTE} SELECT * FROM labelled"

COHORT_VIOLATIONS_SQL = f"""WITH {LABELLED_CTE},
dups AS (
  SELECT 'cohort' AS t, patient_id FROM cohort GROUP BY patient_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'outcomes', patient_id FROM outcomes GROUP BY patient_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'notes', patient_id FROM notes GROUP BY patient_id HAVING COUNT(*) > 1
),
miss AS (
  SELECT patient_id, concat_ws(',',
    CASE WHEN age IS NULL THEN 'age' END, CASE WHEN comorbidity_count IS NULL THEN 'comorbidity_count' END,
    CASE WHEN los_days IS NULL THEN 'los_days' END, CASE WHEN prior_admits IS NULL THEN 'prior_admits' END,
    CASE WHEN sex IS NULL THEN 'sex' END) AS detail
  FROM labelled
)
SELECT 'duplicate_id' AS "check", t AS table_name, patient_id, CAST(NULL AS VARCHAR) AS detail FROM dups
UNION ALL SELECT 'empty_join', 'joined', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM labelled)
UNION ALL SELECT 'missing_note', 'joined', patient_id, NULL FROM labelled WHERE note_text IS NULL
UNION ALL SELECT 'missing_outcome', 'joined', patient_id, NULL FROM labelled WHERE readmit_30d IS NULL
UNION ALL SELECT 'missing_feature', 'joined', patient_id, detail FROM miss WHERE detail <> ''"""

ROC_AUC_BY_FEATURE_SQL = f"""WITH {LABELLED_CTE},
s AS (
  SELECT 'age' AS feature, CAST(age AS DOUBLE) AS score, readmit_30d AS y FROM labelled
  UNION ALL SELECT 'comorbidity_count', CAST(comorbidity_count AS DOUBLE), readmit_30d FROM labelled
  UNION ALL SELECT 'prior_admits', CAST(prior_admits AS DOUBLE), readmit_30d FROM labelled
  UNION ALL SELECT 'los_days', los_days, readmit_30d FROM labelled
),
k AS (SELECT * FROM s WHERE score IS NOT NULL),
pairs AS (
  SELECT p.feature, SUM(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS w
  FROM k p JOIN k q ON p.feature = q.feature AND p.y = 1 AND q.y = 0 GROUP BY p.feature
),
cnt AS (SELECT feature, COUNT(*) AS n, SUM(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS positives FROM k GROUP BY feature)
SELECT c.feature, c.n, CAST(c.positives AS BIGINT) AS positives,
       CASE WHEN c.positives > 0 AND c.n - c.positives > 0
            THEN COALESCE(p.w, 0) / (c.positives * (c.n - c.positives)) END AS auc
FROM cnt c LEFT JOIN pairs p ON p.feature = c.feature"""

_STOP = "[" + ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS) + "]"

TERMS_CTE = f"""toks AS (
  SELECT patient_id, list_filter(regexp_extract_all(lower(note_text), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                                 lambda t: NOT list_contains({_STOP}, t)) AS tk
  FROM docs
),
terms AS (
  SELECT patient_id, unnest(list_concat(tk,
    CASE WHEN len(tk) >= 2 THEN list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])
         ELSE [] END)) AS term
  FROM toks
),
counts AS (SELECT patient_id, term, COUNT(*) AS count FROM terms GROUP BY patient_id, term)"""


def _vocab(n_docs_sql: str) -> str:
    return f"""vocab AS (
  SELECT term, COUNT(*) AS doc_freq,
         ln((1.0 + ({n_docs_sql})) / (1.0 + COUNT(*))) + 1.0 AS idf
  FROM counts GROUP BY term
)"""


NOTE_NGRAMS_SQL = f"WITH docs AS (SELECT * FROM notes), {TERMS_CTE} SELECT * FROM counts"

TFIDF_VOCABULARY_SQL = f"""WITH docs AS (SELECT * FROM notes), {TERMS_CTE},
{_vocab('SELECT COUNT(*) FROM docs')}
SELECT term, doc_freq, idf, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS position
FROM vocab"""

_WEIGHTS = """raw AS (
  SELECT c.patient_id, c.term, c.count * v.idf AS r FROM apply_counts c JOIN vocab v ON v.term = c.term
)
SELECT patient_id, term, r / sqrt(SUM(r * r) OVER (PARTITION BY patient_id)) AS weight FROM raw"""

TFIDF_WEIGHTS_SQL = f"""WITH docs AS (SELECT * FROM notes), {TERMS_CTE},
{_vocab('SELECT COUNT(*) FROM docs')}, apply_counts AS (SELECT * FROM counts), {_WEIGHTS}"""

_HOLDOUT_TERMS = TERMS_CTE.replace("FROM docs\n)", "FROM all_docs\n)")
TFIDF_HOLDOUT_TRANSFORM_SQL = f"""WITH all_docs AS (SELECT * FROM notes),
docs AS (SELECT * FROM notes WHERE patient_id IN (SELECT patient_id FROM outcomes)),
{_HOLDOUT_TERMS},
fit_counts AS (SELECT * FROM counts WHERE patient_id IN (SELECT patient_id FROM outcomes)),
vocab AS (
  SELECT term, COUNT(*) AS doc_freq,
         ln((1.0 + (SELECT COUNT(*) FROM docs)) / (1.0 + COUNT(*))) + 1.0 AS idf
  FROM fit_counts GROUP BY term
),
apply_counts AS (SELECT * FROM counts WHERE patient_id NOT IN (SELECT patient_id FROM outcomes)),
{_WEIGHTS}"""

COMBINED_FEATURE_ROWS_SQL = f"""WITH {LABELLED_CTE}, docs AS (SELECT * FROM labelled), {TERMS_CTE},
{_vocab('SELECT COUNT(*) FROM docs')},
pos AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS position FROM vocab),
v AS (SELECT COUNT(*) AS n FROM vocab),
apply_counts AS (SELECT * FROM counts),
w AS (
  SELECT c.patient_id, c.term, c.count * vocab.idf AS r FROM apply_counts c JOIN vocab ON vocab.term = c.term
)
SELECT w.patient_id, 'tfidf' AS block, w.term AS feature, pos.position,
       w.r / sqrt(SUM(w.r * w.r) OVER (PARTITION BY w.patient_id)) AS value
FROM w JOIN pos ON pos.term = w.term
UNION ALL
SELECT patient_id, 'numeric', f.name, (SELECT n FROM v) + f.i, f.value
FROM labelled, LATERAL (VALUES ('age', 0, CAST(age AS DOUBLE)), ('sex', 1, CAST(sex AS DOUBLE)),
  ('comorbidity_count', 2, CAST(comorbidity_count AS DOUBLE)), ('prior_admits', 3, CAST(prior_admits AS DOUBLE)),
  ('los_days', 4, los_days)) f(name, i, value)"""

_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
TYPED_CSV_LOAD_SQL = f"""SELECT patient_id,
  CASE WHEN note_text IN ({_NA}) THEN NULL ELSE note_text END AS note_text FROM notes"""
