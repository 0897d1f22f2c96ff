"""The labelled readmission cohort: code, join and validate patients, outcomes and notes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.scalars import encode_sex
from stayframe.operators import checks

KEY = "patient_id"
LABEL = "readmit_30d"
TEXT = "note_text"
NUMERIC_FEATURES = ("age", "sex", "comorbidity_count", "prior_admits", "los_days")
REQUIRED = {
    "cohort": (KEY, "age", "sex", "comorbidity_count", "prior_admits", "los_days"),
    "outcomes": (KEY, LABEL),
    "notes": (KEY, TEXT),
}
COHORT_COLUMNS = (KEY, "age", "sex", "comorbidity_count", "prior_admits", "los_days", LABEL, TEXT)


def coded(cohort: DataFrame) -> DataFrame:
    """The patients' id and predictors, with sex as 1, 0 or NULL."""
    return cohort.select(
        KEY, "age", encode_sex("sex").alias("sex"), "comorbidity_count", "prior_admits", "los_days"
    )


def _join(cohort: DataFrame, outcomes: DataFrame, notes: DataFrame) -> DataFrame:
    c = coded(cohort).alias("c")
    o = outcomes.select(F.col(KEY).alias("_o_key"), LABEL)
    n = notes.select(F.col(KEY).alias("_n_key"), TEXT)
    joined = c.join(o, F.col(f"c.{KEY}").eqNullSafe(F.col("_o_key")), "inner")
    joined = joined.join(n, F.col(f"c.{KEY}").eqNullSafe(F.col("_n_key")), "left")
    return joined.select(*[F.col(f"c.{x}") if x != LABEL and x != TEXT else F.col(x)
                           for x in COHORT_COLUMNS])


def labelled_cohort(cohort: DataFrame, outcomes: DataFrame, notes: DataFrame) -> DataFrame:
    """One labelled row per cohort patient with an outcome, or CheckFailed.

    Checks in order: required columns, unique ids per input, then after the
    joins a non-empty result, unique ids, no missing note, no missing outcome.
    """
    inputs = {"cohort": cohort, "outcomes": outcomes, "notes": notes}
    for name, df in inputs.items():
        checks.require_columns(df, REQUIRED[name], name)
    for name, df in inputs.items():
        checks.require_unique(df, KEY, name)
    joined = _join(cohort, outcomes, notes)
    stats = joined.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(TEXT).isNull()).alias("_no_note"),
        F.count_if(F.col(LABEL).isNull()).alias("_no_label"),
    ).agg(
        F.count(F.lit(1)).alias("ids"), F.max("_rows").alias("max_rows"),
        F.sum("_no_note").alias("no_note"), F.sum("_no_label").alias("no_label"),
    ).collect()[0]
    if not stats["ids"]:
        raise checks.CheckFailed("empty_join: cohort joined to outcomes has no rows")
    if stats["max_rows"] > 1:
        raise checks.CheckFailed("duplicate_id: a patient_id occurs twice after the joins")
    if stats["no_note"]:
        raise checks.CheckFailed("missing_note: a labelled patient has no note_text")
    if stats["no_label"]:
        raise checks.CheckFailed("missing_outcome: a labelled patient has no readmit_30d")
    return joined


def require_numeric_features(df: DataFrame, features=NUMERIC_FEATURES) -> None:
    """Fail before fitting when a model feature is missing on any row."""
    cond = F.lit(False)
    for f in features:
        cond = cond | F.col(f).isNull()
    if not df.filter(cond).isEmpty():
        raise checks.CheckFailed("missing_feature: a labelled patient has a NULL model feature")


def _finding(check: str, table: str, patient=None, detail=None) -> list:
    """The columns of one finding: check, table_name, patient_id, detail."""
    return [F.lit(check).alias("check"), F.lit(table).alias("table_name"),
            (F.lit(None) if patient is None else F.col(patient)).cast("long").alias("patient_id"),
            (F.lit(None) if detail is None else detail).cast("string").alias("detail")]


def cohort_violations(cohort: DataFrame, outcomes: DataFrame, notes: DataFrame) -> DataFrame:
    """Every finding of the cohort checks as a row (check, table_name, patient_id, detail).

    If an input lacks a column, only the checks that need this column are left out.
    """
    inputs = {"cohort": cohort, "outcomes": outcomes, "notes": notes}
    missing = {name: checks.missing_columns(df, REQUIRED[name]) for name, df in inputs.items()}
    static = [("missing_columns", name, None, ",".join(columns)) for name, columns in missing.items() if columns]
    parts = [cohort.sparkSession.createDataFrame(static, "check string, table_name string, patient_id bigint, detail string")]
    parts += [checks.duplicate_keys(df, KEY).select(_finding("duplicate_id", name, KEY))
              for name, df in inputs.items() if KEY not in missing[name]]
    if KEY not in missing["cohort"] + missing["outcomes"]:
        has_notes = KEY not in missing["notes"]
        # Absent columns are NULL in the join, and no check below looks at them.
        whole = {name: df.withColumns({c: F.lit(None) for c in missing[name] if c != KEY}) for name, df in inputs.items()}
        joined = _join(whole["cohort"], whole["outcomes"], whole["notes"] if has_notes else whole["outcomes"].select(KEY, F.lit("").alias(TEXT)).limit(0))
        parts.append(joined.agg(F.count(F.lit(1)).alias("n")).where("n = 0").select(_finding("empty_join", "joined")))
        if has_notes and TEXT not in missing["notes"]:
            parts.append(joined.where(F.col(TEXT).isNull()).select(_finding("missing_note", "joined", KEY)))
        if LABEL not in missing["outcomes"]:
            parts.append(joined.where(F.col(LABEL).isNull()).select(_finding("missing_outcome", "joined", KEY)))
        absent = [F.when(F.col(f).isNull(), F.lit(f)) for f in sorted(NUMERIC_FEATURES) if f not in missing["cohort"]]
        if absent:
            names = joined.select(KEY, F.array_compact(F.array(*absent)).alias("names")).where(F.size("names") > 0)
            parts.append(names.select(_finding("missing_feature", "joined", KEY, F.array_join("names", ","))))
    return reduce(DataFrame.unionByName, parts)
