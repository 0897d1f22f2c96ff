"""The whole build and its companions: raw tables to staged tables, the feature
table, sanity figures and exports; stage-by-stage reruns; user SQL steps; CSV
round trips and resumable ingest of raw culture lines.

Stored tables live under a store root as versioned folders (see
`stayframe.sources.store`); a rerun writes new versions and readers see the
newest, so every table is replaced without deleting anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.operators import episodes, profile, refresh, staging
from stayframe.sources import csv_io, ingest, snapshots, store
from stayframe.sources.tables import RAW_TABLES, read_raw, read_table

STAGED_TABLES = {
    "stg_admissions": ("raw_admissions", staging.stage_admissions),
    "stg_patients": ("raw_patients", staging.stage_patients),
    "stg_micro_events": ("raw_micro_events", staging.stage_micro_events),
    "stg_omr": ("raw_omr", staging.stage_observations),
}
FEATURE_TABLE = "feat_admission_micro_los"
REJECTS_TABLE = "rejected_admissions"
STAGES = ("stage", "features", "sanity")


@dataclass
class BuildResult:
    """The stored feature table and the reports computed beside it."""

    features: DataFrame
    sanity: DataFrame
    exports: dict = field(default_factory=dict)


def load_raw(raw: Mapping[str, DataFrame], store_root: str) -> None:
    """Store the four raw tables as all-text tables (raw_admissions, ...)."""
    for name in RAW_TABLES:
        store.write_table(raw[name], store_root, f"raw_{name}")


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}


def run_stage(spark: SparkSession, store_root: str) -> None:
    """Rebuild the four staged tables from the stored raw tables, and the table of rejected stays."""
    for table, (raw, stage) in STAGED_TABLES.items():
        store.write_table(stage(store.read_table(spark, store_root, raw)), store_root, table)
    store.write_table(staging.admission_rejects(store.read_table(spark, store_root, "raw_admissions")),
                      store_root, REJECTS_TABLE)


def run_sanity(spark: SparkSession, store_root: str) -> DataFrame:
    """Store the sanity figures of the stored feature table and return them."""
    figures = profile.sanity_report(store.read_table(spark, store_root, FEATURE_TABLE))
    store.write_table(figures, store_root, "sanity_report")
    return store.read_table(spark, store_root, "sanity_report")


def run_features(spark: SparkSession, store_root: str) -> None:
    """Rebuild the feature table from the stored staged tables."""
    feats = episodes.episode_features(
        store.read_table(spark, store_root, "stg_admissions"),
        store.read_table(spark, store_root, "stg_patients"),
        store.read_table(spark, store_root, "stg_micro_events"),
    )
    store.write_table(feats, store_root, FEATURE_TABLE)


def build(spark: SparkSession, raw: Mapping[str, DataFrame], store_root: str, parquet_path: str | None = None,
          csv_path: str | None = None) -> BuildResult:
    """Raw tables -> staged tables -> feature table -> sanity figures -> exports."""
    load_raw(raw, store_root)
    run_stage(spark, store_root)
    run_features(spark, store_root)
    feats = store.read_table(spark, store_root, FEATURE_TABLE)
    sanity = run_sanity(spark, store_root)
    exports = {}
    if parquet_path:
        feats.write.mode("errorifexists").parquet(parquet_path)
        exports["parquet"] = parquet_path
    if csv_path:
        csv_io.write_csv(feats, csv_path)
        exports["csv"] = csv_path
    return BuildResult(feats, sanity, exports)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build into a fresh store under the shared checkpoint folder,
    with both exports; returns the stored feature table."""
    root = store.work_root(spark, "build")
    result = build(spark, raw_tables(spark, data_dir), f"{root}/store", f"{root}/export/features_parquet",
                   f"{root}/export/features_csv")
    return result.features


def build_from_csv(spark: SparkSession, paths: Mapping[str, str], store_root: str,
                   parquet_path: str | None = None, csv_path: str | None = None, multi_line: bool = True) -> BuildResult:
    """The whole build from headed CSV files: `paths` gives one for each raw table.

    Columns are found by their header names; every field stays text. If no field has a line
    break, multi_line=False lets several tasks read one large file.
    """
    raw = {name: csv_io.read_csv_text(spark, paths[name], multi_line=multi_line) for name in RAW_TABLES}
    return build(spark, raw, store_root, parquet_path, csv_path)


def admission_rejects(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage stay records and store the rejected ones, with their reasons, beside the staged table."""
    root = store_root or f"{store.work_root(spark, 'staging')}/store"
    raw = read_raw(spark, data_dir, "admissions")
    store.write_table(staging.stage_admissions(raw), root, "stg_admissions")
    store.write_table(staging.admission_rejects(raw), root, REJECTS_TABLE)
    return store.read_table(spark, root, REJECTS_TABLE)


@dataclass
class DebugRun:
    counts: DataFrame
    top_organisms: DataFrame
    sanity: DataFrame


def stage_debug(spark: SparkSession, store_root: str, stages: Sequence[str] | None = None,
                k: int = 20) -> DebugRun:
    """Rerun the chosen stages ('stage', 'features', 'sanity'; all by default, in
    that order) on stored tables and report counts, top organisms and sanity."""
    chosen = [s for s in STAGES if s in (stages or STAGES)]
    unknown = set(stages or ()) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    if "stage" in chosen:
        run_stage(spark, store_root)
    if "features" in chosen:
        run_features(spark, store_root)
    sanity = run_sanity(spark, store_root)
    tables = [(t, store.read_table(spark, store_root, t)) for t in (*STAGED_TABLES, FEATURE_TABLE)]
    store.write_table(profile.top_labels(dict(tables)["stg_micro_events"], "org_name_l", k),
                      store_root, "top_organisms")
    return DebugRun(profile.table_shapes(tables), store.read_table(spark, store_root, "top_organisms"), sanity)


def stage_debug_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store, then rerun every stage on it and return the table counts."""
    root = f"{store.work_root(spark, 'debug')}/store"
    load_raw(raw_tables(spark, data_dir), root)
    return stage_debug(spark, root).counts


def run_sql_steps(spark: SparkSession, tables: dict[str, DataFrame],
                  steps: Sequence[tuple[str, str]]) -> list[tuple[str, DataFrame]]:
    """Register tables as views, run named Spark SQL statements in order; each
    result is also registered under its name for later steps."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    out = []
    for name, sql in steps:
        result = spark.sql(sql)
        result.createOrReplaceTempView(name)
        out.append((name, result))
    return out


# A user script over the raw tables: per-table row counts, the staged culture
# labels, and how many of them carry each organism keyword.
EXAMPLE_SQL_STEPS = (
    ("raw_counts", """
        SELECT 'admissions' AS table_name, COUNT(*) AS n_rows FROM admissions
        UNION ALL SELECT 'patients', COUNT(*) FROM patients
        UNION ALL SELECT 'micro_events', COUNT(*) FROM micro_events
        UNION ALL SELECT 'omr', COUNT(*) FROM omr"""),
    ("culture_labels", """
        SELECT lower(trim(org_name)) AS org_name_l, COUNT(*) AS n
        FROM micro_events
        WHERE lower(trim(org_name)) NOT IN ('', 'cancelled')
        GROUP BY lower(trim(org_name))"""),
    ("keyword_hits", """
        SELECT SUM(CASE WHEN org_name_l LIKE '%coli%' THEN n ELSE 0 END) AS coli_lines,
               SUM(CASE WHEN org_name_l LIKE '%aureus%' THEN n ELSE 0 END) AS aureus_lines,
               SUM(CASE WHEN org_name_l LIKE '%flu%' THEN n ELSE 0 END) AS flu_lines
        FROM culture_labels"""),
)


def sql_script_steps(spark: SparkSession, data_dir: str,
                     steps: Sequence[tuple[str, str]] = EXAMPLE_SQL_STEPS) -> DataFrame:
    """Run SQL steps over the raw tables; rows of every result labelled by step,
    each row as a JSON object (results of different shapes in one table)."""
    results = run_sql_steps(spark, raw_tables(spark, data_dir), steps)
    out = None
    for i, (name, df) in enumerate(results, start=1):
        labelled = df.select(F.lit(i).alias("step"), F.lit(name).alias("name"),
                             F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))
        out = labelled if out is None else out.unionByName(labelled)
    return out


def raw_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw culture lines as a headed CSV folder and read them back as text."""
    source = read_raw(spark, data_dir, "micro_events")
    path = f"{store.work_root(spark, 'csv')}/micro_events_csv"
    csv_io.write_csv(source, path)
    return csv_io.read_csv_text(spark, path, source.columns)


def typed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write notes as headed CSV and read them back with declared types."""
    notes = read_table(spark, data_dir, "notes")
    path = f"{store.work_root(spark, 'csv')}/notes_csv"
    csv_io.write_csv(notes, path)
    return csv_io.read_csv_typed(spark, path, "patient_id bigint, note_text string")


def raw_ingest_append(spark: SparkSession, data_dir: str, stop_after: int | None = 2) -> DataFrame:
    """Append culture lines in store-date batches; when `stop_after` is given the
    first run stops after that many commits and a second run resumes."""
    source = read_raw(spark, data_dir, "micro_events")
    target = f"{store.work_root(spark, 'ingest')}/micro_events"
    if stop_after is not None:
        ingest.append_batches(spark, source, target, max_commits=stop_after)
    ingest.append_batches(spark, source, target)
    return ingest.read_appended(spark, target, source.columns)


# Store-time cutoff of the example refresh: lines stored before it form the
# existing table, lines stored at or after it are merged in.
REFRESH_CUTOFF = "2155-01-01 00:00:00"


def load_features(feats: DataFrame, root: str) -> None:
    """Begin a feature table that refresh_features keeps current, unless it was begun before."""
    snapshots.merge(feats, root, FEATURE_TABLE, snapshots.hashed_parts("hadm_id"), "stays")


def refresh_features(spark: SparkSession, root: str, stays: DataFrame, patients: DataFrame,
                     new_lines: DataFrame) -> DataFrame:
    """Merge newly stored raw culture lines into the stored feature table and return it.

    Only parts with stays that the lines fall in are rewritten. The same lines merged again
    change nothing.
    """
    delta = episodes.stay_event_stats(stays, patients, staging.stage_micro_events(new_lines))
    snapshots.merge(delta, root, FEATURE_TABLE, snapshots.hashed_parts("hadm_id"), f"lines {snapshots.fingerprint(new_lines)}", combine=refresh.with_new_events)
    return snapshots.read(spark, root, FEATURE_TABLE)


def feature_refresh_upsert(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Build the feature table from lines stored before `cutoff`, then bring it
    up to date with the later lines, rewriting only the touched stays."""
    root = f"{store.work_root(spark, 'refresh')}/store"
    lines = read_raw(spark, data_dir, "micro_events")
    stays = staging.stage_admissions(read_raw(spark, data_dir, "admissions"))
    patients = staging.stage_patients(read_raw(spark, data_dir, "patients"))
    before = lines.filter(F.col("storetime") < F.lit(cutoff))
    after = lines.filter(F.col("storetime") >= F.lit(cutoff))
    load_features(episodes.episode_features(stays, patients, staging.stage_micro_events(before)), root)
    return refresh_features(spark, root, stays, patients, after)
