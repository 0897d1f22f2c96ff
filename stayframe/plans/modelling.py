"""The length-of-stay regression study: target, design, fits and diagnostics.

By default log(1 + LOS) is regressed on age, sex and the three organism flags with
a constant, errors clustered by patient; a Study names other columns. Functions that
take target rows work on any feature table, the jobs at the end build it from a folder
of raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.scalars import log1p_transform
from stayframe.operators import checks, diagnostics, influence, linear, screening, splits
from stayframe.operators import profile as profile_ops
from stayframe.plans import build, features
from stayframe.sources import csv_io, store

FEATURES = ("age", "sex", "has_ecoli", "has_staph_aureus", "has_flu")
TARGET = "log_los"
GROUP = "subject_id"
DEFAULT_FOLDS = 5
KEY = "hadm_id"


@dataclass(frozen=True)
class Study:
    """The columns of a regression: predictors, target and the group that errors are clustered by."""

    features: Sequence[str] = FEATURES
    target: str = TARGET
    group: str = GROUP

    @property
    def terms(self) -> tuple[str, ...]:
        return (linear.CONST, *self.features)


DEFAULT_STUDY = Study()


def prepare_target(feats: DataFrame, los: str = "length_of_stay_days", target: str = TARGET) -> DataFrame:
    """Drop rows with missing, NaN or negative LOS and add target = ln(1 + LOS)."""
    x = F.col(los)
    return feats.filter(x.isNotNull() & ~F.isnan(x) & (x >= 0)).withColumn(target, log1p_transform(x))


def los_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_target(features.episode_features(spark, data_dir))


def complete_cases_from_target(target_rows: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    return linear.complete_cases(target_rows, [*study.features, study.target, study.group])


def regression_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_cases_from_target(los_target(spark, data_dir))


def design_from_target(target_rows: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The design X (const first), y, the group and the stay id, for complete rows only."""
    needed = [*study.features, study.target, study.group]
    ids = list(dict.fromkeys([study.group, KEY]))
    complete = target_rows.where(linear.is_complete(target_rows, needed))
    return complete.select(*linear.design_columns(study.features),
                           F.col(study.target).cast("double").alias(study.target), *ids)


def fit_from_target(target_rows: DataFrame, study: Study = DEFAULT_STUDY) -> linear.ClusteredFit:
    design = design_from_target(target_rows, study).persist()
    try:
        return linear.fit_clustered_ols(design, study.terms, study.target, study.group)
    finally:
        design.unpersist()


def _target_and_fit(spark: SparkSession, data_dir: str):
    target_rows = los_target(spark, data_dir)
    return target_rows, fit_from_target(target_rows)


def covariance_frame(spark: SparkSession, fit: linear.ClusteredFit) -> DataFrame:
    rows = [(ti, tj, float(fit.cov[i, j])) for i, ti in enumerate(fit.terms)
            for j, tj in enumerate(fit.terms)]
    return spark.createDataFrame(rows, "term_i string, term_j string, cov double")


def coef_frame(spark: SparkSession, fit: linear.ClusteredFit) -> DataFrame:
    return spark.createDataFrame(
        linear.coefficient_rows(fit),
        "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double",
    )


def fit_stats_frame(spark: SparkSession, fit: linear.ClusteredFit) -> DataFrame:
    s = linear.fit_statistics(fit)
    return spark.createDataFrame(
        [(s["n"], s["n_groups"], s["rank"], s["df_model"], s["df_resid"], s["r2"], s["adj_r2"],
          s["llf"], s["aic"], s["bic"])],
        "n bigint, n_groups bigint, rank int, df_model int, df_resid bigint, r2 double, "
        "adj_r2 double, llf double, aic double, bic double",
    )


def wald_frame(spark: SparkSession, fit: linear.ClusteredFit) -> DataFrame:
    w = diagnostics.wald_test(fit.beta, fit.cov, list(range(1, len(fit.terms))), fit.n_groups - 1)
    return spark.createDataFrame([(w["f_stat"], w["df_num"], w["df_denom"], w["p_value"])],
                                 "f_stat double, df_num int, df_denom bigint, p_value double")


def predictions_from_target(target_rows: DataFrame, fit: linear.ClusteredFit,
                            study: Study = DEFAULT_STUDY) -> DataFrame:
    """Stay id, group, target, fitted and residual for every complete row."""
    fitted = linear.prediction(fit.beta, fit.terms)
    return design_from_target(target_rows, study).select(
        *dict.fromkeys([KEY, study.group, study.target]), fitted.alias("fitted"),
        (F.col(study.target) - fitted).alias("residual"),
    )


def normality_frame(spark: SparkSession, target_rows: DataFrame, fit: linear.ClusteredFit,
                    study: Study = DEFAULT_STUDY) -> DataFrame:
    preds = predictions_from_target(target_rows, fit, study)
    r = diagnostics.normality(diagnostics.central_moments(preds, "residual"))
    return spark.createDataFrame(
        [(r["skew"], r["kurtosis"], r["jarque_bera"], r["jb_p"], r["omnibus"], r["omnibus_p"])],
        "skew double, kurtosis double, jarque_bera double, jb_p double, omnibus double, omnibus_p double",
    )


def durbin_watson_frame(spark: SparkSession, target_rows: DataFrame, fit: linear.ClusteredFit,
                        study: Study = DEFAULT_STUDY) -> DataFrame:
    """Residuals in the order of stay id, target and the first two features."""
    order = list(dict.fromkeys([KEY, study.target, *study.features[:2]]))
    resid = design_from_target(target_rows, study).select(
        *order, (F.col(study.target) - linear.prediction(fit.beta, fit.terms)).alias("_e"))
    d = diagnostics.durbin_watson(resid, order, "_e")
    return spark.createDataFrame([(d["dw"], d["n"])], "dw double, n bigint")


def condition_frame(spark: SparkSession, fit: linear.ClusteredFit) -> DataFrame:
    c = diagnostics.condition_number(fit.xtx)
    return spark.createDataFrame([(c["condition_number"], c["min_eigenvalue"], c["max_eigenvalue"])],
                                 "condition_number double, min_eigenvalue double, max_eigenvalue double")


def folds_from_target(target_rows: DataFrame, k: int = DEFAULT_FOLDS, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Greedy folds of the groups; the complete rows are computed once for all steps."""
    complete = complete_cases_from_target(target_rows, study).select(study.group).persist()
    return splits.group_folds(complete, study.group, k)


def cross_validate(target_rows: DataFrame, k: int = DEFAULT_FOLDS, study: Study = DEFAULT_STUDY):
    """Grouped k-fold CV of plain OLS. Returns (per-fold rows, out-of-fold predictions).

    Per-fold moments come from one grouped aggregation; each training fit uses
    those of all other folds, so the data is read twice whatever k is.
    """
    spark = target_rows.sparkSession
    rows = design_from_target(target_rows, study).persist()
    folds = splits.group_folds(rows.select(study.group), study.group, k).select(study.group, "fold")
    design = rows.join(folds, study.group).persist()
    per_fold = linear.grouped_cross_moments(design, study.terms, study.target, "fold")
    rows.unpersist()
    betas = []
    for f in sorted(per_fold):
        train = reduce(add, (m for other, m in per_fold.items() if other != f))
        betas.append((int(f), int(train.n), [float(b) for b in linear.solve(train).beta]))
    coef = spark.createDataFrame(betas, "fold int, n_train bigint, beta array<double>")
    pred = F.lit(0.0)
    for i, t in enumerate(study.terms):
        pred = pred + F.col(t) * F.element_at("beta", i + 1)
    # k coefficient rows, one per fold.
    oof = design.join(F.broadcast(coef), "fold").select(
        *dict.fromkeys([KEY, study.group]), "fold", F.col(study.target).alias("log_los"), pred.alias("prediction"), "n_train"
    )
    err = F.col("log_los") - F.col("prediction")
    scores = oof.groupBy("fold", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("log_los").alias("_var"),
    )
    sst = F.col("_var") * F.col("n_test")
    r2 = (F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst)
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    per_fold_rows = scores.select(
        F.col("fold").cast("int"), F.col("n_train").cast("long"), F.col("n_test").cast("long"),
        r2.alias("r2"), F.sqrt(F.col("_sse") / F.col("n_test")).alias("rmse"),
    )
    return per_fold_rows, oof.drop("n_train"), design


def cv_summary_from_folds(per_fold: DataFrame) -> DataFrame:
    return per_fold.agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"),
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"),
    )


# Jobs over a folder of raw tables.

def los_clustered_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _target_and_fit(spark, data_dir)
    return covariance_frame(spark, fit)


def los_coef_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _target_and_fit(spark, data_dir)
    return coef_frame(spark, fit)


def los_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _target_and_fit(spark, data_dir)
    return fit_stats_frame(spark, fit)


def los_wald_test(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _target_and_fit(spark, data_dir)
    return wald_frame(spark, fit)


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    target_rows, fit = _target_and_fit(spark, data_dir)
    return normality_frame(spark, target_rows, fit)


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    target_rows, fit = _target_and_fit(spark, data_dir)
    return durbin_watson_frame(spark, target_rows, fit)


def condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _target_and_fit(spark, data_dir)
    return condition_frame(spark, fit)


def los_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    target_rows, fit = _target_and_fit(spark, data_dir)
    return predictions_from_target(target_rows, fit)


def group_folds(spark: SparkSession, data_dir: str, k: int = DEFAULT_FOLDS) -> DataFrame:
    return folds_from_target(los_target(spark, data_dir), k)


def group_kfold_cv(spark: SparkSession, data_dir: str, k: int = DEFAULT_FOLDS) -> DataFrame:
    per_fold, _, _ = cross_validate(los_target(spark, data_dir), k)
    return per_fold


def cv_summary(spark: SparkSession, data_dir: str, k: int = DEFAULT_FOLDS) -> DataFrame:
    per_fold, _, _ = cross_validate(los_target(spark, data_dir), k)
    return cv_summary_from_folds(per_fold)


def oof_los_predictions(spark: SparkSession, data_dir: str, k: int = DEFAULT_FOLDS) -> DataFrame:
    _, oof, _ = cross_validate(los_target(spark, data_dir), k)
    return oof


def organism_los_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each organism label found during a stay goes with its length, adjusted for age and sex."""
    carriers = features.stay_event_matches(spark, data_dir).select(KEY, "org_name_l").distinct()
    return screening.flag_screen(los_target(spark, data_dir), carriers, ["age", "sex"], TARGET, GROUP, KEY, "org_name_l")


def los_patient_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the length-of-stay regression would be without each patient."""
    design = design_from_target(los_target(spark, data_dir))
    return influence.group_influence(design, DEFAULT_STUDY.terms, TARGET, GROUP)


#: The stored reports of a study, with the column that names the rows of each, if it has several.
STUDY_REPORTS = {
    "los_profile": "column_name", "los_fit_stats": None, "los_wald_test": None, "residual_normality": None,
    "durbin_watson": None, "condition_number": None, "group_kfold_cv": "fold", "cv_summary": None,
}


def run_los_study(feats: DataFrame, store_root: str, folds: int = 0, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Study a feature table: returns the coefficients and stores every report under store_root.

    The tables are `los_coef_table` and those of STUDY_REPORTS; the last two only when folds > 1.
    """
    spark = feats.sparkSession
    target_rows = prepare_target(feats).persist()
    checks.require_columns(target_rows, [*study.features, study.target, study.group], "features")
    fit = fit_from_target(target_rows, study)
    reports = {
        "los_coef_table": coef_frame(spark, fit),
        "los_profile": profile_ops.describe_tail(target_rows, ["length_of_stay_days", TARGET]),
        "los_fit_stats": fit_stats_frame(spark, fit),
        "los_wald_test": wald_frame(spark, fit),
        "residual_normality": normality_frame(spark, target_rows, fit, study),
        "durbin_watson": durbin_watson_frame(spark, target_rows, fit, study),
        "condition_number": condition_frame(spark, fit),
    }
    if folds > 1:
        per_fold, _, design = cross_validate(target_rows, folds, study)
        store.write_table(per_fold, store_root, "group_kfold_cv")
        design.unpersist()
        reports["cv_summary"] = cv_summary_from_folds(store.read_table(spark, store_root, "group_kfold_cv"))
    for name, report in reports.items():
        store.write_table(report, store_root, name)
    target_rows.unpersist()
    return store.read_table(spark, store_root, "los_coef_table")


def los_study(spark: SparkSession, data_dir: str, folds: int = 0, store_root: str | None = None) -> DataFrame:
    """Build the feature table into a store, read it back and run the study."""
    root = store_root or f"{store.work_root(spark, 'los_study')}/store"
    build.build(spark, build.raw_tables(spark, data_dir), root)
    return run_los_study(store.read_table(spark, root, build.FEATURE_TABLE), root, folds)


def los_study_reports(spark: SparkSession, data_dir: str, folds: int = DEFAULT_FOLDS,
                      store_root: str | None = None) -> DataFrame:
    """Run the study and read its stored reports back, one row for each figure."""
    root = store_root or f"{store.work_root(spark, 'los_study')}/store"
    los_study(spark, data_dir, folds, root)
    out = None
    for name, item in STUDY_REPORTS.items():
        report = store.read_table(spark, root, name)
        figures = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value"))
                   for c in report.columns if c != item]
        long = report.select(F.lit(name).alias("report"), (F.col(item).cast("string") if item else F.lit("")).alias("item"),
                             F.explode(F.array(*figures)).alias("f")).select("report", "item", "f.figure", "f.value")
        out = long if out is None else out.unionByName(long)
    return out


FEATURE_FILE_SCHEMA = (
    "hadm_id bigint, subject_id bigint, race string, sex int, age bigint, n_micro_events bigint, "
    "has_ecoli int, has_staph_aureus int, has_flu int, length_of_stay_days double")


def study_feature_file(spark: SparkSession, path: str, study: Study = DEFAULT_STUDY, folds: int = 0,
                       store_root: str | None = None, schema: str = FEATURE_FILE_SCHEMA) -> DataFrame:
    """Run the study on a headed CSV feature file with the caller's predictors, target and group."""
    root = store_root or f"{store.work_root(spark, 'feature_file_study')}/store"
    return run_los_study(csv_io.read_csv_typed(spark, path, schema), root, folds, study)
