"""The 30-day readmission study: labelled cohort, splits, ROC analysis, TF-IDF
note features and penalised logistic classifiers.

Classifier jobs store their split, the scores of the held-out patients and the ROC
curves as tables, and return one summary row per model. All models are fitted on all
patients of the training part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.operators import cohort as cohort_ops
from stayframe.operators import logistic, metrics, penalties, splits, text
from stayframe.operators.cohort import KEY, LABEL, NUMERIC_FEATURES, TEXT
from stayframe.sources import store
from stayframe.sources.tables import read_table

TEST_SIZE = 0.25
SEED = 7
SCORE_FEATURES = ("age", "comorbidity_count", "prior_admits", "los_days")


def _inputs(spark: SparkSession, data_dir: str):
    return tuple(read_table(spark, data_dir, t) for t in ("cohort", "outcomes", "notes"))


def labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.labelled_cohort(*_inputs(spark, data_dir))


def cohort_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.cohort_violations(*_inputs(spark, data_dir))


def split_cohort(labelled: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    return splits.stratified_split(labelled, KEY, LABEL, test_size, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_cohort(labelled_cohort(spark, data_dir)).select(KEY, LABEL, "split")


def roc_auc_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_cohort(spark, data_dir)
    long = lab.select(LABEL, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("score"))
        for f in SCORE_FEATURES
    ])).alias("_s")).select("_s.feature", "_s.score", LABEL)
    return metrics.roc_auc(long, "score", LABEL, by=["feature"])


def roc_curve_los_days(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_cohort(spark, data_dir)
    return metrics.roc_curve(lab.filter(F.col("los_days").isNotNull()), "los_days", LABEL)


def _numeric_fit(rows: DataFrame):
    cohort_ops.require_numeric_features(rows)
    return logistic.fit(logistic.assemble(rows, NUMERIC_FEATURES), LABEL)


def readmit_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _numeric_fit(labelled_cohort(spark, data_dir))
    rows = [("intercept", float(model.intercept))] + [
        (f, float(w)) for f, w in zip(NUMERIC_FEATURES, model.coefficients)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def readmit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_cohort(spark, data_dir)
    model = _numeric_fit(lab)
    score = logistic.linear_score(model.intercept, model.coefficients, NUMERIC_FEATURES)
    return lab.select(KEY, LABEL, score.alias("score"))


def _vectorizer(train: DataFrame):
    """TF-IDF stages and terms fitted on the notes of `train`."""
    vocab = text.term_weights(text.term_counts(train, KEY, TEXT), train.count())
    return text.vectorizer_stages(vocab, "_terms", "tfidf")


def _features(rows: DataFrame, model: str, stages: Sequence) -> DataFrame:
    """Adds the feature vector of one of the MODELS."""
    if model == "structured":
        return logistic.assemble(rows, NUMERIC_FEATURES)
    vectors = text.tfidf_vectors(rows, stages, TEXT, "tfidf")
    return logistic.assemble(vectors, ["tfidf", *NUMERIC_FEATURES] if model == "combined" else ["tfidf"])


MODELS = ("structured", "text", "combined")


def holdout_study(spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS, seed: int = SEED,
                  store_root: str | None = None) -> str:
    """Fit models on the training part of one stratified split and score the other part.

    Stores the tables `split`, `test_scores` (model, patient_id, readmit_30d, score) and
    `roc_curve` (model, threshold, fpr, tpr) under store_root, by default a fresh folder
    in the shared checkpoint folder, and returns that root.
    """
    root = store_root or f"{store.work_root(spark, 'classifiers')}/store"
    labelled = labelled_cohort(spark, data_dir)
    if set(models) != {"text"}:
        cohort_ops.require_numeric_features(labelled)
    store.write_table(split_cohort(labelled, seed=seed), root, "split")
    rows = store.read_table(spark, root, "split")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    stages = ()
    if set(models) != {"structured"}:
        stages, _ = _vectorizer(train)
    parts = []
    for model in models:
        fitted = logistic.fit(_features(train, model, stages), LABEL)
        scored = logistic.positive_probability(fitted, _features(test, model, stages), [KEY, LABEL])
        parts.append(scored.select(F.lit(model).alias("model"), KEY, LABEL, "score"))
    store.write_table(_union(parts), root, "test_scores")
    scores = store.read_table(spark, root, "test_scores")
    store.write_table(_union([
        metrics.roc_curve(scores.where(F.col("model") == model), "score", LABEL)
        .select(F.lit(model).alias("model"), "threshold", "fpr", "tpr") for model in models]), root, "roc_curve")
    return root


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per model of a stored study: sizes and the exact ROC-AUC of its test scores."""
    n_train = store.read_table(spark, root, "split").where("split = 'train'").count()
    auc = metrics.roc_auc(store.read_table(spark, root, "test_scores"), "score", LABEL, by=["model"])
    return auc.select("model", F.lit(n_train).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"),
                      F.col("positives").cast("long").alias("test_positives"), "auc")


def structured_classifier(spark: SparkSession, data_dir: str, seed: int = SEED,
                          store_root: str | None = None) -> DataFrame:
    return _summary(spark, holdout_study(spark, data_dir, ["structured"], seed, store_root))


def text_classifier(spark: SparkSession, data_dir: str, seed: int = SEED,
                    store_root: str | None = None) -> DataFrame:
    return _summary(spark, holdout_study(spark, data_dir, ["text"], seed, store_root))


def combined_classifier(spark: SparkSession, data_dir: str, seed: int = SEED,
                        store_root: str | None = None) -> DataFrame:
    return _summary(spark, holdout_study(spark, data_dir, ["combined"], seed, store_root))


def classifier_comparison(spark: SparkSession, data_dir: str, seed: int = SEED,
                          store_root: str | None = None) -> DataFrame:
    """The three models on one shared split."""
    return _summary(spark, holdout_study(spark, data_dir, MODELS, seed, store_root)).drop("n_train")


def classifier_holdout_scores(spark: SparkSession, data_dir: str, seed: int = 11,
                              store_root: str | None = None) -> DataFrame:
    """Every held-out patient's score by each of the three models, for a chosen split."""
    return store.read_table(spark, holdout_study(spark, data_dir, MODELS, seed, store_root), "test_scores")


def save_combined_model(labelled: DataFrame, store_root: str) -> None:
    """Fit the combined model on labelled patients and store it as table `combined_model`.

    One row per term (with its idf), numeric column and the intercept, each with its coefficient.
    """
    cohort_ops.require_numeric_features(labelled)
    stages, terms = _vectorizer(labelled)
    model = logistic.fit(_features(labelled, "combined", stages), LABEL)
    idf = stages[1].getScalingVec().toArray().tolist()
    weights = model.coefficients.tolist()
    rows = [("term", t, i, w) for t, i, w in zip(terms, idf, weights)]
    rows += [("numeric", f, None, w) for f, w in zip(NUMERIC_FEATURES, weights[len(terms):])]
    rows.append(("intercept", "", None, model.intercept))
    store.write_table(labelled.sparkSession.createDataFrame(
        rows, "block string, feature string, idf double, coefficient double"), store_root, "combined_model")


def score_with_saved_model(rows: DataFrame, store_root: str) -> DataFrame:
    """(patient_id, score) of complete cohort rows by the model that save_combined_model stored."""
    saved = store.read_table(rows.sparkSession, store_root, "combined_model").collect()
    terms = sorted((r["feature"], r["idf"], r["coefficient"]) for r in saved if r["block"] == "term")
    other = {r["feature"]: r["coefficient"] for r in saved if r["block"] != "term"}
    stages = text.stages_from_terms([t for t, _, _ in terms], [i for _, i, _ in terms], "_terms", "tfidf")
    model = logistic.LogisticModel(
        other[""], np.array([w for _, _, w in terms] + [other[f] for f in NUMERIC_FEATURES]))
    return logistic.positive_probability(model, _features(rows, "combined", stages), [KEY])


def score_new_patients(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Readmission probability of every cohort patient without an outcome yet.

    The combined model is fitted on all labelled patients, stored, and read back to score.
    `missing` lists the predictors that a patient lacks; such a patient has no score.
    """
    root = store_root or f"{store.work_root(spark, 'scoring')}/store"
    cohort, outcomes, notes = _inputs(spark, data_dir)
    save_combined_model(cohort_ops.labelled_cohort(cohort, outcomes, notes), root)
    new = cohort_ops.coded(cohort).join(outcomes, KEY, "left_anti").join(notes.select(KEY, TEXT), KEY, "left")
    lacks = [F.when(F.col(c).isNull() | F.isnan(F.col(c).try_cast("double")) if c != TEXT else F.col(c).isNull(),
                    F.lit(c)) for c in sorted([*NUMERIC_FEATURES, TEXT])]
    new = new.withColumn("missing", F.nullif(F.concat_ws(",", *lacks), F.lit("")))
    complete = new.where("missing IS NULL")
    scored = score_with_saved_model(complete, root).select(KEY, F.lit(None).cast("string").alias("missing"), "score")
    return scored.unionByName(new.where("missing IS NOT NULL").select(
        KEY, "missing", F.lit(None).cast("double").alias("score")))


def readmit_calibration(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Reliability of the structured model's hold-out scores: per score bin, the
    mean predicted probability against the observed readmission rate, with the
    bin's Brier-score contribution."""
    scores = store.read_table(spark, holdout_study(spark, data_dir, ["structured"]), "test_scores")
    return metrics.calibration_bins(scores, "score", LABEL, n_bins)


# Penalties compared by readmit_penalty_selection: (name, elastic-net mixing).
PENALTIES = (("ridge", 0.0), ("elastic_net", 0.5), ("lasso", 1.0))
PENALTY_STRENGTHS = (1e-4, 1e-3, 1e-2, 1e-1)


def readmit_penalty_selection(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated ROC-AUC of ridge, lasso and elastic-net penalties on the
    structured model's training rows; the best setting is flagged."""
    split_rows = split_cohort(labelled_cohort(spark, data_dir))
    cohort_ops.require_numeric_features(split_rows)
    train = split_rows.filter(F.col("split") == "train").select(
        *NUMERIC_FEATURES, LABEL, F.pmod(F.xxhash64(F.lit(SEED), F.col(KEY)), F.lit(folds)).cast("int").alias("_fold")
    ).persist()
    grid = [(name, strength, mix) for name, mix in PENALTIES for strength in PENALTY_STRENGTHS]
    models = penalties.fit_penalties(train, NUMERIC_FEATURES, LABEL, "_fold", folds, [(s, m) for _, s, m in grid])
    auc = penalties.held_out_auc(train, NUMERIC_FEATURES, LABEL, "_fold", models)
    train.unpersist()
    best = int(auc.mean(axis=1).argmax())
    rows = [(name, strength, mix, float(auc[i].mean()), float(auc[i].std()), i == best)
            for i, (name, strength, mix) in enumerate(grid)]
    return spark.createDataFrame(
        rows, "penalty string, reg_param double, elastic_net double, cv_auc_mean double, "
              "cv_auc_std double, chosen boolean")


# Text jobs over all notes.

def note_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = read_table(spark, data_dir, "notes")
    return text.term_counts(notes, KEY, TEXT)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = read_table(spark, data_dir, "notes")
    n = notes.count()
    return text.fit_vocabulary(text.term_counts(notes, KEY, TEXT), n, KEY)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = read_table(spark, data_dir, "notes")
    counts, n = text.term_counts(notes, KEY, TEXT), notes.count()
    return text.transform(counts, text.term_weights(counts, n), KEY, n)


def tfidf_holdout_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on notes of labelled patients, apply to the others."""
    notes = read_table(spark, data_dir, "notes")
    labelled_ids = read_table(spark, data_dir, "outcomes").select(KEY)
    fit_notes = notes.join(labelled_ids, KEY, "left_semi")
    apply_notes = notes.join(labelled_ids, KEY, "left_anti")
    vocab = text.term_weights(text.term_counts(fit_notes, KEY, TEXT), fit_notes.count())
    return text.transform(text.term_counts(apply_notes, KEY, TEXT), vocab, KEY, apply_notes.count())


def combined_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form combined design: TF-IDF block, then the numeric columns at V..V+4."""
    lab = labelled_cohort(spark, data_dir)
    counts, n = text.term_counts(lab, KEY, TEXT), lab.count()
    root = f"{store.work_root(spark, 'features')}/store"
    store.write_table(text.fit_vocabulary(counts, n, KEY), root, "vocabulary")
    vocab = store.read_table(spark, root, "vocabulary")
    v = vocab.count()
    weights = text.transform(counts, vocab, KEY, n, ["position"])
    tfidf_rows = weights.select(KEY, F.lit("tfidf").alias("block"), F.col("term").alias("feature"),
                                "position", F.col("weight").alias("value"))
    numeric_rows = lab.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(v + i).cast("long").alias("position"),
                 F.col(f).cast("double").alias("value"))
        for i, f in enumerate(NUMERIC_FEATURES)
    ])).alias("_n")).select(KEY, F.lit("numeric").alias("block"), "_n.feature", "_n.position", "_n.value")
    return tfidf_rows.unionByName(numeric_rows)


def text_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-term coefficients of the text model fitted on labelled patients."""
    train = labelled_cohort(spark, data_dir)
    stages, terms = _vectorizer(train)
    model = logistic.fit(_features(train, "text", stages), LABEL)
    out = [(t, float(w)) for t, w in zip(terms, model.coefficients)] + [("(intercept)", model.intercept)]
    return spark.createDataFrame(out, "term string, coefficient double")
