"""Jobs over a folder of corpus tables, with the parameters used in production.

Each takes (spark, data_dir) and returns one row per document with compact results, such
as digests, of what its operator finds.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import backoff_model, decontamination, language_id, line_dedup, personal_data, quality_ledger, sentencepiece_codec, similar_documents, toxicity
from stayframe.llm.expressions import count_of, fold_of
from stayframe.sources.tables import read_table


def sha256_of(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document by similarity of its 4-word shingles, at a Jaccard of 0.85 or more."""
    return similar_documents.similar_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)


def sentencepiece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.round_trip(read_table(spark, data_dir, "documents").select("doc_id", "text"), model_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        sha256_of(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word passages of benchmark items."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), n=10)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of each document, and whether the newest policy keeps it."""
    entries = quality_ledger.ledger(read_table(spark, data_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return entries.select("doc_id", *measures, (~quality_ledger.passes("base")).alias("base_failed"), quality_ledger.passes("v2").alias("kept"), "failed")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digest of plain personal data per document, and all spans with the disguised ones."""
    found = personal_data.with_personal_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal", lambda s: s["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def n_of(kind: str) -> Column:
        return count_of(plain, lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return found.select("doc_id", *map(n_of, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    centroids = language_id.learn_centroids(docs.where(~held_out))
    return language_id.identify(docs, centroids).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four folds; 0.3 and more counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = toxicity.learn(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return toxicity.toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_telling_words")


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 1
    model = backoff_model.learn(docs.where(~held_out))
    scores = backoff_model.log_probabilities(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, and how many it loses because a later document has them too; a digest of what stays."""
    cut = line_dedup.without_common_lines(read_table(spark, data_dir, "documents"), least_chars=20, least_documents=3)
    return cut.select("doc_id", "n_lines", "n_dropped", sha256_of(F.col("text")).alias("kept_sha256"))
