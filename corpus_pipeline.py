"""Clean a corpus in stages: drop toxic documents, near copies and benchmark passages, mask personal data, tokenise.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All stages but the last
return the columns of documents. run() applies them in turn and keeps each result as Parquet
in the shared folder of the cluster, so a lost executor costs the current stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import decontamination, personal_data, sentencepiece_codec, similar_documents, toxicity
from stayframe.llm.scratch import stored
from stayframe.sources.tables import read_table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below TOXIC_FROM."""
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    return toxicity.toxicity(docs, model, keep_rows=True).where(F.col("score") < TOXIC_FROM).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word shingles, Jaccard of 0.8 or more).

    The ids to drop are stored first, so that Spark knows their size and broadcasts them if
    they are few. Rows without an id stay.
    """
    groups = similar_documents.similar_documents(docs, n=5, percent=80)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without a ten-word passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), n=10, keep_rows=True)
    return found.where(F.size("hit_words") == 0).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by marks and bring n_chars up to date."""
    return personal_data.with_masked_text(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return sentencepiece_codec.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents of data_dir."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
