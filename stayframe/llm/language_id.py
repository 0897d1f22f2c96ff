"""Language identification by the nearest of several centroids per language.

A text is the unit-length TF-IDF vector of its hashed byte trigrams. Each language has a few
centroids, found by clustering the vectors of some labelled texts, so that different kinds of
text in one language don't blur into a single mean. A text gets the language of the centroid
with the highest cosine; if it is further from it than nearly all texts that formed the
centroid, it is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.llm import words as W

DIMENSIONS = 1 << 12
CENTROIDS = 3
#: Labelled texts that form the centroids: at most so many of a language, and of all.
SAMPLE_PER_LANGUAGE, SAMPLE = 1000, 20_000
#: Share of the texts of a centroid that are further away than its radius.
OUTLIERS = 0.01
UNDETERMINED = "und"


class Centroids(NamedTuple):
    languages: list[str]
    vectors: np.ndarray
    least_cosine: np.ndarray
    idf: np.ndarray


def _letters() -> np.ndarray:
    """Byte table: A-Z lower-cased, bytes of non-ASCII characters as they are, all else a space."""
    table = W.lower_table()
    table[: ord("A")] = table[ord("Z") + 1 : ord("a")] = table[ord("z") + 1 : 128] = ord(" ")
    return table


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices with one row of hashed trigram counts per text."""
    for _, data, offsets in W.text_slices(texts, 1 << 20):
        n = len(offsets) - 1
        letters = _letters()[data].astype(np.uint32)
        grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        row = np.repeat(np.arange(n), np.diff(offsets))
        inside = (row[2:] == row[: max(0, len(row) - 2)]) & (grams != 0x202020)
        column = (grams[inside] * np.uint32(2654435761)) >> np.uint32(32 - 12)
        yield np.bincount(row[: len(grams)][inside] * DIMENSIONS + column, minlength=n * DIMENSIONS).reshape(n, DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts.astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of each dimension over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for counts in trigram_counts(batch.column("text")):
                found += (counts > 0).sum(axis=0)
                n += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(n, found))], ["dimension", "n"])

    totals = texts.select("text").mapInArrow(count, "dimension long, n long").groupBy("dimension").agg(F.sum("n").alias("n")).orderBy("dimension").collect()
    n, *found = [row["n"] for row in totals] or [0] * (DIMENSIONS + 1)
    return np.log((1 + n) / (1 + np.array(found))).astype(np.float32) + 1


def _clustered(vectors: np.ndarray, k: int, passes: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit length and the cosine that all but OUTLIERS of their members reach."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[[np.argmin((vectors @ centroids.T).max(axis=1))]]])
    for _ in range(passes):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centroids.T
    nearest = np.argmax(cosines, axis=1)
    return centroids, np.array([np.quantile(cosines[nearest == i, i], OUTLIERS) if (nearest == i).any() else 1.0 for i in range(len(centroids))])


def learn_centroids(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> Centroids:
    """Learn from rows with a language; trigram frequencies come from all of them, centroids from a sample.

    The sample takes the same rows each time. Rows without a language are ignored. Without
    any labelled row, every text is undetermined.
    """
    texts = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")).where("language IS NOT NULL AND text IS NOT NULL")
    idf = _inverse_frequencies(texts)
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id"))
    chosen = texts.select("id", "language").withColumn("place", place).where(F.col("place") <= SAMPLE_PER_LANGUAGE).orderBy("place", "language").limit(SAMPLE)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.vstack([_vectors(counts, idf) for counts in trigram_counts(pa.array(rows["text"], pa.string()))])
        centroids, least = _clustered(vectors, CENTROIDS)
        return pd.DataFrame({"language": rows["language"].iloc[0], "vector": list(centroids), "least": least})

    sample = texts.join(F.broadcast(chosen.select("id", "language").distinct()), ["id", "language"])
    learned = sample.groupBy("language").applyInPandas(cluster, "language string, vector array<float>, least double").orderBy("language", "least").collect()
    return Centroids([r["language"] for r in learned], np.array([r["vector"] for r in learned], np.float32).reshape(-1, DIMENSIONS), np.array([r["least"] for r in learned]), idf)


def identify(docs: DataFrame, centroids: Centroids, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id_column, lang_pred, score, rejected), one per row of docs.

    score is the cosine with the nearest centroid. Null texts and texts without a letter are
    "und" with score 0. rejected marks texts that are unlike those the centroid comes from.
    """
    model = docs.sparkSession.sparkContext.broadcast(centroids)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vectors, least, idf = model.value
        for batch in batches:
            texts = batch.column("text")
            spoken = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool) & (len(languages) > 0)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            at = 0
            for counts in trigram_counts(texts) if languages else ():
                cosines = _vectors(counts, idf) @ vectors.T
                best[at : at + len(counts)], score[at : at + len(counts)] = cosines.argmax(axis=1), cosines.max(axis=1)
                at += len(counts)
            found = [languages[i] if known else UNDETERMINED for i, known in zip(best, spoken, strict=True)]
            rejected = ~spoken | (score < least[best] if languages else True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string()), pa.array(np.where(spoken, score.clip(0, 1), 0.0)), pa.array(rejected)], ["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_column)
