"""Toxicity scores that see through leetspeak, spacing and repeated letters.

A disguised word is treated as the output of a noisy channel: each character may stand for
several letters or for none. Viterbi decoding picks the most probable letters under a
character trigram model of the corpus. The restored words are then scored by a logistic model
over parts of words that labelled toxic texts have far more often than others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe.llm import words as W
from stayframe.llm.expressions import texts_of
from stayframe.llm.scratch import stored

#: Labelled texts to learn from, at most.
SAMPLE = 20_000
#: The model weighs so many word parts: those with the most evidence (toxic texts x log-odds) among parts with log-odds of LEAST_LOG_ODDS or more.
#: In four-fold tests on 3,980 texts, 1,000 parts and more found fewer toxic texts in German, Spanish and French.
MOST_PARTS, LEAST_LOG_ODDS = 300, 1.0
#: Words that a Python worker remembers before it starts anew, and how long they may be: some 50 MB.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 200_000, 40

#: Letters that a character may stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c"}
SEPARATORS = frozenset(".-_*~'`/\\,: ")
#: Log10 costs of the channel.
SUBSTITUTED, DROPPED, UNKNOWN = -0.5, -0.3, -6.0

SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+€£])(?:[ .*_-]{1,2}(?:[^\W_]|[@$!|+€£])){3,}(?!\S)")
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[^\W_][^\w\s,;:?)\"]+\w|.*[^\W\d_]\d|.*\d[^\W\d_]|.*(\w)\1\1|[@$!|+€£(]\w)")
#: Between the words of a spaced run, gaps are wider than between letters.
WIDE_GAP = re.compile(r"[ .*_-]{2}")
EDGES = "\"'()[]{}<>.,;:?!*&%#|$"

ALPHABET = "\x00abcdefghijklmnopqrstuvwxyz\x01"  # \x00 ends a word, \x01 is any other letter
PLACE = {c: i for i, c in enumerate(ALPHABET)}


class Model(NamedTuple):
    trigrams: np.ndarray
    weights: dict[str, float]
    intercept: float


def learn_trigrams(texts: DataFrame) -> np.ndarray:
    """Smoothed log10 P(letter | two letters before it), counted over all texts."""
    n = len(ALPHABET)
    symbols = np.zeros(256, np.int64)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    symbols[128:] = n - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n**3, np.int64)
        for batch in batches:
            for _, data, _ in W.text_slices(batch.column("text")):
                s = symbols[W.lower_table()[data]]
                found += np.bincount(s[:-2] * n * n + s[1:-1] * n + s[2:], minlength=n**3)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["trigram", "n"])

    counts = np.zeros(n**3)
    for row in texts.select("text").mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    counts = counts.reshape(n, n, n) + 0.5
    return np.log10(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, trigrams: np.ndarray) -> str:
    """The most probable letters behind a disguised word, in time proportional to its length."""
    # A path is its last letter and the path before it.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for character in word:
        options = [(character, 0.0)] if character.isalpha() else [(c, SUBSTITUTED) for c in DISGUISES.get(character, "")]
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in paths.items():
            for letter, cost in options:
                symbol = PLACE.get(letter, len(ALPHABET) - 1)
                new = score + cost + trigrams[a, b, symbol]
                if (b, symbol) not in best or best[b, symbol][0] < new:
                    best[b, symbol] = (new, (letter, path))
            repeated = path and any(letter == path[0] for letter, _ in options)
            if repeated or not options or character in SEPARATORS:
                new = score + (DROPPED if repeated or character in SEPARATORS else UNKNOWN)
                if (a, b) not in best or best[a, b][0] < new:
                    best[a, b] = (new, path)
        paths = best
    _, path = max(((score + trigrams[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda x: x[0])
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


def restored_words(text: str, trigrams: np.ndarray, known: dict[str, str]) -> set[str]:
    """The distinct words of a text, lower-cased and without disguise. known remembers words, up to a limit."""
    text = text.lower()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    words = set()
    for word in set(text.split()):
        plain = known.get(word)
        if plain is None:
            plain = _plain(word, trigrams)
            if len(word) <= LONGEST_REMEMBERED:
                known[word] = plain
        words.add(plain)
    runs = {m.group() for m in SPACED.finditer(text)}
    return words | {restore(part, trigrams) for run in runs for part in {run, *WIDE_GAP.split(run)} if len(part) > 1}


def _plain(word: str, trigrams: np.ndarray) -> str:
    bare = word.strip(EDGES) or word
    if bare.isalpha() and not re.search(r"(.)\1\1", bare):
        return bare
    return (restore(word, trigrams) or bare) if DISGUISED.match(word) else bare


def word_parts(word: str) -> set[str]:
    """A word's pieces of four and five characters, with marks at its ends."""
    marked = f"^{word}$"
    return {marked[i : i + n] for n in (4, 5) for i in range(len(marked) - n + 1)}


def _fit(texts: Counter[tuple[bool, tuple[int, ...]]], n: int, passes: int = 500) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic model on n binary features, by accelerated gradient steps.

    texts counts the texts of each label and set of features.
    """
    sizes = [len(found) + 1 for _, found in texts]
    row = np.repeat(np.arange(len(texts)), sizes)
    column = np.array([i for _, found in texts for i in (*found, n)])
    toxic, times = np.array([label for label, _ in texts], float), np.array(list(texts.values()), float)

    def forward(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights[column], len(texts))

    def back(errors: np.ndarray) -> np.ndarray:
        return np.bincount(column, errors[row], n + 1)

    largest = np.ones(n + 1)
    for _ in range(30):  # power iteration for the curvature's bound
        largest = back(times * forward(largest / np.linalg.norm(largest)))
    step = 4 / (1.1 * np.linalg.norm(largest) + 1)
    weights = ahead = np.zeros(n + 1)
    for k in range(passes):
        error = times * (1 / (1 + np.exp(-np.clip(forward(ahead), -30, 30))) - toxic)
        new = ahead - step * (back(error) + 0.03 * np.append(ahead[:n], 0))
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights[:n], float(weights[n])


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learn the character model from all docs, and word parts from at most SAMPLE labelled ones.

    The sample takes the same rows each time. Null labels and texts are ignored. Without
    labels, every score is 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    trigrams = docs.sparkSession.sparkContext.broadcast(learn_trigrams(texts))
    labelled = labels.select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("toxic")).dropna().dropDuplicates(["id"])
    chosen = labelled.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)

    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-sample")
    n_toxic = sample.where("toxic").count()
    n_other = sample.count() - n_toxic
    if not n_toxic + n_other:
        return Model(trigrams.value, {}, -math.inf)

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, set[str]]]:
        known: dict[str, str] = {}
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                yield toxic, set().union(*map(word_parts, restored_words(text.as_py(), trigrams.value, known)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}
        for toxic, parts in parts_of(batches):
            found[toxic].update(parts)
        for toxic, counter in found.items():
            n = pa.array(counter.values(), pa.int64())
            none = pa.array([0] * len(counter), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(counter.keys(), pa.string()), *((n, none) if toxic else (none, n))], ["part", "toxic", "other"])

    counts = sample.mapInArrow(count, "part string, toxic long, other long").groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    log_odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    likely = counts.withColumn("log_odds", log_odds).where((F.col("toxic") >= 2) & (F.col("log_odds") >= LEAST_LOG_ODDS))
    telling = sorted(row["part"] for row in likely.orderBy(F.desc(F.col("toxic") * F.col("log_odds")), "part").select("part").limit(MOST_PARTS).collect())
    place = {part: i for i, part in enumerate(telling)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, parts in parts_of(batches):
            yield pa.RecordBatch.from_arrays([pa.array([toxic]), pa.array([sorted(place[p] for p in parts if p in place)], pa.list_(pa.int32()))], ["toxic", "parts"])

    rows = sample.mapInArrow(features, "toxic boolean, parts array<int>").collect()  # at most SAMPLE
    weights, intercept = _fit(Counter((row["toxic"], tuple(row["parts"])) for row in rows), len(telling))
    return Model(trigrams.value, dict(zip(telling, weights.tolist(), strict=True)), intercept)


def toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text", keep_rows: bool = False) -> DataFrame:
    """Rows (id_column, score, n_telling_words), one per row of docs, from whole texts.

    With keep_rows, the column row has the whole row of docs.

    score is the probability that the text is toxic. Texts without a telling word, empty and
    null ones included, get the same low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def texts_in(batch: pa.RecordBatch) -> pa.Array:
        return batch.column("row").field(text_column) if keep_rows else batch.column("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, weights, intercept = shared.value
        known: dict[str, str] = {}
        telling: dict[str, frozenset[str]] = {}
        nothing: frozenset[str] = frozenset()
        for batch in W.in_pieces(batches, texts_in):
            scores, counts = [], []
            for text in texts_in(batch):
                found = []
                for word in restored_words(text.as_py() or "", trigrams, known):
                    parts = telling.get(word)
                    if parts is None:
                        parts = frozenset(part for part in word_parts(word) if part in weights) or nothing
                        if len(word) <= LONGEST_REMEMBERED:
                            telling[word] = parts
                    if parts:
                        found.append(parts)
                if len(telling) > REMEMBERED_WORDS:
                    telling.clear()
                evidence = math.fsum(weights[part] for part in set().union(*found))
                scores.append(1 / (1 + math.exp(-max(intercept + evidence, -700))))
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64()), pa.array(counts, pa.int64())], schema.names)

    # A whole row has its text already, so that isn't sent to Python twice.
    rows = texts_of(docs, id_column, text_column, keep_rows)
    rows = rows.drop("text") if keep_rows else rows
    kept = [c for c in rows.columns if c != "text"]
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField("score", T.DoubleType()), T.StructField("n_telling_words", T.LongType())])
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_column)
