"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Items and documents are normalised alike: A-Z is lower-cased and words are runs of digits,
letters and non-ASCII characters. The automaton reads word numbers instead of characters,
holds every window of n consecutive item words, and scans each document once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe.llm import words as W
from stayframe.llm.expressions import texts_of
from stayframe.llm.scratch import stored

#: Windows in one automaton, about 100 MB. Larger benchmarks take one scan for each so many.
WINDOWS_PER_SCAN = 1 << 17


def _words(texts: pa.Array) -> Iterator[tuple[W.Words, np.ndarray, np.ndarray]]:
    is_word = np.zeros(256, bool)
    is_word[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    for _, data, offsets in W.text_slices(texts):
        words = W.split_words(W.lower_table()[data], offsets, is_word)
        yield words, W.word_hashes(words), offsets


def _windows(benchmark: DataFrame, n: int) -> DataFrame:
    """Rows (window, items): each run of n words, or all words of a shorter item, and the items that have it."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = iter(batch.column("item").to_pylist())
            for words, hashes, _ in _words(batch.column("text")):
                hashes = hashes.view(np.int64).tolist()
                for first, last in zip(words.first[:-1], words.first[1:], strict=True):
                    found = [hashes[i : min(i + n, last)] for i in range(first, max(first + (last > first), last - n + 1))]
                    yield pa.RecordBatch.from_arrays([pa.array([next(items)] * len(found), pa.string()), pa.array(found, pa.list_(pa.int64()))], ["item", "window"])

    return benchmark.mapInArrow(windows, "item string, window array<long>").groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


class _Automaton:
    """Windows of word hashes, with the words numbered from 1 on; 0 is any other word."""

    def __init__(self, windows: list[tuple[list[int], list[str]]]):
        self.vocabulary = np.unique(np.array([w for window, _ in windows for w in window], np.int64).view(np.uint64))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in windows:
            self.automaton.add_word(tuple(self.number(np.array(window, np.int64).view(np.uint64)).tolist()), (len(window), items))
        self.automaton.make_automaton()

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _scan(docs: DataFrame, windows: Broadcast) -> DataFrame:
    """docs without its text, with n_words, the numbers of the words hit, the items and the character spans."""
    kept = [c for c in docs.columns if c != "text"]
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    added = [("n_words", T.LongType()), ("hit_words", T.ArrayType(T.LongType())), ("items", T.ArrayType(T.StringType())), ("spans", T.ArrayType(span))]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(c, kind) for c, kind in added)])
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def find(words: W.Words, numbers: list[int], text: int, begin: int, automaton: _Automaton) -> tuple:
        first, last = words.first[text], words.first[text + 1]
        hit, items = np.zeros(last - first + 1, np.int64), set()
        for end, (length, of) in automaton.automaton.iter(tuple(numbers[first:last])):
            hit[end - length + 1] += 1
            hit[end + 1] -= 1
            items.update(of)
        if not items and not hit.any():
            return last - first, [], [], []
        found = np.flatnonzero(np.cumsum(hit))
        runs = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1)
        # Characters begin at all bytes that don't continue one.
        chars = np.cumsum((words.data[begin : words.ends[last - 1]] & 0xC0) != 0x80)
        spans = [{"start": int(chars[words.starts[first + r[0]] - begin]) - 1, "end": int(chars[words.ends[first + r[-1]] - begin - 1])} for r in runs]
        return last - first, found.tolist(), sorted(items), spans

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _Automaton(windows.value) if windows.value else None
        for batch in batches:
            rows = []
            for words, hashes, offsets in _words(batch.column("text")):
                numbers = automaton.number(hashes).tolist() if automaton else []
                for text, begin in enumerate(offsets[:-1]):
                    rows.append(find(words, numbers, text, begin, automaton) if automaton else (int(words.first[text + 1] - words.first[text]), [], [], []))
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c, kind) for c, kind in zip(columns, types, strict=True))], schema.names)

    return docs.mapInArrow(scan, schema)


def _joined(spans: str) -> Column:
    """Ordered spans with overlapping ones made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", keep_rows: bool = False, windows_per_scan: int = WINDOWS_PER_SCAN) -> DataFrame:
    """Rows (id_column, n_words, hit_words, items, spans), one per row of docs.

    A document word is hit inside any occurrence of n consecutive words of an item, or of
    all words of a shorter item. hit_words are the numbers of those words from 0, items the
    ids (as strings) of the items with such windows, and spans the character ranges of the
    hit passages in the original text. Null and empty texts have no words and no hits, and
    items without words are never found. Items with a null id mark words as hit but aren't
    listed. Other columns of both tables are ignored; with keep_rows, the column row has the
    whole row of docs.
    """
    windows = stored(_windows(benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text")), n), "benchmark-windows")
    scans = max(1, -(-windows.count() // windows_per_scan))
    texts = texts_of(docs, id_column, text_column, keep_rows).withColumn("text_key", F.xxhash64("text"))

    def hits(part: int) -> DataFrame:
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(scans)) == part).collect()
        return _scan(texts, docs.sparkSession.sparkContext.broadcast([(r["window"], r["items"]) for r in rows]))

    found = hits(0)
    if scans > 1:
        lists = ["hit_words", "items", "spans"]
        more = reduce(DataFrame.unionByName, (hits(part).select("id", "text_key", *lists).where(F.size("hit_words") > 0) for part in range(1, scans)))
        more = more.groupBy(F.col("id").alias("more_id"), F.col("text_key").alias("more_key")).agg(*(F.flatten(F.collect_set(c)).alias(f"more_{c}") for c in lists))
        found = found.join(more, F.col("id").eqNullSafe(F.col("more_id")) & (F.col("text_key") == F.col("more_key")), "left")
        found = found.withColumns({c: F.array_sort(F.array_union(c, F.coalesce(f"more_{c}", F.slice(c, 1, 0)))) for c in lists})
        found = found.withColumn("spans", _joined("spans")).drop("more_id", "more_key", *(f"more_{c}" for c in lists))
    return found.withColumnRenamed("id", id_column).drop("text_key")
