"""Removal of lines that many documents share, such as menus, notices and licences.

Two Bloom filters find lines that may occur twice: the first holds all lines seen once, the
second those that met themselves in the first. Only lines in the second filter are shuffled.
They are then counted exactly, by their SHA-256, and one document keeps each of them.

Both filters have a fixed size. Corpora beyond some 100 GB fill them up, so more lines are
shuffled there (40 bytes each), but the result is the same.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe.llm import words as W
from stayframe.llm.expressions import BLANKS, texts_of
from stayframe.llm.scratch import stored

#: A filter has 2 ** FILTER_BITS bits (32 MB), in 2 ** SEGMENT_BITS segments. A line sets two bits of one segment.
FILTER_BITS, SEGMENT_BITS = 28, 8
#: Lines that are held by so large a share of all rows are few enough to be sent to all tasks.
MOST_FREQUENT = 1000
#: Lines whose bits are put together before they are sent on.
CHUNK_LINES = 1 << 20


def long_lines(texts: pa.Array, least_chars: int) -> Iterator[tuple[W.Words, np.ndarray]]:
    """Lines of least_chars or more code points without blanks at their ends, A-Z lower-cased, and the index of each one's text."""
    is_blank = np.zeros(256, bool)
    is_blank[list(W.BLANKS)] = True
    for at, data, offsets in W.text_slices(texts):
        breaks = np.flatnonzero(data == ord("\n"))
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
        visible = np.flatnonzero(~is_blank[data])
        first, last = np.searchsorted(visible, starts), np.searchsorted(visible, ends) - 1
        text, first, last = (x[last >= first] for x in (text, first, last))
        starts, ends = visible[first], visible[last] + 1
        chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
        long = chars[ends] - chars[starts] >= least_chars
        yield W.Words(W.lower_table()[data], starts[long], ends[long], offsets), at + text[long]


def _bits_of(lines: W.Words, place_bits: int) -> np.ndarray:
    """The two bits of each line, counted through all segments of 2 ** place_bits bits."""
    hashes = W.word_hashes(lines)
    segment = hashes >> np.uint64(64 - SEGMENT_BITS) << np.uint64(place_bits)
    place = np.uint64((1 << place_bits) - 1)
    return np.stack([segment | hashes & place, segment | hashes >> np.uint64(place_bits) & place]).astype(np.uint32)


def seen_twice(texts: DataFrame, least_chars: int, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """Packed bits of the second filter over all lines of the column text.

    Each task sends on which bits its lines set, once or more often. The filters are put
    together one segment after the other, so a task holds one segment at a time.
    """
    place_bits = filter_bits - SEGMENT_BITS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for lines, _ in long_lines(batch.column("text"), least_chars):
                held.append(_bits_of(lines, place_bits).ravel())
                n += len(held[-1])
                if n >= 2 * CHUNK_LINES:
                    yield packed(np.concatenate(held))
                    held, n = [], 0
        if n:
            yield packed(np.concatenate(held))

    def packed(bits: np.ndarray) -> pa.RecordBatch:
        bits, times = np.unique(bits, return_counts=True)
        segments, first = np.unique(bits >> place_bits, return_index=True)
        marks = (bits & ((1 << place_bits) - 1)) << 1 | (times > 1)
        parts = [part.astype(np.uint32).tobytes() for part in np.split(marks, first[1:])]
        return pa.RecordBatch.from_arrays([pa.array(segments.astype(np.int32)), pa.array(parts, pa.binary())], ["segment", "marks"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, np.zeros(1 << place_bits, bool), np.zeros(1 << place_bits, bool)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["segment", "bits"])

        for batch in batches:
            for segment, marks in zip(batch.column("segment").to_pylist(), batch.column("marks"), strict=True):
                if segment != current:
                    if current is not None:
                        yield done()
                    current, once[:], twice[:] = segment, False, False
                found = np.frombuffer(marks.as_buffer(), np.uint32)
                place = found >> 1
                twice[place] |= once[place] | (found & 1 > 0)
                once[place] = True
        if current is not None:
            yield done()

    marks = texts.select("text").mapInArrow(mark, "segment int, marks binary")
    merged = marks.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary")
    bits = np.zeros((1 << SEGMENT_BITS, 1 << (place_bits - 3)), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def suspected_lines(texts: DataFrame, least_chars: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Rows (key, id): the SHA-256 of each line that may occur twice, for each text that has it. texts has the columns id and text."""
    repeated = texts.sparkSession.sparkContext.broadcast(seen_twice(texts, least_chars, filter_bits))
    schema = T.StructType([T.StructField("key", T.BinaryType()), texts.schema["id"]])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines, text in long_lines(batch.column("text"), least_chars):
                bits = _bits_of(lines, filter_bits - SEGMENT_BITS)
                hit = np.flatnonzero((repeated.value[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).all(axis=0))
                data = lines.data.tobytes()
                keys = [hashlib.sha256(data[a:b]).digest() for a, b in zip(lines.starts[hit].tolist(), lines.ends[hit].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column("id").take(pa.array(text[hit]))], ["key", "id"])

    return texts.select("id", "text").mapInArrow(find, schema)


def _with_keepers(holders: DataFrame, common: DataFrame) -> DataFrame:
    """holders with the keeper of each common line; others are left out.

    A line with more than 1 / MOST_FREQUENT of all rows is looked up where its rows are, so no
    task gets them all. There are fewer than MOST_FREQUENT such lines.
    """
    often = common.where(F.col("n") > holders.count() / MOST_FREQUENT).select("key", "keeper")
    rest = common.join(F.broadcast(often), "key", "left_anti").select("key", "keeper")
    return holders.join(F.broadcast(often), "key").unionByName(holders.join(F.broadcast(often), "key", "left_anti").join(rest, "key"))


def _key(line: Column) -> Column:
    lowered = F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(F.encode(lowered, "UTF-8"), 256))


def without_common_lines(docs: DataFrame, least_chars: int = 20, least_documents: int = 3, id_column: str = "doc_id", text_column: str = "text", keep_rows: bool = False, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Rows (id_column, text, n_lines, n_dropped), one per row of docs; with keep_rows, row has the whole row of docs.

    Lines are compared without blanks (space, tab to carriage return) at their ends and with
    A-Z lower-cased. A line of least_chars or more code points that stands in least_documents
    or more documents stays only in the one with the largest id, there as often as it occurs.
    All other lines stay as they are. n_lines counts the lines before that. filter_bits is the
    size of both filters; it doesn't change the result.

    Null texts become empty; an empty text is one empty line. Rows that share an id are one
    document. A null id is one as well, below all others.
    """
    rows = texts_of(docs, id_column, text_column, keep_rows)
    holders = stored(suspected_lines(rows.select("id", "text"), least_chars, filter_bits).distinct(), "repeated-lines")
    common = holders.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= least_documents)
    lost = _with_keepers(holders, stored(common, "common-lines")).where("id IS NULL OR id < keeper").groupBy("id").agg(F.collect_list("key").alias("lost"))
    lost = stored(lost, "dropped-lines").withColumnRenamed("id", "lost_id")
    joined = rows.join(lost, F.col("id").eqNullSafe(F.col("lost_id")), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: (F.length(line) < least_chars) | ~F.array_contains("lost", _key(line))))
    rest = [c for c in rows.columns if c not in ("id", "text")]
    cut = joined.select("id", *rest, lines.alias("lines"), "lost").select("id", *rest, F.size("lines").alias("n_lines"), kept.alias("kept"))
    return cut.select(
        F.col("id").alias(id_column),
        *rest,
        F.array_join("kept", "\n").alias("text"),
        F.col("n_lines").cast("long").alias("n_lines"),
        (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
