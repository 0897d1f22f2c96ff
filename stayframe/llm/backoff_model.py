"""Log-probabilities of texts under a weighted backoff automaton of word n-grams.

The states of the automaton are all n-grams that occur at least LEAST_COUNT times in the
training texts. A state has an arc for each known next word, and one failure arc to its
longest known suffix, whose weight makes the probabilities of all next words sum to one.
Below the states lies the smoothed distribution of all single words.

An arc stores by how much it differs from what the failure arcs give, so a text's
log-probability is a sum of one weight per n-gram, in any order. The weights stay in a table
that grows with the corpus. Only the most frequent n-grams are also held in memory; the
others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe.llm import words as W
from stayframe.llm.scratch import shuffles_deleted, stored

#: Occurrences that make an n-gram of two or three words a state.
LEAST_COUNT = 2
#: Least share of all tokens for n-grams of one, two and three words to be held in memory; there are at most 1 / share of them.
LEAST_SHARES = (5e-7, 1e-6, 1e-6)
DISCOUNT = 0.5
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens whose n-grams are sorted at once, and tokens per range of hashes.
CHUNK_TOKENS, RANGE_TOKENS = 1 << 21, 1 << 22
#: Bits of a hash that choose one of a filter's segments, and a bit in it; a filter takes 32 MB.
SEGMENT_BITS, PLACE_BITS = 8, 20
#: Texts are looked up in so many rounds, which bounds what a round shuffles.
LOOK_UP_ROUNDS = 2


class Level(NamedTuple):
    """N-grams of one order by hash, in log10: what each adds to its last token and, as a failure arc, to the next one."""

    grams: np.ndarray
    starts: np.ndarray  # see _starts
    probability: np.ndarray
    failure: np.ndarray


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of some texts, each text followed by END, and where each text begins."""
    for _, data, offsets in W.text_slices(texts):
        words = W.blank_separated(data, offsets)
        yield np.insert(W.word_hashes(words), words.first[1:], END), words.first + np.arange(len(words.first))


def _longer(grams: np.ndarray) -> np.ndarray:
    """Hash of the n-gram that ends at each token, from those one word shorter; the first ones of a text reach into the text before and must be left out."""
    out = np.zeros(len(grams), np.uint64)
    out[1:] = W.run_hashes(grams, 2)
    return out


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Index of the first key with each value of its highest bits; hashes are spread evenly, so about one key shares them."""
    bits = max(1, len(sorted_keys).bit_length())
    return np.append(0, np.cumsum(np.bincount((sorted_keys >> np.uint64(64 - bits)).view(np.int64), minlength=1 << bits)))


def _place(sorted_keys: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    last = len(sorted_keys) - 1
    at = np.minimum(starts[(keys >> np.uint64(65 - len(starts).bit_length())).view(np.int64)], last)
    below = np.flatnonzero((sorted_keys[at] < keys) & (at < last))
    while len(below):
        at[below] += 1
        below = below[(sorted_keys[at[below]] < keys[below]) & (at[below] < last)]
    return np.where(sorted_keys[at] == keys, at, -1)


def _within(first: np.ndarray, n: int) -> np.ndarray:
    """Position of each token in its text."""
    return np.arange(n) - np.repeat(first[:-1], np.diff(first))


def _ranges_for(n_tokens: int) -> int:
    return n_tokens // RANGE_TOKENS + 1


def _range_of(grams: np.ndarray, n_ranges: int) -> np.ndarray:
    """Which of n_ranges equal ranges of hashes each n-gram is in."""
    return ((grams >> np.uint64(40)) * np.uint64(n_ranges)) >> np.uint64(24)


def _packed(ranges: np.ndarray, n_ranges: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per range with the bytes of its part of each column; ranges is sorted."""
    edges = np.searchsorted(ranges, np.arange(n_ranges + 1, dtype=ranges.dtype))
    packed = [pa.Array.from_buffers(pa.binary(), n_ranges, [None, pa.py_buffer((edges * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))]) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(n_ranges, dtype=np.int64)), *packed], ["range", *columns])


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def count_words(texts: DataFrame) -> DataFrame:
    """Rows (gram, n) of all words; each task sums its own counts before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in _chunks(tokens for tokens, _ in _tokens(batch.column("text"))):
                grams, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _chunks(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Join arrays until they have CHUNK_TOKENS rows."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= CHUNK_TOKENS:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def _filter_of(table: DataFrame) -> np.ndarray:
    """Packed bits that are set for every gram of table, and for some others. It only spares shuffling; a full one spares nothing."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in _chunks(batch.column("gram").to_numpy().view(np.uint64) for batch in batches):
            bits = np.unique(_bit_of(grams))
            yield _packed(bits >> np.uint64(PLACE_BITS), 1 << SEGMENT_BITS, {"places": (bits & np.uint64((1 << PLACE_BITS) - 1)).astype(np.uint32)})

    def mark(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PLACE_BITS, bool)
        bits[_unpacked(rows, "places", np.uint32)] = True
        return pa.table({"segment": rows.column("range")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    segments = table.select("gram").mapInArrow(place, "range long, places binary").groupBy("range")
    out = np.zeros((1 << SEGMENT_BITS, 1 << (PLACE_BITS - 3)), np.uint8)
    with shuffles_deleted(table.sparkSession):
        for row in segments.applyInArrow(mark, "segment long, bits binary").collect():
            out[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _bit_of(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - SEGMENT_BITS - PLACE_BITS)


def _may_hold(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    at = _bit_of(grams)
    return (bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & np.uint8(1) > 0


def repeated_grams(texts: DataFrame, order: int, n_tokens: int, shorter: Broadcast | None = None) -> DataFrame:
    """Rows (gram, prefix, suffix, n) of all n-grams that occur LEAST_COUNT times or more.

    shorter is a filter of the repeated n-grams one word shorter: both parts of a repeated one are repeated.
    N-grams travel as packed arrays, one per range of hashes, and are counted a range at a time.
    """
    n_ranges = _ranges_for(n_tokens)

    def pairs(texts: pa.Array) -> Iterator[np.ndarray]:
        for tokens, first in _tokens(texts):
            for _ in range(order - 2):
                tokens = _longer(tokens)
            ends = _within(first, len(tokens)) >= order - 1
            if shorter:
                repeated = _may_hold(shorter.value, tokens)
                ends[1:] &= repeated[1:] & repeated[:-1]
            ends = np.flatnonzero(ends)
            yield np.stack([tokens[ends - 1], tokens[ends], _longer(tokens)[ends]], axis=1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _chunks(pairs(batch.column("text"))):
                grams, at, n = np.unique(found[:, 2], return_index=True, return_counts=True)
                yield _packed(_range_of(grams, n_ranges), n_ranges, {"prefix": found[at, 0], "suffix": found[at, 1], "n": n.astype(np.int32)})

    def count(table: pa.Table) -> pa.Table:
        prefix, suffix, n = _unpacked(table, "prefix", np.uint64), _unpacked(table, "suffix", np.uint64), _unpacked(table, "n", np.int32)
        grams = W.run_hashes(np.stack([prefix, suffix], axis=1).ravel(), 2)[::2]
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
        sums = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
        kept = sums >= LEAST_COUNT
        at = order[first[kept]]
        return pa.table({"gram": grams[first[kept]].view(np.int64), "prefix": prefix[at].view(np.int64), "suffix": suffix[at].view(np.int64), "n": sums[kept]})

    dealt = texts.select("text").mapInArrow(deal, "range long, prefix binary, suffix binary, n binary")
    return dealt.groupBy("range").applyInArrow(count, "gram long, prefix long, suffix long, n long")


class Model(NamedTuple):
    levels: list[Level]  # the frequent n-grams
    words: DataFrame  # gram, n: counts of all words
    weights: DataFrame  # gram, size, n, probability, failure: all states, without the probabilities of single words
    known: np.ndarray  # filter of the grams in weights
    n_tokens: int
    n_words: int


def _smoothed(n: Column, n_tokens: int, n_words: int) -> Column:
    return F.log10((n + 0.5) / (n_tokens + 0.5 * (n_words + 1)))


def _arcs(grams: DataFrame, shorter: DataFrame) -> DataFrame:
    """Rows (gram, prefix, n, below, score): log10 probability of the last word by the n-gram and by its suffix."""
    below = shorter.select(F.col("gram").alias("suffix"), F.col("score").alias("below"))
    state = shorter.select(F.col("gram").alias("prefix"), F.col("n").alias("n_state"))
    return grams.join(below, "suffix").join(state, "prefix").select("gram", "prefix", "n", "below", F.log10((F.col("n") - DISCOUNT) / F.col("n_state")).alias("score"))


def _failures(arcs: DataFrame) -> DataFrame:
    """Rows (prefix, failure): log10 weight of each state's failure arc."""
    rest = [F.greatest(1 - F.sum(F.pow(F.lit(10.0), c)), F.lit(1e-9)) for c in ("score", "below")]
    return arcs.groupBy("prefix").agg(F.log10(rest[0] / rest[1]).alias("failure"))


def learn(docs: DataFrame, text_column: str = "text", least_shares: tuple[float, ...] = LEAST_SHARES) -> Model:
    """Count words and repeated n-grams over all docs; null texts are empty and count as one END."""
    texts = docs.select(F.col(text_column).alias("text"))
    words = stored(count_words(texts), "word-counts")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shorter, levels, weights = words.withColumn("score", _smoothed(F.col("n"), n_tokens, n_words)), [], []
    arcs = shorter.select("gram", "n", F.lit(0.0).alias("probability"))
    known = None
    for size in range(1, len(least_shares) + 1):
        if size < len(least_shares):
            longer = stored(_arcs(repeated_grams(texts, size + 1, n_tokens, known), shorter), f"arcs-{size + 1}")
            if known:
                known.destroy()
            known = texts.sparkSession.sparkContext.broadcast(_filter_of(longer)) if size + 2 <= len(least_shares) else None
            failures = stored(_failures(longer), f"failures-{size}")
            states = arcs.join(failures.withColumnRenamed("prefix", "gram"), "gram", "left" if size > 1 else "inner")
            weights.append(states.select("gram", F.lit(size).alias("size"), "n", "probability", F.coalesce("failure", F.lit(0.0)).alias("failure")))
            arcs = longer.join(failures, "prefix").select("gram", "n", (F.col("score") - F.col("failure") - F.col("below")).alias("probability"))
            shorter = longer
        else:
            weights.append(arcs.select("gram", F.lit(size).alias("size"), "n", "probability", F.lit(0.0).alias("failure")))
    table = weights[0]
    for more in weights[1:]:
        table = table.unionByName(more)
    table = stored(table, "automaton")
    for size, share in enumerate(least_shares, 1):
        frequent = table.where((F.col("size") == size) & (F.col("n") >= share * n_tokens))
        if size == 1:
            single = words.where(F.col("n") >= share * n_tokens).withColumn("probability", _smoothed(F.col("n"), n_tokens, n_words))
            frequent = single.join(frequent.select("gram", "failure"), "gram", "left").fillna(0.0, ["failure"])
        levels.append(_level(frequent))
    return Model(levels, words, table, _filter_of(table), n_tokens, n_words)


def _level(frequent: DataFrame) -> Level:
    """The frequent n-grams of one order; at most 1 / share rows."""
    rows = frequent.select("gram", "probability", "failure").toArrow()
    grams = rows.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams = grams[order]
    return Level(grams, _starts(grams), *(rows.column(c).to_numpy()[order] for c in ("probability", "failure")))


def _traverse(tokens: np.ndarray, first: np.ndarray, levels: list[Level]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Log10 probability of each token after those before it, as far as levels know it.

    Also the n-gram of each order that ends at each token, and where it isn't in levels.
    END is no state, so nothing is carried into the next text.
    """
    score, grams, within = np.zeros(len(tokens) + 1), tokens, _within(first, len(tokens))
    all_grams, open_ = [], []
    for order, level in enumerate(levels, 1):
        grams = _longer(grams) if order > 1 else grams
        there = within >= order - 1
        arc = np.where(there, _place(level.grams, level.starts, grams), -1)
        taken = np.flatnonzero(arc >= 0)
        score[taken] += level.probability[arc[taken]]
        score[taken + 1] += level.failure[arc[taken]]
        all_grams.append(grams)
        open_.append(there & (arc < 0))
    return score[:-1], all_grams, open_


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of each one's values."""
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, values, len(distinct)).astype(float)


def _weights_of_rarer_grams(texts: DataFrame, model: Model, levels: Broadcast, known_grams: Broadcast) -> DataFrame:
    """Rows (place, more): summed weights of each text's n-grams that aren't in memory."""

    def add(parts: pa.Table) -> pa.Table:
        places, more = _sums(_unpacked(parts, "places", np.uint64), _unpacked(parts, "more", np.float64))
        return pa.table({"place": places.view(np.int64), "more": more})

    return _weights_by_range(texts, model, levels, known_grams).groupBy("range").applyInArrow(add, "place long, more double")


def _weights_by_range(texts: DataFrame, model: Model, levels: Broadcast, known_grams: Broadcast) -> DataFrame:
    """Rows (range, places, more): what each range of n-grams adds to the texts, packed by ranges of places.

    A text has n-grams in many ranges, so a row for each of its sums would be many rows.
    """
    n_ranges = _ranges_for(model.n_tokens)

    def asked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        places, at = batch.column("place").to_numpy(), 0
        for tokens, first in _tokens(batch.column("text")):
            place = np.repeat(places[at : at + len(first) - 1], np.diff(first)).view(np.uint64)
            _, grams, open_ = _traverse(tokens, first, levels.value)
            yield np.concatenate([np.stack([g[o], place[o]], axis=1) for g, o in ((g, o & _may_hold(known_grams.value, g)) for g, o in zip(grams, open_, strict=True))])
            at += len(first) - 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _chunks(asked(batch)):
                ranges = _range_of(found[:, 0], n_ranges).astype(np.min_scalar_type(n_ranges))
                order = np.argsort(ranges, kind="stable")
                yield _packed(ranges[order], n_ranges, {"grams": found[order, 0], "places": found[order, 1]})

    def deal_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known in _chunks(np.stack([batch.column("gram").to_numpy(), batch.column("weight").to_numpy().view(np.int64)], axis=1) for batch in batches):
            grams = known[:, 0].view(np.uint64)
            order = np.argsort(grams)
            yield _packed(_range_of(grams[order], n_ranges), n_ranges, {"grams": grams[order], "weights": known[order, 1]})

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        # The n-grams of a range share their highest bits, so they are mixed again to spread evenly.
        grams, weights = W.mix(_unpacked(known, "grams", np.uint64)), _unpacked(known, "weights", np.float64)
        order = np.argsort(grams)
        grams = grams[order]
        at = _place(grams, _starts(grams), W.mix(_unpacked(asked, "grams", np.uint64)))
        found = at >= 0
        places, more = _sums(_unpacked(asked, "places", np.uint64)[found], weights[order][at[found]])
        return pa.Table.from_batches([_packed(_range_of(places, n_ranges), n_ranges, {"places": places, "more": more})])

    known = model.weights.select("gram", (F.col("probability") + F.col("failure")).alias("weight")).mapInArrow(deal_known, "range long, grams binary, weights binary")
    dealt = texts.select("place", "text").mapInArrow(deal, "range long, grams binary, places binary")
    return dealt.groupBy("range").cogroup(known.groupBy("range")).applyInArrow(look_up, "range long, places binary, more binary")


def log_probabilities(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id_column, n_tokens, n_known, base_score, score), one per row of docs.

    Tokens are the words between blanks with A-Z lower-cased, and one END per text. n_known
    counts those seen in training. base_score and score are the log10 probabilities of the
    whole text under the single-word distribution and under the automaton.
    """
    levels, known_grams = (docs.sparkSession.sparkContext.broadcast(x) for x in (model.levels, model.known))
    # place names a row from here on, also if tasks run again. Equal rows share it, so sums per place are divided by their number.
    rows = docs.select(F.xxhash64(id_column, text_column).alias("place"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([T.StructField("place", T.LongType()), rows.schema["id"], T.StructField("n_tokens", T.LongType()), T.StructField("n_rare", T.LongType()), T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))])

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, n_rare, base, score, rare = [], [], [], [], []
            for tokens, first in _tokens(batch.column("text")):
                each, _, (unknown, *_) = _traverse(tokens, first, levels.value)
                known = _place(levels.value[0].grams, levels.value[0].starts, tokens)
                single = np.zeros(len(tokens))
                single[~unknown] = levels.value[0].probability[known[~unknown]]
                n_tokens.append(np.diff(first))
                for values, out in ((unknown, n_rare), (single, base), (each, score)):
                    out.append(np.add.reduceat(values, first[:-1], dtype=np.int64 if values.dtype == bool else float))
                rare.append(tokens[unknown].view(np.int64))
            n = np.concatenate([np.zeros(1, np.int64), *n_rare])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(n), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
            columns = [np.concatenate([np.zeros(0, kind), *x]) for x, kind in ((n_tokens, np.int64), (n_rare, np.int64), (base, float), (score, float))]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("id"), *map(pa.array, columns), lists], schema.names)

    # Each step is stored by itself, so that the shuffles of only one are on disk at a time.
    rounds = [rows.where(F.pmod("place", F.lit(LOOK_UP_ROUNDS)) == k) for k in range(LOOK_UP_ROUNDS)]
    more, *others = [stored(_weights_of_rarer_grams(part, model, levels, known_grams), "rarer-grams") for part in rounds]
    for other in others:
        more = more.unionByName(other)
    known_grams.destroy()
    scored = stored(rows.mapInArrow(traverse, schema), "traversed-texts")
    levels.destroy()
    smoothed = _smoothed(F.coalesce("n", F.lit(0)), model.n_tokens, model.n_words)
    asked = scored.select("place", F.explode("rare").alias("gram"))
    found = stored(asked.join(model.words, "gram", "left").groupBy("place").agg(F.sum(smoothed).alias("below"), F.count("n").alias("n_found")), "rarer-words")
    copies = scored.groupBy("place").agg(F.count("*").alias("copies")).where("copies > 1")
    once = F.coalesce("copies", F.lit(1))
    below, n_found = F.coalesce("below", F.lit(0.0)) / once, (F.coalesce("n_found", F.lit(0)) / once).cast("long")
    return scored.drop("rare").join(found, "place", "left").join(more, "place", "left").join(copies, "place", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + n_found).alias("n_known"),
        (F.col("base") + below).alias("base_score"),
        (F.col("score") + below + F.coalesce("more", F.lit(0.0)) / once).alias("score"),
    )
