"""Groups of documents whose sets of word n-grams are similar by Jaccard.

The join is exact and compares only documents that can be similar:

1. The hash space of n-grams is cut into so many equal ranges that two similar documents
   must agree on the whole content of at least one. Each document gives one signature per
   range, and documents that share a signature belong to the block of their smallest one.
2. A block is searched with signature trees (see signature_tree). Blocks with very many
   different documents are cut into tiles, the topmost nodes of the tree; pairs of tiles
   whose sizes allow a match are searched by different tasks.
3. The links found are joined into groups (see components).

Documents with equal sets are one entry of a block, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe.llm import words as W
from stayframe.llm.components import connected_components
from stayframe.llm.scratch import stored
from stayframe.llm.signature_tree import similar_pairs, smallest_linked

#: n-grams in a tile; a set counts as LEAST_WEIGHT of them at least.
TILE_WEIGHT = 1 << 18
LEAST_WEIGHT = 128
#: Signatures that a task packs at once, and documents for each bucket that signatures are dealt to.
SIGNATURES_HELD = 1 << 20
BUCKET_DOCUMENTS = 500
#: The bits of a set's key that travel with its signatures.
SHORT = np.uint64(0xFFFFFFFF)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its n-word runs.

    Words are separated by blanks and A-Z is lower-cased. A text of fewer than n words has
    its whole word sequence as the only entry; a text without words has none.
    """
    for _, data, offsets in W.text_slices(texts):
        words = W.blank_separated(data, offsets)
        hashes = W.word_hashes(words)
        runs = W.run_hashes(hashes, n)
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            if last - first >= n:
                yield np.unique(runs[first : last - n + 1])
            else:
                yield W.run_hashes(hashes[first:last], last - first) if last > first else runs[:0]


def _size_classes(percent: int, largest: int) -> list[int]:
    """Lower bounds of size classes; similar sets are in the same class or in adjacent ones."""
    bounds, ratio = [1], max(1.3, 100 / percent)
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * ratio)))
    return [*bounds, int(bounds[-1] * ratio) + 1, int(bounds[-1] * ratio * ratio) + 2]


def range_signatures(tokens: np.ndarray, percent: int, bounds: list[int]) -> np.ndarray:
    """Signatures of which any two sets with 100 * intersection >= percent * union share one.

    Sets of at most `largest` tokens that are so similar differ in at most `differing`
    tokens. With `differing` + 1 + `spare` ranges, at least 1 + `spare` of them hold the
    same tokens in both. An empty range says little, so it gives no signature, unless the
    set has more than `spare` empty ranges.
    """
    size = len(tokens)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(W.mix(tokens), out=sums[1:])
    own = int(np.searchsorted(bounds, size, "right")) - 1
    found = []
    for k in (own, own + 1):
        if k > own and 100 * size < percent * bounds[k]:
            continue  # no set of the next class is small enough
        largest = bounds[k + 1] - 1
        differing = 2 * largest * (100 - percent) // (100 + percent)
        spare = max(3, differing // 8) if differing else 0
        ranges = differing + 1 + spare
        cuts = np.zeros(ranges + 1, np.int64)
        cuts[1:-1] = np.searchsorted(tokens, (np.arange(1, ranges) * (2.0**64 / ranges)).astype(np.uint64))
        cuts[-1] = size
        signature = W.mix((sums[cuts[1:]] - sums[cuts[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k << 40) + np.arange(ranges, dtype=np.uint64))
        filled = cuts[1:] > cuts[:-1]
        found.append(signature[filled] if ranges - filled.sum() <= spare else signature)
    return np.concatenate(found)


def _set_key(tokens: np.ndarray) -> np.uint64:
    return W.mix(tokens.sum(keepdims=True) + np.uint64(len(tokens)))[0]


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """Per document: id, n_shingles and set_key (null for an empty set)."""
    schema = T.StructType([docs.schema["id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(tokens), int(_set_key(tokens).view(np.int64)) if len(tokens) else None) for tokens in ngram_sets(batch.column("text"), n)]
            sizes, keys = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["id", "n_shingles", "set_key"])

    return docs.mapInArrow(sketch, schema)


def _dealt(signatures: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with its signatures and short set keys, 4 bytes each."""
    bucket = (signatures >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket)
    entries = ((signatures << np.uint64(32)) | keys)[order]
    found, first = np.unique(bucket[order], return_index=True)
    offsets = pa.py_buffer((np.append(first, len(order)) * 8).astype(np.int32))
    packed = pa.Array.from_buffers(pa.binary(), len(found), [None, offsets, pa.py_buffer(entries)])
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), packed], ["bucket", "entries"])


def _met(texts: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """Rows (leader, short_key): sets that share a signature with a set of a smaller short key, the leader.

    Nearly all signatures occur once, so they are shuffled in packed form. What short keys
    and signatures cut to 32 bits in a bucket confuse is told apart when blocks are searched.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        bounds = _size_classes(percent, 1 << 12)
        signatures, keys, held = [], [], 0
        for batch in batches:
            for tokens in ngram_sets(batch.column("text"), n):
                key = _set_key(tokens) if len(tokens) else None
                if key is None or int(key) in seen:
                    continue
                seen.add(int(key))
                if len(tokens) > bounds[-4]:
                    bounds = _size_classes(percent, 2 * len(tokens))
                signatures.append(range_signatures(tokens, percent, bounds))
                keys.append(np.full(len(signatures[-1]), key & SHORT, np.uint64))
                held += len(keys[-1])
                if held >= SIGNATURES_HELD:
                    yield _dealt(np.concatenate(signatures), np.concatenate(keys), buckets)
                    signatures, keys, held = [], [], 0
        if held:
            yield _dealt(np.concatenate(signatures), np.concatenate(keys), buckets)

    def meet(bucket: pa.Table) -> pa.Table:
        entries = np.sort(np.frombuffer(b"".join(bucket.column("entries").to_pylist()), np.uint64))
        signature, key = entries >> np.uint64(32), entries & SHORT
        begins = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        leader = np.repeat(key[begins], np.diff(np.append(begins, len(key))))
        pairs = np.unique(((leader << np.uint64(32)) | key)[leader != key])
        return pa.table({"leader": (pairs >> np.uint64(32)).astype(np.int64), "short_key": (pairs & SHORT).astype(np.int64)})

    return texts.select("text").mapInArrow(sign, "bucket long, entries binary").groupBy("bucket").applyInArrow(meet, "leader long, short_key long").distinct()


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Rows (leader, low, high, id): each member of a block, for each pair of tiles that holds it."""
    ordered = Window.partitionBy("leader").orderBy("n_shingles", "id")
    tiled = members.withColumn("tile", F.floor(F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT))).over(ordered) / TILE_WEIGHT))
    tiles = tiled.groupBy("leader", "tile").agg(F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"))
    low, high = tiles.alias("low"), tiles.alias("high")
    pairs = low.join(high, (F.col("low.leader") == F.col("high.leader")) & (F.col("low.tile") <= F.col("high.tile")) & (100 * F.col("low.largest") >= percent * F.col("high.smallest")))
    pairs = pairs.select("low.leader", F.col("low.tile").alias("low"), F.col("high.tile").alias("high"))
    return pairs.withColumn("tile", F.explode(F.array_distinct(F.array("low", "high")))).join(tiled, ["leader", "tile"]).select("leader", "low", "high", "id")


def _links(blocks: DataFrame, n: int, percent: int) -> DataFrame:
    """Rows (id, linked): each document of a block that is similar to others, with the smallest one it reaches there."""
    schema = T.StructType([blocks.schema["id"], T.StructField("linked", blocks.schema["id"].dataType)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, sets = None, [], []

        def found() -> pa.RecordBatch:
            label = smallest_linked(len(sets), *similar_pairs(sets, percent))
            other = np.flatnonzero(label != np.arange(len(sets)))
            column = pa.array(ids, batch_type)
            return pa.RecordBatch.from_arrays([column.take(pa.array(other)), column.take(pa.array(label[other]))], ["id", "linked"])

        for batch in batches:
            batch_type = batch.column("id").type
            for *block, key, tokens in zip(*(batch.column(c).to_pylist() for c in ("leader", "low", "high", "id")), ngram_sets(batch.column("text"), n), strict=True):
                if block != at:
                    if len(sets) > 1:
                        yield found()
                    at, ids, sets = block, [], []
                ids.append(key)
                sets.append(tokens)
        if len(sets) > 1:
            yield found()

    key = ["leader", "low", "high"]
    return blocks.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, schema)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Rows (id_column, n_shingles, component_id), one per row of docs.

    Two documents are linked when 100 * intersection >= percent * union of their sets of
    n-word runs (see ngram_sets). component_id is the smallest id that links reach, the
    document's own included. Documents with null or empty text, or only blanks, have no
    entries and are linked with nothing. Repeated rows stay; rows with a null id stay and
    take the component of their equals. Other columns of docs are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(texts, n), "similar-documents")
    sets = sketches.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    sets = stored(sets.withColumn("short_key", F.col("set_key").bitwiseAND(F.lit(int(SHORT)))), "similar-documents")

    met = stored(_met(texts, n, percent, 1 + sets.count() // BUCKET_DOCUMENTS), "similar-documents")
    # Different sets with the same short key meet under it, as their signatures can't tell them apart.
    alike = sets.groupBy("short_key").count().where("count > 1").select(F.col("short_key").alias("leader"))
    leaders = met.select("leader").union(alike).distinct()
    members = met.union(leaders.select("leader", F.col("leader").alias("short_key"))).join(sets, "short_key")
    blocks = _blocks(members, percent).join(texts, "id")
    groups = connected_components(stored(_links(blocks, n, percent), "similar-documents"), "id", "linked")

    smallest = sets.withColumnRenamed("id", "node").join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return sketches.select("id", "n_shingles", "set_key").join(smallest, "set_key", "left").select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
