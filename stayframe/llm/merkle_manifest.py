"""A manifest that proves which rows a dataset held, as one SHA-256 tree per group of rows.

Inner nodes keep copies of the hash state before each child. To see what a changed row does
to the root, the state before its place is resumed with the new digest and the siblings to
its right; those to its left aren't hashed again.

hashlib can't give such states away, so SHA-256 is worked out here with NumPy, for many
nodes at once. Trees are built and read in blocks of BLOCK_LEVELS levels: each task has one
block, and blocks are the leaves of further blocks up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe.llm.scratch import stored
from stayframe.operators.ordering import quantile_bucket, row_positions, text_bucket

#: Children of a node, and levels of a block: 4,096 leaves each.
FAN_OUT, BLOCK_LEVELS = 2, 12
BLOCK = FAN_OUT**BLOCK_LEVELS

PRIMES = [n for n in range(2, 312) if all(n % k for k in range(2, n))]


def _root_fraction(n: int, degree: int) -> int:
    """The first 32 bits after the point of a root of n."""
    low, high = 0, n << 32
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**degree <= n << 32 * degree else (low, middle - 1)
    return low & 0xFFFFFFFF


#: The constants of SHA-256 are such fractions.
START = np.array([_root_fraction(p, 2) for p in PRIMES[:8]], np.uint32)
ROUNDS = np.array([_root_fraction(p, 3) for p in PRIMES], np.uint32)
HEX = np.array([list(f"{b:02x}".encode()) for b in range(256)], np.uint8)

#: An inner node: how many children it has, the state before each child, and the children.
NODE = np.dtype([("n", "u4"), ("before", "u4", (FAN_OUT, 8)), ("children", "u4", (FAN_OUT, 8))])
#: A step from a child to the root: its place in the node above.
STEP = np.dtype([("slot", "u4"), ("node", NODE)])


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x >> np.uint32(bits) | x << np.uint32(32 - bits)


def _absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states (n, 8) after one more block of 16 words each."""
    w = list(blocks.T)
    for i in range(16, 64):
        a, b = w[i - 15], w[i - 2]
        w.append(w[i - 16] + (_turned(a, 7) ^ _turned(a, 18) ^ a >> np.uint32(3)) + w[i - 7] + (_turned(b, 17) ^ _turned(b, 19) ^ b >> np.uint32(10)))
    a, b, c, d, e, f, g, h = states.T
    for k, word in zip(ROUNDS, w, strict=True):
        new = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (e & f ^ ~e & g) + k + word
        h, g, f, e = g, f, e, d + new
        a, b, c, d = new + (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + (a & b ^ a & c ^ b & c), a, b, c
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def _hex_words(digests: np.ndarray) -> np.ndarray:
    """Digests as lower-case hex text: 64 bytes, which are one block of SHA-256."""
    return HEX[digests.astype(">u4").view(np.uint8)].reshape(len(digests), 64).view(">u4").astype(np.uint32)


def _finish(states: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Digests of inputs of n_blocks whole blocks: the last block only has the end mark and the length in bits."""
    last = np.zeros((len(states), 16), np.uint32)
    last[:, 0], last[:, 15] = 1 << 31, n_blocks * 512
    return _absorb(states, last)


def _digests(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").astype(np.uint32).reshape(-1, 8)


def _as_binary(digests: np.ndarray) -> pa.Array:
    return pa.array([d.tobytes() for d in digests.astype(">u4")], pa.binary())


def parents_of(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes above some digests, FAN_OUT to a node, and their digests."""
    nodes = np.zeros(-(-len(digests) // FAN_OUT), NODE)
    states = np.tile(START, (len(nodes), 1))
    for slot in range(FAN_OUT):
        here = digests[slot::FAN_OUT]
        nodes["before"][:, slot] = states
        nodes["children"][: len(here), slot] = here
        nodes["n"][: len(here)] += 1
        states[: len(here)] = _absorb(states[: len(here)], _hex_words(here))
    return nodes, _finish(states, nodes["n"])


def resumed(digests: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Digests of the nodes above if digests (n, 8) take the places that steps (n) name."""
    node, slot = steps["node"], steps["slot"]
    states = _absorb(node["before"][np.arange(len(slot)), slot], _hex_words(digests))
    for sibling in range(1, FAN_OUT):
        right = np.flatnonzero((slot < sibling) & (sibling < node["n"]))
        states[right] = _absorb(states[right], _hex_words(node["children"][right, sibling]))
    return _finish(states, node["n"])


def _steps(nodes: np.ndarray, n_leaves: int) -> np.ndarray:
    """The steps (n_leaves, levels) from each leaf of a block up to its top."""
    place, at, width, steps = np.arange(n_leaves), 0, n_leaves, []
    while at < len(nodes):
        step = np.zeros(n_leaves, STEP)
        place, step["slot"] = np.divmod(place, FAN_OUT)
        step["node"] = nodes[at + place]
        steps.append(step)
        width = -(-width // FAN_OUT)
        at += width
    return np.stack(steps, axis=1) if steps else np.zeros((n_leaves, 0), STEP)


def _proofs(steps: np.ndarray) -> list[str]:
    """SHA-256 of all siblings on each way (n, levels) to the root, as hex text, level by level and left to right."""
    node = steps["node"]
    slots = np.arange(FAN_OUT)
    siblings = (slots != steps["slot"][..., None]) & (slots < node["n"][..., None])
    text = HEX[node["children"][siblings].astype(">u4").view(np.uint8)].tobytes()
    ends = 64 * np.cumsum(siblings.sum(axis=(1, 2)))
    return [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class Manifest(NamedTuple):
    rows: DataFrame  # id, tree, leaf, position, size
    blocks: DataFrame  # the lowest blocks of nodes, each with its way to the root
    root: str | None  # hex digest of the whole dataset; None without rows


def row_digest(*columns: str) -> Column:
    """SHA-256 of some values: ``-`` for null, else the number of bytes as UTF-8, a colon and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256))


def _levels(size: int) -> int:
    """Levels above so many leaves."""
    levels = 0
    while FAN_OUT**levels < size:
        levels += 1
    return levels


def _blocks(leaves: DataFrame, name: str) -> DataFrame:
    """Rows (tree, position, size, n, digest, nodes), one per block of leaves (tree, position, size, digest); size counts the rows of a tree."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        size, digests, levels = rows["size"][0].as_py(), _digests(rows["digest"]), [np.zeros(0, NODE)]
        for _ in range(min(BLOCK_LEVELS, _levels(size))):
            nodes, digests = parents_of(digests)
            levels.append(nodes)
        return pa.table({"tree": rows["tree"][:1], "position": [rows["position"][0].as_py() // BLOCK], "size": [-(-size // BLOCK)], "n": [len(rows)], "digest": _as_binary(digests), "nodes": [np.concatenate(levels).tobytes()]})

    blocks = leaves.select("tree", "position", "size", "digest", F.floor(F.col("position") / BLOCK).alias("block")).groupBy("tree", "block")
    return stored(blocks.applyInArrow(build, "tree string, position long, size long, n long, digest binary, nodes binary"), name)


def _tiers(leaves: DataFrame, name: str) -> list[DataFrame]:
    """Blocks over leaves, blocks over those, and so on until each tree has one."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    tiers = [_blocks(leaves, f"{name}-blocks")]
    while most > BLOCK:
        most = -(-most // BLOCK)
        tiers.append(_blocks(tiers[-1], f"{name}-blocks"))
    return tiers


def _ways_of_leaves(blocks: DataFrame) -> DataFrame:
    """Rows (tree, position, way, subroot) of the leaves of blocks: all steps from a leaf to the root."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, first = row["n"], row["position"] * BLOCK
                ways = [steps.tobytes() + row["way"] for steps in _steps(np.frombuffer(row["nodes"], NODE), n)]
                yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * n), pa.array(range(first, first + n)), pa.array(ways, pa.binary()), pa.array([row["subroot"]] * n, pa.binary())], ["tree", "position", "way", "subroot"])

    return blocks.select("tree", "position", "n", "nodes", "way", "subroot").mapInArrow(find, "tree string, position long, way binary, subroot binary")


def _with_ways(tiers: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The lowest blocks with their ways to the root, given those of each tree's top (tree, way, subroot)."""
    blocks = tiers[-1].join(ways, "tree")
    for tier in reversed(tiers[:-1]):
        blocks = tier.join(_ways_of_leaves(blocks), ["tree", "position"])
    return blocks


def _bucket(rows: DataFrame, column: str) -> Column:
    return text_bucket(rows, column) if isinstance(rows.schema[column].dataType, T.StringType) else quantile_bucket(rows, column)


def manifest(docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "lang") -> Manifest:
    """Hash all rows of docs over some columns, then one tree per group, then all groups.

    Rows of a group are ordered by id, groups by name; nulls come first in both. Of FAN_OUT
    consecutive digests each, written as hex text, the next level is made, until one is left.
    Rows that share an id are ordered by their digests. All tables are kept in the shared folder.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = stored(docs.select(F.col(id_column).alias("id"), tree.alias("tree"), row_digest(*columns).alias("leaf")), "row-digests")
    placed = row_positions(rows, ["id", "leaf"], _bucket(rows, "id"), ["tree"]).join(rows.groupBy("tree").agg(F.count("*").alias("size")), "tree")
    placed = stored(placed, "placed-digests")
    tiers = _tiers(placed.withColumnRenamed("leaf", "digest"), "group")

    subroots = tiers[-1].select("tree", "digest")
    groups = stored(row_positions(subroots, ["tree"], text_bucket(subroots, "tree")), "subroots")
    over_groups = _tiers(groups.select(F.lit("").alias("tree"), "position", F.lit(groups.count()).cast("long").alias("size"), "digest"), "root")
    top = over_groups[-1].select("tree", F.lit(b"").alias("way"), F.lit(None).cast("binary").alias("subroot"))
    ways = _ways_of_leaves(_with_ways(over_groups, top)).select("position", "way").join(groups, "position")
    blocks = stored(_with_ways(tiers, ways.select("tree", "way", F.col("digest").alias("subroot"))), "manifest")
    root = over_groups[-1].first()
    return Manifest(placed, blocks, root and root["digest"].hex())


def verified(recorded: Manifest, found: DataFrame) -> DataFrame:
    """Check rows as they are now (id, digest) against a manifest, one row per recorded row.

    Columns: id, leaf (recorded), subroot, root, proof_sha256 (a digest of all siblings on the
    way to the root), folded_root (the root that follows from the digest found) and verified.
    A row that isn't found has no folded_root and isn't verified. Rows that share an id are
    paired in the order of their digests; rows that were never recorded are left out.
    """

    def fold(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        inner = _steps(np.frombuffer(blocks["nodes"][0].as_py(), NODE), len(rows))
        way = np.frombuffer(blocks["way"][0].as_py(), STEP)
        steps = np.concatenate([inner, np.broadcast_to(way, (len(rows), len(way)))], axis=1)
        digests = _digests(rows["digest"].fill_null(b"\0" * 32))
        for level in steps.T:
            digests = resumed(digests, level)
        roots = [digest.hex() if there else None for digest, there in zip(_as_binary(digests).to_pylist(), rows["digest"].is_valid().to_pylist(), strict=True)]
        return pa.table([rows["id"], rows["leaf"], pa.array(_proofs(steps)), pa.array(roots, pa.string()), pa.array([blocks["subroot"][0].as_py()] * len(rows), pa.binary())], schema.names)

    def numbered(rows: DataFrame, digest: str) -> DataFrame:
        return rows.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy(digest)))

    now = numbered(found.select(F.col("id").alias("found_id"), F.col("id"), "digest"), "digest").withColumnRenamed("nth", "found_nth").drop("id")
    rows = numbered(recorded.rows, "leaf").join(now, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("nth") == F.col("found_nth")), "left")
    rows = rows.select("id", "tree", "leaf", "position", "digest", F.floor(F.col("position") / BLOCK).alias("block"))
    blocks = recorded.blocks.select("tree", F.col("position").alias("block"), "nodes", "way", "subroot")
    schema = T.StructType([rows.schema["id"], rows.schema["leaf"], *(T.StructField(c, T.StringType()) for c in ("proof_sha256", "folded_root")), T.StructField("subroot", T.BinaryType())])
    checked = rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(fold, schema)
    root = F.lit(recorded.root).cast("string")
    hexed = {c: F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot")}
    return checked.select("id", hexed["leaf"], hexed["subroot"], root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
