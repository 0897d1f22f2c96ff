"""Manifests and their checks against trees built with hashlib."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from stayframe.llm import merkle_manifest

COLUMNS = ("doc_id", "text")


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def digest(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(digests):
    out = [digests]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def expected(rows, changed):
    """Rows (id, leaf, subroot, root, proof, folded root, verified) for rows (id, text, lang)."""
    groups = defaultdict(list)
    for i, text, lang in rows:
        groups[lang].append((i is not None, i or 0, digest((i, text)), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for *_, leaf, _ in sorted(groups[g], key=lambda r: r[:3])]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    for place, g in enumerate(names):
        for k, (*_, leaf, i) in enumerate(sorted(groups[g], key=lambda r: r[:3])):
            folded, siblings = changed.get(i, leaf), []
            for tree, at in ((trees[g], k), (top, place)):
                for level in tree[:-1]:
                    run = level[at // 2 * 2 : at // 2 * 2 + 2]
                    siblings += run[: at % 2] + run[at % 2 + 1 :]
                    run[at % 2] = folded
                    folded, at = sha(*run), at // 2
            yield i, leaf, trees[g][-1][0], top[-1][0], sha(*siblings), folded, folded == top[-1][0]


def test_sha256_of_whole_blocks():
    digests = np.arange(24, dtype=np.uint32).reshape(3, 8)
    nodes, above = merkle_manifest.parents_of(digests)
    hexed = [d.astype(">u4").tobytes().hex() for d in digests]
    assert [d.astype(">u4").tobytes().hex() for d in above] == [sha(*hexed[:2]), sha(hexed[2])]
    assert nodes["n"].tolist() == [2, 1]


@pytest.mark.parametrize("block_levels", [12, 2])
def test_verified_rows_equal_plain_python(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 2**block_levels)
    rows = [(i, f"text {i}", ("en", "de", None, "", "é")[i % 7 % 5]) for i in range(45)] + [(None, "no id", "en"), (50, None, "en"), (51, "", "one"), (52, "long " * 50000, "en"), (60, "same", "fr"), (60, "same", "fr")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, tree int")
    found = table.selectExpr("doc_id", "if(doc_id in (3, 51), 'changed', text) AS text").select("*", merkle_manifest.row_digest(*COLUMNS).alias("digest"))
    got = merkle_manifest.verified(merkle_manifest.manifest(table, COLUMNS), found.selectExpr("doc_id AS id", "digest")).collect()
    changed = {3: digest((3, "changed")), 51: digest((51, "changed"))}
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows, changed)))
    assert sum(not r["verified"] for r in got) == 2


def test_missing_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", "en"), (2, "b", "en")], "doc_id long, text string, lang string")
    found = table.where("doc_id = 1").select(table["doc_id"].alias("id"), merkle_manifest.row_digest(*COLUMNS).alias("digest"))
    got = {r["id"]: (r["folded_root"] is None, r["verified"]) for r in merkle_manifest.verified(merkle_manifest.manifest(table, COLUMNS), found).collect()}
    assert got == {1: (False, True), 2: (True, False)}
    nothing = merkle_manifest.manifest(table.where("false"), COLUMNS)
    assert nothing.root is None and merkle_manifest.verified(nothing, found).count() == 0
