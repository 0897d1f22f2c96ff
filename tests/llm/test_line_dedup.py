"""Removal of common lines against plain Python, on made-up rows."""

import random
import string
from collections import defaultdict

from stayframe.llm import line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def expected(rows, least_chars, least_documents):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == i]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_common_lines_equal_plain_python(docs):
    rng = random.Random(7)
    lines = ["Home | About", "  home | about\t", "ÉTÉ été", "été été", "", " ", "ab", "x" * 3000, "one\rtwo three", " ab cd "]
    rows = [(i, "\n".join(rng.choice(lines) + rng.choice(["", "", str(rng.randrange(4))]) for _ in range(rng.randrange(9)))) for i in range(60)]
    rows += [(None, "Home | About\nhome | about"), (None, "Home | About"), (5, "Home | About"), (5, "Home | About"), (70, None), (71, ""), (72, "\n\n"), (73, "long " * 30000 + "\nhome | about")]
    for least_chars, least_documents in ((5, 3), (1, 2)):
        got = line_dedup.without_common_lines(docs(rows), least_chars, least_documents).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows, least_chars, least_documents)))


def test_a_full_filter_changes_nothing(docs):
    rows = [(i, "\n".join([f"line number {i % 7}", f"line {i % 3}", *(f"line number {i} {k}" for k in range(100))])) for i in range(40)]
    got = line_dedup.without_common_lines(docs(rows), 6, 3, filter_bits=11).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 6, 3))


def test_whole_rows_and_empty_tables(docs):
    kept = line_dedup.without_common_lines(docs([(1, "same line"), (2, "same line")]), 1, 2, keep_rows=True).orderBy("doc_id").collect()
    assert [(r["text"], r["row"]["text"], r["row"]["id"]) for r in kept] == [("", "same line", 0), ("same line", "same line", 0)]
    assert line_dedup.without_common_lines(docs([(1, "x")]).where("false")).count() == 0
