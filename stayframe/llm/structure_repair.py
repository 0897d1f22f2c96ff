"""Cheapest repair of conversations whose turns are missing, repeated, blank or out of turn.

A sound conversation is empty, or has an optional system turn and then pairs of a user and
an assistant turn. Each row can be kept, given another role or deleted, and empty turns can
be inserted. A depth-first branch-and-bound search finds the cheapest edits of a
conversation. It sees only the first letter of each role and what is wrong with each row;
texts stay in Spark.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.llm.expressions import BLANKS, count_of

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: What is wrong with a row: no visible character, same role and text as an earlier row, last sentence unfinished.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

#: The roles that may follow in each state, by first letter, with the state they lead to. A conversation may end in the states ENDS.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: Roles that can be given to a row or inserted.
GIVEN = {"u": "user", "a": "assistant"}
ORDERLY_PAIRS = ("su", "ua", "au")


def _edits(initials: str, faults: str, row: int, state: int) -> list[tuple[str, int, int, int]]:
    """Possible edits (letter, cost, next row, next state) at a row, or after the last one, in the order of their letters."""
    given = [then for role, then in NEXT[state].items() if role in GIVEN]
    inserted = [(INSERT, INSERT_COST, row, then) for then in given]
    if row == len(initials):
        return inserted
    deleted = (DELETE, DELETE_COST, row + 1, state)
    if faults[row] in (BLANK, DUPLICATE):
        return [deleted, *inserted]
    extra = TRUNCATED_COST if faults[row] == TRUNCATED else 0
    kept = [(KEEP, extra, row + 1, NEXT[state][initials[row]])] if initials[row] in NEXT[state] else []
    return [deleted, *inserted, *kept, *((REROLE, REROLE_COST + extra, row + 1, then) for then in given)]


def _suffix_bounds(initials: str, faults: str) -> list[list[float]]:
    """The least that the edits from each row and state on can cost."""
    bounds = [[float("inf")] * len(NEXT) for _ in range(len(initials) + 1)]
    for state in ENDS:
        bounds[-1][state] = 0
    for row in reversed(range(len(bounds))):
        for _ in NEXT:  # inserted turns lead from state to state within a row
            for state in range(len(NEXT)):
                bounds[row][state] = min(bounds[row][state], *(cost + bounds[to][then] for _, cost, to, then in _edits(initials, faults, row, state)))
    return bounds


@lru_cache(maxsize=1 << 14)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound; of equally cheap ones, the first in ASCII order.

    Edits that promise the least total are followed first, and equal ones by their letters. So
    whatever reaches a node or an end later at the same cost is also later in ASCII order, and
    a way is given up unless it is strictly cheaper. The bounds are tight, so the time grows
    with the number of rows.
    """
    bounds = _suffix_bounds(initials, faults)
    best_cost, best = float("inf"), None
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, 0, 0, None)]
    while stack:
        cost, row, state, path = stack.pop()
        if cost + bounds[row][state] >= best_cost or reached.get((row, state), best_cost) <= cost:
            continue
        reached[row, state] = cost
        if row == len(initials) and state in ENDS:
            best_cost, best = cost, path
            continue
        edits = sorted(_edits(initials, faults, row, state), key=lambda e: (e[1] + bounds[e[2]][e[3]], e[0]), reverse=True)
        stack.extend((cost + more, to, then, (letter, path)) for letter, more, to, then in edits)
    letters = []
    while best:
        letter, best = best
        letters.append(letter)
    return best_cost, "".join(reversed(letters))


def turns_after(initials: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that edits leave: the row each comes from, if any, and the role it is given, if any."""
    turns, row, state = [], 0, 0
    for letter in audit:
        if letter == KEEP:
            turns.append((row, None))
            state = NEXT[state][initials[row]]
        elif letter != DELETE:
            role = next(role for role in NEXT[state] if role in GIVEN)
            turns.append((None if letter == INSERT else row, GIVEN[role]))
            state = NEXT[state][role]
        row += letter != INSERT
    return turns


def _repairs(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    found = []
    for letters, wrong in zip(initials, faults, strict=True):
        cost, audit = cheapest_edits(letters, wrong)
        illegal = sum(a + b not in ORDERLY_PAIRS for a, b in zip(letters, letters[1:]))
        found.append((cost, audit, illegal, [{"row": row, "role": role} for row, role in turns_after(letters, audit)]))
    return pd.DataFrame(found, columns=["cost", "audit", "illegal", "turns"])


def repaired(conversations: DataFrame) -> DataFrame:
    """One row per conversation of the table (conv_id, turn, role, text): what was wrong, the edits, and the repaired turns.

    The rows of a conversation are taken by turn, null turns first, and equal turns by role
    and text. Null roles and texts count as one space. A row's first fault counts:

    * blank: no visible character; has to be deleted
    * duplicate: role and text of an earlier row; has to be deleted
    * truncated: the last visible character isn't one of ``.!?``

    gaps counts the turn numbers missing between the first and the last, illegal the
    neighbours whose roles can't follow each other. audit has one letter per edit: D (delete),
    I (insert an empty turn), K (keep) or R (give another role). turns is an array of
    (role, text). As a conversation is one row of the result, it is put together by one task;
    extra columns are left out. A null conv_id is a conversation of its own.
    """
    place = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    bare = F.btrim("text", F.lit(BLANKS))
    fault = F.when(bare == "", BLANK).when(F.col("earlier") > 0, DUPLICATE).when(~F.right(bare, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Dealt out by conversation once, for the window and for the groups.
    judged = rows.repartition("conv_id").withColumn("earlier", F.row_number().over(place) - 1).withColumn("fault", fault)
    chats = judged.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "earlier", "fault"))).alias("rows"))
    initials = F.concat_ws("", F.transform("rows", lambda r: F.when(r["role"] == "", " ").otherwise(F.left(r["role"], F.lit(1)))))
    repair = F.pandas_udf(_repairs, "cost long, audit string, illegal long, turns array<struct<row int, role string>>")
    found = chats.withColumn("found", repair(initials, F.concat_ws("", "rows.fault")))
    turns = F.filter("rows.turn", lambda turn: turn.isNotNull())
    gaps = F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns))

    def n_of(kind: str):
        return count_of(F.col("rows.fault"), lambda f: f == kind)

    return found.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        n_of(BLANK).alias("blank"),
        n_of(DUPLICATE).alias("duplicate"),
        n_of(TRUNCATED).alias("truncated"),
        "found.illegal",
        "found.cost",
        "found.audit",
        F.transform("found.turns", lambda t: F.struct(F.coalesce(t["role"], F.get("rows", t["row"])["role"]).alias("role"), F.coalesce(F.get("rows", t["row"])["text"], F.lit("")).alias("text"))).alias("turns"),
    )


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The repairs of all conversations, with a digest of ``role:text`` lines in place of the repaired turns."""
    said = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    return repaired(conversations).withColumn("repaired_sha256", F.sha2(F.encode(said, "UTF-8"), 256)).drop("turns")
