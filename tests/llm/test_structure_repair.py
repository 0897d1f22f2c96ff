"""Repairs of conversations against a search over all edits, on made-up chats."""

import heapq
import random
import re

from stayframe.llm import structure_repair

SOUND, BEGINNING = re.compile("(s?(ua)+)?"), re.compile("(s?(ua)*u?)?")


def cheapest_by_brute_force(initials, faults):
    """Try edits in the order of (cost, letters) until a whole conversation is sound."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, row, roles = heapq.heappop(queue)
        if row == len(initials) and SOUND.fullmatch(roles):
            return cost, letters
        if (row, roles) in seen:
            continue
        seen.add((row, roles))
        edits = [("I", 3, row, role) for role in "ua"]
        if row < len(initials):
            edits.append(("D", 4, row + 1, ""))
            if faults[row] not in "bd":
                extra = 3 * (faults[row] == "t")
                edits += [("K", extra, row + 1, initials[row])] + [("R", 3 + extra, row + 1, role) for role in "ua"]
        for letter, more, to, role in edits:
            if BEGINNING.fullmatch(roles + role):
                heapq.heappush(queue, (cost + more, letters + letter, to, roles + role))


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(8)
    for _ in range(400):
        n = rng.randrange(7)
        initials, faults = "".join(rng.choice("suuaa ") for _ in range(n)), "".join(rng.choice("....bdt") for _ in range(n))
        assert structure_repair.cheapest_edits(initials, faults) == cheapest_by_brute_force(initials, faults)


def test_long_conversations_take_linear_time():
    cost, audit = structure_repair.cheapest_edits("ua" * 20000 + "u", "." * 40001)
    assert cost == 3 and audit == "K" * 40001 + "I"


def test_repaired_conversations(spark):
    # Made-up chats with each kind of fault.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Well"),
        (2, 0, "assistant", "Alone!"), (3, None, None, None), (4, 0, "user", " \n"), (None, 7, "user", "Who?"), (None, 8, "assistant", "Me. "),
        (5, 2, "assistant", "b."), (5, 1, "user", "a."), (6, 0, "", "No role."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, rows string")
    got = {r["conv_id"]: (*list(r)[1:-1], [tuple(t) for t in r["turns"]]) for r in structure_repair.repaired(table).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", [("system", "Be brief."), ("user", "Hi."), ("assistant", "Well")]),
        2: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Alone!")]),
        3: (0, 1, 0, 0, 0, 4, "D", []),
        4: (0, 1, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "Who?"), ("assistant", "Me. ")]),
        5: (0, 0, 0, 0, 0, 0, "KK", [("user", "a."), ("assistant", "b.")]),
        6: (0, 0, 0, 0, 0, 4, "D", []),
    }
    assert structure_repair.repaired(table.where("false")).count() == 0
