"""Conversation repair against a search over all edits.  All turns are made up."""

import random
import re
from heapq import heappop, heappush

from vigia.llm import conversation_repair as repair


def slow_repair(turns):
    """Tries edits in order of cost, then of their letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, out = heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit
        role, fault = turns[at] if at < len(turns) else (None, repair.BLANK)
        ways = [(3, "I", at, r) for r in "ua"] + [(4, "D", at + 1, "")] * (at < len(turns))
        if fault != repair.BLANK:
            extra = 3 * (fault == repair.TRUNCATED)
            ways += [(extra, "K", at + 1, role)] + [(extra + 3, "R", at + 1, r) for r in "ua"]
        for more, letter, to, r in ways:
            if re.fullmatch("s?(ua)*u?", out + r):
                heappush(heap, (cost + more, audit + letter, to, out + r))


def test_parse_finds_the_cheapest_edits():
    draw = random.Random(4)
    for _ in range(600):
        turns = tuple((draw.choice("suat "), draw.choice([0, 1, 2, 2, 2])) for _ in range(draw.randint(0, 5)))
        assert repair.parse(turns) == slow_repair(turns)


def test_conversations_are_repaired(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 3, "user", "Why?"), (1, 4, "assistant", "So"), (1, 5, "assistant", " \t"),
            (2, None, None, None), (3, 2, "assistant", "Yes! \n"), (3, 1, "user", "Is it?"), (4, 7, "tool", "Done."), (4, None, "user", "Go.")]
    rows += [(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i != 1501]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, plan string")
    got = {r["conv_id"]: r for r in repair.repair_conversations(turns).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert tuple(got[1][c] for c in columns) == (1, 1, 1, 1, 2, 11, "KKDKD")
    assert [tuple(t) for t in got[1]["repaired"]] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So")]
    assert tuple(got[2][c] for c in columns) == (0, 1, 0, 0, 0, 4, "D") and got[2]["repaired"] == []
    assert tuple(got[3][c] for c in columns) == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[4][c] for c in columns) == (0, 0, 0, 0, 1, 3, "KR")
    assert [tuple(t) for t in got[4]["repaired"]] == [("user", "Go."), ("assistant", "Done.")]
    assert (got[5]["gaps"], got[5]["illegal"], got[5]["cost"], len(got[5]["repaired"])) == (1, 1, 3, 3000)
    assert ("assistant", "") in [tuple(t) for t in got[5]["repaired"]]
    assert repair.repair_conversations(turns.limit(0)).count() == 0
