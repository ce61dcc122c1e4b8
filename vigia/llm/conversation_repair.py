"""Cheapest repair of a conversation's turn order, by weighted parsing over spans."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, TRUNCATED, SOUND = 0, 1, 2
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

# Where a repaired conversation can stand: at its start, after the system turn, after a
# user turn, after an answer.  It may end at the start (empty) or after an answer.
START, SYSTEM, USER, ANSWER = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ANSWER, (ANSWER, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}

# A cell is the cheapest way to get from one place to another over a span of turns: its
# cost, and one letter for each edit.  A chart entry has a cell for each pair of places.
Cell = tuple[int, str]
Chart = dict[tuple[int, int], Cell]


def join(left: Chart, right: Chart) -> Chart:
    """Cells of two neighbouring spans taken together."""
    best: Chart = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, others) in right.items():
            if b == c:
                cell = (cost + more, edits + others)
                if (a, d) not in best or cell < best[a, d]:
                    best[a, d] = cell
    return best


def _inserted() -> Chart:
    """Cells of an empty span: turns may be inserted until nothing gets cheaper."""
    still = {(p, p): (0, "") for p in range(4)}
    one = still | {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role in ROLES}
    return join(join(one, one), one)


@lru_cache(1 << 12)
def _turn(role: str, fault: int) -> Chart:
    """Cells of a single turn with insertions around it."""
    cells: Chart = {(p, p): (DELETE, "D") for p in range(4)}
    if fault != BLANK:
        extra = CUT_SHORT if fault == TRUNCATED else 0
        for (p, r), q in NEXT.items():
            ways = [(extra, "K")] * (r == role) + [(extra + REROLE, "R")] * (r in ROLES)
            cells |= {(p, q): min(ways)} if ways else {}
    return join(join(_inserted(), cells), _inserted())


@lru_cache(1 << 14)
def parse(turns: tuple[tuple[str, int], ...]) -> Cell:
    """Cost and edits of the cheapest repair; the first in ASCII order among equals.

    ``turns`` has each turn's role initial and fault.  The grammar's rules are
    ``(a to c) -> (a to b) (b to c)`` for all places a, b, c.  They let a span be cut
    anywhere, so one cut of each is enough: spans of one turn are joined to spans of two,
    four and so on.
    """
    spans = [_turn(*t) for t in turns] or [_inserted()]
    while len(spans) > 1:
        spans = [join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][START, end] for end in (START, ANSWER) if (START, end) in spans[0])


def edits_of(audit: str, roles: list[str]) -> list[tuple[int | None, str | None]]:
    """For each repaired turn, the position it comes from and its new role, if it has one."""
    place, at, out = START, 0, []
    for edit in audit:
        role = roles[at] if edit == "K" else "a" if place == USER else "u"
        if edit != "D":
            out.append((None if edit == "I" else at, None if edit == "K" else ROLES[role]))
            place = NEXT[place, role]
        at += edit != "I"
    return out


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _plans(turns: pa.Array) -> pa.Array:
    """Counts faults and parses conversations, given role initial, fault and digest of each turn."""
    plans = []
    for rows in turns.to_pylist():
        seen, codes, blank, duplicate = set(), [], 0, 0
        for r in rows:
            again = r["fault"] != BLANK and r["digest"] in seen
            codes.append((r["initial"], BLANK if again else r["fault"]))  # repeats have to go, as blanks do
            blank, duplicate = blank + (r["fault"] == BLANK), duplicate + again
            seen.add(r["digest"])
        roles = [role for role, _ in codes]
        cost, audit = parse(tuple(codes))
        plans.append({"blank": blank, "duplicate": duplicate, "truncated": sum(fault == TRUNCATED for _, fault in codes),
                      "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                      "cost": cost, "audit": audit, "edits": [{"at": at, "role": role} for at, role in edits_of(audit, roles)]})
    edits = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))
    return pa.array(plans, pa.struct([*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("edits", edits)]))


def _fault(text: Column) -> Column:
    """Blank texts have no character but ASCII white space; truncated ones don't end in
    a full stop, question mark or exclamation mark."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return F.when(last == "", BLANK).when(last.isin(".", "?", "!"), SOUND).otherwise(TRUNCATED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Finds the cheapest edits that make a conversation an optional system turn followed
    by pairs of user turn and answer, or empty.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``.  Keeping a turn is free, giving it
    the role user or assistant costs 3, deleting it 4, inserting an empty user turn or answer
    3.  Blank turns and repeats of an earlier role and text must be deleted; a turn that
    breaks off costs 3 more unless it is deleted.

    Returns for each conversation ``gaps`` (turn numbers missing between the first and last),
    ``blank``, ``duplicate`` and ``truncated`` (turns by first fault), ``illegal`` (neighbours in
    the wrong order), ``cost``, ``audit`` (K, R, D or I for each edit, in order; of equally cheap
    ones the first in ASCII order) and ``repaired``, an array of (role, text).

    A NULL role or text counts as one space.  Turns are taken by number, NULLs first, then by
    role and text.  A conversation is parsed in one task, because it becomes one row; only
    three small values of each turn go there.
    """
    blank = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.struct("turn", blank("role"), blank("text")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    codes = F.transform("t", lambda t: F.struct(F.substring(t["role"], 1, 1).alias("initial"), _fault(t["text"]).alias("fault"),
                                                F.xxhash64(t["role"], t["text"]).alias("digest")))
    number = F.transform("t", lambda t: t["turn"].cast("long"))
    known = F.array_distinct(F.filter(number, lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(known) - F.array_min(known) + 1 - F.size(known), F.lit(0)).cast("long")
    turn = lambda e: F.struct(F.coalesce(e["role"], F.get("t", e["at"])["role"]).alias("role"),
                              F.coalesce(F.get("t", e["at"])["text"], F.lit("")).alias("text"))
    plan = F.arrow_udf(_plans, ", ".join(f"{name} long" for name in _COUNTS) + ", audit string, edits array<struct<at:int,role:string>>")
    return (talks.withColumn("plan", plan(codes))
            .select("conv_id", gaps.alias("gaps"), "plan.*", F.transform("plan.edits", turn).alias("repaired")).drop("edits"))


def digest_repaired(repaired: DataFrame) -> DataFrame:
    """The repaired turns as a digest of ``role:text`` lines."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("repaired")
