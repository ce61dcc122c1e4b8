"""Periodic runs and fingerprint groups against brute force.  All texts are made up."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import ODD, docs, prose
from vigia.llm import periodic_runs, simhash


def slow_runs(words, least, times):
    """Every maximal stretch of every period, without those whose smallest period is another."""
    found = []
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[at:end + period]
            if end > at and len(run) >= max(least, times * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((at, len(run), period))
            at = end + 1
    return sorted(found)


def repetitive(draw: random.Random, size: int) -> list[str]:
    words = []
    while len(words) < size:
        words += draw.choices("abc", k=draw.randint(1, 5)) * draw.choice([1, 1, 3, 4, 6])
    return words


def test_runs_match_every_period_tried(spark):
    draw = random.Random(3)
    texts = ODD + ["a " * 5, "a " * 6, "\ta b a b a b a b\n", "a A " * 3, "x " * 3000 + "y"]
    texts += [" ".join(repetitive(draw, draw.randint(1, 60))) for _ in range(300)] + [prose(4, 50) + " " + f"{prose(5, 7)} " * 4]
    for least, times in ((6, 4), (9, 3)):
        rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs(spark, texts), least, times).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            words = [w.decode() for w in (text or "").encode().split()]
            runs = [(0, 3000, 1)] if text and text.startswith("x x") else slow_runs(words, least, times) if len(words) < 500 else []
            again = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert [tuple(r) for r in rows[i]["runs"]] == runs
            assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in again)


def test_longest_run_is_reported_and_few_repeats_are_refused(spark):
    found = periodic_runs.periodic_runs(docs(spark, ["a " * 6 + "b c " * 4 + "d " * 8, "one"]))
    rows = periodic_runs.digest_runs(found).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (3, 6, 8, 2, 4000) and tuple(rows[1])[1:6] == (0, None, None, None, None)
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(docs(spark, ["a"]), times=2)


def slow_fingerprint(text, width):
    words = (text or "").encode().lower().split()
    runs = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(max(1, len(words) - width + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(r >> bit & 1 for r in runs) > len(runs))


def test_fingerprint_groups_match_all_pairs(spark):
    base = prose(8, 300).split()
    texts = ODD + [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 300, 5)] + ["One", "a b", "a b"]
    rows = docs(spark, texts).unionByName(docs(spark, [None]).withColumn("doc_id", F.lit(None).cast("long")))
    got = {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in simhash.simhash_groups(rows, 3, 2).collect()}
    bits = [slow_fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert got == {**{i: (b, g) for i, (b, g) in enumerate(zip(bits, group))}, None: (0, None)}
    assert simhash.simhash_groups(docs(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("width", [16, 8, 4])
def test_finer_tiles_lose_no_pair(spark, monkeypatch, width):
    monkeypatch.setattr(simhash, "TILE", 3)
    draw = random.Random(9)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints += [p ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for p in prints] + [p ^ 0b10101 for p in prints]
    rows = [(i, p - (1 << 64) * (p >> 63)) for i, p in enumerate(dict.fromkeys(prints))]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "id long, bits long"), 2, width).collect()
    close = {(a, b) for a, x in rows for b, y in rows if a < b and (x ^ y) % (1 << 64) and ((x ^ y) % (1 << 64)).bit_count() <= 2}
    assert {(min(r), max(r)) for r in links} == close and len(close) >= 55
