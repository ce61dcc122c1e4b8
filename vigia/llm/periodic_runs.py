"""Runs of words that repeat with a period, found while a suffix automaton is read again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import Words, blocks, mix

LEAST = 6
TIMES = 4
GRAM = 3


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of each state, and the state that each prefix ends in."""
    steps, length, link, ends, last = [{}], [0], [-1], [], 0
    for word in words:
        new, p = len(length), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and word not in steps[p]:
            steps[p][word] = new
            p = link[p]
        if p >= 0:
            q = steps[p][word]
            if length[q] > length[p] + 1:
                clone = len(length)
                steps.append(steps[q].copy())
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(word) == q:
                    steps[p][word] = clone
                    p = link[p]
                link[q] = q = clone
            link[new] = q
        ends.append(new)
        last = new
    return length, link, ends


class LastEnds:
    """For each state of a suffix automaton, where the words it stands for ended last.

    States that ended last at the same place form a path towards the root.  Each path is a
    splay tree ordered by length, whose topmost node holds that end; ``up`` leads to the
    parent in the tree or, from its topmost node, to the next path.
    """

    def __init__(self, link: Sequence[int]):
        self.up = [p + 1 for p in link]  # 0 is no node
        self.up.insert(0, 0)
        self.low, self.high, self.end = ([0] * len(self.up) for _ in range(3))

    def _rotate(self, x: int) -> None:
        up, low, high = self.up, self.low, self.high
        p = up[x]
        g = up[p]
        if low[g] == p:
            low[g] = x
        elif high[g] == p:
            high[g] = x
        if low[p] == x:
            inner = low[p] = high[x]
            high[x] = p
        else:
            inner = high[p] = low[x]
            low[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        up, low, high, top = self.up, self.low, self.high, x
        while (p := up[x]) and (low[p] == x or high[p] == x):
            top = p
            if (g := up[p]) and (low[g] == p or high[g] == p):
                self._rotate(p if (low[g] == p) == (low[p] == x) else x)
                top = g
            self._rotate(x)
        self.end[x] = self.end[top]

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Sets the last end of ``state`` and all its suffixes to ``end``.  Yields the
        longest state of each path part that it takes over, with the end it had."""
        up, high = self.up, self.high
        x, below = state + 1, 0
        while x:
            self._splay(x)
            if self.end[x]:
                yield x - 1, self.end[x]
            if high[x]:
                self.end[high[x]] = self.end[x]  # the longer states keep their end
            high[x] = below
            x, below = up[x], x
        self.end[below] = end


def runs_of(words: Sequence[int], least: int = LEAST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    With each word appended, every suffix that occurred before has a last earlier end.  The
    longest suffix that ended ``period`` words earlier repeats with that period, and no
    further to the left.  The last word at which this holds ends the run.
    """
    length, link, ends = suffix_automaton(words)
    last, found = LastEnds(link), {}
    for end, state in enumerate(ends, 1):
        for longest, before in last.access(state, end):
            period, size = end - before, length[longest] + end - before
            if size >= least and size >= times * period:
                found[end - size, period] = size
    return [(start, size, period) for (start, period), size in sorted(found.items())]


def repetitive_parts(grams: np.ndarray, owner: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Stretches in which every gram occurs twice or more; all runs lie in one of them.

    ``owner`` numbers the text of each gram.  Each pass looks for the second occurrence
    within the stretches of the pass before.
    """
    at, part = np.arange(len(grams)), owner
    for _ in range(4):
        _, which, times = np.unique(mix(grams[at] ^ mix(part.astype(np.uint64))), return_inverse=True, return_counts=True)
        at, part = at[times[which] > 1], part[times[which] > 1]
        if not len(at):
            return
        new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(part) > 0)])
        part = np.cumsum(new)
        wide = np.bincount(part)[part] >= least
        at, part = at[wide], part[wide]
    if not len(at):
        return
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    yield from zip(at[starts].tolist(), (at[np.append(starts[1:], len(at)) - 1] + 1).tolist())


def _finder(least: int, times: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words(block.column("text"), lower=False)
            bounds, hashes = words.bounds, words.hashes
            n = max(0, len(hashes) - GRAM + 1)
            grams = hashes[:n].copy()
            for i in range(1, GRAM):
                grams = mix(grams) + hashes[i:i + n]
            owner = np.searchsorted(bounds, np.arange(n), "right") - 1
            whole = np.flatnonzero(np.arange(n) + GRAM <= bounds[owner + 1])
            runs = [[] for _ in range(len(words))]
            for a, b in repetitive_parts(grams[whole], owner[whole], least - GRAM + 1):
                first, text = int(whole[a]), int(owner[whole[a]])
                part = hashes[first:int(whole[b - 1]) + GRAM].tolist()
                shift = first - int(bounds[text])
                runs[text] += [{"start": s + shift, "length": size, "period": p} for s, size, p in runs_of(part, least, times)]
            texts = block.column("text").cast(pa.binary()).to_pylist()
            kept = [_collapsed((text or b"").split(), found) for text, found in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(runs, RUNS), pa.array(kept).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return find


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapsed(words: list[bytes], runs: list[dict]) -> bytes:
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for r in runs:
            change[r["start"] + r["period"]] += 1
            change[r["start"] + r["length"]] -= 1
        words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """Finds stretches of words that repeat with a period, and texts without the repeats.

    A run is ``least`` words long or more, holds its smallest period ``times`` times or
    more (three at least), and no neighbouring word continues it.  Returns ``doc_id``,
    ``runs``, an array of (start, length, period) in words from 0, by start and period, and
    ``collapsed``: the words outside every run's repeats, joined by one space.

    Words are split at ASCII white space; case counts.  NULL and blank texts have no runs
    and an empty ``collapsed``.  Each row is its own document, also where ids repeat or are
    missing.  Only stretches whose word triples recur are searched, at about half a
    kilobyte of memory for each of their words.
    """
    if times < 3 or least < 2 * GRAM:
        raise ValueError("runs must hold their period three times or more, and six words")
    return docs.select("doc_id", "text").mapInArrow(
        _finder(least, times), "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def digest_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one (ties: first start, then period), and digests of all
    runs and of the collapsed text."""
    sizes = F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period")))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    top = F.col("top")
    return found.withColumn("top", F.array_min(sizes)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), (-top["n"]).alias("length"),
        top["period"].alias("period"), F.floor(-1000 * top["n"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
