"""Words, shingles and their hashes, computed on whole Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept and grown as needed."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(at, end - at)
            at = end


def groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of each group of equal ``keys``, which the batches are sorted by.

    Unlike Spark's grouped functions this doesn't load pandas, which takes nearly half
    of an idle Python worker's memory for as long as the worker lives.
    """
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows - 1, bool)
        for column in map(batch.column, keys):
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            key = [batch.column(k)[a].as_py() for k in keys]
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


class Words:
    """Words of a block of texts, split at ASCII white space, with A-Z lowered
    unless ``lower`` is false.

    ``hashes`` has a 64-bit hash for each word, ``starts`` and ``ends`` its bytes
    in ``data``; the words of text i are ``bounds[i]:bounds[i + 1]``.  NULL and
    blank texts have no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.offsets = offsets - first
        self.raw = raw
        self.data = np.where((raw >= 65) & (raw <= 90), raw + 32, raw) if lower else raw
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
        edge = np.zeros(len(raw) + 1, bool)  # a text ends where the next begins
        edge[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.bounds = np.searchsorted(self.starts, self.offsets)
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(raw)), out=total[1:])
        inverse = _power_table(_INVERSE, len(raw) + 1)
        self.hashes = mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, bytes_: np.ndarray) -> np.ndarray:
        """Sum over each text of a value for each of its bytes."""
        total = np.concatenate([[0], np.cumsum(bytes_)])
        return np.diff(total[self.offsets])

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """For each text, the hash of every run of ``width`` words, in order.

        A shorter text has its whole word sequence as its only shingle, a text
        without words has none.
        """
        runs = self.hashes.copy()
        n = max(0, len(runs) - width + 1)
        runs = runs[:n]
        for i in range(1, width):
            runs = runs * np.uint64(_BASE) + self.hashes[i:i + n]
        runs = mix(runs)
        for a, b in zip(self.bounds, self.bounds[1:]):
            if b - a >= width:
                yield runs[a:b - width + 1]
            elif b > a:
                h = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for x in self.hashes[a:b]:
                        h = h * np.uint64(_INVERSE) + x
                yield mix(np.array([h], np.uint64))
            else:
                yield runs[:0]


def counted(parts: Iterator[tuple[np.ndarray, np.ndarray]], merge_at: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Adds up (keys, counts) within a task and yields the columns ``key`` and ``n``."""
    keys, counts, held, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        distinct, at = np.unique(np.concatenate([keys, *(k for k, _ in held)]), return_inverse=True)
        return distinct, np.bincount(at, np.concatenate([counts, *(n for _, n in held)]), len(distinct)).astype(np.int64)

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > merge_at:
            (keys, counts), held, size = merged(), [], 0
    keys, counts = merged()
    for at in range(0, len(keys), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + (1 << 16)].view(np.int64)), pa.array(counts[at:at + (1 << 16)])], ["key", "n"])
