"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigia.llm.components import connected_components, tasks_for
from vigia.llm.words import blocks
from vigia.session import Workspace, table_path

SEED = 42
TILE = 4096
SLAB = 1 << 20


def fingerprint(text: bytes, width: int) -> int:
    """64 majority bits over the XXH64 hashes of all ``width``-word shingles, repeats
    included; 0 without words.  Words are split at ASCII white space, with A-Z lowered."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= width:
        return xxh64_intdigest(line, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    runs = np.array([xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(edges, edges[width:])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(runs), 1 << 14):
        ones += np.unpackbits(runs[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(runs), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = block.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint(t or b"", width) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return run


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a[i]`` and ``b[i]`` in place; a group's label is its least member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _tile_links(radius: int):
    """Links that join all fingerprints of two tiles that are close, directly or through
    others of these tiles.  At most one link for each fingerprint leaves a pair of tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (batch.column(c)[i].values.flatten() for c in ("left", "right"))
                own, other = (x[0].to_numpy().view(np.uint64) for x in (left, right))
                ids = np.concatenate([x[1].to_numpy() for x in (left, right)])
                labels, step = np.arange(len(ids)), max(1, SLAB // len(other))
                for at in range(0, len(own), step):
                    near = np.bitwise_count(own[at:at + step, None] ^ other) <= radius
                    x, y = np.nonzero(near)
                    merge_labels(labels, x + at, y + len(own))
                joined = np.flatnonzero(ids != ids[labels])
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[labels[joined]])], ["a", "b"])

    return run


def part_width(fingerprints: int) -> int:
    """Bits in each part whose population count names a tile: narrower parts, and so more
    tiles, for more fingerprints."""
    return 16 if fingerprints < 1 << 26 else 8 if fingerprints < 1 << 36 else 4


def _counts(bits: str, width: int) -> list[Column]:
    """Population counts of the fingerprint's parts."""
    mask = (1 << width) - 1
    return [F.bit_count(F.shiftrightunsigned(bits, at).bitwiseAND(F.lit(mask))).cast("int") for at in range(0, 64, width)]


def _shifts(parts: int, radius: int) -> list[list[int]]:
    """Differences between the counts of two tiles that may hold close fingerprints, one
    of each pair of opposite ones."""
    found = [[]]
    for _ in range(parts):
        found = [s + [d] for s in found for d in range(-radius, radius + 1) if sum(map(abs, s)) + abs(d) <= radius]
    return [s for s in found if s >= [0] * parts]


def close_fingerprints(prints: DataFrame, radius: int, width: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``id`` whose ``bits`` differ in ``radius`` bits
    or fewer.  ``bits`` must be distinct.

    Fingerprints whose parts have equal population counts form a tile.  Two whose
    counts differ by more than ``radius`` in sum can't be close, so such tiles never
    meet.  The others are compared bit by bit, in blocks of about 4,096.
    """
    work = Workspace(prints.sparkSession)
    width = width or part_width(prints.count())
    tiled = prints.withColumn("tile", F.array(*_counts("bits", width)))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("n_blocks"))
    tiles = work.checkpoint(
        tiled.join(sizes, "tile").groupBy("tile", F.pmod(F.xxhash64("id"), "n_blocks").alias("block"))
        .agg(F.collect_list(F.struct("bits", "id")).alias("members")))
    shifts = F.array(*[F.array(*map(F.lit, s)) for s in _shifts(64 // width, radius)])
    left = (tiles.select("tile", F.col("block").alias("own"), F.col("members").alias("left"), F.explode(shifts).alias("shift"))
            .withColumn("tile", F.zip_with("tile", "shift", lambda a, b: a + b)))
    right = tiles.select("tile", "block", F.col("members").alias("right"))
    same = F.forall("shift", lambda d: d == 0)
    return (left.join(right, "tile").where(~same | (F.col("own") <= F.col("block"))).select("left", "right")
            .mapInArrow(_tile_links(radius), "a long, b long"))


def simhash_groups(docs: DataFrame, width: int = 5, radius: int = 2) -> DataFrame:
    """Groups documents whose fingerprints differ in ``radius`` bits or fewer, directly or
    through others.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``bits`` (the fingerprint
    as a signed 64-bit integer) and ``component_id`` (smallest id of the group), one row
    for each row of ``docs``.  A text of fewer than ``width`` words has its whole word
    sequence as its only shingle.  NULL and blank texts have fingerprint 0 and are linked
    like any other.  A row without an id links with nothing and has a NULL component.

    Documents with the same fingerprint are merged first, so a large group of copies costs
    one comparison.  No pair of fingerprints within the radius is missed.
    """
    work = Workspace(docs.sparkSession)
    prints = work.checkpoint(docs.select("doc_id", "text").mapInArrow(_fingerprints(width), "doc_id long, bits long"))
    firsts = work.checkpoint(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")))
    links = work.checkpoint(close_fingerprints(firsts, radius))
    groups = connected_components(links.coalesce(tasks_for(links.count())))
    moved = firsts.join(groups, firsts["id"] == groups["node"]).select("bits", F.col("component").alias("component_id"))
    firsts = firsts.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(firsts, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def run_fingerprint_groups(spark, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in two bits at most."""
    groups = simhash_groups(spark.read.parquet(table_path(tables_dir, "documents")), width=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
