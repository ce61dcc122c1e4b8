"""Near-duplicate documents by a chosen-path similarity join over shingle sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.components import connected_components, tasks_for
from vigia.llm.words import Words, blocks, groups, mix
from vigia.operators.joins import bounded_broadcast
from vigia.session import Workspace, table_path

TREES = 16
DEPTHS = (3, 5)
MINIMA = 128
SMALL_NODE = 32
BLOCK_SETS = 512
BLOCK = ["node", "left", "right"]


def _sketcher(width: int):
    """Size, digest and minwise tokens of each document's shingle set."""
    rng = np.random.default_rng(11)
    odd = rng.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
    flip = rng.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sizes, digests, minima = [], [], np.zeros((block.num_rows, MINIMA), np.uint32)
            for i, runs in enumerate(Words(block.column("text")).shingles(width)):
                distinct = np.unique(runs)
                sizes.append(len(distinct))
                digests.append((int(distinct.sum()) - (1 << 63), int(mix(distinct).sum()) - (1 << 63)))
                if len(distinct):
                    tokens = distinct.astype(np.uint32)
                    minima[i] = np.min([((tokens[k:k + 1024] ^ flip) * odd).min(1) for k in range(0, len(tokens), 1024)], 0)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()),
                pa.ListArray.from_arrays(np.arange(0, minima.size + 1, MINIMA, dtype=np.int32), minima.view(np.int32).ravel()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "minima"])

    return sketch


def _confirmer(width: int, percent: int):
    """Keeps the pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_b"):
            sets = [[np.unique(s) for s in Words(block.column(c)).shingles(width)] for c in ("text_a", "text_b")]
            keep = []
            for x, y in zip(*sets):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield block.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _block_links(width: int, percent: int):
    """Links between two blocks of sets, at most one for each outsider and component."""
    def links_of(rows: pa.Table) -> list[tuple[int, int]]:
        sets = [np.unique(s) for s in Words(rows["text"].combine_chunks()).shingles(width)]
        sizes = np.array([len(s) for s in sets])
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.repeat(np.arange(len(sets)), sizes)
        outsider, component, ids = (rows[c].to_numpy() for c in ("outsider", "component", "id"))
        left, right = np.flatnonzero(outsider), np.flatnonzero(~outsider)
        links = []
        for i in left:
            has = np.zeros(token.max(initial=0) + 1, bool)
            has[token[own == i]] = True
            shared = np.bincount(own, has[token], len(sets))[right]
            near = right[(100 * shared >= percent * (sizes[i] + sizes[right] - shared)) & (component[right] != component[i])]
            _, first = np.unique(component[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[first]]
        return links

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, *BLOCK):
            a, b = np.array(links_of(rows), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return link


def _nodes(sets: DataFrame, depth: int) -> DataFrame:
    """The node that each set reaches in each tree after ``depth`` branchings.  In
    tree t, branching d follows the set's smallest token under hash t * 5 + d."""
    path = lambda t: F.xxhash64(F.lit(t), *[F.col("minima")[t * DEPTHS[-1] + d] for d in range(depth)])
    return sets.withColumn("node", F.explode(F.array(*[path(t) for t in range(TREES)]))).drop("minima", "n_shingles")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (whether it is the
    document's own id), one row for each row of ``docs``.

    Equal sets are merged first.  In each of 16 trees a set then descends along
    its minwise tokens, so two sets of similarity s still share a node at depth d
    with probability s ** d.  In every node all sets are compared with its
    smallest and largest id, which settles large groups of copies with a linear
    number of pairs.  What is still open, nodes with sets of several groups, is
    then compared exhaustively: small nodes pair by pair; larger ones branch
    further first, and the sets outside their largest group are compared with all
    others in blocks of bounded size.  Minima only propose pairs; links are
    confirmed on the full sets.  A pair at 0.8 is missed with a probability of
    about 0.00002, or 0.002 where it lies in a large node throughout.

    Documents without words link with nothing.  A row without an id keeps a NULL
    component and is kept.  Rows that share an id count as one document.
    """
    work = Workspace(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = work.checkpoint(docs.mapInArrow(
        _sketcher(width), "doc_id long, n_shingles long, set_a long, set_b long, minima array<int>"))
    tasks = tasks_for(TREES * sketches.count())
    store = lambda df: work.checkpoint(df.coalesce(tasks))
    same = ["n_shingles", "set_a", "set_b"]
    firsts = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
              .agg(F.min("doc_id").alias("id")))
    firsts = store(firsts)
    sets = store(sketches.join(firsts.withColumnRenamed("id", "doc_id"), [*same, "doc_id"], "left_semi")
                           .select(F.col("doc_id").alias("id"), "n_shingles", "minima"))

    def texts_of(ids: DataFrame) -> DataFrame:
        ids = bounded_broadcast(store(ids.distinct()))
        return docs.where("text is not null").join(ids, "doc_id", "left_semi")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs that agree in size and enough minima, then on their full sets."""
        least = percent / 100 - 4.5 * math.sqrt(percent / 100 * (1 - percent / 100) / MINIMA)
        ids = bounded_broadcast(store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
        known = sets.join(ids, "id", "left_semi")
        side = lambda x: known.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("minima").alias(f"m_{x}"))
        agree = F.size(F.filter(F.zip_with("m_a", "m_b", lambda x, y: x == y), lambda same: same))
        likely = store(pairs.join(side("a"), "a").join(side("b"), "b")
                                 .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                                 .where(agree >= math.floor(least * MINIMA)).select("a", "b"))
        texts = texts_of(likely.select(F.explode(F.array("a", "b")).alias("doc_id")))
        text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
        return store(likely.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
                               .mapInArrow(_confirmer(width, percent), "a long, b long").distinct())

    at = _nodes(sets, DEPTHS[0])
    ends = at.groupBy("node").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    stars = at.join(ends, "node").select("id", F.explode(F.array("low", "high")).alias("end")).where("id <> end")
    tried = store(stars.select(*_ordered("id", "end")).distinct())
    links = confirmed(tried)
    groups = connected_components(links)

    grouped = (sets.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    small, crowded = _open_nodes(store, grouped, DEPTHS[0])
    small = small.select("node", "id", "component")
    other = small.select("node", F.col("id").alias("end"), F.col("component").alias("end_component"))
    pairs = (small.join(other, "node").where("id < end and component <> end_component")
             .select(F.col("id").alias("a"), F.col("end").alias("b")).distinct())
    more = confirmed(store(pairs.join(tried, ["a", "b"], "left_anti")))

    crowded = grouped.join(crowded.select("id").distinct(), "id", "left_semi")
    few, many = _open_nodes(store, crowded, DEPTHS[-1])
    blocks_ = _facing_blocks(few.unionByName(many))
    texts = texts_of(blocks_.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id")
    more = more.unionByName(blocks_.join(texts, "id").repartition(*BLOCK).sortWithinPartitions(*BLOCK)
                            .mapInArrow(_block_links(width, percent), "a long, b long"))
    more = store(more)
    if more.limit(1).count():
        groups = connected_components(links.unionByName(more))
    owner = (firsts.join(groups, firsts["id"] == groups["node"], "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    found = sketches.drop("minima").join(owner, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (found.select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def _open_nodes(store: Callable[[DataFrame], DataFrame], sets: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Members of the nodes that hold sets of several groups: small nodes, larger ones.
    ``size`` counts the members, ``largest`` is the group with most of them."""
    at = _nodes(sets, depth)
    mixed = at.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                   F.count(F.lit(1)).alias("size")).where("low <> high").select("node", "size")
    at = store(at.join(mixed, "node"))
    most = (at.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("node").agg(F.max(F.struct("n", "component"))["component"].alias("largest")))
    at = store(at.join(most, "node"))
    return at.where(F.col("size") <= SMALL_NODE), at.where(F.col("size") > SMALL_NODE)


def _facing_blocks(members: DataFrame) -> DataFrame:
    """Deals each node's sets to blocks so that every set outside the largest group
    (``outsider``) meets every set of the node in one (``left``, ``right``)."""
    parts = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    block = F.pmod(F.xxhash64("id"), parts).cast("int")
    every = F.explode(F.sequence(F.lit(0), parts - 1))
    outside = members.where("component <> largest").select("node", "id", "component", block.alias("left"), every.alias("right"), F.lit(True).alias("outsider"))
    inside = members.select("node", "id", "component", every.alias("left"), block.alias("right"), F.lit(False).alias("outsider"))
    return outside.unionByName(inside)


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each near-duplicate group."""
    dropped = similar_groups(docs, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return similar_groups(spark.read.parquet(table_path(tables_dir, "documents")), width=3, percent=85)
