"""Text scores from a hierarchical Pitman-Yor language model over words.

Each word has a restaurant of the words seen after it, and all restaurants share one
parent, which serves single words.  A word pair is a dish in its context's restaurant.
Pairs travel as codes: 32 bits of the context's hash above 32 bits of the word's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import Words, blocks, counted
from vigia.session import Workspace, table_path

# Words and pairs from this share of all tokens on are looked up inside the scan, others by a join.
# Words with this share of all tables are looked up likewise while customers are seated.
LOOKUP_SHARE = 1e-6
DISCOUNT, STRENGTH = 0.75, 1.0
SWEEPS, BURN_IN = 4, 2
# Rare words and pairs are joined with the texts in so many steps, each of which frees its shuffle files.
STEPS = 2
# Joins hash their smaller side instead of sorting both if it has no partition above this size.
HASHED_SIDE = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
END = np.uint64(0)
_HALF = np.uint64(32)
CONTEXT, WORD = "shiftright(code, 32)", "shiftright(shiftleft(code, 32), 32)"


def _tokens(w: Words) -> np.ndarray:
    """Word hashes of a block with an end after each text."""
    return np.insert(w.hashes | np.uint64(1), w.bounds[1:], END)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return counted(np.unique(_tokens(Words(b.column("text"))), return_counts=True) for b in blocks(batches, "text"))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; texts begin after an end."""
    return np.concatenate([[END], tokens[:-1]])


def _codes(tokens: np.ndarray) -> np.ndarray:
    """Code of the pair that each token forms with the one before it."""
    return _before(tokens) >> _HALF << _HALF | tokens >> _HALF


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return counted(np.unique(_codes(_tokens(Words(b.column("text")))), return_counts=True) for b in blocks(batches, "text"))


def _seat(sweep: int):
    """Seats the customers of every dish anew, given the tables of all other dishes.

    A customer opens a table in proportion to ``fresh``, the parent's probability of the
    dish times the restaurant's weight for new tables.  Customers of a well-filled
    dish are seated in batches of an eighth of it.
    """
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([sweep, TaskContext.get().partitionId()])
        for batch in batches:
            n, fresh = batch.column("n").to_numpy(), batch.column("fresh").to_numpy()
            tables, seated, active = np.ones(len(n)), 1, np.flatnonzero(n > 1)
            while len(active):
                step = max(1, seated // 8)
                new = fresh[active] / (fresh[active] + seated - DISCOUNT * tables[active])
                tables[active] += rng.binomial(np.minimum(step, n[active] - seated), np.clip(new, 0, 1))
                seated += step
                active = active[n[active] > seated]
            kept = batch.column("kept").to_numpy() + (tables if sweep >= BURN_IN else 0)
            yield pa.RecordBatch.from_arrays([batch.column("code"), batch.column("n"), pa.array(tables), pa.array(kept)],
                                             ["code", "n", "tables", "kept"])

    return seat


class _Store:
    """Parquet tables that only this run reads, removed when it ends or fails."""

    def __init__(self, spark):
        self.spark, self.work, self.paths = spark, Workspace(spark), {}

    def __call__(self, df: DataFrame) -> DataFrame:
        path = self.work.fresh("restaurants")
        self.paths[path] = None  # removed even if writing fails
        before = self.spark.conf.get(HASHED_SIDE[0])
        self.spark.conf.set(*HASHED_SIDE)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(HASHED_SIDE[0], before)
        self.work.release()
        self.paths[path] = self.spark.read.schema(df.schema).parquet(path)
        return self.paths[path]

    def drop(self, *tables: DataFrame) -> None:
        """Removes stored tables that nothing reads any more."""
        self._remove([path for path, table in self.paths.items() if any(table is t for t in tables)])

    def _remove(self, paths: list[str]) -> None:
        sc = self.spark.sparkContext
        for path in paths:
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
            del self.paths[path]

    def __enter__(self) -> _Store:
        return self

    def __exit__(self, *error) -> None:
        self._remove(list(self.paths))


@dataclass
class Restaurants:
    """The seated model.

    ``words`` has for each ``key`` its count ``n`` and ``weight``, the log10 probability of
    the word in the parent plus that of leaving its own restaurant for the parent.
    ``gains`` has for each pair (``code``, ``n``) the log10 ratio of its probability to
    the parent's share in it, so a text's score is the sum of its weights and gains.
    """

    words: DataFrame
    gains: DataFrame
    tokens: int
    types: int
    unseen: float


def _totals(dishes: DataFrame, tables: str) -> DataFrame:
    """Tables in the restaurant of each word (``own``) and tables that serve it (``serving``)."""
    none = F.lit(0.0)
    return (dishes.select(F.expr(CONTEXT).alias("half"), F.col(tables).alias("own"), none.alias("serving"))
            .unionAll(dishes.select(F.expr(WORD).alias("half"), none, F.col(tables)))
            .groupBy("half").agg(F.sum("own").alias("own"), F.sum("serving").alias("serving")))


def fit_restaurants(docs: DataFrame, store: _Store) -> Restaurants:
    """Learns the model from every word and word pair of ``docs``, however rare.

    Gibbs sweeps run as joins: each dish meets the table totals of its context and of
    its word, and its customers are seated anew.  So no task holds a whole restaurant, and
    frequent contexts are spread over all tasks.  Totals of frequent words are broadcast, a table of
    bounded size, so only dishes with a rarer word are shuffled.  A pair seen once always has one table and is
    only counted.  Probabilities follow from the tables averaged over the sweeps after burn-in.
    """
    count = lambda f, key: docs.mapInArrow(f, f"{key} long, n long").groupBy(key).agg(F.sum("n").alias("n"))
    words = store(count(_count_words, "key"))
    pairs = store(count(lambda b: (x.rename_columns(["code", "n"]) for x in _count_pairs(b)), "code"))
    tokens, types, once, twice = words.agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens = tokens or 0
    discount = min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.9)

    single = pairs.where("n = 1").withColumn("tables", F.lit(1.0))
    alone = store(_totals(single, "tables"))
    repeated = pairs.where("n > 1").select("code", "n", F.lit(1.0).alias("tables"), F.lit(0.0).alias("kept"))

    served = lambda t: t.agg(F.sum("serving")).first()[0] or 0.0
    # Most rare words are in no repeated pair, so the sweeps need only the sum of their tables.
    seats = first = store(_totals(repeated, "tables"))
    near = store(alone.join(first.select("half"), "half", "left_semi"))
    elsewhere = served(alone) - served(near)

    def totals(seats: DataFrame, others: DataFrame) -> tuple[DataFrame, float]:
        both = store(others.unionAll(seats).groupBy("half")
                     .agg(F.sum("own").alias("own"), F.sum("serving").alias("serving")))
        return both, served(both) + (elsewhere if others is near else 0.0) + STRENGTH

    def with_fresh(dishes: DataFrame, both: DataFrame, room: float) -> DataFrame:
        """Adds the weight that new tables have for each dish."""
        context = lambda t: t.select(F.col("half").alias("context"), (STRENGTH + DISCOUNT * F.col("own")).alias("opening"))
        word = lambda t: t.select(F.col("half").alias("word"), ((F.col("serving") - discount) / room).alias("shared"))
        often = both.where(F.greatest("own", "serving") >= LOOKUP_SHARE * room)
        looked_up = (dishes.withColumn("context", F.expr(CONTEXT)).withColumn("word", F.expr(WORD))
                     .join(F.broadcast(context(often)), "context", "left").join(F.broadcast(word(often)), "word", "left"))
        missing = F.col("opening").isNull() | F.col("shared").isNull()
        joined = looked_up.where(missing).drop("opening", "shared").join(context(both), "context").join(word(both), "word")
        return (looked_up.where(~missing).unionByName(joined)
                .withColumn("fresh", F.col("opening") * F.col("shared")).drop("context", "word", "opening", "shared"))

    for sweep in range(SWEEPS):
        both, room = totals(seats, near)
        seated = store(with_fresh(repeated, both, room).mapInArrow(
            _seat(sweep), "code long, n long, tables double, kept double"))
        store.drop(both, repeated)
        repeated, seats = seated, _totals(seated, "tables")
    repeated = seated.withColumn("tables", F.col("kept") / (SWEEPS - BURN_IN)).drop("kept")
    both, room = totals(_totals(repeated, "tables"), alone)
    weight = (F.log10((STRENGTH + DISCOUNT * F.col("own")) / (F.col("n") + STRENGTH))
              + F.log10((F.col("serving") - discount) / room))
    weighted = store(words.withColumn("half", F.shiftright("key", 32)).join(both, "half").select("key", "n", weight.alias("weight")))
    gain = F.log10(1 + (F.col("n") - DISCOUNT * F.col("tables")) / F.col("fresh")).cast("float")
    parts = [store(with_fresh(dishes, both, room).select("code", "n", gain.alias("gain")))
             for dishes in (repeated, single)]
    store.drop(words, pairs, alone, first, near, seated, both)
    return Restaurants(weighted, parts[0].unionAll(parts[1]), tokens, types, min(max(STRENGTH + discount * types, 1e-9) / room, 1.0))


def _step() -> Column:
    return F.shiftright("code", 8).bitwiseAND(F.lit(STEPS - 1))


def _lookup(rows: DataFrame, key: str, *values: str):
    """A broadcast table sorted by ``key``, of rows that hold a fixed share of all tokens each."""
    table = rows.select(key, *values).toArrow()
    keys = table.column(key).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return rows.sparkSession.sparkContext.broadcast((keys[order], *(table.column(v).to_numpy()[order].astype(float) for v in values)))


def _text_rows(words, pairs):
    """A row for each text, with sums over its frequent words and pairs."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, counts, weights), (codes, gains) = words.value, pairs.value
        counts, weights, gains = np.log10(np.append(counts, 0.0) + 1), np.append(weights, 0.0), np.append(gains, 0.0)
        for block in blocks(batches, "text"):
            w = Words(block.column("text"))
            tokens = _tokens(w)
            lengths = np.diff(w.bounds) + 1
            text, at = np.repeat(np.arange(len(w)), lengths), _find(keys, tokens)
            per_text = lambda v: np.bincount(text, v, len(w))
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("digest"), pa.array(lengths), pa.array(per_text(at >= 0).astype(np.int64)),
                pa.array(per_text(counts[at])), pa.array(per_text(weights[at] + gains[_find(codes, _codes(tokens))])),
            ], ["doc_id", "digest", "n_tokens", "n_known", "base", "score"])

    return score


def _rare_rows(words, pairs, step: int):
    """A row for each rare word and each rare pair in each text, of those that belong to ``step``.

    A word's code is its inverted hash, so the end of a text differs from the pair of two ends.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            w = Words(block.column("text"))
            tokens = _tokens(w)
            digest = np.repeat(block.column("digest").to_numpy(), np.diff(w.bounds) + 1)
            for often, keys, codes in ((words, tokens, ~tokens), (pairs, pair := _codes(tokens), pair)):
                own = np.flatnonzero((codes >> np.uint64(8) & np.uint64(STEPS - 1)) == step)
                rare = own[_find(often.value[0], keys[own]) < 0]
                yield pa.RecordBatch.from_arrays([pa.array(codes[rare].view(np.int64)), pa.array(digest[rare])], ["code", "digest"])

    return rows


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of each text, from a model of the rows where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    learning), ``train_tokens``, ``base_score`` (add-one word frequencies), ``score`` and
    ``perplexity``.  A word never seen counts as the event "a new word", whose
    probability the model has from its open tables; the base treats it as one more word.

    Frequent words and pairs are looked up in tables of bounded size inside the scan;
    all others are joined with the model.  NULL and empty texts are one end.  Without
    any text to learn from, every token is certain to be new.
    """
    with _Store(docs.sparkSession) as store:
        model = fit_restaurants(docs.where(learn).select("text"), store)
        often = F.col("n") >= LOOKUP_SHARE * model.tokens
        words, pairs = _lookup(model.words.where(often), "key", "n", "weight"), _lookup(model.gains.where(often), "code", "gain")
        texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
        total = model.tokens + model.types + 1
        rows = store(texts.mapInArrow(_text_rows(words, pairs), "doc_id long, digest long, n_tokens long, n_known long, base double, score double"))
        rare = (model.words.where(~often).select(F.bitwise_not("key").alias("code"), F.col("weight").alias("gain"), "n")
                .unionAll(model.gains.where(~often).select("code", F.col("gain").cast("double"), F.lit(0).cast("long"))))
        sums = {"gain": F.sum("gain"), "known": F.count_if(F.col("n") > 0), "base": F.sum(F.log10(F.col("n") + 1))}
        found = None
        for step in range(STEPS):
            part = store(texts.select("text", "digest").mapInArrow(_rare_rows(words, pairs, step), "code long, digest long")
                         .join(rare.where(_step() == step), "code")
                         .groupBy("digest").agg(*(v.alias(k) for k, v in sums.items())))
            found = part if found is None else found.unionAll(part)
        # Copies of a text add up under its digest, each with the same words and pairs.
        copies = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
        found = (found.groupBy("digest").agg(*(F.sum(k).alias(k) for k in sums)).join(copies, "digest")
                 .select("digest", *((F.col(k) / F.col("copies")).alias(f"rare_{k}") for k in sums)))
        with_rare = lambda column, k: F.col(column) + F.coalesce(f"rare_{k}", F.lit(0.0))
        n_known = with_rare("n_known", "known").cast("long")
        score = with_rare("score", "gain") + (F.col("n_tokens") - n_known) * float(np.log10(model.unseen))
        return store.work.checkpoint(
            rows.join(found, "digest", "left")
            .select("doc_id", "n_tokens", n_known.alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (with_rare("base", "base") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"), score.alias("score"),
                    F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity")))


def run_text_scores(spark, tables_dir: str) -> DataFrame:
    """Scores all documents; a seventh of the ids is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
