"""Quality rules: counts of repeated and odd text, and perplexity bands by language."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.words import Words, blocks, counted
from vigia.session import Workspace, table_path

ORDER = 5
TABLE_GRAMS = 1 << 23
BAND = 3.0
QUOTED = 0.36
PRIOR_BYTES = 300
REPEATED_RUN = 8
_LANGUAGE = np.uint64(8 * ORDER)


def _language_keys(languages: pa.Array) -> np.ndarray:
    """A 23-bit code for each row's language, above the bytes of a gram."""
    codes = {x: zlib.crc32((x or "").encode()) >> 9 for x in languages.unique().to_pylist()}
    return np.array([codes[x] for x in languages.to_pylist()], np.uint64) << _LANGUAGE


def _grams(w: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends in each byte of a block's texts, and the text of each.

    Grams run across words; texts begin after spaces.
    """
    text = np.repeat(np.arange(len(w)), np.diff(w.offsets))
    offset = np.arange(len(text)) - w.offsets[text]
    grams = keys[text] | w.raw
    for back in range(1, ORDER):
        byte = np.concatenate([np.full(min(back, len(text)), 32, np.uint8), w.raw[:-back]])
        grams |= np.where(offset >= back, byte, 32).astype(np.uint64) << np.uint64(8 * back)
    return grams, text


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return counted(np.unique(_grams(Words(b.column("text"), lower=False), _language_keys(b.column("lang")))[0], return_counts=True)
                   for b in blocks(batches, "text"))


def _suffix(length: int) -> Column:
    """The language and last ``length`` bytes of a gram."""
    return F.col("key").bitwiseAND(F.lit((-1 << 8 * ORDER) | ((1 << 8 * length) - 1)))


def gram_losses(docs: DataFrame) -> DataFrame:
    """Negative log probability (``loss``) of every byte gram (``key``) in ``docs``.

    The model of each language is interpolated modified Kneser-Ney over all grams
    that its texts hold, however rare.  A lower order counts the distinct grams that
    end in its own.  Each probability leaves one occurrence of its gram out of all
    orders, or texts like no other would be predicted by their own grams.  At most
    256 grams share a context, so the sums over contexts are spread evenly.
    """
    work = Workspace(docs.sparkSession)
    levels = [work.checkpoint(docs.select("text", "lang").mapInArrow(_count_grams, "key long, n long")
                              .groupBy("key").agg(F.sum("n").alias("n")))]
    for order in range(ORDER - 1, 0, -1):
        levels.insert(0, levels[0].groupBy(_suffix(order).alias("key")).agg(F.count(F.lit(1)).alias("n")))
    language, n = F.shiftright("key", 8 * ORDER).alias("language"), F.col("n")
    lower = None
    for order, level in enumerate(levels, 1):
        few = [F.col(f"n{i}") for i in (1, 2, 3, 4)]
        y = F.when(few[0] > 0, few[0] / (few[0] + 2 * few[1])).otherwise(0.5)
        cut = [F.greatest(F.when(few[i - 1] > 0, i - (i + 1) * y * few[i] / few[i - 1]).otherwise(0.5), F.lit(0.05)) for i in (1, 2, 3)]
        discounts = (level.groupBy(language).agg(*[F.count_if(n == i).alias(f"n{i}") for i in (1, 2, 3, 4)])
                     .select("language", *[c.alias(f"cut{i}") for i, c in enumerate(cut, 1)]))
        context = Window.partitionBy(F.shiftright("key", 8) if order == ORDER else F.col("key").bitwiseAND(F.lit(~255)))
        less = lambda n: F.least(F.when(n == 1, F.col("cut1")).when(n == 2, F.col("cut2")).otherwise(F.col("cut3")), n / 2)
        level = (level.select("key", "n", language).join(F.broadcast(discounts), "language")  # a row for each language
                 .select("key", "n", less(n).alias("less"), less(n - 1).alias("less_without"), _suffix(order - 1).alias("suffix"))
                 .withColumn("total", F.sum("n").over(context)).withColumn("open", F.sum("less").over(context)))
        if lower is None:
            level = level.withColumn("below", F.lit(1 / 256)).withColumn("below_without", F.lit(1 / 256))
        else:
            level = level.join(lower.toDF("suffix", "below", "below_without"), "suffix")
        less, others = F.col("less"), F.col("total") - 1
        below = F.when(n == 1, F.col("below_without")).otherwise(F.col("below"))
        without = F.when(others == 0, below).otherwise(
            (n - 1 - F.col("less_without") + (F.col("open") - less + F.col("less_without")) * below) / F.greatest(others, F.lit(1)))
        lower = level.select("key", ((n - less + F.col("open") * F.col("below")) / F.col("total")).alias("p"), without.alias("without"))
        if order > 2:
            lower = work.checkpoint(lower)
    return lower.select("key", (-F.log("without")).cast("float").alias("loss"))


def _loss(table: tuple[np.ndarray, np.ndarray], w: Words, languages: pa.Array) -> np.ndarray:
    """Loss of each text over the grams that ``table`` has."""
    keys, losses = table
    grams, text = _grams(w, _language_keys(languages))
    if not len(grams) or not len(keys):
        return np.zeros(len(w))
    distinct, which = np.unique(grams, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    return np.bincount(text, np.where(keys[at] == distinct, losses[at], 0)[which], len(w))


def _more_loss(table):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            loss = _loss(table.value, Words(block.column("text"), lower=False), block.column("lang"))
            yield pa.RecordBatch.from_arrays([block.column("digest"), pa.array(loss)], ["digest", "more"])

    return measure


def _measures(table):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            w = Words(block.column("text"), lower=False)
            loss = _loss(table.value, w, block.column("lang"))
            blank = (w.raw == 32) | ((w.raw >= 9) & (w.raw <= 13))
            repeated = []
            for runs, n in zip(w.shingles(REPEATED_RUN), np.diff(w.bounds)):
                keys, which, seen = np.unique(runs, return_inverse=True, return_counts=True)
                edges = np.zeros(n + 1, np.int64)
                if len(keys) < len(runs):
                    again = np.flatnonzero(seen[which] > 1)
                    np.add.at(edges, again, 1)
                    np.add.at(edges, again + REPEATED_RUN, -1)
                repeated.append(int((edges.cumsum() > 0).sum()))
            lines = [[x for x in (t or "").split("\n") if x.strip(" \t\n\v\f\r")] for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("lang"), pa.array(np.diff(w.bounds)),
                pa.array(w.per_text(~blank & ((w.raw & 0xC0) != 0x80))), pa.array(w.per_text(np.isin(w.raw, np.frombuffer(b"#*$%&|<>", np.uint8)))),
                pa.array([len(x) - len(set(x)) for x in lines], pa.int64()), pa.array(repeated, pa.int64()), pa.array(loss), pa.array(np.diff(w.offsets).astype(float)), block.column("digest"),
            ], ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "loss", "bytes", "digest"])

    return measure


def judge_documents(docs: DataFrame, table_grams: int = TABLE_GRAMS) -> DataFrame:
    """Text counts, rule verdicts and perplexity for each row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  ``base_failed`` marks texts of
    fewer than 20 words, or with over 30 % of their words in repeated eight-word
    runs.  Others are ``kept`` if their log perplexity, under the model of their own
    language, lies within the quartiles of that language by ``BAND`` quartile
    distances to either side.  Passages that other texts quote make one more predictable,
    so the lower limit is at least ``QUOTED`` under its quartile.  Short texts are drawn towards the language's mean, as
    their perplexity is mostly chance.  NULL text has no words and fails; rows
    without a language form one of their own.

    Tasks look grams up in a table of about ``table_grams``.  A larger model is split
    into several, and the texts are read once for each.
    """
    work = Workspace(docs.sparkSession)
    losses = work.checkpoint(gram_losses(docs))
    parts = max(1, -(-losses.count() // table_grams))

    def table(part: int):
        rows = losses.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).toArrow()
        keys = rows.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return docs.sparkSession.sparkContext.broadcast((keys[order], rows.column("loss").to_numpy()[order]))

    # Equal texts of a language have equal losses, so a digest is enough to add them up.
    texts = docs.select("doc_id", "text", "lang", F.md5(F.concat_ws(" ", F.coalesce("lang", F.lit("")), "text")).alias("digest"))
    rows = work.checkpoint(texts.mapInArrow(
        _measures(table(0)), "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                             "n_repeat_words long, loss double, bytes double, digest string"))
    for part in range(1, parts):
        more = texts.select("text", "lang", "digest").mapInArrow(_more_loss(table(part)), "digest string, more double")
        rows = work.checkpoint(rows.join(more.groupBy("digest").agg(F.max("more").alias("more")), "digest")
                               .withColumn("loss", F.col("loss") + F.col("more")).drop("more"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("lang", F.coalesce("lang", F.lit("")))
    means = rows.groupBy("lang").agg((F.sum("loss") / F.greatest(F.sum("bytes"), F.lit(1.0))).alias("mean"))
    rows = rows.join(F.broadcast(means), "lang").withColumn(  # a row for each language
        "log_perplexity", (F.col("loss") + PRIOR_BYTES * F.col("mean")) / (F.col("bytes") + PRIOR_BYTES))
    quartiles = (rows.where("not base_failed").groupBy("lang")
                 .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10000).alias("q"))
                 .select("lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")))
    spread = BAND * (F.col("high") - F.col("low")) + F.lit(1e-9)
    below = F.greatest(spread, F.lit(QUOTED))
    return (rows.join(F.broadcast(quartiles), "lang", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(
                F.col("log_perplexity").between(F.col("low") - below, F.col("high") + spread), F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "log_perplexity"))


def run_quality_rules(spark, tables_dir: str) -> DataFrame:
    """Which documents pass the text rules and their language's perplexity band."""
    return judge_documents(spark.read.parquet(table_path(tables_dir, "documents")))
