"""Benchmark decontamination: find and remove test-set passages in training text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators.joins import bounded_broadcast
from vigia.session import Workspace, table_path

# Letters, digits and everything beyond ASCII make words.
NOT_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WINDOW = 10
SEED_WORDS = 5


def normalised_words(text: Column) -> Column:
    """Words of ``text`` with A-Z lowered; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"[^{NOT_WORD}]+"), F.lit(0))


def _grams(words: Column | str, width: int, stride: int = 1) -> Column:
    """Hashes of ``width`` consecutive words at every ``stride``-th position."""
    last = F.size(words) - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(stride)),
                                         lambda i: F.xxhash64(F.slice(words, i + 1, width)))
                  ).otherwise(F.array().cast("array<bigint>"))


def test_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the test items: ``width``, ``gram`` (hash), ``window``
    (words) and ``items`` (ids that hold it).  A shorter item is one window."""
    words = benchmark.select(F.col("item_id"), normalised_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    width = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - width + 1)
    each = words.withColumn("width", width).select("item_id", "width", "w", F.explode(starts).alias("at"))
    return (each.select("item_id", "width", F.slice("w", F.col("at"), F.col("width")).alias("window"))
            .groupBy("width", "window").agg(F.collect_set("item_id").alias("items"))
            .withColumn("gram", F.xxhash64("window")))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Where test windows occur in ``docs.text``.

    Returns ``(texts, hits)``.  ``texts`` has ``doc_id``, ``text_key`` (a digest of the
    text) and ``n_words``.  ``hits`` has one row
    for each occurrence in a distinct text: ``text_key``, ``at`` (first word,
    from 0), ``width`` and ``items``.

    Every occurrence of a window of w words covers a run of g words that starts
    at a multiple of w - g + 1, so only those runs are looked up in the broadcast
    set of test runs.  Texts with such a run are then scanned at every position,
    and equal hashes are confirmed word by word.  Nothing is missed by this.

    Equal texts are scanned once.  NULL and empty texts or items hit nothing.
    """
    work, docs = Workspace(docs.sparkSession), docs.select("doc_id", "text")
    windows = work.checkpoint(test_windows(benchmark, window))
    widths = sorted(r[0] for r in windows.select("width").distinct().collect())
    seed = min([SEED_WORDS, *widths])
    stride = min([window, *widths]) - seed + 1

    key = F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    # Bound by a one-element transform, or the optimizer would split the text anew for every run.
    split = F.transform(F.array(normalised_words(F.col("text"))), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _grams(w, seed, stride).alias("_seeds")))
    texts = (docs.withColumn("text_key", key).withColumn("_split", F.explode(split))
             .select("*", "_split.*").drop("text", "_split"))
    texts = work.checkpoint(texts)

    runs = windows.select(F.explode(_grams("window", seed)).alias("_seed")).distinct()
    suspects = (texts.select("text_key", F.explode("_seeds").alias("_seed"))
                .join(bounded_broadcast(runs), "_seed", "left_semi").select("text_key").distinct())
    suspects = work.checkpoint(suspects)
    scanned = (docs.select("text").withColumn("text_key", key)
               .join(bounded_broadcast(suspects), "text_key", "left_semi")
               .dropDuplicates(["text_key"]).withColumn("_w", normalised_words(F.col("text"))).drop("text"))
    scanned = work.checkpoint(scanned)

    found = None
    known = bounded_broadcast(windows)
    for width in widths:
        runs_at = scanned.select("text_key", "_w", F.posexplode(_grams("_w", width)).alias("at", "gram"))
        hits = (runs_at.withColumn("width", F.lit(width)).join(known, ["width", "gram"])
                .where(F.slice("_w", F.col("at") + 1, width) == F.col("window"))
                .select("text_key", "at", "width", "items"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = scanned.select("text_key", F.lit(0).alias("at"), F.lit(0).alias("width"),
                               F.array().cast("array<bigint>").alias("items")).limit(0)
    return texts.drop("_seeds"), work.checkpoint(found)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence), ``n_items`` and ``items_sha256`` (ids of the
    items found, sorted as strings and comma-joined) and ``contaminated``.

    Items without an id mark words but are not counted as items.
    """
    texts, hits = find_hits(docs, benchmark, window)
    words = (_hit_words(hits).groupBy("text_key").agg(F.count(F.lit(1)).alias("n_hit")))
    items = (hits.select("text_key", F.explode(F.col("items").cast("array<string>")).alias("item")).distinct()
             .groupBy("text_key").agg(F.sort_array(F.collect_list("item")).alias("items")))
    found = words.join(items, "text_key", "left")
    none = F.array().cast("array<string>")
    return (texts.join(bounded_broadcast(found), "text_key", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", none))
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("items_sha256", F.sha2(F.array_join("items", ",").cast("binary"), 256))
            .withColumn("contaminated", F.col("n_hit") > 0)
            .drop("text_key", "items"))


def _hit_words(hits: DataFrame) -> DataFrame:
    """Distinct (text_key, word position) inside any occurrence."""
    return hits.select("text_key", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("width") - 1)).alias("word")).distinct()


def remove_test_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words that lie inside test windows.

    Rows without a hit are returned as they are.  A document that had nothing
    but test passages is dropped.  Punctuation before a removed word goes with it.
    """
    _, hits = find_hits(docs, benchmark, window)
    marked = _hit_words(hits).groupBy("text_key").agg(F.collect_set("word").alias("_cut"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?:^[{NOT_WORD}]*)?[^{NOT_WORD}]+[{NOT_WORD}]*"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.array_contains(F.col("_cut"), i))
    key = F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join("_kept", ""))
    return (docs.select(F.struct("*").alias("_row"), "text", key.alias("text_key"))
            .join(bounded_broadcast(marked), "text_key", "left")
            .withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept))
            .where(F.col("_cut").isNull() | (F.size("_kept") > 0))
            .select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]))


def run_benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
