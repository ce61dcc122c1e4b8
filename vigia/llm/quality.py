"""Quality classifier: kernel ridge over document statistics, calibrated to 0-1."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import Words, blocks
from vigia.session import Workspace, table_path

FREQUENCIES = 256
WIDTH = 3.0
RIDGE = 1e-3
BINS = 500
ADDING_TASKS = 16  # add up the partitions' sums before one task does


def statistics(texts: pa.Array) -> np.ndarray:
    """Sixteen statistics of each text; all are 0 for a NULL or empty one."""
    w = Words(texts)
    raw, n = w.raw, np.diff(w.bounds)
    size, words = np.maximum(np.diff(w.offsets), 1), np.maximum(n, 1)
    share = lambda hit: w.per_text(hit) / size
    lines = w.per_text(raw == 10) + 1
    same = np.concatenate([[False], w.hashes[1:] == w.hashes[:-1]]) if len(w.hashes) else np.zeros(0, bool)
    inside = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[w.bounds])
    length = w.ends - w.starts
    distinct = np.array([len(np.unique(w.hashes[a:b])) for a, b in zip(w.bounds, w.bounds[1:])])
    pairs = np.array([len(np.unique(s)) for s in w.shingles(2)])
    marks = np.isin(raw, np.frombuffer(b"#*$%&|<>{}[]=_~^\\", np.uint8))
    return np.stack([
        np.log1p(n), inside(length) / words, np.sqrt(inside(length ** 2) / words), inside(same) / words,
        distinct / np.maximum(n, 1) ** 0.8, pairs / words, np.log1p(lines), np.log1p(n / lines) * (n > 0),
        share((raw >= 65) & (raw <= 90)), share((raw >= 48) & (raw <= 57)), share(raw >= 128), share(marks),
        share((raw == 33) | (raw == 63)), share((raw == 44) | (raw == 46)), share(raw == 32), inside(length > 20) / words,
    ], 1).astype(float)


@dataclass
class QualityModel:
    """Standardised statistics, random Fourier features, ridge weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def margin(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.mean, self.scale) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.margin(stats), self.edges, self.levels)


def fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(5)
    turns = rng.normal(size=(stats.shape[1], FREQUENCIES)) / WIDTH
    shift = rng.uniform(0, 2 * np.pi, FREQUENCIES)
    waves = np.cos(np.clip((stats - mean) / scale, -8, 8) @ turns + shift) * np.sqrt(2 / FREQUENCIES)
    return np.hstack([waves, np.ones((len(stats), 1))])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each task, the total of its rows."""
    total = None
    for part in (part for batch in batches for part in batch.column("sums").to_pylist()):
        total = np.frombuffer(part) if total is None else total + np.frombuffer(part)
    if total is not None:
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def _summed(rows: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``terms(statistics, labels)`` over all partitions, added up on the executors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                stats = np.array(batch.column("stats").flatten()).reshape(batch.num_rows, -1)
                part = terms(stats, batch.column("quality").to_numpy().astype(float))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    sums = rows.mapInArrow(partial, "sums binary")
    for tasks in (ADDING_TASKS, 1):
        sums = sums.repartition(tasks).mapInArrow(_added, "sums binary")
    total = sums.first()
    return None if total is None else np.frombuffer(total["sums"])


def _pool(totals: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Isotonic regression: neighbouring bins that fall are merged into their mean."""
    merged: list[list[float]] = []
    for n, k in zip(totals, ones):
        merged.append([n, k, 1])
        while len(merged) > 1 and merged[-2][1] * merged[-1][0] >= merged[-1][1] * merged[-2][0]:
            n1, k1, m1 = merged.pop()
            merged[-1] = [merged[-1][0] + n1, merged[-1][1] + k1, merged[-1][2] + m1]
    return np.concatenate([np.full(int(m), k / n) for n, k, m in merged])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns ``labels.quality`` (0 or 1) from the statistics of the labelled texts.

    Four fifths of the labelled rows fit the ridge weights from normal equations
    summed over partitions; the rest calibrate them.  Only these sums and a
    histogram reach the driver.  Rows without a label are left out; without any
    labels, or with a single class, every text scores that class's share (0.5 for
    none).
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    stats = docs.select("doc_id", statistics_of(F.col("text")).alias("stats"))
    rows = Workspace(docs.sparkSession).checkpoint(stats.join(known, "doc_id"))
    fifth = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    fitted, held = rows.where(~fifth), rows.where(fifth)

    moments = _summed(fitted, lambda x, y: np.concatenate([[len(x), y.sum()], x.sum(0), (x * x).sum(0)]))
    if moments is None or moments[1] in (0, moments[0]):
        level = 0.5 if moments is None else moments[1] / moments[0]
        return QualityModel(np.zeros(16), np.ones(16), np.zeros(FREQUENCIES + 1), np.zeros(1), np.array([level]))
    n, k = moments[0], len(moments[2:]) // 2
    mean = moments[2:2 + k] / n
    scale = np.sqrt(np.maximum(moments[2 + k:] / n - mean ** 2, 1e-9))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = fourier(x, mean, scale)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]]).ravel()

    sums = _summed(fitted, normal).reshape(FREQUENCIES + 1, -1)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * n * np.eye(len(sums)) / FREQUENCIES, sums[:, -1])
    model = QualityModel(mean, scale, weights, np.zeros(1), np.zeros(1))
    edges = np.linspace(-0.5, 1.5, BINS)

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.abs(edges - np.clip(model.margin(x), -0.5, 1.5)[:, None]).argmin(1)
        return np.concatenate([np.bincount(at, minlength=BINS), np.bincount(at, y, BINS)]).astype(float)

    seen = _summed(held, histogram)
    if seen is None:
        model.edges, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        full = seen[:BINS] > 0
        model.edges, model.levels = edges[full], _pool(seen[:BINS][full], seen[BINS:][full])
    return model


def statistics_of(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def stats(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        values = np.concatenate([statistics(b.column("text")) for b in blocks([batch], "text")] or [np.zeros((0, 16))])
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 16, dtype=np.int32), values.ravel())

    return stats(text)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability of a good label for each text, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([model.score(statistics(b.column("text"))) for b in blocks([batch], "text")] or [np.zeros(0)]))

    return score(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose calibrated score is at least ``least``.

    They are stored, as that keeps the batches of text that Python workers get small.
    """
    return Workspace(docs.sparkSession).checkpoint(docs.where(quality_score(fit_quality(docs, labels), F.col("text")) >= least))


def run_quality_scores(spark, tables_dir: str) -> DataFrame:
    """Scores all documents; a third of the ids is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_quality(docs.where(~held_out), spark.read.parquet(table_path(tables_dir, "labels")))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
