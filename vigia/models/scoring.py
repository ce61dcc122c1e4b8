"""Scoring with broadcast weights: one Arrow-batched pass over the windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.models.lstm import TENSORS, Architecture, forward

# Largest number of windows scored in one NumPy call inside a task.
SCORE_CHUNK = 4096


def params_from_rows(rows, arch: Architecture) -> dict[str, np.ndarray]:
    """Weights from model-table rows (tensor, shape, values); checks shapes."""
    shapes = arch.shapes()
    got = {}
    for r in rows:
        name = r["tensor"]
        if name in shapes:
            arr = np.asarray(r["values"], dtype=np.float64).reshape(tuple(r["shape"]))
            if arr.shape != shapes[name]:
                raise ValueError(f"tensor {name} has shape {arr.shape}, expected {shapes[name]}")
            got[name] = arr
    missing = [t for t in TENSORS if t not in got]
    if missing:
        raise ValueError(f"model lacks tensors {missing}")
    return got


def score(windows: DataFrame, params: dict[str, np.ndarray], arch: Architecture, keys: Sequence[str],
          x: str = "x", steps: int = 12) -> DataFrame:
    """Adds ``pred``: the model's flattened outputs for each window's input.

    The weights (about ten thousand numbers) are broadcast once; rows move
    to Python in Arrow batches and are scored in vectorised chunks.
    """
    sc = windows.sparkSession.sparkContext
    bparams = sc.broadcast({k: np.asarray(v) for k, v in params.items()})
    keys = list(keys)
    flat = windows.select(*keys, F.flatten(x).alias("_x") if _nested(windows, x) else F.col(x).alias("_x"))
    schema = T.StructType([windows.schema[k] for k in keys] + [T.StructField("pred", T.ArrayType(T.DoubleType()))])

    def run(batches):
        p = bparams.value
        for pdf in batches:
            if not len(pdf):
                continue
            xs = np.stack(pdf["_x"].to_numpy()).astype(np.float64).reshape(len(pdf), steps, arch.features)
            outs = []
            for s in range(0, len(xs), SCORE_CHUNK):
                y, _ = forward(p, xs[s:s + SCORE_CHUNK], arch)
                outs.append(y.reshape(len(y), -1))
            pred = np.concatenate(outs)
            out = pdf[keys].copy()
            out["pred"] = list(pred)
            yield out

    return flat.mapInPandas(run, schema)


def _nested(df: DataFrame, col: str) -> bool:
    dt = df.schema[col].dataType
    return isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.ArrayType)


def step_rows(scored: DataFrame, keys: Sequence[str], start: str, measures: Sequence[str], steps: int,
              rounded: bool = False) -> DataFrame:
    """One row per (keys, step): ``year_month`` is ``start`` plus the step and
    each measure is its output; ``rounded`` rounds half to even to integers."""
    n = len(measures)
    exploded = scored.select(*keys, start, "pred", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_s"))
    vals = []
    for i, m in enumerate(measures):
        v = F.element_at(F.col("pred"), F.col("_s") * F.lit(n) + F.lit(i + 1))
        vals.append((F.bround(v, 0).cast("long") if rounded else v).alias(m))
    return exploded.select(*keys, F.add_months(F.col(start), F.col("_s")).alias("year_month"), *vals)


def error_sums(scored: DataFrame, y: str = "y") -> DataFrame:
    """Adds per-window sums of squared and absolute errors and the element count."""
    target = F.flatten(y) if _nested(scored, y) else F.col(y)
    diffs = F.zip_with(target, F.col("pred"), lambda a, b: b - a)
    return scored.select(
        "*",
        F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d).alias("se"),
        F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + F.abs(d)).alias("ae"),
        F.size(diffs).alias("elems"),
    )
