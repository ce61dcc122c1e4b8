"""Data-parallel training of the NumPy forecaster as Spark jobs.

The samples table (one row per window: sample position, flattened input and
target, validation flag) is hash-partitioned on the position and cached.
Each epoch is one Spark job: every partition receives the broadcast weights
and optimiser slots, scores its validation samples with the incoming
weights, then runs mini-batch updates over its own training samples and
returns its updated weights multiplied by its sample count.  These are
summed on the executors, beyond ``reduce_fan_in`` partitions in that many groups
first, so the driver receives one weight vector an epoch, however many samples
there are.  The driver divides the sum by the sample count (parameter averaging, as in
Zinkevich et al. 2010 and McMahan et al. 2017) and decides on early stopping
from the validation loss.  Only weights and metric totals reach the driver;
samples never leave the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.models.lstm import (
    Adam, Architecture, RMSprop, flatten, forward, init_params, mse_step, stopping_epoch, unflatten,
)


@dataclass
class TrainConfig:
    arch: Architecture
    optimizer: str = "adam"
    epochs: int = 200
    batch_size: int = 32
    patience: int = 10
    seed: int = 0
    steps: int = 12
    samples_per_partition: int = 1024
    reduce_fan_in: int = 64


@dataclass
class TrainResult:
    params: dict[str, np.ndarray]
    history: list[dict] = field(default_factory=list)
    stopped_epoch: int | None = None


def _optimizer(name: str):
    return Adam() if name == "adam" else RMSprop()


_STATS_SCHEMA = ("part long, n_train long, loss_sum double, mae_sum double, batches long, "
                 "val_elems long, val_se double, val_ae double, blob binary")
_SUMS = ("n_train", "loss_sum", "mae_sum", "val_elems", "val_se", "val_ae")


def _add_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row summing the rows of ``pdf`` in part order: totals, the most
    batches any part ran, and the element-wise sum of the weighted vectors."""
    pdf = pdf.sort_values("part", kind="stable")
    blob = None
    for b in pdf["blob"]:
        v = np.frombuffer(b, dtype=np.float64)
        blob = v.copy() if blob is None else blob + v
    row = {k: sum(pdf[k].tolist()) for k in _SUMS}
    row.update(part=int(pdf["part"].min()), batches=int(pdf["batches"].max()),
               blob=blob.tobytes() if blob is not None else b"")
    return pd.DataFrame([row])


def _epoch_fn(bstate, config: TrainConfig, epoch: int, train: bool):
    arch = config.arch
    opt = _optimizer(config.optimizer)
    steps = config.steps

    def run(batches):
        from pyspark import TaskContext

        state = bstate.value
        vec = np.array(state["params"], dtype=np.float64)
        slots = np.array(state["slots"], dtype=np.float64)
        t0 = int(state["t"])
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values("position", kind="stable")
        x = np.stack(pdf["x"].to_numpy()).reshape(len(pdf), steps, arch.features)
        y = np.stack(pdf["y"].to_numpy()).astype(np.float64)
        y = y.reshape(len(pdf), -1, arch.outputs) if arch.return_sequences else y.reshape(len(pdf), arch.outputs)
        val = pdf["validation"].to_numpy(dtype=bool)
        params = unflatten(vec, arch)
        out = {"val_elems": 0, "val_se": 0.0, "val_ae": 0.0, "n_train": 0, "loss_sum": 0.0,
               "mae_sum": 0.0, "batches": 0}
        if val.any():
            pred, _ = forward(params, x[val], arch)
            err = pred - y[val]
            out.update(val_elems=int(err.size), val_se=float(np.sum(err * err)), val_ae=float(np.sum(np.abs(err))))
        tx, ty = x[~val], y[~val]
        if train and len(tx):
            part = TaskContext.get().partitionId()
            rng = np.random.default_rng([config.seed, epoch, part])
            order = rng.permutation(len(tx))
            flat = flatten(params)
            views = unflatten(flat, arch)
            t = t0
            for s in range(0, len(order), config.batch_size):
                idx = order[s:s + config.batch_size]
                loss, mae, grads = mse_step(views, tx[idx], ty[idx], arch, rng)
                t += 1
                opt.step(flat, flatten(grads), slots, t)
                views = unflatten(flat, arch)
                out["loss_sum"] += loss * len(idx)
                out["mae_sum"] += mae * len(idx)
                out["batches"] += 1
            out["n_train"] = int(len(tx))
            vec = flat
        blob = (np.concatenate([vec, slots]) * float(out["n_train"])).tobytes()
        yield pd.DataFrame([{**out, "part": TaskContext.get().partitionId(), "blob": blob}])

    return run


def _partitions(n: int, config: TrainConfig) -> int:
    """Partitions follow from the samples alone, so every cluster trains the same model."""
    return max(1, math.ceil(n / max(1, config.samples_per_partition)))


def fit(samples: DataFrame, config: TrainConfig, output_bias: np.ndarray | None = None) -> TrainResult:
    """Trains on ``samples`` (position, x, y, validation) and returns the last
    weights with the per-epoch history.

    Epoch k's job also scores the validation samples with the weights of
    epoch k-1, so each epoch costs one pass; a last pass scores the final
    epoch.  Training stops after ``patience`` epochs without a lower
    validation loss and keeps the last weights.
    """
    spark = samples.sparkSession
    sc = spark.sparkContext
    n = samples.count()
    parts = _partitions(n, config)
    data = samples.repartition(parts, "position").cache()
    data.count()
    arch = config.arch
    opt = _optimizer(config.optimizer)
    size = arch.size()
    params = flatten(init_params(arch, config.seed, output_bias))
    slots = np.zeros(opt.slots(size))
    t = 0
    history: list[dict] = []
    pending: dict | None = None
    stopped = None
    try:
        for epoch in range(1, config.epochs + 2):
            train = epoch <= config.epochs
            bstate = sc.broadcast({"params": params, "slots": slots, "t": t})
            stats = data.mapInPandas(_epoch_fn(bstate, config, epoch, train), _STATS_SCHEMA)
            if parts > config.reduce_fan_in:
                stats = (stats.withColumn("_g", F.col("part") % F.lit(config.reduce_fan_in)).groupBy("_g")
                         .applyInPandas(lambda pdf: _add_stats(pdf.drop(columns="_g")), _STATS_SCHEMA))
            rows = stats.groupBy().applyInPandas(_add_stats, _STATS_SCHEMA).collect()
            bstate.unpersist()
            val_elems = sum(r["val_elems"] for r in rows)
            if pending is not None:
                pending["val_loss"] = sum(r["val_se"] for r in rows) / val_elems if val_elems else float("nan")
                pending["val_mae"] = sum(r["val_ae"] for r in rows) / val_elems if val_elems else float("nan")
                history.append(pending)
                stop = _stop_now([h["val_loss"] for h in history], config.patience)
                if stop:
                    stopped = pending["epoch"]
                    break
            if not train:
                break
            weights = [r["n_train"] for r in rows]
            total = sum(weights)
            if total == 0:
                raise ValueError("no training samples")
            merged = sum(np.frombuffer(r["blob"], dtype=np.float64) for r in rows if r["n_train"]) / total
            params, slots = merged[:size].copy(), merged[size:].copy()
            t += max(r["batches"] for r in rows)
            pending = {
                "epoch": epoch,
                "loss": sum(r["loss_sum"] for r in rows) / total,
                "mae": sum(r["mae_sum"] for r in rows) / total,
            }
    finally:
        data.unpersist()
    return TrainResult(unflatten(params, arch), history, stopped)


def _stop_now(val_losses: list[float], patience: int) -> bool:
    """True when the latest epoch is the stopping epoch."""
    return stopping_epoch(val_losses, patience) == len(val_losses)


def target_means(samples: DataFrame, outputs: int) -> np.ndarray:
    """Mean target per output over the training samples (one small aggregate)."""
    flat = samples.where(~F.col("validation")).select(F.posexplode("y").alias("k", "v"))
    rows = flat.groupBy((F.col("k") % F.lit(outputs)).alias("o")).agg(F.avg("v").alias("m")).collect()
    out = np.zeros(outputs)
    for r in rows:
        out[int(r["o"])] = max(float(r["m"]), 0.0)
    return out
