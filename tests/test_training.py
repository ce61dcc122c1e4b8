"""Distributed training on a learnable seasonal panel: finite weights, an
error below forecasting zeros, a falling loss, and repeatable results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from vigia.models.lstm import MULTISTEP, NEXT_STEP
from vigia.models.training import TrainConfig, fit, target_means
from vigia.plans import forecast
from vigia.schemas import CATEGORY_COLUMNS


def _panel(spark, entities=40, months=51):
    rows = []
    for e in range(entities):
        for t in range(months):
            d = dt.date(2019 + t // 12, t % 12 + 1, 1)
            rows.append((f"E{e:03d}", d, *[(1 + e % 5) * (1 + (t + c) % 12) for c in range(10)], e + 1))
    cols = ", ".join(f"{c} bigint" for c in CATEGORY_COLUMNS)
    return spark.createDataFrame(rows, f"Neighborhood string, year_month date, {cols}, Neighborhood_ID bigint")


def test_multistep_training_beats_zeros_and_repeats(spark):
    p = _panel(spark)
    samples = forecast.training_samples(p, all_windows=True).cache()
    config = TrainConfig(arch=MULTISTEP, epochs=8, batch_size=32, patience=10, seed=3, samples_per_partition=128)
    bias = target_means(samples, MULTISTEP.outputs)
    one = fit(samples, config, bias)
    two = fit(samples, config, bias)
    for name in one.params:
        assert np.all(np.isfinite(one.params[name]))
        assert np.array_equal(one.params[name], two.params[name])
    assert [h["epoch"] for h in one.history] == list(range(1, 9))
    assert one.history[-1]["loss"] < one.history[0]["loss"]
    test = forecast.test_fold(p)
    err = forecast.evaluate(forecast.fold_last_windows(test), one.params).collect()[0]
    ys = np.array([np.array(r["y"]).ravel() for r in forecast.fold_last_windows(test).collect()])
    assert err["mse"] < float(np.mean(ys ** 2))


def test_grouped_weight_sums_match_direct_collection(spark):
    p = _panel(spark, entities=24)
    samples = forecast.training_samples(p, all_windows=True).cache()
    bias = target_means(samples, MULTISTEP.outputs)
    base = dict(arch=MULTISTEP, epochs=3, batch_size=32, patience=10, seed=4, samples_per_partition=64)
    direct = fit(samples, TrainConfig(**base), bias)
    grouped = fit(samples, TrainConfig(**base, reduce_fan_in=2), bias)
    for name in direct.params:
        assert np.allclose(direct.params[name], grouped.params[name], rtol=1e-9, atol=1e-12)
    for a, b in zip(direct.history, grouped.history):
        assert a["loss"] == pytest.approx(b["loss"], rel=1e-9)
        assert a["val_loss"] == pytest.approx(b["val_loss"], rel=1e-9)


@pytest.mark.parametrize("fan_in", [2, 64])
def test_each_epoch_sends_one_weight_vector_to_the_driver(spark, monkeypatch, fan_in):
    samples = forecast.training_samples(_panel(spark, entities=24), all_windows=True).cache()
    collect, received = type(samples).collect, []

    def counted(df):
        rows = collect(df)
        received.append(len(rows))
        return rows

    monkeypatch.setattr(type(samples), "collect", counted)
    fit(samples, TrainConfig(arch=MULTISTEP, epochs=2, samples_per_partition=64, reduce_fan_in=fan_in))
    assert received == [1, 1, 1]


def test_weights_do_not_depend_on_how_the_samples_arrive(spark):
    samples = forecast.training_samples(_panel(spark, entities=24), all_windows=True).cache()
    config = TrainConfig(arch=MULTISTEP, epochs=2, seed=4, samples_per_partition=64)
    few, many = (fit(s, config).params for s in (samples.coalesce(1), samples.repartition(7)))
    for name in few:
        assert np.array_equal(few[name], many[name])


def test_next_step_training_runs_with_rmsprop(spark):
    rng = np.random.default_rng(0)
    rows = [(i, (rng.integers(0, 5, 12)).astype(float).tolist(), [float(rng.integers(0, 5))], i >= 160)
            for i in range(200)]
    samples = spark.createDataFrame(rows, "position long, x array<double>, y array<double>, validation boolean")
    config = TrainConfig(arch=NEXT_STEP, optimizer="rmsprop", epochs=3, batch_size=256, seed=1)
    result = fit(samples, config, target_means(samples, 1))
    assert result.params["lstm/kernel"].shape == (1, 80)
    assert result.params["dense_1/kernel"].shape == (50, 1)
    assert len(result.history) == 3
    assert all(np.isfinite(h["val_loss"]) for h in result.history)
