"""The forecaster's arithmetic: gradients against finite differences, the
masking rule, the stopping rule, and Spark scoring against a plain loop."""

from __future__ import annotations

import numpy as np
import pytest

from vigia.models import lstm
from vigia.models.scoring import score

SMALL = lstm.Architecture(features=3, units=4, hidden=5, outputs=2, return_sequences=True, dropout=0.0)
SMALL_LAST = lstm.Architecture(features=2, units=3, hidden=4, outputs=1, return_sequences=False, dropout=0.0)


def _sig(v):
    return 1 / (1 + np.exp(-v))


def _loop_forward(p, x, arch):
    """One sample, one step at a time, written from the equations."""
    u = arch.units
    h = np.zeros(u)
    c = np.zeros(u)
    outs = []
    for t in range(x.shape[0]):
        if np.all(x[t] == -1):
            outs.append(h.copy())
            continue
        z = x[t] @ p["lstm/kernel"] + h @ p["lstm/recurrent_kernel"] + p["lstm/bias"]
        i, f, g, o = _sig(z[:u]), _sig(z[u:2 * u]), np.tanh(z[2 * u:3 * u]), _sig(z[3 * u:])
        c = f * c + i * g
        h = o * np.tanh(c)
        outs.append(h.copy())
    hs = np.array(outs) if arch.return_sequences else outs[-1]
    a = np.maximum(hs @ p["dense/kernel"] + p["dense/bias"], 0)
    return np.maximum(a @ p["dense_1/kernel"] + p["dense_1/bias"], 0)


@pytest.mark.parametrize("arch", [SMALL, SMALL_LAST])
def test_gradients_match_finite_differences(arch):
    rng = np.random.default_rng(1)
    p = lstm.init_params(arch, 3, output_bias=np.full(arch.outputs, 0.5))
    x = rng.normal(size=(4, 5, arch.features))
    x[1, 2] = -1.0
    y_shape = (4, 5, arch.outputs) if arch.return_sequences else (4, arch.outputs)
    y = rng.uniform(0, 2, size=y_shape)
    _, _, grads = lstm.mse_step(p, x, y, arch, None)
    eps = 1e-6
    for name in lstm.TENSORS:
        flat = p[name].reshape(-1)
        for k in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[k]
            flat[k] = old + eps
            up = lstm.mse_step(p, x, y, arch, None)[0]
            flat[k] = old - eps
            down = lstm.mse_step(p, x, y, arch, None)[0]
            flat[k] = old
            num = (up - down) / (2 * eps)
            assert grads[name].reshape(-1)[k] == pytest.approx(num, rel=1e-4, abs=1e-7), name


def test_forward_matches_plain_loop_with_masked_steps():
    rng = np.random.default_rng(2)
    p = lstm.init_params(lstm.MULTISTEP, 5, output_bias=np.ones(10))
    x = rng.uniform(0, 5, size=(3, 12, 10))
    x[0, 0] = -1.0
    x[2, 5:7] = -1.0
    y, _ = lstm.forward(p, x, lstm.MULTISTEP)
    for b in range(3):
        assert np.allclose(y[b], _loop_forward(p, x[b], lstm.MULTISTEP), rtol=1e-12, atol=1e-12)


def test_stopping_rule():
    losses = [abs(e - 8) + 1 for e in range(1, 31)]
    assert lstm.stopping_epoch(losses, 10) == 18
    assert lstm.stopping_epoch(list(range(30, 0, -1)), 10) is None


def test_spark_scoring_matches_plain_loop(spark):
    rng = np.random.default_rng(4)
    p = lstm.init_params(lstm.MULTISTEP, 9, output_bias=np.full(10, 0.3))
    xs = rng.integers(0, 6, size=(7, 12, 10)).astype(float)
    df = spark.createDataFrame([(f"n{i}", xs[i].tolist()) for i in range(7)], "k string, x array<array<double>>")
    got = {r["k"]: np.array(r["pred"]) for r in score(df.repartition(3), p, lstm.MULTISTEP, ["k"]).collect()}
    for i in range(7):
        assert np.allclose(got[f"n{i}"], _loop_forward(p, xs[i], lstm.MULTISTEP).ravel(), rtol=1e-9)
