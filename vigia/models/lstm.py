"""A small recurrent forecaster in NumPy: masked LSTM, dense ReLU, dropout and
a dense ReLU output, with its gradients and the Adam and RMSprop updates.

This is the per-batch arithmetic that runs inside Spark tasks; the Spark
jobs that feed it, average it and score with it live in
``vigia.models.training`` and ``vigia.models.scoring``.

Weights use the usual layout: the LSTM kernel is features x 4*units with
gate blocks in the order input, forget, cell, output; dense kernels are
inputs x outputs; everything is row-major.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TENSORS = (
    "lstm/kernel", "lstm/recurrent_kernel", "lstm/bias",
    "dense/kernel", "dense/bias", "dense_1/kernel", "dense_1/bias",
)


@dataclass(frozen=True)
class Architecture:
    features: int
    units: int
    hidden: int
    outputs: int
    return_sequences: bool
    dropout: float = 0.2

    def shapes(self) -> dict[str, tuple[int, ...]]:
        u4 = 4 * self.units
        return {
            "lstm/kernel": (self.features, u4),
            "lstm/recurrent_kernel": (self.units, u4),
            "lstm/bias": (u4,),
            "dense/kernel": (self.units, self.hidden),
            "dense/bias": (self.hidden,),
            "dense_1/kernel": (self.hidden, self.outputs),
            "dense_1/bias": (self.outputs,),
        }

    def size(self) -> int:
        return sum(int(np.prod(s)) for s in self.shapes().values())


# Twelve months of ten category counts in, twelve months of ten out.
MULTISTEP = Architecture(features=10, units=40, hidden=50, outputs=10, return_sequences=True)
# Twelve months of one count in, next month's count out.
NEXT_STEP = Architecture(features=1, units=20, hidden=50, outputs=1, return_sequences=False)

MASK_VALUE = -1.0


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.asarray(params[t], dtype=np.float64).ravel() for t in TENSORS])


def unflatten(vec: np.ndarray, arch: Architecture) -> dict[str, np.ndarray]:
    out, k = {}, 0
    for name, shape in arch.shapes().items():
        n = int(np.prod(shape))
        out[name] = vec[k:k + n].reshape(shape)
        k += n
    return out


def init_params(arch: Architecture, seed: int, output_bias: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, an orthogonal recurrent kernel, a forget-gate
    bias of one, and the output bias set to ``output_bias`` (the mean target
    keeps the final ReLU from starting dead)."""
    rng = np.random.default_rng(seed)

    def glorot(shape):
        limit = np.sqrt(6.0 / (shape[0] + shape[1]))
        return rng.uniform(-limit, limit, size=shape)

    u = arch.units
    q, r = np.linalg.qr(rng.normal(size=(4 * u, u)))
    q = q * np.sign(np.diag(r))
    bias = np.zeros(4 * u)
    bias[u:2 * u] = 1.0
    out_bias = np.zeros(arch.outputs) if output_bias is None else np.asarray(output_bias, dtype=np.float64)
    return {
        "lstm/kernel": glorot((arch.features, 4 * u)),
        "lstm/recurrent_kernel": q.T.copy(),
        "lstm/bias": bias,
        "dense/kernel": glorot((u, arch.hidden)),
        "dense/bias": np.zeros(arch.hidden),
        "dense_1/kernel": glorot((arch.hidden, arch.outputs)),
        "dense_1/bias": out_bias,
    }


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def forward(params: dict[str, np.ndarray], x: np.ndarray, arch: Architecture,
            rng: np.random.Generator | None = None):
    """Outputs for inputs ``x`` of shape (batch, steps, features).

    A step whose inputs all equal -1 leaves the LSTM state unchanged.  With
    ``rng``, dropout is applied after the hidden dense layer (training).
    Returns (outputs, cache for ``backward``).
    """
    K, R, b = params["lstm/kernel"], params["lstm/recurrent_kernel"], params["lstm/bias"]
    n, steps, _ = x.shape
    u = arch.units
    h = np.zeros((n, u))
    c = np.zeros((n, u))
    mask = ~np.all(x == MASK_VALUE, axis=2)
    xk = x @ K + b
    cache_steps = []
    hs = np.empty((n, steps, u))
    for t in range(steps):
        z = xk[:, t] + h @ R
        i = _sigmoid(z[:, :u])
        f = _sigmoid(z[:, u:2 * u])
        g = np.tanh(z[:, 2 * u:3 * u])
        o = _sigmoid(z[:, 3 * u:])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        m = mask[:, t:t + 1]
        cache_steps.append((h, c, i, f, g, o, tc))
        h = np.where(m, h_new, h)
        c = np.where(m, c_new, c)
        hs[:, t] = h
    top = hs if arch.return_sequences else hs[:, -1]
    za = top @ params["dense/kernel"] + params["dense/bias"]
    a = np.maximum(za, 0.0)
    if rng is not None and arch.dropout > 0:
        keep = (rng.random(a.shape) >= arch.dropout) / (1.0 - arch.dropout)
    else:
        keep = None
    ad = a * keep if keep is not None else a
    zy = ad @ params["dense_1/kernel"] + params["dense_1/bias"]
    y = np.maximum(zy, 0.0)
    return y, (x, mask, cache_steps, top, za, ad, keep, zy)


def backward(params: dict[str, np.ndarray], cache, dy: np.ndarray, arch: Architecture) -> dict[str, np.ndarray]:
    """Gradients of a loss with respect to every tensor, given dLoss/dOutputs."""
    x, mask, cache_steps, top, za, ad, keep, zy = cache
    u = arch.units
    E, D, R = params["dense_1/kernel"], params["dense/kernel"], params["lstm/recurrent_kernel"]
    dzy = dy * (zy > 0)
    grads = {
        "dense_1/kernel": ad.reshape(-1, arch.hidden).T @ dzy.reshape(-1, arch.outputs),
        "dense_1/bias": dzy.reshape(-1, arch.outputs).sum(axis=0),
    }
    dad = dzy @ E.T
    da = dad * keep if keep is not None else dad
    dza = da * (za > 0)
    grads["dense/kernel"] = top.reshape(-1, u).T @ dza.reshape(-1, arch.hidden)
    grads["dense/bias"] = dza.reshape(-1, arch.hidden).sum(axis=0)
    dtop = dza @ D.T
    n, steps, _ = x.shape
    if arch.return_sequences:
        dhs = dtop
    else:
        dhs = np.zeros((n, steps, u))
        dhs[:, -1] = dtop
    dK = np.zeros_like(params["lstm/kernel"])
    dR = np.zeros_like(R)
    db = np.zeros_like(params["lstm/bias"])
    dh_next = np.zeros((n, u))
    dc_next = np.zeros((n, u))
    for t in range(steps - 1, -1, -1):
        h_prev, c_prev, i, f, g, o, tc = cache_steps[t]
        m = mask[:, t:t + 1]
        dh = dhs[:, t] + dh_next
        do = dh * tc
        dc = dc_next + dh * o * (1.0 - tc * tc)
        dz = np.concatenate([
            dc * g * i * (1.0 - i),
            dc * c_prev * f * (1.0 - f),
            dc * i * (1.0 - g * g),
            do * o * (1.0 - o),
        ], axis=1)
        dz = np.where(m, dz, 0.0)
        dK += x[:, t].T @ dz
        dR += h_prev.T @ dz
        db += dz.sum(axis=0)
        dh_next = np.where(m, dz @ R.T, dh)
        dc_next = np.where(m, dc * f, dc_next)
    grads["lstm/kernel"] = dK
    grads["lstm/recurrent_kernel"] = dR
    grads["lstm/bias"] = db
    return grads


def mse_step(params, x, y_true, arch: Architecture, rng: np.random.Generator | None):
    """(mean squared error, mean absolute error, gradients) on one batch."""
    y, cache = forward(params, x, arch, rng)
    err = y - y_true
    loss = float(np.mean(err * err))
    mae = float(np.mean(np.abs(err)))
    grads = backward(params, cache, 2.0 * err / err.size, arch)
    return loss, mae, grads


class Adam:
    """Adam with the common defaults (lr 1e-3, betas 0.9 and 0.999, eps 1e-7)."""

    def __init__(self, lr: float = 1e-3, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps

    def slots(self, size: int) -> int:
        return 2 * size

    def step(self, p: np.ndarray, g: np.ndarray, slots: np.ndarray, t: int) -> None:
        n = p.size
        m, v = slots[:n], slots[n:]
        m *= self.beta1
        m += (1 - self.beta1) * g
        v *= self.beta2
        v += (1 - self.beta2) * g * g
        lr_t = self.lr * np.sqrt(1 - self.beta2 ** t) / (1 - self.beta1 ** t)
        p -= lr_t * m / (np.sqrt(v) + self.eps)


class RMSprop:
    """RMSprop with the common defaults (lr 1e-3, rho 0.9, eps 1e-7)."""

    def __init__(self, lr: float = 1e-3, rho: float = 0.9, eps: float = 1e-7):
        self.lr, self.rho, self.eps = lr, rho, eps

    def slots(self, size: int) -> int:
        return size

    def step(self, p: np.ndarray, g: np.ndarray, slots: np.ndarray, t: int) -> None:
        slots *= self.rho
        slots += (1 - self.rho) * g * g
        p -= self.lr * g / (np.sqrt(slots) + self.eps)


def stopping_epoch(val_losses: list[float], patience: int) -> int | None:
    """The epoch (1-based) after which training stops: the first epoch that
    ends ``patience`` epochs in a row without a val_loss below the best
    earlier one; None if that never happens."""
    best = np.inf
    wait = 0
    for epoch, v in enumerate(val_losses, start=1):
        if v < best:
            best, wait = v, 0
        else:
            wait += 1
            if wait >= patience:
                return epoch
    return None
