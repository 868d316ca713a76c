"""NumPy kernels of the ReLU/softmax network, run inside Spark tasks.

Parameters are a dict of arrays: ``hid_w`` (inputs × hidden), ``hid_b``
(hidden), ``sm_w`` (hidden × classes), ``sm_b`` (classes).  The loss is the
summed clipped cross-entropy ``−ln(clip(p_true, 1e-10, 1))``; a row whose true
class has probability below 1e-10 contributes a capped loss and no gradient.
"""

from __future__ import annotations

import numpy as np

TENSORS = ("hid_w", "hid_b", "sm_w", "sm_b")
CLIP = 1e-10


def shapes(inputs: int, hidden: int, classes: int) -> dict:
    return {"hid_w": (inputs, hidden), "hid_b": (hidden,), "sm_w": (hidden, classes), "sm_b": (classes,)}


def init_params(inputs: int, hidden: int, classes: int, seed: int = 0) -> dict:
    """Zero biases; weights normal with σ = 1/√fan-in, redrawn beyond 2σ."""
    rng = np.random.default_rng(seed)

    def truncated(shape, sigma):
        out = rng.normal(0.0, sigma, size=shape)
        bad = np.abs(out) > 2 * sigma
        while bad.any():
            out[bad] = rng.normal(0.0, sigma, size=int(bad.sum()))
            bad = np.abs(out) > 2 * sigma
        return out

    return {
        "hid_w": truncated((inputs, hidden), 1.0 / np.sqrt(inputs)),
        "hid_b": np.zeros(hidden),
        "sm_w": truncated((hidden, classes), 1.0 / np.sqrt(hidden)),
        "sm_b": np.zeros(classes),
    }


def zeros_like(params: dict) -> dict:
    return {k: np.zeros_like(v) for k, v in params.items()}


def hidden(x: np.ndarray, p: dict) -> np.ndarray:
    return np.maximum(x @ p["hid_w"] + p["hid_b"], 0.0)


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def forward(x: np.ndarray, p: dict):
    h = hidden(x, p)
    return h, softmax(h @ p["sm_w"] + p["sm_b"])


def row_losses(probs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    p_true = probs[np.arange(len(labels)), labels]
    return -np.log(np.minimum(np.maximum(p_true, CLIP), 1.0))


def loss_and_gradient(x: np.ndarray, labels: np.ndarray, p: dict):
    """Summed clipped loss and its gradient for every tensor."""
    h, probs = forward(x, p)
    n = len(labels)
    p_true = probs[np.arange(n), labels]
    dz = probs.copy()
    dz[np.arange(n), labels] -= 1.0
    dz *= (p_true >= CLIP)[:, None]
    dh = (dz @ p["sm_w"].T) * (h > 0)
    grads = {"hid_w": x.T @ dh, "hid_b": dh.sum(axis=0), "sm_w": h.T @ dz, "sm_b": dz.sum(axis=0)}
    loss = float(-np.log(np.minimum(np.maximum(p_true, CLIP), 1.0)).sum())
    return loss, grads


def adam_step(p: dict, m: dict, v: dict, g: dict, t: int, lr: float) -> None:
    """One Adam update in place; ``t`` counts updates from 1.

    The arrays of ``p``, ``m`` and ``v`` are overwritten, so they must be
    writable arrays the caller owns (``unflatten`` always returns copies).
    The arithmetic is m = 0.9·m + 0.1·g, v = 0.999·v + 0.001·g·g and
    p = p − α·m / (√v + 1e-8), evaluated in that order.
    """
    alpha = lr * np.sqrt(1.0 - 0.999 ** t) / (1.0 - 0.9 ** t)
    for k in TENSORS:
        gk, mk, vk, pk = g[k], m[k], v[k], p[k]
        tmp = np.multiply(gk, 0.1)
        mk *= 0.9
        mk += tmp
        np.multiply(gk, 0.001, out=tmp)
        tmp *= gk
        vk *= 0.999
        vk += tmp
        den = np.sqrt(vk)
        den += 1e-8
        np.multiply(mk, alpha, out=tmp)
        tmp /= den
        pk -= tmp


def flatten(d: dict) -> np.ndarray:
    return np.concatenate([np.asarray(d[k], dtype=np.float64).ravel() for k in TENSORS])


def unflatten(vec: np.ndarray, like: dict) -> dict:
    out, at = {}, 0
    for k in TENSORS:
        size = int(np.prod(like[k].shape))
        out[k] = np.array(vec[at: at + size], dtype=np.float64).reshape(like[k].shape)
        at += size
    return out
