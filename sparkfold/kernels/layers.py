"""Forward and backward passes of the layers the networks use, in float64 NumPy.

Convolutions are unpadded with sizes rounded down; tensors are laid out as
[batch, channels, height, width] and kernels as [out, in, k, k].
"""

from __future__ import annotations

import numpy as np


def activate(name: str, x: np.ndarray) -> np.ndarray:
    if name == "relu":
        return np.maximum(x, 0.0)
    if name in ("identity", None, "linear"):
        return x
    if name == "softsign":
        return x / (1.0 + np.abs(x))
    if name == "sigmoid":
        return sigmoid(x)
    if name == "tanh":
        return np.tanh(x)
    raise ValueError(f"unknown activation {name}")


def activate_grad(name: str, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Derivative of the activation at pre-activation ``x`` (``y`` is its output)."""
    if name == "relu":
        return (x > 0).astype(x.dtype)
    if name in ("identity", None, "linear"):
        return np.ones_like(x)
    if name == "softsign":
        return 1.0 / (1.0 + np.abs(x)) ** 2
    if name == "sigmoid":
        return y * (1.0 - y)
    if name == "tanh":
        return 1.0 - y * y
    raise ValueError(f"unknown activation {name}")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def conv_out(size: int, k: int, stride: int) -> int:
    return (size - k) // stride + 1


def _shifted(x: np.ndarray, i: int, j: int, stride: int, ho: int, wo: int) -> np.ndarray:
    """View [:, :, ho, wo] of every ``stride``-th pixel from pixel ``i, j`` on."""
    return x[:, :, i : i + stride * (ho - 1) + 1 : stride, j : j + stride * (wo - 1) + 1 : stride]


def _images_last(x: np.ndarray) -> np.ndarray:
    """[batch, channels, height, width] as [channels, height, width, batch]: a row of pixels of all images is one run of memory."""
    return x.transpose(1, 2, 3, 0)


def _images_first(x: np.ndarray) -> np.ndarray:
    return x.transpose(3, 0, 1, 2)


def conv2d(x: np.ndarray, w: np.ndarray, b: np.ndarray, stride: int):
    """Returns the output [B, F, Ho, Wo] and the unfolded input needed for the backward pass.

    The input is unfolded to one plane per kernel pixel, so whole planes are copied; images come last in memory.
    """
    bsz, c, h, wd = x.shape
    f, _, k, _ = w.shape
    ho, wo = conv_out(h, k, stride), conv_out(wd, k, stride)
    planes, x = np.empty((c, k, k, ho, wo, bsz)), _images_first(np.ascontiguousarray(_images_last(x)))
    for i in range(k):
        for j in range(k):
            planes[:, i, j] = _images_last(_shifted(x, i, j, stride, ho, wo))
    cols = planes.reshape(c * k * k, ho * wo * bsz)
    out = w.reshape(f, -1) @ cols
    out += b[:, None]
    return _images_first(out.reshape(f, ho, wo, bsz)), cols


def conv2d_backward(dout, cols, x_shape, w, stride, need_input: bool = True):
    """Gradients of the input (None unless needed), the kernels and the biases."""
    bsz, c, h, wd = x_shape
    f, _, k, _ = w.shape
    ho, wo = dout.shape[2], dout.shape[3]
    d = _images_last(dout).reshape(f, ho * wo * bsz)
    dw = (d @ cols.T).reshape(w.shape)
    db = d.sum(axis=1)
    if not need_input:
        return None, dw, db
    planes = (w.reshape(f, -1).T @ d).reshape(c, k, k, ho, wo, bsz)
    dx = _images_first(np.zeros((c, h, wd, bsz), dtype=dout.dtype))
    for i in range(k):
        for j in range(k):
            part = _shifted(dx, i, j, stride, ho, wo)
            part += _images_first(planes[:, i, j])
    return dx, dw, db


def maxpool(x: np.ndarray, k: int):
    """k x k max-pooling with stride k (sizes round down); returns output and which pixel of a window won."""
    ho, wo = x.shape[2] // k, x.shape[3] // k
    out = _shifted(x, 0, 0, k, ho, wo).copy(order="K")
    idx = np.zeros_like(out, dtype=np.int16)
    for pixel in range(1, k * k):
        part = _shifted(x, *divmod(pixel, k), k, ho, wo)
        # Pixel numbers rise, so the last one that was larger than all before it stays.
        np.maximum(idx, np.multiply(part > out, pixel, dtype=np.int16), out=idx)
        np.maximum(out, part, out=out)
    return out, idx


def maxpool_backward(dout: np.ndarray, idx: np.ndarray, x_shape, k: int) -> np.ndarray:
    bsz, c, h, w = x_shape
    ho, wo = dout.shape[2], dout.shape[3]
    dx = _images_first(np.zeros((c, h, w, bsz), dtype=dout.dtype))
    for pixel in range(k * k):
        np.multiply(dout, idx == pixel, out=_shifted(dx, *divmod(pixel, k), k, ho, wo))
    return dx


def xavier(rng: np.random.Generator, fan_in: int, fan_out: int, shape) -> np.ndarray:
    """Normal initialisation with variance 2 / (fan_in + fan_out)."""
    return rng.normal(0.0, np.sqrt(2.0 / (fan_in + fan_out)), size=shape)


def blocks(*arrays: np.ndarray, values: int = 1 << 13):
    """Views of the same ``values`` neighbours in arrays of one shape: few enough to update them within the CPU's cache."""
    flat = [a.reshape(-1) for a in arrays]
    if flat[0].size <= values:
        yield flat
        return
    for start in range(0, flat[0].size, values):
        yield tuple(a[start : start + values] for a in flat)
