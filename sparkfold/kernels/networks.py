"""Feed-forward, convolutional and peephole-LSTM networks as plain NumPy functions.

A network is a description (layer list, input shape, loss) plus functions
of a parameter dictionary ``{tensor name: array}``.  Tensors are named by
layer index: ``<i>_W`` weights, ``<i>_b`` biases and, for the LSTM,
``<i>_RW`` recurrent weights whose last three columns are the peepholes of
the input, forget and output gates.

The loss is the minibatch mean plus ``l2 / 2 * sum(W**2)`` over weights
(biases excluded).  Softmax outputs use negative log-likelihood, identity
outputs mean squared error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from . import layers as L

# Steps of an LSTM run are kept at a time as long as they take no more than this.
SPAN_BYTES = 64 * 1024 * 1024
# Padded tokens (documents times steps) that one LSTM training pass holds at most; a longer document has its own pass.
PASS_TOKENS = 4096


@dataclass
class Layer:
    kind: str
    n_out: int | None = None
    kernel: int | None = None
    stride: int | None = None
    activation: str | None = None


@dataclass
class Network:
    kind: str
    input_shape: tuple
    layers: list[Layer]
    loss: str
    l2: float = 0.0
    seed: int = 0
    n_vocab: int | None = None
    forget_bias: float = 1.0
    shapes: dict = field(default_factory=dict)

    def __post_init__(self):
        self.shapes = self._shapes()

    # --- description ----------------------------------------------------------
    def describe(self) -> dict:
        return {
            "kind": self.kind,
            "input_shape": list(self.input_shape),
            "layers": [vars(layer) for layer in self.layers],
            "loss": self.loss,
            "l2": self.l2,
            "seed": self.seed,
            "n_vocab": self.n_vocab,
        }

    @staticmethod
    def from_description(d: dict) -> "Network":
        return Network(
            kind=d["kind"],
            input_shape=tuple(d["input_shape"]),
            layers=[Layer(**x) for x in d["layers"]],
            loss=d["loss"],
            l2=d.get("l2") or 0.0,
            seed=d.get("seed") or 0,
            n_vocab=d.get("n_vocab"),
        )

    @property
    def n_outputs(self) -> int:
        return self.layers[-1].n_out

    @property
    def classifier(self) -> bool:
        return self.layers[-1].activation == "softmax"

    def _shapes(self) -> dict:
        shapes = {}
        if self.kind == "lstm":
            emb, rec, out = self.layers
            e, h = emb.n_out, rec.n_out
            shapes["0_W"] = (self.n_vocab, e)
            shapes["1_W"] = (e, 4 * h)
            shapes["1_RW"] = (h, 4 * h + 3)
            shapes["1_b"] = (4 * h,)
            shapes["2_W"] = (h, out.n_out)
            shapes["2_b"] = (out.n_out,)
            return shapes
        if self.kind == "conv":
            h, w, c = self.input_shape
            size = (c, h, w)
        else:
            size = (int(np.prod(self.input_shape)),)
        for i, layer in enumerate(self.layers):
            if layer.kind == "conv":
                c, h, w = size
                k, s = layer.kernel, layer.stride or 1
                shapes[f"{i}_W"] = (layer.n_out, c, k, k)
                shapes[f"{i}_b"] = (layer.n_out,)
                size = (layer.n_out, L.conv_out(h, k, s), L.conv_out(w, k, s))
            elif layer.kind == "maxpool":
                c, h, w = size
                size = (c, h // layer.kernel, w // layer.kernel)
            elif layer.kind in ("dense", "output"):
                n_in = int(np.prod(size))
                shapes[f"{i}_W"] = (n_in, layer.n_out)
                shapes[f"{i}_b"] = (layer.n_out,)
                size = (layer.n_out,)
            else:
                raise ValueError(f"unknown layer {layer.kind}")
        return shapes

    @staticmethod
    def is_weight(name: str) -> bool:
        return not name.endswith("_b")

    def n_params(self) -> int:
        return int(sum(np.prod(s) for s in self.shapes.values()))

    # --- initialisation ---------------------------------------------------------
    def init(self, zero: bool = False) -> dict:
        rng = np.random.default_rng(self.seed)
        params = {}
        for name, shape in self.shapes.items():
            if zero or name.endswith("_b"):
                params[name] = np.zeros(shape)
                continue
            if len(shape) == 4:
                fan_in = shape[1] * shape[2] * shape[3]
                fan_out = shape[0] * shape[2] * shape[3]
            else:
                fan_in, fan_out = shape[0], shape[1]
            params[name] = L.xavier(rng, fan_in, fan_out, shape)
        if self.kind == "lstm" and not zero:
            h = self.layers[1].n_out
            params["1_b"][h : 2 * h] = self.forget_bias
        return params

    # --- forward and backward -----------------------------------------------------
    def _output_loss(self, z, targets):
        n = z.shape[0]
        if self.classifier:
            logp = L.log_softmax(z)
            loss = -logp[np.arange(n), targets].mean()
            dz = np.exp(logp)
            dz[np.arange(n), targets] -= 1.0
            return loss, dz / n
        diff = z - targets
        return np.vdot(diff, diff) / n, diff * (2.0 / n)

    def _regularise(self, params, loss, grads):
        if self.l2:
            for name, w in params.items():
                if self.is_weight(name):
                    # Block by block: an embedding can be most of the memory that a worker has.
                    grads[name] = np.ascontiguousarray(grads[name])
                    for part, grad in L.blocks(w, grads[name]):
                        loss += 0.5 * self.l2 * float(np.dot(part, part))
                        grad += self.l2 * part
        return loss, grads

    def _pooled_activation(self, i: int) -> str | None:
        """The activation that is left to pooling layer ``i``."""
        return self.layers[i - 1].activation if i and self.layers[i - 1].kind == "conv" else None

    def _feed_forward(self, params, x):
        """Returns output pre-activation and the cache for backward.

        Activations never decrease, so a pooled layer is activated after its pooling, where fewer values are left.
        """
        cache = []
        a = x
        if self.kind == "conv":
            h, w, c = self.input_shape
            a = x.reshape(-1, h, w, c).transpose(0, 3, 1, 2)
        for i, layer in enumerate(self.layers):
            if layer.kind == "conv":
                z, cols = L.conv2d(a, params[f"{i}_W"], params[f"{i}_b"], layer.stride or 1)
                pooled = self.layers[i + 1].kind == "maxpool"
                y = z if pooled else L.activate(layer.activation, z)
                cache.append(("conv", a.shape, cols, None if pooled else z, y))
                a = y
            elif layer.kind == "maxpool":
                z, idx = L.maxpool(a, layer.kernel)
                y = L.activate(self._pooled_activation(i), z)
                cache.append(("pool", a.shape, idx, z, y))
                a = y
            else:
                flat_shape = a.shape
                a2 = a.reshape(a.shape[0], -1)
                z = a2 @ params[f"{i}_W"] + params[f"{i}_b"]
                if layer.kind == "output":
                    cache.append(("out", flat_shape, a2))
                    return z, cache
                y = L.activate(layer.activation, z)
                cache.append(("dense", flat_shape, a2, z, y))
                a = y
        raise ValueError("network has no output layer")

    def predict(self, params, inputs) -> np.ndarray:
        if self.kind == "lstm":
            z = self._lstm_forward(params, *inputs)
        else:
            z, _ = self._feed_forward(params, inputs)
        return L.softmax(z) if self.classifier else z

    def loss_grad(self, params, inputs, targets):
        if self.kind == "lstm":
            return self._lstm_loss_grad(params, inputs, targets)
        z, cache = self._feed_forward(params, inputs)
        loss, dz = self._output_loss(z, targets)
        grads = {}
        d = dz
        for i in range(len(self.layers) - 1, -1, -1):
            entry = cache[i]
            tag = entry[0]
            if tag == "out":
                _, shape, a2 = entry
                grads[f"{i}_W"] = a2.T @ d
                grads[f"{i}_b"] = d.sum(axis=0)
                d = (d @ params[f"{i}_W"].T).reshape(shape)
            elif tag == "dense":
                _, shape, a2, z, y = entry
                d = d.reshape(z.shape) * L.activate_grad(self.layers[i].activation, z, y)
                grads[f"{i}_W"] = a2.T @ d
                grads[f"{i}_b"] = d.sum(axis=0)
                if i:
                    d = (d @ params[f"{i}_W"].T).reshape(shape)
            elif tag == "pool":
                _, shape, idx, z, y = entry
                d = d.reshape(idx.shape) * L.activate_grad(self._pooled_activation(i), z, y)
                d = L.maxpool_backward(d, idx, shape, self.layers[i].kernel)
            else:
                _, shape, cols, z, y = entry
                if z is not None:
                    d = d.reshape(z.shape) * L.activate_grad(self.layers[i].activation, z, y)
                d, grads[f"{i}_W"], grads[f"{i}_b"] = L.conv2d_backward(
                    d, cols, shape, params[f"{i}_W"], self.layers[i].stride or 1, need_input=i > 0
                )
        return self._regularise(params, loss, grads)

    # --- LSTM ----------------------------------------------------------------------
    def _lstm_span(self, documents: int, steps: int) -> int:
        """Steps that are run and kept at a time: the square root of all, or more if they fit in ``SPAN_BYTES``."""
        return max(math.isqrt(max(steps - 1, 0)) + 1, SPAN_BYTES // (8 * documents * self._step_values))

    @property
    def _step_values(self) -> int:
        """About how many values a step of a document takes."""
        return self.layers[0].n_out + 32 * self.layers[1].n_out

    @property
    def pass_tokens(self) -> int:
        """Padded tokens that are scored together: small networks take many, as each step costs the same calls."""
        return max(PASS_TOKENS, SPAN_BYTES // (8 * self._step_values))

    def _lstm_steps(self, params, ids, mask, h, c, cache: list | None = None):
        """Run steps from state ``h, c`` and return the state after them.

        ids, mask: [B, steps].  The steps' input projections are one matrix product.
        ``cache`` receives what the backward run needs of each step.
        """
        emb, w, rw, b = params["0_W"], params["1_W"], params["1_RW"], params["1_b"]
        hsize = self.layers[1].n_out
        act = self.layers[1].activation or "softsign"
        # A gate is (1 + tanh(x / 2)) / 2; what adds up to its x is halved once for all steps.
        halves = np.repeat([0.5, 1.0], [3 * hsize, hsize])
        r, p_if, p_o = rw[:, : 4 * hsize] * halves, 0.5 * rw[:, 4 * hsize : 4 * hsize + 2].T, 0.5 * rw[:, 4 * hsize + 2]
        bsz, steps = ids.shape
        xw = (emb[ids.T].reshape(steps * bsz, -1) @ w).reshape(steps, bsz, 4 * hsize)
        xw += b
        xw *= halves
        whole = mask.all(axis=0).tolist()
        for t in range(steps):
            z = np.dot(h, r)
            z += xw[t]
            z = z.reshape(bsz, 4, hsize)
            gates = c[:, None] * p_if
            gates += z[:, :2]
            np.tanh(gates, out=gates)
            gates += 1.0
            gates *= 0.5
            i, f, zg = gates[:, 0], gates[:, 1], z[:, 3]
            g = L.activate(act, zg)
            c_new = f * c
            c_new += i * g
            o = p_o * c_new
            o += z[:, 2]
            np.tanh(o, out=o)
            o += 1.0
            o *= 0.5
            sc = L.activate(act, c_new)
            h_new = o * sc
            if cache is not None:
                cache.append((h, c, zg, i, f, g, o, c_new, sc))
            if whole[t]:
                h, c = h_new, c_new
            else:
                m = mask[:, t : t + 1]
                h = m * h_new + (1.0 - m) * h
                c = m * c_new + (1.0 - m) * c
        return h, c

    def _lstm_forward(self, params, ids, mask):
        """Output logits of documents, in memory that does not grow with their length."""
        bsz, steps = ids.shape
        h = c = np.zeros((bsz, self.layers[1].n_out))
        span = self._lstm_span(bsz, steps)
        for at in range(0, steps, span):
            h, c = self._lstm_steps(params, ids[:, at : at + span], mask[:, at : at + span], h, c)
        return h @ params["2_W"] + params["2_b"]

    def _lstm_loss_grad(self, params, inputs, targets):
        """Loss and gradients of a minibatch of whole documents.

        Documents of similar length share a pass; the passes' gradients, weighted by their
        documents, add up to those of the minibatch, so memory is bounded by one pass.
        """
        ids, mask = inputs
        lengths = mask.sum(axis=1).astype(np.int64)
        loss, grads = 0.0, {name: np.zeros_like(p) for name, p in params.items()}
        for rows in length_groups(lengths):
            steps = lengths[rows].max()
            share = len(rows) / len(ids)
            loss += share * self._lstm_pass(params, ids[rows, :steps], mask[rows, :steps], targets[rows], share, grads)
        return self._regularise(params, loss, grads)

    def _lstm_pass(self, params, ids, mask, targets, share, grads):
        """Mean loss of documents run together, without the weight penalty; adds ``share`` of their gradients.

        The forward run keeps only the state before every span of steps.  The backward run
        repeats one span after another to see its steps, so a document of T tokens takes
        memory for about the square root of T steps.
        """
        bsz, steps = ids.shape
        span = self._lstm_span(bsz, steps)
        lengths = mask.sum(axis=1).astype(np.int64)
        h, c = np.zeros((2, bsz, self.layers[1].n_out))
        # Spans also end where a document does, so all documents of a span are whole in it.
        cuts = np.union1d(np.arange(0, steps, span), np.append(lengths, steps)).tolist()
        spans, last = [], (steps - 1) // span * span
        for at, end in zip(cuts, cuts[1:]):
            rows = np.flatnonzero(lengths > at)
            cache = [] if at >= last else None
            spans.append((at, end, rows, h[rows], c[rows], cache))
            h[rows], c[rows] = self._lstm_steps(params, ids[rows, at:end], mask[rows, at:end], h[rows], c[rows], cache)
        loss, dz = self._output_loss(h @ params["2_W"] + params["2_b"], targets)
        dz = dz * share
        grads["2_W"] += h.T @ dz
        grads["2_b"] += dz.sum(axis=0)
        dh, dc = dz @ params["2_W"].T, np.zeros_like(h)
        while spans:
            at, end, rows, h, c, cache = spans.pop()
            if cache is None:
                cache = []
                self._lstm_steps(params, ids[rows, at:end], mask[rows, at:end], h, c, cache)
            dh[rows], dc[rows] = self._lstm_backward(params, ids[rows, at:end], cache, dh[rows], dc[rows], grads)
        return loss

    def _lstm_backward(self, params, ids, cache, dh, dc, grads):
        """Go back through the cached steps of ``ids``, none of them padding, adding to ``grads``; returns the state's gradients before them.

        All factors that don't depend on later steps are computed for every step at once.
        """
        hsize = self.layers[1].n_out
        act = self.layers[1].activation or "softsign"
        w, rw = params["1_W"], params["1_RW"]
        r_t = np.ascontiguousarray(rw[:, : 4 * hsize].T)
        p_i, p_f, p_o = rw[:, 4 * hsize], rw[:, 4 * hsize + 1], rw[:, 4 * hsize + 2]
        bsz, steps = ids.shape
        h_prev, c_prev, zg, i, f, g, o, c, sc = (np.stack(x) for x in zip(*cache))
        by_h = sc * o * (1.0 - o)
        by_c = np.stack([g * i * (1.0 - i), c_prev * f * (1.0 - f), i * L.activate_grad(act, zg, g)], axis=2)
        h_to_c = o * L.activate_grad(act, c, sc) + by_h * p_o
        c_to_c = f + by_c[:, :, 0] * p_i + by_c[:, :, 1] * p_f
        # Gates in the order of the weights: input, forget, output, candidate.
        dz = np.empty((steps, bsz, 4, hsize))
        for t in range(steps - 1, -1, -1):
            dct = dh * h_to_c[t]
            dct += dc
            step, now = dz[t], by_c[t]
            np.multiply(dct[:, None], now[:, :2], out=step[:, :2])
            np.multiply(dh, by_h[t], out=step[:, 2])
            np.multiply(dct, now[:, 2], out=step[:, 3])
            dct *= c_to_c[t]
            dh, dc = np.dot(step.reshape(bsz, -1), r_t), dct
        flat_dz = dz.reshape(steps * bsz, 4 * hsize)
        tokens = ids.T.reshape(-1)
        grads["1_W"] += params["0_W"][tokens].T @ flat_dz
        grads["1_b"] += flat_dz.sum(axis=0)
        grads["1_RW"][:, : 4 * hsize] += h_prev.reshape(steps * bsz, hsize).T @ flat_dz
        for k, state in enumerate([c_prev, c_prev, c]):
            grads["1_RW"][:, 4 * hsize + k] += (dz[:, :, k] * state).sum(axis=(0, 1))
        np.add.at(grads["0_W"], tokens, flat_dz @ w.T)
        return dh, dc


def length_groups(lengths: np.ndarray, most: int | None = None) -> list[list[int]]:
    """Row numbers in groups of similar length, each of at most ``most`` padded tokens or a single row."""
    most = PASS_TOKENS if most is None else most
    groups: list[list[int]] = []
    for row in np.argsort(lengths, kind="stable").tolist():
        if groups and (len(groups[-1]) + 1) * lengths[row] <= most:
            groups[-1].append(row)
        else:
            groups.append([row])
    return groups


def from_spec(spec: dict, n_vocab: int | None = None, n_outputs: int | None = None) -> Network:
    """Build a network from a ``network_specs`` row (as a dict)."""
    layers = [
        Layer(x["kind"], x.get("n_out"), x.get("kernel"), x.get("stride"), x.get("activation"))
        for x in spec["layers"]
    ]
    if n_outputs is not None:
        layers[-1].n_out = n_outputs
    shape = tuple(d for d in spec["input_shape"] if d is not None) or (None,)
    return Network(
        kind=spec["kind"],
        input_shape=shape,
        layers=layers,
        loss=spec["loss"],
        l2=spec.get("l2") or 0.0,
        seed=int(spec.get("seed") or 0),
        n_vocab=n_vocab,
    )
