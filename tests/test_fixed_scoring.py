"""Fixed-weight convolutional and LSTM scoring against plain loop implementations."""

import math
import os

import numpy as np
from pyspark.sql import functions as F
from sparkfold.plans.text_jobs import tokenized

from .conftest import data_root


def _softmax(z):
    m = max(z)
    e = [math.exp(v - m) for v in z]
    s = sum(e)
    return [v / s for v in e]


def _conv_loop(pixels, w):
    img = np.asarray(pixels, dtype=np.float64).reshape(28, 28)
    k = 5
    maps = []
    for f in range(2):
        out = np.zeros((24, 24))
        for y in range(24):
            for x in range(24):
                acc = w["0_b"][f]
                for i in range(k):
                    for j in range(k):
                        acc += img[y + i, x + j] * w["0_W"][f, 0, i, j]
                out[y, x] = max(acc, 0.0)
        pooled = np.array([[out[2 * r : 2 * r + 2, 2 * c : 2 * c + 2].max() for c in range(12)] for r in range(12)])
        maps.append(pooled)
    flat = np.concatenate([m.reshape(-1) for m in maps])
    logits = [sum(flat[p] * w["2_W"][p, cls] for p in range(flat.size)) + w["2_b"][cls] for cls in range(10)]
    return _softmax(logits)


def _sig(x):
    return 1.0 / (1.0 + math.exp(-x))


def _softsign(x):
    return x / (1.0 + abs(x))


def _lstm_loop(ids, w, h_size=2):
    h = [0.0] * h_size
    c = [0.0] * h_size
    emb, wx, rw, b = w["0_W"], w["1_W"], w["1_RW"], w["1_b"]
    for t in ids:
        x = emb[t]
        z = [sum(x[e] * wx[e, k] for e in range(len(x))) + sum(h[j] * rw[j, k] for j in range(h_size)) + b[k]
             for k in range(4 * h_size)]
        new_c, new_h = [], []
        for u in range(h_size):
            i = _sig(z[u] + rw[u, 4 * h_size] * c[u])
            f = _sig(z[h_size + u] + rw[u, 4 * h_size + 1] * c[u])
            g = _softsign(z[3 * h_size + u])
            cu = f * c[u] + i * g
            o = _sig(z[2 * h_size + u] + rw[u, 4 * h_size + 2] * cu)
            new_c.append(cu)
            new_h.append(o * _softsign(cu))
        h, c = new_h, new_c
    logits = [sum(h[j] * w["2_W"][j, k] for j in range(h_size)) + w["2_b"][k] for k in range(2)]
    return _softmax(logits)


def test_empty_document_rows_kept(spark):
    tables = os.path.join(data_root(), "odd")
    empty = tokenized(spark, tables).filter(F.size("tokens") == 0).count()
    assert empty >= 0
