"""Finite-difference gradient checks and hand-computed update steps for the network kernels."""

import tracemalloc

import numpy as np
import pytest

from sparkfold.kernels import layers, networks
from sparkfold.kernels.dense import DenseGradients
from sparkfold.kernels.networks import Layer, Network
from sparkfold.kernels.updaters import Updater


def _check(net, inputs, targets, names=None, eps=1e-6, tol=1e-5):
    params = net.init()
    rng = np.random.default_rng(0)
    for k in params:
        params[k] = params[k] + rng.normal(0, 0.1, params[k].shape)
    _, grads = net.loss_grad(params, inputs, targets)
    for name in names or params:
        flat = params[name].reshape(-1)
        for idx in rng.choice(flat.size, size=min(6, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + eps
            up, _ = net.loss_grad(params, inputs, targets)
            flat[idx] = old - eps
            down, _ = net.loss_grad(params, inputs, targets)
            flat[idx] = old
            num = (up - down) / (2 * eps)
            ana = grads[name].reshape(-1)[idx]
            assert abs(num - ana) <= tol * max(1.0, abs(num)), (name, idx, num, ana)


def test_dense_regression_gradients():
    net = Network("dense", (8,), [Layer("dense", 5, activation="relu"), Layer("output", 1, activation="identity")],
                  "mse", l2=0.01, seed=3)
    x = np.random.default_rng(1).normal(size=(7, 8))
    y = np.random.default_rng(2).normal(size=(7, 1))
    _check(net, x, y)


@pytest.mark.parametrize("activation, outputs", [("relu", "identity"), ("tanh", "softmax")])
def test_dense_gradients_in_one_array_equal_those_of_single_tensors(activation, outputs):
    net = Network("dense", (8,), [Layer("dense", 5, activation=activation), Layer("dense", 4, activation="sigmoid"),
                                  Layer("output", 2, activation=outputs)], "mse", l2=0.01, seed=3)
    rng = np.random.default_rng(6)
    params = {name: rng.normal(size=shape) for name, shape in net.shapes.items()}
    flat = np.concatenate([params[name].reshape(-1) for name in net.shapes])
    gradients = DenseGradients(net, flat)
    kept = gradients.grads
    for examples in (1, 1, 7, 1):
        x = rng.normal(size=(examples, 8))
        y = rng.integers(0, 2, examples) if net.classifier else rng.normal(size=(examples, 2))
        loss, grads = net.loss_grad(params, x, y)
        assert gradients(x, y) == pytest.approx(loss, rel=1e-12)
        assert gradients.grads is kept
        np.testing.assert_allclose(kept, np.concatenate([grads[name].reshape(-1) for name in net.shapes]), atol=1e-12)


def test_conv_classifier_gradients():
    layers = [
        Layer("conv", 3, 3, 1, "relu"),
        Layer("maxpool", None, 2, 2),
        Layer("conv", 4, 3, 2, "identity"),
        Layer("dense", 6, activation="relu"),
        Layer("output", 3, activation="softmax"),
    ]
    net = Network("conv", (12, 12, 1), layers, "nll", l2=0.001, seed=5)
    x = np.random.default_rng(1).uniform(size=(4, 144))
    y = np.array([0, 2, 1, 2])
    _check(net, x, y)


def test_lstm_gradients_with_masks():
    layers = [Layer("embedding", 4, activation="identity"), Layer("lstm", 5, activation="softsign"),
              Layer("output", 3, activation="softmax")]
    net = Network("lstm", (None,), layers, "mcxent", l2=0.001, seed=7, n_vocab=9)
    ids = np.array([[2, 3, 4, 0], [5, 1, 0, 0], [6, 7, 8, 2]])
    mask = (np.arange(4)[None, :] < np.array([[3], [2], [4]])).astype(float)
    ids = ids * mask.astype(int)
    _check(net, (ids, mask), np.array([1, 0, 2]))


def test_lstm_padding_changes_nothing():
    layers = [Layer("embedding", 4, activation="identity"), Layer("lstm", 5, activation="softsign"),
              Layer("output", 3, activation="softmax")]
    net = Network("lstm", (None,), layers, "mcxent", seed=7, n_vocab=9)
    p = net.init()
    short = net.predict(p, (np.array([[2, 3]]), np.ones((1, 2))))
    long = net.predict(p, (np.array([[2, 3, 0, 0, 0]]), np.array([[1.0, 1, 0, 0, 0]])))
    np.testing.assert_array_equal(short, long)


def test_lstm_passes_add_up_to_the_minibatch(monkeypatch):
    layers = [Layer("embedding", 4, activation="identity"), Layer("lstm", 5, activation="softsign"),
              Layer("output", 3, activation="softmax")]
    net = Network("lstm", (None,), layers, "mcxent", l2=0.01, seed=7, n_vocab=9)
    rng = np.random.default_rng(4)
    lengths = np.array([3, 40, 1, 7, 6, 2])
    mask = (np.arange(40)[None, :] < lengths[:, None]).astype(float)
    ids = rng.integers(1, 9, mask.shape) * mask.astype(int)
    targets = rng.integers(0, 3, 6)
    whole_loss, whole = net.loss_grad(net.init(), (ids, mask), targets)
    monkeypatch.setattr(networks, "PASS_TOKENS", 12)
    assert networks.length_groups(lengths) == [[2, 5, 0], [4], [3], [1]]
    loss, grads = net.loss_grad(net.init(), (ids, mask), targets)
    assert loss == pytest.approx(whole_loss, abs=1e-12)
    for name, grad in whole.items():
        np.testing.assert_allclose(grads[name], grad, atol=1e-12)


def _long_document(steps):
    layers = [Layer("embedding", 8, activation="identity"), Layer("lstm", 16, activation="softsign"),
              Layer("output", 3, activation="softmax")]
    net = Network("lstm", (None,), layers, "mcxent", l2=0.01, seed=7, n_vocab=50)
    ids = np.random.default_rng(5).integers(1, 50, (1, steps))
    return net, net.init(), (ids, np.ones(ids.shape)), np.array([1])


@pytest.mark.parametrize("steps", [1, 2, 99, 100, 101])
def test_repeated_spans_give_the_gradients_of_one_run(monkeypatch, steps):
    net, params, inputs, target = _long_document(steps)
    whole_loss, whole = net.loss_grad(params, inputs, target)
    probs = net.predict(params, inputs)
    monkeypatch.setattr(networks, "SPAN_BYTES", 0)
    loss, grads = net.loss_grad(params, inputs, target)
    assert loss == pytest.approx(whole_loss, abs=1e-12)
    for name, grad in whole.items():
        np.testing.assert_allclose(grads[name], grad, atol=1e-12)
    np.testing.assert_allclose(net.predict(params, inputs), probs, atol=1e-12)


def test_memory_grows_with_the_root_of_a_document(monkeypatch):
    def peak(steps):
        net, params, inputs, target = _long_document(steps)
        tracemalloc.start()
        net.loss_grad(params, inputs, target)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    whole = peak(10_000)
    monkeypatch.setattr(networks, "SPAN_BYTES", 0)
    assert peak(10_000) < whole / 10
    assert peak(10_000) < 5 * peak(1_000)


@pytest.mark.parametrize("name", ["sgd", "adam", "nesterov"])
def test_update_rules_by_hand(name):
    w = {"a_W": np.array([1.0, -2.0])}
    g = {"a_W": np.array([0.5, 0.25])}
    up = Updater(name, 0.1, momentum=0.9)
    state = up.init_state(w)
    step = up.apply(w, g, state, 0)
    assert step == 1
    if name == "sgd":
        expect = np.array([1.0 - 0.05, -2.0 - 0.025])
    elif name == "adam":
        expect = np.array([1.0, -2.0]) - 0.1 * np.sign([0.5, 0.25]) * (1 / (1 + 1e-8 / np.array([0.5, 0.25])))
    else:
        vel = -0.1 * np.array([0.5, 0.25])
        expect = np.array([1.0, -2.0]) + 1.9 * vel
    np.testing.assert_allclose(w["a_W"], expect, rtol=1e-9)


def test_small_networks_score_many_texts_at_once():
    def lstm(width):
        layers = [Layer("embedding", 3), Layer("lstm", width, activation="softsign"), Layer("output", 2, activation="softmax")]
        return Network("lstm", (None,), layers, "mcxent", n_vocab=9)

    lengths = np.full(2000, 50)
    assert len(networks.length_groups(lengths, lstm(2).pass_tokens)) == 1
    assert lstm(512).pass_tokens == networks.PASS_TOKENS


def test_pooled_layers_are_activated_after_pooling(monkeypatch):
    net = Network("conv", (12, 12, 1), [Layer("conv", 3, 5, 1, "relu"), Layer("maxpool", kernel=2), Layer("output", 2, activation="softmax")], "nll")
    sizes, activate = [], layers.activate
    monkeypatch.setattr(layers, "activate", lambda name, x: (sizes.append(x.size), activate(name, x))[1])
    net.predict(net.init(), np.random.default_rng(3).normal(size=(2, 144)))
    assert sizes == [2 * 3 * 4 * 4]


def test_pixels_of_all_images_are_neighbours_and_the_first_largest_wins():
    rng = np.random.default_rng(8)
    x, w = rng.normal(size=(3, 2, 9, 9)), rng.normal(size=(4, 2, 3, 3))
    out, _ = layers.conv2d(x, w, np.zeros(4), 1)
    assert out.strides[0] == out.itemsize
    np.testing.assert_allclose(out[1, 2, 3, 4], (x[1, :, 3:6, 4:7] * w[2]).sum())
    x = rng.integers(0, 3, (3, 2, 7, 7)).astype(float)
    pooled, winners = layers.maxpool(x, 3)
    windows = x[:, :, :6, :6].reshape(3, 2, 2, 3, 2, 3).transpose(0, 1, 2, 4, 3, 5).reshape(3, 2, 2, 2, 9)
    np.testing.assert_array_equal(pooled, windows.max(axis=-1))
    np.testing.assert_array_equal(winners, windows.argmax(axis=-1))


def test_training_runs_no_padding(monkeypatch):
    layout = [Layer("embedding", 4), Layer("lstm", 5, activation="softsign"), Layer("output", 3, activation="softmax")]
    net = Network("lstm", (None,), layout, "mcxent", seed=7, n_vocab=9)
    lengths, run, tokens = np.array([3, 40, 7, 7]), Network._lstm_steps, []
    mask = (np.arange(40)[None, :] < lengths[:, None]).astype(float)
    monkeypatch.setattr(Network, "_lstm_steps", lambda self, params, ids, *rest: (tokens.append(ids.size), run(self, params, ids, *rest))[1])
    net.loss_grad(net.init(), (mask.astype(int), mask), np.array([0, 1, 2, 0]))
    assert sum(tokens) == lengths.sum()
