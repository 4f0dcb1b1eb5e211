"""Gradients of dense networks on few examples at a time.

Such a step costs calls rather than arithmetic.  So a layer's bias is taken as the last row of
its weights, whose input is always one, and arrays are laid out once for all steps.
"""

from __future__ import annotations

import numpy as np

from . import layers as L
from .networks import Network


class DenseGradients:
    """Loss and gradients of a dense network whose tensors follow each other in the array ``weights``."""

    def __init__(self, net: Network, weights: np.ndarray):
        self.net, self.grads = net, np.empty_like(weights)
        self.layers, self.inputs = [], []
        start = 0
        for i in range(len(net.layers)):
            n_in, n_out = net.shapes[f"{i}_W"]
            end = start + (n_in + 1) * n_out
            joined, grad = (a[start:end].reshape(n_in + 1, n_out) for a in (weights, self.grads))
            self.layers.append((net.layers[i].activation, joined, joined[:-1].T, grad))
            start = end

    def _lay_out(self, examples: int) -> None:
        """Arrays for every layer's input with its column of ones, and views of them."""
        self.inputs = []
        for _, joined, _, _ in self.layers:
            rows = np.ones((examples, len(joined)))
            self.inputs.append((rows, rows[:, :-1], rows.T))

    def __call__(self, inputs: np.ndarray, targets: np.ndarray) -> float:
        """The minibatch's loss; its gradients are left in ``grads``."""
        if not self.inputs or len(self.inputs[0][0]) != len(inputs):
            self._lay_out(len(inputs))
        y, outputs = inputs, []
        for (activation, joined, _, _), (rows, values, _) in zip(self.layers, self.inputs):
            values[...] = y
            z = np.dot(rows, joined)
            y = L.activate(activation, z) if joined is not self.layers[-1][1] else z
            outputs.append((z, y))
        loss, d = self.net._output_loss(z, targets)
        for i in range(len(self.layers) - 1, -1, -1):
            _, joined, transposed, grad = self.layers[i]
            np.dot(self.inputs[i][2], d, out=grad)
            if self.net.l2:
                loss += 0.5 * self.net.l2 * float(np.vdot(joined[:-1], joined[:-1]))
                grad[:-1] += self.net.l2 * joined[:-1]
            if i:
                d = np.dot(d, transposed)
                d *= L.activate_grad(self.layers[i - 1][0], *outputs[i - 1])
        return float(loss)
