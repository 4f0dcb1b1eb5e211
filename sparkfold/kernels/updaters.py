"""Update rules with their optimizer state.

State is a dict ``{slot: {tensor: array}}`` plus an integer ``step``; the
slots are what workers send for averaging alongside the weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from .layers import blocks


@dataclass
class Updater:
    name: str
    learning_rate: float
    momentum: float | None = None
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8

    @property
    def slots(self) -> tuple[str, ...]:
        return {"sgd": (), "adam": ("m", "v"), "nesterov": ("velocity",)}[self.name]

    def init_state(self, params: dict) -> dict:
        return {slot: {k: np.zeros_like(v) for k, v in params.items()} for slot in self.slots}

    def apply(self, params: dict, grads: dict, state: dict, step: int, rate: float | None = None) -> int:
        """Update ``params`` and ``state`` in place for one minibatch; returns the new step count."""
        lr = self.learning_rate if rate is None else rate
        step += 1
        if self.name == "sgd":
            for k, g in grads.items():
                params[k] -= lr * g
        elif self.name == "adam":
            m, v = state["m"], state["v"]
            # Corrections of both moments are moved into the rate and epsilon, so values are divided once.
            unbiased = math.sqrt(1.0 - self.beta2**step)
            lr, epsilon = lr * unbiased / (1.0 - self.beta1**step), self.epsilon * unbiased
            for k in grads:
                for p, g, mean, square in blocks(params[k], grads[k], m[k], v[k]):
                    change = g * (1.0 - self.beta1)
                    mean *= self.beta1
                    mean += change
                    np.multiply(g, g, out=change)
                    change *= 1.0 - self.beta2
                    square *= self.beta2
                    square += change
                    np.sqrt(square, out=change)
                    change += epsilon
                    np.divide(mean, change, out=change)
                    change *= lr
                    p -= change
        elif self.name == "nesterov":
            mu = 0.9 if self.momentum is None else self.momentum
            vel = state["velocity"]
            for k, g in grads.items():
                new = mu * vel[k] - lr * g
                params[k] += -mu * vel[k] + (1.0 + mu) * new
                vel[k][...] = new
        else:
            raise ValueError(f"unknown updater {self.name}")
        return step


def from_spec(spec: dict, learning_rate: float | None = None) -> Updater:
    return Updater(
        name=spec["updater"],
        learning_rate=float(learning_rate if learning_rate is not None else spec["learning_rate"]),
        momentum=spec.get("momentum"),
    )
