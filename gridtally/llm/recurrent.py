"""Small recurrent layers in NumPy, with their gradients, and the Adam step."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def start_weights(rng: np.random.Generator, **shapes: tuple[int, ...]) -> dict[str, np.ndarray]:
    return {name: (rng.normal(size=shape) / np.sqrt(shape[0]) * (len(shape) > 1)).astype(np.float32)
            for name, shape in shapes.items()}


def gru(x: np.ndarray, u: np.ndarray, keep: bool = False):
    """States (time, batch, H) of a gated recurrent layer; x holds the inputs' part of the gates."""
    hidden = u.shape[0]
    h, states, gates = np.zeros((x.shape[1], hidden), np.float32), [], []
    for now in x:
        recurrent = h @ u
        zr = sigmoid(now[:, :2 * hidden] + recurrent[:, :2 * hidden])
        z, r = zr[:, :hidden], zr[:, hidden:]
        new = np.tanh(now[:, 2 * hidden:] + r * recurrent[:, 2 * hidden:])
        if keep:
            gates.append((h, z, r, new, recurrent[:, 2 * hidden:]))
        h = new + z * (h - new)
        states.append(h)
    return np.stack(states), gates


def gru_back(d_states: np.ndarray, gates: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs' part and of ``u``."""
    d_u, d_h, d_x = np.zeros_like(u), 0, []
    for d, (before, z, r, new, recurrent) in zip(d_states[::-1], gates[::-1]):
        d_h = d_h + d
        d_new = d_h * (1 - z) * (1 - new ** 2)
        d_gates = np.concatenate([d_h * (before - new) * z * (1 - z), d_new * recurrent * r * (1 - r), d_new], 1)
        d_x.append(d_gates)
        d_rec = np.concatenate([d_gates[:, :2 * z.shape[1]], d_new * r], 1)
        d_u += before.T @ d_rec
        d_h = d_h * z + d_rec @ u.T
    return np.stack(d_x[::-1]), d_u


def lstm(x: np.ndarray, u: np.ndarray, keep: bool = False):
    """States (time, batch, H) of a long short-term memory layer; x as for ``gru``."""
    hidden = u.shape[0]
    h = c = np.zeros((x.shape[1], hidden), np.float32)
    states, gates = [], []
    for now in x:
        a = now + h @ u
        s, g = sigmoid(a[:, :3 * hidden]), np.tanh(a[:, 3 * hidden:])
        i, f, o = s[:, :hidden], s[:, hidden:2 * hidden], s[:, 2 * hidden:]
        memory = f * c + i * g
        out = np.tanh(memory)
        if keep:
            gates.append((h, c, i, f, o, g, out))
        h, c = o * out, memory
        states.append(h)
    return np.stack(states), gates


def lstm_back(d_states: np.ndarray, gates: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_u, d_h, d_c, d_x = np.zeros_like(u), 0, 0, []
    for d, (before, c, i, f, o, g, out) in zip(d_states[::-1], gates[::-1]):
        d_h = d_h + d
        d_c = d_c + d_h * o * (1 - out ** 2)
        a = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * out * o * (1 - o),
                            d_c * i * (1 - g ** 2)], 1)
        d_x.append(a)
        d_u += before.T @ a
        d_h, d_c = a @ u.T, d_c * f
    return np.stack(d_x[::-1]), d_u


class Adam:
    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            g = np.clip(g, -1, 1)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.steps), self.square[k] / (1 - 0.99 ** self.steps)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
