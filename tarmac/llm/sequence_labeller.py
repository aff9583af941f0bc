"""A small bidirectional LSTM that labels every step of many sequences.

Sequences of different lengths lie one after another in a single array. They
are run together, longest first, so a step only touches those still going on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(at: np.ndarray, backward: bool) -> list[np.ndarray]:
    """Positions that are read at each time step, in the same order of sequences."""
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    base = (at[1:] - 1 if backward else at[:-1])[order]
    return [base[:n] + (-t if backward else t) for t, n in enumerate(going)]


def _read(x: np.ndarray, steps: list[np.ndarray], recurrent: np.ndarray, keep: list | None) -> np.ndarray:
    """Hidden states for inputs that are already projected to the four gates."""
    size = recurrent.shape[0]
    out = np.zeros((len(x), size), x.dtype)
    hidden = cell = np.zeros((len(steps[0]) if steps else 0, size), x.dtype)
    for rows in steps:
        before, memory = hidden[: len(rows)], cell[: len(rows)]
        gates = x[rows] + before @ recurrent
        opened = _sigmoid(gates[:, : 3 * size])
        fresh = np.tanh(gates[:, 3 * size:])
        let_in, forget, show = opened[:, :size], opened[:, size: 2 * size], opened[:, 2 * size:]
        cell = forget * memory + let_in * fresh
        hidden = show * np.tanh(cell)
        out[rows] = hidden
        if keep is not None:
            keep.append((rows, before, memory, let_in, forget, show, fresh, cell))
    return out


def _unread(keep: list, slope_out: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the recurrent weights."""
    size = recurrent.shape[0]
    slope_x = np.zeros((len(slope_out), 4 * size), slope_out.dtype)
    slope_recurrent = np.zeros_like(recurrent)
    slope_hidden = slope_cell = np.zeros((0, size), slope_out.dtype)
    for rows, before, memory, let_in, forget, show, fresh, cell in reversed(keep):
        n = len(rows)
        grown = np.zeros((2, n, size), slope_out.dtype)
        grown[0, : len(slope_hidden)], grown[1, : len(slope_cell)] = slope_hidden, slope_cell
        h = grown[0] + slope_out[rows]
        squashed = np.tanh(cell)
        c = grown[1] + h * show * (1 - squashed**2)
        gates = np.concatenate([
            c * fresh * let_in * (1 - let_in), c * memory * forget * (1 - forget),
            h * squashed * show * (1 - show), c * let_in * (1 - fresh**2),
        ], axis=1)
        slope_x[rows] = gates
        slope_recurrent += before.T @ gates
        slope_hidden, slope_cell = gates @ recurrent.T, c * forget
    return slope_x, slope_recurrent


def new_weights(inputs: int, hidden: int, seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    scale = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    bias = np.zeros(8 * hidden, np.float32)
    for side in range(2):  # remember by default
        bias[side * 4 * hidden + hidden: side * 4 * hidden + 2 * hidden] = 1
    return {
        "input": scale(inputs, 8 * hidden) * 0.5, "bias": bias, "forth": scale(hidden, 4 * hidden),
        "back": scale(hidden, 4 * hidden), "out": scale(2 * hidden, 1), "threshold": np.zeros(1, np.float32),
    }


def label(x: np.ndarray, at: np.ndarray, w: Weights) -> np.ndarray:
    """Probability of the positive label at every step; ``at`` has the sequences' offsets."""
    width = w["forth"].shape[1]
    gates = x @ w["input"] + w["bias"]
    states = [
        _read(gates[:, side * width:(side + 1) * width], _steps(at, bool(side)), w[name], None)
        for side, name in enumerate(("forth", "back"))
    ]
    return _sigmoid(np.concatenate(states, axis=1) @ w["out"] + w["threshold"])[:, 0]


def _slopes(x: np.ndarray, at: np.ndarray, truth: np.ndarray, w: Weights) -> Weights:
    width = w["forth"].shape[1]
    size = width // 4
    gates = x @ w["input"] + w["bias"]
    keeps: tuple[list, list] = ([], [])
    states = np.concatenate([
        _read(gates[:, side * width:(side + 1) * width], _steps(at, bool(side)), w[name], keeps[side])
        for side, name in enumerate(("forth", "back"))
    ], axis=1)
    error = ((_sigmoid(states @ w["out"] + w["threshold"])[:, 0] - truth) / len(truth)).astype(np.float32)[:, None]
    back = error @ w["out"].T
    forth_x, forth = _unread(keeps[0], back[:, :size], w["forth"])
    back_x, backward = _unread(keeps[1], back[:, size:], w["back"])
    both = np.concatenate([forth_x, back_x], axis=1)
    return {
        "input": x.T @ both, "bias": both.sum(axis=0), "forth": forth, "back": backward,
        "out": states.T @ error, "threshold": error.sum(axis=0),
    }


def fit(
    batch: Callable[[int], tuple[np.ndarray, np.ndarray, np.ndarray]], inputs: int, hidden: int = 16,
    rounds: int = 300, rate: float = 0.01,
) -> Weights:
    """Minimise the cross-entropy with Adam; ``batch(k)`` gives the k-th inputs, offsets and labels."""
    w = new_weights(inputs, hidden)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for k in range(1, rounds + 1):
        for name, slope in _slopes(*batch(k), w).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            w[name] = w[name] - rate * (mean[name] / (1 - 0.9**k)) / (np.sqrt(square[name] / (1 - 0.99**k)) + 1e-7)
    return w
