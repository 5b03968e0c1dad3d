"""The arithmetic of a gated recurrent network with a class-factored softmax, as a task runs it.

The network predicts units, which are numbered so that ``unit // class_size`` is the class. The
probability of a unit is that of its class times that of the unit within the class, which takes
``classes + class_size`` exponentials per token instead of their product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from farehouse.llm.batches import sizes_to_offsets

# The unit that ends every document. It is also the input from which the first word is predicted.
END_TOKEN_ID = 0

_TOKENS_PER_WINDOW = 4096
_ADAM_DECAY = 0.8
_ADAM_SQUARE_DECAY = 0.99
_ADAM_FLOOR = 1e-4
_GRADIENT_CLIP_THRESHOLD = 5.0


@dataclass(frozen=True)
class NetworkSize:
    """The dimensions of the network. Time per token grows with ``hidden`` and the softmaxes."""

    classes: int = 64
    class_size: int = 64
    embedding: int = 16
    hidden: int = 16

    @property
    def units(self) -> int:
        """How many units the network tells apart."""
        return self.classes * self.class_size

    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each array of weights. Those of the output end in a bias."""
        return [
            (self.units, self.embedding),
            (3, self.embedding, self.hidden),
            (3, 1, self.hidden),
            (3, self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]


class _StepActivations(NamedTuple):
    """What one step computes for a batch of lanes."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class _Prediction(NamedTuple):
    """Both softmaxes for some tokens, which ``order`` sorts by class."""

    order: np.ndarray
    features: np.ndarray
    runs: list[tuple[int, slice]]
    class_errors: np.ndarray
    unit_errors: np.ndarray
    log_probabilities: np.ndarray


class Network:
    """Named views of one flat vector of ``weights``."""

    def __init__(self, size: NetworkSize, weights: np.ndarray):
        self.size, self.weights = size, weights
        shapes = size.shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        views = [part.reshape(shape) for part, shape in zip(parts, shapes)]
        (
            self.embedding,
            self.inputs,
            self.bias,
            self.recurrent,
            self.of_class,
            self.of_unit,
        ) = views

    def __reduce__(self):
        return type(self), (self.size, self.weights)

    @classmethod
    def untrained(
        cls, size: NetworkSize, unit_shares: np.ndarray, seed: int
    ) -> Network:
        """A network that predicts ``unit_shares`` whatever it has read."""
        network = cls(size, np.zeros(sum(map(math.prod, size.shapes())), np.float32))
        random = np.random.default_rng(seed)
        network.embedding[:] = random.normal(0, 0.1, network.embedding.shape)
        network.inputs[:] = random.normal(0, size.embedding**-0.5, network.inputs.shape)
        network.recurrent[:] = random.normal(
            0, 0.5 * size.hidden**-0.5, network.recurrent.shape
        )
        # Some cells start out remembering a word, and others some twenty.
        network.bias[0] = np.linspace(-3, 1, size.hidden)
        shares = unit_shares.reshape(size.classes, size.class_size)
        network.of_class[:, -1] = np.log(shares.sum(axis=1))
        network.of_unit[:, :, -1] = np.log(shares / shares.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The natural log-probability of each document; ``units`` holds them one after the other.

        Documents advance side by side, longest first, in windows of bounded size. Each keeps its
        state from window to window, so every token is predicted from all that came before it.
        """
        order = np.argsort(-sizes, kind="stable")
        starts = sizes_to_offsets(sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        tokens_before = sizes_to_offsets(active)
        previous = np.roll(units, 1)
        gates_of_unit = self._gates(self.embedding)
        state = np.zeros((len(sizes), self.size.hidden), self.weights.dtype)
        totals, first = np.zeros(len(sizes)), 0
        while first < len(active):
            last = np.searchsorted(
                tokens_before, tokens_before[first] + _TOKENS_PER_WINDOW
            )
            widths = active[first:last]
            bounds = sizes_to_offsets(widths)
            step = np.repeat(np.arange(len(widths)), widths)
            lanes = np.arange(bounds[-1]) - bounds[step]
            positions = starts[lanes] + first + step

            gates = gates_of_unit.take(previous[positions], axis=1)
            states = np.empty((len(positions), self.size.hidden), state.dtype)
            for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
                state = self._step(gates[:, begin:end], state[: end - begin]).after
                states[begin:end] = state
            found = self._predict(states, units[positions], with_errors=False)
            totals[order] += np.bincount(
                lanes[found.order], found.log_probabilities, len(sizes)
            )
            first = last
        return totals

    def train(
        self, units: np.ndarray, lanes: int, window: int, learning_rate: float
    ) -> None:
        """One pass of truncated backpropagation with Adam over documents laid end to end.

        The stream is cut into ``lanes`` that advance together. The state flows on from one window
        to the next, but the gradient stops there.
        """
        steps = math.ceil(len(units) / lanes)
        targets = np.resize(units, (lanes, steps)).T
        previous = np.resize(np.roll(units, 1), (lanes, steps)).T
        state = np.zeros((lanes, self.size.hidden), self.weights.dtype)
        mean = np.zeros_like(self.weights)
        square = np.zeros_like(self.weights)
        for update, first in enumerate(range(0, steps, window), start=1):
            now = slice(first, first + window)
            _, gradient, state = self.gradient(previous[now], targets[now], state)
            gradient /= lanes * window
            gradient /= max(
                1.0, float(np.linalg.norm(gradient)) / _GRADIENT_CLIP_THRESHOLD
            )
            mean += (1 - _ADAM_DECAY) * (gradient - mean)
            square += (1 - _ADAM_SQUARE_DECAY) * (gradient * gradient - square)
            spread = np.sqrt(square / (1 - _ADAM_SQUARE_DECAY**update)) + _ADAM_FLOOR
            self.weights -= learning_rate / (1 - _ADAM_DECAY**update) * mean / spread

    def gradient(
        self, previous: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """For a window of steps by lanes: the summed loss, its gradient, and the final state."""
        hidden = self.size.hidden
        embedded = self.embedding.take(previous.ravel(), axis=0)
        gates = self._gates(embedded).reshape(3, *previous.shape, hidden)
        continues = np.ones((*previous.shape, hidden), state.dtype)
        continues[previous == END_TOKEN_ID] = 0
        steps = []
        for time in range(len(previous)):
            steps.append(self._step(gates[:, time], state * continues[time]))
            state = steps[-1].after

        slope = Network(self.size, np.zeros_like(self.weights))
        states = np.concatenate([step.after for step in steps])
        found = self._predict(states, targets.ravel(), with_errors=True)
        by_state = self._output_gradient(found, slope).reshape(*previous.shape, hidden)

        by_gate = np.empty_like(gates)
        carried = np.zeros_like(state)
        backwards = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        for time, step in reversed(list(enumerate(steps))):
            total = by_state[time] + carried
            taken = total * step.update
            kept = total - taken
            by_proposal = taken * (1 - step.proposal * step.proposal)
            by_recall = np.empty((3, *state.shape), state.dtype)
            by_recall[0] = kept * (step.after - step.before)
            by_recall[2] = by_proposal * step.reset
            by_recall[1] = by_recall[2] * step.recalled * (1 - step.reset)
            by_gate[:2, time], by_gate[2, time] = by_recall[:2], by_proposal
            slope.recurrent += step.before.T @ by_recall
            carried = (kept + (by_recall @ backwards).sum(axis=0)) * continues[time]

        by_gate = by_gate.reshape(3, -1, hidden)
        slope.inputs[:] = embedded.T @ by_gate
        slope.bias[:] = np.ones((1, len(embedded)), state.dtype) @ by_gate
        by_embedding = (self.inputs @ by_gate.transpose(0, 2, 1)).sum(axis=0)
        rows = previous.ravel().astype(np.intp)
        for column, values in enumerate(by_embedding):
            slope.embedding[:, column] = np.bincount(rows, values, self.size.units)
        return -float(found.log_probabilities.sum()), slope.weights, state

    def _gates(self, embedded: np.ndarray) -> np.ndarray:
        return _append_bias_column(embedded) @ np.concatenate(
            [self.inputs, self.bias], axis=1
        )

    def _step(self, gates: np.ndarray, state: np.ndarray) -> _StepActivations:
        recalled = state @ self.recurrent
        # The logistic function by way of tanh, which cannot overflow.
        update, reset = 0.5 + 0.5 * np.tanh(0.5 * (gates[:2] + recalled[:2]))
        proposal = np.tanh(gates[2] + reset * recalled[2])
        after = state + update * (proposal - state)
        return _StepActivations(state, update, reset, recalled[2], proposal, after)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, with_errors: bool
    ) -> _Prediction:
        order = np.argsort(targets, kind="stable")
        classes, members = np.divmod(targets[order], self.size.class_size)
        features = _append_bias_column(states.take(order, axis=0))
        bounds = np.searchsorted(classes, np.arange(self.size.classes + 1)).tolist()
        runs = [
            (c, slice(a, b))
            for c, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]

        by_class = self.of_class @ features.T
        by_unit = np.empty((self.size.class_size, len(order)), states.dtype)
        for index, run in runs:
            np.matmul(self.of_unit[index], features[run].T, out=by_unit[:, run])
        logs = _softmax(by_class, classes, with_errors) + _softmax(
            by_unit, members, with_errors
        )
        return _Prediction(order, features, runs, by_class, by_unit, logs)

    def _output_gradient(self, found: _Prediction, slope: Network) -> np.ndarray:
        """Fill in the gradient of both softmaxes, and return that of the states."""
        slope.of_class[:] = found.class_errors @ found.features
        by_state = found.class_errors.T @ self.of_class[:, :-1]
        for index, run in found.runs:
            slope.of_unit[index] = found.unit_errors[:, run] @ found.features[run]
            by_state[run] += found.unit_errors[:, run].T @ self.of_unit[index, :, :-1]
        places = np.empty_like(found.order)
        places[found.order] = np.arange(len(places))
        return by_state.take(places, axis=0)


def _append_bias_column(rows: np.ndarray) -> np.ndarray:
    """A last column of ones lets a product add the bias, much faster than a sum would."""
    widened = np.ones((len(rows), rows.shape[1] + 1), rows.dtype)
    widened[:, :-1] = rows
    return widened


def _softmax(logits: np.ndarray, chosen: np.ndarray, with_errors: bool) -> np.ndarray:
    """The log-probability of the ``chosen`` row of each column.

    ``logits`` is overwritten; ``with_errors`` leaves the gradient of the loss in it.
    """
    columns = np.arange(len(chosen))
    logits -= logits.max(axis=0)
    picked = logits[chosen, columns]
    totals = np.exp(logits, out=logits).sum(axis=0)
    if with_errors:
        logits *= 1 / totals
        logits[chosen, columns] -= 1
    return picked - np.log(totals)
