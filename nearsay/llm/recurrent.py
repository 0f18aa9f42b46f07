"""A bidirectional gated recurrent network with attention pooling, and its gradient, in NumPy.

Inputs are ``[step, feature, window]``. Both directions run together, as the first axis of their
weights and states.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_ATTENTION_UNITS = 8


def initial_weights(inputs: int, hidden: int, random: np.random.Generator) -> Weights:
    def drawn(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": drawn(2, 3 * hidden, inputs),
        "recurrent": drawn(2, 3 * hidden, hidden) / 2,
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention": drawn(_ATTENTION_UNITS, 2 * hidden),
        "focus": drawn(_ATTENTION_UNITS),
        "output": drawn(2 * hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def run(
    weights: Weights, inputs: np.ndarray, is_word: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """The logit of each window, and a function that propagates their gradient back.

    That function returns the gradients of the weights and of the inputs. ``is_word`` is false at the
    steps that only pad a window, which get no attention.
    """
    steps, _, windows = inputs.shape
    hidden = weights["recurrent"].shape[-1]
    both_ways = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden, windows), inputs.dtype)
    trace = []
    for step in range(steps):
        fed = weights["input"] @ both_ways[step] + weights["gate_bias"]
        recalled = weights["recurrent"] @ states[step]
        gates = sigmoid(fed[:, hidden:] + recalled[:, hidden:])
        reset, update = gates[:, :hidden], gates[:, hidden:]
        proposal = np.tanh(fed[:, :hidden] + reset * recalled[:, :hidden])
        states[step + 1] = states[step] + update * (proposal - states[step])
        trace.append((reset, update, proposal, recalled[:, :hidden]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["attention"] @ outputs)
    energy = np.where(is_word, weights["focus"] @ keys, -1e4)
    shares = np.exp(energy - energy.max(axis=0))
    shares /= shares.sum(axis=0)
    votes = weights["output"] @ outputs
    pooled_vote = (shares * votes).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_votes = (shares * d_logits)[:, None]
        d_energy = d_votes * (votes - pooled_vote)[:, None]
        d_keys = weights["focus"][:, None] * d_energy * (1 - keys**2)
        d_outputs = (
            weights["output"][:, None] * d_votes + weights["attention"].T @ d_keys
        )
        d_states = np.stack([d_outputs[:, :hidden], d_outputs[::-1, hidden:]], axis=1)
        d_fed, d_recalled = np.empty((2, steps, 2, 3 * hidden, windows), inputs.dtype)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(steps)):
            reset, update, proposal, recalled = trace[step]
            d_state = d_state + d_states[step]
            d_proposal = d_state * update * (1 - proposal**2)
            d_reset = d_proposal * recalled * reset * (1 - reset)
            d_update = d_state * (proposal - states[step]) * update * (1 - update)
            d_fed[step] = np.concatenate([d_proposal, d_reset, d_update], axis=1)
            d_recalled[step] = np.concatenate(
                [d_proposal * reset, d_reset, d_update], axis=1
            )
            d_state = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_recalled[step]
            )
        gradients = {
            "input": (d_fed @ both_ways.mT).sum(axis=0),
            "recurrent": (d_recalled @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_fed.sum(axis=(0, 3))[..., None],
            "attention": (d_keys @ outputs.mT).sum(axis=0),
            "focus": (d_energy * keys).sum(axis=(0, 2)),
            "output": (d_votes * outputs).sum(axis=(0, 2)),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_both_ways = weights["input"].mT @ d_fed
        return gradients, d_both_ways[:, 0] + d_both_ways[::-1, 1]

    return pooled_vote + weights["output_bias"], backward


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Updates weights in place (Kingma and Ba 2015)."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        unbiased = rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                unbiased * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
