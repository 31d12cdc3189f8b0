"""A bidirectional GRU with attention pooling, implemented in NumPy.

The model operates on windows of words. Each word's input is its embedding concatenated with the mean embedding of its
character n-grams, so out-of-vocabulary words can still be recognised by their spelling.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NGRAM_BUCKETS = 1 << 18
EMBEDDING, HIDDEN = 8, 12

Weights = dict[str, np.ndarray]


class WordFeatures(NamedTuple):
    """Embedding indices: word ``i`` uses row ``words[i]`` and n-gram buckets ``grams[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray


def init_weights(rng: np.random.Generator, vocab_size: int = 1) -> Weights:
    """Initialise the weights. Embeddings start at zero, so features unseen in training do not affect scores."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    return {
        "words": np.zeros((vocab_size, EMBEDDING), np.float32),
        "grams": np.zeros((NGRAM_BUCKETS, EMBEDDING), np.float32),
        # Indexed by direction, then by gate (reset, update, candidate).
        "input": sample_normal(2, 3, 2 * EMBEDDING, HIDDEN),
        "bias": np.zeros((2, 3, 1, HIDDEN), np.float32),
        "recurrent": sample_normal(2, 3, HIDDEN, HIDDEN) / 2,
        # Indexed by direction. Projects a hidden state to its attention score and its per-word logit.
        "heads": sample_normal(2, HIDDEN, 2),
        "offset": np.zeros(1, np.float32),
    }


def embed_words(weights: Weights, features: WordFeatures) -> np.ndarray:
    """Return one input vector per word."""
    ngram_sums = np.add.reduceat(
        weights["grams"].take(features.grams, axis=0), features.bounds[:-1]
    )
    ngram_counts = np.diff(features.bounds).astype(ngram_sums.dtype)
    return np.hstack(
        [
            weights["words"].take(features.words, axis=0),
            ngram_sums / ngram_counts[:, None],
        ]
    )


def project_inputs(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Compute each word's input projection for every gate and direction. The result is independent of position."""
    return inputs @ weights["input"] + weights["bias"]


def window_logits(
    weights: Weights, gate_inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per column of ``windows``, which holds word indices into ``gate_inputs``, padded with -1."""
    states = [
        _compute_hidden_states(weights, gate_inputs, windows, direction)
        for direction in (0, 1)
    ]
    return _attention_pool(weights, states, windows)[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss with respect to ``inputs`` and all non-embedding weights."""
    gate_inputs = project_inputs(weights, inputs)
    caches = ([], [])
    states = [
        _compute_hidden_states(
            weights, gate_inputs, windows, direction, caches[direction]
        )
        for direction in (0, 1)
    ]
    logits, attention, word_logits = _attention_pool(weights, states, windows)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_heads = (
        np.stack(
            [attention * (word_logits - logits + weights["offset"]), attention], axis=-1
        )
        * d_logits[:, None]
    )

    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "bias", "recurrent", "heads")
    }
    grads |= {"offset": d_logits.sum(keepdims=True), "inputs": np.zeros_like(inputs)}
    for direction in (0, 1):
        d_states = d_heads @ weights["heads"][direction].T
        d_prev_state = 0
        d_gates = np.empty((3, *d_states.shape), d_states.dtype)
        for step, prev_state, reset, update, candidate, hidden_proj in reversed(
            caches[direction]
        ):
            d_state = d_states[step] + d_prev_state
            d_gates[2, step] = d_state * (1 - update) * (1 - candidate**2)
            d_gates[1, step] = (
                d_state * (prev_state - candidate) * update * (1 - update)
            )
            d_gates[0, step] = d_gates[2, step] * hidden_proj * reset * (1 - reset)
            d_hidden_proj = d_gates[:, step].copy()
            d_hidden_proj[2] *= reset
            grads["recurrent"][direction] += prev_state.T @ d_hidden_proj
            d_prev_state = d_state * update + (
                d_hidden_proj @ weights["recurrent"][direction].mT
            ).sum(axis=0)
        d_gates = d_gates.reshape(3, -1, HIDDEN)
        grads["heads"][direction] = states[direction].reshape(
            -1, HIDDEN
        ).T @ d_heads.reshape(-1, 2)
        grads["bias"][direction] = d_gates.sum(axis=1, keepdims=True)
        grads["input"][direction] = inputs[windows.ravel()].T @ d_gates
        np.add.at(
            grads["inputs"],
            windows.ravel(),
            (d_gates @ weights["input"][direction].mT).sum(axis=0),
        )
    return grads


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _compute_hidden_states(
    weights: Weights,
    gate_inputs: np.ndarray,
    windows: np.ndarray,
    direction: int,
    cache: list | None = None,
) -> np.ndarray:
    """Run the GRU forwards (0) or backwards (1) and return the hidden state after each word.

    If given, ``cache`` collects the activations needed for backpropagation.
    """
    states = np.empty((*windows.shape, HIDDEN), gate_inputs.dtype)
    state = np.zeros_like(states[0])
    for step in range(len(windows))[:: 1 - 2 * direction]:
        input_proj = gate_inputs[direction].take(windows[step], axis=1)
        hidden_proj = state @ weights["recurrent"][direction]
        reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
        update[windows[step] < 0] = 1
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        if cache is not None:
            cache.append((step, state, reset, update, candidate, hidden_proj[2]))
        states[step] = state = candidate + update * (state - candidate)
    return states


def _attention_pool(
    weights: Weights, states: list[np.ndarray], windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the window logits, attention weights and per-word logits.

    Pooling the per-word logits is equivalent to pooling the hidden states.
    """
    heads = states[0] @ weights["heads"][0] + states[1] @ weights["heads"][1]
    attention_scores = np.where(windows < 0, -np.inf, heads[..., 0])
    word_logits = heads[..., 1]
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * word_logits).sum(axis=0) + weights["offset"],
        attention,
        word_logits,
    )
