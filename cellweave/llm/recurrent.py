"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

A batch consists of an embedding table, ``embeddings``, and a ``tokens`` matrix of shape
(steps, windows) that indexes into it. Short windows are padded with token -1. Both directions are
computed in a single pass, stacked along the leading axis.
"""

from dataclasses import dataclass, field

import numpy as np

from cellweave.llm.training import Weights, sigmoid

PADDING = -1

_NUM_DIRECTIONS = 2
# Gate order: reset, update, candidate state.
_GATES, _CANDIDATE = 3, 2


@dataclass
class ForwardCache:
    """Activations saved by the forward pass for use in the backward pass."""

    steps: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    states: np.ndarray | None = None
    attention: np.ndarray | None = None


def init_weights(rng: np.random.Generator, input_dim: int, hidden_dim: int) -> Weights:
    """Initialize small random weights, with ``hidden_dim`` hidden units per direction."""
    weights = {
        "input": rng.normal(
            0, input_dim**-0.5, (_NUM_DIRECTIONS, _GATES, input_dim, hidden_dim)
        ),
        "recurrent": rng.normal(
            0, 0.5 * hidden_dim**-0.5, (_NUM_DIRECTIONS, _GATES, hidden_dim, hidden_dim)
        ),
        "gate_bias": np.zeros((_NUM_DIRECTIONS, _GATES, 1, hidden_dim)),
        # For each hidden state, the first head outputs an attention score and the second a logit.
        "heads": rng.normal(0, hidden_dim**-0.5, (_NUM_DIRECTIONS, 1, hidden_dim, 2)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_gate_inputs(weights: Weights, embeddings: np.ndarray) -> np.ndarray:
    """Compute each embedding's position-independent gate inputs, with a final row for padding."""
    padded = np.vstack(
        [embeddings, np.zeros((1, embeddings.shape[1]), embeddings.dtype)]
    )
    return padded @ weights["input"] + weights["gate_bias"]


def forward(
    weights: Weights,
    inputs: np.ndarray,
    tokens: np.ndarray,
    cache: ForwardCache | None = None,
) -> np.ndarray:
    """Return one logit per window, given ``inputs`` from ``compute_gate_inputs``."""
    num_steps, num_windows = tokens.shape
    states = np.empty(
        (_NUM_DIRECTIONS, num_steps, num_windows, inputs.shape[-1]), inputs.dtype
    )
    state = np.zeros_like(states[:, 0])
    for step in range(num_steps):
        x_proj = np.stack(
            [inputs[0].take(tokens[step], 1), inputs[1].take(tokens[~step], 1)]
        )
        h_proj = state[:, None] @ weights["recurrent"]
        reset, update = sigmoid(
            x_proj[:, :_CANDIDATE] + h_proj[:, :_CANDIDATE]
        ).swapaxes(0, 1)
        candidate = np.tanh(x_proj[:, _CANDIDATE] + reset * h_proj[:, _CANDIDATE])
        if cache:
            cache.steps.append((state, reset, update, candidate, h_proj[:, _CANDIDATE]))
        state = candidate + update * (state - candidate)
        states[0, step], states[1, ~step] = state

    attn_scores, step_logits = np.moveaxis(
        (states @ weights["heads"]).sum(axis=0), -1, 0
    )
    attn_scores = np.where(tokens == PADDING, -np.inf, attn_scores)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    if cache:
        cache.states, cache.attention = states, attention
    return (attention * step_logits).sum(axis=0) + weights["bias"]


def backward(
    weights: Weights,
    embeddings: np.ndarray,
    tokens: np.ndarray,
    cache: ForwardCache,
    d_logits: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Return the weight and embedding gradients, given the loss gradient w.r.t. the logits."""
    step_logits = (cache.states @ weights["heads"]).sum(axis=0)[..., 1]
    d_step_logits = cache.attention * d_logits
    d_attn_scores = d_step_logits * (
        step_logits - (cache.attention * step_logits).sum(axis=0)
    )
    d_heads = np.stack([d_attn_scores, d_step_logits], axis=-1)
    d_states = d_heads @ weights["heads"].swapaxes(-1, -2)

    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients["heads"] = (cache.states.swapaxes(-1, -2) @ d_heads).sum(
        axis=1, keepdims=True
    )
    gradients["bias"] = d_logits.sum(keepdims=True)
    embedded = embeddings[tokens] * (tokens != PADDING)[..., None]
    d_embedded, d_state = np.zeros_like(embedded), 0
    for step in reversed(range(len(tokens))):
        prev_state, reset, update, candidate, h_proj = cache.steps[step]
        d_state = d_state + np.stack([d_states[0, step], d_states[1, ~step]])
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * h_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_x_proj = np.stack([d_reset, d_update, d_candidate], axis=1)
        d_h_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

        gradients["input"] += (
            np.stack([embedded[step].T, embedded[~step].T])[:, None] @ d_x_proj
        )
        gradients["recurrent"] += prev_state.swapaxes(-1, -2)[:, None] @ d_h_proj
        gradients["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
        d_forward, d_reverse = (d_x_proj @ weights["input"].swapaxes(-1, -2)).sum(
            axis=1
        )
        d_embedded[step] += d_forward
        d_embedded[~step] += d_reverse
        d_state_via_gates = (d_h_proj @ weights["recurrent"].swapaxes(-1, -2)).sum(
            axis=1
        )
        d_state = d_state * update + d_state_via_gates

    token_mask = tokens != PADDING
    return gradients, scatter_add_rows(
        tokens[token_mask], d_embedded[token_mask], len(embeddings)
    )


def scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into an array with ``num_rows`` rows."""
    sums = [np.bincount(indices, column, num_rows) for column in rows.T]
    return np.column_stack(sums).astype(rows.dtype)
