"""A NumPy gated recurrent unit (GRU) network (Cho et al., 2014) for next-token prediction.

The output is a class-based hierarchical softmax (Goodman, 2001): token ``s`` is member
``s % class_size`` of class ``s // class_size``, so a prediction needs two small softmaxes instead
of one large one. Arrays hold one column per token, which keeps the softmaxes and gates contiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np

from feedbackmart.llm.adam import Adam
from feedbackmart.llm.arrays import list_offsets, list_parent_indices, ranges

# End-of-document token. As an input, it resets the hidden state for the next document.
END = 0

_MAX_GRADIENT_NORM = 1.0
# Approximate number of tokens whose hidden states are held in memory at once during scoring.
_SCORING_WINDOW = 4096


@dataclass(frozen=True)
class GRUNetwork:
    """GRU weights, with gates stacked in reset, update, candidate order.

    The output weights have one column per hidden unit plus a final bias column.
    """

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, hidden_size: int, seed: int) -> GRUNetwork:
        """Initialize a network to predict unigram frequencies; ``counts`` has a row per class."""
        rng = np.random.default_rng(seed)

        def init_output_weights(totals: np.ndarray) -> np.ndarray:
            weights = np.zeros((*totals.shape, hidden_size + 1))
            weights[..., -1] = np.log(totals / totals.sum(axis=-1, keepdims=True))
            return weights

        weights = (
            rng.normal(0, 0.5, (counts.size, hidden_size)),
            rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
            rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
            init_output_weights((counts + 0.5).sum(axis=1)),
            init_output_weights(counts + 0.5),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    @property
    def width(self) -> int:
        return self.embeddings.shape[1]

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self.arrays])

    def with_weights(self, weights: np.ndarray) -> GRUNetwork:
        """Return a network of the same shape with a copy of the given flattened weights."""
        parts = np.split(
            weights.astype(np.float32), np.cumsum([array.size for array in self.arrays])
        )
        return GRUNetwork(
            *(part.reshape(array.shape) for part, array in zip(parts, self.arrays))
        )

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each concatenated, END-terminated document.

        Documents are scored as one batch, sorted by descending length. Each document's hidden
        state carries over between scoring windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = list_offsets(lengths)[order]
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        window_starts = np.unique(
            np.cumsum(batch_sizes) // _SCORING_WINDOW, return_index=True
        )[1]
        state = np.zeros((self.width, len(lengths)), np.float32)
        totals = np.zeros(len(lengths))
        for start_step, end_step in pairwise([*window_starts, len(batch_sizes)]):
            counts = batch_sizes[start_step:end_step]
            batch_idx = ranges(np.zeros_like(counts), counts)
            positions = starts[batch_idx] + start_step + list_parent_indices(counts)
            input_proj = (
                self.from_input @ self.embeddings.take(tokens[positions - 1], axis=0).T
            )
            states = np.ones((self.width + 1, len(batch_idx)), np.float32)
            for start, end in pairwise(list_offsets(counts).tolist()):
                state = self._step(input_proj[:, start:end], state[:, : end - start])[0]
                states[:-1, start:end] = state
            log_probs = _HierarchicalSoftmax(
                self, states, tokens[positions]
            ).log_probabilities()
            totals[order[: counts[0]]] += np.bincount(batch_idx, log_probs)
        return totals

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the mean-loss gradients and final state for one ``(steps, batch_size)`` window."""
        steps, batch_size = inputs.shape
        dim = self.width
        state_mask = (inputs != END).astype(state.dtype)
        embedded = self.embeddings.take(inputs, axis=0)
        input_proj = self.from_input @ embedded.transpose(0, 2, 1)
        states = np.ones((dim + 1, steps, batch_size), state.dtype)
        cache = []
        for step in range(steps):
            prev_state = state * state_mask[step]
            state, *activations = self._step(input_proj[step], prev_state)
            states[:-1, step] = state
            cache.append((prev_state, *activations))

        softmax = _HierarchicalSoftmax(
            self, states.reshape(dim + 1, -1), targets.ravel()
        )
        d_class_weights, d_member_weights, d_states = softmax.gradients()
        d_states = d_states[:-1].reshape(dim, steps, batch_size)
        d_input_proj = np.empty_like(input_proj)
        d_state_weights = np.zeros_like(self.from_state)
        d_next = np.zeros_like(state)
        for step in reversed(range(steps)):
            prev_state, gates, candidate_proj, candidate = cache[step]
            d_state = d_states[:, step] + d_next
            d_gates = d_input_proj[step]
            d_skip = d_state * gates[dim:]
            d_gates[2 * dim :] = (d_state - d_skip) * (1 - candidate * candidate)
            d_gates[:dim] = d_gates[2 * dim :] * candidate_proj
            d_gates[dim : 2 * dim] = d_state * (prev_state - candidate)
            d_gates[: 2 * dim] *= gates * (1 - gates)
            d_state_proj = d_gates.copy()
            d_state_proj[2 * dim :] *= gates[:dim]
            d_state_weights += d_state_proj @ prev_state.T
            d_next = (d_skip + self.from_state.T @ d_state_proj) * state_mask[step]

        d_embedded = (
            (self.from_input.T @ d_input_proj).transpose(1, 0, 2).reshape(dim, -1)
        )
        tokens = inputs.ravel().astype(np.intp)
        vocab_size = len(self.embeddings)
        d_embeddings = np.array(
            [np.bincount(tokens, row, vocab_size) for row in d_embedded]
        ).T
        d_input_weights = (d_input_proj @ embedded).sum(axis=0)
        grads = (
            d_embeddings,
            d_input_weights,
            d_state_weights,
            d_class_weights,
            d_member_weights,
        )
        return [(grad / inputs.size).astype(state.dtype) for grad in grads], state

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, gates, candidate's recurrent projection and candidate state."""
        split = 2 * self.width
        state_proj = self.from_state @ state
        gates = state_proj[:split]
        candidate_proj = state_proj[split:]
        gates += input_proj[:split]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(gates[: self.width] * candidate_proj + input_proj[split:])
        return (
            candidate + gates[self.width :] * (state - candidate),
            gates,
            candidate_proj,
            candidate,
        )


class _HierarchicalSoftmax:
    """Class and member softmaxes over a window of hidden states, sorted by target class."""

    def __init__(self, network: GRUNetwork, states: np.ndarray, targets: np.ndarray):
        self._network = network
        self._order = np.argsort(targets, kind="stable")
        self._classes, self._members = np.divmod(
            targets[self._order], network.to_member.shape[1]
        )
        self._tokens = np.arange(len(targets))
        self._states = states.take(self._order, axis=1)
        member_logits = np.empty(
            (network.to_member.shape[1], len(targets)), states.dtype
        )
        for class_id, span in self._runs():
            np.matmul(
                network.to_member[class_id],
                self._states[:, span],
                out=member_logits[:, span],
            )
        self._class_odds = _exp_in_place(network.to_class @ self._states)
        self._member_odds = _exp_in_place(member_logits)

    def _runs(self) -> Iterator[tuple[int, slice]]:
        runs = enumerate(pairwise(list_offsets(np.bincount(self._classes)).tolist()))
        return (
            (class_id, slice(start, end))
            for class_id, (start, end) in runs
            if end > start
        )

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = self._tokens
        return values.take(inverse_order, axis=-1)

    def log_probabilities(self) -> np.ndarray:
        log_probs = 0.0
        for exps, targets in (self._class_odds, self._classes), (
            self._member_odds,
            self._members,
        ):
            probs = exps[targets, self._tokens] / exps.sum(axis=0)
            log_probs += np.log(np.maximum(probs, np.finfo(probs.dtype).tiny))
        return self._unsorted(log_probs)

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the summed-loss gradients for the class weights, member weights and states.

        Overwrites the cached exponentiated logits, so the instance cannot be reused afterwards.
        """
        d_class_logits = self._class_odds
        d_member_logits = self._member_odds
        for d_logits, targets in (d_class_logits, self._classes), (
            d_member_logits,
            self._members,
        ):
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits[targets, self._tokens] -= 1
        d_states = self._network.to_class.T @ d_class_logits
        d_member_weights = np.zeros_like(self._network.to_member)
        for class_id, span in self._runs():
            d_member_weights[class_id] = (
                d_member_logits[:, span] @ self._states[:, span].T
            )
            d_states[:, span] += (
                self._network.to_member[class_id].T @ d_member_logits[:, span]
            )
        return (
            d_class_logits @ self._states.T,
            d_member_weights,
            self._unsorted(d_states),
        )


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    return np.exp(logits, out=logits)


class Trainer:
    """Train a copy of a network with truncated backpropagation through time."""

    def __init__(self, network: GRUNetwork, lanes: int, window: int):
        self.network = network.with_weights(network.flat())
        self._optimizer = Adam(self.network.arrays, epsilon=1e-5)
        self._lanes, self._window = lanes, window

    def train(self, tokens: np.ndarray, start_lr: float, end_lr: float) -> None:
        """Train for one epoch on concatenated documents, split into a batch of sequences.

        Gradients are truncated at window boundaries, but the hidden state carries over. The last
        sequence is padded by wrapping around to the start of the input.
        """
        batch_size = min(self._lanes, len(tokens) // self._window + 1)
        steps = -(-len(tokens) // batch_size)
        inputs = np.resize(np.roll(tokens, 1), (batch_size, steps)).T.copy()
        targets = np.resize(tokens, (batch_size, steps)).T.copy()
        state = np.zeros((self.network.width, batch_size), np.float32)
        for start in range(0, steps, self._window):
            window = slice(start, start + self._window)
            grads, state = self.network.gradients(
                inputs[window], targets[window], state
            )
            grad_norm = sum(float(np.vdot(grad, grad)) for grad in grads) ** 0.5
            clip_scale = _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
            lr = start_lr + (end_lr - start_lr) * start / steps
            self._optimizer.step([grad * clip_scale for grad in grads], lr)
