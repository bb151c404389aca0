"""A gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax, in numpy.

Inputs and targets are token ids ("units"), numbered so that `token_id // members` is the class. Arithmetic puts
tokens on the last axis to keep numpy's inner loops long, while lookups use one row per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from pastward.llm.arrays import offsets_from_sizes

CLASSES = MEMBERS = 32
UNITS = CLASSES * MEMBERS
# End-of-text token. It is also the first input of each text, where it resets the hidden state.
END = 0

_SCORING_BATCH_SIZE = 512
# Clipping logits to this magnitude prevents softmax overflow and underflow in float32.
_LOGIT_BOUND = 40


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place. Overflow in the exponential is harmless: it yields the correct limit, zero."""
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.divide(1, values, out=values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax in place over axis 0. States are in [-1, 1] and biases near zero, so no max shift is needed."""
    np.exp(logits.clip(-_LOGIT_BOUND, _LOGIT_BOUND, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _weight_shapes(hidden: int, classes: int, members: int) -> list[tuple[int, ...]]:
    """Return the shapes of the embedding, input, recurrent, class and member weights.

    The last column of each of the two output matrices is its bias.
    """
    n_units = classes * members
    return [
        (n_units, hidden),
        (3 * hidden, hidden),
        (3 * hidden, hidden),
        (classes, hidden + 1),
        (n_units, hidden + 1),
    ]


class Network:
    """A GRU language model whose parameters are views of a flat `weights` vector to average, store and broadcast."""

    def __init__(
        self,
        weights: np.ndarray,
        hidden: int,
        classes: int = CLASSES,
        members: int = MEMBERS,
    ) -> None:
        self.weights = weights
        self.hidden = hidden
        self.classes = classes
        self.members = members
        self.sizes = hidden, classes, members
        shapes = _weight_shapes(*self.sizes)
        chunks = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        views = (chunk.reshape(shape) for chunk, shape in zip(chunks, shapes))
        self.embedding, self.input, self.recurrent, self.to_class, self.to_member = (
            views
        )

    @classmethod
    def initial(
        cls,
        counts: np.ndarray,
        hidden: int,
        classes: int = CLASSES,
        members: int = MEMBERS,
    ) -> Network:
        """Initialize a network that predicts the unigram distribution of `counts`, regardless of context."""
        sizes = hidden, classes, members
        network = cls(
            np.zeros(sum(map(math.prod, _weight_shapes(*sizes))), np.float32), *sizes
        )
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        network.input[:] = rng.normal(0, hidden**-0.5, network.input.shape)
        network.recurrent[:] = rng.normal(
            0, 0.5 * hidden**-0.5, network.recurrent.shape
        )
        class_counts = counts.reshape(classes, members).sum(axis=1)
        network.to_class[:, -1] = np.log(class_counts / counts.sum())
        network.to_member[:, -1] = np.log(counts / class_counts.repeat(members))
        return network

    @np.errstate(over="ignore")
    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass over (steps, lanes) `inputs` and return all hidden states and the final state.

        Each input gets one row: its resulting state followed by a 1 for the bias. If `tape` is given, the
        activations needed for backpropagation are appended to it.
        """
        size, dtype = self.hidden, self.weights.dtype
        # Bias each update gate towards the previous state by a different amount, for a range of memory timescales.
        update_bias = np.linspace(0, 4, size, dtype=dtype)[:, None]
        states = np.ones((*inputs.shape, size + 1), dtype)
        carry_mask = (inputs != END).astype(dtype)
        for step, tokens in enumerate(inputs):
            prev_state = state * carry_mask[step]
            embedded = self.embedding.take(tokens, axis=0)
            input_proj = self.input @ embedded.T
            hidden_proj = self.recurrent @ prev_state
            gates = input_proj[: 2 * size]
            candidate = input_proj[2 * size :]
            recurrent_term = hidden_proj[2 * size :]
            gates += hidden_proj[: 2 * size]
            gates[:size] += update_bias
            candidate += _sigmoid(gates)[size:] * recurrent_term
            delta = prev_state - np.tanh(candidate, out=candidate)
            state = candidate + gates[:size] * delta
            states[step, :, :size] = state.T
            if tape is not None:
                tape.append(
                    (
                        embedded,
                        prev_state,
                        gates,
                        candidate,
                        recurrent_term,
                        delta,
                        carry_mask[step],
                    )
                )
        return states.reshape(-1, size + 1), state

    def _by_class(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
        """Return the indices that sort targets by class, and each class's (vocabulary, sorted target) slices."""
        size = self.members
        classes = (targets // size).astype(np.min_scalar_type(self.classes - 1))
        offsets = offsets_from_sizes(
            np.bincount(classes, minlength=self.classes)
        ).tolist()
        class_slices = [
            (slice(c * size, (c + 1) * size), slice(*offsets[c : c + 2]))
            for c in range(self.classes)
        ]
        return np.argsort(classes, kind="stable"), class_slices

    def _predict(
        self, states: np.ndarray, class_slices: list[tuple[slice, slice]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class probabilities and the member probabilities within each target's class."""
        member_logits = np.empty((self.members, len(states)), states.dtype)
        for vocab_slice, target_slice in class_slices:
            np.matmul(
                self.to_member[vocab_slice],
                states[target_slice].T,
                out=member_logits[:, target_slice],
            )
        return _softmax(self.to_class @ states.T), _softmax(member_logits)

    def window(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log-probability of each of the (steps, lanes) `targets`, and the final hidden state."""
        states, state = self._unroll(inputs, state)
        order, class_slices = self._by_class(targets.ravel())
        p_class, p_member = self._predict(states.take(order, axis=0), class_slices)
        labels = targets.ravel()[order]
        cols = np.arange(targets.size)
        log_probs = np.empty(targets.size)
        log_probs[order] = np.log(p_class[labels // self.members, cols]) + np.log(
            p_member[labels % self.members, cols]
        )
        return log_probs.reshape(targets.shape), state

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's summed loss, truncated at its start, and the final hidden state."""
        grads = Network(np.zeros_like(self.weights), *self.sizes)
        tape = []
        states, state = self._unroll(inputs, state, tape)
        d_states = self._back_through_output(states, targets.ravel(), grads)
        d_embedded = self._back_through_time(
            d_states.reshape(*inputs.shape, -1), tape, grads
        )
        tokens = inputs.ravel().astype(np.intp)
        grads.embedding.T[:] = [
            np.bincount(tokens, row, len(self.embedding)) for row in d_embedded
        ]
        return grads.weights, state

    def _back_through_output(
        self, states: np.ndarray, targets: np.ndarray, grads: Network
    ) -> np.ndarray:
        """Write the output weight gradients to `grads` and return the loss gradient for each hidden state."""
        (order, class_slices), cols = self._by_class(targets), np.arange(len(targets))
        sorted_states = states.take(order, axis=0)
        labels = targets[order]
        d_class_logits, d_member_logits = self._predict(sorted_states, class_slices)
        d_class_logits[labels // self.members, cols] -= 1
        d_member_logits[labels % self.members, cols] -= 1
        grads.to_class[:] = d_class_logits @ sorted_states
        d_states = d_class_logits.T @ self.to_class[:, :-1]
        for vocab_slice, target_slice in class_slices:
            grads.to_member[vocab_slice] = (
                d_member_logits[:, target_slice] @ sorted_states[target_slice]
            )
            d_states[target_slice] += (
                d_member_logits[:, target_slice].T @ self.to_member[vocab_slice, :-1]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = cols
        return d_states.take(inverse_order, axis=0)

    def _back_through_time(
        self, d_states: np.ndarray, tape: list, grads: Network
    ) -> np.ndarray:
        """Accumulate the input and recurrent weight gradients in `grads` and return the embedded inputs' gradients."""
        steps, batch_size, size = d_states.shape
        d_preact = np.empty((3 * size, batch_size), d_states.dtype)
        d_h = np.zeros((size, batch_size), d_states.dtype)
        d_update, d_reset, d_candidate = np.split(d_preact, 3)
        d_embedded = np.empty((size, steps, batch_size), d_states.dtype)
        for step in reversed(range(steps)):
            (
                embedded,
                prev_state,
                gates,
                candidate,
                recurrent_term,
                delta,
                carry_mask,
            ) = tape[step]
            d_h += d_states[step].T
            d_carry = d_h * gates[:size]
            np.multiply(d_h - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_h, delta, out=d_update)
            np.multiply(d_candidate, recurrent_term, out=d_reset)
            d_preact[: 2 * size] *= gates - gates * gates
            grads.input += d_preact @ embedded
            d_embedded[:, step] = self.input.T @ d_preact
            d_candidate *= gates[size:]
            grads.recurrent += d_preact @ prev_state.T
            d_h = (d_carry + self.recurrent.T @ d_preact) * carry_mask
        return d_embedded.reshape(size, -1)

    def log_likelihoods(
        self, tokens: np.ndarray, offsets: np.ndarray, steps: int
    ) -> np.ndarray:
        """Return the log-likelihood of each `END`-terminated text, carrying the hidden state across windows."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(offsets) - 1)
        longest_first = np.argsort(-lengths, kind="stable")
        inputs = np.roll(tokens, 1)
        for batch_start in range(0, len(lengths), _SCORING_BATCH_SIZE):
            text_ids = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            state = np.zeros((self.hidden, len(text_ids)), self.weights.dtype)
            for start in range(0, lengths[text_ids[0]], steps):
                text_ids = text_ids[lengths[text_ids] > start]
                positions = np.arange(start, start + steps)[:, None]
                indices = offsets[text_ids] + np.minimum(
                    positions, lengths[text_ids] - 1
                )
                log_probs, state = self.window(
                    inputs[indices], tokens[indices], state[:, : len(text_ids)]
                )
                totals[text_ids] += np.where(
                    positions < lengths[text_ids], log_probs, 0
                ).sum(axis=0)
        return totals


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, rate: float, steps: int) -> None:
        self.network = Network(network.weights.copy(), *network.sizes)
        self._rate = rate
        self._steps = steps
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def _windows(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split the token stream into batched (inputs, targets) windows.

        The batch size is chosen to leave a few hundred updates. The stream wraps around to fill the last sequence.
        """
        batch_size = int(np.clip(len(tokens) // (200 * self._steps), 1, 384))
        stream = np.resize(tokens, batch_size * -(-len(tokens) // batch_size))
        inputs, targets = (
            np.ascontiguousarray(seq.reshape(batch_size, -1).T)
            for seq in (np.roll(stream, 1), stream)
        )
        return (
            (inputs[i : i + self._steps], targets[i : i + self._steps])
            for i in range(0, len(inputs), self._steps)
        )

    def train(self, tokens: np.ndarray) -> None:
        """Train for one epoch on a stream of complete texts.

        The learning rate is scaled down for small batches, whose gradients are noisy.
        """
        state = None
        for inputs, targets in self._windows(tokens):
            if state is None:
                state = np.zeros((self.network.hidden, inputs.shape[1]), np.float32)
            grad, state = self.network.gradient(inputs, targets, state)
            self._updates += 1
            self._mean += 0.1 * (grad / targets.size - self._mean)
            self._square += 0.01 * ((grad / targets.size) ** 2 - self._square)
            rate = (
                self._rate
                * min(1, targets.size / 1024) ** 0.5
                * math.sqrt(1 - 0.99**self._updates)
            )
            self.network.weights -= (
                rate
                / (1 - 0.9**self._updates)
                * self._mean
                / (np.sqrt(self._square) + 1e-6)
            )
