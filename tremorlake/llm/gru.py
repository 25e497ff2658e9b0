"""A NumPy GRU that predicts the next token (unit) of a sequence.

The output layer is a class-factored softmax: P(unit) = P(class) * P(unit | class), which costs
about twice the square root of the vocabulary size. Activations have shape (step, feature,
sequence), so each operation is vectorized over the sequences of a batch.
"""

import math
from itertools import pairwise

import numpy as np

from tremorlake.llm.arrays import prefix_sums, run_bounds

_SEQUENCES_AT_ONCE = 512
_UNITS_AT_ONCE = 8_192
# Adam epsilon. Gradients are summed over a window, so this damps weights that few units affect.
_DAMPING_FACTOR = 0.3
_MAX_SAFE_LOGIT = 70


def _softmax(
    weights: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target's log-probability for each row of `hidden`, whose last feature must be 1.

    If `gradient` is given, fill it with the loss gradient for `weights` and also return the
    gradient for `hidden`.
    """
    flat_indices = targets * np.intp(len(targets)) + np.arange(len(targets))
    logits = weights @ hidden.T
    # Features are bounded by 1, so the weights alone determine whether exp() could overflow.
    if np.abs(weights).sum(axis=1).max() > _MAX_SAFE_LOGIT:
        logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    d_logits = np.exp(logits, out=logits)
    sum_exp = np.ones(len(d_logits), np.float32) @ d_logits
    if gradient is None:
        return target_logits - np.log(sum_exp), None
    d_logits *= 1 / sum_exp
    d_logits.ravel()[flat_indices] -= 1
    np.matmul(d_logits, hidden, out=gradient)
    return target_logits - np.log(sum_exp), d_logits.T @ weights[:, :-1]


class Network:
    """A GRU language model whose weights are views into one flat `parameters` array.

    Class `c` contains the units in `[class_bounds[c], class_bounds[c + 1])`. `end` is the
    end-of-sequence token; as an input, it starts the next sequence and resets the hidden state.
    """

    def __init__(
        self,
        class_bounds: np.ndarray,
        end: int,
        width: int,
        parameters: np.ndarray | None = None,
    ):
        self.class_bounds = class_bounds
        self.end = end
        self.width = width
        num_classes = len(class_bounds) - 1
        vocab_size = class_bounds[-1]
        self.class_of = np.repeat(
            np.arange(num_classes, dtype=np.uint16), np.diff(class_bounds)
        )
        shapes = [
            (vocab_size, width),
            (3 * width, width),
            (3 * width, width),
            (3 * width, 1),
        ]
        shapes += [(num_classes, width + 1), (vocab_size, width + 1)]
        bounds = prefix_sums(np.prod(shapes, axis=1))
        self.parameters = np.zeros(bounds[-1], np.float32)
        if parameters is not None:
            self.parameters[:] = parameters
        views = map(np.reshape, np.split(self.parameters, bounds[1:-1]), shapes)
        (
            self.embedding,
            self.entry,
            self.recurrence,
            self.bias,
            self.classes,
            self.units,
        ) = views

    def __reduce__(self):
        return Network, (self.class_bounds, self.end, self.width, self.parameters)

    def with_parameters(self, parameters: np.ndarray | None) -> "Network":
        """Return a network of the same shape with a copy of `parameters`, or zeros if None."""
        return Network(self.class_bounds, self.end, self.width, parameters)

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, end: int, width: int, seed: int
    ) -> "Network":
        """Initialize a network to predict the unigram `frequencies`, given in descending order.

        Classes are balanced by total square-root frequency, so frequent units get small classes.
        """
        cum_sqrt = prefix_sums(np.sqrt(frequencies))
        bounds = run_bounds(
            np.floor(cum_sqrt[:-1] / cum_sqrt[-1] * math.sqrt(len(frequencies) / 2))
        )
        network = cls(bounds, end, width)
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.entry, network.recurrence):
            weights[:] = rng.normal(0, 0.5 / math.sqrt(width), weights.shape)
        # Spread the update gate biases to give features timescales from one to about fifty steps.
        network.bias[:width, 0] = np.linspace(-1, 4, width)
        class_frequencies = np.add.reduceat(frequencies, bounds[:-1])
        network.classes[:, -1] = np.log(class_frequencies / frequencies.sum())
        network.units[:, -1] = np.log(frequencies / class_frequencies[network.class_of])
        return network

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the hidden state after each step of a window, and the cache for `_backward`."""
        width = self.width
        embedded = self.embedding.take(inputs, 0)
        gates = self.entry @ embedded.transpose(0, 2, 1)
        gates += self.bias
        state_mask = (inputs != self.end).astype(np.float32)
        prev_states, outputs = np.empty((2, len(inputs), *state.shape), np.float32)
        hidden_projs = np.empty_like(gates)
        sigmoid_gates = gates[:, :-width]
        updates = gates[:, :width]
        resets = gates[:, width:-width]
        for step, (gate, candidate) in enumerate(zip(sigmoid_gates, gates[:, -width:])):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            hidden_proj = np.matmul(self.recurrence, state, out=hidden_projs[step])
            # Apply the sigmoid to the update and reset gates in place.
            gate += hidden_proj[:-width]
            gate *= 0.5
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            candidate += resets[step] * hidden_proj[-width:]
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=outputs[step])
            state *= updates[step]
            state += candidate
        return outputs, (
            embedded,
            gates,
            state_mask,
            prev_states,
            hidden_projs[:, -width:],
        )

    def _backward(
        self,
        inputs: np.ndarray,
        cache: tuple,
        d_outputs: np.ndarray,
        gradient: "Network",
    ):
        embedded, gates, state_mask, prev_states, hidden_projs = cache
        d_gates = np.empty_like(gates[0])
        d_update, d_reset, d_candidate = d_gates.reshape(3, self.width, -1)
        d_embedded = np.empty((self.width, *inputs.shape))
        d_next = 0
        for grad in (gradient.entry, gradient.recurrence, gradient.bias):
            grad[:] = 0
        for step in reversed(range(len(gates))):
            update, reset, candidate = gates[step].reshape(3, self.width, -1)
            d_state = d_outputs[step] + d_next
            d_prev_state = d_state * update
            np.multiply(
                d_state - d_prev_state, 1 - candidate * candidate, out=d_candidate
            )
            np.multiply(
                d_prev_state - d_prev_state * update,
                prev_states[step] - candidate,
                out=d_update,
            )
            d_hidden_proj = d_candidate * reset
            np.multiply(
                d_hidden_proj - d_hidden_proj * reset, hidden_projs[step], out=d_reset
            )
            gradient.entry += d_gates @ embedded[step]
            gradient.bias += d_gates @ np.ones((inputs.shape[1], 1), np.float32)
            d_embedded[:, step] = self.entry.T @ d_gates
            d_candidate[:] = d_hidden_proj
            gradient.recurrence += d_gates @ prev_states[step].T
            d_next = (d_prev_state + self.recurrence.T @ d_gates) * state_mask[step]
        for feature, d_input in enumerate(d_embedded):
            grad = np.bincount(inputs.ravel(), d_input.ravel(), len(self.embedding))
            gradient.embedding[:, feature] = grad

    def _predict(
        self, hidden: np.ndarray, targets: np.ndarray, gradient: "Network | None"
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Apply `_softmax` across and then within classes. `targets` must be sorted by class."""
        classes = self.class_of[targets]
        log_probs, d_hidden = _softmax(
            self.classes, hidden, classes, gradient and gradient.classes
        )
        for start, end in pairwise(run_bounds(classes)):
            class_slice = slice(*self.class_bounds[classes[start] :][:2])
            unit_log_probs, d_unit_hidden = _softmax(
                self.units[class_slice],
                hidden[start:end],
                targets[start:end] - class_slice.start,
                gradient and gradient.units[class_slice],
            )
            log_probs[start:end] += unit_log_probs
            if gradient:
                d_hidden[start:end] += d_unit_hidden
        return log_probs, d_hidden

    def window(
        self,
        units: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        state: np.ndarray,
        gradient: "Network | None" = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process one window and return its log-probability per sequence and the new hidden state.

        `positions` (step, sequence) indexes into `units`; positions at or past `ends` are masked.
        If given, `gradient` receives the gradient of the total negative log-likelihood, truncated
        at the start of the window.
        """
        valid_indices = np.flatnonzero(positions < ends)
        targets = units.take(positions.take(valid_indices))
        class_order = np.argsort(self.class_of.take(targets), kind="stable")
        valid_indices = valid_indices.take(class_order)
        targets = targets.take(class_order)
        # The input for position 0 wraps around to the last unit, which is the required end token.
        inputs = units.take(np.minimum(positions, ends) - 1).astype(np.intp)
        outputs, cache = self._forward(inputs, state)
        hidden = np.ones((*positions.shape, self.width + 1), np.float32)
        hidden[..., :-1] = outputs.transpose(0, 2, 1)
        hidden = hidden.reshape(positions.size, -1).take(valid_indices, 0)
        log_probs, d_valid = self._predict(hidden, targets, gradient)
        if gradient:
            d_hidden = np.zeros((positions.size, self.width), np.float32)
            d_hidden[valid_indices] = d_valid
            d_outputs = d_hidden.reshape(*positions.shape, -1).transpose(0, 2, 1)
            self._backward(inputs, cache, np.ascontiguousarray(d_outputs), gradient)
        return np.bincount(valid_indices % len(ends), log_probs, len(ends)), outputs[-1]

    def log_likelihoods(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's natural log-likelihood, carrying hidden state across windows."""
        totals = np.zeros(len(bounds) - 1)
        longest_first = np.argsort(-np.diff(bounds))
        for batch_start in range(0, len(totals), _SEQUENCES_AT_ONCE):
            batch = longest_first[batch_start : batch_start + _SEQUENCES_AT_ONCE]
            state = np.zeros((self.width, len(batch)), np.float32)
            offset = 0
            while len(batch := batch[bounds[batch] + offset < bounds[batch + 1]]):
                starts = bounds[batch] + offset
                ends = bounds[batch + 1]
                steps = min(_UNITS_AT_ONCE // len(batch), ends[0] - starts[0])
                positions = starts + np.arange(steps)[:, None]
                log_probs, state = self.window(
                    units, positions, ends, state[:, : len(batch)]
                )
                totals[batch] += log_probs
                offset += steps
        return totals

    def trained(
        self, units: np.ndarray, num_updates: int, steps: int, learning_rate: float
    ) -> "Network":
        """Return a copy trained for one epoch over whole sequences, with truncated BPTT and Adam.

        `units` is split into enough parallel streams to be covered by `num_updates` windows of
        length `steps`. The hidden state carries over between windows; gradients do not.
        """
        network = self.with_parameters(self.parameters)
        gradient = self.with_parameters(None)
        starts = np.arange(0, len(units), num_updates * steps)
        ends = np.append(starts[1:], len(units))
        state = np.zeros((self.width, len(starts)), np.float32)
        first_moment, second_moment = np.zeros((2, len(self.parameters)), np.float32)
        for iteration, offset in enumerate(range(0, ends[0], steps), 1):
            positions = starts + offset + np.arange(steps)[:, None]
            _, state = network.window(units, positions, ends, state, gradient)
            first_moment += 0.1 * (gradient.parameters - first_moment)
            second_moment += 0.01 * (gradient.parameters**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - 0.99**iteration)) + _DAMPING_FACTOR
            )
            network.parameters -= (
                learning_rate / (1 - 0.9**iteration) * first_moment / denominator
            )
        return network
