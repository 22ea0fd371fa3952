"""A bidirectional GRU (Cho et al. 2014) with attention pooling, implemented in NumPy.

The model maps a window of input vectors to one logit. Arrays have axes (step, direction, unit,
window), so every operation is vectorised across windows.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Row order in ``input``, ``state`` and ``bias``: reset gate, update gate, candidate."""

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": lecun_normal(2, 3 * n_units, n_inputs),
        "state": lecun_normal(2, 3 * n_units, n_units) / 2,
        "bias": np.zeros((2, 3 * n_units, 1), np.float32),
        "attention": lecun_normal(2 * n_units),
        "output": lecun_normal(2 * n_units),
        "offset": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over ``inputs`` (step, input, window), where ``mask`` (step, window) marks non-padding steps.

    Padding does not update the hidden state or receive attention. A fully padded window outputs ``offset``.
    If ``learning`` is true, gate activations are cached for ``gradients``.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ):
        self._weights, self._gates = weights, []
        self._inputs = _stack_bidirectional(inputs, inputs)
        self._present = _stack_bidirectional(mask, mask)[:, :, None].astype(
            inputs.dtype
        )
        self._states = self._recur(learning)
        self._seen = _stack_bidirectional(
            self._states[1:, 0], self._states[1:, 1]
        ).reshape(len(inputs), -1, inputs.shape[-1])
        scores = np.where(mask, weights["attention"] @ self._seen, -1e9)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._seen
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def _recur(self, learning: bool) -> np.ndarray:
        """Compute the hidden states of both directions, including the initial zero state."""
        weights, (n_steps, _, _, n_windows) = self._weights, self._inputs.shape
        n_units = weights["state"].shape[-1]
        states = np.zeros((n_steps + 1, 2, n_units, n_windows), self._inputs.dtype)
        for step, state in enumerate(states[:-1]):
            input_proj = weights["input"] @ self._inputs[step] + weights["bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, :-n_units] + state_proj[:, :-n_units])
            reset = gates[:, :n_units]
            update = gates[:, n_units:]
            state_proj = state_proj[:, -n_units:]
            candidate = np.tanh(input_proj[:, -n_units:] + reset * state_proj)
            states[step + 1] = state + self._present[step] * update * (
                candidate - state
            )
            if learning:
                self._gates.append((reset, update, state_proj, candidate))
        return states

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient with respect to the logits, returning the weight and input gradients."""
        weights = self._weights
        d_outputs = d_logits * self._attention
        d_scores = d_outputs * (self._votes - self._pooled)
        d_hidden = (
            weights["output"][:, None] * d_outputs[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_input_proj, d_state_proj = self._unroll(
            _stack_bidirectional(*np.split(d_hidden, 2, axis=1))
        )
        d_inputs = weights["input"].mT @ d_input_proj
        d_weights = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "state": (d_state_proj @ self._states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("suw,sw->u", self._seen, d_scores),
            "output": np.einsum("suw,sw->u", self._seen, d_outputs),
            "offset": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _unroll(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning the gradients of the input and hidden state projections."""
        d_state, d_input_proj, d_state_proj = 0, [], []
        for step, (reset, update, state_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            d_state = d_state + d_states[step]
            d_delta = d_state * self._present[step] * update
            d_candidate = d_delta * (1 - candidate**2)
            d_update = d_delta * (candidate - self._states[step]) * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_state_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state - d_delta + self._weights["state"].mT @ d_state_proj[-1]
        return np.stack(d_input_proj[::-1]), np.stack(d_state_proj[::-1])


def _stack_bidirectional(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


class Adam:
    """Adam optimiser (Kingma and Ba 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update to every weight that has a gradient."""
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
