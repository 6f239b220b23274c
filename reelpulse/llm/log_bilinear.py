"""A log-bilinear next-symbol model, trained with noise-contrastive estimation (Mnih and Teh, ICML 2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelpulse.llm.arrays import lengths_to_offsets

_LEARNING_RATE = 0.15
_EXAMPLES_PER_STEP = 512
_NOISE_SAMPLES = 32
_ROWS_PER_BATCH = 512

# Keeps exponentials within the float32 range.
_MAX_LOGIT = 60


@dataclass
class LogBilinear:
    """Predicts a vector from the embeddings of the last ``context`` symbols, and scores symbols against it.

    ``state`` holds all parameters in its first row and AdaGrad's sums of squared gradients in its second, so
    that replicas trained on different data can be averaged.
    """

    frequencies: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimensions: int
    ) -> LogBilinear:
        """Initialize a model that approximately predicts the unigram frequencies, regardless of context."""
        n_parameters = sum(
            n_rows * n_columns
            for n_rows, n_columns in cls._shapes(len(frequencies), context, dimensions)
        )
        state = np.stack(
            [
                np.random.default_rng(0).normal(0, 0.1, n_parameters),
                np.ones(n_parameters),
            ]
        ).astype(np.float32)
        model = cls(frequencies, context, dimensions, state)
        _, position_weights, _, bias = model._split(state[0])
        position_weights[:] = np.tile(np.eye(dimensions), (context, 1)) / context
        bias[:] = np.log(frequencies)
        return model

    def histories(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's context window, most recent first, with padding before the start of its row."""
        positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        lags = range(1, self.context + 1)
        padding_id = len(self.frequencies)
        return np.column_stack(
            [
                np.where(positions >= lag, np.roll(symbols, lag), padding_id)
                for lag in lags
            ]
        )

    def learn(
        self, symbols: np.ndarray, histories: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of noise-contrastive training, sharing noise samples within each minibatch."""
        order = rng.permutation(len(symbols))
        minibatches = np.array_split(order, len(order) // _EXAMPLES_PER_STEP + 1)
        noise_samples = rng.choice(
            len(self.frequencies),
            (len(minibatches), _NOISE_SAMPLES),
            p=self.frequencies,
        )
        log_expected_noise = np.log(_NOISE_SAMPLES * self.frequencies).astype(
            np.float32
        )
        parameters, accumulators = self.state
        for minibatch, noise in zip(minibatches, noise_samples):
            gradient = self.gradient(
                symbols[minibatch], histories[minibatch], noise, log_expected_noise
            )
            accumulators += gradient * gradient
            parameters += _LEARNING_RATE * gradient / np.sqrt(accumulators)

    def gradient(
        self,
        symbols: np.ndarray,
        histories: np.ndarray,
        noise: np.ndarray,
        log_expected_noise: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the log-likelihood, with ``symbols`` as positives and ``noise`` as negatives."""
        input_embeddings, position_weights, output_embeddings, (bias,) = self._split(
            self.state[0]
        )
        context_embeddings = input_embeddings.take(histories, axis=0).reshape(
            len(symbols), len(position_weights)
        )
        predicted = context_embeddings @ position_weights
        logit_offset = bias - log_expected_noise
        true_embeddings = output_embeddings.take(symbols, axis=0)
        noise_embeddings = output_embeddings[noise]
        grad_true_logits = _sigmoid(
            -np.einsum("ij,ij->i", predicted, true_embeddings) - logit_offset[symbols]
        )[:, None]
        grad_noise_logits = -_sigmoid(
            predicted @ noise_embeddings.T + logit_offset[noise]
        )
        grad_predicted = (
            grad_true_logits * true_embeddings + grad_noise_logits @ noise_embeddings
        )

        gradient = np.zeros_like(self.state[0])
        scored_symbols = np.append(symbols, noise)
        grad_inputs, grad_positions, grad_outputs, (grad_bias,) = self._split(gradient)
        _scatter_add_rows(
            grad_inputs, histories.ravel(), grad_predicted @ position_weights.T
        )
        grad_positions[:] = context_embeddings.T @ grad_predicted
        _scatter_add_rows(
            grad_outputs,
            scored_symbols,
            np.vstack([grad_true_logits * predicted, grad_noise_logits.T @ predicted]),
        )
        np.add.at(
            grad_bias,
            scored_symbols,
            np.append(grad_true_logits, grad_noise_logits.sum(axis=0)),
        )
        return gradient

    def log_probabilities(
        self, symbols: np.ndarray, histories: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log probability, using a full softmax over all symbols."""
        input_embeddings, position_weights, output_embeddings, (bias,) = self._split(
            self.state[0]
        )
        priors = np.exp(bias)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            logits = (
                input_embeddings.take(histories[rows], axis=0).reshape(
                    -1, len(position_weights)
                )
                @ position_weights
                @ output_embeddings.T
            )
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
            true_logits = (
                logits[np.arange(len(logits)), symbols[rows]] + bias[symbols[rows]]
            )
            log_probs[rows] = true_logits - np.log(np.exp(logits, out=logits) @ priors)
        return np.minimum(log_probs, 0)

    @staticmethod
    def _shapes(n_symbols: int, context: int, dimensions: int) -> list[tuple[int, int]]:
        """Return the shapes of the input embeddings, position weights, output embeddings and biases."""
        return [
            (n_symbols + 1, dimensions),
            (context * dimensions, dimensions),
            (n_symbols, dimensions),
            (1, n_symbols),
        ]

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes(len(self.frequencies), self.context, self.dimensions)
        offsets = lengths_to_offsets(
            [n_rows * n_columns for n_rows, n_columns in shapes]
        ).tolist()
        return [
            flat[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], shapes)
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``matrix[rows] += values``, accumulating duplicate indices. NumPy's scatter-add is only fast in 1-D."""
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())
