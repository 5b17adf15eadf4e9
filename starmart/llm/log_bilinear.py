"""A NumPy log-bilinear language model for a vocabulary of a few hundred symbols.

The embeddings of the context symbols are multiplied by per-position matrices and summed into a
predicted vector. A symbol's logit is its log prior, plus its bias, plus the dot product of its
output embedding with the prediction (Mnih and Hinton, 2007). Training only distinguishes the target
symbol from a few noise samples drawn from the prior, so it avoids normalising over the vocabulary
(noise-contrastive estimation; Mnih and Teh, 2012). Scoring computes the full softmax, so it returns
normalised probabilities.
"""

from copy import copy
from math import log, prod

import numpy as np

from starmart.llm.arrays import counts_to_offsets, concat_ranges
from starmart.llm.ordinal import sigmoid

# End-of-text symbol, also used to pad the context before the start of a text.
END_SYMBOL = 0

_LEARNING_RATE = 0.1
_NOISE_SAMPLES = 16
# Sequences of consecutive symbols per training step, sampled from across the batch.
_SEQUENCES_PER_STEP = 96
_SEQUENCE_LENGTH = 24
_ROWS_PER_MATMUL = 256
_PREDICTION_BATCH_SIZE = 32 * _ROWS_PER_MATMUL
# Prevents float32 overflow when exponentiating logits.
_MAX_SCORE = 60


class LogBilinear:
    """A log-bilinear model for a given ``prior``, with all training state in one array, ``state``.

    The states of copies trained on different texts from the same starting point can be averaged.
    """

    def __init__(self, prior: np.ndarray, width: int, context: int, seed: int = 0):
        self.prior = prior
        self.width = width
        self.context = context
        num_parameters = sum(map(prod, self._shapes()))
        # Row 0 holds the parameters; row 1 holds AdaGrad's accumulated squared gradients.
        self.state = np.stack(
            [np.zeros(num_parameters), np.ones(num_parameters)]
        ).astype(np.float32)
        input_emb, position_weights, _, _ = self._parts(self.state[0])
        input_emb[:] = np.random.default_rng(seed).normal(
            scale=0.3, size=input_emb.shape
        )
        position_weights[:] = np.eye(width) / context

    def fork(self) -> "LogBilinear":
        """Return a copy that can be trained independently."""
        forked = copy(self)
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` much slower.
        forked.state = self.state.astype(np.float32)
        return forked

    def train(
        self, symbols: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch on texts of the given ``lengths``, including their end symbols."""
        stream, target_indices = self._stream(symbols, lengths)
        stream = np.append(stream, np.full(_SEQUENCE_LENGTH, END_SYMBOL))
        target_mask = np.zeros(len(stream), np.float32)
        target_mask[target_indices] = 1

        starts = rng.permutation(
            np.arange(self.context, target_indices[-1] + 1, _SEQUENCE_LENGTH)
        )
        minibatches = np.array_split(starts, -(-len(starts) // _SEQUENCES_PER_STEP))
        noise_shape = (len(minibatches), _SEQUENCE_LENGTH, _NOISE_SAMPLES)
        noise_samples = rng.choice(len(self.prior), noise_shape, p=self.prior)
        parameters, squared_grad_sums = self.state
        for batch_starts, noise in zip(minibatches, noise_samples):
            indices = np.arange(-self.context, _SEQUENCE_LENGTH)[:, None] + batch_starts
            gradient = self._gradient(
                stream[indices], target_mask[indices[self.context :]], noise
            )
            squared_grad_sums += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of each text's symbols, then of its end symbol."""
        input_emb, position_weights, output_emb, biases = self._parts(self.state[0])
        projected_emb = input_emb @ position_weights
        output_weights = np.vstack([output_emb.T, biases + np.log(self.prior)]).astype(
            np.float32, order="C"
        )
        stream, target_indices = self._stream(symbols, lengths)

        log_probs = np.empty(len(target_indices))
        for start in range(0, len(target_indices), _PREDICTION_BATCH_SIZE):
            indices = target_indices[start : start + _PREDICTION_BATCH_SIZE]
            predicted = np.ones((len(indices), self.width + 1), np.float32)
            predicted[:, :-1] = sum(
                table.take(stream[indices - self.context + position], axis=0)
                for position, table in enumerate(projected_emb)
            )
            log_probs[start : start + len(indices)] = _log_softmax(
                predicted, output_weights, stream[indices]
            )
        return log_probs

    def _gradient(
        self, sequences: np.ndarray, target_mask: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive loss.

        Each column of ``sequences`` starts with its context. Targets in the same row share one row
        of noise samples.
        """
        input_emb, position_weights, output_emb, biases = self._parts(self.state[0])
        gradient = np.zeros_like(self.state[0])
        grad_input, grad_position, grad_output, grad_bias = self._parts(gradient)

        symbols = sequences.ravel()
        targets = sequences[self.context :].ravel()
        loss_weights = target_mask.ravel()
        windows = [
            slice(n, n + len(targets))
            for n in sequences.shape[1] * np.arange(self.context)
        ]
        vectors = input_emb.take(symbols, axis=0)
        target_emb = output_emb.take(targets, axis=0)
        predicted = sum(
            vectors[window] @ matrix
            for window, matrix in zip(windows, position_weights)
        )

        logit_offsets = biases - log(len(noise))
        target_logits = (
            np.einsum("ij,ij->i", predicted, target_emb) + logit_offsets[targets]
        )
        grad_target = (sigmoid(target_logits) - 1) * loss_weights
        predicted_rows = predicted.reshape(*target_mask.shape, -1)
        noise_emb = output_emb[noise]
        noise_logits = (
            noise_emb @ predicted_rows.transpose(0, 2, 1) + logit_offsets[noise, None]
        )
        grad_noise = sigmoid(noise_logits) * target_mask[:, None]

        _scatter_add(grad_output, targets, grad_target[:, None] * predicted)
        _scatter_add(grad_output, noise.ravel(), grad_noise @ predicted_rows)
        np.add.at(grad_bias, targets, grad_target)
        np.add.at(grad_bias, noise.ravel(), grad_noise.sum(axis=2).ravel())
        grad_predicted = (grad_noise.transpose(0, 2, 1) @ noise_emb).reshape(
            predicted.shape
        )
        grad_predicted += grad_target[:, None] * target_emb
        grad_vectors = np.zeros_like(vectors)
        for position, window in enumerate(windows):
            grad_position[position] = vectors[window].T @ grad_predicted
            grad_vectors[window] += grad_predicted @ position_weights[position].T
        _scatter_add(grad_input, symbols, grad_vectors)
        return gradient

    def _stream(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated texts, each padded and terminated, and the indices to predict."""
        offsets = counts_to_offsets(lengths + self.context + 1)
        stream = np.full(offsets[-1], END_SYMBOL)
        stream[concat_ranges(offsets[:-1] + self.context, lengths)] = symbols
        return stream, concat_ranges(offsets[:-1] + self.context, lengths + 1)

    def _shapes(self) -> list[tuple[int, ...]]:
        emb_shape = (len(self.prior), self.width)
        return [
            emb_shape,
            (self.context, self.width, self.width),
            emb_shape,
            emb_shape[:1],
        ]

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        views, start = [], 0
        for shape in self._shapes():
            views.append(flat[start : start + prod(shape)].reshape(shape))
            start += prod(shape)
        return views


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values`` in place, accumulating over duplicate row indices."""
    flat_indices = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _log_softmax(
    predicted: np.ndarray, output_weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-softmax of each row's target symbol, computed in cache-sized chunks."""
    target_logits, exp_sums = np.empty((2, len(targets)), np.float32)
    ones = np.ones(output_weights.shape[1], np.float32)
    row_indices = np.arange(_ROWS_PER_MATMUL)
    for start in range(0, len(targets), _ROWS_PER_MATMUL):
        chunk = slice(start, start + _ROWS_PER_MATMUL)
        logits = predicted[chunk] @ output_weights
        if logits.max() > _MAX_SCORE:
            logits -= logits.max(axis=1, keepdims=True)
        target_logits[chunk] = logits[row_indices[: len(logits)], targets[chunk]]
        exp_sums[chunk] = np.exp(logits, out=logits) @ ones
    return target_logits - np.log(exp_sums)
