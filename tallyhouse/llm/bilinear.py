"""A log-bilinear language model trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The predicted vector is the position-weighted sum of the context embeddings. An output's score is its log prior plus
the dot product of its embedding with that vector. The softmax is factored into a frequency class and a symbol within
it (Baltescu and Blunsom, 2015), so exact normalisation takes two small matrix products instead of a large one.
"""

import math
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

_NOISE_SAMPLES = 8
# Number of predictions over the same outputs that share noise samples, so that scoring them is a matrix product.
_CHOICES_PER_NOISE = 32
_TOKENS_PER_STEP = 4096
_TOKENS_PER_PRODUCT = 2048
_LEARNING_RATE = 0.25


class LogBilinear:
    """Class-factored model over symbols numbered in descending order of ``weights``, their smoothed counts.

    ``parameters`` stacks the symbol output embeddings, class output embeddings, context embeddings and position
    weights. The first component of every prediction is 1, so the first component of an output embedding is its bias.
    """

    def __init__(self, weights: np.ndarray, context: int, width: int):
        if width < 2 or width % 2 or context < 1:
            raise ValueError(
                "width must be a positive even number, and context positive"
            )
        vocab_size = len(weights)
        num_classes = math.ceil(math.sqrt(len(weights) / 3))
        self.context = context
        # Frequent symbols get small classes, so most within-class predictions have few candidates.
        self._class_offsets = np.unique(
            np.ceil(vocab_size * np.linspace(0, 1, num_classes + 1) ** 2).astype(
                np.int64
            )
        )
        self._class_of = offsets_to_row_indices(self._class_offsets).astype(np.int16)
        class_weights = np.add.reduceat(weights, self._class_offsets[:-1])
        priors = np.concatenate(
            [
                weights / class_weights[self._class_of],
                class_weights / class_weights.sum(),
            ]
        )
        self._log_priors = np.log(priors).astype(np.float32)
        # Concatenated CDFs: distribution c spans c to c + 1. The last one is the distribution over classes.
        self._cumulative_priors = np.cumsum(priors)[:-1]
        self._first_class_row = vocab_size
        self._first_context_row = len(priors)

        self.parameters = np.zeros(
            (len(priors) + vocab_size + context, width), np.float32
        )
        self.parameters[len(priors) :] = np.random.default_rng(0).normal(
            0, 0.1, (vocab_size + context, width)
        )
        self.parameters[-context:] = 1 / math.sqrt(context)

    def contexts(
        self, symbols: np.ndarray, offsets: np.ndarray, boundary: int
    ) -> np.ndarray:
        """Return each token's preceding symbols, one row per lag, padded with ``boundary`` at the start of a text."""
        positions = concat_ranges(0, np.diff(offsets))
        return np.array(
            [
                np.where(positions > lag, np.roll(symbols, lag + 1), boundary)
                for lag in range(self.context)
            ]
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol, normalised over the full vocabulary."""
        output_vectors = self.parameters[: self._first_context_row].copy()
        output_vectors[:, 0] += self._log_priors
        classes = self._class_of[symbols]
        class_order = np.argsort(classes, kind="stable")
        log_probs = np.empty(len(symbols), np.float32)
        for class_id, (class_start, class_end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(classes)))
        ):
            row_start, row_end = self._class_offsets[class_id : class_id + 2]
            for start in range(class_start, class_end, _TOKENS_PER_PRODUCT):
                batch_idx = class_order[
                    start : min(start + _TOKENS_PER_PRODUCT, class_end)
                ]
                predicted = self._predict(
                    self._context_vectors(contexts.take(batch_idx, axis=1))
                ).T
                class_logp = _log_softmax_at(
                    output_vectors[self._first_class_row :] @ predicted, class_id
                )
                symbol_logp = _log_softmax_at(
                    output_vectors[row_start:row_end] @ predicted,
                    symbols[batch_idx] - row_start,
                )
                log_probs[batch_idx] = class_logp + symbol_logp
        return log_probs

    def train(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        grad_sq_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch over shuffled tokens; ``grad_sq_sums`` accumulates each row's squared gradients."""
        order = rng.permutation(len(symbols))
        for start in range(0, len(order), _TOKENS_PER_STEP):
            batch_idx = order[start : start + _TOKENS_PER_STEP]
            batch_idx = batch_idx[
                np.argsort(self._class_of[symbols[batch_idx]], kind="stable")
            ]
            gradient = self._gradient(
                contexts.take(batch_idx, axis=1), symbols[batch_idx], rng
            )
            grad_sq_sums += np.einsum("rd,rd->r", gradient, gradient)
            gradient *= (
                _LEARNING_RATE / np.sqrt(grad_sq_sums / gradient.shape[1] + 1)
            )[:, None]
            self.parameters += gradient

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self.parameters[self._first_context_row :].take(contexts, axis=0)

    def _predict(self, context_vectors: np.ndarray) -> np.ndarray:
        predicted = (context_vectors @ self._position_matrices()).sum(axis=0)
        predicted[:, 0] = 1
        return predicted

    def _position_matrices(self) -> np.ndarray:
        return self.parameters[-self.context :, None] * np.eye(
            self.parameters.shape[1], dtype=np.float32
        )

    def _gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the NCE gradient, sampling noise from the prior. Tokens must be sorted by class."""
        gradient = np.zeros_like(self.parameters)
        width = self.parameters.shape[1]
        context_vectors = self._context_vectors(contexts)
        classes = self._class_of[symbols]

        # Each token has two targets, its symbol and its class. Group them by distribution and pad with zero vectors.
        sizes = np.append(
            np.bincount(classes, minlength=len(self._class_offsets) - 1), len(symbols)
        )
        num_groups = -(-sizes // _CHOICES_PER_NOISE)
        slots = concat_ranges(
            lengths_to_offsets(num_groups)[:-1] * _CHOICES_PER_NOISE, sizes
        )
        token_idx, targets = np.full((2, num_groups.sum(), _CHOICES_PER_NOISE), -1)
        token_idx.ravel()[slots] = np.tile(np.arange(len(symbols)), 2)
        targets.ravel()[slots] = np.concatenate(
            [symbols, classes + np.int64(self._first_class_row)]
        )
        predicted = np.vstack(
            [self._predict(context_vectors), np.zeros(width, np.float32)]
        ).take(token_idx, axis=0)
        draws = offsets_to_row_indices(lengths_to_offsets(num_groups))[
            :, None
        ] + rng.random((num_groups.sum(), _NOISE_SAMPLES))
        noise = np.searchsorted(self._cumulative_priors, draws)

        target_vectors = self.parameters.take(targets, axis=0)
        noise_vectors = self.parameters.take(noise, axis=0)
        target_grad = (
            1
            - _nce_posterior(np.einsum("gtd,gtd->gt", predicted, target_vectors))[
                :, :, None
            ]
        )
        noise_grad = -_nce_posterior(predicted @ noise_vectors.transpose(0, 2, 1))
        _scatter_add_rows(gradient, targets, target_grad * predicted)
        _scatter_add_rows(gradient, noise, noise_grad.transpose(0, 2, 1) @ predicted)

        prediction_grad = (
            (target_grad * target_vectors + noise_grad @ noise_vectors)
            .reshape(-1, width)
            .take(slots, axis=0)
        )
        token_grad = prediction_grad[: len(symbols)] + prediction_grad[len(symbols) :]
        token_grad[:, 0] = 0
        _scatter_add_rows(
            gradient,
            self._first_context_row + contexts,
            token_grad @ self._position_matrices(),
        )
        gradient[-self.context :] = np.einsum("cdd->cd", token_grad.T @ context_vectors)
        return gradient


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a sample is data, not noise. The prior cancels, as it is the noise distribution."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(_NOISE_SAMPLES)))


def _scatter_add_rows(out: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` into ``rows`` of ``out``, using complex views to add two components at a time.

    The views also replace the dtype object of an unpickled array, which would take ``add.at`` off its fast path.
    """
    out = out.view(np.complex64)
    values = values.view(np.complex64)
    flat_idx = np.arange(out.size).reshape(out.shape).take(rows, axis=0)
    np.add.at(out.ravel(), flat_idx.ravel(), values.ravel())


def _log_softmax_at(scores: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column of ``scores`` at the row given by ``targets``."""
    scores -= scores.max(axis=0)
    return scores[targets, np.arange(scores.shape[1])] - np.log(
        np.exp(scores).sum(axis=0)
    )
