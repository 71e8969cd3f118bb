"""Ordinal regression with a cumulative logit link (McCullagh, "Regression models for ordinal data", 1980).

A single weight vector scores each example, and ordered thresholds map the score to a grade:
P(grade > k) = sigmoid(score - threshold[k]). Sharing the weights keeps these probabilities monotonic for every example.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A feature whose correlation with some grade is this many standard errors from zero is penalised at the nominal rate.
_STRONG_Z_SCORE = 6.0
# Approximate curvature of the per-example loss near the optimum. Used only to precondition the optimiser.
_TYPICAL_CURVATURE = 0.01
MAX_FEATURES = 1 << 15


class SparseFeatures(NamedTuple):
    """A sparse matrix in CSR format with one row per example."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        products = np.zeros(len(non_empty))
        products[non_empty] = np.add.reduceat(
            weights.take(self.columns) * self.values, self.offsets[:-1][non_empty]
        )
        return products

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            width,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model. `thresholds[k]` separates `grades[k]` from the next higher grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseFeatures) -> np.ndarray:
        """Return the tail probability P(grade >= g) for every example and grade g."""
        return _sigmoid(
            features.times(self.weights)[:, None]
            - np.concatenate(([-np.inf], self.thresholds))
        )

    def save(self, file) -> None:
        np.savez_compressed(
            file, grades=self.grades, thresholds=self.thresholds, weights=self.weights
        )

    @classmethod
    def load(cls, file) -> "OrdinalModel":
        return cls(**np.load(file))


def fit_with_validation(
    batches: Sequence[SparseFeatures],
    ratings: np.ndarray,
    width: int,
    penalties: Sequence[float] = (1e-4, 1e-2, 1.0),
    max_features: int | None = MAX_FEATURES,
) -> OrdinalModel:
    """Select the penalty using the last fifth of the batches as a validation set, then refit on all examples.

    Consistent ratings need weak regularisation, and noisy ones need strong regularisation. The `penalties`, given in
    ascending order, are tried until the ranked probability score stops improving.
    """
    n_train = len(batches) - len(batches) // 5
    ratings_by_batch = np.split(ratings, _batch_end_offsets(batches))
    best_penalty, best_error = penalties[0], np.inf
    for penalty in penalties:
        model = fit_cumulative_link(
            batches[:n_train],
            np.concatenate(ratings_by_batch[:n_train]),
            width,
            penalty,
            max_features,
        )
        validation_set = zip(batches[n_train:], ratings_by_batch[n_train:])
        error = sum(
            np.square(
                model.tails(batch) - (batch_ratings[:, None] >= model.grades)
            ).sum()
            for batch, batch_ratings in validation_set
        )
        if error >= best_error:
            break
        best_penalty, best_error = penalty, error
    return fit_cumulative_link(batches, ratings, width, best_penalty, max_features)


def fit_cumulative_link(
    batches: Sequence[SparseFeatures],
    ratings: np.ndarray,
    width: int,
    penalty: float = 0.01,
    max_features: int | None = MAX_FEATURES,
    max_steps: int = 150,
) -> OrdinalModel:
    """Fit the model by penalised maximum likelihood on all examples in `batches`, which have `width` columns.

    Features far outnumber ratings, so only the `max_features` most significantly correlated with some grade get a
    weight (no limit if None). The higher a feature's z-score, the weaker its ridge penalty. The gaps between
    thresholds are parameterised in log space, which keeps the thresholds ordered.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(width, np.float32)
    n_thresholds = len(grades) - 1
    if not n_thresholds:
        return OrdinalModel(grades, np.zeros(0), weights)
    z_scores, sum_squares = _score_features(batches, labels, width)
    selected = np.argsort(-z_scores, kind="stable")[
        : np.count_nonzero(z_scores > 1e-3)
    ][:max_features]
    features = _select_features(batches, selected, width)
    penalties = penalty * (_STRONG_Z_SCORE / z_scores[selected]) ** 4
    scales = 1 / np.sqrt(penalties + _TYPICAL_CURVATURE * sum_squares[selected])

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[n_thresholds:] * scales
        edges = np.array([-np.inf, *decode_thresholds(params), np.inf])
        scores = np.concatenate([batch.times(coefs) for batch in features])
        p_at_least = _sigmoid(scores - edges[labels])
        p_above = _sigmoid(scores - edges[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_edge_terms, upper_edge_terms = (
            np.bincount(labels, tail * (1 - tail) / likelihood)
            for tail in (p_at_least, p_above)
        )
        threshold_grad = np.cumsum(
            (lower_edge_terms[1:] - upper_edge_terms[:-1])[::-1]
        )[::-1] * [1, *np.exp(params[1:n_thresholds])]
        batches_with_residuals = zip(
            features, np.split(p_at_least + p_above - 1, _batch_end_offsets(features))
        )
        weight_grad = (
            sum(
                (
                    batch.column_sums(residuals, len(selected))
                    for batch, residuals in batches_with_residuals
                ),
                penalties * coefs,
            )
            * scales
        )
        return penalties @ coefs**2 / 2 - np.log(likelihood).sum(), np.concatenate(
            (threshold_grad, weight_grad)
        )

    best_params = _minimize_lbfgs(
        objective, np.zeros(n_thresholds + len(scales)), max_steps
    )
    weights[selected] = best_params[n_thresholds:] * scales
    return OrdinalModel(grades, decode_thresholds(best_params), weights)


def _score_features(
    batches: Sequence[SparseFeatures], labels: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's strongest one-vs-rest correlation with a grade, as a z-score, and its sum of squares."""
    class_priors = np.bincount(labels)[:, None] / len(labels)
    sums = np.zeros((len(class_priors), width))
    sum_squares = np.zeros(width)
    remaining_labels = labels
    for batch in batches:
        batch_labels, remaining_labels = np.split(
            remaining_labels, [len(batch.offsets) - 1]
        )
        sum_squares += np.bincount(
            batch.columns, np.square(batch.values, dtype=float), width
        )
        for label, label_sums in enumerate(sums):
            label_sums += batch.column_sums(batch_labels == label, width)
    totals = sums.sum(axis=0)
    variances = np.maximum(
        sum_squares / len(labels) - np.square(totals / len(labels)), 1e-12
    )
    sums -= class_priors * totals
    sums /= np.sqrt(class_priors * (1 - class_priors) * len(labels))
    return np.abs(sums, out=sums).max(axis=0) / np.sqrt(variances), sum_squares


def _batch_end_offsets(batches: Sequence[SparseFeatures]) -> np.ndarray:
    return np.cumsum([len(batch.offsets) - 1 for batch in batches])


def _select_features(
    batches: Sequence[SparseFeatures], selected: np.ndarray, width: int
) -> list[SparseFeatures]:
    """Project each batch onto the `selected` columns. Batches stay separate to keep intermediate arrays small."""
    column_map = np.full(width, -1)
    projected_batches = []
    column_map[selected] = np.arange(len(selected))
    for offsets, columns, values in batches:
        kept_idx = np.flatnonzero(column_map[columns] >= 0)
        projected_batches.append(
            SparseFeatures(
                np.searchsorted(kept_idx, offsets),
                column_map[columns[kept_idx]],
                values[kept_idx],
            )
        )
    return projected_batches


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise `objective` using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=6)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for param_delta, grad_delta in history:
            direction += param_delta * (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction + 1e-12:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement < 1e-5 * loss:
            break
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
