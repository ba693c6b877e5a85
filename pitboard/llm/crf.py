"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pitboard.llm.arrays import lengths_to_offsets, spans

# Number of tokens on each side whose features contribute to a token's label.
_CONTEXT_RADIUS = 2
_LBFGS_HISTORY_SIZE = 20
# Cap the per-parameter update so that exponentials do not overflow during the line search.
_MAX_STEP_SIZE = 1.0


class TokenSequences(NamedTuple):
    """Token sequences delimited by ``offsets``. ``forms`` holds each token's index into the ``features`` lookup."""

    forms: np.ndarray
    offsets: np.ndarray
    features: Sequence[Sequence[str]]


class _PackedSequences:
    """Tokens in time-major order, longest sequence first, so that each time step is a contiguous slice."""

    def __init__(self, tokens: TokenSequences) -> None:
        lengths = np.diff(tokens.offsets)
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        sequence_ids = np.argsort(-lengths, kind="stable")[
            spans(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.order = tokens.offsets[sequence_ids] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        bounds = lengths_to_offsets(batch_sizes).tolist()
        self.steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
        ]
        # Pad the sequence boundaries with a sentinel form id, one past the last real form.
        padded = np.full(
            len(self.order) + _CONTEXT_RADIUS * (len(lengths) + 1), len(tokens.features)
        )
        positions = self.order + _CONTEXT_RADIUS * (sequence_ids + 1)
        padded[positions] = tokens.forms[self.order]
        self.around = [
            padded[positions + offset]
            for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
        ]

    def scores(self, form_scores: np.ndarray) -> np.ndarray:
        return sum(
            table.take(forms, axis=0) for table, forms in zip(form_scores, self.around)
        )


@dataclass(frozen=True)
class ChainModel:
    """A CRF with ``weights`` by context offset, feature and label, and label ``transitions``. Feature 0 is padding."""

    labels: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        tokens: TokenSequences,
        labels: Sequence[str],
        max_iter: int = 100,
        l2_penalty: float = 0.5,
    ) -> "ChainModel":
        """Fit the model to one label per token by maximising the L2-regularised log-likelihood."""
        label_names, targets = np.unique(labels, return_inverse=True)
        features = {
            name: feature_id
            for feature_id, name in enumerate(sorted(set().union(*tokens.features)), 1)
        }
        packed = _PackedSequences(tokens)
        indicators = _build_indicator_matrix(tokens, features)
        num_labels = len(label_names)
        targets = np.eye(num_labels)[targets[packed.order]]

        def count_features(
            marginals: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            """Return the expected count for each parameter, given per-token label probabilities."""
            by_label = np.ascontiguousarray(marginals.T)
            by_form = [
                [np.bincount(forms, probs, len(indicators)) for probs in by_label]
                for forms in packed.around
            ]
            return np.vstack(
                [transition_counts, *(np.array(by_form) @ indicators).swapaxes(1, 2)]
            )

        transition_counts = sum(
            (targets[prev].T @ targets[curr] for prev, curr in packed.steps),
            np.zeros((num_labels, num_labels)),
        )
        observed = count_features(targets, transition_counts)

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                params[num_labels:].reshape(len(packed.around), -1, num_labels),
                params[:num_labels],
            )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack_params(params)
            log_partition, *expected = _compute_marginals(
                packed.scores(indicators @ weights), transitions, packed
            )
            loss = log_partition + np.vdot(l2_penalty / 2 * params - observed, params)
            return loss, count_features(*expected) - observed + l2_penalty * params

        fitted = _minimise_lbfgs(
            compute_loss_and_gradient,
            (1 + observed + observed.mean(axis=1, keepdims=True)) ** -0.5,
            max_iter,
        )
        return cls(
            tuple(label_names.tolist()),
            features,
            *unpack_params(fitted.astype(np.float32)),
        )

    def decode(self, tokens: TokenSequences) -> np.ndarray:
        """Run Viterbi decoding and return each token's index into ``labels``."""
        packed = _PackedSequences(tokens)
        form_scores = (
            _build_indicator_matrix(tokens, self.features) @ self.weights
        ).astype(np.float32)
        best_scores = np.ascontiguousarray(packed.scores(form_scores).T)
        for prev, curr in packed.steps:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = np.empty(len(packed.order), np.int64)
        is_boundary = np.zeros(len(packed.order) + 1, bool)
        is_boundary[tokens.offsets] = True
        ends = np.flatnonzero(is_boundary[packed.order + 1])
        path[ends] = best_scores[:, ends].argmax(axis=0)
        for prev, curr in reversed(packed.steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        label_ids = np.empty_like(path)
        label_ids[packed.order] = path
        return label_ids


def _build_indicator_matrix(
    tokens: TokenSequences, features: dict[str, int]
) -> np.ndarray:
    indicators = np.zeros((len(tokens.features) + 1, len(features) + 1))
    for form, names in enumerate(tokens.features):
        indicators[form, [features[name] for name in names if name in features]] = 1
    indicators[-1, 0] = 1
    return indicators


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    preconditioner: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex objective with L-BFGS, starting at zero. ``preconditioner`` scales each parameter's step."""
    params = np.zeros_like(preconditioner)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    loss, grad = objective(params)
    gamma = 1 / (1 + np.abs(preconditioner * grad).max())
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(np.vdot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= gamma * preconditioner
        for step, grad_diff, curvature in history:
            direction += (
                alphas.pop() - np.vdot(grad_diff, direction) / curvature
            ) * step
        step = step_size * direction / max(np.abs(direction).max() / _MAX_STEP_SIZE, 1)
        new_loss, new_grad = objective(params + step)
        if (
            not new_loss < loss
            or (curvature := np.vdot(step, grad_diff := new_grad - grad)) <= 0
        ):
            step_size /= 4
            continue
        history.append((step, grad_diff, curvature))
        params = params + step
        loss = new_loss
        grad = new_grad
        step_size = 1.0
        gamma = curvature / np.vdot(grad_diff, preconditioner * grad_diff)
    return params


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, packed: _PackedSequences
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward to get the log partition function, label marginals and expected transition counts."""

    def normalise_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    pair_weights = np.zeros_like(exp_transitions)
    for prev, curr in packed.steps:
        forward[curr] *= normalise_rows(forward[prev]) @ exp_transitions
    for prev, curr in reversed(packed.steps):
        weighted_backward = emissions[curr] * backward[curr]
        message = weighted_backward @ exp_transitions.T
        pair_weights += (
            forward[prev] / (forward[prev] * message).sum(axis=1, keepdims=True)
        ).T @ weighted_backward
        backward[prev] = normalise_rows(message)
    return (
        max_scores.sum() + np.log(forward.sum(axis=1)).sum(),
        normalise_rows(forward * backward),
        pair_weights * exp_transitions,
    )
