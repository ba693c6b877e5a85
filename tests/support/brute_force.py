"""Reference implementations of the metrics used in tests."""

import numpy as np


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        curr_row = [i]
        for j, char_b in enumerate(b):
            curr_row.append(
                min(
                    prev_row[j] + (char_a != char_b),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def log_loss(labels: np.ndarray, probabilities: np.ndarray | float) -> float:
    return float(-np.mean(np.log(np.where(labels, probabilities, 1 - probabilities))))


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as 0.5."""
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(
        negative_scores, scores[labels], "left"
    ) + np.searchsorted(negative_scores, scores[labels], "right")
    return float(np.mean(doubled_ranks / 2) / len(negative_scores))
