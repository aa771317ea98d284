"""Single-machine reference implementations of the library's distributed computations."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_reference_logistic(features, labels):
    """Return the intercept and weights that minimise the L2-regularised log loss.

    Each step uses a fixed upper bound on the Hessian, so it converges slowly but cannot overshoot.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    labels = np.asarray(labels, float)
    penalty_mask = np.arange(design_matrix.shape[1]) > 0
    inverse_hessian_bound = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + np.diag(penalty_mask)
    )
    coefficients = np.zeros(design_matrix.shape[1])
    step = np.ones(1)
    while np.abs(step).max() > 1e-12:
        step = inverse_hessian_bound @ (
            (sigmoid(design_matrix @ coefficients) - labels) @ design_matrix
            + penalty_mask * coefficients
        )
        coefficients -= step
    return coefficients


def curve_areas(probabilities, labels):
    """Return pairwise ROC AUC, plus average precision and trapezoidal PR AUC over all thresholds."""
    probabilities, labels = np.asarray(probabilities), np.asarray(labels)
    positives = probabilities[labels == 1]
    negatives = probabilities[labels == 0]
    u_statistic = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    thresholds = np.unique(probabilities)[::-1]
    precision = np.array(
        [labels[probabilities >= threshold].mean() for threshold in thresholds]
    )
    recall_delta = np.array(
        [(positives == threshold).mean() for threshold in thresholds]
    )
    previous_precision = np.concatenate([precision[:1], precision[:-1]])
    roc_auc = u_statistic / positives.size / negatives.size
    return (
        roc_auc,
        recall_delta @ precision,
        recall_delta @ (precision + previous_precision) / 2,
    )
