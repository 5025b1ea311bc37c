"""Platt scaling: calibrate a classifier's raw scores into probabilities (Platt, 1999)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# L2 regularization keeps the fit well-defined when all scores are equal; negligible otherwise.
_RIDGE = np.diag([1e-6, 1e-9])
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration curve. The default instance maps every score to 0."""

    slope: float = 0
    intercept: float = -math.inf

    def __call__(self, score: float) -> float:
        return (1 + math.tanh((self.slope * score + self.intercept) / 2)) / 2

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit with damped Newton steps. Label smoothing ensures convergence on separable data."""
        num_positives = np.count_nonzero(labels)
        if not num_positives:
            return cls()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(scores) - num_positives + 2),
        )
        design = np.column_stack([scores, np.ones(len(scores))])

        def loss(coef: np.ndarray) -> float:
            logits = design @ coef
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + coef @ _RIDGE @ coef / 2
            )

        coef, improvement = np.zeros(2), math.inf
        while improvement > _TOLERANCE:
            probs = (1 + np.tanh(design @ coef / 2)) / 2
            hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE
            step = np.linalg.solve(
                hessian, design.T @ (targets - probs) - _RIDGE @ coef
            )
            while (improvement := loss(coef) - loss(coef + step)) < 0:
                step /= 2
            coef = coef + step
        return cls(*coef.tolist())
