"""Shared training utilities for the text classifiers: bounded sampling and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.frames import select_texts
from counterfoil.sources.files import materialize

# Caps the size of the broadcast label table.
_MAX_EXAMPLES = 1_000_000

_NEWTON_STEPS = 50


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_examples` ids, sampled by id hash.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and an id with both
    counts as 1. The texts are not shuffled, so duplicate rows are preserved.
    """
    if not 0 < max_examples <= _MAX_EXAMPLES:
        raise ValueError(f"max_examples must be from 1 to {_MAX_EXAMPLES}")
    doc_labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched = doc_labels.join(select_texts(documents), "doc_id", "left_semi")
    sampled = materialize(
        matched.orderBy(F.xxhash64("doc_id")).limit(max_examples), "examples"
    )
    return select_texts(documents).join(F.broadcast(sampled), "doc_id")


@dataclass(frozen=True)
class Calibration:
    """Platt scaling of a classifier's raw output to the probability of label 1 (Platt, 1999)."""

    slope: float
    intercept: float

    @staticmethod
    def fit(outputs: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit on classifier outputs for held-out rows. With no rows, every prediction is 0.5."""
        positives = labels.sum()
        negatives = len(labels) - positives
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([outputs, np.ones(len(labels))])

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return (np.logaddexp(0, logits) - targets * logits).sum()

        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probabilities = _sigmoid(inputs @ weights)
            hessian = (
                inputs.T * probabilities * (1 - probabilities)
            ) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
            weights = min(
                (weights - step / 4**backtrack for backtrack in range(6)), key=loss
            )
        if weights[0] < 0:
            return Calibration(0.0, float(np.log((positives + 1) / (negatives + 1))))
        return Calibration(*weights.tolist())

    def __call__(self, outputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * outputs + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
