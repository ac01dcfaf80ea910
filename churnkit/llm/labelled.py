"""Labelled rows for fitting small models: a bounded, repeatable sample, and calibrated probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_sample(labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows (id, label) in the order of a hash of the id, the same ones on every run.

    Ids without a label, null ids and ids with contradicting labels are left out.
    """
    return (
        labels.filter(labels[id_col].isNotNull() & labels[label_col].isNotNull())
        .groupBy(labels[id_col].alias("id"))
        .agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).cast("int").alias("other"))
        .filter("label = other")
        .select("id", "label")
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt scaling with his smoothed targets)."""
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    centre, spread = (scores.mean(), scores.std() or 1.0) if len(scores) else (0.0, 1.0)
    x = np.column_stack([(scores - centre) / spread, np.ones(len(scores))])
    theta = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ theta)
        slope = x.T @ (p - target) + 1e-3 * theta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(theta[0] / spread), float(theta[1] - theta[0] * centre / spread)


class Adam:
    """Gradient steps whose size adapts to each weight."""

    def __init__(self, n: int, rate: float):
        self.first, self.second, self.rate, self.step = np.zeros(n), np.zeros(n), rate, 0

    def move(self, gradient: np.ndarray) -> np.ndarray:
        self.step += 1
        self.first = 0.9 * self.first + 0.1 * gradient
        self.second = 0.999 * self.second + 0.001 * gradient**2
        return -self.rate * (self.first / (1 - 0.9**self.step)) / (np.sqrt(self.second / (1 - 0.999**self.step)) + 1e-8)
