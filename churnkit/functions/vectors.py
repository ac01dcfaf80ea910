"""Sums of number arrays over the rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

#: A sum is added up in so many pieces side by side; no task holds a whole vector of every part.
PIECES = 4


def sum_vectors(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the vectors of a one-column table, each the bytes of ``size`` doubles; the driver receives the sum alone."""
    pieces = parts.rdd.flatMap(lambda row: enumerate(np.array_split(np.frombuffer(row[0]), PIECES)))
    summed = dict(pieces.reduceByKey(np.add, PIECES).collect())
    return np.concatenate([summed[i] for i in range(PIECES)]) if summed else np.zeros(size)
