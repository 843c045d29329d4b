"""Bounded training samples and the linear classifier that several operators fit on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample_rows(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows in the order of a hash of ``key``: the same rows on every run."""
    return df.orderBy(F.xxhash64(key), key).limit(most)


@dataclass
class LinearModel:
    """Logistic regression over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights + self.bias

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -30, 30)))


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 15) -> LinearModel:
    """Fit by Newton steps with a ridge penalty.

    With no rows, or one class only, the model answers with the smoothed share
    of positives for any input.
    """
    width = features.shape[1]
    share = (target.sum() + 0.5) / (len(target) + 1)
    constant = LinearModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(share / (1 - share))))
    if len(np.unique(target)) < 2:
        return constant
    mean, scale = features.mean(0), features.std(0)
    scale = np.where(scale > 1e-9, scale, np.inf)  # a constant column says nothing
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    penalty = np.full(width + 1, ridge)
    penalty[-1] = 1e-6
    weights = np.append(np.zeros(width), constant.bias)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - target) + penalty * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
        weights = weights - np.linalg.solve(curve, slope)
    return LinearModel(mean, scale, weights[:-1], float(weights[-1]))
