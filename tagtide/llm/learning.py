"""Label validation, bounded sampling and logistic regression shared by the two classifiers."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, xxhash64

from tagtide.llm.documents import doc_id

_NEWTON_STEPS = 100


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` per non-null ``doc_id``, ignoring values other than 0 or 1."""
    df = labels.select(doc_id(), col(label_col).cast("int").alias("label"))
    valid_df = df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a uniform sample of at most ``limit`` rows that is independent of partitioning.

    Rows are downsampled first; otherwise every task would return ``limit`` candidates.
    """
    row_hash = xxhash64(*df.columns)
    stride = max(1, df.count() // (2 * limit))
    return df.filter(pmod(row_hash, lit(stride)) == 0).orderBy(row_hash).limit(limit)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method and return the weights, intercept first.

    Targets may be probabilities. Empty input yields all zeros.
    """
    unique_rows, group_ids, counts = np.unique(
        features, axis=0, return_inverse=True, return_counts=True
    )
    positives = np.bincount(group_ids, targets, len(unique_rows))
    design = np.column_stack([np.ones(len(unique_rows)), unique_rows])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        log_loss = counts @ np.logaddexp(0, margins) - positives @ margins
        return log_loss + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (counts * probs - positives) + penalty * weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def linear_predictor(weights: Sequence[float], features: Sequence[Column]) -> Column:
    """Compute log-odds using the weights returned by :func:`fit_logistic`."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(weights[1:], features, strict=True)
    )
    return sum(terms, lit(float(weights[0])))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
