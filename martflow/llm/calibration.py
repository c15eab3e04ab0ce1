"""Labelled samples of bounded size and logistic calibration of scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, per_class: int, max_chars: int) -> pd.DataFrame:
    """(text, label) of at most `per_class` documents for each value of a 0/1 label, on the driver.

    Documents are taken in the order of their id's hash among those that `allowed` (over doc_id) admits. Of these,
    texts of more than `max_chars` characters are left out, so the sample is bounded whatever the corpus holds, and
    every text in it is whole.
    """
    known = labels.where(F.col("doc_id").isNotNull() & allowed).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 1").orderBy(order).limit(per_class).union(known.where("label = 0").orderBy(order).limit(per_class))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen), "doc_id").orderBy(order).select("text", "label").limit(2 * per_class).toPandas()


def fit_logistic(features: np.ndarray, labels: np.ndarray, positive_weight: float = 1.0, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weight = np.where(labels == 1, positive_weight, 1.0)
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (weight * (p - labels)) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict_logistic(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
