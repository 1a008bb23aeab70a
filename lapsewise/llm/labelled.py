"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id="doc_id"):
    """Whether a document is kept for judging a classifier and never trains it (a fifth of all)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int,
                    total_chars: int | None = None) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` documents of each class.

    Documents are drawn by a hash of their id, up to ``total_chars`` characters of each class.  Held-out documents, null labels
    and texts over ``most_chars`` characters are left out.  An id that is
    labelled twice counts as 1 if any of its labels is 1."""
    named = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    named = named.where("doc_id is not null and label in (0, 1)").where(~held_out())
    named = named.groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = [named.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(F.length("text") <= most_chars)
    # At most 2 * per_class ids and labels are sent to the tasks.
    found = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    found = found.dropDuplicates(["doc_id"]).select("doc_id", "text", "label")
    if total_chars is None:
        return found
    drawn_before = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")  # at most per_class rows each
    return found.withColumn("held", F.sum(F.length("text")).over(drawn_before)).where(F.col("held") <= total_chars).drop("held")


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the constant last) of a penalised logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
