"""Labelled training examples for text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from voxcohort.functions.numeric import deterministic_uniform
from voxcohort.llm.text import text_bytes
from voxcohort.runtime import materialize


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> tuple[DataFrame, int]:
    """Return a random sample of at most ``limit`` labelled documents with their full texts, and the sample size.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, null ids and ids missing from ``docs``
    are ignored; a document with both labels counts as 1. The result has ``label``, the UTF-8 ``text`` and a
    random sort key, ``draw``. Only the sampled ids are broadcast, so no text is shuffled.
    """
    valid_labels = materialize(
        labels.where(col("label").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", deterministic_uniform(seed, "doc_id"))
    )
    count = valid_labels.count()
    if count > limit:
        # The loose pre-filter only reduces the rows to sort; the limit enforces the bound.
        valid_labels = (
            valid_labels.where(col("draw") < (2 * limit + 100) / count)
            .orderBy("draw", "doc_id")
            .limit(limit)
        )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    return texts.join(broadcast(valid_labels), "doc_id").select(
        "draw", "label", "text"
    ), min(count, limit)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to a probability without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
