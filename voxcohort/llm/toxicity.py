"""A toxicity classifier based on the log-likelihood ratio of two Kneser-Ney language models.

Both are interpolated bigram models, one per class, and they share their backoff counts.
At both orders, the probability of an n-gram in a class is

    (lift * (count - discount) + backoff * lower order) / total

``count`` is pooled over the classes: occurrences for a bigram, distinct predecessors for a word. ``backoff`` is the
mass freed in the context by discounting and pruning, also pooled. ``lift`` converts the pooled count to a per-class
count: it is the class's share of the n-gram divided by its share of the context.

Each observed class share is shrunk towards a prior unless there is enough evidence for it. A bigram's prior comes from
its two words, a word's from its stem, and a stem's from the whole sample, so most rare n-grams are equally likely in
both classes. Evidence is measured in distinct predecessors, so duplicated and repeated text adds none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, lit, shiftright

from voxcohort.llm.examples import sample_labelled_examples, sigmoid
from voxcohort.llm.tables import unique_column_name
from voxcohort.llm.text import Tokens, iter_text_batches, text_bytes
from voxcohort.runtime import ConfigurableLimit, materialize

# Maximum words and bigrams in the models, at about 24 bytes each. Exceeding it raises; it never changes a score.
MAX_MODEL_NGRAMS = ConfigurableLimit("spark.voxcohort.llm.modelExpressions", 8_000_000)
# Documents scoring at or above this threshold are considered toxic.
REJECT_THRESHOLD = 0.7

# A word is encoded as a stem hash followed by a surface-form hash, short enough for a bigram to fit a positive bigint.
# Word 0 is the boundary token at the start and end of every text.
STEM_BITS, FORM_BITS = 20, 11
WORD_BITS = STEM_BITS + FORM_BITS
WORD_MASK = (1 << WORD_BITS) - 1

# Topic and language alone can shift an n-gram's odds by up to this factor.
_ORDINARY_ODDS = 2.0
# The log-likelihood gain at which a larger shift is given a weight of 0.5.
_PRIOR_STRENGTH = 5.0
# Prevents a class share from rounding to 1.
_MAX_ODDS = 1e6


def encode_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram codes of all texts in order, and the count per text: one per word plus the end token."""
    tokens = Tokens.of(texts, stem_bits=STEM_BITS)
    words = np.maximum(tokens.hashes >> (64 - WORD_BITS), 1).view(np.int64)
    delimited = np.insert(words, np.append(tokens.starts, len(words)), 0)
    return delimited[:-1] << WORD_BITS | delimited[1:], tokens.lengths + 1


@dataclass(frozen=True)
class ClassCounts:
    """Counts collected from Spark: pruned stem, word and bigram tables, plus totals over all words.

    Each table has a ``code``, a ``count``, the number of distinct ``types``, and ``marked``, the portion of those types
    attributed to class 1. The types of a bigram or word are its predecessors; the types of a stem are its words.
    """

    stems: pa.Table
    words: pa.Table
    bigrams: pa.Table
    vocabulary: int
    types: int
    marked: float


@dataclass(frozen=True)
class ClassModels:
    """Lookup tables for both models. Matrices have one row per class; every array ends with an OOV entry."""

    stems: pd.Index
    words: pd.Index
    bigrams: pd.Index
    stem_probability: np.ndarray
    word_probability: np.ndarray
    bigram_count: np.ndarray
    context_backoff: np.ndarray
    context_total: np.ndarray

    @classmethod
    def from_counts(cls, counts: ClassCounts, discount: float) -> ClassModels:
        """Build the models. The lowest order has one outcome per vocabulary word and one for unseen words."""
        stems, words = (
            pd.Index(table["code"].to_numpy()) for table in (counts.stems, counts.words)
        )
        base_odds = (counts.marked + 0.5) / (counts.types - counts.marked + 0.5)
        stem_odds = np.append(_smoothed_odds(counts.stems, base_odds), base_odds)
        word_odds = _smoothed_odds(
            counts.words, stem_odds[stems.get_indexer(words.to_numpy() >> FORM_BITS)]
        )

        discounted = counts.words["types"].to_numpy() - discount
        n_forms = counts.stems["types"].to_numpy()
        word_count = _pad_for_oov(_compute_lifts(word_odds, base_odds) * discounted)
        stem_count = (
            _compute_lifts(stem_odds, base_odds)
            * (max(counts.types, 1) - discounted.sum())
            / (counts.vocabulary + 1)
        )
        norm = (
            word_count.sum(axis=1)
            + stem_count @ np.append(n_forms, counts.vocabulary + 1 - n_forms.sum())
        )[:, None]

        codes = counts.bigrams["code"].to_numpy()
        context, target = words.get_indexer(codes >> WORD_BITS), words.get_indexer(
            codes & WORD_MASK
        )
        in_vocab = (context >= 0) & (target >= 0)
        bigrams, context, target = (
            counts.bigrams.filter(in_vocab),
            context[in_vocab],
            target[in_vocab],
        )
        bigram_odds = _smoothed_odds(
            bigrams, word_odds[context] * word_odds[target] / base_odds
        )
        discounted = bigrams["count"].to_numpy() - discount
        bigram_count = _compute_lifts(bigram_odds, word_odds[context]) * discounted
        backoff = np.append(counts.words["count"].to_numpy(), 1) - np.bincount(
            context, discounted, len(words) + 1
        )
        total = np.array(
            [
                np.bincount(context, row, len(words) + 1) + backoff
                for row in bigram_count
            ]
        )
        tables = (
            stem_count / norm,
            word_count / norm,
            _pad_for_oov(bigram_count),
            backoff,
            total,
        )
        return cls(stems, words, pd.Index(codes[in_vocab]), *tables)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each class and bigram. The bigrams must be consecutive."""
        sequence = np.append(codes[0] >> WORD_BITS, codes & WORD_MASK)
        word_idx = self.words.get_indexer(sequence)
        stem_idx = self.stems.get_indexer(sequence[1:] >> FORM_BITS)
        counts = self.bigram_count.take(self.bigrams.get_indexer(codes), axis=1)
        lower_order = self.word_probability.take(
            word_idx[1:], axis=1
        ) + self.stem_probability.take(stem_idx, axis=1)
        return (
            counts + self.context_backoff[word_idx[:-1]] * lower_order
        ) / self.context_total.take(word_idx[:-1], axis=1)

    def mean_log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each UTF-8 text's mean log-likelihood ratio of class 1 to class 0, including the end token."""
        codes, lengths = encode_bigrams(texts)
        non_toxic_probs, toxic_probs = self.probabilities(codes)
        return (
            np.add.reduceat(
                np.log(toxic_probs / non_toxic_probs), np.cumsum(lengths) - lengths
            )
            / lengths
        )


def _smoothed_odds(ngrams: pa.Table, prior: np.ndarray | float) -> np.ndarray:
    """Return each n-gram's class 1 odds, moving from the ``prior`` towards the observed odds as evidence grows."""
    positives = ngrams["marked"].to_numpy()
    count = ngrams["types"].to_numpy()
    odds = np.minimum(prior, _MAX_ODDS)
    expected = odds / (1 + odds)
    observed = (positives + expected) / (count + 1)
    baseline = np.clip(
        observed, odds / (odds + _ORDINARY_ODDS), odds / (odds + 1 / _ORDINARY_ODDS)
    )
    gain = positives * np.log(observed / baseline) + (count - positives) * np.log(
        (1 - observed) / (1 - baseline)
    )
    share = expected + sigmoid(2 * (gain - _PRIOR_STRENGTH)) * (observed - expected)
    return share / (1 - share)


def _compute_lifts(odds: np.ndarray, context_odds: np.ndarray | float) -> np.ndarray:
    non_toxic_lift = (1 + context_odds) / (1 + odds)
    return np.array([non_toxic_lift, non_toxic_lift * odds / context_odds])


def _pad_for_oov(counts: np.ndarray) -> np.ndarray:
    return np.pad(counts, [(0, 0), (0, 1)])


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic language models, with Platt scaling from their log-likelihood ratio to log odds."""

    models: ClassModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add the toxicity probability as ``column``, without a shuffle, replacing any column of that name.

        The score depends only on the text, which is never truncated, so duplicate rows and rows with a null id are
        scored normally. A null or empty text is scored on its end token. Empty input gives empty output.
        """
        log_odds = (
            self.slope * _log_likelihood_ratio(self.models, text_bytes())
            + self.intercept
        )
        return docs.withColumn(column, 1 / (1 + exp(-log_odds)))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score strictly below the threshold, with their columns unchanged."""
        column = unique_column_name(docs, "score")
        return self.score(docs, column).where(col(column) < threshold).drop(column)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 0.75,
    max_examples: int = 20_000,
    min_types: int = 3,
    seed: int = 42,
) -> ToxicityModel:
    """Fit both models to ``labels`` (``doc_id``, ``label``; 1 is toxic), on a sample of at most ``max_examples``.

    Spark counts every n-gram in the sample. The models retain all bigrams, words and stems with at least ``min_types``
    distinct types; rarer ones are smoothed through the shared backoff. Raises ``ValueError`` if the lookup tables
    would be too large to send to the tasks. If either class has no examples, every score is 0.5.
    """
    examples = materialize(
        sample_labelled_examples(docs, labels, max_examples, seed)[0]
    )
    models = ClassModels.from_counts(_count_ngrams(examples, min_types), discount)
    log_ratios, y_true = (
        examples.select(_log_likelihood_ratio(models, col("text")), "label")
        .toArrow()
        .columns
    )
    return ToxicityModel(
        models, *_fit_platt_scaling(log_ratios.to_numpy(), y_true.to_numpy())
    )


def _count_ngrams(examples: DataFrame, min_types: int) -> ClassCounts:
    trigrams = (
        examples.mapInArrow(
            _count_trigrams, "code bigint, before int, count bigint, marked bigint"
        )
        .repartition("code")
        .groupBy("code", "before")
        .agg(
            F.sum("count").alias("count"),
            F.sum("count").alias("types"),
            F.sum("marked").alias("marked"),
        )
    )
    all_bigrams = _aggregate_to_lower_order(trigrams, col("code"))
    has_min_types = col("types") >= min_types
    all_words = _aggregate_to_lower_order(
        all_bigrams, col("code").bitwiseAND(WORD_MASK)
    )
    # Materialize both together so that they share one shuffle and the millions of rare bigrams are never written.
    ngrams = materialize(
        all_words.withColumn("is_word", lit(True)).union(
            all_bigrams.where(has_min_types).select("*", lit(False))
        )
    )
    words = ngrams.where(col("is_word"))
    bigrams = ngrams.where(~col("is_word"))
    stems = _aggregate_to_lower_order(words, shiftright("code", FORM_BITS))
    if (size := ngrams.where(has_min_types).count()) > MAX_MODEL_NGRAMS.of(ngrams):
        raise ValueError(
            f"the sample has {size} expressions; lower max_examples or raise {MAX_MODEL_NGRAMS.key}"
        )
    pruned_tables = [
        df.where(has_min_types).toArrow() for df in (stems, words, bigrams)
    ]
    totals = words.agg(F.count("*"), F.sum("types"), F.sum("marked")).first()
    return ClassCounts(*pruned_tables, *[total or 0 for total in totals])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch total and toxic counts for each bigram ``code`` and the word ``before`` it."""
    for batch in batches:
        for rows in iter_text_batches(batch["text"], 4 << 20):
            codes, lengths = encode_bigrams(batch["text"][rows])
            context = (codes >> WORD_BITS).astype(np.int32)
            toxic = np.repeat(batch["label"][rows].to_numpy(), lengths)
            trigrams = pa.table(
                {
                    "code": codes,
                    "before": np.roll(context, 1) * (context != 0),
                    "toxic": toxic,
                }
            )
            groups = trigrams.group_by(["code", "before"], use_threads=False)
            counts = groups.aggregate([([], "count_all"), ("toxic", "sum")])
            yield from counts.rename_columns(
                ["code", "before", "count", "marked"]
            ).to_batches(1 << 16)


def _aggregate_to_lower_order(ngrams: DataFrame, code: Column) -> DataFrame:
    """Aggregate counts to the next lower order, where each n-gram counts as one type split between the classes."""
    return ngrams.groupBy(code.alias("code")).agg(
        F.sum("count").alias("count"),
        F.count("*").alias("types"),
        F.sum(col("marked") / col("types")).alias("marked"),
    )


def _log_likelihood_ratio(models: ClassModels, text: Column) -> Column:
    """Return a text's length-normalized log-likelihood ratio of the toxic model to the non-toxic model."""

    @arrow_udf("double")
    def log_ratio_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    models.mean_log_ratios(texts[rows])
                    for rows in iter_text_batches(texts)
                ]
            )
        )

    return log_ratio_udf(text)


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a weakly L2-regularized logistic regression of labels on log ratios; return its slope and intercept."""
    if len(np.unique(labels)) < 2:
        return 0.0, 0.0
    non_toxic_median, toxic_median = (
        np.median(log_ratios[labels == label]) for label in (0, 1)
    )
    scale = max(toxic_median - non_toxic_median, 1e-3)
    # Clip extreme log ratios for the fit so that a few outliers can't flatten the slope.
    design = np.column_stack(
        [np.clip((log_ratios - non_toxic_median) / scale, -1, 1), np.ones(len(labels))]
    )
    penalty, coef = 0.01, np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ candidate)).sum()
            + penalty / 2 * candidate @ candidate
        )

    while True:
        probs = sigmoid(design @ coef)
        hessian = (design.T * probs * (1 - probs)) @ design + penalty * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + penalty * coef)
        while loss(coef - step) > loss(coef):
            step /= 2
        improvement = loss(coef) - loss(coef - step)
        coef = coef - step
        if improvement < 1e-10:
            return float(coef[0] / scale), float(
                coef[1] - coef[0] * non_toxic_median / scale
            )
