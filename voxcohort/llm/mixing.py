"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

If a source's target is 1.4 times its size, every document is included once and a sample of them is included a second
time. To draw that sample, documents are ranked by the odds ratio of a uniform draw to their inclusion probability,
and the top n are selected, where n is the sum of the inclusion probabilities.

Fixing the number of documents does not fix the number of words, so each source's sample is stratified by length. Each
stratum is ranked separately, and its share of the sample size is allocated before sampling.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    nanvl,
    sequence,
    struct,
    try_divide,
    when,
)

from voxcohort.functions.numeric import deterministic_uniform
from voxcohort.llm.tables import order_by_range_tiles, join_skewed, row_key
from voxcohort.llm.text import iter_text_chunks, text_bytes, text_or_empty
from voxcohort.operators.ordered import (
    OrderedGroups,
    row_number,
    running_sum,
    group_aggregate,
)
from voxcohort.runtime import literal_table, materialize

# Word count at which a document's default preference is 0.5.
_TYPICAL_DOC_WORDS = 100


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings for a corpus mix. Sizes are in words, and a null ``source`` is treated as its own source."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source (unlisted sources get 0), or a sequence cycled over the sorted sources, nulls last."""
    total: float = 1.0
    """Size of the mix as a multiple of the corpus size."""
    max_copies: int = 2
    """Maximum copies per document. A source's shortfall is redistributed to the other sources by weight."""
    preference: Column | None = None
    """Sampling preference within a source, from 0 to 1 (null is 0). The default favors full texts over fragments."""
    seed: int = 42


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and words ``taken``.

    Duplicate rows all count toward their source and are sampled together. Null and empty texts are sampled normally
    but add no words, and long texts are never split. A source with no words gets no copies. Null ids are allowed,
    ranking ties are broken by id, extra columns are ignored, and empty input returns no rows.
    """
    units = _aggregate_sampling_units(_with_sampling_columns(docs, mixture))
    sampled = _with_copies(units, _cuts(units, mixture), mixture.seed)
    exploded = sampled.withColumn("repeat", explode(sequence(lit(1), "rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return exploded.select(
        col("key.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix_corpus(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated as many times as ``plan_mix`` specifies.

    The first pass computes each stratum's rank cutoff. The second computes each row's rank and compares it with that
    cutoff, so the texts are shuffled only if the strata table is too large to broadcast.
    """
    annotated = _with_sampling_columns(docs, mixture)
    sampled = _with_copies(
        annotated, _cuts(_aggregate_sampling_units(annotated), mixture), mixture.seed
    )
    return sampled.select(inline(array_repeat("row", col("copies"))))


def compute_source_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source`` and ``source_size``, using water-filling.

    A target is the source's weight times a common level, limited to its cap. With sources sorted by cap / weight,
    capping each prefix gives a candidate level for the remaining sources, and the highest candidate is the solution.
    """
    cap = when(col("weight") > 0, col("source_size") * mixture.max_copies).otherwise(0)
    with_caps = _with_weights(sources, mixture.weights).withColumn("cap", cap)
    with_totals = OrderedGroups.of(
        with_caps, [], [try_divide("cap", "weight"), "source"]
    ).scan(
        caps=running_sum("cap"),
        weights=running_sum("weight"),
        all_weights=group_aggregate(F.sum, "weight"),
        all_words=group_aggregate(F.sum, "source_size"),
    )
    remaining_words = mixture.total * col("all_words") - col("caps") + col("cap")
    remaining_weight = col("all_weights") - col("weights") + col("weight")
    candidate_levels = with_totals.with_columns(
        trial=try_divide(remaining_words, remaining_weight)
    )
    with_level = candidate_levels.scan(level=group_aggregate(F.max, "trial")).rows
    return with_level.select(
        *sources.columns, least("cap", col("level") * col("weight")).alias("target")
    )


def sampling_key() -> Column:
    """Return the key (id, text and source) that, together with the seed, determines a document's random draw."""
    return row_key("doc_id", text_or_empty(), "source")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weights_df = literal_table(
            sources.sparkSession,
            zip(weights, values, strict=True),
            "name string, weight double",
        )
        return sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        ).fillna(0.0, "weight")
    ranked = (
        OrderedGroups.of(sources, [], [col("source").isNull(), "source"])
        .scan(rank=row_number())
        .rows
    )
    return ranked.withColumn(
        "weight", lit(values)[((col("rank") - 1) % len(values)).cast("int")]
    )


def _with_sampling_columns(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Wrap each row in a ``row`` struct and add the sampling columns ``key``, ``stratum``, ``size``, ``preference``."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                sum(len(chunk.split()) for chunk in iter_text_chunks(text.as_py()))
                for text in texts
            ],
            pa.int64(),
        )

    annotated = docs.select(
        struct("*").alias("row"),
        sampling_key().alias("key"),
        "source",
        count_words(text_bytes()).alias("size"),
        lit(mixture.preference).cast("double").alias("preference"),
    )
    # Use two strata per doubling of length. Wrapping the source in a struct makes the join key null-safe.
    length_bucket = length(F.bin(col("size") * col("size"))).alias("length_class")
    annotated = annotated.withColumn("stratum", struct("source", length_bucket)).drop(
        "source"
    )
    if mixture.preference is None:
        return annotated.withColumn(
            "preference", col("size") / (col("size") + _TYPICAL_DOC_WORDS)
        )
    preference = coalesce(nanvl("preference", lit(0.0)), lit(0.0))
    return annotated.withColumn(
        "preference", greatest(lit(0.0), least(lit(1.0), preference))
    )


def _aggregate_sampling_units(annotated: DataFrame) -> DataFrame:
    """Deduplicate documents and drop their text, keeping each one's count of ``rows`` and total ``words``."""
    units = annotated.groupBy("key", "stratum", "size", "preference").agg(
        count("*").alias("rows")
    )
    return materialize(units.withColumn("words", col("size") * col("rows")))


def _compute_strata(units: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each stratum's ``sample_size`` and its source's ``target``, ``certain`` copies and fractional ``rest``."""
    weighted_sums = {
        f"liked_{name}": F.sum(col(name) * col("preference"))
        for name in ("rows", "words")
    }
    agg_exprs = {"rows": F.sum("rows"), "words": F.sum("words"), **weighted_sums}
    strata = materialize(
        units.groupBy("stratum").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )
    strata = strata.withColumn("origin", struct("stratum.source"))
    sources = strata.groupBy("origin").agg(
        col("origin.source"),
        F.sum("words").alias("source_size"),
        try_divide(F.sum("liked_words"), F.sum("words")).alias("usual_preference"),
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    targets = compute_source_targets(sources, mixture).withColumns(
        {"certain": floor(rate), "rest": rate % 1}
    )
    # Rounding the running sum preserves the source's total and carries rounding error from longer to shorter texts.
    longest_first = Window.partitionBy("origin").orderBy(desc("stratum"))
    expected_rows = col("rows") * _extra_copy_probability(
        col("liked_rows") / col("rows")
    )
    cumulative = strata.join(targets, "origin").withColumn(
        "so_far", F.round(F.sum(expected_rows).over(longest_first))
    )
    sample_size = col("so_far") - lag("so_far", 1, 0).over(longest_first)
    return cumulative.select(
        "stratum", *targets.drop("origin").columns, sample_size.alias("sample_size")
    )


def _cuts(units: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the result of ``_compute_strata`` with each sample's rank cutoff, ``last_rank`` (null if it is empty)."""
    strata = _compute_strata(units, mixture)
    ranked = _with_pareto_rank(
        join_skewed(units, strata, "stratum", spread_by="key"), mixture.seed
    ).drop("key")
    cumulative = order_by_range_tiles(ranked, ["stratum"], ["rank"]).scan(
        rows_so_far=running_sum("rows")
    )
    in_sample = col("rows_so_far") - col("rows") / 2 <= col("sample_size")
    return cumulative.rows.groupBy(*strata.columns).agg(
        F.max(when(in_sample, col("rank"))).alias("last_rank")
    )


def _extra_copy_probability(preference: Column) -> Column:
    """Return the probability of an extra copy. It stays in [0, 1] and keeps the expected word count on target."""
    fraction = col("rest")
    return fraction + least(fraction, 1 - fraction) * coalesce(
        preference - col("usual_preference"), lit(0.0)
    )


def _with_pareto_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add each document's Pareto sampling ``rank``."""
    probability = _extra_copy_probability(col("preference"))
    draw = deterministic_uniform(seed, "key")
    odds_ratio = coalesce(
        try_divide(draw * (1 - probability), (1 - draw) * probability), lit(math.inf)
    )
    return df.withColumn("rank", struct(odds_ratio.alias("odds_ratio"), "key"))


def _with_copies(df: DataFrame, cutoffs: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: the guaranteed copies, plus one if the document ranks within its stratum's cutoff."""
    ranked = _with_pareto_rank(
        join_skewed(df, cutoffs, "stratum", spread_by="key"), seed
    )
    extra_copy = when(col("rank") <= col("last_rank"), 1).otherwise(0)
    return ranked.withColumn("copies", (col("certain") + extra_copy).cast("int"))
