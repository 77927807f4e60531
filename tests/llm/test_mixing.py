"""Tests for source mixing with Pareto order sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.texts import EDGE_CASE_ROWS, split_ascii_words
from tests.support import assert_rows, limits, table
from voxcohort.functions.numeric import deterministic_uniform
from voxcohort.llm.mixing import (
    MixtureConfig,
    sampling_key,
    mix_corpus,
    plan_mix,
    compute_source_targets,
)
from voxcohort.llm.queries import source_mix
from voxcohort.llm.tables import MAX_BROADCAST_BYTES

SCHEMA = "doc_id bigint, text string, source string, liking double"


def reference_mixing_targets(sizes, weights, total, max_epochs):
    targets, uncapped = {}, [source for source in sizes if weights[source]]
    while uncapped:
        scale = (total * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if scale * weights[name] > max_epochs * sizes[name]
        }
        targets |= capped or {source: scale * weights[source] for source in uncapped}
        uncapped = [source for source in uncapped if source not in targets]
    return [
        (source, size, float(targets.get(source, 0))) for source, size in sizes.items()
    ]


@pytest.mark.parametrize("total", [0.3, 1.5, 5.0])
def test_excess_over_cap_is_redistributed_by_weight(spark, total):
    sizes = {"B": 10, "a": 4000, "b": 0, "c": 700, "é": 1500, None: 90}
    sources_df = table(spark, "source string, source_size bigint", *sizes.items())
    cycled_weights = dict(zip(sizes, [3, 1, 2, 3, 1, 2], strict=True))
    assert_rows(
        compute_source_targets(sources_df, MixtureConfig((3, 1, 2), total)),
        reference_mixing_targets(sizes, cycled_weights, total, 2),
    )
    named_weights = {None: 5, "a": 1, "c": 0, "absent": 9}
    assert_rows(
        compute_source_targets(sources_df, MixtureConfig(named_weights, total, 3)),
        reference_mixing_targets(sizes, Counter(named_weights), total, 3),
    )


def test_samples_fixed_number_of_documents_with_lowest_odds_ratio(spark, any_size):
    docs = table(
        spark, SCHEMA, *[(i, "two words", "only", i % 5 / 4) for i in range(200)]
    )
    draws = dict(
        docs.select("doc_id", deterministic_uniform(42, sampling_key())).collect()
    )
    inclusion_probs = {i: 0.3 + 0.3 * (i % 5 / 4 - 0.5) for i in draws}
    ranked = sorted(
        draws,
        key=lambda i: draws[i]
        / (1 - draws[i])
        / (inclusion_probs[i] / (1 - inclusion_probs[i])),
    )
    plan = plan_mix(docs, MixtureConfig([1], total=1.3, preference=col("liking")))
    assert_rows(
        plan.select("doc_id", "copies"),
        [(i, 1 + (rank < 60)) for rank, i in enumerate(ranked)],
    )


def test_stratum_sample_sizes_are_independent_of_seed(spark):
    lengths = [2] * 50 + [8, 9, 10, 11] * 5 + [70, 90] * 5 + [5000]
    docs = table(
        spark,
        SCHEMA,
        *[(i, "w " * length, "only", 0.5) for i, length in enumerate(lengths)]
    )
    plans = [
        plan_mix(
            docs, MixtureConfig([1], 0.4, preference=col("liking"), seed=seed)
        ).collect()
        for seed in (1, 2)
    ]
    for plan in plans:
        assert Counter((row.size**2).bit_length() for row in plan if row.copies) == {
            3: 20,
            7: 8,
            13: 4,
        }
    assert set(plans[0]) != set(plans[1])


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = table(
        spark, SCHEMA, *[(i, "word", "only", [None, 1.0][i % 2]) for i in range(8000)]
    )
    sample_counts = Counter(
        row.liking
        for row in mix_corpus(
            docs, MixtureConfig([1], total=0.5, preference=col("liking"))
        ).collect()
    )
    assert sample_counts.total() == 4000
    assert sample_counts[1.0] / 4000 == pytest.approx(0.75, abs=0.02)


def test_word_counts_approximate_targets_regardless_of_length_skew_and_partitioning(
    spark, any_size
):
    rng = random.Random(5)
    docs = table(
        spark,
        SCHEMA,
        *[(i, "w " * int(rng.paretovariate(1)), "aabc"[i % 4], 0.0) for i in range(160)]
    )
    rows = plan_mix(docs, MixtureConfig([2, 1, 1], total=1.2)).collect()
    for source in "abc":
        source_rows = [row for row in rows if row.source == source]
        target = source_rows[0].target
        max_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= target / 100 + max_size / 2
        )
    assert_rows(
        plan_mix(docs.repartition(7), MixtureConfig([2, 1, 1], total=1.2)), rows
    )


def test_mix_matches_planned_copy_counts(spark, any_size):
    preferences = [None, math.nan, -1.0, 0.4, 7.0]
    rows = [
        (i % 40 or None, "w " * (i % 7), [None, "a", "b"][i % 3], preferences[i % 5])
        for i in range(120)
    ]
    docs = table(spark, SCHEMA, *rows, *rows[:30])
    mixture = MixtureConfig([3, 1, 2], total=1.1, preference=col("liking"))
    plan = plan_mix(docs, mixture).collect()
    assert {row.copies for row in plan} == {0, 1, 2}
    planned_counts = Counter(
        (row.doc_id, "w " * row.size, row.source)
        for row in plan
        for _ in range(row.copies)
    )
    assert (
        Counter(row[:3] for row in mix_corpus(docs, mixture).collect())
        == planned_counts
    )


def test_avoids_shuffling_texts_when_only_sources_fit_broadcast_limit(spark, capsys):
    docs = table(
        spark, SCHEMA, *[(i, "two words", "ab"[i % 2], 0.0) for i in range(400)]
    )
    with limits(spark, {MAX_BROADCAST_BYTES: 2000}):
        mixed_df = mix_corpus(docs, MixtureConfig([1], total=1.5))
    mixed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert mixed_df.count() == 600


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = ["a\vb\fc\rd", " a\u00a0b\u2003c\x1cd\x85e ", "\n"]
    docs = table(
        spark, SCHEMA, *[(i, text, "only", 0.0) for i, text in enumerate(texts)]
    )
    assert_rows(
        plan_mix(docs, MixtureConfig([1])).select("doc_id", "size"),
        [(0, 4), (1, 1), (2, 0)],
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mixture = MixtureConfig({"a": 1, "b": 1}, total=3)
    copies = [0 if source is None else 2 for _, _, source, *_ in EDGE_CASE_ROWS]
    expected = [
        (row[0], len(split_ascii_words(row[1])), count)
        for row, count in zip(EDGE_CASE_ROWS, copies, strict=True)
    ]
    assert_rows(
        plan_mix(odd_docs, mixture).select("doc_id", "size", "copies"), expected
    )
    assert_rows(
        mix_corpus(odd_docs, mixture),
        [row for row in EDGE_CASE_ROWS if row[2] is not None] * 2,
    )
    assert mix_corpus(no_docs, mixture).collect() == []


def test_report_meets_target_for_each_source(spark, study_folder):
    plan = source_mix(spark, study_folder)
    for row in (
        plan.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"), F.max("copies"))
        .collect()
    ):
        _, target, sampled_words, max_size, max_copies = row
        assert abs(sampled_words - target) <= target / 100 + max_size / 2
        assert max_copies <= 2
