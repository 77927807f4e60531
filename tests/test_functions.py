"""Tests for column expressions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import INF, NAN, table, tuples
from voxcohort.functions import names, numeric, vectors

X = "x"


def evaluate_expression(spark, expression, dtype, values):
    df = table(spark, f"x {dtype}", *[(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid_inputs = {
        "1,5": 1.5,
        " -2.25 ": -2.25,
        "+3": 3.0,
        "007": 7.0,
        "1,5e-3": 0.0015,
        "2E2": 200.0,
    }
    invalid_inputs = [
        "",
        None,
        "#NULL!",
        "N/A",
        "abc",
        "1d",
        "inf",
        "NaN",
        "0x1F",
        "1,2,3",
        ".5",
        "5.",
        "1 2",
        "１２",
        "1e999",
        "1\n",
    ]
    parsed = evaluate_expression(
        spark, numeric.parse_number(col(X)), "string", [*valid_inputs, *invalid_inputs]
    )
    assert parsed == [*valid_inputs.values(), *[None] * len(invalid_inputs)]


def test_non_finite_values_are_treated_as_null(spark):
    values = [1.0, None, NAN, INF, -INF]
    assert evaluate_expression(spark, numeric.finite(X), "double", values) == [
        1.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, numeric.is_finite(X), "double", values) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_to_ticks_truncates_and_bigint_cast_rejects_fractions(spark):
    assert evaluate_expression(
        spark, numeric.to_ticks(X, 1000), "double", [1.001, -0.0005, NAN, INF]
    ) == [1000, 0, None, None]
    assert evaluate_expression(
        spark, numeric.to_bigint_or_null(X), "double", [12.0, 12.5, 1e30, None]
    ) == [12, None, None, None]


def test_extract_subject_id_returns_first_match_with_at_least_five_digits(spark):
    paths = ["a/IB-00123_x.wav", "IB-12_IB-1234567.wav", "ib-12345.wav", "IB-1234.wav"]
    assert evaluate_expression(spark, names.extract_subject_id(X), "string", paths) == [
        "00123",
        "1234567",
        None,
        None,
    ]


def test_file_name_prevents_path_traversal(spark):
    assert evaluate_expression(
        spark, names.file_name("%s.wav", X), "string", ["../up", "T1"]
    ) == ["..%2Fup.wav", "T1.wav"]


def test_short_names_and_p_value_formatting(spark):
    features = ["t1_paa_zcr_mean", "t1_age", "age"]
    assert evaluate_expression(spark, names.short_name(col(X)), "string", features) == [
        "zcr_mean",
        "",
        "age",
    ]
    formatted = evaluate_expression(
        spark, names.format_p_value(X), "double", [0.0121, 0.04996, 0.05, None]
    )
    assert formatted == ["(p = 0.012) *", "(p = 0.050) *", "(p = 0.050)", "(p = NA)"]


def test_make_names_unique_resolves_case_insensitive_collisions():
    assert names.make_names_unique(["T1_a", "t1_a", "", "file"], taken=["File"]) == [
        "T1_a",
        "t1_a_",
        "_",
        "file_",
    ]


def test_vector_arithmetic_with_zero_and_incomplete_vectors(spark):
    df = table(
        spark,
        "a array<float>, b array<float>",
        ([3, 4, 0], [1, 2, 3]),
        ([0, 0, 0], [1, 2, 3]),
        ([2], [1, 2, 3]),
    )
    actual = tuples(
        df.select(
            vectors.norm("a", 3), vectors.dot("a", "b", 3), vectors.unit_vector("a")
        )
    )
    assert actual == [(5, 11, [0.6, 0.8, 0]), (0, 0, [0, 0, 0]), (None, None, [1])]


def test_get_map_values_follows_requested_key_order(spark):
    actual = evaluate_expression(
        spark,
        vectors.get_map_values(col(X), ["c", "a", "d"]),
        "map<string,int>",
        [{"a": 1, "b": 2, "c": 3}],
    )
    assert actual == [[3, 1, None]]


def test_with_count_below_matches_searchsorted(spark):
    edges = [1.0, 2.0, 2.0, 5.0, 9.0]
    values = [0.0, 1.0, 2.0, 2.5, 9.0, 10.0]
    df = table(
        spark, "cuts array<double>, x double", *[(edges, value) for value in values]
    )
    actual = vectors.with_count_below(df, "below", "cuts", len(edges), X).collect()
    assert [row.below for row in actual] == np.searchsorted(edges, values).tolist()


def test_erfc_and_digamma(spark):
    points = [0.0, 0.5, 3.0, 25.0]
    assert evaluate_expression(
        spark, numeric.erfc(col(X)), "double", points
    ) == pytest.approx(list(map(math.erfc, points)), 1e-11, 0)
    expected = [sum(1 / i for i in range(1, n)) - np.euler_gamma for n in (1, 2, 3, 50)]
    assert evaluate_expression(
        spark, numeric.digamma(col(X)), "int", [1, 2, 3, 50]
    ) == pytest.approx(expected, abs=1e-10)


def compute_exact_p_values(spark, test_cases):
    df = table(spark, "u bigint, m bigint, n bigint", *test_cases)
    return [
        row[0]
        for row in df.select(numeric.exact_rank_sum_p(*map(col, df.columns))).collect()
    ]


def test_exact_rank_sum_p_matches_brute_force_enumeration(spark):
    m, n = 5, 9
    all_u = np.array(
        [
            sum(ranks) - m * (m - 1) // 2
            for ranks in itertools.combinations(range(m + n), m)
        ]
    )
    expected = [min(1.0, 2 * (all_u <= u).mean()) for u in range(m * n // 2 + 1)]
    assert compute_exact_p_values(
        spark, [(u, m, n) for u in range(len(expected))]
    ) == pytest.approx(expected, rel=1e-12)


def test_exact_rank_sum_p_is_accurate_for_very_large_class(spark):
    n, u = 1_000_000_000, 400_000_000
    pairs_with_at_most_u = (u // 2 + 1) ** 2
    expected = [
        pytest.approx(2 * pairs_with_at_most_u / math.comb(n + 2, 2), rel=1e-12),
        1.0,
        None,
    ]
    assert (
        compute_exact_p_values(spark, [(u, 2, n), (4 * n, 8, n), (None, 8, n)])
        == expected
    )
