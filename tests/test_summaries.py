"""Tests for quantiles, functionals, histograms and outlier rules."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import INF, NAN, assert_rows, table
from voxcohort.operators import summaries
from voxcohort.operators.quantiles import approximate_quantiles, exact_quantiles

GROUP_COLS = ["name"]


def make_grouped_df(spark, **groups):
    names = np.repeat(list(groups), [len(values) for values in groups.values()])
    values = pa.array(
        [value for values in groups.values() for value in values], pa.float64()
    )
    return spark.createDataFrame(pa.table({"name": names, "value": values}))


@pytest.fixture(scope="module")
def distributions():
    rng = np.random.default_rng(0)
    return {
        "skewed": rng.lognormal(0, 3, 30_001),
        "tied": rng.integers(0, 4, 12_000).astype(float),
        "mostly_zero": np.append(np.zeros(11_000), rng.normal(size=900)),
        "few": np.array([1.0, 2, 4, 10, 11, 20]),
        "one": np.array([5.0]),
    }


def test_exact_quantiles_match_numpy(spark, either_way, distributions):
    probabilities = {
        "least": 0.0,
        "p05": 0.05,
        "median": 0.5,
        "p80": 0.8,
        "greatest": 1.0,
    }
    df = make_grouped_df(spark, **distributions).union(
        make_grouped_df(spark, few=[None, NAN, INF], none=[NAN])
    )
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())))
        for name, values in distributions.items()
    ]
    assert_rows(
        exact_quantiles(df, GROUP_COLS, probabilities), expected, tolerance=1e-12
    )


def test_approximate_quantiles_are_within_rank_error(spark, distributions):
    actual = approximate_quantiles(
        make_grouped_df(spark, **distributions), GROUP_COLS, [5, 50, 95]
    ).collect()
    assert len(actual) == 3 * len(distributions)
    for name, percent, n, quantile in actual:
        assert n == len(distributions[name])
        assert (distributions[name] < quantile).sum() <= (percent / 100 + 0.001) * n + 1
        assert (distributions[name] <= quantile).sum() >= (
            percent / 100 - 0.001
        ) * n - 1


def test_functionals_of_varying_and_constant_values(spark):
    df = make_grouped_df(
        spark, varying=[1, 2, 4, 10, NAN, None], constant=[0.1] * 7, missing=[INF]
    )
    expected = [
        ("varying", 4, 4.25, 3.491060, 1, 10, 0.848321, -0.929231),
        ("constant", 7, 0.1, 0, 0.1, 0.1, None, None),
    ]
    assert_rows(summaries.functionals(df, GROUP_COLS), expected, tolerance=1e-6)


def test_histogram_keeps_empty_bins_and_last_bin_is_right_inclusive(spark):
    bins = summaries.histogram(
        make_grouped_df(spark, spread=[0, 1, 3, 3, NAN], constant=[2, 2]),
        GROUP_COLS,
        bins=3,
    )
    spread_bins = [
        ("spread", 1, 0, 1, 1),
        ("spread", 2, 1, 2, 1),
        ("spread", 3, 2, 3, 2),
    ]
    constant_bins = [
        ("constant", i + 1, 1.5 + i / 3, 1.5 + (i + 1) / 3, n)
        for i, n in enumerate([0, 2, 0])
    ]
    assert_rows(bins, spread_bins + constant_bins)


def test_iqr_bounds_are_inclusive(spark, either_way):
    trimmed_df = summaries.trim_by_iqr(
        make_grouped_df(spark, a=[-1, 2, 3, 4, 7.5, None]), GROUP_COLS
    )
    assert_rows(
        summaries.build_trim_report(trimmed_df, GROUP_COLS),
        [("a", 5, 4, -1, 7, -1, 4, 2)],
    )


def test_cap_applies_only_to_groups_with_a_retained_value_above_it(spark):
    df = make_grouped_df(spark, at=[1, 5, 10], above=[1, 5, 10, 11])
    retained_df = (
        summaries.trim_by_quantiles(df, GROUP_COLS, low=0.0, high=1.0, cap=10)
        .where(col("kept"))
        .select("name", "value")
    )
    assert_rows(
        retained_df, [("at", 1), ("at", 5), ("at", 10), ("above", 1), ("above", 5)]
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    stats_df = summaries.box_stats(
        make_grouped_df(spark, usual=[1, 2, 3, 4, 100], lopsided=[0, 0, 0, 100]),
        GROUP_COLS,
    )
    assert_rows(
        stats_df, [("usual", 5, 2, 3, 4, 1, 4, 1), ("lopsided", 4, 0, 0, 25, 0, 25, 1)]
    )


def test_value_counts_include_nulls(spark):
    df = table(spark, "name string, value int", ("a", 1), ("a", 1), ("a", None))
    assert_rows(summaries.value_counts(df, GROUP_COLS), [("a", 1, 2), ("a", None, 1)])
