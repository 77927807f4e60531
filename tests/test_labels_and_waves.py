"""Tests for deriving labels from flags and scores, and for computing changes between waves."""

from tests.support import INF, NAN, assert_rows, table
from voxcohort.operators import labels, waves
from voxcohort.operators.features import FeatureTable
from voxcohort.study import BASELINE, CHANGE_GROUPS, FOLLOWUP


def column(df, name):
    return [row[name] for row in df.collect()]


def scores(spark, *values):
    return table(spark, "score double", *[(value,) for value in values])


def test_combine_flags_is_positive_only_when_any_flag_equals_one(spark):
    df = table(
        spark, "a int, b int", (1, 0), (0, 1), (0, 0), (None, 1), (None, None), (2, 0)
    )
    assert column(labels.combine_flags(df, {"any": ["a", "b"]}), "any") == [
        1,
        1,
        0,
        1,
        0,
        0,
    ]


def test_borderline_maps_to_positive_and_invalid_codes_to_null(spark):
    df = table(spark, "flag int", (0,), (1,), (2,), (9,), (None,))
    assert column(labels.merge_borderline(df, ["flag"]), "flag") == [
        0,
        1,
        1,
        None,
        None,
    ]


def test_median_split_uses_strict_inequality(spark, either_way):
    df = scores(spark, 1, 2, 2, 5, None, NAN, INF)
    assert column(labels.median_split(df, ["score"]), "score_binary") == [
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ]


def test_median_split_optionally_preserves_nulls(spark):
    assert column(
        labels.median_split(scores(spark, 1, 3, None), ["score"], keep_nulls=True),
        "score_binary",
    ) == [0, 1, None]
    assert column(
        labels.median_split(scores(spark, None), ["score"]), "score_binary"
    ) == [0]


def test_tails_are_labelled_and_lower_tail_takes_precedence(spark):
    assert column(
        labels.add_tail_labels(scores(spark, 1, 2, 4, 10, None), {"score": "g"}), "g"
    ) == [0, None, None, 1, None]
    assert column(
        labels.add_tail_labels(scores(spark, 3, 3, 3), {"score": "g"}), "g"
    ) == [0, 0, 0]


def test_prevalence_is_null_for_empty_table(spark):
    assert_rows(
        labels.label_prevalence(table(spark, "flag int"), ["flag"]),
        [("flag", 0, 0, 0, 0, None)],
    )


def make_wave_table(spark, wave, features, *rows):
    columns = [wave.questionnaire_prefix + score for score in CHANGE_GROUPS] + features
    wide_df = table(
        spark,
        ", ".join(["subject_id bigint", *[f"`{name}` double" for name in columns]]),
        *rows,
    )
    return FeatureTable.from_wide(wide_df, wave.features(wide_df.columns))


def test_wave_changes_match_features_by_name_and_exclude_duplicate_subjects(spark):
    zeros = (0, 0, 0, 0, 0, 0)
    baseline = make_wave_table(
        spark,
        BASELINE,
        ["baseline_b x", "baseline_a", "baseline_only"],
        (1, 2, NAN, 1, 10, 1, 0),
        *[(subject, *zeros) for subject in (2, 2, 3, 4, None)],
    )
    followup = make_wave_table(
        spark,
        FOLLOWUP,
        ["t1_a", "t1_later", "t1_b x"],
        (1, 5, 1, None, INF, 0, 14),
        *[(subject, *zeros) for subject in (2, 3, 3, 5, None)],
    )
    changes = waves.compute_wave_changes(baseline, followup)
    assert changes.wide().columns[-2:] == ["a_diff", "b x_diff"]
    assert_rows(changes.wide(), [(1, 3, None, None, None, 4)])
    assert_rows(waves.repeated_subjects(baseline.rows), [(2, 2)])
    assert_rows(
        waves.compute_wave_overlap(baseline, followup),
        [("subjects", 4, 4, 3, 1, 1), ("features", 3, 3, 2, 1, 1)],
    )
