"""End-to-end tests for the change studies on two small synthetic waves."""

import numpy as np
import pytest

from tests.support import table
from voxcohort.queries import model_searches
from voxcohort.study import BASELINE, CHANGE_GROUPS, FOLLOWUP

N_SUBJECTS = 300
FEATURES = ["energy", "jitter", "pitch", "shimmer", "tempo"]


@pytest.fixture(scope="module")
def waves_folder(spark, tmp_path_factory):
    """Write two waves where each score's delta tracks one feature's delta and raw values carry almost no signal."""
    folder = tmp_path_factory.mktemp("waves")
    rng = np.random.default_rng(5)
    feature_deltas = rng.normal(size=(N_SUBJECTS, len(FEATURES)))
    score_deltas = feature_deltas[:, : len(CHANGE_GROUPS)] + 0.2 * rng.normal(
        size=(N_SUBJECTS, len(CHANGE_GROUPS))
    )
    before = 100 * rng.normal(size=(N_SUBJECTS, len(CHANGE_GROUPS) + len(FEATURES)))
    after = before + np.hstack([score_deltas, feature_deltas])
    duplicate_id = N_SUBJECTS
    for name, wave, values, unmatched_id in (
        ("baseline", BASELINE, before, -1),
        ("followup", FOLLOWUP, after, -2),
    ):
        columns = [wave.questionnaire_prefix + score for score in CHANGE_GROUPS]
        columns += [wave.feature_prefix + feature for feature in FEATURES]
        subjects = list(enumerate(values.tolist()))
        subjects += [
            (subject, values[0].tolist())
            for subject in (duplicate_id, duplicate_id, unmatched_id, None)
        ]
        schema = ", ".join(
            [
                "row_id bigint",
                "subject_id bigint",
                *[f"{column} double" for column in columns],
            ]
        )
        rows = [
            (row_id, subject, *row_values)
            for row_id, (subject, row_values) in enumerate(subjects)
        ]
        table(spark, schema, *rows).write.parquet(f"{folder}/{name}_wave.parquet")
    return str(folder)


def collect_validated_rows(report):
    """Run the checks common to all model types and return the report rows in ``CHANGE_GROUPS`` order."""
    rows_by_target = {row.target: row for row in report.collect()}
    assert set(rows_by_target) == set(CHANGE_GROUPS.values())
    for row in rows_by_target.values():
        assert row.error is None
        assert row.n_train + row.n_test == 2 * N_SUBJECTS // 5
        assert (row.tp + row.fn, row.tp + row.fn + row.tn + row.fp) == (
            row.test_positives,
            row.n_test,
        )
        assert row.balanced_accuracy > 0.85
    return [rows_by_target[target] for target in CHANGE_GROUPS.values()]


def test_logistic_models_predict_extreme_changes_of_held_out_subjects(
    spark, waves_folder
):
    collect_validated_rows(model_searches.change_study_logistic(spark, waves_folder))


def test_boosted_trees_give_highest_importance_to_correlated_feature(
    spark, waves_folder
):
    rows = collect_validated_rows(
        model_searches.change_study_boosted(spark, waves_folder)
    )
    names = [f"{feature}_diff" for feature in FEATURES]
    assert [row.selected for row in rows] == [names] * len(rows)
    assert [names[np.argmax(row.importances)] for row in rows] == names[: len(rows)]
