"""Validate the modelling reports on the stored cohort against NumPy references and expected accuracy."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows, tuples
from tests.test_models import fit_reference_logistic
from tests.test_speakers import reference_agglomerative_clustering
from voxcohort.operators.diarization import LinkageConfig
from voxcohort.queries import discover_reports
from voxcohort.study import BASELINE, FOLLOWUP

TARGET = "t1_ysr_93_98_ip"


@pytest.fixture(scope="module")
def report(spark, study_folder):
    return lambda name, scale="sf0.01": discover_reports()[name](
        spark, study_folder.replace("sf0.01", scale)
    )


@pytest.fixture(scope="module")
def cases(study_folder):
    """Provide a getter for complete feature rows by ``row_id``; given a target, it returns its cases and labels."""
    wave = (
        pd.read_parquet(f"{study_folder}/followup_wave.parquet")
        .set_index("row_id")
        .sort_index()
    )
    feature_cols = list(FOLLOWUP.features(wave.columns))
    complete_rows = wave[np.isfinite(wave[feature_cols]).all(axis=1)]

    def get_features_and_labels(target=None):
        rows = (
            complete_rows[complete_rows[target].isin([0, 1, 2])]
            if target
            else complete_rows
        )
        return rows[feature_cols], (rows[target] > 0).to_numpy(int) if target else None

    return get_features_and_labels


def area(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def fit_balanced_logistic(features, labels):
    return fit_reference_logistic(
        features, labels, len(labels) / 2 / np.bincount(labels)[labels]
    )


@pytest.mark.parametrize(
    ("name", "scale", "metric", "floor"),
    [
        ("select_and_test_baseline", "sf0.01", "balanced_accuracy", 0.58),
        ("select_and_test_followup", "sf0.01", "balanced_accuracy", 0.58),
        ("select_and_test_clinical", "sf0.01", "balanced_accuracy", 0.58),
        ("cv_tuned_grid", "sf0.01", "balanced_accuracy_mean", 0.58),
        ("cross_validate_grid", "sf0.01", "roc_auc_mean", 0.62),
        ("holdout_grid_undersampled", "sf0.01", "roc_auc", 0.62),
        ("boosted_holdout", "sf0.01", "roc_auc", 0.62),
        ("boosted_k_search", "sf0.01", "balanced_accuracy", 0.58),
        ("boosted_smote_search", "sf0.01", "balanced_accuracy", 0.58),
        ("change_study_logistic", "sf0.1", "balanced_accuracy", 0.58),
        ("change_study_boosted", "sf0.1", "balanced_accuracy", 0.58),
    ],
)
def test_model_search_exceeds_minimum_score_on_held_out_cases(
    report, name, scale, metric, floor
):
    results = report(name, scale).toPandas()
    assert results["error"].dropna().tolist() == []
    assert results[metric].mean() > floor


def test_cross_validated_change_study_has_consistent_metrics_and_one_best_model_per_target(
    report,
):
    results = report("change_study_cross_validated", "sf0.1").toPandas()
    assert len(results) == 27 and results["roc_auc_mean"].mean(skipna=False) > 0.65
    assert results.eval("5 * (tp_mean + fn_mean)").tolist() == pytest.approx(
        results["n_positives"].tolist()
    )
    assert results["recall_mean"].tolist() == pytest.approx(
        results.eval("5 * tp_mean / n_positives").tolist(), abs=1e-3
    )
    assert np.allclose(
        results["accuracy_mean"],
        results.eval("5 * (tp_mean + tn_mean) / n_cases"),
        atol=1e-3,
    )
    assert sorted(results.index[results["best"]]) == sorted(
        results.groupby("target")["pr_auc_mean"].idxmax()
    )


def make_unshuffled_folds(features, labels):
    """Return each fold's test mask and all features scaled with that fold's training statistics."""
    folds = np.zeros(len(labels), int)
    round_robin_folds = iter(np.arange(len(labels)) % 5)
    for label in (labels[0], 1 - labels[0]):
        folds[labels == label] = sorted(
            next(round_robin_folds) for _ in range((labels == label).sum())
        )
    return [
        (folds == fold, robust_scale(features[folds != fold], features))
        for fold in range(5)
    ]


def robust_scale(train_features, features):
    return (features - train_features.median()) / (
        train_features.quantile(0.75) - train_features.quantile(0.25)
    ).replace(0, 1)


def test_custom_pipeline_steps_match_numpy_reference(report, cases):
    results = (
        report("cross_validate_own_steps").toPandas().set_index(["target", "fold"])
    )
    features, labels = cases(TARGET)
    assert len(results) == 55
    for fold, (test_mask, scaled_features) in enumerate(
        make_unshuffled_folds(features, labels)
    ):
        train_features = scaled_features[~test_mask].loc[
            :, features[~test_mask].nunique() > 1
        ]
        top_features = (
            train_features.corrwith(pd.Series(labels[~test_mask], train_features.index))
            .abs()
            .nlargest(100)
            .index
        )
        selected = [name for name in features if name in top_features]
        class_counts = np.bincount(labels[~test_mask])
        repeat_counts = (class_counts.max() // class_counts)[labels[~test_mask]]
        intercept, *weights = fit_reference_logistic(
            train_features[selected].to_numpy(), labels[~test_mask], repeat_counts
        )
        brier = np.mean(
            (
                labels[test_mask]
                - 1
                / (
                    1
                    + np.exp(
                        -intercept - scaled_features[test_mask][selected] @ weights
                    )
                )
            )
            ** 2
        )
        actual = results.loc[TARGET, fold]
        assert (actual["n_fitted"], actual["n_scored"], list(actual["selected"])) == (
            repeat_counts.sum(),
            test_mask.sum(),
            selected,
        )
        assert actual["brier"] == pytest.approx(brier, abs=1e-6)


def test_next_wave_scores_match_reference_models_trained_on_baseline(
    report, cases, study_folder
):
    scores = (
        report("score_next_wave")
        .toPandas()
        .set_index(["target", "model", "row_id"])
        .sort_index()["score"]
    )
    followup = cases()[0].rename(columns=lambda name: name.removeprefix("t1_"))
    wave = pd.read_parquet(f"{study_folder}/baseline_wave.parquet")
    wave = wave[np.isfinite(wave[BASELINE.features(wave.columns)]).all(axis=1)]
    train_features = wave.rename(
        columns=lambda name: (
            name.removeprefix("baseline_") if "baseline_" in name else ""
        )
    )
    train_features = train_features[
        followup.columns.intersection(train_features.columns)
    ]
    labels = ((wave["ysr_93_ip"] == 1) | (wave["ysr_98_ip"] == 1)).to_numpy(int)
    scaled_baseline, scaled_followup = (
        robust_scale(train_features, df[train_features.columns]).to_numpy()
        for df in (train_features, followup)
    )
    components = np.linalg.svd(
        scaled_baseline - scaled_baseline.mean(axis=0), full_matrices=False
    )[2][:50].T
    assert len(scores) == 44 * len(followup)
    for name, projection in (
        ("No FS - Balanced", np.eye(len(components))),
        ("PCA - Balanced", components),
    ):
        intercept, *weights = fit_balanced_logistic(
            scaled_baseline @ projection, labels
        )
        expected = np.exp(
            -np.logaddexp(0, -intercept - scaled_followup @ projection @ weights)
        )
        assert scores["ysr_93_98_ip", name].tolist() == pytest.approx(
            expected, abs=1e-4
        )
    for name in scores.index.unique("model"):
        cases_by_target = {
            target[3:]: cases(target) for target in FOLLOWUP.clinical_targets
        }
        assert (
            np.mean(
                [
                    area(scores[target, name][rows.index], y_true)
                    for target, (rows, y_true) in cases_by_target.items()
                ]
            )
            > 0.65
        )


def test_second_opinion_flags_disagreements_between_two_accurate_models(report, cases):
    results, (features, labels) = report(
        "internalising_second_opinion"
    ).toPandas().set_index("row_id"), cases(TARGET)
    assert sorted(results.index) == cases()[0].index.tolist()
    assert (
        results["disagree"].tolist()
        == results.eval("(components_score > 0.5) != (trees_score > 0.5)").tolist()
    )
    assert (
        min(
            area(results[name][features.index], labels)
            for name in ("components_score", "trees_score")
        )
        > 0.65
    )


def test_publishes_best_saved_models_and_scores_every_complete_row(
    report, cases, study_folder
):
    predictions = report("publish_winners").toPandas()
    saved_results = pd.read_parquet(f"{study_folder}/model_results.parquet")
    ranked = saved_results[np.isfinite(saved_results["f1_mean"])].sort_values(
        ["f1_mean", "run_id", "model_name"], ascending=[0, 1, 1]
    )
    best_models = ranked.drop_duplicates("target_name")[
        ["target_name", "run_id", "model_name"]
    ]
    row_counts = predictions.groupby(["target", "run_id", "model"]).size()
    assert row_counts.to_dict() == dict.fromkeys(
        best_models.itertuples(index=False, name=None), len(cases()[0])
    )
    assert (
        np.mean(
            [
                area(group["score"], group["label"])
                for _, group in predictions.dropna().groupby("target")
            ]
        )
        > 0.75
    )


def test_unshuffled_auc_matches_reference_models_on_contiguous_folds(report, cases):
    results = (
        report("clinical_auc_unshuffled").toPandas().set_index(["target", "model"])
    )
    assert len(results) == 99 and results["roc_auc_mean"].mean(skipna=False) > 0.68
    (features, labels), actual = cases(TARGET), results.loc[TARGET, "No FS - Balanced"]
    for fold, (test_mask, scaled_features) in enumerate(
        make_unshuffled_folds(features, labels)
    ):
        feature_matrix = scaled_features.to_numpy()
        margins = (
            feature_matrix[test_mask]
            @ fit_balanced_logistic(feature_matrix[~test_mask], labels[~test_mask])[1:]
        )
        assert (actual["fold_cases"][fold], actual["fold_positives"][fold]) == (
            test_mask.sum(),
            labels[test_mask].sum(),
        )
        assert actual["fold_auc"][fold] == pytest.approx(
            area(margins, labels[test_mask])
        )


def test_approximate_quantiles_are_within_rank_error_tolerance(report, study_folder):
    waves = pd.concat(
        [
            pd.read_parquet(f"{study_folder}/{name}_wave.parquet")
            for name in ("baseline", "followup")
        ]
    )
    rows = report("feature_quantiles_approx").collect()
    assert len(rows) == 240 * 7
    for feature, percent, n, quantile in rows:
        values = waves[feature].to_numpy()[np.isfinite(waves[feature].to_numpy())]
        assert n == len(values)
        rank_tolerance = 1 + 0.001 * n
        assert (
            (values < quantile).sum() - rank_tolerance
            <= percent / 100 * n
            <= (values <= quantile).sum() + rank_tolerance
        )


def test_approximate_auc_bounds_contain_exact_auc(report, study_folder):
    scores = pd.read_parquet(f"{study_folder}/model_scores.parquet")
    groups = scores[
        scores["truth"].isin([0, 1]) & np.isfinite(scores["score"])
    ].groupby(["target_name", "model_name"])
    rows = report("roc_auc_approx").collect()
    assert len(rows) == len(groups)
    for row in (row for row in rows if row.n_positives and row.n_negatives):
        group = groups.get_group((row.target, row.model))
        assert (
            row.auc_low - 1e-12
            <= area(group["score"], group["truth"])
            <= row.auc_high + 1e-12
            <= row.auc_low + 0.01
        )


def test_feature_confirmation_and_screening_summary_are_consistent_with_rank_tests(
    report,
):
    p_values = {
        (row.target, row.feature): row.p_value for row in report("rank_tests").collect()
    }
    confirmed = report("confirm_top_features").collect()
    expected = [p_values.get((row.target, row.feature)) for row in confirmed]
    assert [row.p_value for row in confirmed] == pytest.approx(expected)
    assert any(row.significant for row in confirmed)
    significant = [row.significant for row in report("screen_features").collect()]
    assert_rows(
        report("screening_summary"),
        [(len(significant), sum(significant), 100 * np.mean(significant))],
    )


def test_segment_diarization_matches_reference_clustering(report, study_folder):
    join_keys = ["rec_id", "start_s", "end_s"]
    embeddings = pd.read_parquet(
        f"{study_folder}/voice_segments.parquet"
    ).drop_duplicates(join_keys)
    diarized = (
        report("diarize_segments")
        .toPandas()
        .merge(embeddings, on=join_keys)
        .sort_values("segment_no")
    )
    short_recordings = [
        segments
        for _, segments in diarized.groupby("rec_id")
        if 1 < len(segments) <= 60
    ]
    assert len(short_recordings) > 10
    for segments in short_recordings:
        assert segments["speaker"].tolist() == reference_agglomerative_clustering(
            np.vstack(segments["embedding"]).astype(float), LinkageConfig()
        )
    exact, approximate = (
        set(tuples(report(f"diarize_segments{suffix}", "sf0.1")))
        for suffix in ("", "_approx")
    )
    assert len(exact) == len(approximate) and len(exact & approximate) > 0.99 * len(
        exact
    )
