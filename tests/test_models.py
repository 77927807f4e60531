"""Classifiers and experiments: optimality, held-out accuracy, leakage and failure handling."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import avg, col

from tests.support import NAN, assert_rows, cohort, limits, table, tuples
from voxcohort.learning import logistic
from voxcohort.learning.models import (
    BALANCED_LOGISTIC,
    ELASTIC_NET,
    GRIDS,
    LASSO,
    BoostedTrees,
    Logistic,
    Model,
    FeatureReducer,
)
from voxcohort.learning.newton import NewtonOptimiser, propose_step
from voxcohort.learning.scoring import inapplicable_models, score_cohort
from voxcohort.learning.sets import ALL_CASES, HOLDOUT, CaseBlock, TrainingDesign
from voxcohort.operators.metrics import ARGMAX_POLICY
from voxcohort.plans import experiments
from voxcohort.plans.experiments import Experiment
from voxcohort.queries import model_searches
from voxcohort.runtime import CELLS_PER_TASK

ROW_PARALLEL_LIMITS = {CELLS_PER_TASK: 1000}


@pytest.fixture(scope="module")
def study():
    """Return labels and eight features: ``x00`` is constant, ``x02`` raises the odds and ``x05`` lowers them."""
    rng = np.random.default_rng(11)
    noise = rng.normal(size=(300, 8))
    labels = (2.5 * noise[:, 2] - 2 * noise[:, 5] + rng.logistic(size=300) > 2).astype(
        int
    )
    return noise * [0, 1, 1e5, 1, 1, 1e-3, 1, 1] + 4, labels


def scaled(features):
    q1, median, q3 = np.percentile(features[:, 1:], [25, 50, 75], axis=0)
    return (features[:, 1:] - median) / (q3 - q1)


def coefficients(terms_df):
    intercept, *weights = [
        value for _, value in sorted(tuples(terms_df.select("term", "coefficient")))
    ]
    return intercept, np.array(weights)


def test_logistic_regression_matches_mllib_and_scores_cohort(spark, study, tmp_path):
    features, labels = study
    subjects = cohort(spark, features, y=labels, one_class=0 * labels)
    terms_df = experiments.fit_final_models(
        subjects, ["y", "one_class"], Model("m", BALANCED_LOGISTIC), str(tmp_path)
    )
    intercept, weights = coefficients(terms_df)
    rows = zip(
        labels.tolist(),
        150 / np.bincount(labels)[labels],
        scaled(features).tolist(),
        strict=True,
    )
    train_df = table(spark, "label int, w double, x array<double>", *rows).withColumn(
        "features", array_to_vector("x")
    )
    mllib = LogisticRegression(
        weightCol="w", regParam=1 / 300, standardization=False, tol=1e-12
    ).fit(train_df)
    assert [intercept, *weights] == pytest.approx(
        [mllib.intercept, *mllib.coefficients], abs=1e-4
    )
    margins = scaled(features) @ weights + intercept
    expected = [
        ("y", "m", i, 1 / (1 + np.exp(-z)), int(z > 0)) for i, z in enumerate(margins)
    ]
    assert_rows(score_cohort(terms_df, subjects), expected, tolerance=1e-12)


@pytest.mark.parametrize(
    "classifier", [ELASTIC_NET, LASSO, replace(LASSO, strengths=(0.03,))]
)
def test_sparse_fits_satisfy_kkt_conditions(spark, study, tmp_path, classifier):
    features, labels = study
    terms_df = experiments.fit_final_models(
        cohort(spark, features, y=labels), ["y"], Model("m", classifier), str(tmp_path)
    )
    (intercept, weights), row, l1_ratio = (
        coefficients(terms_df),
        terms_df.first(),
        classifier.l1_ratio,
    )
    residuals = (
        150
        / np.bincount(labels)[labels]
        * (1 / (1 + np.exp(-scaled(features) @ weights - intercept)) - labels)
    )
    grad = residuals @ scaled(features) + (1 - l1_ratio) * weights / row.c
    expected = np.where(
        weights,
        -np.sign(weights) * l1_ratio / row.c,
        np.clip(grad, -l1_ratio / row.c, l1_ratio / row.c),
    )
    assert [residuals.sum(), *grad] == pytest.approx([0, *expected], abs=1e-3)
    assert row.c in classifier.strengths
    assert (
        row.cv_score > 0.75
        if len(classifier.strengths) > 1
        else np.flatnonzero(weights).tolist() == [1, 4]
    )


def fit_reference_logistic(features, labels, weights, c=1.0):
    """Fit an L2-penalised logistic regression with full Newton steps and return the intercept and coefficients."""
    design = np.insert(features, 0, 1, axis=1)
    penalty = np.append(0, np.ones(features.shape[1])) / c
    solution = np.zeros(len(penalty))
    signs = 1 - 2 * labels
    for _ in range(200):
        error_prob = np.exp(-np.logaddexp(0, -signs * (design @ solution)))
        hessian = design.T * (
            weights * error_prob * (1 - error_prob)
        ) @ design + np.diag(penalty)
        scale = np.diag(hessian) ** -0.5
        gradient = design.T @ (weights * signs * error_prob) + penalty * solution
        solution -= scale * np.linalg.solve(
            hessian * np.outer(scale, scale), scale * gradient
        )
    return solution


@pytest.mark.parametrize("outlier", [1e12, 1e20, -1e20])
def test_fit_converges_with_extreme_outlier(spark, study, tmp_path, outlier):
    features, labels = study[0].copy(), study[1]
    features[labels.argmax(), 2] = 1e5 * outlier
    terms_df = experiments.fit_final_models(
        cohort(spark, features, y=labels),
        ["y"],
        Model("m", BALANCED_LOGISTIC),
        str(tmp_path),
    )
    intercept, weights = coefficients(terms_df)
    expected = fit_reference_logistic(
        scaled(features), labels, 150 / np.bincount(labels)[labels]
    )
    assert [intercept, *weights] == pytest.approx(expected, abs=1e-5)


def test_selected_regularisation_and_cv_score_match_reference_grid_search(spark, study):
    features, labels = study
    model = Model("m", replace(LASSO, l1_ratio=0.0))
    experiment = Experiment(
        cohort(spark, features, y=labels),
        ["y"],
        [model],
        TrainingDesign(0, folds=0, refits=(ALL_CASES,)),
    )
    ((_, result),) = experiment.train([ALL_CASES]).fitted
    folds = (
        CaseBlock.of(experiment.data.cases.toArrow().sort_by("row_id")).places[:, 0] % 5
    )
    points = scaled(features)
    weights = 150 / np.bincount(labels)[labels]

    def compute_auc(c, is_val):
        margins = (
            points
            @ fit_reference_logistic(
                points[~is_val], labels[~is_val], weights[~is_val], c
            )[1:]
        )
        return (
            margins[is_val & (labels == 1), None] > margins[is_val & (labels == 0)]
        ).mean()

    mean_aucs = np.round(
        [
            np.mean([compute_auc(c, folds == fold) for fold in range(5)])
            for c in LASSO.strengths
        ],
        12,
    )
    assert (result.c, result.cv_score) == pytest.approx(
        (LASSO.strengths[mean_aucs.argmax()], mean_aucs.max())
    )


def test_unconverged_fit_reports_error_and_retains_rows(spark, study, tmp_path):
    subjects = cohort(spark, study[0], y=study[1])
    model = Model("m", replace(BALANCED_LOGISTIC, max_steps=3))
    terms_df = experiments.fit_final_models(subjects, ["y"], model, str(tmp_path))
    assert_rows(
        terms_df.select("coefficient", "error"),
        [(None, "the fit failed: it didn't converge in 3 steps")] * 8,
    )
    assert inapplicable_models(terms_df, subjects).count() == 1


@pytest.mark.parametrize("gram_entries", [10**6, 0], ids=["Newton", "quasi-Newton"])
def test_distributed_training_matches_single_task_training(
    spark, study, monkeypatch, gram_entries
):
    monkeypatch.setattr(logistic, "_GRAM_ENTRIES", gram_entries)
    features, labels = study
    models = [
        Model(
            "oversampled",
            Logistic(),
            FeatureReducer("components", 4),
            smote_neighbours=3,
        ),
        Model(
            "by precision",
            replace(ELASTIC_NET, strengths=(1e-4, 0.1)),
            FeatureReducer("best", 3),
        ),
        Model(
            "by area",
            replace(LASSO, strengths=(1e-4, 0.1)),
            FeatureReducer("best", 3),
            smote_neighbours=5,
        ),
    ]

    def train():
        return Experiment(
            cohort(spark, features, y=labels), ["y"], models, TrainingDesign(folds=0)
        ).train([HOLDOUT])

    single_task = train()
    with limits(spark, ROW_PARALLEL_LIMITS):
        distributed = train()
        assert_rows(distributed.scores, tuples(single_task.scores), tolerance=1e-6)
    for (_, expected), (_, actual) in zip(
        single_task.fitted, distributed.fitted, strict=True
    ):
        assert [actual.c, actual.cv_score, *actual.weights] == pytest.approx(
            [expected.c, expected.cv_score, *expected.weights], abs=1e-6
        )


def test_newton_matches_quasi_newton_in_under_half_the_passes(spark):
    rng = np.random.default_rng(15)
    features = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 20)) + 0.3 * rng.normal(
        size=(300, 20)
    )
    subjects = cohort(
        spark,
        features,
        y=(features[:, 0] - features[:, 7] + rng.logistic(size=300) > 1).astype(int),
    )
    experiment = Experiment(
        subjects,
        ["y"],
        [Model("m", LASSO)],
        TrainingDesign(0, folds=0, refits=(ALL_CASES,)),
    )
    block = CaseBlock.of(experiment.data.cases.toArrow())

    def spy_on_passes(dataset_cls):
        return mock.patch.object(
            dataset_cls, "total", autospec=True, side_effect=dataset_cls.total
        )

    with limits(spark, ROW_PARALLEL_LIMITS), spy_on_passes(
        logistic.CasesInCluster
    ) as newton_passes:
        ((fit, second_order),) = experiment.train([ALL_CASES]).fitted
    with spy_on_passes(logistic.LocalTrainingDataset) as quasi_newton_passes:
        (first_order,) = logistic.fit_logistic_in_task(
            {0: fit}, {0: fit.real_sample(block)}, block
        ).values()
    assert second_order.c == first_order.c and second_order.weights == pytest.approx(
        first_order.weights, abs=1e-6
    )
    assert 0 < 2 * newton_passes.call_count < quasi_newton_passes.call_count


@pytest.mark.parametrize("l1_ratio", [0.0, 0.5, 1.0])
@pytest.mark.parametrize("c", [1e-4, 1.0, 1e4])
def test_newton_converges_with_outliers_duplicate_features_and_separable_classes(
    l1_ratio, c
):
    rng = np.random.default_rng(16)
    design = np.column_stack([rng.normal(size=(60, 40)), np.ones(60)])
    signs = rng.choice([-1, 1], 60)
    design[0, 0], design[:, 2] = 1e12, design[:, 1]
    l1, l2 = (
        ratio * np.append(np.ones(40), 0) / c for ratio in (l1_ratio, 1 - l1_ratio)
    )

    def compute_loss_and_derivatives(coefs):
        losses = np.logaddexp(0, signs * (design @ coefs))
        error_prob = -np.expm1(-losses)
        gram = design.T * (error_prob * np.exp(-losses)) @ design
        return np.concatenate(
            [[losses.sum()], design.T @ (signs * error_prob), gram[np.triu_indices(41)]]
        )

    optimiser = NewtonOptimiser(np.zeros((1, 41)), tolerance=1e-9, max_steps=150)
    while optimiser.open.size:
        optimiser.advance(
            propose_step(
                optimiser.trial[0],
                compute_loss_and_derivatives(optimiser.trial[0]),
                l1,
                l2,
            )[None]
        )
    (coefs,) = optimiser.solution
    grad = compute_loss_and_derivatives(coefs)[1:42] + l2 * coefs
    assert optimiser.converged.all()
    assert grad == pytest.approx(
        np.where(coefs, -np.sign(coefs) * l1, np.clip(grad, -l1, l1)), abs=1e-6
    )


def test_fit_and_score_raises_on_failed_fit(spark, study, tmp_path):
    subjects = cohort(spark, study[0], y=study[1])
    model = Model("m", replace(BALANCED_LOGISTIC, max_steps=3))
    with pytest.raises(RuntimeError, match="m for y: the fit failed"):
        experiments.fit_and_score(subjects, ["y"], model, str(tmp_path))


def test_holdout_rows_do_not_leak_into_training(spark, study):
    features, labels = study
    models = [
        *GRIDS["imbalanced"],
        Model(
            "trees",
            BoostedTrees(trees=5),
            FeatureReducer("best", 3),
            smote_neighbours=5,
        ),
    ]

    def train(values):
        return Experiment(
            cohort(spark, values, y=labels), ["y"], models, TrainingDesign(folds=0)
        ).train([HOLDOUT])

    baseline = train(features)
    perturbed = features.copy()
    perturbed[[row.row_id for row in baseline.scores.collect()]] = 1e7
    for (_, expected), (_, actual) in zip(
        baseline.fitted, train(perturbed).fitted, strict=True
    ):
        assert actual.weights == pytest.approx(expected.weights, abs=1e-9)


def test_cross_validation_scores_each_case_once_and_reports_fit_errors(
    spark, study, tmp_path
):
    features, labels = study
    overflow_features = np.column_stack(
        [features, np.append(np.full(8, 1e300), np.zeros(292))]
    )
    subjects = cohort(
        spark, overflow_features, y=labels, rare=(np.arange(300) < 4).astype(int)
    )
    models = [
        Model("all", BALANCED_LOGISTIC),
        Model("best", BALANCED_LOGISTIC, FeatureReducer("best", 2)),
    ]
    report_df = experiments.cross_validate(
        subjects,
        ["y", "rare"],
        models,
        str(tmp_path),
        ARGMAX_POLICY,
        TrainingDesign(test_share=0),
    )
    rows = {(row.target, row.model): row for row in report_df.collect()}
    valid_row = rows["y", "best"]
    assert valid_row.error is None and valid_row.roc_auc_mean > 0.85
    assert (
        5 * (valid_row.tp_mean + valid_row.fn_mean)
        == pytest.approx(labels.sum())
        == valid_row.n_positives
    )
    assert (
        valid_row.tp_mean + valid_row.tn_mean + valid_row.fp_mean + valid_row.fn_mean
        == pytest.approx(60)
    )
    assert (rows["y", "all"].f1_mean, rows["y", "all"].error) == (
        None,
        "the fit failed: the scaled features are too large",
    )
    assert (rows["rare", "best"].n_train, rows["rare", "best"].f1_mean) == (300, None)
    assert "5 training cases" in rows["rare", "best"].error


def test_best_model_is_evaluated_and_explained_with_original_feature_names(
    spark, study, tmp_path
):
    features, labels = study
    subjects = cohort(spark, features, y=labels, unlabelled=[None] * 300)
    models = [
        Model("twin b", Logistic()),
        Model("twin a", Logistic()),
        Model("PCA", Logistic(), FeatureReducer("components", 1)),
    ]
    report_df = experiments.select_and_test(
        subjects, ["y", "unlabelled"], models, f"{tmp_path}/test", tune_on_folds=True
    )
    unlabelled, best = report_df.orderBy("target").collect()
    assert (unlabelled.n_train, unlabelled.model, unlabelled.top_features) == (
        0,
        None,
        None,
    ) and unlabelled.error
    assert (best.model, best.top_features[:2]) == ("twin a", ["x02", "x05"])
    assert best.top_coefficients[0] > 0 > best.top_coefficients[1]
    assert (best.tp + best.fn, best.tp + best.tn + best.fp + best.fn) == (
        best.test_positives,
        60,
    )
    cv_df = spark.read.csv(f"{tmp_path}/test/cross_validation/*", header=True)
    assert cv_df.count() == 6
    best_cv_row = cv_df.where(
        (col("target") == "y") & (col("model") == "twin a")
    ).first()
    assert best.threshold == float(best_cv_row.threshold_mean)
    explanation_df = experiments.explain_best_models(
        subjects, ["y", "unlabelled"], models, f"{tmp_path}/explain"
    )
    top_features_df = explanation_df.where(col("position") <= 2)
    assert_rows(
        top_features_df.select("feature", "significant"), [("x02", True), ("x05", True)]
    )


def test_feature_count_search_selects_smallest_predictive_subset(spark, tmp_path):
    features = np.random.default_rng(14).integers(0, 2, size=(300, 5))
    subjects = cohort(spark, features, y=features[:, 1] & features[:, 3])
    search = replace(
        experiments.WEIGHTED_SEARCH,
        counts=(10, 1, 2),
        trees=BoostedTrees("ratio", trees=20, rate=0.3),
    )
    (row,) = experiments.search_feature_count(
        subjects, ["y"], search, str(tmp_path)
    ).collect()
    assert (row.k, row.selected, row.f1) == (2, ["x01", "x03"], 1)
    assert sum(row.importances) == pytest.approx(1)
    assert row.top_importances == sorted(np.round(row.importances, 4), reverse=True)


@pytest.mark.parametrize("cells", [10**6, 1], ids=["in place", "by a join"])
def test_scoring_skips_inapplicable_models(spark, cells):
    terms_df = table(
        spark,
        "target string, model string, term string, coefficient double, center double, spread double",
        ("y", "flat", "(intercept)", 0, None, None),
        ("y", "no spread", "x00", 1000, 1, 0),
        ("y", "no spread", "x01", 0, 0, 1),
        ("y", "PCA", "pc_01", 1, 0, 1),
        ("y", "broken", "x00", NAN, 0, 1),
        ("y", "unscaled", "x00", 1, None, 1),
    )
    subjects = cohort(spark, [[2, 0], [0, 0], [2, NAN]])
    expected = [("flat", i, 0.5, 0) for i in range(3)] + [
        ("no spread", 0, 1, 1),
        ("no spread", 1, 0, 0),
    ]
    with limits(spark, {CELLS_PER_TASK: cells}):
        assert_rows(score_cohort(terms_df, subjects).drop("target"), expected)
    assert_rows(
        inapplicable_models(terms_df, subjects).select("model"),
        [("PCA",), ("broken",), ("unscaled",)],
    )


def test_holdout_grid_on_stored_cohort_is_predictive_and_deterministic(
    spark, study_folder
):
    report_df = model_searches.holdout_grid(spark, study_folder)
    assert (report_df.count(), report_df.where(col("error").isNotNull()).count()) == (
        99,
        0,
    )
    assert report_df.agg(avg("roc_auc")).first()[0] > 0.62
    assert_rows(
        model_searches.holdout_grid(spark, study_folder), tuples(report_df), tolerance=0
    )
