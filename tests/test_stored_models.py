"""Tests for persisting pipelines, publishing the best models, and scoring new data from the stored rows alone."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_size, col

from tests.support import INF, NAN, assert_rows, cohort, limits, table, tuples
from voxcohort.learning.models import (
    BALANCED_LOGISTIC,
    BoostedTrees,
    Logistic,
    Model,
    FeatureReducer,
)
from voxcohort.learning.pipelines import apply_pipelines
from voxcohort.plans.publishing import (
    FEATURE_SEARCH_MODEL,
    publish_winners,
    score_table,
    store_models,
)
from voxcohort.runtime import CELLS_PER_TASK
from voxcohort.sources.store import StoredTable, read_parquet

MODELS = [
    Model("all", BALANCED_LOGISTIC),
    Model("best", Logistic(), FeatureReducer("best", 2), smote_neighbours=3),
    Model("components", BALANCED_LOGISTIC, FeatureReducer("components", 3)),
    Model(
        "trees",
        BoostedTrees("ratio", trees=6, depth=3, rate=0.3),
        FeatureReducer("best", 2),
    ),
    Model(
        "trees on components",
        BoostedTrees("ratio", trees=6, depth=3, rate=0.3),
        FeatureReducer("components", 3),
    ),
    Model(
        "mllib",
        BoostedTrees("ratio", trees=3, depth=5, rate=0.3, engine="mllib"),
        FeatureReducer("best", 2),
    ),
]


@pytest.fixture(scope="module")
def subjects(spark):
    """Return a cohort with one constant and four random features, of which ``x01`` and ``x03`` predict the label."""
    noise = np.random.default_rng(21).normal(size=(300, 6))
    labels = (2 * noise[:, 1] - 2 * noise[:, 3] + noise[:, 5] > 1.5).astype(int)
    return cohort(
        spark,
        noise[:, :5] * [0, 1e4, 1, 1, 1] + 3,
        y=labels,
        z=1 - labels,
        rare=[1] * 4 + [0] * 296,
    )


@pytest.fixture(scope="module")
def store(subjects, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    store_models(
        subjects,
        ["y", "rare"],
        [*MODELS, Model("hasty", replace(BALANCED_LOGISTIC, max_steps=2))],
        store_dir,
    )
    return store_dir


def reference_score(model, feature_values):
    """Score one sample, given as a dict keyed by feature name, using the documented columns of a stored model row."""
    x = (
        np.array([feature_values[name] for name in model["features"]]) - model["center"]
    ) / model["spread"]
    x = x @ model["axes"] if model["axes"] else x
    margin = model["intercept"] + (0 if model["trees"] else x @ model["coefficients"])
    for tree in model["trees"] or []:
        node = 0
        while node < len(tree["feature"]):
            node = (
                2 * node + 1 + int(x[tree["feature"][node]] > tree["threshold"][node])
            )
        margin += tree["leaf"][node - len(tree["feature"])]
    return 1 / (1 + np.exp(-margin))


def test_reloaded_models_reproduce_scores_and_unstored_models_report_reason(
    spark, store
):
    report = {
        (row.target, row.model): row
        for row in read_parquet(spark, f"{store}/report").collect()
    }
    for row in (report["y", model.name] for model in MODELS):
        assert (row.status, row.reason, row.n_train) == (
            "stored",
            None,
            300,
        ) and row.reload_gap < 1e-12
    assert (
        report["y", "hasty"].status == "failed"
        and "didn't converge" in report["y", "hasty"].reason
    )
    skipped = {
        (row.status, row.reason)
        for (target, _), row in report.items()
        if target == "rare"
    }
    assert skipped == {("skipped", "needs 5 training cases per class, has 296 and 4")}


@pytest.mark.parametrize("cells", [10**6, 250], ids=["at once", "in blocks"])
def test_scoring_resolves_features_by_name(spark, store, cells):
    values = np.random.default_rng(22).normal(size=(20, 6)) * [1, 1e4, 1, 1, 1, 1] + 3
    new_subjects = cohort(spark, values)
    expected = []
    for model in pq.read_table(
        StoredTable(spark, f"{store}/models").latest_path()
    ).to_pylist():
        scores = [
            reference_score(model, dict(zip(new_subjects.names, row, strict=True)))
            for row in values
        ]
        expected += [
            (model["model"], row_id, score, int(score > 0.5))
            for row_id, score in enumerate(scores)
        ]
    reordered = new_subjects.select(["x05", "x04", "x03", "x02", "x01"])
    with limits(spark, {CELLS_PER_TASK: cells}):
        scored_df = apply_pipelines(read_parquet(spark, f"{store}/models"), reordered)
        assert_rows(
            scored_df.select("model", "row_id", "score", "predicted"),
            expected,
            tolerance=1e-12,
        )
    assert len(expected) == 20 * len(MODELS)


def test_scoring_does_not_shuffle(spark, store, subjects, capsys):
    apply_pipelines(read_parquet(spark, f"{store}/models"), subjects).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_unscored_rows_and_inapplicable_models_are_reported(spark, store, tmp_path):
    new_subjects = cohort(spark, [[0, 1, 2, 3], [0, 1, NAN, 3], [0, 1, 2, NAN]])
    scores_df = score_table(
        read_parquet(spark, f"{store}/models"), new_subjects, str(tmp_path)
    )
    subset_models = ["best", "trees", "mllib"]
    all_feature_models = ["all", "components", "trees on components"]
    assert_rows(
        scores_df.select("model", "row_id"),
        [(name, row_id) for name in subset_models for row_id in (0, 1)],
    )
    unscored_df = read_parquet(spark, f"{tmp_path}/unscored_rows").select(
        "model", "row_id", "problem"
    )
    assert_rows(unscored_df, [(name, 2, "x03 is missing") for name in subset_models])
    inapplicable_df = read_parquet(spark, f"{tmp_path}/inapplicable_models").select(
        "model", "absent"
    )
    assert_rows(inapplicable_df, [(name, ["x04"]) for name in all_feature_models])


def test_best_models_of_any_type_are_published_with_run_id(spark, subjects, tmp_path):
    results = table(
        spark,
        "run_id bigint, target string, model string, f1_mean double, selected_features array<string>",
        *[
            (1, "y", "all", NAN, None),
            (1, "y", "best", INF, None),
            (5, "y", "all", 0.8, None),
        ],
        *[
            (3, "y", "trees", 0.8, None),
            (3, "y", "components", 0.8, None),
            (3, "y", "components", 0.8, None),
        ],
        *[
            (2, "z", "Boosted", 0.9, ["any", "two"]),
            (1, "z", "all", 0.7, None),
            (1, "rare", "all", 0.5, None),
        ],
        *[
            (1, "odd", "ALL", 0.9, None),
            (1, "odd", "all", 0.5, None),
            (1, "bare", "Boosted", 0.5, []),
        ],
        *[(1, "lost", "all", None, None), (1, "not asked for", "all", 0.5, None)],
    )
    with_extra_targets = subjects.transform(
        lambda df: df.withColumns(dict.fromkeys(["odd", "bare", "lost"], col("y")))
    )
    boosted_model = replace(FEATURE_SEARCH_MODEL, classifier=BoostedTrees(trees=5))
    models_by_target = dict.fromkeys(
        ["y", "z", "rare", "odd", "bare", "lost"], [*MODELS, boosted_model]
    )
    published = publish_winners(
        results, with_extra_targets, models_by_target, str(tmp_path)
    )
    stored_df = published.models.select(
        "target", "model", "run_id", "features", array_size("trees")
    )
    assert_rows(
        stored_df,
        [
            ("y", "components", 3, subjects.names[1:], None),
            ("z", "Boosted", 2, ["x01", "x03"], 5),
        ],
    )
    assert dict(
        tuples(
            published.report.where(col("status") == "skipped").select(
                "target", "reason"
            )
        )
    ) == {
        "rare": "needs 5 training cases per class, has 296 and 4",
        "odd": "the winner is not a known model",
        "bare": "the winner lists no selected features",
        "lost": "no saved result has a finite f1_mean",
    }


def test_empty_results_produce_no_models_or_scores(spark, subjects, tmp_path):
    results = table(spark, "target string, model string, f1_mean double")
    published = publish_winners(results, subjects, {"y": MODELS}, f"{tmp_path}/models")
    assert score_table(published.models, subjects, f"{tmp_path}/scores").isEmpty()
    assert published.report.first().status == "skipped"


def test_constant_features_produce_intercept_only_model(spark, tmp_path):
    constant_cohort = cohort(spark, np.ones((20, 2)), y=[1] * 5 + [0] * 15)
    published = store_models(
        constant_cohort, ["y"], [Model("plain", Logistic()), MODELS[3]], str(tmp_path)
    )
    assert_rows(
        apply_pipelines(published.models, constant_cohort)
        .select("model", "score")
        .distinct(),
        [("plain", 0.25)],
        1e-6,
    )
    assert_rows(
        published.report.select("model", "status"),
        [("plain", "stored"), ("trees", "failed")],
    )
