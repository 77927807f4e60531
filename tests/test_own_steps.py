"""Custom feature scorers, samplers and metrics, combined with the built-in steps in one model grid."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from tests.support import assert_rows, cohort, limits, table, tuples
from voxcohort.learning.models import (
    BALANCED_LOGISTIC,
    BoostedTrees,
    Logistic,
    Model,
    FeatureReducer,
)
from voxcohort.learning.sets import HOLDOUT, TrainingDesign
from voxcohort.operators.metrics import ARGMAX_POLICY
from voxcohort.plans import experiments
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK

CV_DESIGN = TrainingDesign(folds=3, refits=())


@pytest.fixture(scope="module")
def subjects(spark):
    """Return 200 cases with four features: ``x00`` is constant and ``x02`` is higher in the 40 positives."""
    labels = (np.arange(200) % 5 == 0).astype(int)
    features = np.random.default_rng(31).normal(size=(200, 4)) * [
        0,
        1,
        1,
        1,
    ] + np.outer(labels, [0, 0, 2, 0])
    return cohort(spark, features, y=labels)


def mean_gap(values):
    means = [avg(when(col("label") == label, col("value"))) for label in (0, 1)]
    return values.groupBy("set_id", "feature").agg(
        F.abs(means[0] - means[1]).alias("rating")
    )


def repeat_positives(cases):
    return cases.withColumn("copy", explode(sequence(lit(0), 3 * col("label"))))


def top_five_hits(scores, by):
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("score")))
    return (
        scores.withColumn("place", rank)
        .where(col("place") <= 5)
        .groupBy(*by)
        .agg(F.sum("label").alias("value"))
    )


def test_custom_steps_receive_exactly_the_training_cases_of_each_set(subjects):
    captured_keys = []

    def spy_on(step):
        return lambda df: captured_keys.append(
            set(tuples(df.select("set_id", "row_id")))
        ) or step(df)

    model = Model(
        "own",
        Logistic(),
        FeatureReducer("best", 1, spy_on(mean_gap)),
        sampler=spy_on(repeat_positives),
    )
    experiment = Experiment(subjects, ["y"], [model], TrainingDesign(folds=3))
    result = experiment.train([0, 1, 2, HOLDOUT], score_trained=True)
    assignments = tuples(
        result.scores.select(pmod("fold", lit(4)), "row_id", "trained")
    )
    train_keys = {
        (set_id, row_id) for set_id, row_id, is_train in assignments if is_train
    }
    assert (
        captured_keys == [train_keys, train_keys]
        and len(assignments) - len(train_keys) == 200
    )
    assert {
        tuple(fit.projection.terms(subjects.names)) for fit, _ in result.fitted
    } == {("x02",)}


def test_duplicating_cases_matches_class_weighting_in_single_task_and_distributed_fits(
    spark, subjects
):
    models = [
        Model("weighted", Logistic("ratio")),
        Model("repeated", Logistic(), sampler=repeat_positives),
        Model("oversampled", Logistic(), smote_neighbours=3),
    ]
    experiment = Experiment(subjects, ["y"], models, TrainingDesign(folds=0))
    single_task = [result.weights for _, result in experiment.train([HOLDOUT]).fitted]
    with limits(spark, {CELLS_PER_TASK: 100}):
        distributed = [
            result.weights for _, result in experiment.train([HOLDOUT]).fitted
        ]
    assert single_task[1] == pytest.approx(single_task[0], abs=1e-6) and single_task[
        2
    ] != pytest.approx(single_task[0], abs=1e-3)
    assert np.ravel(distributed) == pytest.approx(np.ravel(single_task), abs=1e-6)


def test_mixed_grid_reports_each_fold_and_isolates_sampler_failure(
    spark, subjects, tmp_path
):
    ratings_df = table(
        spark,
        "feature string, rating double",
        ("x03", 2.0),
        ("x02", float("nan")),
        ("x01", None),
    )

    def look_up_ratings(values):
        return values.select("set_id", "feature").distinct().join(ratings_df, "feature")

    def undersample(cases):
        return cases.where(col("place") < col("other_class_rows")).select(
            "set_id", "label", "features"
        )

    models = [
        Model("built in", BALANCED_LOGISTIC, FeatureReducer("best", 1)),
        Model(
            "from a table",
            Logistic(),
            FeatureReducer("best", 2, look_up_ratings),
            sampler=undersample,
        ),
        Model(
            "trees",
            BoostedTrees(trees=5, rate=0.5),
            FeatureReducer("best", 1, mean_gap),
            sampler=repeat_positives,
        ),
        Model(
            "one class",
            Logistic(),
            sampler=lambda cases: cases.where(col("label") == 0),
        ),
    ]
    metrics = {"positives": F.sum("label"), "hits": top_five_hits}
    folds_df = experiments.report_folds(
        subjects, ["y"], models, metrics, str(tmp_path), TrainingDesign(test_share=0)
    )
    expected = [
        ("built in", 160, 40, ["x02"], 8.0, None),
        ("from a table", 64, 40, ["x01", "x03"], 8.0, None),
        ("trees", 256, 40, ["x02"], 8.0, None),
        (
            "one class",
            128,
            40,
            ["x01", "x02", "x03"],
            None,
            "the sampler left a class without cases",
        ),
    ]
    assert_rows(
        folds_df.select(
            "model", "n_fitted", "n_scored", "selected", "positives", "error"
        ),
        expected * 5,
    )
    mean_hits = dict(tuples(folds_df.groupBy("model").avg("hits")))
    assert mean_hits["built in"] > 3 > mean_hits["from a table"]


def test_custom_metrics_are_aggregated_like_built_in_metrics(subjects, tmp_path):
    metrics = {
        "hit.rate": avg(when(col("label") == 1, (col("score") > 0.5).cast("int")))
    }
    models = [Model("m", BALANCED_LOGISTIC)]
    output_dir = str(tmp_path)
    (row,) = experiments.cross_validate(
        subjects, ["y"], models, output_dir, ARGMAX_POLICY, CV_DESIGN, metrics
    ).collect()
    assert (
        row["hit.rate_mean"] == pytest.approx(row.recall_mean)
        and row["hit.rate_std"] > 0
    )


def test_invalid_custom_steps_raise_value_error(subjects):
    def emit_duplicate_ratings(values):
        ratings_df = mean_gap(values).where(col("feature") == "x01")
        return ratings_df.union(ratings_df)

    with pytest.raises(ValueError, match="twice"):
        Experiment(
            subjects,
            ["y"],
            [
                Model(
                    "m",
                    BALANCED_LOGISTIC,
                    FeatureReducer("best", 1, emit_duplicate_ratings),
                )
            ],
            CV_DESIGN,
        )
    truncating_model = Model(
        "m",
        BALANCED_LOGISTIC,
        sampler=lambda cases: cases.withColumn("features", F.slice("features", 1, 1)),
    )
    with pytest.raises(ValueError, match="all features"):
        Experiment(subjects, ["y"], [truncating_model], CV_DESIGN).train([0])
    with pytest.raises(ValueError, match="either"):
        replace(truncating_model, smote_neighbours=3)
