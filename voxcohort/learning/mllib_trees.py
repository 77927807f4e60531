"""Gradient-boosted trees with MLlib, which runs a job per tree level per model and so is best for a single model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voxcohort.learning.fits import FitSpec, FitResult
from voxcohort.learning.preprocessing import apply_projection
from voxcohort.learning.sets import TrainingSets
from voxcohort.learning.trees import NUM_BINS, Forest
from voxcohort.operators.features import FeatureTable
from voxcohort.runtime import materialize, run_concurrently, new_scratch_folder

_CASES_PER_TASK = 10_000


def fit_trees_with_mllib(
    data: TrainingSets, added: DataFrame | None, fits: Mapping[int, FitSpec]
) -> tuple[dict[int, FitResult], DataFrame]:
    """Fit models concurrently and return them with the scores computed by MLlib. Job failures propagate."""
    fit_calls = [
        partial(_fit, data, added, number, fit) for number, fit in fits.items()
    ]
    results, score_dfs = zip(
        *run_concurrently(data.cases.sparkSession, fit_calls), strict=True
    )
    return dict(zip(fits, results, strict=True)), reduce(DataFrame.union, score_dfs)


def _fit(
    data: TrainingSets, added: DataFrame | None, number: int, fit: FitSpec
) -> tuple[FitResult, DataFrame]:
    params = fit.model.classifier
    vector_col = array_to_vector(col("features")).alias("vector")
    projected_df = apply_projection(
        FeatureTable(data.members([fit.set_id]), data.names), fit.projection
    ).rows
    cases_df = materialize(
        projected_df.select("row_id", "label", "trained", vector_col)
    )
    train_df = cases_df.where(col("trained") & lit(fit.sampled is None)).select(
        "label", "vector"
    )
    if fit.group is not None:
        train_df = train_df.union(
            added.where(col("group") == fit.group).select("label", vector_col)
        )
    # Training runs about a thousand jobs, so coalesce to avoid the overhead of many small tasks.
    train_df = train_df.coalesce(max(2, data.n_rows // _CASES_PER_TASK))
    model = GBTClassifier(
        featuresCol="vector",
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.rate,
        maxBins=NUM_BINS,
        seed=data.seed,
    ).fit(train_df.withColumn("weight", lit(fit.class_weights.tolist())[col("label")]))
    predictions_df = model.transform(
        cases_df.where(lit(fit.score_trained) | ~col("trained"))
    )
    score_col = vector_to_array(col("probability"))[1].alias("score")
    scores_df = materialize(
        predictions_df.select(
            lit(number).alias("fit"), "row_id", "label", "trained", score_col
        )
    )
    forest = to_forest(cases_df.sparkSession, model)
    return (
        FitResult(model.featureImportances.toArray().tolist(), 0.0, forest=forest),
        scores_df,
    )


def to_forest(spark: SparkSession, model: GBTClassificationModel) -> Forest:
    """Convert an MLlib model with continuous features to an array-based ``Forest`` by reading its saved node table."""
    model_path = new_scratch_folder(spark, "mllib")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}
    weights = model.treeWeights
    n_internal_nodes = (1 << model.getMaxDepth()) - 1
    shape = len(weights), n_internal_nodes
    forest = Forest(
        np.zeros(shape, np.int32),
        np.full(shape, np.inf),
        np.zeros((len(weights), n_internal_nodes + 1)),
    )

    def copy_subtree(tree_id: int, node_id: int, heap_index: int) -> None:
        node = nodes[tree_id, node_id]
        if heap_index >= n_internal_nodes:
            # MLlib's margins are half the log odds.
            forest.leaf[tree_id, heap_index - n_internal_nodes] = (
                2 * weights[tree_id] * node.prediction
            )
        elif node.leftChild < 0:
            copy_subtree(tree_id, node_id, 2 * heap_index + 1)
        else:
            forest.feature[tree_id, heap_index] = node.split.featureIndex
            (forest.threshold[tree_id, heap_index],) = (
                node.split.leftCategoriesOrThreshold
            )
            copy_subtree(tree_id, node.leftChild, 2 * heap_index + 1)
            copy_subtree(tree_id, node.rightChild, 2 * heap_index + 2)

    for tree_id in range(len(weights)):
        copy_subtree(tree_id, 0, 0)
    return forest
