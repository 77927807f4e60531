"""Model specifications: feature reducers, classifiers and the study's named model grids."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame

from voxcohort.learning.splits import IMBALANCE_THRESHOLD

ClassWeighting = Literal["none", "balanced", "ratio", "gated"]

FeatureScorer = Callable[[DataFrame], DataFrame]
"""Takes one row per training case and feature: ``set_id``, ``target``, ``row_id``, ``label``, ``feature`` and its
scaled ``value``. Returns a ``rating`` for each ``set_id`` and ``feature``; higher is better."""

Sampler = Callable[[DataFrame], DataFrame]
"""Takes one row per training case: ``set_id``, ``target``, ``row_id``, ``label``, the reduced ``features``, ``place``
(a random zero-based rank within its class), ``class_rows`` and ``other_class_rows``. Returns the ``set_id``, ``label``
and ``features`` of the resampled training set, and may drop, duplicate or synthesise cases."""

Metric = Column | Callable[[DataFrame, Sequence[str]], DataFrame]
"""Either an aggregate expression over ``label`` and ``score``, or a function that takes the scores and their grouping
columns and returns a ``value`` for each group."""

# Inverse regularisation strengths (C) searched by cross-validated logistic regression.
STRENGTH_GRID = tuple(10 ** (-4 + 8 * i / 9) for i in range(10))


def compute_class_weights(
    weighting: ClassWeighting, n_negative: int, n_positive: int
) -> tuple[float, float]:
    """Return the negative and positive class weights. ``splits.class_weights`` reports the same values as a table."""
    if weighting == "balanced":
        return (n_negative + n_positive) / (2 * n_negative), (
            n_negative + n_positive
        ) / (2 * n_positive)
    if weighting == "ratio" or (
        weighting == "gated" and n_negative / n_positive > IMBALANCE_THRESHOLD
    ):
        return 1.0, n_negative / n_positive
    return 1.0, 1.0


@dataclass(frozen=True)
class FeatureReducer:
    """Dimensionality reduction for scaled features: keep ``all``, select the k ``best``, or use PCA ``components``."""

    kind: Literal["all", "best", "components"] = "all"
    size: int = 0
    scorer: FeatureScorer | None = None
    """Scoring function for selecting the ``best`` features. Defaults to mutual information with the label."""

    def __post_init__(self) -> None:
        if self.scorer and self.kind != "best":
            raise ValueError("only a reducer that keeps the best features has a scorer")


@dataclass(frozen=True)
class Logistic:
    """Minimises ``C * weighted log loss + l1_ratio * |b| + (1 - l1_ratio) * b^2 / 2``; the intercept is not penalised.

    With several ``strengths``, C is the one with the best mean ``criterion`` over inner folds.
    """

    weighting: ClassWeighting = "none"
    l1_ratio: float = 0.0
    strengths: tuple[float, ...] = (1.0,)
    criterion: Literal["pr_auc", "roc_auc"] = "pr_auc"
    inner_folds: int = 5
    max_steps: int = 20_000


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss. Every tree is trained on all training cases, without subsampling."""

    weighting: ClassWeighting = "none"
    trees: int = 300
    depth: int = 6
    rate: float = 0.05
    engine: Literal["histograms", "mllib"] = "histograms"
    """With ``histograms``, all models in a grid share each pass over the data. MLlib runs separate passes per model."""
    edge_cases: int = 20_000
    """Approximate maximum number of randomly sampled training cases whose quantiles define the histogram bin edges."""

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= 12:
            raise ValueError(
                "there must be trees, and their depth must lie between 1 and 12"
            )


@dataclass(frozen=True)
class Model:
    """Pipeline: drop constant features, scale, reduce, resample if ``smote_neighbours`` or ``sampler`` is set, classify."""

    name: str
    classifier: Logistic | BoostedTrees
    reducer: FeatureReducer = FeatureReducer()
    smote_neighbours: int = 0
    sampler: Sampler | None = None

    def __post_init__(self) -> None:
        if self.sampler and self.smote_neighbours:
            raise ValueError(
                "a model has either a sampler or the built-in oversampling"
            )

    def without_own_steps(self) -> Model:
        """Return a copy for executors without the custom scorer and sampler, which build plans and may not serialise."""
        return replace(self, reducer=replace(self.reducer, scorer=None), sampler=None)


BALANCED_LOGISTIC = Logistic("balanced")
ELASTIC_NET = Logistic(
    "balanced", l1_ratio=0.5, strengths=STRENGTH_GRID, criterion="pr_auc"
)
LASSO = Logistic("balanced", l1_ratio=1.0, strengths=STRENGTH_GRID, criterion="roc_auc")
REDUCERS = {
    "No FS": FeatureReducer(),
    "KBest": FeatureReducer("best", 100),
    "PCA": FeatureReducer("components", 50),
}


def build_model_grid(
    *models: Model, reducers: Mapping[str, FeatureReducer] = REDUCERS
) -> list[Model]:
    """Return every combination of model and reducer, substituting the reducer's name for ``{}`` in the model's name."""
    return [
        replace(model, name=model.name.format(name), reducer=reducer)
        for name, reducer in reducers.items()
        for model in models
    ]


_LASSO_MODELS = (
    Model("{} - Balanced", BALANCED_LOGISTIC),
    Model("{} - SMOTE", Logistic(), smote_neighbours=5),
    Model("{} - L1", LASSO),
)

GRIDS: Mapping[str, Sequence[Model]] = {
    "imbalanced": build_model_grid(
        Model("{} - Balanced", BALANCED_LOGISTIC),
        Model("{} - SMOTE", Logistic(), smote_neighbours=3),
        Model("{} - ElasticNet", ELASTIC_NET),
    ),
    "even": build_model_grid(
        Model("{}", Logistic()),
        Model("{} - ElasticNet", replace(ELASTIC_NET, weighting="none")),
    ),
    "lasso": build_model_grid(*_LASSO_MODELS),
    "lasso_smote": build_model_grid(
        *_LASSO_MODELS, Model("{} - SMOTE + L1", LASSO, smote_neighbours=5)
    ),
    "undersampled": build_model_grid(
        Model("{} - Balanced (undersampled)", BALANCED_LOGISTIC),
        Model("{} - L1 (undersampled)", LASSO),
    ),
}

QUICK_BOOSTED_MODEL = Model(
    "Boosted",
    BoostedTrees("ratio", trees=200, depth=4, rate=0.1, engine="mllib"),
    REDUCERS["KBest"],
)
