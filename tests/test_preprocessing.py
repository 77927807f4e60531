"""Train/test splits, scaling, feature ranking, PCA, nearest neighbours and oversampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.support import NAN, assert_rows, cohort, limits, table, tuples
from voxcohort.learning import splits
from voxcohort.learning.neighbours import nearest_neighbours
from voxcohort.learning.preprocessing import compute_feature_statistics
from voxcohort.learning.sets import (
    NOT_IN_SET,
    HOLDOUT,
    CaseBlock,
    TrainingDesign,
    TrainingSets,
)
from voxcohort.learning.smote import NEIGHBOUR_RECALL, Oversampler
from voxcohort.plans import transforms
from voxcohort.runtime import CELLS_PER_TASK, ROWS_PER_TASK, VECTORS_PER_CELL
from voxcohort.sources.store import read_parquet

CLASS_SIZES = {
    "usual": (40, 13),
    "half": (15, 5),
    "on_the_half": (5, 5),
    "mostly_one": (3, 9),
    "one_class": (4, 0),
}


def cases(spark):
    rows = [
        (name, i, int(i >= n0))
        for name, (n0, n1) in CLASS_SIZES.items()
        for i in range(n0 + n1)
    ]
    return table(spark, "target string, row_id bigint, label int", *rows)


def scaled(features):
    non_constant = features[:, np.ptp(features, axis=0) > 0]
    q1, median, q3 = np.percentile(non_constant, [25, 50, 75], axis=0)
    return (non_constant - median) / np.where(q3 > q1, q3 - q1, 1)


@pytest.fixture(scope="module")
def study():
    rng = np.random.default_rng(8)
    labels = (np.arange(60) % 5 == 0).astype(int)
    features = rng.normal(size=(60, 6)) * [1, 1e6, 1, 1e-4, 1, 1] + np.outer(
        labels, [0, 0, 0, 0, 3, 0]
    )
    features[:, 2] = 7
    return features, labels


def test_stratified_split_preserves_class_ratios_and_rounds_half_down(spark):
    rows = [
        (f"{n0}:{n1}", i, int(i >= n0))
        for n0, n1 in ((40, 13), (6, 2), (2, 6), (1, 1), (4, 0))
        for i in range(n0 + n1)
    ]
    split_df = splits.stratified_split(
        splits.shuffle_within_classes(table(spark, cases(spark).schema, *rows))
    )
    holdout_counts = Counter(
        tuples(split_df.where(col("split") == "test").select("target", "label"))
    )
    expected = {
        "40:13": (8, 3),
        "6:2": (2, 0),
        "2:6": (1, 1),
        "1:1": (1, 0),
        "4:0": (1, 0),
    }
    assert {
        name: (holdout_counts[name, 0], holdout_counts[name, 1]) for name in expected
    } == expected


def test_random_order_depends_on_seed_and_not_on_partitioning(spark):
    def get_positions(df, seed=42):
        return sorted(
            tuples(
                splits.shuffle_within_classes(df, seed).select(
                    "target", "row_id", "place"
                )
            )
        )

    baseline = get_positions(cases(spark))
    with limits(spark, {ROWS_PER_TASK: 4}):
        assert get_positions(cases(spark).repartition(7)) == baseline
    assert get_positions(cases(spark), seed=1) != baseline
    assert [position for target, _, position in baseline if target == "usual"][
        :40
    ] != list(range(40))


def test_folds_are_balanced_and_undersampling_matches_minority_class_size(spark):
    rows = splits.undersample(
        splits.stratified_folds(splits.shuffle_within_classes(cases(spark)))
    ).collect()
    fold_counts = Counter((r.target, r.label, r.fold) for r in rows)
    sampled_counts = Counter((r.target, r.label) for r in rows if r.kept)
    for name, sizes in CLASS_SIZES.items():
        for label in (0, 1):
            assert np.ptp([fold_counts[name, label, fold] for fold in range(5)]) <= 1
            assert sampled_counts[name, label] == (min(sizes) or sizes[label])


def test_folds_partition_training_cases_and_exclude_holdout(spark, study):
    features, labels = study
    incomplete = np.vstack([features, [NAN, 1, 1, 1, 1, 1], np.ones(6)])
    data = TrainingSets.draw(
        cohort(spark, incomplete, y=[*labels.tolist(), 1, None]),
        ["y"],
        TrainingDesign(),
    )
    block = CaseBlock.of(data.cases.toArrow())
    assert sorted(block.row_ids) == list(range(60))
    assert (data.sets[5].fold, data.sets[5].trained, data.sets[5].scored) == (
        HOLDOUT,
        (38, 10),
        (10, 2),
    )
    validation_counts = sum(
        (block.members(fold) & ~block.trained(fold)).astype(int) for fold in range(5)
    )
    assert np.array_equal(validation_counts, block.trained(5))
    assert (block.labels[~block.trained(5), :5] == NOT_IN_SET).all()
    for set_id, training_set in enumerate(data.sets):
        for label in (0, 1):
            positions = block.places[
                block.trained(set_id) & (block.labels[:, set_id] == label), set_id
            ]
            assert sorted(positions) == list(range(training_set.trained[label]))


def test_scaling_drops_constant_features_and_applies_to_new_rows(
    spark, tmp_path, either_way
):
    features = np.column_stack(
        [[1, 2, 4, 10, 11, 20, 99], [3] * 6 + [NAN], [0, 0, 0, 0, 0, 7, 0]]
    )
    last_row_df = transforms.scale_features(
        cohort(spark, features), str(tmp_path)
    ).where(col("row_id") >= 5)
    assert_rows(last_row_df, [(5, "x00", 7, 8.25, 13 / 8.25), (5, "x02", 0, 1, 7)])
    new_rows_df = transforms.apply_scaling(
        cohort(spark, [[7, 1, -2]]), read_parquet(spark, f"{tmp_path}/scaling")
    )
    assert_rows(new_rows_df.select("feature", "scaled"), [("x00", 0), ("x02", -2)])


def test_pca_matches_numpy_svd(spark, study, tmp_path, either_way):
    features = np.column_stack([study[0], 2 * study[0][:, 0]])
    centred = scaled(features) - scaled(features).mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    scores = (
        centred @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:5]]).T
    )
    expected = [
        (i, c + 1, scores[i, c], singular_values[c] ** 2 / 59)
        for i in range(60)
        for c in range(5)
    ]
    assert_rows(
        transforms.project_on_components(cohort(spark, features), str(tmp_path)),
        expected,
    )
    projected = transforms.apply_components(
        cohort(spark, features[:1]), read_parquet(spark, f"{tmp_path}/components")
    )
    assert_rows(projected.wide(), [(0, *scores[0])])


def reference_mutual_information(values, labels):
    def digamma(n):
        return sum(1 / i for i in range(1, n)) - np.euler_gamma

    terms = []
    for value, label in zip(values, labels, strict=True):
        distances = np.abs(values - value)
        class_size = (labels == label).sum()
        k = min(3, class_size - 1)
        terms.append(
            digamma(k)
            - digamma(class_size)
            - digamma((distances < np.sort(distances[labels == label])[k]).sum())
        )
    return max(0, digamma(len(values)) + np.mean(terms))


def test_mutual_information_matches_reference(spark, study, either_way):
    features, labels = study
    targets = {
        "y": labels,
        "three": (np.arange(60) < 3).astype(int),
        "single": (np.arange(60) < 1).astype(int),
    }
    ranking_df = transforms.rank_features(
        TrainingSets.per_target(cohort(spark, features, **targets), list(targets)), 2
    )
    expected = [
        (name, f"x{i:02d}", reference_mutual_information(features[:, i], targets[name]))
        for name in ("y", "three")
        for i in (0, 1, 3, 4, 5)
    ]
    assert_rows(ranking_df.select("target", "feature", "mi"), expected)
    selected = dict(tuples(transforms.selected_features(ranking_df)))["y"]
    assert "x04" in selected and selected == sorted(selected) and len(selected) == 2


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_tiled_feature_statistics_match_untiled_for_every_set(spark, tile_rows):
    rng = np.random.default_rng(5)
    normal = rng.normal(size=(150, 3))
    features = np.column_stack(
        [
            normal[:, 0],
            normal[:, 1].round(),
            np.maximum(normal[:, 2], 1) - 1,
            np.ones(150),
        ]
    )
    rare_labels = [1, 1, 1, *[0] * 100, *[None] * 47]
    subjects = cohort(
        spark, features, y=(normal.sum(axis=1) > 1).astype(int), rare=rare_labels
    )
    data = TrainingSets.draw(
        subjects, ["y", "rare"], TrainingDesign(test_share=0, folds=3)
    )
    set_ids = [7, 0, 1, 2, 4, 5]
    expected = tuples(compute_feature_statistics(data, set_ids, with_information=True))
    with limits(spark, {CELLS_PER_TASK: 1, ROWS_PER_TASK: tile_rows}):
        assert_rows(
            compute_feature_statistics(data, set_ids, with_information=True), expected
        )
    assert len(expected) == 18 and max(row[-1] for row in expected) > 0.1


def test_tie_breaking_is_independent_of_label(spark, either_way):
    labels = (np.arange(600) >= 300).astype(int)
    features = np.column_stack([np.arange(600) % 3, 1e9 + labels])
    ranking_df = transforms.rank_features(
        TrainingSets.per_target(cohort(spark, features, y=labels), ["y"])
    )
    assert_rows(
        ranking_df.select("feature", "mi"),
        [("x00", 0), ("x01", math.log(2))],
        tolerance=0.05,
    )


def find_neighbours(spark, groups, asks=True, **options):
    rows = [
        (group, i, vector.tolist())
        for group, vectors in enumerate(groups)
        for i, vector in enumerate(vectors)
    ]
    points_df = table(
        spark, "group int, row_id bigint, vector array<double>", *rows
    ).withColumn("asks", lit(asks))
    pairs = nearest_neighbours(
        points_df, dict(enumerate(map(len, groups))), 3, **options
    ).collect()
    assert len(
        {
            (r.group, r.row_id, r.neighbour_row_id)
            for r in pairs
            if r.row_id != r.neighbour_row_id
        }
    ) == len(pairs)
    for row in pairs:
        true_distance = np.linalg.norm(
            groups[row.group][row.row_id] - groups[row.group][row.neighbour_row_id]
        )
        assert row.distance == pytest.approx(true_distance)
    sorted_pairs = sorted(
        (row.group, row.row_id, row.position, row.distance) for row in pairs
    )
    return [
        [row[3] for row in sorted_pairs if row[0] == group]
        for group in range(len(groups))
    ]


def brute_force_knn_distances(vectors):
    return np.sort([np.linalg.norm(vectors - vector, axis=1) for vector in vectors])[
        :, 1:4
    ].ravel()


@pytest.mark.parametrize("cell_size", [1000, 16])
def test_exact_knn_matches_brute_force_with_one_or_many_blocks(spark, cell_size):
    rng = np.random.default_rng(9)
    with_duplicates = np.vstack(
        [np.ones((50, 3)), rng.normal(size=(40, 3)), [[1e3, 0, 0]]]
    )
    groups = [
        rng.normal(size=(200, 2)),
        rng.normal(size=(120, 20)),
        with_duplicates,
        np.eye(2),
        np.ones((1, 2)),
    ]
    with limits(spark, {VECTORS_PER_CELL: cell_size}):
        for distances, vectors in zip(
            find_neighbours(spark, groups), groups, strict=True
        ):
            assert distances == pytest.approx(brute_force_knn_distances(vectors))
        subset_distances = find_neighbours(spark, groups[:1], asks=col("row_id") < 7)
        assert subset_distances == [
            pytest.approx(brute_force_knn_distances(groups[0])[:21])
        ]


@pytest.mark.parametrize("dimensions", [40, 120])
def test_approximate_knn_stays_within_distance_tolerance(spark, dimensions):
    vectors = np.random.default_rng(10).normal(size=(1500, dimensions))
    with limits(spark, {VECTORS_PER_CELL: 100}):
        (distances,) = find_neighbours(spark, [vectors], slack=0.05)
    assert len(distances) == 4500
    assert 1.001 < sum(distances) / brute_force_knn_distances(vectors).sum() <= 1.05


def recall_of(found, vectors):
    return np.mean(
        np.reshape(found, (-1, 3))
        <= brute_force_knn_distances(vectors).reshape(-1, 3)[:, -1:] + 1e-9
    )


def test_approximate_knn_meets_recall_target_missed_by_distance_tolerance_alone(spark):
    rng = np.random.default_rng(11)
    groups = [
        rng.normal(size=(1500, 120)),
        rng.normal(size=(1500, 6)),
        rng.integers(3, size=(900, 5)).astype(float),
    ]
    with limits(spark, {VECTORS_PER_CELL: 100}):
        (baseline_distances,) = find_neighbours(spark, groups[:1], slack=0.05)
        distances = find_neighbours(spark, groups, slack=0.05, recall=NEIGHBOUR_RECALL)
    high_dim_recall, low_dim_recall, tied_recall = map(recall_of, distances, groups)
    assert (
        recall_of(baseline_distances, groups[0])
        < 0.9
        <= min(high_dim_recall, low_dim_recall, tied_recall)
    )
    assert low_dim_recall < 1


def test_recall_above_one_raises_value_error(spark):
    with pytest.raises(ValueError, match="recall"):
        find_neighbours(spark, [np.eye(2)], slack=0.05, recall=90)


def test_smote_interpolates_minority_neighbours_and_balances_classes(spark, study):
    features, labels = study
    negative_counts = {"two_zeros": 2, "single_one": 59, "nearly_even": 26}
    targets = {"y": labels} | {
        name: (np.arange(60) >= count).astype(int)
        for name, count in negative_counts.items()
    }

    def make_oversampler(num_partitions):
        subjects = cohort(spark, features, **targets).transform(
            DataFrame.repartition, num_partitions
        )
        return Oversampler.on_scaled_features(
            TrainingSets.per_target(subjects, list(targets))
        )

    oversampler = make_oversampler(1)
    points = scaled(features)
    rows = oversampler.synthetic_cases().select("*", oversampler.target()).collect()
    assert sorted((r.target, r.serial) for r in rows) == [
        (t, i + 1)
        for t, n in (("nearly_even", 8), ("two_zeros", 56), ("y", 36))
        for i in range(n)
    ]
    for row in rows:
        minority_ids = np.flatnonzero(targets[row.target] == row.label)
        parent = points[row.parent_row_id]
        nearest_ids = minority_ids[
            np.linalg.norm(points[minority_ids] - parent, axis=1).argsort()
        ]
        assert row.parent_row_id == nearest_ids[0]
        assert row.neighbour_row_id in nearest_ids[1:4]
        assert 0 <= row.fraction < 1
        assert row.features == pytest.approx(
            parent + row.fraction * (points[row.neighbour_row_id] - parent), abs=1e-9
        )
    counts_df = oversampler.balanced_cases().groupBy("group", "label").count()
    assert_rows(
        counts_df,
        [
            (0, 0, 48),
            (0, 1, 48),
            (1, 0, 58),
            (1, 1, 58),
            (2, 0, 59),
            (2, 1, 1),
            (3, 0, 34),
            (3, 1, 34),
        ],
    )
    assert_rows(make_oversampler(5).recipes(), tuples(oversampler.recipes()))


@pytest.mark.parametrize("first_label", [0, 1])
def test_unshuffled_folds_are_contiguous_with_round_robin_sizes(
    spark, first_label, either_way
):
    labels = np.array(
        [first_label, *np.random.default_rng(1).choice(2, 40, p=[0.7, 0.3])]
    )
    design = TrainingDesign(test_share=0, refits=(), shuffle=False)
    data = TrainingSets.draw(cohort(spark, np.ones((41, 1)), y=labels), ["y"], design)
    block = CaseBlock.of(data.cases.toArrow().sort_by("row_id"))
    round_robin = iter(np.arange(41) % 5)
    for label in (first_label, 1 - first_label):
        positions = block.places[labels == label]
        assert (positions == NOT_IN_SET).argmax(axis=1).tolist() == sorted(
            next(round_robin) for _ in positions
        )
        assert all(
            column[column != NOT_IN_SET].tolist()
            == list(range((column != NOT_IN_SET).sum()))
            for column in positions.T
        )
