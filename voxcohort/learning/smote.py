"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002) for many training sets at once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from voxcohort.functions.numeric import deterministic_uniform
from voxcohort.functions.vectors import constant
from voxcohort.learning.neighbours import (
    nearest_neighbours_in_views,
    nearest_neighbours,
)
from voxcohort.learning.preprocessing import EMPTY_PROJECTION, Projection, fit_profiles
from voxcohort.learning.sets import NOT_IN_SET, CaseBlock, TrainingSets
from voxcohort.matrices import (
    from_bytes,
    group_row_indices,
    to_bytes,
    to_list_array,
    to_matrix,
)
from voxcohort.runtime import (
    CELLS_PER_TASK,
    VECTORS_PER_CELL,
    materialize,
    compute_partition_count,
)

# Minimum recall required of an approximate neighbour search, regardless of its slack.
NEIGHBOUR_RECALL = 0.9
_SAMPLE_PLAN_SCHEMA = "group int, serial bigint, label int, parent_row_id bigint, neighbour_row_id bigint, fraction double"
_INTERPOLATION_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class MinorityClass:
    """The minority training class of a set, with the projection used to measure distances between its cases."""

    set_id: int
    projection: Projection
    neighbours: int = 3


@dataclass(frozen=True)
class Oversampler:
    """Balances the classes of several sets with SMOTE. In results, ``group`` is the index into ``minorities``."""

    data: TrainingSets
    minorities: Sequence[MinorityClass]
    slack: float = 0.0
    """If positive, the neighbour search may be approximate; see ``nearest_neighbours``."""

    @classmethod
    def on_scaled_features(
        cls, data: TrainingSets, num_neighbours: int = 3, slack: float = 0.0
    ) -> Oversampler:
        """Build an oversampler for every set with training cases, measuring distances on robustly scaled features."""
        set_ids = [
            set_id
            for set_id, training_set in enumerate(data.sets)
            if any(training_set.trained)
        ]
        scalings = {
            set_id: profile.scaling
            for set_id, profile in fit_profiles(data, set_ids).items()
        }
        return cls(
            data,
            [
                MinorityClass(
                    set_id, scalings.get(set_id, EMPTY_PROJECTION), num_neighbours
                )
                for set_id in set_ids
            ],
            slack,
        )

    def target(self) -> Column:
        """Return a column that maps a result's ``group`` to its target."""
        targets = [
            self.data.sets[minority.set_id].target for minority in self.minorities
        ]
        return constant(targets, "array<string>")[col("group")].alias("target")

    def balanced_cases(self) -> DataFrame:
        """Return the union of each group's training cases and its synthetic cases, which have a null ``row_id``."""
        synthetic_df = self.synthetic_cases().select("group", "label", "features")
        original_df = self._projected_cases()
        return original_df.unionByName(synthetic_df, allowMissingColumns=True)

    def neighbours(self, query_df: DataFrame | None = None) -> DataFrame:
        """Find the nearest same-class neighbours of each minority case.

        If ``query_df`` is given, only the cases that match it on ``group`` and ``place`` are queried.
        """
        group_sizes = {plan["group"]: plan["size"] for plan in self._plans()}
        k = max((minority.neighbours for minority in self.minorities), default=1)
        projections = [minority.projection for minority in self.minorities]
        cases_df = self._minority_cases(query_df)
        if not self.slack and max(
            group_sizes.values(), default=0
        ) > VECTORS_PER_CELL.of(cases_df):
            return nearest_neighbours_in_views(
                cases_df, self._family_sizes(), projections, k
            )

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = to_matrix(batch["vector"])
                row_indices = batch["groups"].value_parent_indices().to_numpy()
                for group, indices in group_row_indices(batch["groups"].flatten()):
                    keys = {
                        "group": np.full(len(indices), group, np.int32),
                        "row_id": batch["row_id"].take(row_indices[indices]),
                    }
                    vectors = to_list_array(
                        projections[group](features[row_indices[indices]])
                    )
                    yield pa.record_batch(
                        {
                            **keys,
                            "vector": vectors,
                            "asks": batch["asks"].flatten().take(indices),
                        }
                    )

        points_df = cases_df.mapInArrow(
            project, "group int, row_id bigint, vector array<double>, asks boolean"
        )
        return nearest_neighbours(
            points_df, group_sizes, k, self.slack, NEIGHBOUR_RECALL
        )

    def recipes(self) -> DataFrame:
        """Return the sample plan, with one row per synthetic case.

        Each row has a ``serial``, a ``label``, the parent and neighbour row IDs and the interpolation ``fraction``.
        Parents are sampled with replacement, and neighbours are searched only for sampled parents. A minority class
        with fewer than two cases gets no synthetic cases.
        """
        plans = self._plans()
        spark = self.data.cases.sparkSession

        def draw_uniform(salt: str) -> Column:
            return deterministic_uniform(self.data.seed, lit(salt), "name", "serial")

        samples_df = (
            spark.range(1, max((plan["deficit"] for plan in plans), default=0) + 1)
            .select(col("id").alias("serial"), self._each_plan())
            .where(col("serial") <= col("deficit"))
            .select(
                "group",
                "serial",
                "label",
                floor(draw_uniform("parent") * col("size")).alias("place"),
                (floor(draw_uniform("neighbour") * col("choices")) + 1)
                .cast("int")
                .alias("position"),
                draw_uniform("fraction").alias("fraction"),
            )
        )
        edges_df = self.neighbours(samples_df).join(
            self._members().hint("merge"), ["group", "row_id"]
        )
        return samples_df.join(
            edges_df.hint("merge"), ["group", "place", "position"]
        ).select(
            "group",
            "serial",
            "label",
            col("row_id").alias("parent_row_id"),
            "neighbour_row_id",
            "fraction",
        )

    def tiles(self) -> DataFrame:
        """Partition the sample plan into bounded tiles, each with one copy of the cases it interpolates between.

        A target's synthetic cases far outnumber its minority cases, and more so with every fold and dimensionality
        reducer, so ``generate_synthetic_cases`` computes them on demand instead of storing them. Each tile pairs two
        blocks of the minority class and is shared by all of the target's groups.
        """
        cases_df = self.data.cases
        families = self._families()
        family_sizes = self._family_sizes()
        cell_budget = CELLS_PER_TASK.of(cases_df) // 8
        block_size = max(16, cell_budget // max(len(self.data.names), 1))
        deficits = [0] * len(family_sizes)
        for plan in self._plans():
            deficits[families[plan["group"]]] += plan["deficit"]
        block_counts = [max(1, -(-size // block_size)) for size in family_sizes]
        layer_counts = [
            1 + deficit // (blocks**2 * max(256, cell_budget // 4))
            for deficit, blocks in zip(deficits, block_counts, strict=True)
        ]
        offsets = np.cumsum(
            [
                0,
                *[
                    blocks**2 * layers
                    for blocks, layers in zip(block_counts, layer_counts, strict=True)
                ],
            ]
        ).tolist()
        family = constant(families, "array<int>")[col("group")]
        offset, num_blocks, num_layers = (
            constant(values, "array<bigint>")[family]
            for values in (offsets, block_counts, layer_counts)
        )
        block_row, block_col = (
            pmod(xxhash64(f"{endpoint}_row_id"), num_blocks)
            for endpoint in ("parent", "neighbour")
        )
        tile_id = (
            offset
            + (col("serial") % num_layers * num_blocks + block_row) * num_blocks
            + block_col
        )
        sample_plan_df = materialize(self.recipes().withColumn("tile", tile_id))
        endpoint_ids = array("parent_row_id", "neighbour_row_id")
        tile_members_df = sample_plan_df.select(
            col("tile").alias("used_in"), explode(endpoint_ids).alias("row_id")
        ).distinct()
        # Force a sort-merge join: Spark sizes an array as one element and would broadcast all features via the driver.
        vectors_df = tile_members_df.join(
            cases_df.select("row_id", "features").hint("merge"), "row_id"
        )

        def serialize_tile(tile_plan: pa.Table, tile_cases: pa.Table) -> pa.Table:
            sorted_plan = tile_plan.drop_columns("tile").sort_by(
                [("group", "ascending"), ("serial", "ascending")]
            )
            sorted_cases = tile_cases.drop_columns("used_in").sort_by("row_id")
            return pa.table(
                {"recipes": [to_bytes(sorted_plan)], "cases": [to_bytes(sorted_cases)]}
            )

        num_partitions = max(
            compute_partition_count(cases_df.sparkSession), offsets[-1] // 2
        )
        left, right = (
            df.repartition(num_partitions, key).groupBy(key)
            for df, key in ((sample_plan_df, "tile"), (vectors_df, "used_in"))
        )
        return left.cogroup(right).applyInArrow(
            serialize_tile, "recipes binary, cases binary"
        )

    def synthetic_cases(self) -> DataFrame:
        """Return the sample plan with the interpolated ``features``, in each minority class's projected space."""
        projections = dict(
            enumerate(minority.projection for minority in self.minorities)
        )

        def interpolate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in batches:
                for _, plan_batch, features in generate_synthetic_cases(
                    tiles, projections
                ):
                    yield plan_batch.append_column("features", to_list_array(features))

        return materialize(self.tiles()).mapInArrow(
            interpolate, f"{_SAMPLE_PLAN_SCHEMA}, features array<double>"
        )

    def _families(self) -> list[int]:
        """Return each group's family ID. Groups with the same target and minority label share a family."""
        sets = [self.data.sets[minority.set_id] for minority in self.minorities]
        family_ids: dict[tuple[str, int], int] = {}
        return [
            family_ids.setdefault(
                (training_set.target, training_set.minority_label), len(family_ids)
            )
            for training_set in sets
        ]

    def _family_sizes(self) -> list[int]:
        """Estimate the number of distinct minority cases in each family."""
        sizes: dict[int, int] = {}
        for family, minority in zip(self._families(), self.minorities, strict=True):
            training_set = self.data.sets[minority.set_id]
            sizes[family] = max(
                sizes.get(family, 0),
                min(training_set.trained)
                + training_set.scored[training_set.minority_label],
            )
        return list(sizes.values())

    def _each_plan(self) -> Column:
        fields = "group int, set_id int, name string, label int, size bigint, deficit bigint, choices int"
        return inline(constant(self._plans(), f"array<struct<{fields}>>"))

    def _members(self) -> DataFrame:
        """Return the ``row_id`` and ``place`` of the minority training cases in each ``group``."""
        return (
            self.data.cases.select("row_id", "labels", "places", self._each_plan())
            .where(col("labels")[col("set_id")] == col("label"))
            .select("group", "row_id", col("places")[col("set_id")].alias("place"))
            .where(col("place") != NOT_IN_SET)
        )

    def _minority_cases(self, query_df: DataFrame | None) -> DataFrame:
        """Return each case's ``vector`` once per ``family``, with its ``groups`` and a query flag for each in ``asks``."""
        members_df = self._members()
        is_query = lit(True)
        if query_df is not None:
            query_keys_df = query_df.select(
                "group", "place", is_query.alias("asks")
            ).distinct()
            members_df = members_df.join(
                query_keys_df.hint("merge"), ["group", "place"], "left"
            )
            is_query = col("asks").isNotNull()
        family = constant(self._families(), "array<int>")[col("group")].alias("family")
        memberships_df = (
            members_df.repartition(
                compute_partition_count(members_df.sparkSession), "row_id"
            )
            .groupBy("row_id", family)
            .agg(collect_list(struct("group", is_query.alias("asks"))).alias("roles"))
            .select(
                "family",
                "row_id",
                col("roles.group").alias("groups"),
                col("roles.asks").alias("asks"),
            )
        )
        return memberships_df.join(
            self.data.cases.select("row_id", col("features").alias("vector")).hint(
                "merge"
            ),
            "row_id",
        )

    def _projected_cases(self) -> DataFrame:
        minorities = self.minorities

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in map(CaseBlock.of, batches):
                for group, minority in enumerate(minorities):
                    train_mask = block.trained(minority.set_id)
                    labels = block.labels[train_mask, minority.set_id].astype(np.int32)
                    keys = {
                        "group": np.full_like(labels, group),
                        "row_id": block.row_ids[train_mask],
                        "label": labels,
                    }
                    yield pa.record_batch(
                        {
                            **keys,
                            "features": to_list_array(
                                minority.projection(block.features[train_mask])
                            ),
                        }
                    )

        return self.data.cases.mapInArrow(
            project, "group int, row_id bigint, label int, features array<double>"
        )

    def _plans(self) -> list[dict]:
        plans = []
        for group, minority in enumerate(self.minorities):
            training_set = self.data.sets[minority.set_id]
            minority_count = min(training_set.trained)
            plans.append(
                {
                    "group": group,
                    "set_id": minority.set_id,
                    "name": f"{training_set.target}/{training_set.fold}",
                    "label": training_set.minority_label,
                    "size": minority_count,
                    "deficit": (
                        max(training_set.trained) - minority_count
                        if minority_count >= 2
                        else 0
                    ),
                    "choices": min(minority.neighbours, minority_count - 1),
                }
            )
        return plans


def generate_synthetic_cases(
    tiles: pa.RecordBatch, projections: Mapping[int, Projection]
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield (group, sample plan rows, features) from a batch of ``Oversampler.tiles``, for groups in ``projections``."""
    for serialized_plan, serialized_cases in zip(
        tiles["recipes"], tiles["cases"], strict=True
    ):
        sample_plan = from_bytes(serialized_plan)
        cases = from_bytes(serialized_cases)
        row_ids, features = cases["row_id"].to_numpy(), to_matrix(cases["features"])
        for group, indices in group_row_indices(sample_plan["group"]):
            for start in range(
                0,
                len(indices) if group in projections else 0,
                _INTERPOLATION_BATCH_SIZE,
            ):
                (plan_batch,) = (
                    sample_plan.take(indices[start : start + _INTERPOLATION_BATCH_SIZE])
                    .combine_chunks()
                    .to_batches()
                )
                endpoints = (
                    features[row_ids.searchsorted(plan_batch[f"{endpoint}_row_id"])]
                    for endpoint in ("parent", "neighbour")
                )
                yield group, plan_batch, projections[group](
                    interpolate_samples(*endpoints, plan_batch["fraction"].to_numpy())
                )


def interpolate_samples(
    parents: np.ndarray, neighbours: np.ndarray, fractions: np.ndarray
) -> np.ndarray:
    """Linearly interpolate between parents and neighbours.

    Projections are affine, so interpolating before or after projecting gives the same result.
    """
    return parents + fractions[:, None] * (neighbours - parents)
