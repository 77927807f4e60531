"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Each positive of an anchor defines a score window, and the windows can overlap. Their upper bounds divide the scores
into disjoint slots, so a row belongs to one slot regardless of how many windows contain it. Each tile of anchors and
rows keeps only its top k rows per slot, as does the shuffle that combines the tiles. The top rows under a bound then
come from that bound's slot and the slots below it. Scores are therefore exact, but the full score matrix is never
stored or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bitwise_not,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from voxcohort.functions.numeric import is_finite
from voxcohort.runtime import ConfigurableLimit, materialize, compute_partition_count

# Number of vector components that one task holds for each side (anchors and rows).
TILE_CELLS = ConfigurableLimit("spark.voxcohort.llm.tileCells", 2_000_000)

_SCORES_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)
# Integer sums below this are exact in double precision.
_MAX_EXACT_DOUBLE_INT = 2.0**53
_CANDIDATE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("anchor_id", "slot", "id", "score")]
)


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives and negatives to mine, and the negative score range as a percentage of the positive's."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256
    """Each component ``x`` is quantised to the integer ``floor(scale * x)``, which makes scores and ties exact."""


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find the hard negatives of each anchor in ``rows``, which has ``vec_id``, ``embedding`` and ``label`` columns.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending id. An
    anchor's positives are the top rows with the same label, excluding itself. For each positive, the result has the
    top rows with a different label in its score window (bounds inclusive): ``anchor_id``, ``positive_id``, 1-based
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. A positive with an empty window gives no rows.

    Rows with a null id, label or vector, or with a non-finite component, are ignored. Rows are deduplicated by id,
    keeping the minimum (label, vector). Shorter vectors, including empty ones, are zero-padded, and scores are
    clamped to the int64 range. Other columns are ignored, and empty input gives empty output.
    """
    if min(config.positives, config.negatives) < 1:
        raise ValueError("at least one positive and one negative must be wanted")
    vectors = _deduplicate_vectors(rows, is_anchor)
    tiles = _TileGrid.of(vectors, config.scale)
    anchors = vectors.where(col("is_anchor"))
    positives = tiles.best(
        anchors,
        config.positives,
        lambda scores: _select_positive_candidates(scores, config.positives),
    )
    windows = materialize(_build_score_windows(positives, config))
    anchors_with_bounds = anchors.join(
        windows.select(col("anchor_id").alias("id"), "uppers", "floor").hint("merge"),
        "id",
    )
    return _select_negatives_per_window(
        windows,
        tiles.best(anchors_with_bounds, config.negatives, _select_negative_candidates),
        config.negatives,
    )


def _deduplicate_vectors(rows: DataFrame, is_anchor: Column) -> DataFrame:
    valid_rows = rows.dropna(subset=["vec_id", "label"]).where(
        forall("embedding", is_finite)
    )
    record = struct(
        "label",
        col("embedding").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min(record).alias("own")
    )
    return materialize(
        deduplicated.select("id", "own.*").withColumn(
            "label", col("label").cast("string")
        )
    )


@dataclass(frozen=True)
class _TileScores:
    """Scores of a batch of ``anchors`` against a tile's rows, with masks for same-label pairs and self-pairs."""

    anchors: pa.Table
    values: np.ndarray
    same_label: np.ndarray
    same_row: np.ndarray


# Maps a block of scores to the anchor index, row index and slot of each candidate pair.
_CandidateSelector = Callable[[_TileScores], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _TileGrid:
    """A grid of tasks, each with one anchor block and one row block. Blocks are hashed by id to avoid skew."""

    vectors: DataFrame
    anchor_blocks: int
    row_blocks: int
    width: int
    scale: int

    @classmethod
    def of(cls, vectors: DataFrame, scale: int) -> _TileGrid:
        num_rows, num_anchors, width = vectors.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        block_size = max(1, TILE_CELLS.of(vectors) // (width or 1))
        anchor_blocks = max(1, math.ceil(num_anchors / block_size))
        row_blocks = max(
            math.ceil(num_rows / block_size),
            math.ceil(compute_partition_count(vectors.sparkSession) / anchor_blocks),
        )
        return cls(
            vectors.drop("is_anchor"), anchor_blocks, row_blocks, width or 1, scale
        )

    def best(
        self, anchors: DataFrame, k: int, selector: _CandidateSelector
    ) -> DataFrame:
        """Return the top ``k`` rows per anchor and slot as ``anchor_id``, ``slot``, ``id`` and ``score``."""
        width, scale = self.width, self.scale

        def score_tile(tile_anchors: pa.Table, rows: pa.Table) -> pa.Table:
            rows, batches = rows.sort_by("id"), []
            for scores in _score(tile_anchors, rows, width, scale):
                anchor_idx, row_idx, slot = selector(scores)
                values = scores.values[anchor_idx, row_idx]
                top_k = _top_k_per_slot(anchor_idx, slot, values, k)
                anchor_ids = scores.anchors["id"].to_numpy()[anchor_idx[top_k]]
                ids = rows["id"].to_numpy()[row_idx[top_k]]
                batches.append(
                    pa.record_batch(
                        [anchor_ids, slot[top_k], ids, values[top_k]], _CANDIDATE_SCHEMA
                    )
                )
            return pa.Table.from_batches(batches, _CANDIDATE_SCHEMA)

        def block_id(num_blocks: int) -> Column:
            return pmod(xxhash64("id"), lit(num_blocks)).cast("int")

        def replicate(df: DataFrame, num_copies: int, tile: Column) -> DataFrame:
            # Both sides derive from one DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
            replicated = df.toDF(*df.columns).withColumn(
                "copy", explode(sequence(lit(0), lit(num_copies - 1)))
            )
            return (
                replicated.withColumn("tile", tile)
                .repartitionById(num_partitions, "tile")
                .groupBy("tile")
            )

        num_partitions = min(
            self.anchor_blocks * self.row_blocks,
            16 * compute_partition_count(anchors.sparkSession),
        )
        left = replicate(
            anchors,
            self.row_blocks,
            block_id(self.anchor_blocks) * self.row_blocks + col("copy"),
        )
        right = replicate(
            self.vectors,
            self.anchor_blocks,
            col("copy") * self.row_blocks + block_id(self.row_blocks),
        )
        candidates = left.cogroup(right).applyInArrow(
            score_tile, ", ".join(f"{name} bigint" for name in _CANDIDATE_SCHEMA.names)
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
        )
        return (
            candidates.withColumn("place", rank).where(col("place") <= k).drop("place")
        )


def _score(
    anchors: pa.Table, rows: pa.Table, width: int, scale: int
) -> Iterator[_TileScores]:
    if not anchors.num_rows or not rows.num_rows:
        return
    labels = rows["label"].combine_chunks().dictionary_encode()
    row_vectors = _quantise(rows["vector"], width, scale)
    ids = rows["id"].to_numpy()
    row_codes = labels.indices.to_numpy()
    max_abs = float(np.abs(row_vectors).max())
    batch_size = max(1, _SCORES_PER_BATCH // rows.num_rows)
    for batch in (
        anchors.slice(start, batch_size)
        for start in range(0, anchors.num_rows, batch_size)
    ):
        anchor_vectors = _quantise(batch["vector"], width, scale)
        if (
            float(np.abs(anchor_vectors).max()) * max_abs * width
            < _MAX_EXACT_DOUBLE_INT
        ):
            values = (anchor_vectors @ row_vectors.T).astype(np.int64)
        else:
            to_int = np.frompyfunc(int, 1, 1)
            values = np.clip(
                to_int(anchor_vectors) @ to_int(row_vectors).T,
                _INT64_INFO.min,
                _INT64_INFO.max,
            ).astype(np.int64)
        anchor_codes = (
            pc.index_in(batch["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        yield _TileScores(
            batch,
            values,
            anchor_codes[:, None] == row_codes,
            batch["id"].to_numpy()[:, None] == ids,
        )


def _to_padded_matrix(lists: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _quantise(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.nan_to_num(
            np.floor(scale * _to_padded_matrix(vectors, width, np.float64))
        )


def _select_positive_candidates(
    scores: _TileScores, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the same-label rows that could be in each anchor's top ``k``, excluding itself. All share one slot."""
    eligible = scores.same_label & ~scores.same_row
    kth = max(scores.values.shape[1] - k, 0)
    threshold = np.partition(
        np.where(eligible, scores.values, _INT64_INFO.min), kth, axis=1
    )[:, kth, None]
    anchor_idx, row_idx = np.nonzero(eligible & (scores.values >= threshold))
    return anchor_idx, row_idx, np.zeros_like(row_idx)


def _select_negative_candidates(
    scores: _TileScores,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select different-label rows in each anchor's windows. Slot ``s`` is at or below exactly ``s`` upper bounds."""
    num_bounds = pc.list_value_length(scores.anchors["uppers"]).to_numpy()
    upper_bounds = _to_padded_matrix(
        scores.anchors["uppers"], num_bounds.max(), np.int64
    )
    in_range = (scores.values >= scores.anchors["floor"].to_numpy()[:, None]) & (
        scores.values <= upper_bounds[:, :1]
    )
    anchor_idx, row_idx = np.nonzero(in_range & ~scores.same_label)
    values = scores.values[anchor_idx, row_idx]
    within_bound = (
        (values <= bound[anchor_idx]) & (i < num_bounds[anchor_idx])
        for i, bound in enumerate(upper_bounds.T)
    )
    return anchor_idx, row_idx, sum(within_bound)


def _top_k_per_slot(
    anchor_idx: np.ndarray, slot: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest values per anchor and slot. Ties keep their input order."""
    order = np.lexsort((~values, slot, anchor_idx))
    group_keys = anchor_idx[order] << 32 | slot[order]
    return order[np.arange(len(order)) - group_keys.searchsorted(group_keys) < k]


def _build_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's ``windows``, distinct upper bounds (``uppers``, descending) and lowest bound (``floor``)."""

    def score_bound(percent: int, round_fn: Callable[[Column], Column]) -> Column:
        unclamped = round_fn(col("score").cast("decimal(19)") * percent / 100)
        return greatest(
            lit(_INT64_INFO.min), least(lit(_INT64_INFO.max), unclamped)
        ).cast("bigint")

    bounds = {
        "lower": score_bound(config.least_percent, ceil),
        "upper": score_bound(config.most_percent, floor),
    }
    window = struct(
        col("id").alias("positive_id"),
        col("score").alias("positive_score"),
        "lower",
        "upper",
    )
    return (
        positives.withColumns(bounds)
        .where(col("lower") <= col("upper"))
        .groupBy("anchor_id")
        .agg(
            collect_list(window).alias("windows"),
            sort_array(collect_set("upper"), asc=False).alias("uppers"),
            F.min("lower").alias("floor"),
        )
    )


def _select_negatives_per_window(
    windows: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` negatives per window by merging each anchor's slots from the lowest scores upwards."""
    entries = sort_array(
        collect_list(struct("slot", bitwise_not("score").alias("order"), "id", "score"))
    )

    def merge(acc: Column, slot: Column) -> Column:
        slot_entries = F.filter("entries", lambda entry: entry.slot == slot)
        return concat(array(F.slice(concat(slot_entries, acc[0]), 1, k)), acc)

    suffixes = aggregate(
        sequence(size("uppers"), lit(1)), array(F.slice("entries", 1, 0)), merge
    )
    suffix = element_at("suffixes", array_position("uppers", col("upper")).cast("int"))
    negatives = F.filter(suffix, lambda entry: entry.score >= col("lower"))
    return (
        windows.join(
            candidates.groupBy("anchor_id").agg(entries.alias("entries")).hint("merge"),
            "anchor_id",
        )
        .withColumn("suffixes", suffixes)
        .select("anchor_id", "uppers", "suffixes", inline("windows"))
        .select(
            "anchor_id",
            "positive_id",
            "positive_score",
            posexplode(negatives).alias("place", "negative"),
        )
        .select(
            "anchor_id",
            "positive_id",
            (col("place") + 1).alias("rank"),
            col("negative.id").alias("negative_id"),
            "positive_score",
            col("negative.score").alias("negative_score"),
        )
    )
