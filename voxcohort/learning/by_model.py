"""Model-parallel training of a grid, for a cohort whose row count is known and that fits in one task.

Such a cohort produces hundreds of small fits. Data-parallel passes would be dominated by scheduling overhead,
so each task trains a subset of the models instead, using the same solver as the data-parallel path.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxcohort.functions.vectors import constant
from voxcohort.learning.fits import (
    OUTCOME_TYPE,
    SCORE_SCHEMA,
    FitSpec,
    FitResult,
    TrainingSample,
)
from voxcohort.learning.sets import CaseBlock
from voxcohort.learning.smote import Oversampler, interpolate_samples
from voxcohort.matrices import group_row_indices, to_matrix
from voxcohort.runtime import CELLS_PER_TASK, materialize

# Fits models, given their full training samples and the full cohort.
Solver = Callable[
    [Mapping[int, FitSpec], Mapping[int, TrainingSample], CaseBlock],
    dict[int, FitResult],
]

# Batching small fits amortises the per-step overhead, but batching large ones would overflow the CPU cache.
_VALUES_AT_ONCE, _MOST_AT_ONCE = 400_000, 8


def fit_model_parallel(
    oversampler: Oversampler,
    sampled_df: DataFrame | None,
    fits: Mapping[int, FitSpec],
    solver: Solver,
) -> tuple[dict[int, FitResult], DataFrame]:
    """Distribute fits across tasks. Each task gets all cases, plus its own oversampling recipes and sampled cases."""
    cases_df = oversampler.data.cases
    max_sampled_cells = max(sum(fit.sampled or ()) * fit.width for fit in fits.values())
    fits_per_task = max(1, CELLS_PER_TASK.of(cases_df) // max(max_sampled_cells, 1))
    n_tasks = min(
        len(fits),
        max(
            cases_df.sparkSession.sparkContext.defaultParallelism,
            -(-len(fits) // fits_per_task),
        ),
    )
    # Sort by model and assign round-robin to balance cheap and expensive fits across tasks.
    sorted_fit_ids = sorted(
        fits, key=lambda fit_id: (fits[fit_id].model.name, fits[fit_id].width)
    )
    fits_by_task = [
        {fit_id: fits[fit_id] for fit_id in sorted_fit_ids[task_id::n_tasks]}
        for task_id in range(n_tasks)
    ]
    schema = StructType.fromDDL(
        f"number int, outcome {OUTCOME_TYPE}, scores array<struct<{SCORE_SCHEMA}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def train_and_score(key: tuple[pa.Scalar], inputs: pa.Table) -> pa.Table:
        task_fits = fits_by_task[key[0].as_py()]
        result_tables = []
        block = CaseBlock.of(
            inputs.filter(pc.field("group").is_null()).sort_by("row_id")
        )
        added_rows = inputs.filter(pc.field("group").is_valid()).sort_by("serial")
        added_by_group = {
            group: added_rows.take(indices)
            for group, indices in group_row_indices(added_rows["group"])
        }
        for batch in _batch_fits(task_fits, len(block.row_ids)):
            for fit_id, result in _solve_with_fallback(
                solver, batch, block, added_by_group
            ).items():
                scores = [[]]
                if not result.error:
                    rows = task_fits[fit_id].score_rows(fit_id, block, result)
                    scores = pa.ListArray.from_arrays(
                        [0, len(rows)], rows.to_struct_array()
                    )
                # A fold's trees are no longer needed once the fold has been scored.
                record = result.record(with_trees=task_fits[fit_id].training.fold < 0)
                result_tables.append(
                    pa.table([[fit_id], [record], scores], schema=arrow_schema)
                )
        return pa.concat_tables(result_tables)

    input_df = _build_task_inputs(
        oversampler, sampled_df, fits_by_task
    ).repartitionById(n_tasks, "task")
    fitted_df = materialize(
        input_df.groupBy("task").applyInArrow(train_and_score, schema)
    )
    records = fitted_df.select("number", "outcome").toArrow().to_pylist()
    return {
        row["number"]: FitResult.from_record(**row["outcome"]) for row in records
    }, fitted_df.select(inline("scores"))


def _batch_fits(
    task_fits: Mapping[int, FitSpec], n_rows: int
) -> Iterator[dict[int, FitSpec]]:
    """Yield batches of fits that share a model and feature count and can be solved together."""
    for (_, width), compatible_fits in itertools.groupby(
        task_fits.items(), lambda item: (item[1].model, item[1].width)
    ):
        batch_size = min(
            max(_VALUES_AT_ONCE // max(n_rows * width, 1), 1), _MOST_AT_ONCE
        )
        while batch := dict(itertools.islice(compatible_fits, batch_size)):
            yield batch


def _solve_with_fallback(
    solver: Solver,
    fits: Mapping[int, FitSpec],
    block: CaseBlock,
    added_by_group: Mapping[int, pa.Table],
) -> dict[int, FitResult]:
    """Solve the fits as a batch. On error, retry each one individually to isolate the failures."""
    try:
        return solver(
            fits,
            {
                fit_id: _sample(fit, block, added_by_group)
                for fit_id, fit in fits.items()
            },
            block,
        )
    except (ArithmeticError, ValueError) as error:
        if len(fits) == 1:
            return dict.fromkeys(fits, FitResult(error=f"the fit failed: {error}"))
        return {
            fit_id: _solve_with_fallback(solver, {fit_id: fit}, block, added_by_group)[
                fit_id
            ]
            for fit_id, fit in fits.items()
        }


def _build_task_inputs(
    oversampler: Oversampler,
    sampled_df: DataFrame | None,
    fits_by_task: Sequence[Mapping[int, FitSpec]],
) -> DataFrame:
    """Replicate the cases to each ``task`` and append the rows its fits add. Only added rows have a ``group``."""
    tasks_by_group: dict[int, list[int]] = {}
    for task_id, task_fits in enumerate(fits_by_task):
        for group in {fit.group for fit in task_fits.values()} - {None}:
            tasks_by_group.setdefault(group, []).append(task_id)
    replicated_df = oversampler.data.cases.withColumn(
        "task", explode(sequence(lit(0), lit(len(fits_by_task) - 1)))
    )
    input_df = replicated_df.withColumns(
        {"group": lit(None).cast("int"), "serial": lit(None).cast("bigint")}
    )
    recipes_df = (
        oversampler.recipes().withColumn("features", array())
        if oversampler.minorities
        else None
    )
    for added_df in (recipes_df, sampled_df) if tasks_by_group else ():
        if added_df is not None:
            task_col = explode(
                constant(tasks_by_group, "map<string,array<int>>")[
                    col("group").cast("string")
                ]
            )
            # Pad with empty arrays instead of nulls: Spark's Arrow writer takes quadratic time on runs of null arrays.
            padded_df = added_df.withColumn("task", task_col).withColumns(
                dict.fromkeys(("labels", "places"), array())
            )
            input_df = input_df.unionByName(padded_df, allowMissingColumns=True)
    return input_df


def _sample(
    fit: FitSpec, block: CaseBlock, added_by_group: Mapping[int, pa.Table]
) -> TrainingSample:
    if fit.group is None:
        return fit.real_sample(block)
    added_rows = added_by_group[fit.group]
    if fit.sampled:
        return fit.added_sample(added_rows, to_matrix(added_rows["features"]))
    parents, neighbours = (
        block.row_ids.searchsorted(added_rows[f"{role}_row_id"])
        for role in ("parent", "neighbour")
    )
    synthetic = interpolate_samples(
        block.features[parents],
        block.features[neighbours],
        added_rows["fraction"].to_numpy(),
    )
    return fit.real_sample(block).extended(
        fit.added_sample(added_rows, fit.projection(synthetic))
    )
