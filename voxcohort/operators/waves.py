"""Join the baseline and follow-up waves by subject and compute the changes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    first,
    lit,
    struct,
    zip_with,
)

from voxcohort.functions.numeric import finite
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.labels import add_tail_labels
from voxcohort.runtime import literal_table, materialize
from voxcohort.study import BASELINE, CHANGE_GROUPS, FOLLOWUP

SCORE_CHANGES = [f"{score}_diff" for score in CHANGE_GROUPS]
CHANGE_TARGETS = list(CHANGE_GROUPS.values())


def repeated_subjects(rows: DataFrame) -> DataFrame:
    """Return the subjects with more than one row, along with their row count ``n_rows``."""
    counts = (
        rows.where(col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(count("*").alias("n_rows"))
    )
    return counts.where(col("n_rows") > 1)


def drop_duplicated_subjects(rows: DataFrame) -> DataFrame:
    """Keep only subjects with exactly one row. Partial aggregation collapses duplicates before the shuffle."""
    non_key_columns = struct(*rows.drop("subject_id").columns)
    return (
        rows.where(col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(count("*").alias("_rows"), first(non_key_columns).alias("_row"))
        .where(col("_rows") == 1)
        .select("subject_id", "_row.*")
    )


def get_shared_features(baseline: FeatureTable, followup: FeatureTable) -> list[str]:
    """Return the sorted feature names common to both waves after removing the wave prefix."""
    baseline_names = {
        name.removeprefix(BASELINE.feature_prefix) for name in baseline.names
    }
    return sorted(
        baseline_names
        & {name.removeprefix(FOLLOWUP.feature_prefix) for name in followup.names}
    )


def compute_wave_changes(
    baseline: FeatureTable, followup: FeatureTable
) -> FeatureTable:
    """Compute follow-up minus baseline for the screening scores and shared features, as ``<name>_diff``.

    Subjects duplicated in either wave are excluded, because there is no way to tell which row to use.
    """
    shared_features = get_shared_features(baseline, followup)
    baseline_rows, followup_rows = (
        drop_duplicated_subjects(
            table.rows.select(
                "subject_id",
                *[
                    finite(wave.questionnaire_prefix + score).alias(f"{side}_{score}")
                    for score in CHANGE_GROUPS
                ],
                table.values(
                    [wave.feature_prefix + name for name in shared_features]
                ).alias(side),
            )
        )
        for table, wave, side in (
            (baseline, BASELINE, "before"),
            (followup, FOLLOWUP, "after"),
        )
    )
    # Force a sort-merge join: Spark estimates an array's size as a single element, so it would
    # otherwise broadcast an entire wave through the driver.
    changes = baseline_rows.join(followup_rows.hint("merge"), "subject_id").select(
        "subject_id",
        *[
            (col(f"after_{score}") - col(f"before_{score}")).alias(f"{score}_diff")
            for score in CHANGE_GROUPS
        ],
        zip_with("after", "before", lambda after, before: after - before).alias(
            "features"
        ),
    )
    return FeatureTable(changes, [f"{name}_diff" for name in shared_features])


def build_change_cohort(baseline: FeatureTable, followup: FeatureTable) -> FeatureTable:
    """Compute per-subject changes and label the bottom and top quintiles of each score's change."""
    changes = compute_wave_changes(baseline, followup)
    labelled = add_tail_labels(
        materialize(changes.rows), dict(zip(SCORE_CHANGES, CHANGE_TARGETS, strict=True))
    )
    return FeatureTable(
        labelled.select("subject_id", *SCORE_CHANGES, *CHANGE_TARGETS, "features"),
        changes.names,
    )


def build_change_cases(baseline: FeatureTable, followup: FeatureTable) -> FeatureTable:
    """Return ``build_change_cohort`` output as experiment input: one row per subject, with its ID as ``row_id``."""
    return build_change_cohort(baseline, followup).transform(
        DataFrame.withColumn, "row_id", col("subject_id")
    )


def compute_wave_membership(baseline: DataFrame, followup: DataFrame) -> DataFrame:
    """Return one row per subject in either wave, with ``in_baseline`` and ``in_followup`` flags."""
    return (
        baseline.select("subject_id", lit(True).alias("first"))
        .unionByName(followup.select("subject_id", lit(False).alias("first")))
        .where(col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(
            bool_or("first").alias("in_baseline"),
            bool_or(~col("first")).alias("in_followup"),
        )
    )


def compute_wave_overlap(baseline: FeatureTable, followup: FeatureTable) -> DataFrame:
    """Count the subjects and features in each wave, in both waves and in only one."""
    subject_counts = compute_wave_membership(baseline.rows, followup.rows).agg(
        lit("subjects").alias("kind"),
        count_if("in_baseline").alias("n_baseline"),
        count_if("in_followup").alias("n_followup"),
        count_if(col("in_baseline") & col("in_followup")).alias("n_common"),
    )
    feature_counts = literal_table(
        baseline.rows.sparkSession,
        [
            (
                "features",
                len(baseline.names),
                len(followup.names),
                len(get_shared_features(baseline, followup)),
            )
        ],
        "kind string, n_baseline bigint, n_followup bigint, n_common bigint",
    )
    return subject_counts.unionByName(feature_counts).withColumns(
        {
            f"n_{wave}_only": col(f"n_{wave}") - col("n_common")
            for wave in ("baseline", "followup")
        }
    )
