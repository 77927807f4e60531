"""Reports on the wave tables: labels, changes between waves and feature distributions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voxcohort.operators import labels, summaries, waves
from voxcohort.operators.features import melt
from voxcohort.operators.quantiles import approximate_quantiles
from voxcohort.operators.rank_tests import compare_classes
from voxcohort.plans import screening
from voxcohort.plans.preparation import prepare_changes
from voxcohort.queries._inputs import (
    read_both_waves,
    build_change_report,
    read_flagged_followup,
    read_labelled_baseline,
    read_labelled_followup,
)
from voxcohort.runtime import run_concurrently, new_scratch_folder, use_all_cores
from voxcohort.sources.tables import read_wave
from voxcohort.study import BASELINE, BASELINE_FLAGS, FOLLOWUP

_PERCENTS = (5, 20, 25, 50, 75, 80, 95)


def baseline_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 22 binary baseline targets for each row: combined cut-off flags and median splits."""
    labels_df = labels.unpivot_labels(
        read_labelled_baseline(spark, folder).rows,
        BASELINE.targets,
        ["row_id", "subject_id"],
    )
    return labels_df.select("row_id", "target", "subject_id", "label")


def followup_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 22 binary follow-up targets for each row: recoded cut-off flags and median splits."""
    labels_df = labels.unpivot_labels(
        read_labelled_followup(spark, folder).rows,
        FOLLOWUP.targets,
        ["row_id", "subject_id"],
    )
    return labels_df.select("row_id", "target", "subject_id", "label")


def label_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class balance of every target in the study."""
    baseline, followup = read_both_waves(spark, folder)
    targets_by_cohort = {
        "baseline": BASELINE.targets,
        "followup": FOLLOWUP.targets,
        "change": waves.CHANGE_TARGETS,
    }
    cohort_dfs = run_concurrently(
        spark,
        [
            lambda: labels.with_baseline_labels(baseline.rows),
            lambda: labels.with_followup_labels(followup.rows),
            lambda: waves.build_change_cohort(
                baseline.select([]), followup.select([])
            ).rows,
        ],
    )
    report_dfs = [
        labels.label_prevalence(df, targets_by_cohort[cohort]).withColumn(
            "cohort", lit(cohort)
        )
        for cohort, df in zip(targets_by_cohort, cohort_dfs, strict=True)
    ]
    return reduce(DataFrame.union, report_dfs).select(
        "target", "cohort", "positives", "negatives", "missing", "non_null", "share"
    )


def wave_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the subjects and features common to both waves."""
    return waves.compute_wave_overlap(*read_both_waves(spark, folder))


def wave_membership(spark: SparkSession, folder: str) -> DataFrame:
    """List the waves each subject participated in, for tracking drop-out."""
    return waves.compute_wave_membership(
        *[table.rows for table in read_both_waves(spark, folder)]
    )


def flag_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each raw code per cut-off flag, including unexpected and missing codes."""
    code_dfs = [
        melt(table.rows, [], flags, "flag", "value")
        for table, flags in zip(
            read_both_waves(spark, folder),
            (BASELINE_FLAGS, FOLLOWUP.clinical_targets),
            strict=True,
        )
    ]
    return summaries.value_counts(
        reduce(DataFrame.union, code_dfs), ["flag"]
    ).withColumnRenamed("value", "code")


def change_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject's screening score changes, with labels for extreme changes."""
    return build_change_report(
        prepare_changes(
            *read_both_waves(spark, folder), new_scratch_folder(spark, "changes")
        )
    )


def feature_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject's change in every acoustic feature common to both waves."""
    changes = waves.compute_wave_changes(*read_both_waves(spark, folder))
    return changes.named(changes.long("subject_id")).withColumnRenamed("value", "delta")


def score_change_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the changes in each screening score, using 30 equal-width bins."""
    changes = waves.compute_wave_changes(
        *[table.select([]) for table in read_both_waves(spark, folder)]
    )
    return summaries.histogram(
        melt(changes.rows, [], waves.SCORE_CHANGES, "measure", "value"), ["measure"]
    )


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles and non-null, missing and distinct counts for every feature in both waves."""
    probabilities = {f"p{percent:02d}": percent / 100 for percent in _PERCENTS}
    report_dfs = [
        summaries.describe_features(table, probabilities)
        for table in read_both_waves(spark, folder)
    ]
    return reduce(DataFrame.union, report_dfs)


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles for every feature in both waves, using a single-pass sketch."""
    report_dfs = [
        table.named(
            approximate_quantiles(
                table.transform(use_all_cores).long(), ["slot"], _PERCENTS
            )
        )
        for table in read_both_waves(spark, folder)
    ]
    return reduce(DataFrame.union, report_dfs)


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each follow-up feature after outlier removal, separately for the IQR and quantile rules."""
    table = read_wave(spark, folder, FOLLOWUP)
    row_count = table.rows.count()
    values_df = table.transform(use_all_cores).long("row_id")
    rules = {"iqr": summaries.trim_by_iqr, "quantile": summaries.trim_by_quantiles}
    trimmed_dfs = run_concurrently(
        spark,
        [
            partial(trim, values_df, ["slot"], largest=row_count)
            for trim in rules.values()
        ],
    )
    tagged_dfs = [
        df.withColumn("rule", lit(rule))
        for rule, df in zip(rules, trimmed_dfs, strict=True)
    ]
    return table.named(
        summaries.build_trim_report(
            reduce(DataFrame.unionByName, tagged_dfs), ["slot", "rule"]
        )
    )


def rank_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run a rank-sum test with false discovery rate control for every follow-up target and feature."""
    return compare_classes(read_labelled_followup(spark, folder), FOLLOWUP.targets)


def screen_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five features that differ most between the classes of each clinical flag, with their significance."""
    table = read_flagged_followup(spark, folder)
    return screening.report_screening(
        table, FOLLOWUP.clinical_targets, new_scratch_folder(spark, "screening")
    )


def screening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of ``screen_features`` results that are significant."""
    results_df = screening.screen_features(
        read_flagged_followup(spark, folder), FOLLOWUP.clinical_targets
    )
    return screening.significant_share(results_df)
