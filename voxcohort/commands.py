"""Job entry points that take file and directory paths. Each returns a report; ``cli`` exposes them as subcommands."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from voxcohort.audio.frames import SPEECH_PROBABILITY_THRESHOLD
from voxcohort.audio.networks import make_onnx_loader, spectrum_model
from voxcohort.functions.names import (
    DENOISED_SUBJECT_PATTERN,
    RECORDING_SUBJECT_PATTERN,
    extract_subject_id,
)
from voxcohort.learning.models import (
    BALANCED_LOGISTIC,
    ELASTIC_NET,
    GRIDS,
    LASSO,
    REDUCERS,
    Model,
)
from voxcohort.learning.scoring import inapplicable_models, score_cohort
from voxcohort.learning.sets import TrainingDesign
from voxcohort.learning.splits import TEST_FRACTION
from voxcohort.operators.blobs import CHUNK_BYTES, build_file_manifest
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.labels import with_baseline_labels, with_followup_labels
from voxcohort.operators.metrics import PRECISION_RECALL_FLOOR_POLICY, ARGMAX_POLICY
from voxcohort.operators.voices import DIMENSIONS
from voxcohort.operators.waves import CHANGE_TARGETS, build_change_cases
from voxcohort.plans import (
    corpus,
    experiments,
    extraction,
    isolation,
    preparation,
    publishing,
    screening,
)
from voxcohort.queries import discover_reports
from voxcohort.sources.csv_exports import read_exports
from voxcohort.sources.files import read_files, read_worklists
from voxcohort.sources.listing import list_files
from voxcohort.sources.paths import to_absolute_path
from voxcohort.sources.store import (
    publish,
    read_parquet,
    read_results_as_strings,
    save_results,
)
from voxcohort.sources.tables import (
    MODEL_COLUMN_RENAMES,
    SCHEMAS,
    read_subject_table,
    read_wave,
    stream_table,
)
from voxcohort.sources.wav import read_recording_references, with_file_ids
from voxcohort.sources.workbooks import read_workbooks
from voxcohort.streaming import jobs
from voxcohort.study import BASELINE, FOLLOWUP, SEED, StudyWave

WaveName = Literal["baseline", "T1"]
GridName = Literal["imbalanced", "even", "lasso", "lasso_smote", "undersampled"]


def _load_worklists_and_audio(
    spark: SparkSession,
    worklists: Sequence[str],
    audio: str,
    wave: str,
    denoised: bool = False,
) -> tuple[DataFrame, DataFrame]:
    pattern = DENOISED_SUBJECT_PATTERN if denoised else RECORDING_SUBJECT_PATTERN
    return read_worklists(spark, list(worklists), audio), read_recording_references(
        spark, audio, wave, subject_pattern=pattern
    )


def _read_recording_table(
    spark: SparkSession, table: str, audio: str, catalogue: str | None
) -> DataFrame:
    """Read turns or segments for the files in ``audio``, mapping ``catalogue`` IDs to file IDs if one is given."""
    df = read_parquet(spark, table)
    return with_file_ids(df, read_parquet(spark, catalogue), audio) if catalogue else df


def _wave(name: WaveName) -> StudyWave:
    return BASELINE if name == BASELINE.name else FOLLOWUP


def _load_cohort(
    spark: SparkSession, table: str, wave: WaveName, targets: Sequence[str]
) -> tuple[FeatureTable, list[str]]:
    """Return a labelled subject table and its target names; ``clinical`` and ``median`` each expand to eleven."""
    study_wave, add_labels = (
        (BASELINE, with_baseline_labels)
        if wave == BASELINE.name
        else (FOLLOWUP, with_followup_labels)
    )
    target_groups = {
        "clinical": study_wave.clinical_targets,
        "median": study_wave.median_targets,
    }
    target_names = [
        name for target in targets for name in target_groups.get(target, [target])
    ]
    return (
        read_subject_table(spark, table, study_wave).transform(add_labels),
        target_names,
    )


def audit(spark: SparkSession, audio: str, output: str) -> DataFrame:
    """Check every file in a directory for corruption and save its format and amplitude range as CSV."""
    return save_results(
        corpus.audit_amplitudes(read_recording_references(spark, audio, wave="")),
        output,
    )


def decode(spark: SparkSession, audio: str, output: str) -> DataFrame:
    """Decode the recordings in a directory into a table of one-second blocks of mono samples."""
    return corpus.store_blocks(read_recording_references(spark, audio, wave=""), output)


def denoise(
    spark: SparkSession, worklists: Sequence[str], audio: str, wave: str, output: str
) -> DataFrame:
    """Write a denoised mono file for each recording in the worklists."""
    return corpus.denoise_corpus(
        *_load_worklists_and_audio(spark, worklists, audio, wave), output
    )


def find_speakers(
    spark: SparkSession,
    audio: str,
    output: str,
    speech_model: str | None = None,
    speaker_model: str | None = None,
    threshold: float = SPEECH_PROBABILITY_THRESHOLD,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Diarize the recordings in a directory into speech segments and speaker turns, optionally with ONNX models."""
    speech_loader = (
        make_onnx_loader(to_absolute_path(spark, speech_model))
        if speech_model
        else None
    )
    speaker_loader = (
        make_onnx_loader(to_absolute_path(spark, speaker_model))
        if speaker_model
        else spectrum_model
    )
    recordings = read_recording_references(spark, audio, wave="")
    return isolation.run_diarization(
        recordings, output, speech_loader, speaker_loader, threshold, dimensions
    )


def isolate_by_turns(
    spark: SparkSession,
    worklists: Sequence[str],
    audio: str,
    wave: str,
    turns: str,
    output: str,
    denoised: bool = False,
    catalogue: str | None = None,
) -> DataFrame:
    """Extract each interviewee's speech from the listed raw or denoised recordings, using diarized turns."""
    inputs = _load_worklists_and_audio(spark, worklists, audio, wave, denoised)
    return isolation.isolate_by_turns(
        *inputs, _read_recording_table(spark, turns, audio, catalogue), output
    )


def isolate_by_embedding(
    spark: SparkSession,
    worklists: Sequence[str],
    audio: str,
    wave: str,
    segments: str,
    output: str,
    denoised: bool = False,
    dimensions: int = DIMENSIONS,
    catalogue: str | None = None,
) -> DataFrame:
    """Extract the interviewee's speech from the listed raw or denoised recordings, using embedding similarity."""
    inputs = _load_worklists_and_audio(spark, worklists, audio, wave, denoised)
    return isolation.isolate_by_embedding(
        *inputs,
        _read_recording_table(spark, segments, audio, catalogue),
        output,
        dimensions,
    )


def isolate_from_audio(
    spark: SparkSession,
    worklists: Sequence[str],
    audio: str,
    wave: str,
    speech_model: str,
    speaker_model: str,
    output: str,
    threshold: float = SPEECH_PROBABILITY_THRESHOLD,
    denoised: bool = False,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Extract the interviewee's speech from the listed recordings, using only ONNX speech and speaker models."""
    loaders = [
        make_onnx_loader(to_absolute_path(spark, path))
        for path in (speech_model, speaker_model)
    ]
    model_config = isolation.SpeechModelConfig(*loaders, threshold, dimensions)
    return isolation.isolate_from_audio(
        *_load_worklists_and_audio(spark, worklists, audio, wave, denoised),
        model_config,
        output,
    )


def list_pending(
    spark: SparkSession,
    worklists: Sequence[str],
    audio: str,
    turns: str,
    output: str,
    denoised: bool = False,
    catalogue: str | None = None,
) -> DataFrame:
    """Write a worklist of the listed raw or denoised recordings that have no speaker turns yet."""
    inputs = _load_worklists_and_audio(spark, worklists, audio, wave="")
    pattern = DENOISED_SUBJECT_PATTERN if denoised else RECORDING_SUBJECT_PATTERN
    return isolation.write_pending_worklist(
        *inputs, _read_recording_table(spark, turns, audio, catalogue), output, pattern
    )


def extract_features(
    spark: SparkSession, audio: str, wave: str, output: str
) -> DataFrame:
    """Append an acoustic feature row for each new *.wav file in a directory."""
    # Include the wave in the ID, since different waves may write to the same output and reuse file names.
    recordings = read_recording_references(spark, audio, wave, ".wav").withColumn(
        "rec_id", xxhash64("wave", "rec_id")
    )
    return extraction.extract_features(recordings, output).rows.drop("features")


def build_study_tables(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Run the full audio pipeline on a directory of study tables, from recordings to one study table per wave."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{tables}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    turns = spark.read.schema(SCHEMAS["speaker_turns"]).parquet(
        f"{tables}/speaker_turns.parquet"
    )
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{tables}/voice_segments.parquet"
    )
    questionnaires = {
        wave.name: read_wave(spark, tables, wave).rows.drop("features")
        for wave in (BASELINE, FOLLOWUP)
    }
    return extraction.build_study_tables(
        recordings, turns, segments, questionnaires, output
    ).rows.drop("features")


def manifest(
    spark: SparkSession, folder: str, output: str, max_files: int | None = None
) -> DataFrame:
    """Save a CSV transfer manifest of all files under a directory, including empty files."""
    return save_results(
        build_file_manifest(list_files(spark, folder), max_files), output
    )


def package(
    spark: SparkSession,
    folder: str,
    key_file: str,
    output: str,
    chunk_bytes: int = CHUNK_BYTES,
    max_files: int | None = None,
) -> DataFrame:
    """Encrypt the files under a directory in chunks, using the 32-byte key in a local key file."""
    files = read_files(spark, folder, hidden=True).withColumn(
        "rec_id", xxhash64("file_path")
    )
    return corpus.package_files(
        files, Path(key_file).read_bytes(), output, chunk_bytes, max_files
    )


def prepare_baseline(
    spark: SparkSession, exports: Sequence[str], output: str
) -> DataFrame:
    """Build a cleaned, labelled subject table from baseline CSV exports."""
    return preparation.prepare_baseline(
        read_exports(spark, list(exports)), output
    ).rows.drop("features")


def prepare_followup(spark: SparkSession, workbooks: str, output: str) -> DataFrame:
    """Build a cleaned, labelled subject table from a directory of follow-up workbooks."""
    return preparation.prepare_followup(
        read_workbooks(spark, workbooks), output
    ).rows.drop("features")


def prepare_changes(
    spark: SparkSession, exports: Sequence[str], workbooks: str, output: str
) -> DataFrame:
    """Build the labelled change table from baseline CSV exports and a directory of follow-up workbooks."""
    raw_sheets = read_exports(spark, list(exports)), read_workbooks(spark, workbooks)
    return preparation.prepare_changes_from_sheets(*raw_sheets, output).rows.drop(
        "features"
    )


def screen(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical",),
    top: int = 5,
) -> DataFrame:
    """Run a rank test for every feature and target, and report the largest effect sizes."""
    return screening.report_screening(
        *_load_cohort(spark, table, wave, targets), output, top
    )


def cross_validate(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical",),
    grid: GridName = "imbalanced",
    tuned: bool = False,
    test_share: float = TEST_FRACTION,
    neighbour_slack: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate a grid of logistic models per target, with a decision threshold of 0.5 or one tuned per fold."""
    cohort_args = _load_cohort(spark, table, wave, targets)
    threshold_policy = PRECISION_RECALL_FLOOR_POLICY if tuned else ARGMAX_POLICY
    design = TrainingDesign(test_share, neighbour_slack=neighbour_slack, seed=seed)
    return experiments.cross_validate(
        *cohort_args, GRIDS[grid], output, threshold_policy, design
    )


def fold_areas(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical",),
    grid: GridName = "lasso",
    unshuffled: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Report per-fold ROC AUC for a grid of logistic models on all cases, with folds shuffled or in row order."""
    design = TrainingDesign(test_share=0, seed=seed, shuffle=not unshuffled)
    return experiments.report_auc_by_fold(
        *_load_cohort(spark, table, wave, targets), GRIDS[grid], output, design
    )


def holdout(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical",),
    grid: GridName = "lasso",
    tuned: bool = False,
    neighbour_slack: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Compare a grid of logistic models per target on one holdout set, with a 0.5 or tuned decision threshold."""
    cohort_args = _load_cohort(spark, table, wave, targets)
    threshold_policy = PRECISION_RECALL_FLOOR_POLICY if tuned else ARGMAX_POLICY
    design = TrainingDesign(
        undersample=grid == "undersampled", neighbour_slack=neighbour_slack, seed=seed
    )
    return experiments.compare_on_holdout(
        *cohort_args, GRIDS[grid], output, threshold_policy, design
    )


def select_and_test(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("median",),
    grid: GridName = "even",
    tune_on_folds: bool = False,
    neighbour_slack: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Select the best logistic model per target by cross-validation and evaluate it on a holdout set."""
    cohort_args = _load_cohort(spark, table, wave, targets)
    design = TrainingDesign(neighbour_slack=neighbour_slack, seed=seed)
    return experiments.select_and_test(
        *cohort_args, GRIDS[grid], output, tune_on_folds, design
    )


def explain(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("median",),
    grid: GridName = "even",
    seed: int = SEED,
) -> DataFrame:
    """Report the most important features of each target's best model and validate them with rank tests."""
    return experiments.explain_best_models(
        *_load_cohort(spark, table, wave, targets),
        GRIDS[grid],
        output,
        TrainingDesign(seed=seed),
    )


def boosted_search(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical", "median"),
    balance: Literal["weights", "smote", "none"] = "weights",
    counts: Sequence[int] = (),
    trees: int = 300,
    depth: int = 6,
    rate: float = 0.05,
    neighbour_slack: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Tune the feature count for boosted trees per target, then refit and evaluate on a holdout set."""
    preset = {
        "weights": experiments.WEIGHTED_SEARCH,
        "smote": experiments.OVERSAMPLED_SEARCH,
        "none": experiments.PLAIN_SEARCH,
    }[balance]
    tree_params = replace(preset.trees, trees=trees, depth=depth, rate=rate)
    search = replace(preset, counts=tuple(counts) or preset.counts, trees=tree_params)
    design = TrainingDesign(neighbour_slack=neighbour_slack, seed=seed)
    return experiments.search_feature_count(
        *_load_cohort(spark, table, wave, targets), search, output, design
    )


def change_study(
    spark: SparkSession,
    baseline: str,
    followup: str,
    output: str,
    method: Literal["logistic", "cross-validated", "boosted"] = "logistic",
    seed: int = SEED,
) -> DataFrame:
    """Predict extreme changes in screening scores from the feature deltas between two wave tables."""
    changes = build_change_cases(
        read_subject_table(spark, baseline, BASELINE),
        read_subject_table(spark, followup, FOLLOWUP),
    )
    workflow, candidates = {
        "logistic": (experiments.select_and_test, GRIDS["even"]),
        "cross-validated": (experiments.rank_by_cross_validation, GRIDS["lasso"]),
        "boosted": (experiments.search_feature_count, experiments.PLAIN_SEARCH),
    }[method]
    return workflow(
        changes, CHANGE_TARGETS, candidates, output, design=TrainingDesign(seed=seed)
    )


def fit(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical",),
    model: Literal["Balanced", "ElasticNet", "L1"] = "Balanced",
    seed: int = SEED,
) -> DataFrame:
    """Fit one logistic model per target on all cases and save it for scoring."""
    classifier = {
        "Balanced": BALANCED_LOGISTIC,
        "ElasticNet": ELASTIC_NET,
        "L1": LASSO,
    }[model]
    return experiments.fit_final_models(
        *_load_cohort(spark, table, wave, targets),
        Model(model, classifier),
        output,
        TrainingDesign(seed=seed),
    )


def store_models(
    spark: SparkSession,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical",),
    grid: GridName = "imbalanced",
    models: Sequence[str] = (),
    shared_with: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit a grid's models, or a named subset that may include Boosted, on all cases and save the pipelines for scoring.

    If --shared-with points to the other wave's table, only the features common to both waves are used.
    """
    models_by_name = {
        model.name: model
        for model in [
            *GRIDS[grid],
            replace(publishing.FEATURE_SEARCH_MODEL, reducer=REDUCERS["KBest"]),
        ]
    }
    if unknown := set(models) - set(models_by_name):
        raise ValueError(
            f"no model is named {', '.join(sorted(unknown))}; choose from {', '.join(models_by_name)}"
        )
    cohort, target_names = _load_cohort(spark, table, wave, targets)
    cohort = cohort.without_prefix(_wave(wave).feature_prefix)
    if shared_with:
        other_wave = FOLLOWUP if wave == BASELINE.name else BASELINE
        other_features = set(
            read_subject_table(spark, shared_with, other_wave)
            .without_prefix(other_wave.feature_prefix)
            .names
        )
        cohort = cohort.select(
            [name for name in cohort.names if name in other_features]
        )
    selected_models = [models_by_name[name] for name in models] or GRIDS[grid]
    return publishing.store_models(
        cohort, target_names, selected_models, output, TrainingDesign(seed=seed)
    ).report


def publish_winners(
    spark: SparkSession,
    results: str,
    table: str,
    wave: WaveName,
    output: str,
    targets: Sequence[str] = ("clinical", "median"),
    grid: Literal["study", GridName] = "study",
    csv: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Refit and save each target's best model, based on a Parquet results table or a grid's cross-validation CSV."""
    cohort, target_names = _load_cohort(spark, table, wave, targets)
    results_df = (
        read_results_as_strings(spark, results)
        if csv
        else read_parquet(spark, results).withColumnsRenamed(MODEL_COLUMN_RENAMES)
    )
    study_models = publishing.get_study_models(_wave(wave))
    models_by_target = {
        name: study_models.get(name, []) if grid == "study" else GRIDS[grid]
        for name in target_names
    }
    unprefixed_cohort = cohort.without_prefix(_wave(wave).feature_prefix)
    return publishing.publish_winners(
        results_df,
        unprefixed_cohort,
        models_by_target,
        output,
        TrainingDesign(seed=seed),
    ).report


def score(
    spark: SparkSession, models: str, table: str, wave: WaveName, output: str
) -> DataFrame:
    """Score a subject table with saved pipelines or logistic coefficients, and report what can't be scored."""
    models_df = read_parquet(spark, models)
    cohort = read_subject_table(spark, table, _wave(wave))
    if "term" not in models_df.columns:
        return publishing.score_table(
            models_df, cohort.without_prefix(_wave(wave).feature_prefix), output
        )
    tables = {
        "scores": score_cohort(models_df, cohort),
        "inapplicable_models": inapplicable_models(models_df, cohort),
    }
    return publish(output, **tables)["scores"]


def stream(
    spark: SparkSession,
    source: Literal["recordings", "frame_tracks", "speaker_turns", "model_scores"],
    tables: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update a table from new files in a study table; without an interval, stop once caught up."""
    start_query, read_output = {
        "recordings": (
            jobs.take_in_recordings,
            lambda: jobs.read_intake_report(spark, output),
        ),
        "frame_tracks": (
            jobs.track_functionals,
            jobs.get_functionals_table(spark, output).read,
        ),
        "speaker_turns": (
            jobs.track_sessions,
            jobs.get_session_table(spark, output).read,
        ),
        "model_scores": (
            jobs.track_confusion,
            jobs.get_confusion_table(spark, output).read,
        ),
    }[source]
    start_query(
        stream_table(spark, tables, source, files_per_batch), output, interval
    ).awaitTermination()
    return read_output()


def report(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a built-in report, such as screen_features, on a directory of study tables; optionally save it as CSV."""
    reports = discover_reports()
    if name not in reports:
        raise ValueError(
            f"no report is named {name}; choose from {', '.join(sorted(reports))}"
        )
    result = reports[name](spark, tables)
    return save_results(result, output) if output else result


COMMANDS = (
    audit,
    decode,
    denoise,
    find_speakers,
    isolate_by_turns,
    isolate_by_embedding,
    isolate_from_audio,
    list_pending,
    extract_features,
    build_study_tables,
    manifest,
    package,
    prepare_baseline,
    prepare_followup,
    prepare_changes,
    screen,
    cross_validate,
    fold_areas,
    holdout,
    select_and_test,
    explain,
    boosted_search,
    change_study,
    fit,
    store_models,
    publish_winners,
    score,
    stream,
    report,
)
