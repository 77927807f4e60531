"""Jobs that diarize recordings and extract the interviewee's speech."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from voxcohort.audio.frames import (
    SPEECH_PROBABILITY_THRESHOLD,
    detect_speech,
    speech_probabilities,
    find_speech_intervals,
)
from voxcohort.audio.networks import NetworkLoader, embed_segments, spectrum_model
from voxcohort.audio.splice import PostProcessor, plan_clips, plan_cuts, splice_files
from voxcohort.functions.names import (
    RECORDING_SUBJECT_PATTERN,
    file_name,
    extract_subject_id,
)
from voxcohort.functions.numeric import to_ticks
from voxcohort.operators.diarization import LinkageConfig, diarize
from voxcohort.operators.turns import BRIDGED, INTERVIEWEE, SPEAKER_KEY, exclusive_runs
from voxcohort.operators.voices import DIMENSIONS, SEGMENT_KEY, SpeakerEmbeddings
from voxcohort.runtime import (
    literal_table,
    materialize_lookup,
    materialize,
    short_batches,
)
from voxcohort.sources.files import (
    filter_listed_recordings,
    parse_worklist_entries,
    write_worklist,
)
from voxcohort.sources.store import StoredTable, publish
from voxcohort.sources.wav import get_audio_column, describe_recordings, write_wavs

# Compute segments, speaker embeddings and turns from raw audio, for a corpus that has not been diarized.


def get_readable_formats(recordings: DataFrame) -> DataFrame:
    """Return the ``rec_id`` and audio format of every readable recording."""
    return describe_recordings(
        recordings.select("rec_id", get_audio_column(recordings))
    ).where(col("rate").isNotNull())


def extract_segment_clips(
    recordings: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    finish: PostProcessor = lambda blocks: blocks,
) -> DataFrame:
    """Return the audio blocks of one padded clip per segment, keyed by the ``keys`` columns of ``plan_clips``.

    Unreadable recordings are skipped.
    """
    return splice_files(
        recordings, plan_clips(segments, get_readable_formats(recordings)), keys, finish
    )


def run_diarization(
    recordings: DataFrame,
    folder: str,
    speech_network: NetworkLoader | None = None,
    speaker_network: NetworkLoader = spectrum_model,
    threshold: float = SPEECH_PROBABILITY_THRESHOLD,
    dimensions: int = DIMENSIONS,
    linkage: LinkageConfig = LinkageConfig(),
) -> DataFrame:
    """Detect speech, embed each interval, cluster the embeddings and return the speaker turns.

    Writes ``segments`` and ``turns``, the inputs of two isolation methods. Speech is detected where the
    voice-activity network scores above ``threshold``, or by signal energy if no network is given. Pass both
    networks for study-quality results; the speaker network must have ``dimensions`` outputs.
    """
    audio_df = recordings.select("rec_id", get_audio_column(recordings))
    if speech_network:
        intervals_df = find_speech_intervals(
            speech_probabilities(audio_df, speech_network), threshold
        )
    else:
        intervals_df = detect_speech(audio_df)
    embedded_df = embed_segments(
        recordings,
        materialize(intervals_df),
        get_readable_formats(recordings),
        speaker_network,
    )
    segments = publish(folder, segments=embedded_df.select(*SEGMENT_KEY, "embedding"))[
        "segments"
    ]
    turns = diarize(segments, linkage, dimensions).select(
        *SEGMENT_KEY, format_string("SPEAKER_%02d", "speaker").alias("speaker")
    )
    return publish(folder, turns=turns)["turns"]


# Extract the interviewee's speech using diarized turns or, as a fallback, speaker embedding similarity.
#
# Both jobs write three outputs: the WAV files in ``audio``, a ``written`` table that lets a restarted job skip
# completed recordings, and a table of the ``rejected`` recordings.


def cuts_from_turns(turns: DataFrame, formats: DataFrame) -> DataFrame:
    """Plan the cuts that concatenate each interviewee's non-overlapping runs, for the recordings in ``formats``."""
    runs_df = exclusive_runs(filter_to_batch(turns, formats), [BRIDGED])
    return plan_cuts(
        runs_df.where(col("role") == INTERVIEWEE), formats, SPEAKER_KEY, "start_ms"
    )


def cuts_from_voices(
    segments: DataFrame,
    formats: DataFrame,
    dimensions: int = DIMENSIONS,
    to_ms: Callable[[str], Column] = partial(to_ticks, per_second=1000),
) -> DataFrame:
    """Plan the cuts that concatenate the patient's spans, for the recordings in ``formats``."""
    spans_df = SpeakerEmbeddings(
        filter_to_batch(segments, formats), dimensions
    ).patient_spans()
    spans_ms_df = spans_df.withColumns(
        {f"{boundary}_ms": to_ms(f"{boundary}_s") for boundary in ("start", "end")}
    )
    return plan_cuts(spans_ms_df, formats, ["rec_id"], "span_no")


def filter_to_batch(rows: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter turns or segments to a batch of recordings. The batch's ``rec_id`` range is pushed down to the scan."""
    min_id, max_id = batch_df.agg(F.min("rec_id"), F.max("rec_id")).first()
    return rows.where(col("rec_id").between(min_id, max_id)).join(
        batch_df, "rec_id", "left_semi"
    )


def write_cuts(recordings: DataFrame, cuts_df: DataFrame, folder: str) -> DataFrame:
    """Write one WAV file per ``output_name``, directly from the task that reads the source recording."""
    return splice_files(
        recordings,
        cuts_df,
        ["output_name"],
        partial(write_wavs, folder=folder, in_order=True),
    )


def interviewee_file_name() -> Column:
    """Build the output file name for the single interviewee identified from a recording's speaker embeddings."""
    return file_name(
        "%s_separated_IB-%s_adolescent_%s.wav",
        "wave",
        coalesce("subject", lit("unknown")),
        "rec_id",
    )


@dataclass(frozen=True)
class _IsolationMethod:
    """Settings that differ between turn-based and embedding-based isolation."""

    find_cuts: Callable[[DataFrame], DataFrame]
    output_name: Column
    summary: Sequence[Column]
    """Aggregate expressions that summarize the cuts of one output file."""
    summary_schema: str
    nothing_found: str


def isolate_by_turns(
    worklists: DataFrame, recordings: DataFrame, turns: DataFrame, folder: str
) -> DataFrame:
    """Write one file per interviewee in each listed recording that has a subject ID.

    Returns all files written so far, including those from earlier runs.
    """
    method = _IsolationMethod(
        find_cuts=partial(cuts_from_turns, turns),
        output_name=file_name(
            "%s_separated_IB-%s_adolescent_%s_%s.wav", "wave", "subject", *SPEAKER_KEY
        ),
        summary=(
            F.max("speaker").alias("speaker"),
            F.max("subject").alias("subject"),
            count("*").alias("n_runs"),
            F.sum(col("end_ms") - col("start_ms")).alias("kept_ms"),
        ),
        summary_schema="speaker string, subject string, n_runs bigint, kept_ms bigint",
        nothing_found="no interviewee turns",
    )
    requested_df = filter_listed_recordings(recordings, worklists).where(
        col("subject").isNotNull()
    )
    return _isolate_interviewee(recordings, requested_df, method, folder)


def isolate_by_embedding(
    worklists: DataFrame,
    recordings: DataFrame,
    segments: DataFrame,
    folder: str,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Write one file per listed recording with consistent interviewee segments. Returns all written so far."""
    method = _IsolationMethod(
        find_cuts=partial(cuts_from_voices, segments, dimensions=dimensions),
        output_name=interviewee_file_name(),
        summary=(F.sum("n_segments").alias("n_segments"), count("*").alias("n_spans")),
        summary_schema="n_segments bigint, n_spans bigint",
        nothing_found="no consistent interviewee segments",
    )
    return _isolate_interviewee(
        recordings, filter_listed_recordings(recordings, worklists), method, folder
    )


def _isolate_interviewee(
    recordings: DataFrame, requested_df: DataFrame, route: _IsolationMethod, folder: str
) -> DataFrame:
    written_table = StoredTable(recordings.sparkSession, f"{folder}/written")
    rejection_reason = when(col("rate").isNull(), "unreadable").otherwise(
        route.nothing_found
    )
    rejected_df = literal_table(
        recordings.sparkSession, [], "rec_id bigint, file_path string, problem string"
    )
    for batch_df in written_table.pending_batches(recordings, requested_df):
        with short_batches(batch_df.sparkSession):
            audio_df = batch_df.select(
                "rec_id", "file_path", "wave", "subject", get_audio_column(batch_df)
            )
            metadata_df = materialize_lookup(describe_recordings(audio_df))
            planned_cuts_df = route.find_cuts(
                metadata_df.where(col("rate").isNotNull())
            )
            cuts_df = materialize(
                planned_cuts_df.withColumn("output_name", route.output_name)
            )
            checksums_df = write_cuts(batch_df, cuts_df, f"{folder}/audio")
            file_stats_df = cuts_df.groupBy("output_name", "rec_id", "n_instants").agg(
                *route.summary
            )
            written_table.append(file_stats_df.join(checksums_df, "output_name"))
        unmatched_df = metadata_df.join(
            cuts_df.select("rec_id").distinct(), "rec_id", "left_anti"
        )
        rejected_df = rejected_df.union(
            unmatched_df.select("rec_id", "file_path", rejection_reason)
        )
    publish(folder, rejected=rejected_df)
    schema = f"rec_id bigint, {route.summary_schema}, n_instants bigint, pcm_sha256 string, output_name string"
    return written_table.appended(schema)


def find_pending_paths(
    worklists: DataFrame,
    recordings: DataFrame,
    turns: DataFrame,
    subject_pattern: str = RECORDING_SUBJECT_PATTERN,
) -> DataFrame:
    """Return the listed paths not yet diarized, each with a ``state``: ``bad_name``, ``absent`` or ``pending``."""
    paths_df = (
        parse_worklist_entries(worklists)
        .groupBy("file_path")
        .agg(
            count("*").alias("n_lines"), F.min(struct("folder", "name")).alias("entry")
        )
    )
    diarized_df = turns.select("rec_id", lit(True).alias("done")).distinct()
    recording_status_df = (
        recordings.join(diarized_df, "rec_id", "left")
        .groupBy("file_path")
        .agg(F.min("rec_id").alias("rec_id"), F.max("done").alias("done"))
    )
    subject = extract_subject_id("file_path", subject_pattern)
    state = (
        when(subject.isNull(), "bad_name")
        .when(col("rec_id").isNull(), "absent")
        .otherwise("pending")
    )
    return (
        paths_df.join(recording_status_df, "file_path", "left")
        .where(col("done").isNull())
        .select(
            "file_path",
            "n_lines",
            subject.alias("subject"),
            "rec_id",
            state.alias("state"),
            "entry.*",
        )
    )


def write_pending_worklist(
    worklists: DataFrame,
    recordings: DataFrame,
    turns: DataFrame,
    folder: str,
    subject_pattern: str = RECORDING_SUBJECT_PATTERN,
) -> DataFrame:
    """Write the pending file names as a new worklist, for resuming a run or for the fallback method.

    Returns all listed paths not yet diarized, regardless of state.
    """
    paths_df = materialize(
        find_pending_paths(worklists, recordings, turns, subject_pattern)
    )
    write_worklist(paths_df.where(col("state") == "pending"), folder)
    return paths_df.drop("folder", "name")


# Isolate the interviewee from raw audio, using a voice-activity network and a speaker network.
#
# The output folder contains the WAV files in ``audio``, a ``finished`` table that lets a restarted job skip
# processed recordings, and a table of the listed paths that were ``rejected``.

_PROCESSED_SCHEMA = (
    "rec_id bigint, status string, n_frames bigint, n_segments bigint, speech_ms bigint, n_kept bigint, "
    "span_starts_ms array<bigint>, span_ends_ms array<bigint>, n_instants bigint, pcm_sha256 string, output_name string"
)


@dataclass(frozen=True)
class SpeechModelConfig:
    """Voice-activity and speaker networks, with the per-frame speech probability threshold and embedding size."""

    speech_network: NetworkLoader
    speaker_network: NetworkLoader
    threshold: float = SPEECH_PROBABILITY_THRESHOLD
    dimensions: int = DIMENSIONS


def isolate_from_audio(
    worklists: DataFrame,
    recordings: DataFrame,
    model_config: SpeechModelConfig,
    folder: str,
) -> DataFrame:
    """Detect and embed speech in each listed recording, identify the interviewee and write their audio.

    Returns one row per readable recording with its detection results and a ``status``: ``no_speech``,
    ``no_interviewee`` or ``written``. Missing or unreadable files are only reported in ``rejected``.
    """
    finished_table = StoredTable(recordings.sparkSession, f"{folder}/finished")
    listed_df = filter_listed_recordings(recordings, worklists)
    for batch_df in finished_table.pending_batches(recordings, listed_df):
        with short_batches(batch_df.sparkSession):
            finished_table.append(
                _process_batch(batch_df, model_config, f"{folder}/audio")
            )
    finished_df = finished_table.appended(_PROCESSED_SCHEMA)
    paths_df = parse_worklist_entries(worklists).select("file_path").distinct()
    missing_df = paths_df.join(recordings, "file_path", "left_anti").withColumn(
        "problem", lit("absent")
    )
    unreadable_df = listed_df.join(finished_df, "rec_id", "left_anti").select(
        "file_path", lit("unreadable")
    )
    publish(folder, rejected=missing_df.union(unreadable_df))
    return finished_df


def _process_batch(
    batch_df: DataFrame, model_config: SpeechModelConfig, audio_folder: str
) -> DataFrame:
    """Write the interviewee audio for a batch of recordings and return their rows for the ``finished`` table."""
    metadata_df = describe_recordings(
        batch_df.select("rec_id", "wave", "subject", get_audio_column(batch_df))
    )
    formats = materialize_lookup(metadata_df.where(col("rate").isNotNull()))
    frame_scores_df = speech_probabilities(
        batch_df.select("rec_id", get_audio_column(batch_df)),
        model_config.speech_network,
    )
    segments = materialize(
        find_speech_intervals(frame_scores_df, model_config.threshold)
    )
    embedded_df = embed_segments(
        batch_df, segments, formats, model_config.speaker_network
    )
    embeddings_df = materialize(embedded_df.select(*SEGMENT_KEY, "embedding"))
    planned_cuts_df = cuts_from_voices(
        embeddings_df, formats, model_config.dimensions, _frame_boundary_ms
    )
    cuts_df = materialize(
        planned_cuts_df.withColumn("output_name", interviewee_file_name())
    )

    speech_stats_df = segments.groupBy("rec_id").agg(
        count("*").alias("n_segments"),
        F.sum(_frame_boundary_ms("end_s") - _frame_boundary_ms("start_s")).alias(
            "speech_ms"
        ),
    )
    sorted_spans = sort_array(
        collect_list(struct("span_no", "start_ms", "end_ms"))
    ).alias("spans")
    file_stats_df = cuts_df.groupBy("rec_id", "output_name", "n_instants").agg(
        F.sum("n_segments").alias("n_kept"), sorted_spans
    )
    status = when(col("n_segments") == 0, "no_speech").when(
        col("n_kept") == 0, "no_interviewee"
    )
    boundary_columns = {
        f"span_{boundary}s_ms": coalesce(f"spans.{boundary}_ms", array())
        for boundary in ("start", "end")
    }
    return (
        formats.select("rec_id")
        .join(
            frame_scores_df.groupBy("rec_id").agg(count("*").alias("n_frames")),
            "rec_id",
            "left",
        )
        .join(speech_stats_df, "rec_id", "left")
        .join(
            file_stats_df.join(
                write_cuts(batch_df, cuts_df, audio_folder), "output_name"
            ),
            "rec_id",
            "left",
        )
        .fillna(0, ["n_frames", "n_segments", "speech_ms", "n_kept"])
        .withColumns({"status": status.otherwise("written"), **boundary_columns})
        .drop("spans")
    )


def _frame_boundary_ms(seconds: str) -> Column:
    """Convert a frame boundary from seconds to milliseconds.

    Boundaries fall on whole milliseconds, so the value is rounded; truncation could be off by one.
    """
    return F.round(col(seconds) * 1000).cast("bigint")
