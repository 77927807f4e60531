"""Tests for speaker turns and diarization against per-millisecond and naive clustering references."""

import itertools
import random

import numpy as np
import pytest

from tests.support import INF, NAN, assert_rows, table, tuples
from voxcohort.operators.diarization import LinkageConfig, diarize
from voxcohort.operators.turns import (
    BRIDGED,
    EXACT,
    active_speakers,
    exclusive_runs,
    speaker_roles,
)
from voxcohort.operators.voices import SpeakerEmbeddings
from voxcohort.sources.tables import SCHEMAS


def make_speaker_turns(spark, *turns_in_ms):
    rows = [
        (rec_id, (start + 0.5) / 1000, (end + 0.5) / 1000, speaker)
        for rec_id, start, end, speaker in turns_in_ms
    ]
    return table(spark, SCHEMAS["speaker_turns"], *rows)


def test_runs_bridge_silence_and_stop_at_overlap(spark, either_way):
    example = [
        (1, 0, 1000, "A"),
        (1, 800, 2000, "B"),
        (1, 2500, 3000, "B"),
        (1, 3500, 4000, "A"),
    ]
    interrupted = [
        (2, 0, 100, "A"),
        (2, 40, 60, "B"),
        (2, 10, 30, "A"),
        (2, 200, 201, "B"),
    ]
    same_end_time = [(3, 0, 50, "B"), (3, 20, 50, "A")]
    invalid = [(1, NAN, 9, "C"), (1, 5, INF, "C"), (1, 7, 7, "C"), (1, -20, 5, "C")]
    turns = make_speaker_turns(
        spark, *example, *example, *interrupted, *same_end_time, *invalid
    )
    runs = exclusive_runs(turns, [BRIDGED]).drop("mode")
    expected = [(1, 0, 800, "A"), (1, 1000, 3500, "B"), (1, 3500, 3999, "A")]
    assert_rows(
        runs.drop("role"),
        [
            *expected,
            (2, 0, 40, "A"),
            (2, 60, 200, "A"),
            (2, 200, 200, "B"),
            (3, 0, 20, "B"),
        ],
    )


def test_timeline_matches_per_millisecond_reference(spark, either_way):
    rng = random.Random(4)
    starts = [rng.randrange(0, 8000, 5) for _ in range(1000)]
    turns = [
        (1, start, start + rng.choice([5, 5, 10, 25]), rng.choice("ABC"))
        for start in starts
    ] + [(1, 90, 250, "D")]

    def get_speakers_at(ms):
        return sorted(
            {speaker for _, start, end, speaker in turns if start <= ms < end}
        )

    intervals = [
        (speakers, list(group))
        for speakers, group in itertools.groupby(range(8100), get_speakers_at)
        if speakers
    ]
    turns_df = make_speaker_turns(spark, *turns)
    assert_rows(
        active_speakers(turns_df),
        [(1, ms[0], ms[-1] + 1, len(speakers), speakers) for speakers, ms in intervals],
    )
    exact = [
        (1, EXACT, ms[0], ms[-1] + 1, speakers[0])
        for speakers, ms in intervals
        if len(speakers) == 1
    ]
    run_starts = [
        (speakers, next(group)[1][0])
        for speakers, group in itertools.groupby(
            intervals, lambda interval: interval[0]
        )
    ]
    run_ends = [start for _, start in run_starts[1:]] + [intervals[-1][1][-1]]
    bridged = [
        (1, BRIDGED, start, end, speakers[0])
        for (speakers, start), end in zip(run_starts, run_ends, strict=True)
        if len(speakers) == 1
    ]
    assert_rows(exclusive_runs(turns_df).drop("role"), exact + bridged)


def test_interviewer_tie_is_broken_by_shorter_first_turn(spark):
    roles = speaker_roles(
        make_speaker_turns(
            spark, (1, 0, 50, "A"), (1, 0, 20, "B"), (1, 10, 90, "B"), (1, 10, 90, "B")
        )
    )
    assert_rows(
        roles, [(1, "A", "adolescent", 1, 0, 50), (1, "B", "interviewer", 2, 0, 90)]
    )


def segments(spark, vectors, times=None):
    times = times or [(i, i + 1) for i in range(len(vectors))]
    return table(
        spark,
        SCHEMAS["voice_segments"],
        *[(1, *interval, v) for interval, v in zip(times, vectors, strict=True)]
    )


def test_roles_use_first_valid_embedding_as_reference(spark):
    vectors = [None, [NAN, 1], [1], [1, 0], [4, 3], [3, 4], [0, 0]]
    roles = (
        SpeakerEmbeddings(segments(spark, vectors), dimensions=2)
        .roles()
        .select("segment_no", "cosine", "role")
    )
    assert_rows(
        roles,
        [
            (1, 1, "interviewer"),
            (2, 0.8, "interviewer"),
            (3, 0.6, "patient"),
            (4, None, "patient"),
        ],
    )


def test_consistency_check_rejects_outlier_patient_segments(spark, either_way):
    embeddings = SpeakerEmbeddings(
        segments(spark, [[-1, 0], [0, 1], [0, 2], [1, 0], [0, 0]]), dimensions=2
    )
    expected = [
        (1, 2, 0.894427, True),
        (1, 3, 0.894427, True),
        (1, 4, 0.447214, False),
        (1, 5, None, False),
    ]
    assert_rows(embeddings.consistency(), expected, tolerance=1e-6)


def test_spans_bridge_twenty_second_gaps_and_end_at_last_segment(spark):
    times = [(0, 0.5), (0, 5), (25, 30), (50.5, 150), (60, 70), (60, 70)]
    spans = SpeakerEmbeddings(
        segments(spark, [[1, 0]] + [[0, 1]] * 5, times), dimensions=2
    ).patient_spans()
    assert_rows(spans, [(1, 1, 0, 30, 2), (1, 2, 50.5, 70, 2)])


def reference_agglomerative_clustering(vectors, linkage):
    """Return speaker labels from naive centroid linkage, recomputing all pairwise distances after each merge."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    clusters = [[i] for i in range(len(unit_vectors))]
    while len(clusters) > 1:
        centroids = [unit_vectors[members].mean(axis=0) for members in clusters]
        pairs = itertools.combinations(range(len(clusters)), 2)
        distance, first, second = min(
            (np.linalg.norm(centroids[a] - centroids[b]), a, b) for a, b in pairs
        )
        if distance > linkage.max_distance:
            break
        clusters[first] += clusters.pop(second)
    unit_centroids = [
        unit_vectors[members].sum(axis=0)
        / np.linalg.norm(unit_vectors[members].sum(axis=0))
        for members in clusters
    ]
    large_clusters = [
        i for i, members in enumerate(clusters) if len(members) >= linkage.min_size
    ]
    assignments = {}
    for i, members in enumerate(clusters):
        nearest = (
            large_clusters[
                np.argmax(
                    [unit_centroids[j] @ unit_centroids[i] for j in large_clusters]
                )
            ]
            if large_clusters
            else i
        )
        assignments |= dict.fromkeys(members, nearest)
    labels = [assignments[i] for i in range(len(unit_vectors))]
    return [list(dict.fromkeys(labels)).index(cluster) for cluster in labels]


def make_noisy_embeddings(seed, count, noise):
    rng = np.random.default_rng(seed)
    vectors = np.eye(6)[
        rng.choice(4, count, p=[0.45, 0.4, 0.1, 0.05])
    ] + noise * rng.normal(size=(count, 6))
    return np.vstack([vectors, vectors[:3]]).astype(np.float32).astype(float)


def test_diarization_matches_naive_clustering(spark):
    recordings = [
        make_noisy_embeddings(seed, *params)
        for seed, params in enumerate([(60, 0.2), (50, 0.3), (9, 0.1), (1, 0.1)])
    ]
    rows = [
        (rec_id, i + 1, i + 2, v.tolist())
        for rec_id, vectors in enumerate(recordings)
        for i, v in enumerate(vectors)
    ]
    zero_vector_rows = [(rec_id, 0, 1, [0.0] * 6) for rec_id in range(len(recordings))]
    actual = diarize(
        table(spark, SCHEMAS["voice_segments"], *rows, *rows[:5], *zero_vector_rows),
        dimensions=6,
    )
    expected = [
        (rec_id, i + 2, i + 1, i + 2, speaker)
        for rec_id, vectors in enumerate(recordings)
        for i, speaker in enumerate(
            reference_agglomerative_clustering(vectors, LinkageConfig())
        )
    ]
    assert_rows(actual, expected)


@pytest.mark.parametrize("noise", [0.2, 0.3])
def test_diarization_is_exact_regardless_of_size_limits(spark, noise, either_way):
    vectors = make_noisy_embeddings(7, 80, noise)
    actual = diarize(segments(spark, vectors.tolist()), dimensions=6).select(
        "segment_no", "speaker"
    )
    assert sorted(tuples(actual)) == list(
        enumerate(reference_agglomerative_clustering(vectors, LinkageConfig()), 1)
    )


@pytest.mark.parametrize(
    ("noise", "linkage"),
    [(0.05, LinkageConfig()), (1.0, LinkageConfig(max_distance=0.01))],
)
def test_chunked_clustering_matches_reference_for_well_separated_speakers(
    spark, noise, linkage
):
    vectors = make_noisy_embeddings(7, 80, noise)[:80]
    actual = diarize(segments(spark, vectors.tolist()), linkage, 6, stretch=16).select(
        "segment_no", "speaker"
    )
    assert sorted(tuples(actual)) == list(
        enumerate(reference_agglomerative_clustering(vectors, linkage), 1)
    )
