"""Per-recording acoustic feature extraction: six statistics for each measure in four feature families.

The families are ``paa`` (short-term measures and their deltas), ``phon`` (phonation), ``pros`` (prosody)
and ``art`` (articulation). Features are named ``<family>_<measure>_<statistic>``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, inline, inline_outer, lit, log10

from voxcohort.audio.blocks import get_signal_keys
from voxcohort.audio.frames import FRAME_TILING, changes_in, measure_tile
from voxcohort.audio.measures import (
    BARK,
    CHROMA,
    FORMANTS,
    MFCC,
    PITCH,
    SPECTRAL_SHAPE,
    TIME_DOMAIN,
    VOICING,
    Measure,
)
from voxcohort.audio.tiles import Tile, analyse_tiles
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.skew import apply_with_skew_split
from voxcohort.operators.summaries import (
    MOMENTS_TYPE,
    feature_names,
    functionals,
    merge_moments,
    partial_moments,
    pivot_statistics_to_features,
)
from voxcohort.operators.tracks import (
    PHONATION_MEASURES,
    PROSODY_MEASURES,
    phonation_measures,
    compute_prosody_measures,
)
from voxcohort.runtime import materialize

_STATIC_GROUPS = (TIME_DOMAIN, SPECTRAL_SHAPE, MFCC, CHROMA)
_SHORT_TERM_GROUPS = (*_STATIC_GROUPS, *map(changes_in, _STATIC_GROUPS))
_SPECTRAL_GROUPS = (BARK, MFCC, changes_in(MFCC), changes_in(changes_in(MFCC)))
_FORMANT_TRACKS = (FORMANTS, changes_in(FORMANTS), changes_in(changes_in(FORMANTS)))
_ARTICULATION_GROUPS = (*_SPECTRAL_GROUPS, *_FORMANT_TRACKS, changes_in(VOICING))
_CONTOURS_TYPE = (
    "array<struct<frame_no: bigint, f0: double, amplitude: double, energy: double>>"
)
TILE_SUMMARY_SCHEMA = f"moments {MOMENTS_TYPE}, contours {_CONTOURS_TYPE}"

SHORT_TERM_MEASURES = tuple(
    name for measure in _SHORT_TERM_GROUPS for name in measure.names
)
_VOICED_MEASURES = tuple(name for measure in _FORMANT_TRACKS for name in measure.names)
# Exclude the first cepstral coefficient from articulation because it only reflects frame loudness.
_TRANSITION_MEASURES = tuple(
    name
    for measure in _SPECTRAL_GROUPS
    for name in measure.names
    if not name.endswith("mfcc_1")
)
ARTICULATION_MEASURES = (
    *_VOICED_MEASURES,
    *[
        f"{kind}_{name}"
        for kind in ("onset", "offset")
        for name in _TRANSITION_MEASURES
    ],
)

_MEASURES_BY_FAMILY = {
    "phon": PHONATION_MEASURES,
    "art": ARTICULATION_MEASURES,
    "pros": PROSODY_MEASURES,
    "paa": SHORT_TERM_MEASURES,
}
MEASURES = tuple(
    f"{family}_{name}"
    for family, names in _MEASURES_BY_FAMILY.items()
    for name in names
)
FEATURES = tuple(feature_names(MEASURES))


def summarise_articulation(audio: DataFrame) -> DataFrame:
    """Compute statistics of the formants and of the spectrum at voicing onsets and offsets, per signal and ``measure``."""

    def compute_tile_moments(tile: Tile) -> dict | None:
        frames = _measure_tile_by_name(tile, _ARTICULATION_GROUPS)
        return frames and {"moments": partial_moments(_compute_articulation(frames))}

    tiles = analyse_tiles(
        audio, FRAME_TILING, compute_tile_moments, f"moments {MOMENTS_TYPE}"
    )
    return _merge_tile_moments(tiles, get_signal_keys(audio), ARTICULATION_MEASURES)


def acoustic_features(audio: DataFrame) -> FeatureTable:
    """Return ``n_frames`` and the ``FEATURES`` for each signal with at least one frame. Undefined features are null.

    The audio is analysed in a single pass. Each tile is reduced to mergeable moments of its frames and the
    three contours (f0, amplitude and energy) used to compute phonation and prosody.
    """
    return features_from_summaries(
        analyse_tiles(audio, FRAME_TILING, summarise_tile, TILE_SUMMARY_SCHEMA),
        get_signal_keys(audio),
    )


def features_from_summaries(summaries: DataFrame, keys: Sequence[str]) -> FeatureTable:
    """Compute ``acoustic_features`` from precomputed tile summaries."""
    tiles = materialize(summaries)
    contours = tiles.select(*keys, inline_outer("contours")).withColumn(
        "energy_db", 10 * log10("energy")
    )

    def summarise_contours(df: DataFrame, max_group_size: int) -> DataFrame:
        phonation = _add_family_prefix(
            "phon",
            functionals(
                phonation_measures(df, keys, max_group_size), [*keys, "measure"]
            ),
        )
        prosody = _add_family_prefix(
            "pros",
            functionals(
                compute_prosody_measures(df, keys, max_group_size), [*keys, "measure"]
            ),
        )
        return phonation.unionByName(prosody)

    frame_measures = [
        f"{family}_{name}"
        for family in ("art", "paa")
        for name in _MEASURES_BY_FAMILY[family]
    ]
    summary = apply_with_skew_split(contours, keys, summarise_contours).unionByName(
        _merge_tile_moments(tiles, keys, frame_measures)
    )
    return pivot_statistics_to_features(summary, keys, MEASURES).transform(
        DataFrame.withColumnRenamed, "n", "n_frames"
    )


def _measure_tile_by_name(
    tile: Tile, measures: Sequence[Measure]
) -> dict[str, np.ndarray] | None:
    """Return per-frame arrays keyed by ``frame_no`` and measure name, or None if the tile has no frames."""
    if not (measurements := measure_tile(tile, measures)):
        return None
    names = [name for measure in measures for name in measure.names]
    return {
        "frame_no": measurements[0],
        **dict(zip(names, measurements[1].T, strict=True)),
    }


def _compute_articulation(frames: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of ``ARTICULATION_MEASURES`` per frame, with NaN for measures that don't apply to the frame."""
    spectrum = np.column_stack([frames[name] for name in _TRANSITION_MEASURES])
    voicing_delta = frames["delta_voiced"][:, None]
    transition_spectra = [
        np.where(mask, spectrum, np.nan)
        for mask in (voicing_delta > 0, voicing_delta < 0)
    ]
    return np.column_stack(
        [*[frames[name] for name in _VOICED_MEASURES], *transition_spectra]
    )


def summarise_tile(tile: Tile) -> dict | None:
    """Return the ``TILE_SUMMARY_SCHEMA`` row for a ``FRAME_TILING`` tile, or None if no frame starts in it."""
    if not (
        frames := _measure_tile_by_name(
            tile, [*_SHORT_TERM_GROUPS, *_ARTICULATION_GROUPS, PITCH]
        )
    ):
        return None
    values = np.column_stack(
        [_compute_articulation(frames), *[frames[name] for name in SHORT_TERM_MEASURES]]
    )
    contours = pa.record_batch(
        {name: frames[name] for name in ("frame_no", "f0", "amplitude", "energy")}
    )
    contours_array = pa.ListArray.from_arrays(
        [0, len(contours)], contours.to_struct_array()
    )
    return {"moments": partial_moments(values), "contours": contours_array}


def _merge_tile_moments(
    tiles: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    tile_moments = FeatureTable(tiles.select(*keys, inline("moments")), names)
    return tile_moments.named(
        merge_moments(tile_moments.rows, [*keys, "slot"]), "measure"
    )


def _add_family_prefix(family: str, summary: DataFrame) -> DataFrame:
    return summary.withColumn("measure", concat(lit(f"{family}_"), "measure"))
