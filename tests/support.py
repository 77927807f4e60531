"""Helpers to build small inputs and to compare results."""

import io
import math
import wave
from contextlib import contextmanager

import numpy as np
import pyarrow.parquet as pq

from voxcohort import runtime
from voxcohort.functions.names import extract_subject_id
from voxcohort.operators.features import FeatureTable
from voxcohort.runtime import literal_table

SMALL_LIMITS = {
    runtime.ROWS_PER_TASK: 4,
    runtime.CELLS_PER_TASK: 32,
    runtime.INSTANTS_PER_TILE: 1500,
    runtime.BROADCAST_BYTES: 1,
}
NAN, INF = math.nan, math.inf


@contextmanager
def limits(spark, values):
    """Temporarily override session limits, disabling AQE coalescing so small range partitions stay separate."""
    settings = {limit.key: value for limit, value in values.items()}
    if settings:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def table(spark, schema, *rows):
    return literal_table(spark, rows, schema)


def read_parquet_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def tuples(rows):
    """Collect the rows of a DataFrame or an Arrow table as plain tuples."""
    columns = (rows.toArrow() if hasattr(rows, "toArrow") else rows).columns
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def close(actual, expected, tolerance):
    if isinstance(expected, list | tuple) and isinstance(actual, list | tuple):
        return len(actual) == len(expected) and all(
            map(close, actual, expected, [tolerance] * len(actual))
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that a DataFrame matches the expected tuples in any order, comparing floats within the tolerance."""
    actual = tuples(df)
    float_mask = [dtype in ("double", "array<double>") for _, dtype in df.dtypes]

    def sort_key(row):
        cells = list(zip(row, float_mask, strict=True))
        numbers = [
            value if isinstance(value, int | float) else -INF
            for value, is_float in cells
            if is_float
        ]
        return [str(value) for value, is_float in cells if not is_float], np.round(
            numbers, 6
        ).tolist()

    expected = [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def wav_bytes(samples, rate=8000):
    """Encode integer samples, one column per channel, as a 16-bit PCM WAV file."""
    samples = np.asarray(samples).astype("<i2")
    stream = io.BytesIO()
    with wave.open(stream, "wb") as file:
        file.setparams(
            (samples.shape[1] if samples.ndim == 2 else 1, 2, rate, 0, "NONE", "")
        )
        file.writeframes(samples.tobytes())
    return stream.getvalue()


def read_wav(content):
    """Decode to (sample rate, frames x channels array) with the stdlib reader; ``None`` if invalid or truncated."""
    try:
        with wave.open(io.BytesIO(content)) as file:
            samples = np.frombuffer(file.readframes(file.getnframes()), "<i2")
            return file.getframerate(), samples.reshape(
                file.getnframes(), file.getnchannels()
            )
    except (wave.Error, EOFError, ValueError):
        return None


def to_mono(samples):
    return samples.mean(axis=1) / 32768


def synthesize_voice(seconds, f0=140.0, rate=8000, noise=100, seed=0):
    """Generate integer samples of a harmonic tone with white noise."""
    time = np.arange(int(seconds * rate)) / rate
    harmonics = (
        sum(np.sin(2 * np.pi * f0 * k * time) / k for k in range(1, 6)) if f0 else 0
    )
    return np.rint(
        6000 * harmonics + noise * np.random.default_rng(seed).normal(size=len(time))
    ).astype(int)


def recordings(spark, files, wave_name="T1"):
    """Build a recordings DataFrame from a name-to-bytes mapping, with 1-based IDs and paths under ``/audio``."""
    rows = [
        (i, f"/audio/{name}", wave_name, content)
        for i, (name, content) in enumerate(files.items(), 1)
    ]
    recordings_df = table(
        spark, "rec_id bigint, file_path string, wave string, wav_bytes binary", *rows
    )
    return recordings_df.withColumn("subject", extract_subject_id("file_path"))


def cohort(spark, features, **labels):
    """Build a subject FeatureTable from a feature matrix and label lists, naming features ``x00``, ``x01``, etc."""
    vectors = [
        [None if math.isnan(value) else value for value in row]
        for row in np.asarray(features, float).tolist()
    ]
    schema = ", ".join(
        ["row_id bigint", *[f"{name} int" for name in labels], "features array<double>"]
    )
    label_columns = [np.asarray(values).tolist() for values in labels.values()]
    df = table(
        spark, schema, *zip(range(len(vectors)), *label_columns, vectors, strict=True)
    )
    return FeatureTable(df, [f"x{i:02d}" for i in range(np.shape(features)[1])])
