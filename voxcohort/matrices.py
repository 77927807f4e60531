"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column, replacing NaN with null."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def group_row_indices(
    keys: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value of an integer column, paired with its row indices."""
    values = keys.to_numpy()
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]), strict=False)


def to_bytes(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize rows to one Arrow IPC binary value, which Spark transfers far faster than individual rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write(table)
    return sink.getvalue().to_pybytes()


def from_bytes(payload: pa.Scalar) -> pa.Table:
    """Deserialize a table written by ``to_bytes``."""
    return pa.ipc.open_stream(payload.as_py()).read_all()
