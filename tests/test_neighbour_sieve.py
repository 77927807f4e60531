"""The float32 k-NN prefilter resolves provably correct neighbours and falls back to float64 for the rest."""

import numpy as np
import pyarrow as pa
import pytest

from voxcohort.learning import neighbours
from voxcohort.matrices import to_list_array


def make_vector_block(vectors):
    keys = dict.fromkeys(("group", "probe"), np.zeros(len(vectors), np.int32))
    return pa.table(
        {**keys, "row_id": np.arange(len(vectors)), "vector": to_list_array(vectors)}
    )


def test_float32_prefilter_resolves_most_points_despite_extreme_outlier():
    vectors = np.random.default_rng(42).standard_t(4, (2100, 20))
    indices = np.arange(2100)
    vectors[7] *= 1e6
    assert (
        sum(
            len(rows)
            for rows, _, _ in neighbours._prefilter_knn_float32(
                vectors, vectors, indices, indices + 1, 5
            )
        )
        > 2050
    )
