"""Tests for serializing and hashing the arrays exchanged between blocks."""

import numpy as np
import pytest

from linkfield.functions.kernels import xxhash64
from linkfield.operators.parts import packed, unpack_arrays

INT64_BOUNDARY_VALUES = [-(2**63), -1, 0, 1, 2**32, 2**63 - 1]


@pytest.mark.parametrize(
    "array",
    [
        np.array([INT64_BOUNDARY_VALUES, INT64_BOUNDARY_VALUES[::-1]]),
        np.array([127, -128, 0], np.int32),
        np.array([-(2**31), 2**31 - 1], np.int32),
        np.array([65_535, 0], np.uint16),
        np.array([0.1, -0.0, np.inf, np.nan, 5e-324]),
        np.array([True, False]),
        np.empty((3, 0), np.int64),
    ],
)
def test_array_serialization_round_trip_is_bit_exact(array):
    restored = unpack_arrays(packed([(0, "array", 0, array)]))["array"]
    assert (restored.dtype, restored.shape, restored.tobytes()) == (
        array.dtype,
        array.shape,
        array.tobytes(),
    )


def test_xxhash64_matches_spark_sql_for_integers(spark):
    ids_df = spark.createDataFrame(
        [(value,) for value in INT64_BOUNDARY_VALUES], "id bigint"
    )
    expected = ids_df.selectExpr(
        "xxhash64(id)", "xxhash64(id, 5L)", "xxhash64(id, -5)"
    ).collect()
    actual = [
        xxhash64(np.array(INT64_BOUNDARY_VALUES), *extra_args)
        for extra_args in ([], [np.int64(5)], [np.int32(-5)])
    ]
    assert np.array_equal(np.column_stack(actual), expected)
