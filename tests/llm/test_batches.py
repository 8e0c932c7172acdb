"""Tests for Arrow batch sizing and conversion to Python values."""

import pyarrow as pa
import pytest

from rowtide.llm.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    prepare_workers,
    python_values,
    slice_by_size,
)


def test_slices_cover_all_rows_including_oversized_rows():
    assert list(slice_by_size(pa.array([2, 2, 50, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(pa.array([], pa.int32()), 4)) == []


@pytest.mark.parametrize(
    "values",
    [
        [[1, 2], [], [2**63 - 1, -(2**63)], [3], [3]],
        [[1], None, [2], []],
        [[1], [None, 2**53 + 1], [2]],
        [[0.5], [1.0], []],
        [["a"], [], ["b", None]],
        ["a", None, "", "a"],
        [1, None, 2**53 + 1],
    ],
    ids=[
        "vectors",
        "null vector",
        "null component",
        "floats",
        "words",
        "texts",
        "numbers",
    ],
)
def test_conversion_preserves_values_of_sliced_arrays(values):
    for row_slice in (
        slice(None),
        slice(1, None),
        slice(1, -1),
        slice(2, None),
        slice(0, 0),
    ):
        assert repr(list(python_values(pa.array(values)[row_slice]))) == repr(
            values[row_slice]
        )


def test_vectors_are_converted_without_arrow_scalars():
    vectors = pa.array([[1, 2], [], [3]])

    class NotIterable:
        def __getattr__(self, name):
            return getattr(vectors, name)

    assert list(python_values(NotIterable())) == [[1, 2], [], [3]]


def test_batch_size_is_limited_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_SETTING, 1000)
    for session in (default_session, configured_session):
        prepare_workers(session)
    assert [
        session.conf.get(BATCH_SETTING)
        for session in (default_session, configured_session)
    ] == [str(BATCH_BYTES), "1000"]
