"""Tests for the JSON archive's input scan count and its handling of skewed days and edge-case rows."""

import pytest

from rowtide.functions.times import DAY_MS
from rowtide.sources.archive import JsonArchive
from rowtide.sources.inputs import EVENT_SCHEMA
from tests.helpers import assert_rows


def bare_event(seq, table="orders", ms=0):
    return (seq, None, 0, table, "INSERT", ms, None, None)


def test_events_are_read_once_to_sample_and_once_to_write(spark, folder):
    events = [bare_event(seq, ms=seq % 3 * DAY_MS) for seq in range(300)]
    read_count = spark.sparkContext.accumulator(0)

    def count_read(event):
        read_count.add(1)
        return event

    archive = JsonArchive(spark, folder)
    archive.add(
        spark.createDataFrame(
            spark.sparkContext.parallelize(events, 2).map(count_read), EVENT_SCHEMA
        )
    )
    assert read_count.value == 2 * len(events)
    assert_rows(archive.read(), events)


@pytest.mark.parametrize("copies", [0, 1, 200], ids=["single", "twice", "crowded"])
def test_deduplicates_and_keeps_events_with_missing_table_or_timestamp(
    spark, folder, copies
):
    edge_cases = [
        bare_event(-1, table=None),
        bare_event(-2, table=""),
        bare_event(-3, ms=None),
        bare_event(2**63 - 1, ms=-1),
    ]
    events = [*map(bare_event, range(100)), *edge_cases]
    archive = JsonArchive(spark, folder)
    archive.add(spark.createDataFrame(events + edge_cases * copies, EVENT_SCHEMA))
    assert_rows(archive.read(), events)


def test_keeps_event_with_null_seq(spark, folder):
    events = [bare_event(None), bare_event(1), bare_event(2)]
    archive = JsonArchive(spark, folder)
    archive.add(spark.createDataFrame(events * 2, EVENT_SCHEMA))
    assert_rows(archive.read(), events)


def test_empty_input_produces_empty_archive(spark, folder):
    archive = JsonArchive(spark, folder)
    archive.add(spark.createDataFrame([], EVENT_SCHEMA))
    assert_rows(archive.read(), [])
