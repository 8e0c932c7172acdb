"""Tests for the topic and its wire format against a byte-level reference encoder and decoder."""

import json
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.functions.images import image_texts
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators import transport
from rowtide.plans import ingest, topic
from rowtide.plans.common_sql import IMAGE_FIELDS, INTEGER_TYPES
from rowtide.shop import get_table
from rowtide.sources.inputs import RECORD_SCHEMA, Inputs
from rowtide.sources.topic import FolderTopic, from_kafka, to_kafka
from tests import plain_wire
from tests.builders import event, feed
from tests.helpers import assert_rows


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_row_image(decoded):
    _, operation, _, before, after = decoded
    return before if operation == "DELETE" else after


def proper_key(decoded):
    return (
        f"{decoded[0]}:{get_row_image(decoded)[0]}"
        if get_row_image(decoded)
        else "unknown:0"
    )


def text(values):
    return values and "|".join(map(str, values))


def get_row_with_defaults(decoded, field_names):
    """Return the row image's ID and selected fields as pipe-delimited text, with nulls as 0 or an empty string."""
    row = dict(zip(IMAGE_FIELDS[decoded[0]][1], get_row_image(decoded) or []))
    return row.get("id") or 0, text(
        [row.get(name) or (0 if name in INTEGER_TYPES else "") for name in field_names]
    )


def archived(row):
    struct_field = IMAGE_FIELDS.get(row["table_name"], [None])[0]
    images = [
        (row[image_col] or {}).get(struct_field)
        for image_col in ("before_image", "after_image")
    ]
    return (
        row["table_name"],
        row["operation"],
        row["event_ms"],
        *(image and list(image.values()) for image in images),
    )


def read_logged_changes(data_dir):
    """Yield (message, event) for each WAL row change with preceding relation metadata."""
    relations = sorted(
        read(data_dir, "wal_relations"), key=lambda relation: relation["lsn"]
    )

    def cast_value(name, value):
        if name not in INTEGER_TYPES:
            return value or ""
        digits = value[1:] if value and value[0] in "+-" else value or ""
        bound = 2**31 if INTEGER_TYPES[name] == "INT" else 2**63
        return (
            int(value)
            if digits.isascii() and digits.isdigit() and -bound <= int(value) < bound
            else 0
        )

    def build_row_image(relation, values):
        if values is None or relation["table_name"] not in IMAGE_FIELDS:
            return None
        values_by_column = dict(
            zip(
                relation["column_names"],
                values + [None] * len(relation["column_names"]),
            )
        )
        return [
            cast_value(name, values_by_column.get(name))
            for name in IMAGE_FIELDS[relation["table_name"]][1]
        ]

    for message in read(data_dir, "wal_messages"):
        kind = message["kind"]
        prior_relations = [
            r
            for r in relations
            if r["relation_id"] == message["relation_id"] and r["lsn"] < message["lsn"]
        ]
        if prior_relations and kind in ("INSERT", "UPDATE", "DELETE"):
            before = (
                None
                if kind == "INSERT"
                else build_row_image(prior_relations[-1], message["old_values"])
            )
            after = (
                None
                if kind == "DELETE"
                else build_row_image(prior_relations[-1], message["new_values"])
            )
            yield message, (
                prior_relations[-1]["table_name"],
                kind,
                message["received_ms"],
                before,
                after,
            )


def read_distinct_records(data_dir):
    """Return (record, event) pairs deduplicated and sorted by partition and offset; event is None if malformed."""
    records = {
        (row["partition_no"], row["offset_no"]): row
        for row in read(data_dir, "topic_records")
    }
    return [
        (row, plain_wire.decode(row["msg_value"])) for _, row in sorted(records.items())
    ]


def assert_one_partition_per_key(records):
    key_partitions = {(row.msg_key, row.partition_no) for row in records}
    assert len(key_partitions) == len(dict(key_partitions))
    assert len(key_partitions) < 100 or set(dict(key_partitions).values()) == {0, 1, 2}


def test_ingestor_encodes_every_change_with_relation_metadata(spark, data_dir):
    records = ingest.ingest_log_to_topic(spark, data_dir)
    expected = [
        (m["lsn"], m["received_ms"], proper_key(e), plain_wire.encode(*e).hex())
        for m, e in read_logged_changes(data_dir)
    ]
    assert_rows(records.drop("partition_no"), expected)
    assert_one_partition_per_key(records.collect())


def test_published_events_have_contiguous_offsets_in_seq_order(spark, data_dir):
    records = sorted(topic.publish_change_events(spark, data_dir).collect())
    expected = {
        (
            row["seq"],
            "unknown:0" if row["msg_key"] is None else row["msg_key"],
            plain_wire.encode(*archived(row)).hex(),
        )
        for row in read(data_dir, "cdc_events")
    }
    assert_rows([(row.seq, row.msg_key, row.value_hex) for row in records], expected)
    assert_one_partition_per_key(records)
    for partition in range(3):
        offsets = [row.offset_no for row in records if row.partition_no == partition]
        assert offsets == list(range(len(offsets)))


def test_encoding_handles_length_and_integer_boundaries(spark):
    numbers = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(2 ** (7 * n) - delta for n in range(1, 9) for delta in (0, 1)),
    ]
    events = [
        event(number, "order_items", "INSERT", number, 1, None, -(2**31))
        for number in numbers
    ]
    lengths = [0, 123, 125, 127, 128, 16384]
    events += [
        event(1, "users", "DELETE", None, "é" * (length // 2) + "x" * (length % 2))
        for length in lengths
    ]
    events += [event(1, "users", "INSERT", 1, "x" * 2**21), event(0, "", "")]
    events_df = feed(spark, events)
    expected = [
        (row.seq, plain_wire.encode(*archived(row.asDict(recursive=True))))
        for row in events_df.collect()
    ]
    assert_rows(transport.encode(events_df).select("seq", "msg_value"), expected)


def test_decoding_flags_exactly_the_malformed_records(spark, data_dir):
    expected = [
        (
            row["partition_no"],
            row["offset_no"],
            e is None,
            *([None] * 5 if e is None else [*e[:3], *map(text, e[3:])]),
        )
        for row, e in read_distinct_records(data_dir)
    ]
    assert_rows(topic.decode_topic_records(spark, data_dir), expected)


def test_consumer_accounts_for_every_record(spark, data_dir, tmp_path):
    records = [
        (row, plain_wire.decode(row["msg_value"]))
        for row in read(data_dir, "topic_records")
    ]
    expected = [
        (
            row["partition_no"],
            row["offset_no"],
            *e[:3],
            *get_row_with_defaults(e, get_table(e[0]).history),
        )
        for row, e in records
        if e and e[0] in IMAGE_FIELDS
    ]
    assert_rows(ingest.ingest_topic_to_bronze(spark, data_dir, str(tmp_path)), expected)
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows(
        warehouse.quarantine.read(), [row.values() for row, e in records if e is None]
    )
    assert warehouse.unrouted.read().count() == sum(
        e is not None for _, e in records
    ) - len(expected)


@pytest.mark.parametrize("tolerated", [0, 2])
def test_partition_halts_at_first_malformed_record_above_limit(
    spark, data_dir, tolerated
):
    partitions = defaultdict(list)
    for row, decoded in read_distinct_records(data_dir):
        partitions[row["partition_no"]].append((row["offset_no"], decoded is None))
    expected = []
    for partition, records in partitions.items():
        malformed_offsets = [offset for offset, is_malformed in records if is_malformed]
        halt_offset = (
            malformed_offsets[tolerated] if len(malformed_offsets) > tolerated else None
        )
        consumed = sum(
            halt_offset is None or offset < halt_offset for offset, _ in records
        )
        expected.append(
            (
                partition,
                len(records),
                len(malformed_offsets),
                halt_offset,
                consumed,
                len(records) - consumed,
            )
        )
    assert_rows(topic.broken_record_gate(spark, data_dir, tolerated), expected)


def test_routing_audit_detects_incorrect_keys_and_keys_spanning_partitions(
    spark, data_dir
):
    records_by_key = defaultdict(list)
    for row, decoded in read_distinct_records(data_dir):
        if decoded:
            records_by_key[proper_key(decoded)].append(row)
    counts = [
        (
            key,
            len(rows),
            sum(r["msg_key"] != key.encode() for r in rows),
            len({r["partition_no"] for r in rows}),
        )
        for key, rows in records_by_key.items()
    ]
    assert_rows(
        topic.audit_topic_routing(spark, data_dir),
        [row for row in counts if row[2] or row[3] > 1],
    )


def test_outage_recovery_applies_changes_from_all_three_sources(
    spark, data_dir, tmp_path
):
    records = read_distinct_records(data_dir)
    changes = list(read_logged_changes(data_dir))
    events = [((0, row["seq"]), archived(row)) for row in read(data_dir, "cdc_events")]
    events += [
        ((1, row["offset_no"], row["partition_no"]), e) for row, e in records if e
    ]
    events += [((2, message["lsn"]), e) for message, e in changes]
    state = {}
    for _, e in sorted(events, key=lambda entry: (entry[1][2], entry[0])):
        if e[0] in IMAGE_FIELDS:
            key, row_text = get_row_with_defaults(e, get_table(e[0]).current)
            state[e[0], key] = None if e[1] == "DELETE" else (e[2], row_text)
    result = ingest.outage_catch_up(spark, data_dir, str(tmp_path))
    assert_rows(result, [(*key, *row) for key, row in state.items() if row])
    reports = spark.read.parquet(f"{tmp_path}/backlog/batch-*")
    wal_backlog = sum(
        message["kind"] in ("INSERT", "UPDATE", "DELETE")
        for message in read(data_dir, "wal_messages")
    )
    assert_rows(
        reports,
        [
            ("before", wal_backlog, len(read(data_dir, "topic_records"))),
            ("after", 0, 0),
        ],
    )


def test_json_format_preserves_nulls_and_rejects_malformed_payloads(spark, rough_dir):
    events = Inputs(spark, rough_dir).read("cdc_events")
    columns = [
        "seq",
        "table_name",
        "operation",
        "event_ms",
        *image_texts(null_as="<none>"),
    ]
    decoded = transport.decode(transport.encode(events, transport.JSON), transport.JSON)
    assert_rows(decoded.select(*columns), events.select(*columns))
    # Synthetic malformed payloads.
    malformed = [
        None,
        b"",
        b"{}",
        b"[1]",
        b'{"table_name": "users"',
        b'{"table_name":"\xff","operation":"","event_ms":1}',
    ]
    records = spark.createDataFrame(
        [(value,) for value in malformed], "msg_value binary"
    )
    assert transport.decode(records, transport.JSON).where("NOT broken").isEmpty()


def test_topic_continues_offsets_and_skips_duplicate_batches(spark, folder):
    target = FolderTopic(spark, folder)
    duplicates_df = spark.range(900).selectExpr(
        "X'6b' AS msg_key", "X'' AS msg_value", "0L AS stored_ms", "7L AS source_seq"
    )
    for batch_id in ("a", "b", "a"):
        target.publish(duplicates_df, batch_id, ["source_seq"])
    assert sorted(row.offset_no for row in target.read().collect()) == list(range(1800))
    assert sorted(target.end_offsets()) == [0, 0, 1800]


def test_topic_compaction_preserves_offset_order_and_is_idempotent(
    spark, rough_dir, tmp_path, folder
):
    retained_count = topic.compact_topic(spark, rough_dir, str(tmp_path)).count()
    for file in tmp_path.glob("topic/partition=*/*.parquet"):
        offsets = pq.read_table(file, partitioning=None)["offset_no"].to_pylist()
        assert offsets == sorted(offsets)
    recompacted_df = transport.get_latest_per_key(
        (folder / "topic").read(RECORD_SCHEMA)
    )
    assert_rows(
        recompacted_df.agg(F.count("*"), F.sum("superseded")), [(retained_count, 0)]
    )


def test_archiving_partitions_by_table_and_day_and_is_idempotent(
    spark, rough_dir, tmp_path
):
    first_run_rows = topic.json_event_archive(spark, rough_dir, str(tmp_path)).collect()
    assert_rows(
        topic.json_event_archive(spark, rough_dir, str(tmp_path)), first_run_rows
    )
    file = next(tmp_path.glob("archive/table=orders/day=2025-03-01/*.json"))
    assert {
        json.loads(line)["table_name"] for line in file.read_bytes().splitlines()
    } == {"orders"}


def test_records_round_trip_through_kafka_connector_schema(spark):
    schema = "msg_key binary, msg_value binary, source_seq bigint"
    records = spark.createDataFrame([(b"users:1", b"\x01", 2**40)], schema)
    broker_columns = {
        "offset": F.lit(5),
        "timestamp": F.lit(datetime.fromtimestamp(2, UTC)),
    }
    received = from_kafka(to_kafka(records, ["source_seq"]).withColumns(broker_columns))
    assert_rows(received.drop("partition_no"), [(5, 2000, b"users:1", b"\x01", 2**40)])
