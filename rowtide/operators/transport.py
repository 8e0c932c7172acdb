"""Serialization between change events and topic records, plus record-level checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup
from rowtide.core.scratch import materialize
from rowtide.core.timeline import Timeline, running_count
from rowtide.functions.images import BEFORE, UNKNOWN_KEY, routing_key
from rowtide.functions.wire import EVENT_FIELDS, event_type, from_wire, to_wire
from rowtide.operators.bronze import Feed
from rowtide.shop import DELETE, TABLES, Table

PROTOBUF, JSON = "protobuf", "json"
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
POSITION_COLUMNS = ["partition_no", "offset_no"]
_ID_ONLY_TABLES = [table.only() for table in TABLES]


def _from_json(value: Column, tables: Sequence[Table], both_images: bool) -> Column:
    """Parse a JSON event. Like ``from_wire``, return null unless the value is exactly one valid event."""
    schema = event_type(tables).removesuffix(">") + ", _corrupt: string>"
    parsed = F.from_json(
        F.try_validate_utf8(value.cast("string")),
        schema,
        {"columnNameOfCorruptRecord": "_corrupt"},
    )
    is_valid = (
        parsed["_corrupt"].isNull()
        & parsed["table_name"].isNotNull()
        & parsed["event_ms"].isNotNull()
    )
    event = (
        parsed
        if both_images
        else parsed.withField(
            BEFORE, F.when(parsed["operation"] == DELETE, parsed[BEFORE])
        )
    )
    return F.when(
        is_valid & parsed["operation"].isNotNull(), event.dropFields("_corrupt")
    )


ENCODERS = {
    PROTOBUF: to_wire,
    JSON: lambda: F.to_json(F.struct(*EVENT_COLUMNS)).cast("binary"),
}
DECODERS = {PROTOBUF: from_wire, JSON: _from_json}


def encode(events: DataFrame, format: str = PROTOBUF) -> DataFrame:
    """Replace the event columns with a binary ``msg_key`` and ``msg_value``, preserving other columns.

    Protocol Buffers cannot distinguish null from 0 or ''; JSON can, at about twice the size.
    """
    record_cols = {
        "msg_key": F.coalesce("msg_key", F.lit(UNKNOWN_KEY)).cast("binary"),
        "msg_value": ENCODERS[format](),
    }
    return events.withColumns(record_cols).drop(*EVENT_COLUMNS)


def decode(
    records: DataFrame,
    format: str = PROTOBUF,
    tables: Sequence[Table] = TABLES,
    both_images: bool = True,
) -> DataFrame:
    """Add the deserialized event columns and a ``broken`` flag. Corrupt records get null event columns.

    With ``both_images=False``, only DELETEs keep their before image, which is enough to build a history.
    """
    parsed_df = records.withColumn(
        "_event", DECODERS[format](F.col("msg_value"), tables, both_images)
    )
    return parsed_df.select(
        *records.columns, F.col("_event").isNull().alias("broken"), "_event.*"
    )


def positioned(records: DataFrame) -> DataFrame:
    """Add ``feed`` and ``seq``, using the producer's sequence number and falling back to the offset."""
    source_seq = F.col("source_seq") if "source_seq" in records.columns else F.lit(None)
    feed = F.when(source_seq.isNotNull(), int(Feed.LOG)).otherwise(int(Feed.TOPIC))
    return records.withColumns(
        {"feed": feed, "seq": F.coalesce(source_seq, "offset_no")}
    )


def find_halt_offsets(records: DataFrame, max_corrupt_records: int = 0) -> DataFrame:
    """Find the offset in each partition where a consumer halts if it skips at most ``max_corrupt_records``."""
    decoded_df = decode(records, tables=_ID_ONLY_TABLES[:1], both_images=False)
    flagged_df = materialize(decoded_df.select(*POSITION_COLUMNS, "broken").distinct())
    corrupt_df = (
        Timeline(flagged_df.where("broken"), ["partition_no"], ["offset_no"])
        .add(number=running_count())
        .rows
    )
    halt_offsets_df = corrupt_df.where(
        F.col("number") == max_corrupt_records + 1
    ).selectExpr("partition_no", "offset_no AS halt_offset")
    is_blocked = F.coalesce(F.col("offset_no") >= F.col("halt_offset"), F.lit(False))
    # Safe to broadcast: there is at most one halt offset per topic partition.
    return (
        join_lookup(flagged_df, F.broadcast(halt_offsets_df), "partition_no")
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("records"),
            F.count_if("broken").alias("broken_records"),
            F.max("halt_offset").alias("halt_offset"),
            F.count_if(~is_blocked).alias("passed_records"),
            F.count_if(is_blocked).alias("held_records"),
        )
    )


def find_misrouted_keys(records: DataFrame) -> DataFrame:
    """Find routing keys with no ordering guarantee: their records have the wrong key or span partitions."""
    valid_df = (
        decode(records, tables=_ID_ONLY_TABLES)
        .where("NOT broken")
        .withColumn("proper_key", routing_key())
    )
    has_wrong_key = ~F.col("msg_key").eqNullSafe(F.col("proper_key").cast("binary"))
    per_partition_df = (
        valid_df.select("proper_key", *POSITION_COLUMNS, has_wrong_key.alias("wrong"))
        .distinct()
        .groupBy("proper_key", "partition_no")
        .agg(F.count("*").alias("records"), F.count_if("wrong").alias("wrong_keys"))
    )
    per_key_df = per_partition_df.groupBy("proper_key").agg(
        F.sum("records").alias("records"),
        F.sum("wrong_keys").alias("wrong_keys"),
        F.count("*").alias("partition_count"),
    )
    return per_key_df.where("wrong_keys > 0 OR partition_count > 1")


def get_latest_per_key(records: DataFrame) -> DataFrame:
    """Return the latest record per partition and key, with a count of the records it ``superseded``.

    Records with a null key are always retained and never supersede other records.
    """
    payload_cols = [
        name for name in records.columns if name not in (*POSITION_COLUMNS, "msg_key")
    ]
    null_key_offset = F.when(F.col("msg_key").isNull(), F.col("offset_no"))
    latest_df = records.groupBy("partition_no", "msg_key", null_key_offset).agg(
        F.max(F.struct("offset_no", *payload_cols)).alias("newest"),
        (F.count_distinct("offset_no") - 1).alias("superseded"),
    )
    return latest_df.select("partition_no", "msg_key", "newest.*", "superseded")
