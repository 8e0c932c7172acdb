"""Plans for publishing, decoding, archiving and validating topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.frames import union_by_name
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.functions.images import image_texts
from rowtide.functions.times import utc_date
from rowtide.functions.values import lower_hex
from rowtide.operators import transport
from rowtide.plans.common import read_events, get_workspace, get_validated_workspace
from rowtide.sources.archive import JsonArchive
from rowtide.sources.inputs import Inputs
from rowtide.sources.tables import write_if_absent
from rowtide.sources.topic import FolderTopic, write_topic_if_absent


def publish_change_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated events to a keyed topic in ingestion order and return the topic's records."""
    topic = FolderTopic(
        spark,
        get_validated_workspace(spark, work_dir, data_dir, "cdc_events") / "topic",
    )
    records = transport.encode(read_events(spark, data_dir)).withColumnRenamed(
        "seq", "source_seq"
    )
    topic.publish(records, "events", order=["source_seq"], keep_repeats=False)
    return topic.read().select(
        F.col("source_seq").alias("seq"),
        F.col("msg_key").cast("string"),
        "partition_no",
        "offset_no",
        lower_hex("msg_value").alias("value_hex"),
    )


def decode_topic_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode archived records, writing typed events and malformed records to separate tables.

    Return both sets, with the before and after images formatted as text.
    """
    records = (
        Inputs(spark, data_dir)
        .read("topic_records")
        .select(*transport.POSITION_COLUMNS, "msg_value")
        .distinct()
    )
    workspace = get_validated_workspace(spark, work_dir, data_dir, "topic_records")
    with scratch_scope():
        decoded_df = materialize(
            transport.decode(records).withColumn(
                "msg_value", F.expr("if(broken, msg_value, NULL)")
            )
        )
        valid_df = write_if_absent(
            decoded_df.where("NOT broken").drop("broken", "msg_value"),
            workspace / "events",
        )
        malformed_df = write_if_absent(
            decoded_df.where("broken").select(*records.columns), workspace / "broken"
        )
    combined_df = union_by_name(
        [
            valid_df.withColumn("broken", F.lit(False)),
            malformed_df.withColumn("broken", F.lit(True)),
        ]
    )
    return combined_df.select(
        *transport.POSITION_COLUMNS,
        "broken",
        "table_name",
        "operation",
        "event_ms",
        *image_texts(),
    )


def broken_record_gate(
    spark: SparkSession, data_dir: str, max_malformed: int = 0
) -> DataFrame:
    """Return each partition's halt offset and backlog for a consumer that skips up to ``max_malformed`` bad records."""
    return transport.find_halt_offsets(
        Inputs(spark, data_dir).read("topic_records"), max_malformed
    )


def audit_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows whose records have an incorrect message key or span multiple partitions."""
    return transport.find_misrouted_keys(Inputs(spark, data_dir).read("topic_records"))


def compact_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return a compacted copy of the topic, keeping the latest record per key."""
    latest_df = transport.get_latest_per_key(
        Inputs(spark, data_dir).read("topic_records")
    )
    return write_topic_if_absent(
        latest_df,
        get_validated_workspace(spark, work_dir, data_dir, "topic_records") / "topic",
    ).select(
        *transport.POSITION_COLUMNS,
        "stored_ms",
        lower_hex("msg_key").alias("key_hex"),
        lower_hex("msg_value").alias("value_hex"),
        "superseded",
    )


def json_event_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the events as JSON Lines partitioned by table and day, then read them back."""
    archive = JsonArchive(spark, get_workspace(spark, work_dir) / "archive")
    archive.add(read_events(spark, data_dir))
    event_day = utc_date("event_ms").alias("event_day")
    return archive.read().select(
        "seq",
        "table_name",
        "operation",
        "event_ms",
        event_day,
        *image_texts(null_as="<null>"),
    )
