"""The topic between the ingestor and the warehouse, backed by a Parquet folder or a Kafka broker."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.core.folders import Folder
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.core.timeline import Timeline, running_count
from rowtide.sources.inputs import RECORD_SCHEMA, read_stream

PARTITIONS = 3
# ``source_seq`` is header-style metadata: the message's position in the producer's input.
TOPIC_SCHEMA = f"{RECORD_SCHEMA}, source_seq bigint"


def partition_for_key(num_partitions: int) -> Column:
    return F.pmod(F.hash("msg_key"), F.lit(num_partitions))


def _write_partitions(records: DataFrame, folder: Folder) -> None:
    """Write records into one subfolder per topic partition, with each file sorted by offset."""
    output_df = records.withColumn("partition", F.col("partition_no"))
    output_df.sortWithinPartitions("partition", "offset_no").write.partitionBy(
        "partition"
    ).parquet(folder.path)


def write_topic_if_absent(records: DataFrame, folder: Folder) -> DataFrame:
    """Create a topic from records that already have offsets, unless it exists, then read it back from storage."""
    if not folder.exists():
        with folder.staged() as staging:
            _write_partitions(
                records.repartitionByRange("partition_no", "offset_no"), staging
            )
    return folder.read(records.schema)


class FolderTopic:
    """A topic stored as ``<segment>/partition=<n>/*.parquet``, with one segment per published batch."""

    def __init__(
        self, spark: SparkSession, path: str | Folder, num_partitions: int = PARTITIONS
    ):
        self.folder = Folder(spark, path)
        self.partitions = num_partitions

    def publish(
        self,
        records: DataFrame,
        batch_name: str,
        order: Sequence[str],
        keep_repeats: bool = True,
    ) -> None:
        """Append records, assigning each partition's next offsets by ``order``. Idempotent per batch name.

        Offsets are a running count over a sliced timeline, so multiple tasks can write one partition.
        Records with equal ``order`` values are treated as duplicates.
        """
        segments = self.folder.names()
        if any(name.partition("-")[2] == batch_name for name in segments):
            return
        segment_id = int(segments[-1].partition("-")[0]) + 1 if segments else 0
        end_offsets = self.end_offsets()
        routed_df = records.withColumn(
            "partition_no", partition_for_key(self.partitions)
        )
        offset = (
            F.get(F.lit(end_offsets).cast("array<bigint>"), F.col("partition_no"))
            + F.col("_count")
            - 1
        )
        with scratch_scope(), (
            self.folder / f"{segment_id:010d}-{batch_name}"
        ).staged() as staging:
            if keep_repeats:
                with_tiebreaker = materialize(
                    routed_df.withColumn("_serial", F.monotonically_increasing_id())
                )
                timeline = Timeline(
                    with_tiebreaker, ["partition_no"], [*order, "_serial"]
                )
            else:
                timeline = Timeline.without_repeats(routed_df, ["partition_no"], order)
            with_offsets = timeline.add(_count=running_count()).rows.withColumn(
                "offset_no", offset
            )
            _write_partitions(
                with_offsets.to(StructType.fromDDL(TOPIC_SCHEMA)), staging
            )
            counts = dict(
                staging.read(TOPIC_SCHEMA).groupBy("partition_no").count().collect()
            )
            staging.write_text(
                "_end_offsets",
                json.dumps(
                    [end + counts.get(i, 0) for i, end in enumerate(end_offsets)]
                ),
            )

    def end_offsets(self) -> list[int]:
        """Return the next offset to be assigned in each partition."""
        segments = self.folder.names()
        return (
            json.loads((self.folder / segments[-1]).read_text("_end_offsets"))
            if segments
            else [0] * self.partitions
        )

    def read(self) -> DataFrame:
        return self.folder.read(TOPIC_SCHEMA, None if self.folder.exists() else [])

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_stream(self.folder, TOPIC_SCHEMA, files_per_batch)


def to_kafka(
    records: DataFrame, order: Sequence[str], num_partitions: int = PARTITIONS
) -> DataFrame:
    """Convert records to the schema of Spark's Kafka sink.

    The broker assigns offsets in arrival order, so a single task must send all records for a key, in order.
    """
    header = F.expr("struct('source_seq' AS key, binary(string(source_seq)) AS value)")
    return (
        records.repartition("msg_key")
        .sortWithinPartitions(*order)
        .select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            partition_for_key(num_partitions).alias("partition"),
            F.array(header).alias("headers"),
        )
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages from Spark's Kafka source to topic records."""
    header = (
        "try_element_at(filter(headers, header -> header.key = 'source_seq'), -1).value"
    )
    return messages.selectExpr(
        "offset AS offset_no",
        "partition AS partition_no",
        "unix_millis(timestamp) AS stored_ms",
        "key AS msg_key",
        "value AS msg_value",
        f"try_cast(CAST({header} AS string) AS bigint) AS source_seq",
    )


class KafkaTopic:
    """A Kafka-backed alternative to :class:`FolderTopic`. Requires the ``spark-sql-kafka`` package.

    Delivery is at-least-once: a retried batch is resent, which adds duplicates to the history tables
    but does not affect current rows. Consumer offsets are stored in the job's checkpoint folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        num_partitions: int = PARTITIONS,
    ):
        self.spark = spark
        self.servers = bootstrap_servers
        self.name = name
        self.partitions = num_partitions

    def publish(
        self, records: DataFrame, batch_name: str, order: Sequence[str]
    ) -> None:
        writer = to_kafka(records, order, self.partitions).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def stream(self, records_per_batch: int | None = None) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": True,
        }
        if records_per_batch:
            options["maxOffsetsPerTrigger"] = records_per_batch
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return from_kafka(reader.options(**options).load())
