"""Ingestion stages: from the database log to the topic, and from the topic to Bronze."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize
from rowtide.functions.times import now_ms
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators import bronze, log, monitoring, transport
from rowtide.shop import TABLES
from rowtide.sources.inputs import COMMIT_SCHEMA, LOG_SCHEMA, RELATION_SCHEMA
from rowtide.sources.tables import AppendTable, SnapshotTable
from rowtide.sources.topic import FolderTopic, KafkaTopic
from rowtide.streaming.job import OutOfOrderError, StreamJob

logger = logging.getLogger(__name__)


class TooManyMalformedRecordsError(RuntimeError):
    """Raised when the number of records that failed to decode exceeds the consumer's limit."""


class Ingestor(StreamJob):
    """Publishes a stream of log messages as keyed, encoded records, preserving read order per key.

    Each event is timestamped with its message's read time, so a retry encodes identical bytes.
    Changes to a relation with no known schema yet are logged and stored in ``skipped``. A batch with
    new messages older than those already published fails the job before anything is published.
    """

    ORDERED = True

    def __init__(
        self,
        spark: SparkSession,
        relations: str | Folder,
        topic: FolderTopic | KafkaTopic,
        position: str | Folder,
        format: str = transport.PROTOBUF,
    ):
        super().__init__(spark, position)
        self.relations = Folder(spark, relations)
        self.topic = topic
        self.format = format
        self.skipped = AppendTable(self.folder / "skipped", LOG_SCHEMA)
        self._descriptions = SnapshotTable(
            self.folder / "descriptions", RELATION_SCHEMA
        )
        self._seen = AppendTable(self.folder / "seen", "received_ms bigint, lsn bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return log.filter_row_changes(stream)

    def _check_order(self, df: DataFrame, batch_id: int) -> None:
        order_cols = self._seen.schema.names
        seen_df = self._seen.read().where(
            F.col("received_ms") >= F.lit(df.agg(F.min("received_ms")).first()[0])
        )
        if high_water_mark := seen_df.agg(F.max(F.struct(*order_cols))).first()[0]:
            min_new_position = (
                df.join(seen_df, order_cols, "left_anti")
                .agg(F.min(F.struct(*order_cols)))
                .first()[0]
            )
            if min_new_position and min_new_position < high_water_mark:
                raise OutOfOrderError(
                    f"batch {batch_id} brings {min_new_position} after {high_water_mark} was published"
                )

    def process(self, df: DataFrame, batch_id: int) -> None:
        if batch_id and not self._seen.has(batch_id):
            self._check_order(df, batch_id)
        # Snapshot the relation schemas so that a retry publishes and skips the same changes.
        self._descriptions.write(self.relations.read(RELATION_SCHEMA), batch_id)
        relations = self._descriptions.read(batch_id)

        def publish() -> None:
            events = log.bind_changes(df, relations).where("table_name IS NOT NULL")
            records = transport.encode(events, self.format).selectExpr(
                "msg_key", "msg_value", "received_ms AS stored_ms", "lsn AS source_seq"
            )
            self.topic.publish(
                records, self.batch_name(batch_id), order=["stored_ms", "source_seq"]
            )

        def report_skipped() -> None:
            self.skipped.append(
                log.find_changes_without_schema(df, relations), batch_id
            )
            if count := self.skipped.batch(batch_id).count():
                logger.warning(
                    "batch %d skipped %d changes of undescribed relations",
                    batch_id,
                    count,
                )

        run_concurrently(
            self.spark,
            [publish, report_skipped, partial(self._seen.append, df, batch_id)],
        )


class EventLoader(StreamJob):
    """Appends a stream of decoded events to the history tables, including late, out-of-order and duplicate events."""

    def __init__(self, warehouse: Warehouse, position: str | Folder | None = None):
        super().__init__(warehouse.spark, position or warehouse.position("events"))
        self.warehouse = warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.warehouse.flatten(stream)

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.warehouse.append(materialize(df), self.batch_name(batch_id))


class TopicConsumer(StreamJob):
    """Decodes a stream of topic records and appends them to the history tables.

    Malformed records are quarantined. A batch that pushes the quarantine count above ``max_broken`` fails
    before any history is written, and can be retried once the limit is raised; None means no limit.
    Offsets are committed after each batch is stored, with the ``position`` folder's name as the consumer group.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        position: str | Folder | None = None,
        max_broken: int | None = 0,
        format: str = transport.PROTOBUF,
    ):
        super().__init__(warehouse.spark, position or warehouse.position("topic"))
        self.warehouse = warehouse
        self.max_broken = max_broken
        self.format = format
        self.group = self.folder.path.rpartition("/")[2]
        self.offsets = SnapshotTable(self.folder / "offsets", COMMIT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        projected_tables = [table.only(*table.history) for table in TABLES]
        decoded = transport.decode(
            stream, self.format, projected_tables, both_images=False
        )
        rejected = F.when(
            F.col("broken"), F.struct(*self.warehouse.quarantine.schema.names)
        )
        events = transport.positioned(decoded).withColumn("rejected", rejected)
        return bronze.flatten(
            events,
            TABLES,
            self.warehouse.deletes,
            keep=["rejected", "offset_no"],
            prune=False,
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        df = materialize(df)
        batch_name = self.batch_name(batch_id)
        quarantine = self.warehouse.quarantine
        quarantine.append(
            df.where("rejected IS NOT NULL").select("rejected.*"), batch_name
        )
        if self.max_broken is not None and not quarantine.batch(batch_name).isEmpty():
            if (malformed_count := quarantine.read().count()) > self.max_broken:
                raise TooManyMalformedRecordsError(
                    f"{malformed_count} broken records in {quarantine.folder}, limit {self.max_broken}"
                )
        self.warehouse.append(df.where("table_name IS NOT NULL"), batch_name)
        all_offsets = union_by_name(
            [
                self.offsets.read(batch_id - 1),
                df.selectExpr("partition_no", "offset_no + 1 AS next_offset"),
            ]
        )
        offsets = all_offsets.groupBy("partition_no").agg(
            F.max("next_offset").alias("next_offset")
        )
        commit_metadata = {
            "commit_id": F.lit(batch_id),
            "group_name": F.lit(self.group),
            "committed_ms": now_ms(),
        }
        self.offsets.write(offsets.withColumns(commit_metadata), batch_id)

    def lag(self, records: DataFrame) -> DataFrame:
        """Return the consumer lag per partition from the committed offsets. Safe to call while the job is running."""
        default_commits = records.selectExpr(
            "partition_no", "-1L AS commit_id"
        ).withColumn("group_name", F.lit(self.group))
        return monitoring.consumer_lag(
            records,
            materialize(
                union_by_name([self.offsets.read(), default_commits.distinct()])
            ),
        )
