"""The end-to-end CDC pipeline under one root folder: database log, ingestor, topic, consumer and warehouse."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators.bronze import Feed
from rowtide.operators.log import filter_row_changes
from rowtide.sources.inputs import Inputs
from rowtide.sources.tables import AppendTable
from rowtide.sources.topic import FolderTopic
from rowtide.streaming.ingest import EventLoader, Ingestor, TopicConsumer

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backlog:
    """Counts of row changes not yet ingested and topic records not yet consumed."""

    log_changes: int
    topic_records: int


class Flow:
    """An incremental CDC pipeline. Every stage checkpoints under the root, so a run processes only pending data."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | Folder,
        relations: str | Folder,
        max_broken: int | None = 0,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.max_broken = max_broken
        self.topic = FolderTopic(spark, (self.root / "topic").make())
        self.warehouse = Warehouse(spark, self.root / "warehouse")
        self.ingestor = Ingestor(spark, relations, self.topic, self.root / "ingestor")
        self.reports = AppendTable(
            self.root / "backlog",
            "moment string, log_changes bigint, topic_records bigint",
        )

    def run(self, log_df: DataFrame, upstream: DataFrame | None = None) -> Warehouse:
        """Load all pending data from the log stream and an optional upstream topic stream into the history tables."""

        def ingest_and_consume() -> None:
            self.ingestor.drain(log_df)
            self._consume("topic", self.topic.stream())

        run_concurrently(
            self.spark,
            (
                [ingest_and_consume]
                if upstream is None
                else [ingest_and_consume, partial(self._consume, "upstream", upstream)]
            ),
        )
        return self.warehouse

    def take_in(self, log_df: DataFrame, upstream: DataFrame) -> None:
        """Drain only the external sources, which must retain unread data. Log changes queue in the internal topic."""
        run_concurrently(
            self.spark,
            [
                partial(self.ingestor.drain, log_df),
                partial(self._consume, "upstream", upstream),
            ],
        )

    def _consume(self, name: str, records: DataFrame) -> None:
        TopicConsumer(
            self.warehouse, self.warehouse.position(name), self.max_broken
        ).drain(records)

    def backlog(self, log_df: DataFrame, upstream: DataFrame | None = None) -> Backlog:
        """Return each stage's input count minus its output count. Counting actual rows also exposes data loss."""
        loaded_dfs = [
            *self.warehouse.histories().values(),
            self.warehouse.unrouted.read(),
        ]
        signed_dfs = [
            (filter_row_changes(log_df), 1, 0),
            (self.ingestor.skipped.read(), -1, 0),
            (self.topic.read(), -1, 1),
            *([] if upstream is None else [(upstream, 0, 1)]),
            (self.warehouse.quarantine.read(), 0, -1),
            *[(df.where(F.col("feed") >= int(Feed.TOPIC)), 0, -1) for df in loaded_dfs],
        ]
        deltas = union_by_name(
            df.selectExpr(f"{signs[0]} AS log", f"{signs[1]} AS topic")
            for df, *signs in signed_dfs
        )
        return Backlog(
            *(total or 0 for total in deltas.agg(F.sum("log"), F.sum("topic")).first())
        )

    def report_backlog(
        self, label: str, log_df: DataFrame, upstream: DataFrame | None = None
    ) -> Backlog:
        """Measure the backlog, log it and append it to the reports table."""
        backlog = self.backlog(log_df, upstream)
        logger.info("backlog %s: %s", label, backlog)
        report = self.spark.sql(
            "SELECT ? AS moment, ? AS log_changes, ? AS topic_records",
            [label, *astuple(backlog)],
        )
        self.reports.append(report, len(self.reports.folder.names()))
        return backlog


def simulate_outage(root: Folder, inputs: Inputs) -> Flow:
    """Simulate an outage: load the decoded events, stop, then catch up by reading the topic and log in place.

    The first restart leaves the log changes unconsumed in the topic, and the second resumes every
    stage. Each restart creates new jobs, so recovery relies only on persisted state. Raises
    ``RuntimeError`` if the final backlog is not zero.
    """

    def create_pipeline() -> Flow:
        return Flow(root.spark, root, inputs.location("wal_relations"), max_broken=None)

    source_names = ("wal_messages", "topic_records")
    pipeline = create_pipeline()
    EventLoader(pipeline.warehouse).drain(inputs.stream("cdc_events"))
    pipeline.report_backlog("before", *map(inputs.read, source_names))
    create_pipeline().take_in(*map(inputs.stream, source_names))
    create_pipeline().run(*map(inputs.stream, source_names))
    remaining = pipeline.report_backlog("after", *map(inputs.read, source_names))
    if remaining != Backlog(0, 0):
        raise RuntimeError(f"the warehouse did not catch up: {remaining}")
    return pipeline
