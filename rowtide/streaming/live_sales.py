"""Streaming job that incrementally updates the sales table directly from the CDC topic."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize
from rowtide.core.timeline import Timeline, running_count
from rowtide.jobs.sales_table import SalesTable
from rowtide.operators import transport
from rowtide.sources.inputs import EVENT_SCHEMA, RECORD_SCHEMA
from rowtide.sources.tables import AppendTable, SnapshotTable
from rowtide.streaming.job import StreamJob


class LiveSalesJob(StreamJob):
    """Decodes topic records and refreshes ``sales``, including historical lines, on every micro-batch.

    Malformed records are written to ``quarantine``. Valid records get a sequence number in read order
    and are appended to ``events``, whose folder other streaming jobs can use as a source. If ``view_name``
    is set, a temporary view exposes the table as of the latest batch until the view is dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        format: str = transport.PROTOBUF,
        view_name: str | None = None,
    ):
        super().__init__(spark, folder)
        self.format, self.view = format, view_name
        self.sales = SalesTable(spark, self.folder)
        self.events = AppendTable((self.folder / "events").make(), EVENT_SCHEMA)
        self.quarantine = AppendTable(self.folder / "quarantine", RECORD_SCHEMA)
        self._relayed = SnapshotTable(self.folder / "relayed", "events bigint")

    def start_from(self, events_df: DataFrame) -> Self:
        """Bootstrap the table from events that predate the topic.

        The events are ignored if the table is already initialized. Without this call, the table starts empty.
        """
        if not self.sales.is_started():
            self.sales.refresh(events_df, 0)
        self._show()
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        decoded_df = transport.positioned(transport.decode(stream_df, self.format))
        return decoded_df.withColumn(
            "msg_value", F.when(F.col("broken"), F.col("msg_value"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        valid_df = batch_df.where("NOT broken").withColumn(
            "msg_key", F.col("msg_key").cast("string")
        )
        if not self.sales.is_started():
            self.start_from(valid_df.limit(0))
        tasks = [
            partial(self.quarantine.append, batch_df.where("broken"), batch_id),
            partial(self._relay, valid_df, batch_id),
            partial(self.sales.refresh, valid_df, batch_id + 1),
        ]
        run_concurrently(self.spark, tasks)
        self._show()

    def _relay(self, events_df: DataFrame, batch_id: int) -> None:
        (previous_count,) = self._relayed.read(batch_id - 1).first() or (0,)
        timeline = Timeline.without_repeats(
            events_df, [], ["offset_no", "partition_no"]
        )
        numbered_df = timeline.add(number=running_count()).rows
        self.events.append(
            numbered_df.withColumn("seq", F.col("number") + previous_count), batch_id
        )
        self._relayed.write(
            self.events.batch(batch_id).agg(
                (F.count("*") + previous_count).alias("events")
            ),
            batch_id,
        )

    def _show(self) -> None:
        if self.view:
            self.sales.read().createOrReplaceTempView(self.view)

    def drop_view(self) -> None:
        self.spark.catalog.dropTempView(self.view)
        self.view = None
