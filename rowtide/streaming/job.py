"""Base class for streaming jobs.

Changes can arrive arbitrarily late and must still be applied, which rules out watermarks. Without them
Spark never evicts operator state. That is acceptable for per-product state, but state that grows with
orders or events is persisted in tables. A micro-batch rewrites only the affected keys and, in sorted
files, reads only the pages that contain them.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.core.folders import Folder
from rowtide.core.scratch import scratch_scope


class OutOfOrderError(RuntimeError):
    """Raised when a job that requires ordered input receives new rows below its high-water mark."""


class StreamJob(ABC):
    """A micro-batch streaming job that keeps its checkpoint and its own tables under one folder.

    After a restart Spark replays the unfinished batch with the same batch id. Every write is idempotent
    on that id, so no data is lost or duplicated.
    """

    OUTPUT_MODE = "append"
    # Whether batches must follow input order, which rules out splitting a backlog into batches by file.
    ORDERED = False

    def __init__(self, spark: SparkSession, folder: str | Folder):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._failure: Exception | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. Only filters and projections applied here are pushed down to the source."""
        return stream

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as "5 seconds"; if omitted, process the available data and stop.

        Unless the source is rate-limited, all pending data forms one batch. Jobs sort the rows within a
        batch themselves, so the order of a backlog across its files does not matter.
        """

        def process_batch(df: DataFrame, batch_id: int) -> None:
            try:
                with scratch_scope():
                    self.process(df, batch_id)
            except Exception as error:
                self._failure = error
                raise

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "position").path
        ).start()

    def drain(self, stream: DataFrame, interval: str | None = None) -> Self:
        """Start the job and await termination. A failed batch raises its original exception, not Spark's wrapper."""
        self._failure = None
        try:
            self.start(stream, interval).awaitTermination()
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None
        return self

    def batch_name(self, batch_id: int) -> str:
        """Prefix the batch id with a persistent job id for shared tables, since every job's batch ids start at 0."""
        identity_folder = self.folder / "identity"
        if not identity_folder.exists():
            with identity_folder.staged() as staging:
                staging.write_text("name", uuid.uuid4().hex[:12])
        return f"{identity_folder.read_text('name')}-{batch_id}"
