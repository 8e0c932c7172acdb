"""A JSON Lines event archive for tools that cannot read Parquet or Protocol Buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.scratch import materialize
from rowtide.core.timeline import Timeline
from rowtide.functions.times import utc_date
from rowtide.sources.inputs import EVENT_SCHEMA

PARTITION_COLUMNS = ["table", "day"]


class JsonArchive:
    """Events partitioned as ``table=<name>/day=<date>``. Each line is a complete event, including its table name."""

    def __init__(self, spark: SparkSession, path: str | Folder):
        self.folder = Folder(spark, path)

    def add(self, events: DataFrame) -> None:
        """Append only events not yet archived, so retried or resumed runs are idempotent."""
        new_events = events.withColumns(
            {"table": F.col("table_name"), "day": utc_date("event_ms")}
        )
        if self.folder.names():
            first_day, last_day = new_events.agg(F.min("day"), F.max("day")).first()
            archived_seqs = (
                self._lines()
                .where(F.col("day").between(first_day, last_day))
                .select("seq")
            )
            new_events = materialize(new_events.join(archived_seqs, "seq", "left_anti"))
        # A single shuffle deduplicates and limits files per partition, while spreading a skewed day across tasks.
        deduplicated_df = Timeline.without_repeats(
            new_events, PARTITION_COLUMNS, ["seq"], one_pass=True
        ).rows
        deduplicated_df.write.mode("append").partitionBy(*PARTITION_COLUMNS).json(
            self.folder.path
        )

    def _lines(self) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{EVENT_SCHEMA}, `table` string, day date"
        )
        return reader.option("mode", "FAILFAST").json(self.folder.path)

    def read(self) -> DataFrame:
        return self._lines().drop("table", "day")
