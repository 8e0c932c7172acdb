"""Export the shop's tables from a live database over JDBC."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.runtime import run_concurrently
from rowtide.shop import TABLES, Table

POSTGRES_LSN_QUERY = "SELECT pg_current_wal_lsn() - '0/0' AS log_position"


@dataclass(frozen=True)
class ExportLsnRange:
    """The log sequence numbers (LSNs) before and after an export.

    If they are equal, there were no concurrent writes and the export is a consistent snapshot.
    Otherwise, merge the WAL changes from ``first`` to ``last`` to make it consistent.
    """

    first: int
    last: int


class Database:
    """A source database configured with Spark JDBC options, including ``url``."""

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], connections: int = 16
    ):
        self.spark = spark
        self.options = dict(options)
        self.connections = connections

    def _load(self, **options) -> DataFrame:
        jdbc_options = (
            {"preferTimestampNTZ": True, "fetchsize": 10_000} | self.options | options
        )
        return self.spark.read.format("jdbc").options(**jdbc_options).load()

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel, partitioned by id range, and cast it to its declared schema."""
        min_id, max_id = self._load(
            query=f"SELECT MIN(id) AS low, MAX(id) AS high FROM {table.name}"
        ).first()
        partition_options = dict(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
        )
        df = self._load(
            dbtable=table.name, **({} if min_id is None else partition_options)
        )
        return df.select(
            *[
                F.col(field.name).cast(field.type).alias(field.name)
                for field in table.fields
            ]
        )

    def export(
        self, path: str | Folder, lsn_query: str = POSTGRES_LSN_QUERY
    ) -> ExportLsnRange:
        """Export the four tables to a new data directory, committed only after all writes succeed."""

        def get_current_lsn() -> int:
            return int(self._load(query=lsn_query).first()[0])

        def export_table(table: Table, output_dir: Folder) -> None:
            self.read(table).write.parquet(
                (output_dir / f"src_{table.name}.parquet").path
            )

        with Folder(self.spark, path).staged() as staging_dir:
            start_lsn = get_current_lsn()
            run_concurrently(
                self.spark,
                [partial(export_table, table, staging_dir) for table in TABLES],
            )
            lsn_range = ExportLsnRange(start_lsn, get_current_lsn())
            staging_dir.write_text("_log_positions", json.dumps(asdict(lsn_range)))
        return lsn_range
