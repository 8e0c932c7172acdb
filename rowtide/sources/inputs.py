"""Input tables and their explicit schemas. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.core.folders import Folder
from rowtide.functions.images import AFTER, BEFORE, image_type
from rowtide.shop import ORDERS, TABLES, Table


def source_schema(table: Table) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in table.fields)


EVENT_SCHEMA = (
    "seq bigint, msg_key string, stored_ms bigint, table_name string, operation string, event_ms bigint, "
    f"{BEFORE} {image_type()}, {AFTER} {image_type()}"
)
RECORD_SCHEMA = "offset_no bigint, partition_no int, stored_ms bigint, msg_key binary, msg_value binary"
LOG_SCHEMA = (
    "lsn bigint, kind string, xid bigint, relation_id bigint, old_values array<string>, new_values array<string>, "
    "size_bytes int, written_ms bigint, received_ms bigint"
)
RELATION_SCHEMA = (
    "lsn bigint, relation_id bigint, table_name string, column_names array<string>"
)
COMMIT_SCHEMA = "commit_id bigint, group_name string, partition_no int, next_offset bigint, committed_ms bigint"
CART_SCHEMA = "cart_id bigint, line_no int, user_id bigint, product_id bigint, quantity int, requested_at timestamp_ntz"
WRITE_SCHEMA = (
    "write_id bigint, product_id bigint, operation string, submitted_at timestamp_ntz, "
    "assignments array<struct<field_name: string, field_text: string>>"
)

SCHEMAS = {
    "cdc_events": EVENT_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "wal_messages": LOG_SCHEMA,
    "wal_relations": RELATION_SCHEMA,
    "consumer_commits": COMMIT_SCHEMA,
    "cart_lines": CART_SCHEMA,
    "product_writes": WRITE_SCHEMA,
    "src_orders_backup": source_schema(ORDERS),
    **{f"src_{table.name}": source_schema(table) for table in TABLES},
}
SNAPSHOT_NAMES = [f"src_{table.name}" for table in TABLES]


def read_stream(
    folder: Folder, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, oldest files first."""
    reader = folder.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder.path)


class Inputs:
    """Reader for input tables stored under ``data_dir`` as ``<name>.parquet`` files or directories."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = Folder(spark, data_dir)

    def location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.location(name).read(SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.location(name), SCHEMAS[name])

    def fingerprint(self, name: str) -> str:
        """Return a row count and checksum that detect data changes regardless of file layout."""
        row_count, checksum = (
            self.read(name)
            .selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(38, 0)))")
            .first()
        )
        return f"{row_count} rows, checksum {checksum}"

    def snapshot(self) -> dict[Table, DataFrame]:
        """Read the snapshots of the four source tables."""
        return {table: self.read(f"src_{table.name}") for table in TABLES}
