"""Read and write Parquet folders bucketed by a key, so joins on that key avoid shuffling them.

Spark stores bucketing metadata in the catalog. An external table is registered just long enough to
write the folder or plan its scan; dropping the table does not delete the data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.core.folders import Folder


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"rowtide_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, folder: Folder, key: str, num_buckets: int) -> None:
    """Write files bucketed and sorted by ``key``. There is no shuffle: each task writes a file per bucket it holds."""
    with _temporary_table(folder.spark) as table_name:
        writer = df.write.format("parquet").options(path=folder.uri, compression="zstd")
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(table_name)


def read_bucketed(folder: Folder, schema: str, key: str, num_buckets: int) -> DataFrame:
    """Read a folder written by :func:`write_bucketed`. The key and bucket count must match the write."""
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return folder.spark.table(table_name)
