"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from rowtide.core.folders import Folder

_scratch_scope: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)
_shipped_app_ids: set[str] = set()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="rowtide-")).as_uri()


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was submitted as an archive and the executors already have it.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Keep the archive outside any scratch scope, since executors that start later also fetch it.
    folder = (
        Folder(spark, _get_shared_scratch_root(spark))
        / f"rowtide-code-{uuid.uuid4().hex}"
    ).make()
    folder.write_bytes("rowtide.zip", buffer.getvalue())
    sc.addPyFile((folder / "rowtide.zip").uri)
    _shipped_app_ids.add(sc.applicationId)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty scratch folder accessible to all executors."""
    folder = (
        Folder(spark, _get_shared_scratch_root(spark))
        / f"rowtide-{label}-{uuid.uuid4().hex}"
    ).make()
    if (scoped_folders := _scratch_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Folders created outside a scope are kept, because a job's lazily evaluated result may still read them.
    """
    scoped_folders: list[Folder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage. Survives executor loss.

    Unlike ``checkpoint()``, a Parquet table allows downstream column pruning and gives the planner
    accurate size statistics, which determine whether it is broadcast.
    """
    return _store(df, create_scratch_folder(df.sparkSession, "table"))


def materialize_partitioned(df: DataFrame, partition_col: Column) -> DataFrame:
    """Materialize a DataFrame partitioned by a low-cardinality expression, so filters on it can skip files."""
    folder = create_scratch_folder(df.sparkSession, "table")
    df.withColumn("row_kind", partition_col).write.parquet(
        (folder / "rows").path, partitionBy="row_kind", compression="zstd"
    )
    return folder.read(df.schema)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _store(compute(), folder)


def iterate_materialized(
    df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Materialize and yield ``df``, ``step(df)`` and so on. Each result is deleted once the next is written."""
    folder = create_scratch_folder(df.sparkSession, "step")
    df = _store(df, folder)
    while True:
        yield df
        previous_folder = folder
        folder = create_scratch_folder(df.sparkSession, "step")
        df = _store(step(df), folder)
        previous_folder.discard()


def _store(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet((folder / "rows").path, compression="zstd")
    return folder.read(df.schema)
