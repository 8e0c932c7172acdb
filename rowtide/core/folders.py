"""Folders on shared storage, with atomic commits.

Jobs never overwrite data. They write to a hidden staging folder and rename it into place, so a folder
is either complete or absent, and a retry can tell what work remains. This requires a file system with
atomic directory renames and a single writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_made_in_this_run: set[str] = set()


class Folder:
    """A path on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str | Folder):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.uri.rpartition("/")[0])

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _locate(self):
        """Return the Hadoop FileSystem and Path objects; PySpark has no file system API of its own."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding staging folders and other hidden entries."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        # Concatenate the paths in the JVM: fetching thousands of batch folders one by one takes seconds.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (entry.rpartition("/")[2] for entry in listing.split("\0") if entry)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def make(self) -> Folder:
        """Create the folder if it does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            fs.mkdirs(path)
            _made_in_this_run.add(self.path)
        return self

    def discard(self) -> bool:
        """Delete the folder if this run created it, and return True if it no longer exists.

        Pre-existing folders belong to the warehouse operator and must be removed manually.
        """
        if self.path in _made_in_this_run:
            fs, path = self._locate()
            fs.delete(path, True)
            _made_in_this_run.discard(self.path)
        return not self.exists()

    @contextmanager
    def staged(self) -> Iterator[Folder]:
        """Yield a hidden staging folder that is renamed to this folder if the block succeeds."""
        staging_root = (self.parent / "_drafts" / uuid.uuid4().hex).make()
        staging_folder = staging_root / "content"
        try:
            yield staging_folder
            fs, target = self._locate()
            if fs.exists(target) or not fs.rename(staging_folder._locate()[1], target):
                raise FileExistsError(
                    f"could not publish {self.path}; is another job writing there?"
                )
            _made_in_this_run.add(self.path)
        finally:
            staging_root.discard()

    def write_text(self, name: str, text: str) -> None:
        """Write a small metadata file, such as end offsets, alongside the data."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = (self / name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self, name: str) -> str | None:
        fs, path = (self / name)._locate()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read(
        self, schema: StructType | str, names: list[str] | None = None
    ) -> DataFrame:
        """Recursively read the Parquet files under the folder, or only under the named entries."""
        if names == []:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [self.path] if names is None else [(self / name).path for name in names]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class Versions:
    """Versioned subfolders, where the highest number is the current version."""

    def __init__(self, folder: Folder, label: str):
        self.folder = folder
        self.label = label

    def name(self, number: int) -> str:
        return f"{self.label}-{number:08d}"

    def __getitem__(self, number: int) -> Folder:
        return self.folder / self.name(number)

    def numbers(self, max_version: int | None = None) -> list[int]:
        entries = (name.rpartition("-") for name in self.folder.names())
        numbers = sorted(
            int(number) for label, _, number in entries if label == self.label
        )
        return [
            number for number in numbers if max_version is None or number <= max_version
        ]

    def newest(self, max_version: int | None = None) -> int | None:
        return max(self.numbers(max_version), default=None)

    def next(self) -> Folder:
        """Return the folder for the next version."""
        return self[max(self.numbers(), default=-1) + 1]

    def retire(self, min_version: int) -> list[str]:
        """Delete versions below ``min_version``. Those from earlier runs are kept, and their paths returned."""
        return [
            self[number].path
            for number in self.numbers(min_version - 1)
            if not self[number].discard()
        ]
