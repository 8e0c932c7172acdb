"""Parquet tables with idempotent batch writes.

Each batch is a folder that is committed atomically. Writing an existing batch is a no-op, so a job
that failed between two table writes can safely be rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.core.folders import Folder, Versions
from rowtide.core.frames import (
    broadcast_if_small,
    diff_by_key,
    last_per_key,
    join_lookup,
)
from rowtide.core.scratch import materialize
from rowtide.functions.times import DAY_MS, period_number

# Parquet skips pages using min/max statistics, so a point lookup in sorted files reads only one page.
PAGE_ROWS = 1024
REWRITTEN_BATCH = "rewritten"


def _batch_folder(batch_id: str | int) -> str:
    return f"batch-{quote(str(batch_id), safe='')}"


def _write(df: DataFrame, folder: Folder, partition_by: str | None = None) -> None:
    df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
        folder.path, partitionBy=partition_by
    )


def _write_atomically(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> None:
    with folder.staged() as staging:
        _write(df, staging, partition_by)


def write_if_absent(df: DataFrame, folder: Folder) -> DataFrame:
    """Write a table if it does not exist, then read it back from storage."""
    if not folder.exists():
        _write_atomically(df, folder)
    return folder.read(df.schema)


def compute_covering_ranges(keys: np.ndarray, max_ranges: int) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges that cover all keys, split at the largest gaps."""
    keys = np.sort(keys)
    gaps = np.diff(keys).view(np.uint64)
    gap_indices = np.argsort(gaps)[::-1][: max_ranges - 1]
    groups = np.split(keys, np.sort(gap_indices[gaps[gap_indices] > 1]) + 1)
    return [(int(group[0]), int(group[-1])) for group in groups if len(group)]


class KeySet:
    """The distinct integer keys affected by a batch, used to filter a large table.

    Up to ``LISTED_KEYS`` keys are pushed down as multiple range predicates, so that an outlier does not
    widen the scan. Larger sets use a single min/max range. Small sets are broadcast to avoid a shuffle.
    """

    LISTED_KEYS, RANGES = 100_000, 64

    def __init__(self, keys: DataFrame):
        self._keys = materialize(keys.toDF("key").dropna().distinct())
        collected_keys = (
            self._keys.limit(self.LISTED_KEYS + 1)
            .toArrow()["key"]
            .to_numpy()
            .astype(np.int64)
        )
        if len(collected_keys) <= self.LISTED_KEYS:
            self.count, self._ranges = len(collected_keys), compute_covering_ranges(
                collected_keys, self.RANGES
            )
        else:
            self.count, min_key, max_key = self._keys.agg(
                F.count("*"), F.min("key"), F.max("key")
            ).first()
            self._ranges = [(min_key, max_key)]

    def filter(self, df: DataFrame, column: str) -> DataFrame:
        if not self.count:
            return df.limit(0)
        in_range = df.where(
            " OR ".join(
                f"{column} >= {low} AND {column} <= {high}"
                for low, high in self._ranges
            )
        )
        return join_lookup(
            in_range,
            broadcast_if_small(self._keys.toDF(column), self.count),
            column,
            "left_semi",
        )


class AppendTable:
    """An append-only table written in named batches."""

    def __init__(self, folder: Folder, schema: str):
        self.root = folder
        self.schema = StructType.fromDDL(schema)

    @property
    def folder(self) -> Folder:
        return self.root

    def has(self, batch_id: str | int) -> bool:
        return (self.folder / _batch_folder(batch_id)).exists()

    def append(self, df: DataFrame, batch_id: str | int) -> None:
        if not self.has(batch_id):
            self._store(
                df.to(self.schema), self.folder.make() / _batch_folder(batch_id)
            )

    def _store(self, df: DataFrame, batch_folder: Folder) -> None:
        _write_atomically(df, batch_folder)

    def unseen(self, df: DataFrame, key: str = "seq") -> DataFrame:
        """Return the distinct rows whose key is not in the table yet. Scans only the input's key range."""
        if not self.folder.names():
            return df.distinct()
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        existing_keys = (
            self.read().select(key).where(F.col(key).between(min_key, max_key))
        )
        return df.distinct().join(existing_keys, key, "left_anti")

    def batch(self, batch_id: str | int) -> DataFrame:
        return self.folder.read(self.schema, [_batch_folder(batch_id)])

    def read(self) -> DataFrame:
        return self.folder.read(self.schema, None if self.folder.exists() else [])

    def read_without(self, batch_id: str | int) -> DataFrame:
        """Read the table excluding the given batch, so that a retry sees the same rows as the first attempt."""
        return self.folder.read(
            self.schema,
            [name for name in self.folder.names() if name != _batch_folder(batch_id)],
        )


class RewritableTable(AppendTable):
    """An append table that can be fully rewritten into a new generation."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema)
        self.generations = Versions(folder, "generation")
        self._archive = folder / "archive"

    @property
    def generation(self) -> int:
        return self.generations.newest() or 0

    @property
    def folder(self) -> Folder:
        return self.generations[self.generation]

    def _absorbed(self) -> list[str]:
        """Return the batches committed in earlier generations, which must not be appended again."""
        return (self.folder.read_text("_absorbed") or "").splitlines()

    def has(self, batch_id: str | int) -> bool:
        return super().has(batch_id) or _batch_folder(batch_id) in self._absorbed()

    def _archive_parts(self) -> list[str]:
        return (self.folder.read_text("_archive_parts") or "").splitlines()

    def archived(self) -> DataFrame:
        """Read the archived rows. A part is visible only once a generation lists it, so archiving is atomic."""
        return self._archive.read(self.schema, self._archive_parts())

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the table, committing the new generation only if the row count is unchanged."""
        self.replace(transform(self.read()))

    def replace(
        self,
        retained_df: DataFrame,
        archive_df: DataFrame | None = None,
        whole_archive: bool = False,
    ) -> None:
        """Like :meth:`rewrite`, but ``archive_df`` is appended to the archive, or replaces it if ``whole_archive``."""
        batches = self.folder.names()
        parts = [] if whole_archive else self._archive_parts()
        with self.generations[self.generation + 1].staged() as staging:
            retained_df.to(self.schema).write.parquet((staging / REWRITTEN_BATCH).path)
            expected_count, written_count = (
                self.read().count(),
                staging.read(self.schema).count(),
            )
            if archive_df is not None:
                parts.append(uuid.uuid4().hex)
                written_count += write_if_absent(
                    archive_df.to(self.schema), self._archive / parts[-1]
                ).count()
                expected_count += self.archived().count() if whole_archive else 0
            staging.write_text("_archive_parts", "\n".join(parts))
            if written_count != expected_count:
                raise RuntimeError(
                    f"rewriting {self.root} gave {written_count} rows instead of {expected_count}"
                )
            staging.write_text(
                "_absorbed", "\n".join(sorted({*batches, *self._absorbed()}))
            )

    def retire(self) -> list[str]:
        """Discard old generations and unused archive parts; return paths kept because an earlier run created them."""
        unused = [
            self._archive / name
            for name in set(self._archive.names()) - set(self._archive_parts())
        ]
        return self.generations.retire(self.generation) + [
            part.path for part in unused if not part.discard()
        ]


class HistoryTable(RewritableTable):
    """A table of row versions, with each batch partitioned by capture period and sorted by id and timestamp.

    Partitions are named after the period's first day, so ``period_days`` may change between batches.
    """

    def __init__(self, folder: Folder, schema: str, period_days: int):
        super().__init__(folder, schema)
        self.period_days = period_days

    def _store(self, df: DataFrame, batch_folder: Folder) -> None:
        dated_df = df.withColumn(
            "first_day",
            period_number("timestamp", self.period_days * DAY_MS) * self.period_days,
        )
        _write_atomically(
            dated_df.sortWithinPartitions("first_day", "id", "timestamp"),
            batch_folder,
            "first_day",
        )

    def read_until(self, as_of_ms: int) -> DataFrame:
        """Read the versions captured at or before ``as_of_ms``, pruning the files of later periods."""
        # Parse the path, as partition discovery does not work across batch folders. Rewritten files are unpartitioned.
        first_day = F.regexp_extract(
            "_metadata.file_path", r"/first_day=(-?\d+)/[^/]+$", 1
        ).try_cast("bigint")
        partition_filter = F.coalesce(first_day <= as_of_ms // DAY_MS, F.lit(True))
        return (
            self.folder.make()
            .read(self.schema)
            .where(partition_filter)
            .where(F.col("timestamp") <= as_of_ms)
        )

    def compact(self, sort_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table sorted by ``sort_fn``, unless it is unchanged since the last compaction."""
        if self.folder.read_text("_compacted") != "\n".join(self.folder.names()):
            self.rewrite(sort_fn)
            self.folder.write_text("_compacted", REWRITTEN_BATCH)


class SnapshotTable:
    """A small table that every batch overwrites. Recent versions are retained for retries and active readers."""

    KEPT_VERSIONS = 4

    def __init__(self, folder: Folder, schema: str):
        self.versions = Versions(folder, "batch")
        self.schema = StructType.fromDDL(schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self.versions[batch_id].exists():
            _write_atomically(df.to(self.schema), self.versions[batch_id])
            self.versions[batch_id - self.KEPT_VERSIONS].discard()

    def read(self, max_batch_id: int | None = None) -> DataFrame:
        latest = self.versions.newest(max_batch_id)
        return self.versions.folder.read(
            self.schema, [] if latest is None else [self.versions.name(latest)]
        )


class KeyedTable:
    """A merge-on-read table with one row per key, upserted in batches with increasing ids.

    Parquet cannot be updated in place, and rewriting a large table for every batch is expensive.
    A merge therefore writes only the deduplicated batch, and reads use ``keep`` to choose between
    new and existing rows. Once the batches reach the size of the base they are compacted into a
    new base, which limits write amplification. Until then, accumulated small batches are compacted
    into a single delta without rewriting the base.

    Files are sorted by the first key. For each column in ``indexes``, a large part also stores a
    secondary index: a narrow projection sorted by that column and committed together with the part.
    """

    MIN_PENDING, MAX_PENDING = 8, 64
    INDEXED_BYTES = 64 << 10

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        keep=last_per_key,
        indexes: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key, self.indexes = keys[0], tuple(indexes)
        self.bases, self.deltas, self.batches = (
            Versions(folder, label) for label in ("base", "delta", "batch")
        )
        self._keys = list(keys)
        self._winners = lambda df: keep(df, keys, order)

    def _levels(
        self, max_batch_id: int | None
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the active base, delta and batch versions. Each level holds changes newer than the previous one."""
        base = self.bases.numbers(max_batch_id)[-1:]
        delta = [
            version
            for version in self.deltas.numbers(max_batch_id)[-1:]
            if version > max(base, default=-1)
        ]
        pending = [
            version
            for version in self.batches.numbers(max_batch_id)
            if version > max(base + delta, default=-1)
        ]
        return base, delta, pending

    def _parts(self, max_batch_id: int | None) -> list[str]:
        levels = zip(
            (self.bases, self.deltas, self.batches), self._levels(max_batch_id)
        )
        return [
            level.name(version) for level, versions in levels for version in versions
        ]

    def next_batch(self) -> int:
        latest = self.batches.newest()
        return 0 if latest is None else latest + 1

    def merge(self, df: DataFrame, batch_id: int, one_per_key: bool = False) -> None:
        """Upsert rows unless this or a later batch is committed. ``one_per_key`` skips the deduplication shuffle."""
        if batch_id >= self.next_batch():
            self._fold()
            df = df.to(self.schema)
            self._store(
                df if one_per_key else self._winners(df), self.batches[batch_id]
            )

    def _store(self, df: DataFrame, part: Folder) -> None:
        with part.staged() as staging:
            _write(df.sortWithinPartitions(self.key), staging)
            if self.indexes and staging.size() >= self.INDEXED_BYTES:
                index_df = staging.read(self.schema).select(self.key, *self.indexes)
                for column in self.indexes:
                    sorted_df = index_df.repartitionByRange(
                        column, self.key
                    ).sortWithinPartitions(column, self.key)
                    _write(sorted_df, staging / "_indexes" / column)

    def _fold(self) -> None:
        base, delta, pending = self._levels(None)
        if len(pending) < self.MIN_PENDING:
            return
        parts = self._parts(None)
        if (
            not base
            or sum((self.folder / name).size() for name in parts[1:])
            >= self.bases[base[0]].size()
        ):
            target = self.bases
        elif len(pending) >= self.MAX_PENDING:
            target, parts = self.deltas, parts[1:]
        else:
            return
        compacted_df = self._winners(self.folder.read(self.schema, parts))
        self._store(compacted_df.repartitionByRange(*self._keys), target[pending[-1]])
        if base:
            # Readers may still be using the parts just compacted, so remove only the ones that those superseded.
            self.bases.retire(base[0])
            self.deltas.retire(max(base + delta))
            self.batches.retire(max(base + delta) + 1)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a recent batch."""
        return self.batches[batch_id].read(self.schema)

    def candidates(self, max_batch_id: int | None = None) -> DataFrame:
        """Read the current rows plus any superseded rows not yet removed by compaction. Requires no shuffle."""
        return self.folder.read(self.schema, self._parts(max_batch_id))

    def read(
        self, max_batch_id: int | None = None, among: KeySet | None = None
    ) -> DataFrame:
        """Read the table as of ``max_batch_id``, optionally filtering its first key to the values in ``among``."""
        parts = self._parts(max_batch_id)
        df = self.folder.read(self.schema, parts)
        df = df if among is None else among.filter(df, self.key)
        return self._winners(df) if len(parts) > 1 else df

    def near(
        self, values: KeySet, column: str, max_batch_id: int | None = None
    ) -> DataFrame:
        """Return the key and indexed columns of rows with ``column`` in ``values``. May include superseded rows."""
        index_paths = {
            part: f"{part}/_indexes/{column}" for part in self._parts(max_batch_id)
        }
        names = [
            path if (self.folder / path).exists() else part
            for part, path in index_paths.items()
        ]
        return values.filter(self.folder.read(self.schema, names), column).select(
            self.key, *self.indexes
        )

    def keys_near(
        self, values: KeySet, column: str, max_batch_id: int | None = None
    ) -> DataFrame:
        return self.near(values, column, max_batch_id).select(self.key)

    def changes(
        self, batch_id: int, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the keys changed by a merged batch, with ``old`` and ``new`` rows compared after ``transform``."""
        batch_keys = (
            KeySet(self.batch(batch_id).select(self.key))
            if self._parts(batch_id - 1)
            else None
        )
        return diff_by_key(
            transform(self.read(batch_id - 1, batch_keys)),
            transform(self.read(batch_id, batch_keys)),
            self.key,
        )
