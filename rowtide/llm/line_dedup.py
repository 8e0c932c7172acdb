"""Cross-document line deduplication using an incremental index of line hashes.

The index is a set of sorted runs. Each new batch is sort-merge anti-joined against every run: unmatched
hashes are written as a new run, and all other lines in the batch are logged as duplicates. Whenever
``fan_in`` runs share a level they are compacted into one run at the next level, so a batch joins only a
logarithmic number of runs. Runs are bucketed by hash, so only the batch side of each join is shuffled.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.buckets import read_bucketed, write_bucketed
from rowtide.core.folders import Folder, Versions
from rowtide.core.frames import join_lookup, get_shuffle_partitions, union_by_name
from rowtide.core.scratch import (
    materialize_with_cleanup,
    materialize,
    create_scratch_folder,
)
from rowtide.llm.corpus import WHITE_SPACE, text_hash, text_or_empty, join_doc_results

RUN_SCHEMA = "line_hash binary, keeper bigint"
LINE_SCHEMA = "doc_id bigint, text_hash bigint, line_no int, line_hash binary"


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Hash each normalized line of at least ``min_length`` code points with SHA-256, truncated to 128 bits.

    Normalization trims leading and trailing whitespace and lowercases A-Z.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash(), "text")
    lines = texts.select(
        "doc_id", "text_hash", F.posexplode(_lines()).alias("line_no", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(
        F.length("line") >= min_length
    )
    line_hash = F.unhex(F.substring(F.sha2(_ascii_lower(F.col("line")), 256), 1, 32))
    return stripped.withColumn("line_hash", line_hash).drop("line")


class IndexRun(NamedTuple):
    """Metadata for a sorted run of the hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}-{self.level}-{self.buckets}"


class LineIndex:
    """Index of the document that retains each line: the largest ``doc_id`` in the first batch containing it.

    Batches are numbered from 0, and all rows with the same ``doc_id`` must be in the same batch.
    """

    def __init__(self, folder: Folder, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.folder = folder / "runs"
        self.repeats = Versions(folder / "repeats", "batch")
        self.fan_in = fan_in

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first, excluding any already compacted into a higher level."""
        stored_runs = [
            IndexRun(*map(int, name.split("-"))) for name in self.folder.names()
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch: int) -> None:
        """Ingest a batch of :func:`hash_lines` output. Retrying a failed batch resumes where it stopped."""
        next_batch = len(self.repeats.numbers())
        if batch > next_batch:
            raise ValueError(f"batch {next_batch} must be added before batch {batch}")
        if batch == next_batch:
            if all(run.last < batch for run in self.runs()):
                self._write(self.unseen(lines), batch, batch, level=0)
            new_run = self._read(self.runs()[-1])
            is_retained = (lines["line_hash"] == new_run["line_hash"]) & lines[
                "doc_id"
            ].eqNullSafe(new_run["keeper"])
            with self.repeats[batch].staged() as staging_dir:
                lines.join(new_run, is_retained, "left_anti").write.parquet(
                    staging_dir.path
                )
        self._compact()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes not yet in the index, each with the document that would retain the line."""
        hashes = lines.groupBy("line_hash").agg(F.max("doc_id").alias("keeper"))
        for run in self.runs():
            hashes = hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return hashes

    def surplus(self, min_docs: int = 3) -> DataFrame:
        """Return the lines to drop so far: those in at least ``min_docs`` documents, except the retained copies."""
        duplicates = self.repeats.folder.read(LINE_SCHEMA, self.repeats.folder.names())
        doc_counts = (
            duplicates.select("line_hash", "doc_id")
            .distinct()
            .groupBy("line_hash")
            .count()
        )
        frequent_hashes = doc_counts.where(F.col("count") + 1 >= min_docs).select(
            "line_hash"
        )
        return join_lookup(duplicates, frequent_hashes, "line_hash", "left_semi")

    def _compact(self) -> None:
        while (
            len(latest := self.runs()[-self.fan_in :]) == self.fan_in
            and latest[0].level == latest[-1].level
        ):
            self._write(
                union_by_name(map(self._read, latest)),
                latest[0].first,
                latest[-1].last,
                latest[0].level + 1,
            )
            for run in latest:
                (self.folder / run.name).discard()

    def _read(self, run: IndexRun) -> DataFrame:
        return read_bucketed(
            self.folder / run.name, RUN_SCHEMA, "line_hash", run.buckets
        )

    def _write(
        self, hashes: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        num_buckets = next(
            (run.buckets for run in self.runs()), get_shuffle_partitions(hashes)
        )
        with (
            self.folder / IndexRun(first_batch, last_batch, level, num_buckets).name
        ).staged() as staging_dir:
            write_bucketed(
                hashes.repartition(num_buckets, "line_hash"),
                staging_dir,
                "line_hash",
                num_buckets,
            )


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given lines from the documents and add ``n_lines`` (the original count) and ``n_dropped``."""
    lines_to_drop = lines.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("line_nos")
    )

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        def join_remaining_lines(all_lines: Column) -> Column:
            remaining_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(all_lines) - 1), doc_result["line_nos"]
            )
            return F.array_join(
                F.transform(remaining_line_nos, lambda line_no: all_lines[line_no]),
                "\n",
            )

        # Bind the lines to a lambda argument so the text is split once, not once per remaining line.
        filtered_text = F.transform(F.array(_lines()), join_remaining_lines)[0]
        return {
            "text": F.when(doc_result.isNull(), text_or_empty()).otherwise(
                filtered_text
            ),
            "n_lines": F.size(_lines()).cast("bigint"),
            "n_dropped": F.coalesce(
                F.array_size(doc_result["line_nos"]), F.lit(0)
            ).cast("bigint"),
        }

    return join_doc_results(docs, lines_to_drop, build_output_columns)


def _split_descending_batches(lines: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the lines into ``doc_id`` ranges of roughly equal size, in descending order with nulls last."""
    bounds = (
        lines.agg(
            F.percentile_approx(
                "doc_id", [i / num_batches for i in range(num_batches)], 100
            )
        ).first()[0]
        or []
    )
    above_bound = [
        F.coalesce(F.col("doc_id") > bound, F.lit(False))
        for bound in sorted(set(bounds[1:]), reverse=True)
    ]
    return [
        lines.where(low & ~high)
        for low, high in zip([*above_bound, F.lit(True)], [F.lit(False), *above_bound])
    ]


def dedup_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Drop lines whose normalized form is in at least ``min_docs`` documents, except in the largest ``doc_id``.

    Preserves the input columns, rewrites ``text`` and adds ``n_lines`` and ``n_dropped``. The corpus is loaded
    into a new :class:`LineIndex` in ``batches`` id ranges; the number of batches does not affect the result.

    A null or empty text counts as one empty line, and a text with every line dropped becomes empty. Rows that
    share an id count as one document, as do all rows with a null id, which ranks below every other id.
    """
    spark = docs.sparkSession

    def find_duplicate_lines() -> DataFrame:
        index = LineIndex(create_scratch_folder(spark, "lines"))
        for batch_id, batch in enumerate(
            _split_descending_batches(
                materialize(hash_lines(docs, min_length)), batches
            )
        ):
            index.add(batch, batch_id)
        return index.surplus(min_docs).drop("line_hash")

    return drop_lines(docs, materialize_with_cleanup(spark, find_duplicate_lines))
