"""Training sequences that need no padding and never cross document boundaries.

Each document is split into one chunk per set bit in the binary representation of its length. Every chunk
is a separate sequence, and sequences of equal length form a bucket from which batches are drawn (Pouransari
et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.core.frames import broadcast_if_small
from rowtide.core.scratch import materialize
from rowtide.llm.batches import prepare_workers, slice_by_size
from rowtide.llm.corpus import text_or_empty
from rowtide.llm.tokenizer import TOKEN_ID_DTYPE, SLICE_BYTES, Tokenizer

CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "number_in_task": pa.int64(),
    }
)


def power_of_two_chunks(num_tokens: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and length of each chunk of a document, longest first."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << ((num_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def _chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize and chunk the documents, numbering the chunks sequentially per task and length."""
    prepare_workers(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end_bytes = end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_length: Counter[int] = Counter()
        # Each distinct word is looked up once per slice, so combine pairs of batches to reduce lookups.
        for batch in map(pa.concat_batches, batched(batches, 2)):
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), 2 * SLICE_BYTES
            ):
                encoded = pc.binary_join_element_wise(
                    tokenizer_bc.value.encode(batch["text"][row_slice]), end_bytes, b""
                )
                chunks = []
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoded.to_pylist()
                ):
                    num_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
                    for start, length in power_of_two_chunks(num_tokens, max_length):
                        chunk_bytes = ids[
                            start
                            * TOKEN_ID_DTYPE.itemsize : (start + length)
                            * TOKEN_ID_DTYPE.itemsize
                        ]
                        chunks.append(
                            (
                                doc_id,
                                start,
                                length,
                                num_tokens,
                                chunk_bytes,
                                counts_by_length[length],
                            )
                        )
                        counts_by_length[length] += 1
                yield pa.record_batch(list(zip(*chunks)), CHUNK_SCHEMA)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_partition, from_arrow_schema(CHUNK_SCHEMA)
    ).withColumn("task", F.spark_partition_id())


def _compute_sequence_offsets(chunks: DataFrame) -> DataFrame:
    """For each length and task, count the sequences in longer buckets and from earlier tasks in the same bucket."""
    counts = materialize(chunks.groupBy("length", "task").count())
    sizes = dict(counts.groupBy("length").sum("count").collect())
    bucket_offset = sum(
        (
            F.when(F.col("length") < length, size).otherwise(0)
            for length, size in sizes.items()
        ),
        F.expr("0L"),
    )
    task_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    offsets = counts.select(
        "length", "task", bucket_offset.alias("longer"), task_offset.alias("earlier")
    )
    return broadcast_if_small(offsets, counts.count())


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    max_length: int = 4096,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into sequences of power-of-two lengths.

    Returns one row per sequence: ``sequence_id`` (contiguous from 0, longest bucket first), ``length``,
    ``batch_no`` (within the bucket; every batch but the last has ``batch_tokens`` tokens), ``doc_id``,
    ``start``, ``doc_tokens`` and ``token_ids`` (little-endian unsigned 32-bit). Texts are encoded once,
    and numbering follows the input partitioning and row order, so the ids need no shuffle.

    A null or empty text produces one sequence containing only ``end_id``. Each row is packed
    independently, even if its id is null or duplicated.
    """
    if (
        max_length < 1
        or max_length & (max_length - 1)
        or batch_tokens < max_length
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    chunks = materialize(_chunk_documents(docs, tokenizer, end_id, max_length))
    index_in_bucket = F.col("earlier") + F.col("number_in_task")
    return chunks.join(_compute_sequence_offsets(chunks), ["length", "task"]).select(
        (F.col("longer") + index_in_bucket).alias("sequence_id"),
        "length",
        F.floor(index_in_bucket * F.col("length") / batch_tokens).alias("batch_no"),
        "doc_id",
        "start",
        "doc_tokens",
        "token_ids",
    )
