"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Texts are exploded into pre-tokens ("words") and their positions. Each block of documents is
   dictionary-encoded: a position stores a slot, the word's index in the block's dictionary, so even
   the most frequent word is looked up only once per block.
2. Words are hash-partitioned into buckets, and each bucket encodes its distinct words once.
3. Token ids are joined back to their block and reassembled by position. The positions make up most
   of the data, so they are stored bucketed by block and never shuffled.

Words and token ids are shuffled as compressed bundles, one per block and bucket; one row per word
would be several times the size of the corpus. Decoding joins the ids to a lookup table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.core.buckets import read_bucketed, write_bucketed
from rowtide.core.frames import get_shuffle_partitions
from rowtide.core.scratch import create_scratch_folder
from rowtide.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    prepare_workers,
    slice_by_size,
)
from rowtide.llm.corpus import text_or_empty

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 40 << 20
BLOCK_WORDS = 600_000
MAX_VOCABULARY_BYTES = 64 << 20

# Each row holds either the word positions for a batch of documents or a bundle of words.
EXPLODED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.list_(pa.int32()),
        "positions": pa.binary(),
        "bucket": pa.int32(),
        "slots": pa.binary(),
        "words": pa.binary(),
    }
)
WORD_TOKENS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "slots": pa.binary(),
        "id_counts": pa.binary(),
        "ids": pa.binary(),
    }
)
ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())})
DECODED_SCHEMA = ENCODED_SCHEMA.append(pa.field("content", pa.binary()))
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class Vocabulary:
    """BPE token ranks and a pre-tokenization pattern. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if sum(len(token) + 8 for token in ranks) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to send to every executor")
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    def split(self, text: str) -> list[str]:
        return self._splitter.findall(text)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
        ranks, size = self.ranks, len(word)
        if word in ranks:
            return [ranks[word]]
        # Linked list of segments, indexed by start offset. Each ends where the next starts; an end of 0 means merged away.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = (
            (ranks.get(word[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := ranks.get(word[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [ranks[word[start:end]] for start, end in enumerate(ends) if end]

    def token_table(self, spark: SparkSession) -> DataFrame:
        ids = pa.array(self.ranks.values(), pa.int32())
        tokens = pa.array(self.ranks.keys(), pa.binary())
        return spark.createDataFrame(pa.table({"token_id": ids, "token": tokens}))


def _compress(values) -> bytes:
    """Compress int32 values with zstd, grouping bytes by significance first to improve the compression ratio."""
    planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


class _Block:
    """Dictionary encoder for consecutive documents in one task, assigning a slot to each distinct word."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self.slots: dict[str, int] = defaultdict(count().__next__)

    def add(self, docs: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
        """Add documents to the block and return a single row holding the slot at each word position."""
        doc_words = map(vocabulary.split, docs["text"].to_pylist())
        positions = [
            np.fromiter(map(self.slots.__getitem__, words), np.int32, len(words))
            for words in doc_words
        ]
        self.size += docs.nbytes
        row = {
            "block": self.number,
            "doc_ids": docs["doc_id"].to_pylist(),
            "word_counts": list(map(len, positions)),
            "positions": _compress(np.concatenate(positions)),
        }
        return pa.RecordBatch.from_pylist([row], EXPLODED_SCHEMA)

    def bundles(self, num_buckets: int) -> pa.RecordBatch:
        """Hash-partition the block's words and their slots into one row per non-empty bucket."""
        words_by_bucket: dict[int, dict[int, bytes]] = defaultdict(dict)
        for slot, word in enumerate(map(str.encode, self.slots)):
            words_by_bucket[zlib.crc32(word) % num_buckets][slot] = word
        rows = [
            {
                "block": self.number,
                "bucket": bucket,
                "slots": _compress(np.diff(list(words), prepend=0)),
                "words": zstandard.compress(_SEPARATOR.join(words.values())),
            }
            for bucket, words in words_by_bucket.items()
        ]
        return pa.RecordBatch.from_pylist(rows, EXPLODED_SCHEMA)


def _reassemble(positions: pa.Table, answers: pa.Table) -> pa.Table:
    """Build the token ids of a block's documents from their word positions and the encoded words in ``answers``."""
    empty = [np.empty(0, np.int32)]
    slots = np.concatenate(
        empty
        + [_decompress(deltas).cumsum() for deltas in answers["slots"].to_pylist()]
    )
    ids = np.concatenate(
        empty + [_decompress(ids) for ids in answers["ids"].to_pylist()]
    )
    counts = np.concatenate(
        empty + [_decompress(counts) for counts in answers["id_counts"].to_pylist()]
    )
    ids_by_slot = to_list_array(ids, counts).take(np.argsort(slots))
    batches = []
    for row in positions.to_pylist():
        words = ids_by_slot.take(_decompress(row["positions"]))
        token_ids = pa.ListArray.from_arrays(
            words.offsets.take(lengths_to_offsets(row["word_counts"])), words.values
        )
        batches.append(pa.record_batch([row["doc_ids"], token_ids], ENCODED_SCHEMA))
    return pa.Table.from_batches(batches, ENCODED_SCHEMA)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and ``token_ids``, without special tokens.

    Null and empty texts produce no tokens. Rows with a null or duplicate ``doc_id`` are encoded too.
    """
    spark = docs.sparkSession
    num_partitions = get_shuffle_partitions(docs)
    prepare_workers(spark)
    # Use several buckets per task to balance the load and keep each bucket's word cache small.
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    num_buckets = 4 * num_partitions

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), min(SLICE_BYTES, block_bytes)
            ):
                yield block.add(batch[row_slice], broadcast_vocab.value)
                if block.size >= block_bytes or len(block.slots) >= BLOCK_WORDS:
                    yield block.bundles(num_buckets)
                    block = _Block(block.number + 1)
        yield block.bundles(num_buckets)

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = cache(broadcast_vocab.value.merge)

        def encode_bundle(bundle: dict) -> dict:
            ids = list(
                map(
                    encode_word, zstandard.decompress(bundle["words"]).split(_SEPARATOR)
                )
            )
            flat_ids = [token_id for token_ids in ids for token_id in token_ids]
            return bundle | {
                "id_counts": _compress(list(map(len, ids))),
                "ids": _compress(flat_ids),
            }

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(encode_bundle, batch.to_pylist())), WORD_TOKENS_SCHEMA
            )

    folder = create_scratch_folder(spark, "words") / "rows"
    schema = from_arrow_schema(EXPLODED_SCHEMA)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    write_bucketed(
        texts.mapInArrow(pretokenize, schema), folder, "block", num_partitions
    )

    def read_staged(*columns: str) -> DataFrame:
        df = read_bucketed(folder, schema.toDDL(), "block", num_partitions)
        return df.where(F.col(columns[0]).isNotNull()).select("block", *columns)

    bundles = read_staged("bucket", "slots", "words").groupBy("bucket")
    word_tokens = bundles.applyInArrow(
        encode_bucket, from_arrow_schema(WORD_TOKENS_SCHEMA)
    )
    cogrouped = (
        read_staged("positions", "doc_ids", "word_counts")
        .groupBy("block")
        .cogroup(word_tokens.groupBy("block"))
    )
    return cogrouped.applyInArrow(_reassemble, from_arrow_schema(ENCODED_SCHEMA))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each document row using the preceding lookup rows, which hold its distinct tokens."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        doc_rows = pc.indices_nonzero(rows["token_ids"].is_valid())
        pending = [rows[doc_rows[-1].as_py() + 1 :] if len(doc_rows) else rows]
        token_ids = rows["token_ids"].take(doc_rows)
        indices = pc.index_in(token_ids.flatten(), rows["token_id"])
        if indices.null_count:
            raise RuntimeError("a document overtook its tokens in the join")
        tokens = to_list_array(
            rows["token"].cast(pa.binary()).take(indices),
            token_ids.value_lengths().to_numpy(),
        )
        yield pa.record_batch(
            [rows["doc_id"].take(doc_rows), token_ids, pc.binary_join(tokens, b"")],
            DECODED_SCHEMA,
        )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, with the decoded bytes as ``content``.

    Each document is exploded into one lookup row per distinct token id, followed by a document row
    with a null token id. Broadcasting the token table preserves that order and avoids a shuffle.
    A null array is treated as empty; a null or unknown token id makes ``content`` null.
    """
    prepare_workers(encoded_df.sparkSession)
    docs = encoded_df.selectExpr(
        "bigint(doc_id)",
        "coalesce(CAST(token_ids AS array<int>), array()) AS token_ids",
    )
    lookup_ids = F.concat(
        F.array_compact(F.array_distinct("token_ids")), F.array(F.lit(None).cast("int"))
    )
    lookups = docs.withColumn("token_id", F.explode(lookup_ids))
    lookups = lookups.withColumn(
        "token_ids", F.when(F.col("token_id").isNull(), F.col("token_ids"))
    )
    joined_df = lookups.join(
        F.broadcast(vocabulary.token_table(encoded_df.sparkSession)), "token_id", "left"
    )
    return joined_df.mapInArrow(_decode_batches, from_arrow_schema(DECODED_SCHEMA))
