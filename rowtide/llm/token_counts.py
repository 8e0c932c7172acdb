"""Token counting with a persistent cache, so that no text is encoded twice by the same tokenizer."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import first_per_key, join_lookup
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.llm.batches import evaluated_once, prepare_workers, slice_by_size
from rowtide.llm.corpus import text_hash, text_or_empty, join_doc_results
from rowtide.llm.tokenizer import TOKEN_ID_DTYPE, SLICE_BYTES, Tokenizer
from rowtide.sources.tables import AppendTable

KEY = ["content_digest", "tokenizer_digest"]


def _make_token_count_udf(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[str], Column]:
    prepare_workers(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        encoded = (
            tokenizer_bc.value.encode(texts[chunk])
            for chunk in slice_by_size(pc.binary_length(texts), SLICE_BYTES)
        )
        return pc.divide(
            pa.concat_arrays(list(map(pc.binary_length, encoded))),
            TOKEN_ID_DTYPE.itemsize,
        )

    return evaluated_once(F.arrow_udf(count_tokens, "bigint"))


class TokenCountCache:
    """Token counts keyed by the SHA-256 digests of text and tokenizer. Can be shared across corpora and tokenizers."""

    def __init__(self, folder: Folder):
        self.table = AppendTable(
            folder, "content_digest binary, tokenizer_digest string, n_tokens bigint"
        )

    def stored(self, tokenizer: Tokenizer) -> DataFrame:
        """Return the tokenizer's cached counts, deduplicated because concurrent jobs may append the same key."""
        return (
            self.table.read()
            .where(F.col("tokenizer_digest") == tokenizer.digest)
            .dropDuplicates(KEY)
        )

    def count(
        self,
        docs: DataFrame,
        tokenizer: Tokenizer,
        normalise: Callable[[Column], Column] = lambda text: text,
    ) -> DataFrame:
        """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its normalised text.

        Null text is treated as empty and has no tokens; ``normalise`` is applied before texts are
        hashed and counted. Each cache miss is encoded for one document that contains the text and
        appended to the cache. Rows with null or duplicate ids are preserved.
        """
        texts = docs.select(
            "doc_id", normalise(text_or_empty()).alias("text")
        ).withColumn("text", text_or_empty())
        digests = materialize(
            texts.select(
                "doc_id",
                text_hash(),
                F.octet_length("text").cast("bigint").alias("n_bytes"),
                F.unhex(F.sha2("text", 256)).alias("content_digest"),
                F.lit(tokenizer.digest).alias("tokenizer_digest"),
            )
        )
        self._add_misses(texts, digests, tokenizer)
        return join_lookup(digests, self.stored(tokenizer), KEY).select(
            "doc_id", "n_bytes", "n_tokens"
        )

    @scratch_scope()
    def _add_misses(
        self, texts: DataFrame, digests: DataFrame, tokenizer: Tokenizer
    ) -> None:
        """Cache missing counts. The lookup uses only digests; texts are re-read for misses, with no shuffle if few."""
        unique_digests = first_per_key(digests.drop("n_bytes"), KEY, ["doc_id"])
        misses = materialize(
            unique_digests.join(self.stored(tokenizer), KEY, "left_anti")
        )
        if misses.isEmpty():
            return
        uncached_texts = join_doc_results(
            texts, misses, lambda miss: {name: miss[name] for name in KEY}
        ).dropna(subset=KEY)
        token_count_udf = _make_token_count_udf(texts.sparkSession, tokenizer)
        self.table.append(
            uncached_texts.select(
                *KEY, token_count_udf("text").alias("n_tokens")
            ).distinct(),
            uuid.uuid4().hex,
        )
