"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a whole table.

The data folder contains ``documents``, ``labels`` and ``embeddings``, each as ``<name>.parquet``. Texts
and token ids are returned as digests, so that two runs can be compared without storing them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.scratch import create_scratch_folder
from rowtide.llm import byte_bpe, language, search, toxicity
from rowtide.llm.corpus import in_fold, read_table
from rowtide.llm.exact_dedup import find_exact_duplicates
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.minhash import MinHash
from rowtide.llm.near_dedup import find_near_duplicates
from rowtide.llm.packing import pack_sequences
from rowtide.llm.pii import detect_pii
from rowtide.llm.token_counts import TokenCountCache
from rowtide.llm.tokenizer import load_tokenizer, resolve_tokenizer_path

BASE_KINDS = ("email", "ip", "card", "phone")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the one with the largest id."""
    deduplicated = dedup_lines(
        _read_documents(spark, data_dir), min_length=20, min_docs=3
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document. With a ``cache_dir``, later runs encode only new texts."""
    cache = TokenCountCache(
        Folder(spark, cache_dir)
        if cache_dir
        else create_scratch_folder(spark, "token-counts")
    )
    tokenizer = load_tokenizer(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return cache.count(_read_documents(spark, data_dir), tokenizer).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into checksummed sequences of up to 4096 token ids. Each holds one chunk, at offset 0."""
    tokenizer = load_tokenizer(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return pack_sequences(docs, tokenizer, end_id=2, max_length=4096).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch_no",
        "token_ids",
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return build_training_sequences(
        _read_documents(spark, data_dir), tokenizer_dir
    ).drop("token_ids")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    groups = find_exact_duplicates(_read_documents(spark, data_dir), keep="largest")
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def _is_lexicon_holdout() -> Column:
    return in_fold(3, 1)


def build_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a lexicon on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_lexicon_holdout())
    return toxicity.train_lexicon(_read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), build_toxicity_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_lexicon_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both the token ids and the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.decode(
        byte_bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def top_k_search(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` matches among all embeddings for each one whose id is a multiple of ``query_every``."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return search.top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity of four-word shingles and mark the smallest id as kept."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=4, percent=80)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, card numbers and phone numbers per document, and list the spans of all PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters and holding out the rest for evaluation."""
    is_holdout = in_fold(4, 2)
    model = language.train_language_model(
        read_table(spark, data_dir, "documents").where(~is_holdout)
    )
    predictions = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )
