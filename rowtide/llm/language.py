"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency per language. An out-of-vocabulary word
gets the mean score of its longest in-vocabulary n-grams. The predicted language is the one with the highest
total score (Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.frames import broadcast_if_small
from rowtide.core.runtime import transient_shuffles
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.llm.batches import (
    evaluated_once,
    to_list_array,
    prepare_workers,
    slice_by_size,
)
from rowtide.llm.corpus import text_or_empty, with_struct_fields

UNDETERMINED = "und"
# Features are keyed by n-gram size; this sentinel size marks whole words.
WORD = 0
SLICE_WORDS = 200_000
PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def extract_words(text: Column) -> Column:
    """Extract lowercase runs of letters. Runs over 40 letters, as in scripts without spaces, are split."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}]{0,39}"), 0)


class FeatureTable:
    """Lookup table of per-language feature gains: log frequency minus the unseen-feature baseline."""

    # Smoothing: a feature unseen in a language gets a tenth of the lowest frequency in the table.
    UNSEEN = np.log(0.1)

    def __init__(self, entries: pa.Table, languages: list[str]):
        entries = entries.sort_by("feature")
        self.features, language_counts = pc.value_counts(entries["feature"]).flatten()
        self.entries_of = to_list_array(
            np.arange(len(entries)), language_counts.to_numpy()
        )
        self.language = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        log_frequencies = entries["log_frequency"].to_numpy()
        self.gain = log_frequencies - (log_frequencies.min(initial=0) + self.UNSEEN)
        self.width = len(languages)

    @cached_property
    def _numbers(self) -> dict[str, int]:
        return {
            feature: feature_id
            for feature_id, feature in enumerate(self.features.to_pylist())
        }

    def mean_gains(
        self, features: Iterable[str], word_ids: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zeros if none are known."""
        feature_ids = np.fromiter(
            map(self._numbers.get, features, repeat(-1)), np.int64
        )
        word_ids = word_ids[feature_ids >= 0]
        entries = self.entries_of.take(feature_ids[feature_ids >= 0])
        entry_indices = entries.flatten().to_numpy()
        bins = (
            word_ids[entries.value_parent_indices().to_numpy()] * self.width
            + self.language[entry_indices]
        )
        sums = np.bincount(
            bins, self.gain[entry_indices], num_words * self.width
        ).reshape(num_words, self.width)
        return sums / np.maximum(np.bincount(word_ids, minlength=num_words), 1)[:, None]


class LanguageModel:
    """Language classifier built from rows of ``lang``, ``size``, ``feature`` and ``log_frequency``."""

    def __init__(self, entries: pa.Table):
        self.languages = sorted(pc.unique(entries["lang"]).to_pylist())
        self.gram_sizes = sorted(
            set(pc.unique(entries["size"]).to_pylist()) - {WORD}, reverse=True
        )
        self.tables = {
            size: FeatureTable(entries.filter(pc.field("size") == size), self.languages)
            for size in (WORD, *self.gram_sizes)
        }

    def word_gains(self, words: list[str]) -> np.ndarray:
        gains = self.tables[WORD].mean_gains(words, np.arange(len(words)), len(words))
        for size in self.gram_sizes:
            unseen = np.flatnonzero(~gains.any(axis=1))
            padded = [f" {words[i]} " for i in unseen]
            counts = [max(len(word) - size + 1, 0) for word in padded]
            ngrams = (
                word[start : start + size]
                for word, count in zip(padded, counts)
                for start in range(count)
            )
            gains[unseen] = self.tables[size].mean_gains(
                ngrams, np.repeat(np.arange(len(unseen)), counts), len(unseen)
            )
        return gains

    def classify(self, texts: pa.ListArray) -> pa.StructArray:
        """Return the predicted language and confidence score for each tokenized text."""
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), PREDICTION_TYPE)
        words = texts.flatten().dictionary_encode()
        lengths = texts.value_lengths().to_numpy()
        text_ids = np.repeat(np.arange(len(texts)), lengths)
        word_ids = words.indices.to_numpy()
        gains = self.word_gains(words.dictionary.to_pylist())
        sums = np.column_stack(
            [np.bincount(text_ids, column[word_ids], len(texts)) for column in gains.T]
        )
        # Words in a text are not independent, so confidence scales only with the square root of the word count.
        logits = (sums - sums.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(lengths, 1)
        )[:, None]
        labels = np.where(
            lengths > 0, np.array(self.languages)[sums.argmax(axis=1)], UNDETERMINED
        )
        score = (lengths > 0) / np.exp(logits).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels.tolist(), pa.string()), pa.array(score)],
            fields=PREDICTION_TYPE,
        )


def _count_ngrams(word_counts: DataFrame, max_gram: int) -> DataFrame:
    """Count n-grams, extracting them once per distinct space-padded word and weighting by the word's count."""
    padded = word_counts.selectExpr(
        "lang", "count", "concat(' ', feature, ' ') AS word"
    )
    with_size = padded.selectExpr(
        "*", f"explode(sequence(1, least({max_gram}, length(word)))) AS size"
    )
    with_start = with_size.selectExpr(
        "*", "explode(sequence(1, length(word) - size + 1)) AS start"
    )
    ngrams = with_start.selectExpr(
        "*", "substring(word, start, size) AS feature"
    ).where("feature <> ' '")
    return ngrams.groupBy("lang", "size", "feature").agg(F.sum("count").alias("count"))


def _select_top_features(counts: DataFrame, max_features: int) -> DataFrame:
    """Return log frequencies of the top features per language and size, at most ``max_features`` in total.

    The count threshold comes from a histogram of the counts, to avoid sorting a whole language in one task.
    """
    histogram = materialize(
        counts.groupBy("lang", "size", "count").agg(F.count("*").alias("features"))
    )
    num_groups = histogram.select("lang", "size").distinct().count()
    rank = F.sum("features").over(
        Window.partitionBy("lang", "size").orderBy(F.desc("count"))
    )
    min_count = F.min(
        F.when(F.col("rank") * num_groups <= max_features, F.col("count"))
    ).alias("least")
    total = F.sum(F.col("count") * F.col("features")).alias("total")
    thresholds = (
        histogram.withColumn("rank", rank).groupBy("lang", "size").agg(min_count, total)
    )
    top_features = counts.join(
        broadcast_if_small(thresholds, num_groups), ["lang", "size"]
    ).where("count >= least")
    return top_features.selectExpr(
        "lang", "size", "feature", "ln(count / total) AS log_frequency"
    )


def train_language_model(
    docs: DataFrame, max_gram: int = 4, max_features: int = 1_000_000
) -> LanguageModel:
    """Train a model on the most frequent words and n-grams of the texts with a non-null ``lang``.

    ``max_features`` bounds the size of the broadcast model; rarer words are scored by their n-grams.
    """
    words = docs.where("lang IS NOT NULL").select(
        "lang", F.explode(extract_words(text_or_empty())).alias("feature")
    )
    with scratch_scope(), transient_shuffles(docs.sparkSession):
        word_counts = materialize(
            words.groupBy("lang", "feature").count().withColumn("size", F.lit(WORD))
        )
        counts = word_counts.unionByName(
            materialize(_count_ngrams(word_counts, max_gram))
        )
        return LanguageModel(_select_top_features(counts, max_features).toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1. Ties go to the language that sorts first.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is empty.
    """
    prepare_workers(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @evaluated_once
    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(texts.value_lengths(), SLICE_WORDS)
        return pa.concat_arrays(
            [model_bc.value.classify(texts[row_slice]) for row_slice in slices]
        )

    return with_struct_fields(docs, classify(extract_words(text_or_empty())))
