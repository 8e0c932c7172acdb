"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick against normalized, deobfuscated text.

A text's rate is the length-normalized weight of its matches, and its score is ``1 - exp(-rate)``: the
probability that at least one match is abusive. A lexicon can be written by hand or trained from labels.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import first_per_key
from rowtide.core.runtime import transient_shuffles
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.llm.batches import make_scalar_udf, prepare_workers, slice_by_size
from rowtide.llm.corpus import bounded_sample, text_or_empty
from rowtide.llm.minhash import MinHash

THRESHOLD = 0.7
# Length normalization halves a match's weight in a text of this many words.
HALVING_WORDS = 100
STEM_LENGTHS = range(3, 8)
# In a joint fit, whole words leave little weight for their stems, but unseen word forms match only stems.
# Short stems therefore also get a share of the weights from a separate stem-only fit.
SHORT_STEM, SHORT_STEM_SHARE = 5, 0.25
COUNTED_BYTES = 4 << 20
FITTING_STEPS = 400

# Cyrillic and Greek homoglyphs of Latin letters, followed by leetspeak digits and symbols.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
}
LEET_SUBSTITUTIONS = dict(zip("01345789!$@", "oieastbgisa"))
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Allowlist of harmless English phrases that contain an abusive word.
EXCEPTIONS = (
    "circus clown",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

_OBFUSCATION_PATTERN = re.compile(f"[{''.join(HOMOGLYPHS)}{INVISIBLE_CHARS}]")
_LEET_PATTERN = re.compile(f"[{''.join(LEET_SUBSTITUTIONS)}]+")
# In leetspeak, the digit 1 can mean either i or l.
_ONE_AS_I = str.maketrans(LEET_SUBSTITUTIONS)
_ONE_AS_L = str.maketrans(LEET_SUBSTITUTIONS | {"1": "l"})
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\x00-\x7f\w]")


def _normalize_unicode(text: str) -> str:
    if text.isascii():
        return text
    return _OBFUSCATION_PATTERN.sub(
        lambda match: HOMOGLYPHS.get(match[0], ""), unicodedata.normalize("NFKC", text)
    )


def _decode_leetspeak(text: str, substitutions: dict[int, str]) -> str:
    def decode_match(match: re.Match) -> str:
        start, end = match.span()
        if text[end : end + 1].isalpha():
            return match[0].translate(substitutions)
        return (
            match[0].rstrip("!").translate(substitutions) + " "
            if text[start - 1 : start].isalpha()
            else match[0]
        )

    return _LEET_PATTERN.sub(decode_match, text)


def _words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric words."""
    text = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", text.lower())
    )
    return text.encode().translate(_ASCII_SEPARATOR_TABLE).decode().split()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak with plain letters.

    Digits and symbols are decoded only next to a letter, so numbers are preserved.
    Exclamation marks after a word are treated as punctuation.
    """
    return _words(_decode_leetspeak(_normalize_unicode(text), _ONE_AS_I))


def _normalized_variants(text: str) -> list[list[str]]:
    """Return the :func:`normalize_words` result, plus a variant with the digit 1 decoded as l if that differs."""
    text = _normalize_unicode(text)
    variants = (
        _decode_leetspeak(text, substitutions)
        for substitutions in ([_ONE_AS_I, _ONE_AS_L] if "1" in text else [_ONE_AS_I])
    )
    return list(map(_words, dict.fromkeys(variants)))


class Lexicon:
    """A set of weighted terms. A term is a word or phrase; a trailing ``*`` makes it a prefix match.

    Matches that fall within one of the ``exceptions`` are ignored. Exceptions use the same syntax as terms.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = EXCEPTIONS,
        base_rate: float = 0.0,
    ):
        if min(weights.values(), default=0) < 0 or base_rate < 0:
            raise ValueError("weights and the base rate cannot be negative")
        self.terms = list(weights)
        self.weights = list(weights.values())
        self.exceptions = tuple(exceptions)
        self.base_rate = base_rate

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_idx, phrase in [
            *enumerate(self.terms),
            *((None, phrase) for phrase in self.exceptions),
        ]:
            if words := " ".join(normalize_words(phrase)):
                pattern = f" {words}" if phrase.endswith("*") else f" {words} "
                automaton.add_word(pattern, (term_idx, len(pattern)))
        automaton.make_automaton()
        return automaton

    def exposure(self, text: str) -> dict[int, float]:
        """Return length-normalized match counts, keyed by term index."""
        if not len(self._automaton):
            return {}
        variants = _normalized_variants(text)
        matches = {
            match
            for words in variants
            for match in self._automaton.iter(f" {' '.join(words)} ")
        }
        exempt_positions = {
            pos
            for end, (term, size) in matches
            if term is None
            for pos in range(end - size + 1, end + 1)
        }
        counts = Counter(
            term
            for end, (term, size) in matches
            if not exempt_positions.issuperset(range(end - size + 1, end))
        )
        return {
            term: counts[term] / (1 + len(variants[0]) / HALVING_WORDS)
            for term in sorted(counts)
        }

    def score(self, text: str) -> float:
        rate = self.base_rate + sum(
            self.weights[term] * frequency
            for term, frequency in self.exposure(text).items()
        )
        return 1 - math.exp(-rate)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1. Null and empty texts score the same as a text with no matches."""
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    score_udf = make_scalar_udf(
        docs.sparkSession, lambda text: lexicon_bc.value.score(text), "double"
    )
    return docs.withColumn(column, score_udf(text_or_empty()))


def _extract_terms(words: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each word and stem, pre-aggregated per chunk of texts."""
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"]), COUNTED_BYTES):
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
            texts = pc.ascii_split_whitespace(
                pa.array(
                    [
                        " ".join(normalize_words(text.as_py()))
                        for text in batch["text"][chunk]
                    ]
                )
            )
            word_doc_idx = texts.value_parent_indices().to_numpy()
            words = texts.flatten().dictionary_encode()
            for terms in _extract_terms(words.dictionary):
                terms = terms.dictionary_encode(null_encoding="encode")
                term_doc_keys = np.sort(
                    terms.indices.take(words.indices).to_numpy().astype(np.int64)
                    * len(is_toxic)
                    + word_doc_idx
                )
                term_idx, doc_idx = np.divmod(
                    term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(is_toxic)
                )
                counts = [
                    np.bincount(
                        term_idx[mask[doc_idx]], minlength=len(terms.dictionary)
                    )
                    for mask in (is_toxic, ~is_toxic)
                ]
                yield pa.record_batch(
                    [terms.dictionary, *counts], ["term", "in_toxic", "in_clean"]
                ).drop_null()


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, so copies of a toxic text don't make all its words look toxic."""
    minhash = MinHash(shingle_words=3)
    min_shingle_udf = make_scalar_udf(
        examples.sparkSession,
        lambda text: minhash.shingle_hashes(text)[:1].tobytes(),
        "binary",
    )
    return first_per_key(
        examples.withColumn("family", min_shingle_udf("text")),
        ["family", "toxic"],
        ["doc_id"],
    )


def _select_candidate_terms(
    examples: DataFrame, max_terms: int, min_texts: int, min_lift: float
) -> dict[str, float]:
    """Return the terms that are at least ``min_lift`` times as common in toxic texts, with their evidence scores."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    counts = (
        examples.select("text", "toxic")
        .mapInArrow(count_terms, "term string, in_toxic bigint, in_clean bigint")
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    )
    lift = (F.col("in_toxic") / max(n_toxic, 1)) / (
        (F.col("in_clean") + 0.5) / (n_clean + 1)
    )
    candidates = counts.where((F.col("in_toxic") >= min_texts) & (lift >= min_lift))
    candidates = candidates.select(
        "term", (F.col("in_toxic") * F.log(lift)).alias("evidence")
    )
    return dict(
        candidates.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    )


def _fit_weights(
    exposures: pa.Table, penalties: np.ndarray, term_mask: list[bool]
) -> tuple[np.ndarray, float]:
    """Fit the base rate and the weights of the terms in ``term_mask`` by L2-regularized maximum likelihood.

    Low-scoring toxic texts increase a term's weight, while clean texts and the penalty decrease it.
    Words that merely co-occur with abusive terms get no upward gradient, so their weights decay.
    """
    is_toxic = exposures["toxic"].to_numpy()
    matches = exposures["matches"].combine_chunks()
    doc_idx = matches.value_parent_indices().to_numpy()
    term_idx, frequency = (field.to_numpy() for field in matches.flatten().flatten())
    clean_exposure = np.bincount(
        term_idx, frequency * ~is_toxic[doc_idx], len(penalties)
    )
    weights = 0.1 * np.array(term_mask, float)
    base_rate = 0.01
    for _ in range(FITTING_STEPS):
        rate = base_rate + np.bincount(
            doc_idx, weights[term_idx] * frequency, len(is_toxic)
        )
        toxic_grad = is_toxic / np.expm1(np.minimum(rate, 60))
        pos_grad = np.bincount(
            term_idx, frequency * toxic_grad[doc_idx], len(penalties)
        )
        neg_grad = clean_exposure + penalties * weights
        weights *= ((pos_grad + 1e-30) / (neg_grad + 1e-30)) ** 0.1
        base_rate = (base_rate * (toxic_grad + is_toxic).sum() + 0.01) / (
            len(is_toxic) + 1
        )
    return weights, float(base_rate)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = EXCEPTIONS,
    max_examples: int = 100_000,
    max_terms: int = 5_000,
    min_texts: int = 2,
    min_lift: float = 4.0,
    shrinkage: float = 0.3,
) -> Lexicon:
    """Learn words, stems and their weights from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The lexicon is fitted on a deterministic sample of at most ``max_examples`` labelled ids and has at most
    ``max_terms`` terms; ``shrinkage`` regularizes the weights of terms with little evidence. Null ids
    and labels are ignored, and an id with several labels is toxic if any of them is. Without toxic
    examples the lexicon is empty and scores everything near 0.
    """
    spark = docs.sparkSession
    exceptions = tuple(exceptions)
    prepare_workers(spark)
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with scratch_scope(), transient_shuffles(spark):
        sample = F.broadcast(bounded_sample(doc_labels, "doc_id", max_examples))
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        examples = materialize(_deduplicate_examples(texts.join(sample, "doc_id")))
        terms = _select_candidate_terms(examples, max_terms, min_texts, min_lift)
        candidates_bc = spark.sparkContext.broadcast(
            Lexicon(dict.fromkeys(terms, 1.0), exceptions)
        )
        exposure_udf = make_scalar_udf(
            spark,
            lambda text: list(candidates_bc.value.exposure(text).items()),
            "array<struct<term: int, amount: double>>",
        )
        exposures = examples.select(
            "doc_id", "toxic", exposure_udf("text").alias("matches")
        )
        exposures = exposures.orderBy(*exposures.columns).limit(max_examples).toArrow()
    penalties = shrinkage / np.square(list(terms.values()))
    weights, base_rate = _fit_weights(exposures, penalties, [True] * len(terms))
    short_stem_mask = [
        term.endswith("*") and len(term) <= SHORT_STEM + 1 for term in terms
    ]
    weights += SHORT_STEM_SHARE * _fit_weights(exposures, penalties, short_stem_mask)[0]
    nonzero_weights = {
        term: weight
        for term, weight in zip(terms, weights.round(3).tolist())
        if weight > 0
    }
    return Lexicon(nonzero_weights, exceptions, base_rate)
