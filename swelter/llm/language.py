"""Language identification with support for multilingual documents.

Each language is modelled as a distribution of byte n-grams, which assigns every word a likelihood.
A document is modelled as a mixture: expectation-maximisation (EM) estimates the language
proportions, and the language set with the highest likelihood after a per-language penalty is
selected (based on Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents", 2014).
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import lengths_to_offsets, list_array, ranges, struct_array
from swelter.llm.texts import (
    LETTERS,
    flatten_to_bytes,
    rebatch_by_bytes,
    normalize_texts,
    limit_arrow_batch_size,
    map_texts,
    split_words,
    sanitize_text,
)
from swelter.operators.python_tasks import Batches, map_batches

UNDETERMINED = "und"
ORDERS = 4
BUCKET_BITS = 16
SMOOTHING = 0.1
# Caps the model at 128 MiB, since it is sent to every task.
MAX_LANGUAGES = 512
# Floor on a word's relative likelihood, so that one name or loanword can't rule out a language.
MIN_LIKELIHOOD = 1e-4
RESULT_TYPE = (
    "struct<lang:string,score:double,mixture:array<struct<lang:string,share:double>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram model. ``log_probabilities`` has a row per language and a column per bucket."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(
        self, text: Column | str, *, penalty: float = 2.0, steps: int = 12
    ) -> Column:
        """Return each full text's primary ``lang``, a ``score`` from 0 to 1, and its ``mixture``.

        Each selected language incurs a log-likelihood penalty of ``penalty * log(1 + words)``, and
        each candidate set is fitted with ``steps`` EM iterations. The score is the primary
        language's share times the probability that the best single language is in the set. Ties
        are broken by language sort order. A text that is null or has no letters gets ``und`` with
        score 0, as does every text if the model is empty.
        """
        return map_texts(
            text, lambda texts: self._identify(texts, penalty, steps), RESULT_TYPE
        )

    def _identify(self, texts: pa.Array, penalty: float, steps: int) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL")
        words = split_words(normalize_texts(pc.if_else(has_letter, texts, "")), LETTERS)
        lengths = np.diff(words.bounds)
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        primary = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages and (has_words := lengths > 0).any():
            likelihoods = self._word_likelihoods(words.vocabulary).take(
                words.codes, axis=1
            )
            fitted_shares, confidence = select_languages(
                likelihoods, lengths[has_words], penalty, steps
            )
            shares[has_words, :-1] = fitted_shares.T
            primary[has_words] = fitted_shares.argmax(axis=0)
            score[has_words] = np.minimum(fitted_shares.max(axis=0) * confidence, 1)
        rows, lang_ids = np.nonzero(shares)
        mixture = struct_array(lang=labels.take(lang_ids), share=shares[rows, lang_ids])
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        return struct_array(
            lang=labels.take(primary), score=score, mixture=list_array(offsets, mixture)
        )

    def _word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        buckets, lengths = _hash_ngrams(vocabulary)
        byte_log_probs = sum(
            self.log_probabilities.take(bucket_ids, axis=1) for bucket_ids in buckets
        )
        # All n-gram orders cover the same bytes, so average their log-probabilities.
        log_probs = (
            np.add.reduceat(byte_log_probs, lengths_to_offsets(lengths)[:-1], axis=1)
            / ORDERS
        )
        return np.exp(
            np.maximum(
                log_probs - log_probs.max(axis=0), np.float32(np.log(MIN_LIKELIHOOD))
            )
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of every ``text`` with a ``lang``, including duplicate rows."""
    labelled = docs.where(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = map_batches(
        labelled.select("lang", sanitize_text("text").alias("text")),
        _count_ngrams,
        "lang string, bucket bigint, count double",
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    rows = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    counts[rows, totals["bucket"].to_numpy()] += totals["count"].to_numpy()
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, log_probs.astype(np.float32))


def select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shares over its best language set, and the confidence in that set.

    ``likelihoods`` has a row per language and a column per word; ``lengths`` holds each document's
    word count. The candidate sets are the best single language and, for each larger size k, the
    top k languages of the mixture fitted over all languages.
    """
    lang_ids = np.arange(len(likelihoods))[:, None]
    monolingual_scores = np.add.reduceat(
        np.log(likelihoods), lengths_to_offsets(lengths)[:-1], axis=1, dtype=np.float64
    )
    shares = (lang_ids == monolingual_scores.argmax(axis=0)).astype(float)
    best_score = monolingual_scores.max(axis=0)
    full_mixture, upper_bound = _run_em(
        likelihoods, lengths, np.ones_like(shares), steps
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    for size in range(2, len(likelihoods) + 1):
        cost = (size - 1) * penalty * np.log1p(lengths)
        active_docs = np.flatnonzero(upper_bound - cost > best_score)
        if not len(active_docs):
            break
        word_indices = ranges(
            lengths_to_offsets(lengths)[active_docs], lengths[active_docs]
        )
        initial_shares = (full_mixture * (ranks < size))[:, active_docs]
        fitted_shares, log_likelihood = _run_em(
            likelihoods[:, word_indices], lengths[active_docs], initial_shares, steps
        )
        improved = log_likelihood - cost[active_docs] > best_score[active_docs]
        shares[:, active_docs[improved]] = fitted_shares[:, improved]
        best_score[active_docs[improved]] = (log_likelihood - cost[active_docs])[
            improved
        ]
    posterior = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
    return shares, (posterior * (shares > 0)).sum(axis=0) / posterior.sum(axis=0)


def _run_em(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on all documents at once. Shares initialised to 0 remain 0."""
    starts = lengths_to_offsets(lengths)[:-1]

    def compute_joint_probs() -> np.ndarray:
        # Zero out negligible shares to avoid slow subnormal arithmetic.
        return (
            np.repeat((shares * (shares > 1e-12)).astype(np.float32), lengths, axis=1)
            * likelihoods
        )

    for _ in range(steps):
        responsibility = compute_joint_probs()
        responsibility /= responsibility.sum(axis=0)
        shares = np.add.reduceat(responsibility, starts, axis=1) / lengths
    log_likelihood = np.add.reduceat(
        np.log(compute_joint_probs().sum(axis=0)), starts, dtype=np.float64
    )
    return shares / shares.sum(axis=0), log_likelihood


def _hash_ngrams(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending at each byte of each word, including an end-of-word marker.

    Returns one array of bucket ids per n-gram order, and each word's n-gram count per order.
    """
    data, offsets = flatten_to_bytes(vocabulary)
    lengths = np.diff(offsets) + 1
    data = np.insert(data, offsets[1:], ord(" ")).astype(np.uint32)
    ngrams = data
    within_word = np.ones(len(data), bool)
    buckets = []
    for order in range(1, ORDERS + 1):
        hashed = (ngrams + np.uint32(order * 0x1234567)) * np.uint32(0x9E3779B1)
        buckets.append((hashed >> (32 - BUCKET_BITS)).astype(np.intp))
        prev_bytes = np.roll(data, order)
        within_word &= prev_bytes != ord(" ")
        ngrams = ngrams << 8 | prev_bytes * within_word
    return buckets, lengths


def _count_ngrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in rebatch_by_bytes(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = split_words(normalize_texts(chunk["text"]), LETTERS)
                buckets, lengths = _hash_ngrams(words.vocabulary)
                weights = np.repeat(np.bincount(words.codes).astype(float), lengths)
                for bucket_ids in buckets:
                    counts[language.as_py()] += np.bincount(
                        bucket_ids, weights, 1 << BUCKET_BITS
                    )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": bucket_counts[nonzero],
            }
        )
