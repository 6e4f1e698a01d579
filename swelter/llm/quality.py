"""A quality classifier that learns passage-level attention from document labels.

A document is a bag of passages. A small network encodes each passage, gated attention pools the
encodings, and the pooled vector is scored (Ilse, Tomczak and Welling, "Attention-based deep
multiple instance learning", 2018).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swelter.llm.adam import Adam, Weights
from swelter.llm.arrays import (
    lengths_to_offsets,
    hash_windows,
    list_array,
    segment_ids,
    ranges,
    struct_array,
)
from swelter.llm.texts import (
    flatten_to_bytes,
    rebatch_by_bytes,
    map_texts,
    split_words,
    sanitize_text,
)
from swelter.workspace import checkpoint

PASSAGE_BYTES = 512
WORD_BUCKETS = 64
REPEAT_NGRAM_SIZES = (1, 2, 5)
NUM_FEATURES = 256 + WORD_BUCKETS + len(REPEAT_NGRAM_SIZES) + 2
ENCODING_SIZE, ATTENTION_SIZE = 24, 12
BATCH_DOCUMENTS = 64
RESULT_TYPE = "struct<score:double,attention:array<float>>"


class Bags(NamedTuple):
    """One row of ``features`` per passage; document ``i`` has ``sizes[i] >= 1`` passages."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        sizes = self.sizes[doc_indices]
        return Bags(
            self.features[ranges(lengths_to_offsets(self.sizes)[doc_indices], sizes)],
            sizes,
        )


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    feature_means: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return each full text's quality ``score`` (0 to 1) and per-passage ``attention`` weights.

        A null or empty text is scored as one empty passage.
        """
        return map_texts(text, self._assess, RESULT_TYPE)

    def _assess(self, texts: pa.Array) -> pa.Array:
        features, sizes = extract_passage_features(texts)
        result = AttentionPass(self.weights, Bags(features - self.feature_means, sizes))
        attention = list_array(
            lengths_to_offsets(sizes), result.attention.astype(np.float32)
        )
        return struct_array(score=result.scores.astype(float), attention=attention)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier to ``labels`` (``doc_id``, ``label`` 0 or 1).

    Trains on a pseudo-random sample of full texts, limited to ``max_documents`` documents and
    ``max_bytes`` in total. Null labels and null ids are ignored, and multiple labels for one id
    are averaged. If there are no labelled documents, every score is 0.5.
    """
    generator = np.random.default_rng(seed)
    weights = init_weights(generator)
    sample = _sample_labelled_docs(docs, labels, max_documents, max_bytes, seed)
    if not sample.num_rows:
        return QualityModel(weights, np.zeros(NUM_FEATURES))
    parts = [
        extract_passage_features(chunk["text"])
        for chunk in rebatch_by_bytes(sample.to_batches())
    ]
    bags = Bags(*map(np.concatenate, zip(*parts)))
    targets = sample["label"].to_numpy()
    means = bags.features.mean(axis=0, dtype=float)
    np.subtract(bags.features, means, out=bags.features)
    optimiser = Adam(weights, rate=0.01, steps=steps, decay=0.5)
    for _ in range(steps):
        batch = generator.integers(len(targets), size=BATCH_DOCUMENTS)
        optimiser.step(
            AttentionPass(weights, bags.take(batch)).gradients(targets[batch])
        )
    return QualityModel(weights, means)


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text into evenly sized passages and compute byte, word and repetition features."""
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    sizes = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    doc_indices = segment_ids(sizes)
    starts = (
        offsets[doc_indices]
        + ranges(0, sizes) * lengths[doc_indices] // sizes[doc_indices]
    )
    passage_lengths = np.diff(starts, append=len(data))
    byte_to_passage = segment_ids(passage_lengths)

    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    word_to_passage = byte_to_passage[words.byte_starts]

    def relative_freqs(
        passages: np.ndarray, values: np.ndarray, bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * bins + values, minlength=len(passage_lengths) * bins
        )
        counts = counts.reshape(-1, bins).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    word_to_doc = doc_indices[word_to_passage]
    repeat_masks = [
        _repeated_ngram_mask(hashes, word_to_doc, n) for n in REPEAT_NGRAM_SIZES
    ]
    repeat_masks.append(repeat_masks[0] & (hashes == np.roll(hashes, 1)))
    columns = [
        np.sqrt(relative_freqs(byte_to_passage, data, 256)),
        np.sqrt(
            relative_freqs(
                word_to_passage, (hashes % WORD_BUCKETS).astype(int), WORD_BUCKETS
            )
        )
        / 4,
        *[relative_freqs(word_to_passage, mask, 2)[:, 1:] for mask in repeat_masks],
        np.log1p(passage_lengths[:, None]) / np.log1p(PASSAGE_BYTES),
    ]
    return Bags(np.hstack(columns, dtype=np.float32), sizes)


def init_weights(generator: np.random.Generator) -> Weights:
    def normal(*shape: int) -> np.ndarray:
        return generator.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": normal(NUM_FEATURES, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
        "content": normal(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": normal(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": normal(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


class AttentionPass:
    """A forward pass over a batch of bags, with activations cached for backpropagation."""

    def __init__(self, weights: Weights, bags: Bags):
        self._weights = weights
        self._features = bags.features
        self._bag = segment_ids(bags.sizes)
        starts = lengths_to_offsets(bags.sizes)[:-1]
        self._encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        energy = (self._content * self._gate) @ weights["attention"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[self._bag])
        self.attention = energy / np.add.reduceat(energy, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, targets: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy between the scores and ``targets``."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = ((self.scores - targets) / len(targets)).astype(encoded.dtype)
        d_encoded = np.outer(d_logit[self._bag] * self.attention, weights["output"])
        d_energy = (d_encoded * (encoded - self._pooled[self._bag])).sum(axis=1)
        d_gated = np.outer(d_energy, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - encoded**2
        return {
            "encoder": self._features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_energy @ (content * gate),
            "output": d_logit @ self._pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _repeated_ngram_mask(
    hashes: np.ndarray, word_to_doc: np.ndarray, n: int
) -> np.ndarray:
    """Flag each word that starts an n-gram seen earlier in the same document."""
    ngrams = hash_windows(hashes, n)
    start_doc = word_to_doc[: len(ngrams)]
    end_doc = word_to_doc[n - 1 :]
    valid = np.flatnonzero(start_doc == end_doc)
    _, first_idx = np.unique(
        ngrams[valid] + start_doc[valid].astype(np.uint64), return_index=True
    )
    repeated = np.zeros(len(hashes), bool)
    repeated[np.delete(valid, first_idx)] = True
    return repeated


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    sampled_labels = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("draw", "label").agg(
        F.min(sanitize_text("text")).alias("text")
    )
    texts = checkpoint(texts.where(F.octet_length("text") <= max_bytes))
    sizes = texts.select("draw", F.octet_length("text").alias("size"))
    within_budget = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("draw"))
    )
    within_budget = within_budget.where(F.col("total") <= max_bytes)
    return (
        texts.join(F.broadcast(within_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
