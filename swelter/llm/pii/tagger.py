"""Training and inference for the PII tagger.

The model processes text in overlapping windows. Each character's scores come from the window
where it has context on both sides. A single best CRF path is then decoded over the whole text,
so spans that cross a window boundary are not split.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.adam import Adam, Weights
from swelter.llm.arrays import lengths_to_offsets, ranges, run_start_mask, slice_by_size
from swelter.llm.pii import crf
from swelter.llm.pii.examples import Example, generate_synthetic_examples
from swelter.llm.pii.lstm import PADDING, LstmPass, init_weights, encode_text
from swelter.llm.pii.patterns import (
    KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
    split_card_span,
)
from swelter.llm.texts import map_texts, sanitize_text

# BIO tags: 0 is outside; for kind ``k``, ``2k + 1`` begins a span and ``2k + 2`` continues it.
NUM_TAGS = 1 + 2 * len(KINDS)
CORE, MARGIN = 256, 32
WINDOWS_AT_ONCE, DECODED_AT_ONCE = 384, 1 << 15
TRAINING_WINDOW, BATCH_WINDOWS = 64, 64
EXCERPT_LENGTH = 120
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Tagger:
    weights: Weights

    def find(self, text: Column | str) -> Column:
        """Return the PII spans in each text, in ``KINDS`` order and then by start offset.

        All pattern matches are kept, flagged ``by_pattern``, and may overlap across kinds. Model
        spans are added only if they overlap no pattern match. Null or empty text has no spans.
        """

        def find_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self._all_spans(texts.to_pylist()), pa.list_(_SPAN_ARROW_TYPE)
            )

        return map_texts(text, find_batch, SPANS_TYPE)

    def redact(self, text: Column | str) -> Column:
        """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Nulls are preserved.

        Overlapping spans are merged into one placeholder that uses the first span's kind.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            strings = texts.to_pylist()
            texts_with_spans = zip(strings, self._all_spans(strings))
            return pa.array(
                [_redact(*pair) if pair[1] else None for pair in texts_with_spans],
                pa.string(),
            )

        return F.coalesce(map_texts(text, redact_batch, "string"), text)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans predicted by the model alone for each text."""
        lengths = np.array([len(text) for text in texts])
        window_counts = np.maximum(-(-lengths // CORE), 1)
        emissions = self._emissions(texts, window_counts)
        # Positions index the concatenated window cores, so each text starts at a multiple of CORE.
        starts = lengths_to_offsets(window_counts)[:-1] * CORE
        transitions = self.weights["transitions"]
        entity_margin = (
            emissions[:, 1:].max(axis=1) - emissions[:, crf.OUTSIDE]
        ).T.ravel()
        is_candidate = np.zeros(len(entity_margin), bool)
        for start, stop in zip(starts, starts + lengths):
            is_candidate[start:stop] = crf.entity_candidate_mask(
                entity_margin[start:stop], transitions
            )

        positions = np.flatnonzero(is_candidate)
        rows = starts.searchsorted(positions, "right") - 1
        is_segment_start = run_start_mask(
            positions - np.arange(len(positions))
        ) | run_start_mask(rows)
        segment_lengths = np.diff(
            np.flatnonzero(is_segment_start), append=len(is_segment_start)
        )
        tags = np.zeros(len(positions), np.uint8)
        offsets = lengths_to_offsets(segment_lengths)
        for segments in slice_by_size(segment_lengths, DECODED_AT_ONCE):
            batch = np.s_[offsets[segments.start] : offsets[segments.stop]]
            scores = emissions[positions[batch] % CORE, :, positions[batch] // CORE]
            tags[batch] = crf.viterbi_decode(
                scores, segment_lengths[segments], transitions
            )

        # Merge adjacent spans and assign the most frequent kind that passes the plausibility check.
        run_starts = np.flatnonzero(
            is_segment_start | run_start_mask(tags == crf.OUTSIDE)
        )
        run_lengths = np.diff(run_starts, append=len(tags))
        is_entity = tags[run_starts] != crf.OUTSIDE
        spans = [[] for _ in texts]
        for run_start, length in zip(
            run_starts[is_entity], run_lengths[is_entity].tolist()
        ):
            row = rows[run_start]
            start = int(positions[run_start] - starts[rows[run_start]])
            votes = Counter(
                KINDS[(tag - 1) // 2] for tag in tags[run_start : run_start + length]
            )
            for kind, _ in votes.most_common():
                if is_plausible(kind, texts[row][start : start + length]):
                    spans[row] += split_card_span(
                        Span(kind, start, start + length), texts[row]
                    )
                    break
        return spans

    def _emissions(self, texts: Sequence[str], window_counts: np.ndarray) -> np.ndarray:
        """Compute emission scores for the core of each window, excluding the context margins."""
        offsets = lengths_to_offsets(window_counts * CORE + MARGIN)
        padded = np.full(offsets[-1] + MARGIN, PADDING, np.uint8)
        for start, text in zip(offsets + MARGIN, texts):
            padded[start : start + len(text)] = encode_text(text)
        starts = (
            np.repeat(offsets[:-1], window_counts) + ranges(0, window_counts) * CORE
        )
        char_ids = sliding_window_view(padded, CORE + 2 * MARGIN)[starts].T
        emissions = np.empty((CORE, NUM_TAGS, len(starts)), np.float32)
        for batch_start in range(0, len(starts), WINDOWS_AT_ONCE):
            batch = np.s_[..., batch_start : batch_start + WINDOWS_AT_ONCE]
            emissions[batch] = LstmPass(self.weights, char_ids[batch]).emissions[
                MARGIN:-MARGIN
            ]
        return emissions

    def _all_spans(self, texts: Sequence[str]) -> list[list[tuple]]:
        return [
            _combine(find_pattern_spans(text), model_spans)
            for text, model_spans in zip(texts, self.tag(texts))
        ]


def learn_tagger(
    docs: DataFrame,
    *,
    max_excerpts: int = 4000,
    num_synthetic: int = 6000,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on an unlabelled corpus using :mod:`swelter.llm.pii.examples`.

    Samples up to ``max_excerpts`` texts pseudo-randomly and takes one short excerpt from each,
    around the first digit or ``@`` if present. With no text, it trains on synthetic examples only.
    """
    hashed_docs = docs.select("text", F.xxhash64("text", F.lit(seed)).alias("draw"))
    sampled_hashes = (
        hashed_docs.select("draw").distinct().orderBy("draw").limit(max_excerpts)
    )
    text = sanitize_text("text")
    trigger_position = F.nullif(F.regexp_instr(text, F.lit("[0-9@]")), F.lit(0))
    midpoint = F.coalesce(trigger_position, F.pmod("draw", F.length(text) + 1)).cast(
        "int"
    )
    start = F.greatest(midpoint - EXCERPT_LENGTH // 2, F.lit(1))
    excerpt = F.substr(text, start, F.lit(EXCERPT_LENGTH))
    rows = (
        hashed_docs.join(F.broadcast(sampled_hashes), "draw")
        .select(excerpt)
        .distinct()
        .collect()
    )
    examples = generate_synthetic_examples(
        sorted(row[0] for row in rows), num_synthetic, seed
    )
    return train_tagger(examples, seed=seed)


def train_tagger(
    examples: Iterable[Example], *, steps: int = 700, seed: int = 0
) -> Tagger:
    """Train on labelled texts, using one window per span, or one window if a text has no spans."""
    rng = np.random.default_rng(seed)
    char_ids, tags = _build_training_windows(examples, rng)
    weights = init_weights(NUM_TAGS, rng) | {
        "transitions": np.zeros((NUM_TAGS, NUM_TAGS), np.float32)
    }
    optimiser = Adam(weights, rate=0.02, steps=steps)
    for _ in range(steps):
        batch = rng.integers(len(char_ids), size=BATCH_WINDOWS)
        lstm_pass = LstmPass(weights, char_ids[batch].T, for_training=True)
        d_emissions, d_transitions = crf.loss_gradients(
            lstm_pass.emissions, weights["transitions"], tags[batch].T
        )
        # An auxiliary per-character loss makes the model confident enough that plain text is
        # OUTSIDE for decoding to skip it.
        d_emissions += crf.independent_gradients(lstm_pass.emissions, tags[batch].T)
        gradients = lstm_pass.gradients(d_emissions) | {"transitions": d_transitions}
        # Scale to unit global norm so an occasional exploding gradient can't disrupt training.
        norm = (
            np.sqrt(sum((gradient**2).sum() for gradient in gradients.values())) + 1e-12
        )
        optimiser.step({name: gradient / norm for name, gradient in gradients.items()})
    return Tagger(weights)


def _build_training_windows(
    examples: Iterable[Example], rng: np.random.Generator
) -> np.ndarray:
    windows = []
    for text, spans in examples:
        padded = np.zeros((2, len(text) + 2 * TRAINING_WINDOW), np.uint8)
        padded[0] = PADDING
        char_ids, tags = padded[:, TRAINING_WINDOW:-TRAINING_WINDOW]
        char_ids[:] = encode_text(text)
        for kind, start, end in spans:
            tags[start:end] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
        for midpoint in [(start + end) // 2 for _, start, end in spans] or [
            len(text) // 2
        ]:
            window_start = midpoint + TRAINING_WINDOW // 2 + rng.integers(-8, 9)
            windows.append(padded[:, window_start : window_start + TRAINING_WINDOW])
    return np.stack(windows, axis=1)


def _combine(pattern_spans: list[Span], model_spans: list[Span]) -> list[tuple]:
    covered = _merge_spans(pattern_spans)
    spans = [(*span, True) for span in pattern_spans]
    for span in model_spans:
        index = bisect_left(covered, span.end, key=lambda other: other.start)
        if not index or covered[index - 1].end <= span.start:
            spans.append((*span, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _merge_spans(spans: Iterable[tuple]) -> list[Span]:
    merged = []
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if merged and start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(end, merged[-1].end))
        else:
            merged.append(Span(kind, start, end))
    return merged


def _redact(text: str, spans: Iterable[tuple]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in _merge_spans(spans):
        parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = end
    return "".join(parts) + text[prev_end:]
