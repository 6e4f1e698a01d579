"""Score documents using posterior samples of the Pitman-Yor language model."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import lengths_to_offsets, iter_group_indices
from swelter.llm.parcels import (
    Inbox,
    Parcel,
    gather,
    filter_by_kind,
    receive_messages,
    relay_messages,
    total_text_bytes,
)
from swelter.llm.pitman_yor.corpus import TokenBlock, ShardGrid, assign_word_ids
from swelter.llm.pitman_yor.sampler import (
    Model,
    Prior,
    Totals,
    count_dishes,
    unpack_dishes,
    sample_seatings,
)
from swelter.llm.scratch import checkpoint_and_cleanup
from swelter.operators.python_tasks import Batches

SCORES_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, base_score double, "
    "score double"
)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    context_prior: Prior = Prior(discount=0.85, concentration=10.0),
    parent_prior: Prior = Prior(discount=0.6, concentration=10.0),
    burn_in: int = 6,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = 6 << 20,
    waves: int = 2,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score the full ``text`` of every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended; a null
    text has only the end token. All out-of-vocabulary words share one extra vocabulary entry.
    Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``, ``train_tokens``, the log10
    probability ``score``, the ``perplexity``, and an add-one unigram baseline, ``base_score``.
    Without training rows both scores are 0. Duplicate rows are each counted and scored, regardless
    of id. Other columns are ignored.

    The chain runs ``burn_in`` sweeps, then averages over ``samples`` more. Each block and model
    shard covers about ``block_bytes`` of text; a task needs roughly 30 times that in memory.
    Blocks are scored in ``waves`` sequential batches to reduce the lookups' peak scratch space.
    """
    if (
        min(samples, waves, context_prior.concentration, parent_prior.concentration)
        <= 0
    ):
        raise ValueError("samples, waves and the concentrations must be positive")
    docs = docs.select(
        F.col("doc_id").cast("bigint"),
        is_training.eqNullSafe(True).alias("is_training"),
        "text",
    )
    grid = ShardGrid(max(ceil(sqrt(total_text_bytes(docs) / block_bytes)), 1))
    corpus = assign_word_ids(docs, grid, block_bytes)
    counts = checkpoint_and_cleanup(filter_by_kind(corpus, "counts"))
    num_tokens, vocab_size = _count_training_tokens(counts, grid)
    model = Model(
        grid, context_prior, parent_prior, base_probability=1 / (vocab_size + 1)
    )
    dishes = count_dishes(corpus, grid)
    posterior = sample_seatings(
        counts, dishes, model, burn_in=burn_in, samples=samples, seed=seed
    )

    scorer = _Scorer(
        model, [sample.totals for sample in posterior], num_tokens + vocab_size + 1
    )
    model_state = counts.union(filter_by_kind(dishes, "dishes"))
    model_state = reduce(
        DataFrame.union, [sample.parcels for sample in posterior], model_state
    )

    def score_wave(wave: int) -> DataFrame:
        blocks = filter_by_kind(corpus, "block").where(
            F.pmod(F.xxhash64("address"), F.lit(waves)) == wave
        )
        num_addresses = ceil(grid.size / waves)
        requests = relay_messages(blocks, num_addresses, scorer.ask)
        responses = relay_messages(
            requests.union(model_state), grid.size, scorer.answer
        )
        return checkpoint_and_cleanup(
            receive_messages(
                responses.union(blocks), num_addresses, scorer.score, SCORES_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(score_wave, range(waves))).withColumns(
        {
            "train_tokens": F.lit(num_tokens).cast("bigint"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


def _count_training_tokens(counts: DataFrame, grid: ShardGrid) -> tuple[int, int]:
    """Return the number of training tokens and the vocabulary size."""

    def count_shard(owner: int, inbox: Inbox) -> Batches:
        (freqs,) = inbox["counts"][0].open()
        yield pa.record_batch(
            {"tokens": [freqs.sum()], "words": [np.count_nonzero(freqs)]}
        )

    shard_totals = receive_messages(
        counts, grid.size, count_shard, "tokens bigint, words bigint"
    )
    num_tokens, vocab_size = shard_totals.groupBy().sum().first()
    return num_tokens or 0, vocab_size or 0


@dataclass(frozen=True)
class _Scorer:
    """Score blocks against the sharded model, deduplicating word and bigram lookups per block."""

    model: Model
    totals: list[Totals]
    add_one_total: int

    def ask(self, block_id: int, inbox: Inbox) -> Iterator[Parcel]:
        grid = self.model.grid
        block = TokenBlock(*inbox["block"][0].open())
        for owner, _, rank_deltas in grid.by_keeper(block.words):
            yield Parcel.of(owner, "words", block_id, rank_deltas)
        shards, contexts, words, _ = block.pairs(grid)
        for shard, idx in iter_group_indices(shards):
            pairs = grid.pack_pairs(block.words[contexts[idx]], block.words[words[idx]])
            yield Parcel.of(shard, "pairs", block_id, *pairs)

    def answer(self, shard: int, inbox: Inbox) -> Iterator[Parcel]:
        if inbox["words"]:
            (counts,) = inbox["counts"][0].open()
            # Consecutive samples are similar, so delta-encode them to reduce shuffle size.
            states = np.diff(
                [message.open() for message in inbox["state"]], axis=0, prepend=0
            )
            for message in inbox["words"]:
                ranks = np.cumsum(message.open()[0])
                first = states[0][:, ranks]
                deltas = _zigzag_encode(states[1:, :, ranks])
                yield Parcel.of(
                    message.sender, "words", shard, counts[ranks], first, deltas
                )
        if inbox["pairs"]:
            grid, (keys, customers, extra_tables) = self.model.grid, self._dishes(inbox)
            for message in inbox["pairs"]:
                lookup_keys = grid.pair_keys(*grid.unpack_pairs(shard, *message.open()))
                idx = keys.searchsorted(lookup_keys)
                idx[keys[idx] != lookup_keys] = -1
                yield Parcel.of(
                    message.sender, "pairs", shard, customers[idx], extra_tables[idx]
                )

    def score(self, block_id: int, inbox: Inbox) -> Batches:
        grid = self.model.grid
        block = TokenBlock(*inbox["block"][0].open())
        responses = gather(inbox["words"])
        counts, first, deltas = (
            grid.in_word_order(block.words, part) for part in responses
        )
        states = np.cumsum(
            np.concatenate([first[None], _zigzag_decode(deltas)]), axis=0
        )
        _, contexts, words, token_to_pair = block.pairs(grid)
        bigram_probs = self._predict(
            contexts, words, *gather(inbox["pairs"]), counts, states
        )
        unigram_probs = (counts + 1) / self.add_one_total

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])

        yield pa.record_batch(
            {
                "doc_id": pa.array(block.doc_ids, mask=block.lacks_id),
                "is_training": block.is_training,
                "n_tokens": block.lengths,
                "n_known": sum_by_document(np.sign(counts)[block.codes]),
                "base_score": sum_by_document(np.log10(unigram_probs)[block.codes]),
                "score": sum_by_document(np.log10(bigram_probs)[token_to_pair]),
            }
        )

    def _dishes(self, inbox: Inbox) -> np.ndarray:
        """Return each dish's key, customer count, and tables beyond the first summed over samples.

        A trailing sentinel with no customers represents all unseen bigrams.
        """
        parts = [[[np.iinfo(np.int64).max], [0], [0]]]
        for message in inbox["dishes"]:
            *pair, customers = unpack_dishes(self.model.grid, message)
            extra_tables = np.zeros_like(customers)
            extra_tables[customers > 1] = sum(
                seating.open()[0] for seating in inbox["seating"]
            )
            parts.insert(0, [self.model.grid.pair_keys(*pair), customers, extra_tables])
        return np.hstack(parts)

    def _predict(
        self, contexts, words, customers, extra_tables, counts, states
    ) -> np.ndarray:
        """Return the probability of each word given its context, averaged over the samples."""
        _, child, parent, base_probability = self.model
        weight = customers - child.discount * (
            np.sign(customers) + extra_tables / len(states)
        )
        for (tables, parent_customers, parent_tables), totals in zip(
            states, self.totals
        ):
            base_mass = (
                parent.concentration + parent.discount * totals.tables
            ) * base_probability
            parent_prob = parent_customers - parent.discount * parent_tables + base_mass
            parent_prob /= (parent.concentration + totals.customers) * len(states)
            weight += (child.concentration + child.discount * tables)[
                contexts
            ] * parent_prob[words]
        # Unigram counts double as context counts: every token except an end token has a
        # successor, and there are as many document ends as starts.
        return weight / (child.concentration + counts)[contexts]


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to non-negative integers, keeping small magnitudes small."""
    return (values << 1) ^ (values >> 63)


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> 1) ^ -(values & 1)
