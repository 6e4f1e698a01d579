"""Blocked Gibbs sampler for the hierarchical Pitman-Yor language model.

In Chinese restaurant process terms, each context is a restaurant and each (context, word) pair is
a dish. Dishes are conditionally independent given the parent's word probabilities and one auxiliary
Gamma variable per restaurant. Each sweep therefore has two stages: shards resample their dishes'
table counts, then the shards that own the words aggregate those counts and resample the parent
restaurant and both conditioning variables. Only three sums per shard are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from swelter.llm.arrays import iter_group_indices
from swelter.llm.parcels import Inbox, Parcel, gather, filter_by_kind, relay_messages
from swelter.llm.pitman_yor.corpus import TokenBlock, ShardGrid
from swelter.llm.pitman_yor.seating import SeatingSampler
from swelter.llm.scratch import checkpoint_and_cleanup

# A word has two roles in bigrams: the context (restaurant) and the predicted word (dish).
ROLES = ("context", "dish")


class Prior(NamedTuple):
    discount: float
    concentration: float


class Model(NamedTuple):
    """Model settings. ``base_probability`` is the uniform base distribution's word probability."""

    grid: ShardGrid
    context_prior: Prior
    parent_prior: Prior
    base_probability: float


class Totals(NamedTuple):
    """Totals for the parent restaurant. ``mass`` is the sum of its sampled word weights."""

    customers: float = 0.0
    tables: float = 0.0
    mass: float = 1.0


class Sample(NamedTuple):
    """A posterior sample: ``seating`` messages per shard and ``state`` messages per word owner."""

    parcels: DataFrame
    totals: Totals


def count_dishes(corpus: DataFrame, grid: ShardGrid) -> DataFrame:
    """Count the training bigrams in each shard.

    Returns ``dishes`` messages with all bigrams and ``shared`` messages with the repeated ones.
    """

    def count_block(block_id: int, inbox: Inbox) -> Iterator[Parcel]:
        block = TokenBlock(*inbox["block"][0].open())
        shards, contexts, words, token_to_pair = block.pairs(grid)
        counts = np.bincount(token_to_pair[np.repeat(block.is_training, block.lengths)])
        seen = np.flatnonzero(counts)
        for shard, idx in iter_group_indices(shards[seen]):
            pairs = grid.pack_pairs(
                block.words[contexts[seen[idx]]], block.words[words[seen[idx]]]
            )
            yield Parcel.of(shard, "pairs", block_id, *pairs, counts[seen[idx]])

    def merge_counts(shard: int, inbox: Inbox) -> Iterator[Parcel]:
        parts = [unpack_dishes(grid, message) for message in inbox["pairs"]]
        contexts, words, counts = map(np.concatenate, zip(*parts))
        keys = grid.pair_keys(contexts, words)
        _, first_idx, dish_idx = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(dish_idx, counts).astype(np.int64)
        for kind, mask in (("dishes", counts > 0), ("shared", counts > 1)):
            pairs = grid.pack_pairs(contexts[first_idx[mask]], words[first_idx[mask]])
            yield Parcel.of(shard, kind, shard, *pairs, counts[mask])

    return checkpoint_and_cleanup(
        relay_messages(
            relay_messages(filter_by_kind(corpus, "block"), grid.size, count_block),
            grid.size,
            merge_counts,
        )
    )


def unpack_dishes(
    grid: ShardGrid, message: Parcel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a shard's message into contexts, words and customer counts."""
    *pairs, customers = message.open()
    return *grid.unpack_pairs(message.address, *pairs), customers


def sample_seatings(
    counts: DataFrame,
    dishes: DataFrame,
    model: Model,
    *,
    burn_in: int,
    samples: int,
    seed: int,
) -> list[Sample]:
    """Run the chain, starting from one table per dish, and return the samples after burn-in."""
    samplers = SeatingSampler(model.context_prior.discount), SeatingSampler(
        model.parent_prior.discount
    )
    grid = model.grid
    initial = _GibbsSweep(*model, *samplers, seed, number=0, previous=Totals())
    partials = relay_messages(
        filter_by_kind(dishes, "dishes"), grid.size, initial.report_first_tables
    )
    first_tables = relay_messages(
        partials.union(counts), grid.size, initial.sum_first_tables
    )
    # A dish with one customer always has one table, so only shared dishes are resampled.
    static_inputs = checkpoint_and_cleanup(
        first_tables.union(filter_by_kind(dishes, "shared"))
    )

    posterior = []
    weights = static_inputs.limit(0)
    totals = Totals()
    for iteration in range(1 + burn_in + samples):
        sweep = replace(initial, number=iteration, previous=totals)
        tables = relay_messages(
            filter_by_kind(static_inputs, "shared").union(weights),
            grid.size,
            sweep.reseat_dishes,
        )
        result = relay_messages(
            tables.union(filter_by_kind(static_inputs, "first tables")),
            grid.size,
            sweep.reseat_parent,
        )
        result = checkpoint_and_cleanup(
            result if iteration > burn_in else filter_by_kind(result, "totals", *ROLES)
        )
        sums = [
            Parcel(*row).open()[0] for row in filter_by_kind(result, "totals").collect()
        ]
        weights = filter_by_kind(result, *ROLES)
        totals = Totals(*sum(sums, np.zeros(3)))
        if iteration > burn_in:
            posterior.append(Sample(filter_by_kind(result, "seating", "state"), totals))
    return posterior


@dataclass(frozen=True)
class _GibbsSweep:
    grid: ShardGrid
    context_prior: Prior
    parent_prior: Prior
    base_probability: float
    context_seating: SeatingSampler
    parent_seating: SeatingSampler
    seed: int
    number: int
    previous: Totals

    def report_first_tables(self, shard: int, inbox: Inbox) -> Iterator[Parcel]:
        for role, words in zip(ROLES, unpack_dishes(self.grid, inbox["dishes"][0])):
            yield from self._report(shard, role, *np.unique(words, return_counts=True))

    def sum_first_tables(self, owner: int, inbox: Inbox) -> Iterator[Parcel]:
        (counts,) = inbox["counts"][0].open()
        sums = [self._add_up(inbox[role], len(counts)) for role in ROLES]
        yield Parcel.of(owner, "first tables", owner, *sums)

    def reseat_dishes(self, shard: int, inbox: Inbox) -> Iterator[Parcel]:
        *pair, customers = unpack_dishes(self.grid, inbox["shared"][0])
        words_by_role = dict(
            zip(ROLES, (np.unique(words, return_inverse=True) for words in pair))
        )
        extra_tables = np.zeros_like(customers)
        if self.number and len(customers):
            weights = np.full(len(customers), 1 / self.previous.mass)
            for role, (words, dish_to_word) in words_by_role.items():
                weights *= self.grid.in_word_order(words, gather(inbox[role])[0])[
                    dish_to_word
                ]
            generator = self._random(0, shard)
            extra_tables = (
                self.context_seating.draw_tables(customers, weights, generator) - 1
            )
        yield Parcel.of(shard, "seating", self.number, extra_tables)
        for role, (words, dish_to_word) in words_by_role.items():
            tables = np.bincount(dish_to_word, extra_tables).astype(np.int64)
            yield from self._report(shard, role, words, tables)

    def reseat_parent(self, owner: int, inbox: Inbox) -> Iterator[Parcel]:
        yield from inbox["seating"]
        if not inbox["first tables"]:
            return
        first_tables = inbox["first tables"][0].open()
        generator = self._random(1, owner)
        extra_tables = [
            self._add_up(inbox[role], len(first_tables[0])) for role in ROLES
        ]
        tables, customers = np.add(first_tables, extra_tables)
        discount = self.parent_prior.discount
        new_table_weight = self._new_parent_table()
        parent_tables = self.parent_seating.draw_tables(
            customers, np.full(len(customers), new_table_weight), generator
        )
        # A word's weight is the mass of its existing tables plus its share of the new-table mass.
        masses = generator.gamma(customers - discount * parent_tables)
        masses += generator.gamma(
            (customers > 0) * new_table_weight / (1 - discount), 1 - discount
        )
        yield Parcel.of(owner, "state", self.number, tables, customers, parent_tables)
        sums = np.array([customers.sum(), parent_tables.sum(), masses.sum()])
        yield Parcel.of(owner, "totals", owner, sums)
        sampled_weights = [
            _sample_new_table_weight(self.context_prior, tables, generator),
            masses,
        ]
        for role, weights in zip(ROLES, sampled_weights):
            for message in inbox[role]:
                shard_weights = weights[np.cumsum(message.open()[0])]
                yield Parcel.of(
                    message.sender, role, owner, shard_weights.astype(np.float32)
                )

    def _new_parent_table(self) -> float:
        """Sample the parent's new-table weight. Every owner shard draws the same value."""
        weight = _sample_new_table_weight(
            self.parent_prior, self.previous.tables, self._random(2, 0)
        )
        return weight * self.base_probability

    def _report(
        self, shard: int, role: str, words: np.ndarray, tables: np.ndarray
    ) -> Iterator[Parcel]:
        for owner, idx, rank_deltas in self.grid.by_keeper(words):
            yield Parcel.of(owner, role, shard, rank_deltas, tables[idx])

    def _add_up(self, messages: list[Parcel], num_words: int) -> np.ndarray:
        sums = np.zeros(num_words, np.int64)
        for rank_deltas, tables in (message.open() for message in messages):
            sums[np.cumsum(rank_deltas)] += tables
        return sums

    def _random(self, stream_id: int, address: int) -> np.random.Generator:
        """Return an RNG seeded by sweep, stream and address, so task retries are deterministic."""
        return np.random.default_rng([self.seed, self.number, stream_id, address])


def _sample_new_table_weight(
    prior: Prior, tables: np.ndarray | float, generator: np.random.Generator
):
    """Sample a restaurant's auxiliary variable, with mean ``concentration + discount * tables``."""
    return generator.gamma(
        prior.concentration / prior.discount + tables, prior.discount
    )
