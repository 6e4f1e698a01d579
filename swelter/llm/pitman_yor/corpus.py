"""Assign IDs to the words of a corpus, and partition words and bigrams across shards."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swelter.llm.arrays import iter_group_indices, run_start_mask
from swelter.llm.parcels import Inbox, Parcel, relay_messages, send_blocks
from swelter.llm.scratch import checkpoint_and_cleanup
from swelter.llm.texts import (
    flatten_to_bytes,
    hash_strings,
    split_words,
    bytes_to_strings,
)


@dataclass(frozen=True)
class ShardGrid:
    """A square grid of shards. Each word is owned by one shard and has ID ``rank * size + shard``.

    A bigram is assigned to the row of its context and the column of its word. This spreads a
    frequent word's bigrams over a whole row or column while limiting its fan-in to those shards.
    """

    side: int

    @property
    def size(self) -> int:
        return self.side**2

    def by_keeper(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each owning shard with the indices of its words and their delta-encoded ranks."""
        for shard, indices in iter_group_indices(word_ids % self.size):
            yield shard, indices, np.diff(word_ids[indices] // self.size, prepend=0)

    def in_word_order(self, word_ids: np.ndarray, responses: np.ndarray) -> np.ndarray:
        """Reorder ``responses``, concatenated in shard order, to align with ``word_ids``."""
        ordered = np.empty_like(responses)
        ordered[..., np.argsort(word_ids % self.size, kind="stable")] = responses
        return ordered

    def pack_pairs(self, contexts: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
        """Delta-encode the sorted bigrams of one shard."""
        contexts = contexts // self.side
        words = words // self.side
        word_deltas = np.where(
            run_start_mask(contexts), words, np.diff(words, prepend=0)
        )
        return [np.diff(contexts, prepend=0), word_deltas]

    def unpack_pairs(
        self, shard: int, context_deltas: np.ndarray, word_deltas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        contexts = np.cumsum(context_deltas)
        sums = np.cumsum(word_deltas)
        words = sums - np.maximum.accumulate(
            (sums - word_deltas) * run_start_mask(contexts)
        )
        return (
            contexts * self.side + shard // self.side,
            words * self.side + shard % self.side,
        )

    def pair_keys(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Encode each bigram as a sortable integer key that is unique within its shard."""
        return (contexts // self.side) << 32 | words // self.side


class TokenBlock(NamedTuple):
    """A block of tokenised documents. ``codes`` index into ``words``, the sorted word IDs."""

    words: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    is_training: np.ndarray
    doc_ids: np.ndarray
    lacks_id: np.ndarray

    def pairs(self, grid: ShardGrid) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct bigrams, followed by each token's bigram index.

        The bigrams are three parallel arrays: shards, context codes and word codes.
        """
        # Every document ends with the end token, which also serves as the context of a first word.
        contexts = np.roll(self.codes, 1)
        grid_index = self.words % grid.side
        shape = (grid.size, len(self.words), len(self.words))
        shards = grid_index[contexts] * grid.side + grid_index[self.codes]
        keys = np.ravel_multi_index((shards, contexts, self.codes), shape)
        keys, bigram_indices = np.unique(keys, return_inverse=True)
        return *np.unravel_index(keys, shape), bigram_indices


def assign_word_ids(docs: DataFrame, grid: ShardGrid, block_bytes: int) -> DataFrame:
    """Tokenise ``docs`` and assign a global ID to each word.

    Returns ``block`` messages with the token blocks, and ``counts`` messages with each shard's
    training word counts in rank order.
    """

    def tokenise(block_id: int, batch: pa.RecordBatch) -> Iterator[Parcel]:
        words = split_words(pc.ascii_lower(batch["text"]))
        # Words are never empty, so the empty string can serve as the end-of-text token.
        vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([b""], pa.large_binary())]
        )
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        lengths = np.diff(words.bounds) + 1
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()
        is_null_id = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        counts = np.bincount(
            codes[np.repeat(is_training, lengths)], minlength=len(vocabulary)
        )
        owner_shards = (hash_strings(vocabulary) % grid.size).astype(np.int64)
        for shard, indices in iter_group_indices(owner_shards):
            data, offsets = flatten_to_bytes(vocabulary.take(indices))
            yield Parcel.of(
                shard, "spellings", block_id, data, np.diff(offsets), counts[indices]
            )
        doc_metadata = lengths, is_training, doc_ids, is_null_id
        yield Parcel.of(
            block_id, "tokens", block_id, owner_shards, codes, *doc_metadata
        )

    def rank_words(shard: int, inbox: Inbox) -> Iterator[Parcel]:
        yield from inbox["tokens"]
        if not (payloads := [message.open() for message in inbox["spellings"]]):
            return
        data, lengths, counts = map(np.concatenate, zip(*payloads))
        codes = bytes_to_strings(data, lengths).dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes, counts).astype(np.int64)
        # Frequent words get small IDs, which compress well.
        by_count = np.argsort(-counts, kind="stable")
        yield Parcel.of(shard, "counts", shard, counts[by_count])
        ends = np.cumsum([len(word_lengths) for _, word_lengths, _ in payloads])
        ranks = np.split(np.argsort(by_count)[codes], ends)
        for message, block_ranks in zip(inbox["spellings"], ranks):
            yield Parcel.of(message.sender, "ranks", shard, block_ranks)

    def remap_to_global_ids(block_id: int, inbox: Inbox) -> Iterator[Parcel]:
        yield from inbox["counts"]
        for token_message in inbox["tokens"]:
            owner_shards, codes, *doc_metadata = token_message.open()
            ids_by_shard = [
                message.open()[0] * grid.size + message.sender
                for message in inbox["ranks"]
            ]
            word_ids = grid.in_word_order(owner_shards, np.concatenate(ids_by_shard))
            word_ids, code_map = np.unique(word_ids, return_inverse=True)
            block = TokenBlock(
                word_ids, code_map.astype(np.int32)[codes], *doc_metadata
            )
            yield Parcel.of(block_id, "block", block_id, *block)

    ranked = relay_messages(
        send_blocks(docs, block_bytes, tokenise), grid.size, rank_words
    )
    return checkpoint_and_cleanup(
        relay_messages(ranked, grid.size, remap_to_global_ids)
    )
