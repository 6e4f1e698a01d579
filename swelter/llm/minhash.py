"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes ``k`` minhashes for each of ``L`` tables. Here a document has ``m`` small
collections of ``k / 2`` minhashes, and every pair of collections is the key of one table. That
gives ``m (m - 1) / 2`` tables for about the square root of the work (Andoni and Indyk, E2LSH).

Buckets are never expanded into all pairs. Identical shingle sets are deduplicated first. Each
candidate is then verified against one bucket leader, which resolves a group of near-duplicates in
linear time. The remaining candidates are verified only in buckets that still span several groups,
using tiles of bounded size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import (
    lengths_to_offsets,
    hash_windows,
    list_array,
    list_array_to_matrix,
    ranges,
    matrix_to_list_array,
    run_start_mask,
    splitmix64,
    struct_array,
)
from swelter.llm.groups import compare_tiles, assign_component_ids
from swelter.llm.scratch import checkpoint_and_cleanup
from swelter.llm.texts import map_texts, split_words
from swelter.operators.components import connected_components
from swelter.operators.lookup import broadcast_if_small

SIGNATURE_TYPE = "struct<n_shingles:bigint,digest:binary,collections:array<bigint>>"
# Per-document overhead added to the shingle count when sizing tiles.
DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. ``percent`` is the minimum Jaccard similarity of word shingle sets."""

    shingle_words: int = 5
    percent: int = 80
    collections: int = 24
    hashes_per_collection: int = 4
    seed: int = 0

    def miss_rate(self) -> float:
        """Return the LSH false negative rate at the threshold; it drops quickly above it."""
        collision_prob = (self.percent / 100) ** self.hashes_per_collection
        return (1 - collision_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * collision_prob
        )

    def is_met(self, overlap, size, other_size):
        """Check the exact Jaccard threshold. Accepts numbers, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.bounds)
        padding = np.where(lengths > 0, np.maximum(self.shingle_words - lengths, 0), 0)
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(lengths + padding - self.shingle_words + 1, 0)
        starts = ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        shingles = splitmix64(hash_windows(hashes, self.shingle_words)[starts]).view(
            np.int64
        )
        offsets = lengths_to_offsets(counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return list_array(
            lengths_to_offsets(distinct_mask)[offsets], shingles[distinct_mask]
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self.shingle_sets(texts)
        shingles = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
        has_shingles = np.diff(offsets) > 0
        hashes32 = shingles.astype(np.uint32)
        starts = offsets[:-1][has_shingles]
        shape = (self.collections, self.hashes_per_collection)
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=shape, dtype=np.uint32)
        keys = np.zeros((len(texts), self.collections), np.uint64)
        for i, collection in enumerate(multipliers | 1):
            key = np.uint64(i << 32)
            for multiplier in collection:
                key = splitmix64(
                    key ^ np.minimum.reduceat(hashes32 * multiplier, starts)
                )
            keys[has_shingles, i] = key
        digests = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests),
            collections=matrix_to_list_array(keys.view(np.int64)),
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and only that id is kept. Every
    match is verified on the full shingle sets. Text is split on ASCII whitespace, with A to Z
    lower-cased. A text shorter than a shingle forms one shingle; a text that is null or has no
    words matches nothing. Rows that share an id are one document, which can match on any of its
    texts. A row with a null id matches nothing, has a null ``component_id`` and is kept. Other
    columns are ignored.
    """
    signature = map_texts("text", similarity.signatures, SIGNATURE_TYPE)
    signatures = checkpoint_and_cleanup(
        docs.select("doc_id", signature.alias("own")).select("doc_id", "own.*")
    )
    nodes = checkpoint_and_cleanup(
        signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest", "n_shingles", "collections")
        .agg(F.min("doc_id").alias("node"))
    )
    buckets = checkpoint_and_cleanup(_find_candidate_buckets(nodes))
    shingle_sets = _filter_linkable_sets(
        _build_candidate_sets(docs, nodes, buckets, similarity), similarity
    )
    buckets = checkpoint_and_cleanup(buckets.join(shingle_sets, "node", "left_semi"))

    groups = connected_components(
        _verify_leader_pairs(buckets, shingle_sets, similarity)
    )
    rows = checkpoint_and_cleanup(
        signatures.select("doc_id", "n_shingles", "digest")
        .join(nodes.select("digest", "node"), "digest", "left")
        .drop("digest")
    )
    edges = (
        _verify_remaining_pairs(
            buckets, groups, shingle_sets, similarity, tile_shingles
        )
        .union(groups)
        .union(rows.select("doc_id", "node"))
    )
    components = assign_component_ids(edges).withColumnRenamed("node", "doc_id")
    component_id = F.coalesce("component_id", "doc_id")
    return rows.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates`, deduplicated by id and text."""
    duplicates = (
        group_near_duplicates(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    duplicates = checkpoint_and_cleanup(duplicates)
    duplicate_ids, kept_duplicate_ids = (
        broadcast_if_small(df.select("doc_id"))
        for df in (duplicates, duplicates.where("kept"))
    )
    deduplicated = docs.join(kept_duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .to(docs.schema)
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``node``s of each multi-node ``bucket``, deduplicating buckets by membership."""
    node_keys = nodes.select("node", F.explode("collections").alias("key"))
    # A collection unique to one document can't be half of a shared table key.
    shared_keys = checkpoint_and_cleanup(
        node_keys.groupBy("key").count().where(F.col("count") > 1).select("key")
    )
    entries = (
        node_keys.join(shared_keys, "key", "left_semi")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("key")).alias("keys"))
        .select("node", "keys", F.posexplode("keys").alias("at", "first"))
        .withColumn(
            "second", F.explode(F.slice("keys", F.col("at") + 2, F.size("keys")))
        )
        .select(F.xxhash64("first", "second").alias("bucket"), "node")
    )
    entries = checkpoint_and_cleanup(entries)
    distinct_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where(F.col("size") > 1)
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return entries.join(checkpoint_and_cleanup(distinct_buckets), "bucket", "left_semi")


def _build_candidate_sets(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidate_nodes = broadcast_if_small(
        checkpoint_and_cleanup(buckets.select("node").distinct())
    )
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(
        candidate_nodes, "node", "left_semi"
    )
    shingles = map_texts("text", similarity.shingle_sets, "array<bigint>")
    # Rows that share an id can have different texts, so joining on size helps pick the node's set.
    shingle_sets = texts.select("node", shingles.alias("shingles")).withColumn(
        "n_shingles", F.size("shingles").cast("bigint")
    )
    return checkpoint_and_cleanup(
        shingle_sets.join(nodes.drop("digest"), ["node", "n_shingles"]).distinct()
    )


def _filter_linkable_sets(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets with too many unshared shingles to meet the similarity threshold."""
    unshared_counts = (
        shingle_sets.select(
            "node", F.explode("shingles").alias("shingle"), "n_shingles"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("sets"),
            *[F.min(c).alias(c) for c in ("node", "n_shingles")],
        )
        .where(F.col("sets") == 1)
        .groupBy("node", "n_shingles")
        .count()
    )
    n_shared = F.col("n_shingles") - F.col("count")
    below_threshold = unshared_counts.where(
        ~similarity.is_met(n_shared, F.col("n_shingles"), n_shared)
    )
    return checkpoint_and_cleanup(
        shingle_sets.join(below_threshold, ["node", "n_shingles"], "left_anti")
    )


def _verify_leader_pairs(
    buckets: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each node against the most frequent leader (smallest node id) of its buckets."""
    leaders = checkpoint_and_cleanup(
        buckets.groupBy("bucket").agg(F.min("node").alias("target"))
    )
    pairs = (
        buckets.join(leaders, "bucket")
        .where(F.col("node") != F.col("target"))
        .groupBy("node")
        .agg(F.mode("target", deterministic=True).alias("target"))
    )
    target_sets = shingle_sets.select(
        F.col("node").alias("target"), F.col("shingles").alias("theirs")
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    return (
        pairs.join(shingle_sets.hint("merge"), "node")
        .join(target_sets.hint("merge"), "target")
        .where(similarity.is_met(overlap, F.col("n_shingles"), F.size("theirs")))
        .select(F.col("node").alias("source"), "target")
    )


def _verify_remaining_pairs(
    buckets: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Verify candidate pairs whose nodes are in different groups.

    Groups connected by shared buckets form a neighbourhood. Each neighbourhood is split into tiles,
    with dedicated tiles for large groups. Every tile pair is compared unless both tiles belong to
    the same group.
    """

    def with_group(df: DataFrame) -> DataFrame:
        joined = df.join(groups, "node", "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    # Keep one row per bucket and group, however many members the group has in that bucket.
    bucket_groups = checkpoint_and_cleanup(
        with_group(buckets).select("bucket", "component").distinct()
    )
    leaders = checkpoint_and_cleanup(
        bucket_groups.groupBy("bucket").agg(F.min("component").alias("target"))
    )
    group_edges = bucket_groups.join(leaders, "bucket").select(
        F.col("component").alias("source"), "target"
    )
    neighbourhoods = connected_components(group_edges).toDF(
        "component", "neighbourhood"
    )
    members = checkpoint_and_cleanup(
        with_group(shingle_sets).join(neighbourhoods, "component")
    )

    weight = F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT)
    size_flags = members.groupBy("component").agg(
        (weight > tile_size).alias("is_large")
    )
    partition_key = F.struct(
        "neighbourhood", F.when(F.col("is_large"), F.col("component")).alias("group")
    )
    members = members.join(checkpoint_and_cleanup(size_flags), "component").withColumn(
        "part", partition_key
    )
    tile_counts = checkpoint_and_cleanup(
        members.groupBy("part").agg(F.ceil(weight / tile_size).alias("tiles"))
    )
    tiles = tile_counts.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tiles = tiles.select(
        "part.neighbourhood", F.struct("part", "number").alias("other")
    )
    assigned_tile = F.struct(
        "part", F.pmod(F.xxhash64("node"), "tiles").alias("number")
    )
    tile_pairs = (
        members.join(tile_counts, "part")
        .join(tiles, "neighbourhood")
        .where(~F.col("is_large") | (F.col("part") != F.col("other.part")))
        .select(
            F.xxhash64(
                F.least(assigned_tile, "other"), F.greatest(assigned_tile, "other")
            ).alias("meeting"),
            (assigned_tile <= F.col("other")).alias("is_left"),
            (assigned_tile >= F.col("other")).alias("is_right"),
            "component",
            "collections",
            "shingles",
        )
        .groupBy("meeting")
    )
    return compare_tiles(
        tile_pairs, partial(_link_tiles, similarity), "source bigint, target bigint"
    )


def _link_tiles(similarity: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Return a spanning forest of the groups that have a verified match between the two tiles."""
    keys = list_array_to_matrix(members["collections"].combine_chunks())
    sizes = pc.list_value_length(members["shingles"]).to_numpy().astype(np.int64)
    encoded = members["shingles"].combine_chunks().flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    group_ids = members["component"].to_numpy().copy()
    is_pending = members["is_right"].to_numpy().copy()
    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    edges = []
    for row in np.flatnonzero(members["is_left"].to_numpy()):
        is_pending[row] = False
        passes_size_filter = similarity.is_met(
            np.minimum(sizes, sizes[row]), sizes, sizes[row]
        )
        candidates = np.flatnonzero(
            is_pending & passes_size_filter & (group_ids != group_ids[row])
        )
        candidates = candidates[(keys[candidates] == keys[row]).sum(axis=1) >= 2]
        if not len(candidates):
            continue
        doc_shingles = shingles[offsets[row] : offsets[row + 1]]
        shingle_mask[doc_shingles] = True
        is_shared = shingle_mask[
            shingles[ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[doc_shingles] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_groups = np.unique(
            group_ids[
                candidates[similarity.is_met(overlap, sizes[candidates], sizes[row])]
            ]
        )
        edges += [(group_ids[row], target) for target in matched_groups]
        group_ids[np.isin(group_ids, matched_groups)] = group_ids[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )
