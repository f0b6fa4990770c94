"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, with one hash table per segment. Two fingerprints within the distance threshold must
be within a small radius of each other in at least one segment, so enumerating those Hamming balls finds every match.
Candidates are then verified against the full Hamming distance.

Exact duplicates share a fingerprint, so they are searched only once. Skewed hash buckets are split into blocks, and block
pairs are verified in parallel. Tasks emit spanning forests rather than every pair in a group.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthline.llm.frames import apply_arrow_udf, split_by_bloom_filter, text_or_empty
from hearthline.operators.components import component_labels, min_connected_nodes
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import first_per_key
from hearthline.session import get_shuffle_partitions
from hearthline.sources.scratch import materialize, materialize_with_cleanup

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 65_535
BLOCK_FINGERPRINTS = 512
PAIRS_AT_ONCE = 500_000

# Block pairs with at most this many fingerprint pairs are checked in the join and dropped if none match.
PAIRS_TESTED_IN_JOIN = 256

# Shuffling one probe costs about as much as verifying this many false-positive candidates.
MATCHES_PER_PROBE = 8


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """Compute the 64-bit SimHash of a non-null text. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are weighted by frequency.
    A text with fewer than `shingle` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word.")
    return apply_arrow_udf(
        lambda texts: pa.array(
            [_fingerprint(value, shingle) for value in texts.to_pylist()], pa.int64()
        ),
        text.cast("binary"),
        "long",
    )


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def mask(self) -> int:
        """Return the bitmask that selects this segment."""
        return ((1 << self.width) - 1) << self.shift

    def ball_size(self) -> int:
        """Return the number of values in the Hamming ball."""
        return sum(
            math.comb(self.width, num_flips) for num_flips in range(self.radius + 1)
        )

    def ball(self) -> list[int]:
        """Return the XOR masks that enumerate the Hamming ball around a value."""
        bits = [
            1 << position for position in range(self.shift, self.shift + self.width)
        ]
        return [
            sum(flipped)
            for num_flips in range(self.radius + 1)
            for flipped in combinations(bits, num_flips)
        ]


def plan_segments(num_fingerprints: int, distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated search cost. The choice does not affect the results.

    The sum of `radius + 1` over all segments exceeds `distance`, so every match falls in at least one Hamming ball.
    Larger inputs favor fewer, wider segments, which need more probes but produce fewer false positives.
    """

    def build_segments(count: int) -> list[Segment]:
        bounds = [BITS * i // count for i in range(count + 1)]
        return [
            Segment(
                bounds[i], bounds[i + 1] - bounds[i], (distance + 1 + i) // count - 1
            )
            for i in range(count)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            seg.ball_size() * (MATCHES_PER_PROBE + num_fingerprints / 2**seg.width)
            for seg in segments
        )

    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}, not {distance}.")
    return min(map(build_segments, range(1, distance // 2 + 2)), key=estimate_cost)


def _to_long_array(values: list[int]) -> Column:
    """Reinterpret unsigned 64-bit values as a Spark array of signed longs."""
    return F.expr(
        f"array({', '.join(f'{value}L' for value in np.array(values, np.uint64).view(np.int64))})"
    )


def _build_segment_tables(
    fingerprints: DataFrame, segments: list[Segment]
) -> DataFrame:
    """Index fingerprints by segment value in blocks of bounded size, returning (segment, key, block, members)."""
    keys = F.transform(
        _to_long_array([seg.mask() for seg in segments]),
        lambda mask: mask.bitwiseAND(F.col("fingerprint")),
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(keys).alias("segment", "key")
    )
    sizes = entries.groupBy("segment", "key").agg(
        F.ceil(F.count("*") / BLOCK_FINGERPRINTS).alias("blocks")
    )
    joined = salted_join(
        entries,
        materialize(sizes.filter("blocks > 1"), "crowded"),
        ["segment", "key"],
        "fingerprint",
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).alias(
        "block"
    )
    return joined.groupBy("segment", "key", block).agg(
        F.collect_list("fingerprint").alias("members")
    )


def _candidate_block_pairs(
    tables: DataFrame, segments: list[Segment], distance: int
) -> DataFrame:
    """Return one (members, others) row per candidate pair of blocks whose keys are within their segment's radius."""
    xor_masks = F.explode(
        F.get(
            F.array(*(_to_long_array(seg.ball()) for seg in segments)), F.col("segment")
        )
    )
    probes = tables.withColumn("flips", xor_masks).selectExpr(
        "segment",
        "key ^ flips AS key",
        "key AS own_key",
        "block AS own_block",
        "members AS others",
    )
    # Probe only from the greater (key, block) to avoid symmetric pairs. Self-pairs are included.
    matches = (
        probes.filter("key <= own_key")
        .join(tables, ["segment", "key"])
        .filter("key < own_key OR block <= own_block")
    )
    has_match = f"exists(members, a -> exists(others, b -> bit_count(a ^ b) BETWEEN 1 AND {distance}))"
    candidates = matches.filter(
        f"size(members) * size(others) > {PAIRS_TESTED_IN_JOIN} OR {has_match}"
    )
    rebalanced = candidates.repartition(
        get_shuffle_partitions(tables.sparkSession),
        "key",
        "block",
        "own_key",
        "own_block",
    )
    return rebalanced.select("members", "others")


def _verify_block_pairs(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints in each block pair and yield spanning forest edges for the matches within `distance`."""
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        n_left, n_right = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        left_offsets = np.cumsum(n_left) - n_left
        right_offsets = np.cumsum(n_right) - n_right
        n_pairs = n_left * n_right
        split_points = np.flatnonzero(np.diff(np.cumsum(n_pairs) // PAIRS_AT_ONCE)) + 1
        for chunk in np.split(np.arange(len(batch)), split_points):
            row_idx = np.repeat(chunk, n_pairs[chunk])
            pair_idx = np.arange(len(row_idx)) - np.repeat(
                np.cumsum(n_pairs[chunk]) - n_pairs[chunk], n_pairs[chunk]
            )
            left_idx, right_idx = np.divmod(pair_idx, n_right[row_idx])
            pairs = np.stack(
                [
                    left[left_offsets[row_idx] + left_idx],
                    right[right_offsets[row_idx] + right_idx],
                ]
            )
            edges = pairs[
                :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= distance
            ]
            nodes, node_idx = np.unique(edges.ravel(), return_inverse=True)
            roots = nodes[min_connected_nodes(node_idx.reshape(2, -1), len(nodes))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def fingerprint_groups(
    fingerprints: DataFrame, distance: int, segments: list[Segment] | None = None
) -> DataFrame:
    """Return (fingerprint, label) for fingerprints with a match within `distance`, labelled by connected component."""
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    segments = segments or plan_segments(distinct.count(), distance)
    block_pairs = _candidate_block_pairs(
        materialize(_build_segment_tables(distinct, segments), "tables"),
        segments,
        distance,
    )
    edges = block_pairs.mapInArrow(
        partial(_verify_block_pairs, distance=distance), "a long, b long"
    ).distinct()
    return component_labels(edges).toDF("fingerprint", "label")


def _assign_group_labels(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, label) for every row."""
    text = text_or_empty()
    columns = F.xxhash64(text).alias("text_hash"), simhash(text, shingle).alias(
        "fingerprint"
    )
    hashed = materialize(docs.select("doc_id", *columns), "fingerprints")
    labelled = salted_join(
        hashed,
        fingerprint_groups(hashed, distance),
        ["fingerprint"],
        F.struct("doc_id", "text_hash"),
    )
    return labelled.withColumn("label", F.coalesce("label", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, identifying each connected component by its minimum id.

    Documents match if their fingerprints differ in at most `distance` bits. Null and empty texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved. Null ids take part in matching but are ignored by the
    minimum, so `component_id` is null only if every id in the component is null. Other columns are dropped.
    """
    members = materialize(_assign_group_labels(docs, shingle, distance), "members")
    components = members.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("size")
    )
    joined = salted_join(
        members,
        components.filter("size > 1"),
        ["label"],
        F.struct("doc_id", "text_hash"),
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _find_duplicate_keys(members: DataFrame) -> DataFrame:
    """Return (key, stays) for documents with rows to drop. If `stays` is true one row is kept, otherwise none are."""
    counts = (
        members.groupBy("label", "doc_id", "text_hash")
        .count()
        .withColumn("key", _key(F.col("text_hash")))
    )
    documents = materialize(counts, "members")
    canonical_key = F.min_by(
        "key", F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    ).alias("keeper")
    groups = (
        documents.groupBy("label")
        .agg(canonical_key, F.sum("count").alias("size"))
        .filter("size > 1")
    )
    flagged = salted_join(documents, groups, ["label"], "key", "inner").withColumn(
        "stays", F.expr("key = keeper")
    )
    return flagged.filter("NOT stays OR count > 1").select("key", "stays")


def _key(text_hash: Column) -> Column:
    return F.struct(F.xxhash64("doc_id").alias("id_hash"), text_hash.alias("text_hash"))


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per group, the one with the lowest id. Null ids sort last, and hashes break ties.

    Rows are selected using their hashes. The query plan is the same at any input size: a Bloom filter identifies
    documents that may have rows to drop, and only those are shuffled. All other rows pass through.
    """
    duplicates = materialize_with_cleanup(
        lambda: _find_duplicate_keys(_assign_group_labels(docs, shingle, distance)),
        "surplus",
    )
    passthrough, candidates = split_by_bloom_filter(
        docs, _key(F.xxhash64(text_or_empty())), duplicates.select("key")
    )
    deduped = first_per_key(candidates, ["key"], ["spread"])
    return passthrough.union(
        deduped.join(
            duplicates.filter("NOT stays").hint("merge"), "key", "left_anti"
        ).select("row.*")
    )
