"""Detect benchmark items inside documents using a size-partitioned MinHash containment search.

A short item inside a long document has a very low Jaccard similarity, so no single signature length suits all sizes.
As in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned by size, and each pair of partitions gets the
signature length that its worst case needs. Signatures are one-permutation MinHashes (Li, Owen and Zhang, 2012): the
leading bits of a shingle's hash select its bin, and each bin keeps its minimum. An item and a document form a candidate
pair if enough of their bins match. Candidates are then verified by comparing the actual word shingles.

Many items may share a phrase, such as a question stem. These common shingles are excluded from an item's signature as
long as any matching document must still contain some of the remaining ones. A stem alone therefore produces no
candidates, and no match is lost.

Benchmark signatures are stored in a table. Document signatures are prefiltered with a Bloom filter of bounded size and
then joined to it. The corpus is scanned a fixed number of times, and only candidate texts are shuffled.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.bitmaps import bit_mask, word_index
from hearthline.llm.frames import (
    PIECE_BYTES,
    digest,
    apply_arrow_udf,
    to_list_array,
    split_by_bloom_filter,
    to_struct_array,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.words import Words, normalize_words, sliding_hashes, split_words
from hearthline.operators.joins import salted_join
from hearthline.sources.scratch import materialize, materialize_with_cleanup

# Size partition p covers sizes from 2^(p-1) to 2^p - 1.
PARTITIONS = 33

# Of the shingles a document must share with an item, the fraction that must appear in matching bins.
AGREEING_SHARE = 1 / 3

# The Bloom filter of benchmark signature values has 2^b bits, with b in this range, targeting 64 bits per value.
FILTER_BITS = 24, 28


class SearchConfig(NamedTuple):
    """Match thresholds and tuning parameters for the contamination search."""

    shingle: int = (
        5  # Words per shingle. A shorter item forms a single shingle of its own length.
    )
    containment: float = (
        0.8  # Minimum fraction of an item's distinct shingles that a document must contain.
    )
    miss_rate: float = (
        1e-6  # Maximum probability that a true match has too few matching bins (false negative rate).
    )
    common_items: int = (
        16  # A shingle is common if it occurs in more items than this. Affects cost, not results.
    )

    def demands(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum matching bins and the `fineness` per size partition of the required shingle overlap.

        Signatures with 2^(p + fineness) bins meet the miss rate for documents in partition p. A shared shingle is
        masked if another shingle from either side has a smaller hash in the same bin. The Chernoff bound limits the
        probability that too many are masked, assuming the largest document and the smallest overlap.
        """
        min_shared = np.ceil(2.0 ** np.arange(PARTITIONS) / 2)[:, None]
        min_matches = np.ceil(min_shared * AGREEING_SHARE)
        fineness = np.arange(64)
        bin_load = 2.0**-fineness / self.containment
        miss_threshold = 1 - (min_matches - 1) / min_shared
        p_masked = np.where(
            bin_load < 1e-3, bin_load / 2, 1 + np.expm1(-bin_load) / bin_load
        )
        kl_divergence = miss_threshold * np.log(miss_threshold / p_masked) + (
            1 - miss_threshold
        ) * np.log(np.maximum(1 - miss_threshold, 1e-99) / (1 - p_masked))
        too_coarse = (p_masked >= miss_threshold) | (
            min_shared * kl_divergence < -np.log(self.miss_rate)
        )
        return min_matches.ravel().astype(np.int64), too_coarse.sum(axis=1)


def _size_partition(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _normalized_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.respelled(normalize_words(words.spellings))


class _Signatures(NamedTuple):
    """MinHash signatures of every length for a batch of sets, stored as each set's distinct hashes in ascending order.

    A hash's level is the fewest leading bits at which it is the minimum of its bin, so the signature with 2^b bins
    consists of the hashes whose level is at most b.
    """

    hashes: np.ndarray
    owners: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(
        cls, all_hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> "_Signatures":
        """Build signatures for sets given as slices of a single hash array."""
        hashes = np.concatenate(
            [
                all_hashes[:0],
                *(
                    np.sort(all_hashes[start : start + count])
                    for start, count in zip(starts, counts)
                ),
            ]
        )
        owners = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        is_first = np.diff(owners, prepend=-1) > 0
        changed_bits = (hashes ^ np.roll(hashes, 1)).view(np.uint64)
        levels = np.where(
            is_first, 0, 65 - np.frexp(changed_bits.astype(float))[1]
        ).astype(np.int8)
        is_distinct = is_first | (changed_bits > 0)
        return cls(hashes[is_distinct], owners[is_distinct], levels[is_distinct])

    @classmethod
    def of_shingles(cls, words: Words, width: int) -> "_Signatures":
        """Build signatures from each text's shingles of the given width."""
        offsets = np.searchsorted(words.owners, np.arange(words.text_count + 1))
        counts = np.maximum(np.diff(offsets) - width + 1, 0)
        return cls.of(
            sliding_hashes(words.hashes(), width).view(np.int64), offsets, counts
        )


def _item_shingles(texts: pa.Array, shingle: int) -> pa.Array:
    """Return each item's shingle `width` and distinct shingle `hashes`."""
    words = _normalized_words(texts)
    widths = np.bincount(words.owners, minlength=len(texts)).clip(1, shingle)
    parts = []
    for width in np.unique(widths):
        hashes, owners, _ = _Signatures.of_shingles(words, width)
        parts.append((hashes[widths[owners] == width], owners[widths[owners] == width]))
    hashes, owners = map(np.concatenate, zip(*parts))
    return to_struct_array(
        width=widths,
        hashes=to_list_array(
            hashes[owners.argsort()], np.bincount(owners, minlength=len(texts))
        ),
    )


def _item_signatures(items: pa.StructArray, search: SearchConfig) -> pa.Array:
    """Compute each item's signature values from its `hashes`, sorted rarest first, and its count of `rare` hashes."""
    hashes = items.field("hashes")
    rare_counts = items.field("rare").to_numpy()
    sizes = hashes.value_lengths().to_numpy()
    max_missing = sizes - np.ceil(search.containment * sizes - 1e-6).clip(1).astype(
        np.int64
    )
    signature_sizes = np.maximum(rare_counts, max_missing + 1)
    signatures = _Signatures.of(
        hashes.flatten().to_numpy(), np.cumsum(sizes) - sizes, signature_sizes
    )
    min_matches, fineness = (
        by_partition[_size_partition(signature_sizes - max_missing)][signatures.owners]
        for by_partition in search.demands()
    )
    return to_list_array(
        to_struct_array(
            hash=signatures.hashes,
            item_level=signatures.levels,
            agreeing=min_matches,
            fineness=fineness,
        ),
        signature_sizes,
    )


def _build_signature_index(items: DataFrame, search: SearchConfig) -> DataFrame:
    """Build an index with one (item, width, hash, item_level, agreeing, fineness) row per item signature value."""
    shingle_fn = partial(_item_shingles, shingle=search.shingle)
    shingled = with_struct_fields(
        items,
        apply_arrow_udf(
            shingle_fn, F.col("text"), "struct<width long, hashes array<long>>"
        ),
    )
    shingles = materialize(
        shingled.select("item", "width", F.explode("hashes").alias("hash")), "shingles"
    )
    common_shingles = (
        shingles.groupBy("hash").count().filter(F.col("count") > search.common_items)
    )
    ranked = (
        salted_join(shingles, common_shingles, ["hash"], "item")
        .groupBy("item", "width")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "hash")))["hash"].alias(
                "hashes"
            ),
            F.count_if(F.isnull("count")).alias("rare"),
        )
    )
    return_type = (
        "array<struct<hash long, item_level byte, agreeing long, fineness long>>"
    )
    values = apply_arrow_udf(
        partial(_item_signatures, search=search),
        F.struct("hashes", "rare"),
        return_type,
    )
    return materialize(ranked.select("item", "width", F.inline(values)), "signatures")


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the signature values as 64-bit words. Each 32-bit half of a value sets one bit."""
    num_bits = 2 ** int(np.clip((64 * index.count()).bit_length(), *FILTER_BITS))
    hash_halves = index.select(
        F.explode(F.array("hash", F.shiftright("hash", 32))).alias("half")
    )
    bit_index = F.col("half").bitwiseAND(num_bits - 1)
    nonzero_words = (
        hash_halves.groupBy(word_index(bit_index))
        .agg(F.bit_or(bit_mask(bit_index)))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def candidate_pairs(
    docs: DataFrame, items: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return (key, item) pairs of text digests and `items` (item, text) whose signatures match in enough bins."""
    index = _build_signature_index(items, search)
    # Document signatures use the longest length that any item partition requires. There are at most `shingle` widths.
    fineness_by_width = dict(index.groupBy("width").max("fineness").collect()) or {
        search.shingle: 0
    }
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index)
    )

    def compute_probes(texts: pa.Array) -> pa.Array:
        words = _normalized_words(texts)
        bloom_filter = bloom_broadcast.value
        parts = []
        for width, fineness in fineness_by_width.items():
            hashes, owners, levels = _Signatures.of_shingles(words, width)
            partitions = _size_partition(np.bincount(owners, minlength=len(texts)))
            selected = np.flatnonzero(levels <= partitions[owners] + fineness)
            for shift in (0, 32):
                bit_indices = hashes[selected] >> shift & 64 * len(bloom_filter) - 1
                selected = selected[
                    bloom_filter[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
                ]
            parts.append(
                (
                    hashes[selected],
                    levels[selected],
                    partitions[owners[selected]],
                    owners[selected],
                )
            )
        hashes, levels, partitions, owners = map(np.concatenate, zip(*parts))
        values = to_struct_array(hash=hashes, level=levels, partition=partitions).take(
            owners.argsort()
        )
        return to_list_array(values, np.bincount(owners, minlength=len(texts)))

    values = apply_arrow_udf(
        compute_probes,
        text_or_empty(),
        "array<struct<hash long, level byte, partition long>>",
    )
    doc_signatures = docs.select(
        digest(text_or_empty()).alias("key"), values.alias("values")
    )
    # Deduplicate so that identical texts probe the index only once.
    probes = (
        materialize(doc_signatures, "probes")
        .filter(F.size("values") > 0)
        .select("key", F.inline("values"))
        .distinct()
    )
    in_both_signatures = "greatest(level, item_level) <= partition + fineness"
    matching_bins = salted_join(probes, index, ["hash"], "key", "inner").filter(
        in_both_signatures
    )
    return (
        matching_bins.groupBy("key", "item", "agreeing")
        .count()
        .filter("count >= agreeing")
        .select("key", "item")
    )


def _containment_scores(bundles: pa.StructArray, shingle: int) -> pa.Array:
    """For each `text` and its candidate `items`, return the fraction of each item's distinct shingles in the text."""

    def to_word_lists(texts: pa.Array) -> list[list[str]]:
        words = _normalized_words(texts)
        all_words = words.spellings.to_numpy(zero_copy_only=False)[words.codes]
        return [
            text_words.tolist()
            for text_words in np.split(
                all_words, np.searchsorted(words.owners, np.arange(1, len(texts)))
            )
        ]

    def iter_shingles(words: list[str], width: int) -> zip:
        return zip(*(words[offset:] for offset in range(width)))

    items = iter(to_word_lists(bundles.field("items").flatten()))
    scores = []
    counts = bundles.field("items").value_lengths().to_pylist()
    for text, count in zip(to_word_lists(bundles.field("text")), counts):
        candidates = [next(items) for _ in range(count)]
        widths = [min(shingle, len(item)) for item in candidates]
        shingle_sets = [
            set(iter_shingles(item, width)) for item, width in zip(candidates, widths)
        ]
        missing = (
            set()
            .union(*shingle_sets)
            .difference(*(iter_shingles(text, width) for width in set(widths)))
        )
        scores += [
            len(shingle_set - missing) / len(shingle_set)
            for shingle_set in shingle_sets
        ]
    return to_list_array(pa.array(scores, pa.float64()), counts)


def _verify_candidates(
    candidate_docs: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    search: SearchConfig,
) -> DataFrame:
    """Return (key, item_id, containment) for verified matches. A text is shuffled once per bundle of its candidates."""
    pairs = materialize(
        salted_join(candidates, items, ["item"], "key", "inner"), "pairs"
    )
    bundle_counts = pairs.groupBy("key").agg(
        F.ceil(F.sum(F.octet_length("text")) / PIECE_BYTES).alias("bundles")
    )
    bundle_id = F.pmod(F.xxhash64("item"), F.coalesce("bundles", F.lit(1))).alias(
        "bundle"
    )
    with_counts = salted_join(
        pairs, bundle_counts.filter("bundles > 1"), ["key"], "item"
    )
    bundles = with_counts.groupBy("key", bundle_id).agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )
    texts = candidate_docs.select(
        "key", text_or_empty("row.text").alias("text")
    ).distinct()
    udf_input = F.struct("text", F.col("items.text").alias("items"))
    scores = apply_arrow_udf(
        partial(_containment_scores, shingle=search.shingle), udf_input, "array<double>"
    ).alias("containment")
    with_texts = salted_join(bundles, texts.hint("merge"), ["key"], "bundle", "inner")
    scored_bundles = with_texts.select("key", "items.item_id", scores)
    scored_pairs = scored_bundles.select(
        "key", F.inline(F.arrays_zip("item_id", "containment"))
    )
    return scored_pairs.filter(F.col("containment") >= search.containment)


def _search_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the known-clean rows, the candidate rows from `split_by_bloom_filter`, and their matches by key."""
    if search.shingle < 1 or not 0 < search.containment <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the containment must be above 0 and at most 1."
        )
    distinct_items = benchmark.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    items = materialize(
        distinct_items.withColumn("item", F.monotonically_increasing_id()), "benchmark"
    )
    candidates = materialize_with_cleanup(
        lambda: candidate_pairs(docs, items, search), "candidates"
    )
    clean_docs, candidate_docs = split_by_bloom_filter(
        docs, digest(text_or_empty()), candidates.select("key")
    )
    # Salt with a unique id: unlike a row hash, it also spreads duplicate rows across partitions.
    candidate_docs = materialize(
        candidate_docs.withColumn("spread", F.monotonically_increasing_id()), "suspects"
    )
    return (
        clean_docs,
        candidate_docs,
        materialize_with_cleanup(
            lambda: _verify_candidates(candidate_docs, candidates, items, search),
            "matches",
        ),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each document and each `benchmark` item (item_id, text) it contains.

    Words are lowercased and stripped of leading and trailing punctuation before comparison. An item shorter than one
    shingle must occur in full. A document or item with no words never matches. Duplicate benchmark rows count once,
    duplicate documents are each reported, and null ids are preserved. Other columns are dropped.
    """
    _, candidate_docs, matches = _search_contamination(
        docs.select("doc_id", "text"), benchmark, search
    )
    doc_ids = candidate_docs.select("key", "spread", "row.doc_id")
    return salted_join(doc_ids, matches, ["key"], "spread", "inner").select(
        "doc_id", "item_id", "containment"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return, unchanged, the rows that `find_contamination` does not flag. An empty benchmark removes nothing."""
    clean_docs, candidate_docs, matches = _search_contamination(docs, benchmark, search)
    unmatched_docs = salted_join(
        candidate_docs, matches.select("key").distinct(), ["key"], "spread", "left_anti"
    )
    return clean_docs.union(unmatched_docs.select("row.*"))
