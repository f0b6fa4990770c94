"""Importance resampling toward a target distribution, based on Xie et al., "Data selection for language models" (2023).

The corpus and the target are both modelled as bags of hashed word n-grams. A bucket's gain is the log ratio of its
smoothed target and corpus probabilities, and a document's weight is the mean gain of its features. Adding Gumbel noise
to the weights and taking the top k scores samples documents without replacement. Logarithms are stored as fixed-point
integers (thousandths), so all sums are exact.

Features are extracted with Arrow kernels, and each distinct n-gram in a batch is hashed once. The corpus is scanned
twice: once to count features and once to compute weights. Only bucket counts and the sampled rows are shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.ordering import descending_int_key, nulls_last
from hearthline.llm.frames import (
    apply_arrow_udf,
    pieces,
    row_hash,
    segment_sums,
    to_struct_array,
    text_or_empty,
    with_struct_fields,
)
from hearthline.operators.windows import add_row_number
from hearthline.sources.scratch import materialize

# Split words on every non-alphanumeric ASCII character. The text is lowercased before splitting.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

FIXED_POINT_SCALE = 1_000


class _NGrams(NamedTuple):
    """The n-grams of one length in a batch of texts."""

    buckets: np.ndarray  # Hash bucket of each distinct n-gram.
    codes: np.ndarray  # Index into `buckets` for each occurrence, in text order.
    counts: np.ndarray  # Number of n-gram occurrences in each text.


class Features(NamedTuple):
    """Word n-grams of length 1 to `longest`, joined with spaces and hashed into `buckets` with CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[_NGrams]:
        """Yield the n-grams of non-null texts for each length from 1 to `longest`."""
        token_lists = pc.split_pattern_regex(
            pc.ascii_lower(texts).cast(pa.binary()), SEPARATORS
        )
        tokens = pc.list_flatten(token_lists)
        is_word = pc.greater(pc.binary_length(tokens), 0)
        words = pc.dictionary_encode(tokens.filter(is_word))
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        word_codes = words.indices.to_numpy()
        space_prefixed = pc.binary_replace_slice(words.dictionary, 0, 0, b" ").to_numpy(
            zero_copy_only=False
        )

        crcs = np.fromiter(
            map(zlib.crc32, words.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        starts = np.arange(len(text_indices))
        codes = word_codes
        for offset in range(self.longest):
            if offset:
                in_same_text = (
                    text_indices[starts] == np.append(text_indices, -1)[starts + offset]
                )
                starts = starts[in_same_text]
                pairs = pc.dictionary_encode(
                    codes[in_same_text].astype(np.int64) << 32
                    | word_codes[starts + offset]
                )
                distinct_pairs = pairs.dictionary.to_numpy()
                codes = pairs.indices.to_numpy()
                # Compute each n-gram's CRC incrementally from the CRC of its first n - 1 words.
                extended_crcs = map(
                    zlib.crc32,
                    space_prefixed[distinct_pairs & 0xFFFFFFFF],
                    crcs[distinct_pairs >> 32].tolist(),
                )
                crcs = np.fromiter(extended_crcs, np.int64, len(distinct_pairs))
            yield _NGrams(
                crcs % self.buckets,
                codes,
                np.bincount(text_indices[starts], minlength=len(texts)),
            )


def bucket_counts(docs: DataFrame, features: Features = Features()) -> np.ndarray:
    """Count the features in each bucket over the full text of all documents, including duplicate rows."""
    if features.longest < 1 or features.buckets < 1:
        raise ValueError("Features need at least one word and one bucket.")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for texts in (chunk for batch in batches for chunk in pieces(batch["text"])):
            for ngrams in features.of(texts):
                np.add.at(totals, ngrams.buckets, np.bincount(ngrams.codes))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, uses long"
    )
    sparse_counts = partial_counts.groupBy("bucket").agg(F.sum("uses")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return counts


class ImportanceModel(NamedTuple):
    """The natural log of the target-to-corpus probability ratio for each feature bucket, in thousandths."""

    features: Features
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return (n_words, n_features, weight) for each non-null text."""
        counts, total_gain = [], 0
        for ngrams in self.features.of(texts):
            counts.append(ngrams.counts)
            total_gain += segment_sums(
                pc.take(self.gains[ngrams.buckets], ngrams.codes).to_numpy(),
                ngrams.counts,
            )
        return to_struct_array(
            n_words=counts[0],
            n_features=sum(counts),
            weight=total_gain // np.maximum(sum(counts), 1),
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit an importance model on the `text` column of all rows in `docs` and `target`.

    Bucket counts use add-one smoothing, so an empty corpus or target is treated as a uniform distribution.
    """
    source_counts, target_counts = (
        bucket_counts(df, features) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array([math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def with_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the mean feature gain over the full text, rounded down.

    Null and empty texts have no features and a weight of 0. Identical texts get identical weights. There is no shuffle.
    """
    return_type = "struct<n_words long, n_features long, weight long>"
    return with_struct_fields(
        docs, apply_arrow_udf(model.weigh, text_or_empty(), return_type)
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, derived only from `seed` and `doc_id` (null is treated as empty)."""
    hash_key = F.concat(F.lit(f"{seed}:"), text_or_empty("doc_id"))
    uniform = (
        F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2**32
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _sample_size_and_cutoff(scores: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and the lowest score in the sample.

    Scores are logarithms of 64-bit counts plus bounded noise, so the driver collects fewer than 120,000 distinct values.
    """
    histogram = sorted(scores.groupBy("score").count().collect(), reverse=True)
    cumulative_counts = list(accumulate(count for _, count in histogram))
    sample_size = cumulative_counts[-1] * percent // 100 if cumulative_counts else 0
    return sample_size, next(
        (
            score
            for (score, _), n_rows in zip(histogram, cumulative_counts)
            if n_rows >= sample_size
        ),
        0,
    )


def with_sample_ranks(
    weighted: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Add `score`, the weight plus noise, and `rank`, which is 1-based for sampled rows and null otherwise.

    Among rows with at least `min_words` words, the top `percent` by score are sampled, rounding the count down. Ties
    are broken by ascending id, nulls last, and then by row hash. Duplicate rows get consecutive ranks.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"The percentage must be from 0 to 100, not {percent}.")
    scored = weighted.select(
        F.struct("*").alias("row"),
        "doc_id",
        (F.col("weight") + gumbel_noise(seed)).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible"),
        F.struct(row_hash(weighted), F.monotonically_increasing_id()).alias("tie"),
    )
    materialized = materialize(scored, "scores")
    sample_size, cutoff = _sample_size_and_cutoff(
        materialized.filter("eligible"), percent
    )
    is_candidate = F.col("eligible") & (F.col("score") >= cutoff)
    ranked = add_row_number(
        materialized.filter(is_candidate),
        [],
        [descending_int_key("score"), *nulls_last("doc_id"), "tie"],
    )
    all_rows = ranked.unionByName(
        materialized.filter(~is_candidate), allowMissingColumns=True
    )
    rank = F.when(F.col("position") <= sample_size, F.col("position"))
    result = F.col("row").withField("score", F.col("score")).withField("rank", rank)
    return all_rows.select(result.alias("row")).select("row.*")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return the sampled documents with their original columns plus those of `with_weights` and `with_sample_ranks`."""
    weighted = with_weights(docs, fit_importance(docs, target))
    return with_sample_ranks(weighted, percent, min_words, seed).filter(
        F.isnotnull("rank")
    )
