"""Remove passages that occur more than once in a corpus, using a count-min sketch as a prefilter.

The first pass estimates the frequency of each word window from merged count-min sketches. A window is keyed by its
*anchor* (minimizer), the shorter word sequence within it that has the smallest hash. Identical windows have identical
anchors at different positions, so frequencies are never underestimated. Adjacent windows usually share an anchor, so a
whole *run* of them needs only one entry, which reduces the sketch to a twelfth of the size.

The second pass groups only the candidate windows, those estimated to repeat, by a 128-bit BLAKE2 digest of their words.
It reports the false positives, which are the groups of size one. This avoids skew: even a passage shared by a third of
the corpus is aggregated map-side before the shuffle and is never used as a join key.
"""

import re
from functools import partial
from hashlib import blake2b
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.count_min import with_estimated_counts
from hearthline.llm.frames import (
    apply_arrow_udf,
    to_list_array,
    split_by_bloom_filter,
    to_struct_array,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.words import sliding_hashes, split_words, valid_window_starts
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import first_per_key
from hearthline.sources.scratch import materialize, materialize_with_cleanup

_KEY_COLUMNS = ["id_hash", "text_hash"]
_WORD_AND_SPACE = re.compile(r"\s*\S+\s*", re.ASCII)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _find_anchor_runs(texts: pa.Array, window: int, anchor: int) -> pa.Array:
    """Return each text's runs of windows that share an anchor, as (first window index, window count, anchor hash)."""
    words = split_words(texts)
    hashes = sliding_hashes(words.hashes(), anchor)
    # Pack the position into the low bits so the minimum identifies the leftmost sequence with the smallest hash.
    packed = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    window_starts = valid_window_starts(words.owners, window)
    anchor_positions = (
        _sliding_minimum(packed, window - anchor + 1)[window_starts] & _LOW_32_BITS_MASK
    ).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    text_indices = words.owners[window_starts[run_starts]]
    runs = to_struct_array(
        first=(
            window_starts[run_starts] - np.searchsorted(words.owners, text_indices)
        ).astype(np.int32),
        length=np.diff(run_starts, append=len(window_starts)).astype(np.int32),
        anchor=hashes[anchor_positions[run_starts]].view(np.int64),
    )
    return to_list_array(runs, np.bincount(text_indices, minlength=len(texts)))


def _hash_windows(documents: pa.StructArray, window: int) -> pa.Array:
    """Compute the digests of the windows at each document's `starts` positions."""
    digests = bytearray()
    starts = documents.field("starts")
    for text, doc_starts in zip(documents.field("text"), starts):
        words = text.as_buffer().to_pybytes().split()
        normalized = b" ".join(words)
        offsets = [0, *accumulate(len(word) + 1 for word in words)]
        for start in doc_starts.values.to_numpy().tolist():
            digests += blake2b(
                normalized[offsets[start] : offsets[start + window] - 1], digest_size=16
            ).digest()
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return to_list_array(
        to_struct_array(start=starts.flatten(), high=high, low=low),
        starts.value_lengths().to_numpy(),
    )


def _remove_windows(documents: pa.StructArray, window: int) -> pa.Array:
    """Remove the words covered by the windows at each document's `starts` positions."""
    word_counts, removed_counts, texts = [], [], []
    for text, starts in zip(
        documents.field("text").to_pylist(), documents.field("starts")
    ):
        n_words = len(text.encode().split())
        covered = np.zeros(n_words, bool)
        if starts.is_valid and len(starts):
            positions = starts.values.to_numpy()
            deltas = np.bincount(positions, minlength=n_words + 1) - np.bincount(
                positions + window, minlength=n_words + 1
            )
            covered = np.cumsum(deltas[:-1]) > 0
            text = "".join(compress(_WORD_AND_SPACE.findall(text), (~covered).tolist()))
        word_counts.append(n_words)
        removed_counts.append(int(covered.sum()))
        texts.append(text)
    return to_struct_array(
        text=pa.array(texts),
        n_words=pa.array(word_counts),
        n_removed=pa.array(removed_counts),
    )


def _key() -> list[Column]:
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _KEY_COLUMNS)
    ]


def _join_texts(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join `texts` on the id and text hashes. Both passes use the same join keys, so Spark shuffles the texts only once."""
    return texts.join(
        other,
        [key_expr == F.col(name) for key_expr, name in zip(_key(), _KEY_COLUMNS)],
        how,
    )


def _window_starts() -> Column:
    return F.flatten(
        F.transform(
            "runs",
            lambda run: F.sequence(run["first"], run["first"] + run["length"] - 1),
        )
    )


def _find_candidate_runs(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """First pass: return each document's `runs` of windows estimated to repeat, omitting documents with none."""
    find_runs = partial(_find_anchor_runs, window=window, anchor=anchor)
    runs = apply_arrow_udf(
        find_runs, F.col("text"), "array<struct<first int, length int, anchor long>>"
    )
    estimated = with_estimated_counts(
        materialize(texts.select(*_key(), F.inline(runs)), "runs"), "anchor"
    )
    return (
        estimated.filter("estimate > 1")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("first", "length")).alias("runs"))
    )


def _find_false_positives(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Second pass: return the start positions (`alone`) of candidate windows that occur only once, grouped by document.

    Identical texts are processed once and weighted by their number of copies.
    """
    hashed = texts.select(*_key(), F.unhex(F.sha2("text", 256)).alias("digest"))
    representatives = first_per_key(
        hashed, ["digest"], ["id_hash"], copies=F.count("*")
    ).drop("digest")
    udf_input = F.struct("text", _window_starts().alias("starts"))
    digests = apply_arrow_udf(
        partial(_hash_windows, window=window),
        udf_input,
        "array<struct<start int, high long, low long>>",
    )
    candidate_texts = _join_texts(
        texts, candidates.join(representatives, _KEY_COLUMNS), "inner"
    )
    groups = candidate_texts.select(*_KEY_COLUMNS, "copies", F.inline(digests)).groupBy(
        "high", "low"
    )
    counts = groups.agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in (*_KEY_COLUMNS, "start"))
    )
    return (
        counts.filter("copies = 1")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.collect_list("start").alias("alone"))
    )


def _split_duplicate_rows(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the texts with each set of duplicate rows replaced by two placeholders, and the replaced rows (or None).

    Every window in a duplicate row repeats, so these rows can skip the join, where they would skew a single partition.
    """
    key = F.struct(*_key())
    duplicate_keys = materialize(
        texts.groupBy(key.alias("key")).count().filter("count > 1"), "repeats"
    )
    if duplicate_keys.isEmpty():
        return texts, None
    unique_rows, candidates = split_by_bloom_filter(
        texts, key, duplicate_keys.select("key")
    )
    salted = materialize(
        candidates.withColumn("spread", F.monotonically_increasing_id()), "repeats"
    )
    splits = (
        salted_join(salted, duplicate_keys, ["key"], "spread", how)
        for how in ("left_anti", "left_semi")
    )
    false_positives, duplicates = (split.select("row.*") for split in splits)
    placeholders = materialize(
        duplicates.distinct().withColumn("stand_in", F.explode(F.lit([True, True]))),
        "stand-ins",
    )
    return unique_rows.union(false_positives).union(placeholders), duplicates


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, anchor: int = 12
) -> DataFrame:
    """Remove all words covered by a repeated window and return (doc_id, text, n_words, n_removed).

    Words are split on ASCII whitespace and compared exactly. A window is `window` consecutive words, and is repeated
    if the same sequence starts at any other position in the same or another document. All occurrences are removed,
    including the first. Each word is removed with its trailing whitespace, and the remaining text is unchanged.
    `anchor` affects only performance: longer anchors produce a larger sketch with fewer false positives.

    Null texts become empty strings, and texts shorter than a window are unchanged. Documents with null or duplicate ids
    stay separate. Duplicate rows count as repeats of each other and are all returned. Other columns are dropped.
    """
    if window < 1 or anchor < 1:
        raise ValueError("Windows and anchors need at least one word.")
    inputs = docs.select(
        "doc_id", text_or_empty().alias("text"), F.lit(False).alias("stand_in")
    )
    texts, duplicates = _split_duplicate_rows(inputs)
    candidates = materialize_with_cleanup(
        lambda: _find_candidate_runs(texts, window, min(anchor, window)), "suspects"
    )
    joined = _join_texts(
        texts,
        candidates.join(
            _find_false_positives(texts, candidates, window), _KEY_COLUMNS, "left"
        ),
        "left",
    )
    starts = F.coalesce(F.array_except(_window_starts(), "alone"), _window_starts())
    marked = joined.filter(~F.col("stand_in")).select(
        "doc_id", "text", starts.alias("starts")
    )
    if duplicates is not None:
        n_windows = F.regexp_count("text", F.lit(r"\S+")) - window + 1
        marked = marked.union(
            duplicates.select(
                "doc_id",
                "text",
                F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1)),
            )
        )
    return_type = "struct<text string, n_words long, n_removed long>"
    cleaned = apply_arrow_udf(
        partial(_remove_windows, window=window), F.struct("text", "starts"), return_type
    )
    return with_struct_fields(marked, cleaned).select(
        "doc_id", "text", "n_words", "n_removed"
    )
