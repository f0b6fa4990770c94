"""Find all pairs of texts within edit distance two, with bounded work per text.

Normal-sized blocks are self-joined, and a character bitmask prefilter rejects nearly all pairs. That is far cheaper
than shuffling many rows per text. In oversized blocks, texts are compared only if they share a signature. Both
signature schemes guarantee no false negatives:

* Segments. Split the shorter text into three parts. Two edits leave one part intact and shift it by at most two
  positions. This needs few signatures, but very many texts may share a part such as ' street'.
* Deletions. Two similar texts become equal after deleting at most two characters from each. Only near neighbors
  share these signatures, but their number grows quadratically with text length.

Deletion signatures are used for normal-length texts in blocks where too many texts share even a single segment.
Segment signatures are used for the rest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.bitmaps import bit_mask
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import union_all
from hearthline.session import get_shuffle_partitions
from hearthline.sources.scratch import materialize

MAX_DISTANCE = 2
LONG_TEXT = 64

# Up to this block size, pairwise comparison costs no more per text than deletion signatures would.
CROWDED_BLOCK = 4_096

_PARTS = MAX_DISTANCE + 1

# (longer, part, shift) tuples locating a text's own segments, and where to probe a text with `longer` more characters.
_OWN_SEGMENTS = [(0, part, 0) for part in range(_PARTS)]
_PROBED_SEGMENTS = [
    (length_diff, part, shift)
    for length_diff in range(MAX_DISTANCE + 1)
    for part in range(_PARTS)
    for shift in range(-part, part + 1)
    if abs(length_diff - shift) <= MAX_DISTANCE - part
]


def _segment_signatures(
    texts_df: DataFrame, segments: list[tuple[int, int, int]]
) -> DataFrame:
    segment_array = F.expr(
        "array(" + ", ".join(f"struct{segment}" for segment in segments) + ")"
    )
    length = F.length("text") - F.col("longer")
    start, end = (
        F.floor((F.col("part") + step) * length / _PARTS).cast("int") for step in (0, 1)
    )
    segment = F.substr("text", start + F.col("shift") + 1, end - start)
    exploded_df = texts_df.select(
        "*", F.inline(segment_array).alias("longer", "part", "shift")
    )
    return exploded_df.select(
        "block", "item", F.xxhash64(length, "part", segment).alias("signature")
    )


def _deletion_signatures(texts_df: DataFrame) -> DataFrame:
    # Deleting past the end of the text is a no-op, which covers the variants with fewer than two deletions.
    variants = F.expr("""
        array_distinct(flatten(transform(sequence(1, length(text) + 1), i ->
            transform(sequence(i + 1, length(text) + 2), j ->
                xxhash64(left(text, i - 1) || substr(text, i + 1, j - i - 1) || substr(text, j + 1))))))
        """)
    # The explode has a high fan-out, so repartition across all tasks regardless of input size.
    repartitioned_df = texts_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "text"
    )
    return repartitioned_df.select(
        "block", "item", F.explode_outer(variants).alias("signature")
    )


def _characters(text: str) -> Column:
    """Return a 64-bit mask of the characters in a text. One edit flips at most two bits."""
    empty_mask = F.lit(0).cast("long")
    return F.aggregate(
        F.split(text, ""),
        empty_mask,
        lambda acc, char: acc.bitwiseOR(bit_mask(F.ascii(char))),
    )


def _join_within_edit_distance(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return (block, a, b, distance) for similar items with equal join keys. A self-join omits mirrored pairs."""
    # Force a sort-merge join: Spark badly underestimates the size of exploded tables and might broadcast them.
    candidates_df = left_df.hint("merge").join(
        right_df.withColumnRenamed("item", "other"), join_keys
    )
    item, other = F.col("item"), F.col("other")
    prefilter = (
        F.bit_count(item["_characters"].bitwiseXOR(other["_characters"]))
        <= 2 * MAX_DISTANCE
    )
    if left_df is right_df:
        prefilter &= item["_text"] < other["_text"]
    distance = F.when(
        prefilter, F.levenshtein(item["_text"], other["_text"], MAX_DISTANCE)
    ).alias("distance")
    ordered_pair = F.least(item, other).alias("a"), F.greatest(item, other).alias("b")
    return candidates_df.select("block", *ordered_pair, distance).filter("distance > 0")


def _find_pairs_by_signature(texts_df: DataFrame) -> DataFrame:
    """Find similar pairs among the materialized texts of oversized blocks."""
    signature_counts_df = (
        _segment_signatures(texts_df, _OWN_SEGMENTS)
        .groupBy("block", "signature")
        .count()
    )
    max_counts_df = materialize(
        signature_counts_df.groupBy("block").agg(F.max("count").alias("count")),
        "blocks",
    )
    texts_df = salted_join(
        texts_df, max_counts_df, ["block"], spread_by="item", how="inner"
    )

    is_skewed = F.col("count") > CROWDED_BLOCK
    join_keys = ["signature", "block"]
    deletions_df = _deletion_signatures(
        texts_df.filter(is_skewed & (F.length("text") <= LONG_TEXT + MAX_DISTANCE))
    )
    segment_texts_df = texts_df.filter(~is_skewed | (F.length("text") > LONG_TEXT))
    index_df, probes_df = (
        _segment_signatures(segment_texts_df, segments)
        for segments in (_OWN_SEGMENTS, _PROBED_SEGMENTS)
    )
    return (
        _join_within_edit_distance(index_df, probes_df, join_keys)
        .union(_join_within_edit_distance(deletions_df, deletions_df, join_keys))
        .distinct()
    )


def find_similar_pairs(
    df: DataFrame, blocking_cols: Sequence[str], text: str
) -> DataFrame:
    """Find pairs of rows in the same block whose texts have a Levenshtein distance of one or two.

    The texts must be non-null and distinct within a block. Returns the blocking columns, `distance`, and the structs
    `a` and `b` with the remaining columns of each row; `a` is the row whose text sorts first.
    """
    payload_cols = [
        name for name in df.columns if name != text and name not in blocking_cols
    ]
    item = F.struct(
        F.col(text).alias("_text"),
        _characters(text).alias("_characters"),
        *payload_cols,
    )
    items_df = materialize(
        df.select(F.struct(*blocking_cols).alias("block"), item.alias("item")), "texts"
    )
    block_sizes_df = items_df.groupBy("block").count()
    oversized_blocks_df = materialize(
        block_sizes_df.filter(F.col("count") > CROWDED_BLOCK).select("block"), "blocks"
    )
    normal_df, oversized_df = (
        salted_join(items_df, oversized_blocks_df, ["block"], "item", how)
        for how in ("left_anti", "left_semi")
    )

    pair_dfs = [_join_within_edit_distance(normal_df, normal_df, ["block"])]
    if not oversized_blocks_df.isEmpty():
        pair_dfs.append(
            _find_pairs_by_signature(
                materialize(oversized_df, "texts").withColumn(
                    "text", F.col("item._text")
                )
            )
        )

    def build_row_struct(side: str) -> Column:
        return F.struct(
            F.col(side)["_text"].alias(text),
            *(F.col(side)[name].alias(name) for name in payload_cols),
        ).alias(side)

    return union_all(pair_dfs).select(
        "block.*", build_row_struct("a"), build_row_struct("b"), "distance"
    )
