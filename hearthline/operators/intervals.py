"""Integer sets stored as tables of (low, high) intervals. Size scales with the number of gaps rather than values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.bitmaps import bit_mask, members, word_index
from hearthline.functions.text import all_of, null_as_false
from hearthline.operators.fetch import rows_with_keys
from hearthline.operators.windows import as_of_join, add_lag_column
from hearthline.sources.scratch import materialize

# Number of longest intervals to push down as a filter, so that the scan can skip their values.
SKIPPED_INTERVALS = 32


def _bitmap_runs(values: DataFrame) -> DataFrame:
    """Return runs of consecutive values, split at multiples of 64. Tasks shuffle one bitmap per 64 values."""
    value = F.col(values.columns[0])
    word = F.col("word")
    bits = F.col("bits")
    bitmaps = (
        values.dropna()
        .groupBy(word_index(value).alias("word"))
        .agg(F.bit_or(bit_mask(value)).alias("bits"))
    )
    neighbor_masks = {
        "low": F.shiftleft(bits, 1),
        "high": F.shiftrightunsigned(bits, 1),
    }
    bounds = (
        members(word, bits.bitwiseAND(F.bitwise_not(mask))).alias(name)
        for name, mask in neighbor_masks.items()
    )
    return bitmaps.select(*bounds).select(F.inline(F.arrays_zip(*neighbor_masks)))


def to_intervals(values: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge single-column `values` and `existing` intervals into a minimal interval set. The inputs must be disjoint."""
    runs = _bitmap_runs(values)
    # Adjacent intervals share a boundary, where their +1 and -1 deltas cancel and the intervals merge.
    delta_expr = "inline(array((CAST(low AS DECIMAL(20)), 1), (CAST(high AS DECIMAL(19)) + 1, -1))) AS (edge, step)"
    deltas = (runs if existing is None else runs.unionByName(existing)).selectExpr(
        delta_expr
    )
    boundaries = materialize(
        deltas.groupBy("edge").agg(F.sum("step").alias("step")).filter("step != 0"),
        "edges",
    )
    paired = add_lag_column(boundaries, [], ["edge"], "edge", "start").filter(
        "step < 0"
    )
    return paired.selectExpr("bigint(start) AS low", "bigint(edge - 1) AS high")


def outside(rows: DataFrame, column: str, intervals: DataFrame) -> DataFrame:
    """Return the rows whose integer `column` is non-null and outside all of the materialized intervals.

    Rows above all intervals need only a filter. The rest are looked up using just the integer column. If the table
    is sorted by that column on disk, the scan skips the longest intervals.
    """
    value = F.col(column)
    length = F.col("high").cast("double") - F.col("low")
    longest_intervals = (
        intervals.orderBy(length.desc()).select("low", "high").take(SKIPPED_INTERVALS)
    )
    candidates = rows.filter(
        value.isNotNull()
        & all_of((value < low) | (value > high) for low, high in longest_intervals)
    )
    if len(longest_intervals) < SKIPPED_INTERVALS:
        return candidates
    upper_bound = intervals.agg(F.max("high")).first()[0]
    within_bound = candidates.filter(value <= upper_bound)
    joined = as_of_join(
        within_bound.select(column),
        intervals.withColumnRenamed("low", column),
        [],
        column,
    )
    gap_keys = materialize(
        joined.filter(~null_as_false(value <= F.col("high"))).select(column), "gaps"
    )
    return candidates.filter(value > upper_bound).unionByName(
        rows_with_keys(within_bound, gap_keys, column)
    )
