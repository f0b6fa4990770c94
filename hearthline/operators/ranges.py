"""Rewrite range predicates as equality predicates, so one equi-join can answer many range queries.

The distinct range bounds split the number line into slots. Slots are grouped into blocks of 1, 10, 100 and so on,
up to one block that covers them all. A value falls in one block of each width, and a range is the disjoint union of at
most 18 blocks of each width. Values can therefore be pre-aggregated per block, so a range query reads a few blocks
instead of every value in the range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.windows import running_sums
from hearthline.sources.scratch import materialize

BLOCK_COLUMNS = ["block_width", "block_start"]


def slots(values_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Return (point, slot) for each distinct `point` in either input, where slot counts the bounds at or below it.

    A value is >= a bound if and only if its slot is >= the bound's slot.
    """
    points_df = values_df.withColumn("bounds", F.lit(0)).unionByName(
        bounds_df.withColumn("bounds", F.lit(1))
    )
    distinct_df = points_df.groupBy("point").agg(F.max("bounds").alias("bounds"))
    return materialize(
        running_sums(distinct_df, [], ["point"], slot=F.col("bounds")).drop("bounds"),
        "slots",
    )


def block_widths(max_slot: int) -> list[int]:
    """Return the block widths for slots 0 to `max_slot`. The widest block covers all slots."""
    return [10**level for level in range(len(str(max_slot)) + 1)]


def _explode_widths(df: DataFrame, widths: list[int]) -> DataFrame:
    return df.withColumn("block_width", F.explode(F.lit(widths).cast("array<long>")))


def explode_point_blocks(df: DataFrame, slot: Column, widths: list[int]) -> DataFrame:
    """Explode each row into one row per block that contains its slot."""
    return _explode_widths(df, widths).withColumn(
        "block_start", slot - slot % F.col("block_width")
    )


def explode_range_blocks(
    df: DataFrame, start: Column, end: Column, widths: list[int]
) -> DataFrame:
    """Explode each row into the minimal set of blocks that exactly covers the slot range [start, end)."""
    width = F.col("block_width")
    block_start = F.col("block_start")
    first = start + F.pmod(-start, width)
    last = end - end % width - width
    candidates = F.array_union(
        F.sequence(first, first + 8 * width, width),
        F.sequence(last - 8 * width, last, width),
    )
    parent_start = block_start - block_start % (10 * width)
    in_range = (block_start >= start) & (block_start + width <= end)
    parent_in_range = (parent_start >= start) & (parent_start + 10 * width <= end)
    return (
        _explode_widths(df, widths)
        .withColumn("block_start", F.explode(candidates))
        .filter(in_range & ~parent_in_range)
    )
