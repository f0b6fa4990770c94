"""Top-k queries and pagination. Sort orders must end in a unique column so pages never overlap or skip rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.windows import SortOrder, add_row_number
from hearthline.session import get_shuffle_partitions
from hearthline.sources.scratch import materialize

# Maximum size of a top-k result, and the threshold for the small-k strategy.
MAX_TOP_ROWS = 100_000
FEW_ROWS = 1_000

# Positions are 32-bit integers on every page.
LAST_POSITION = 2**31 - 1

# Maximum number of tasks feeding the final merge, for small and large k respectively.
SCANNING_TASKS = 20_000
MERGING_TASKS = 200

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_PLACE_BITS = 2**33 - 1


def validate_pagination(
    limit: int, offset: int = 0, max_limit: int = MAX_TOP_ROWS
) -> None:
    """Raise ValueError for a limit outside 1 to max_limit, a negative offset, or a page ending past LAST_POSITION."""
    if not 1 <= limit <= max_limit:
        raise ValueError(f"The limit must be from 1 to {max_limit}, not {limit}.")
    if offset < 0:
        raise ValueError(f"The offset must not be negative, but is {offset}.")
    if offset + limit > LAST_POSITION:
        raise ValueError(
            f"A page must end by position {LAST_POSITION}, but this one ends at {offset + limit}."
        )


def top_n_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows in the given order without a global sort.

    Spark merges every task's top rows in a single task, so the number of upstream tasks must not grow with the data.
    For small `n`, the input is coalesced. For large `n`, each partition's top rows go through an intermediate merge.
    """
    if n <= FEW_ROWS:
        return df.coalesce(SCANNING_TASKS).orderBy(*order).limit(n)
    row_index = F.monotonically_increasing_id().bitwiseAND(_PLACE_BITS)
    local_top_df = (
        df.sortWithinPartitions(*order)
        .withColumn("_place", row_index)
        .filter(F.col("_place") < n)
    )
    repartitioned_df = local_top_df.repartition(
        min(MERGING_TASKS, get_shuffle_partitions(df.sparkSession)), "_place"
    )
    return repartitioned_df.drop("_place").orderBy(*order).limit(n)


def with_position(limited_df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a 1-based `position` column. This runs in a single task, so use it only after a limit."""
    return limited_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    )


def page(df: DataFrame, order: SortOrder, limit: int, offset: int = 0) -> DataFrame:
    """Return one page of the sorted rows, with the global 1-based rank as `position`.

    Early pages use a top-k query. Deeper pages require a distributed sort.
    """
    validate_pagination(limit, offset)
    end = offset + limit
    if end <= MAX_TOP_ROWS:
        ranked_df = with_position(top_n_rows(df, order, end), order)
    else:
        sorted_df = materialize(
            df.orderBy(*order).withColumn("_serial", F.monotonically_increasing_id()),
            "page",
        )
        ranked_df = add_row_number(sorted_df, [], ["_serial"])
    position = F.col("position")
    return ranked_df.filter(position.between(offset + 1, end)).select(
        position.cast("int"), *df.columns
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based `position`.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle, so groups of any size are safe.
    """
    validate_pagination(n, max_limit=FEW_ROWS)
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def largest_groups(
    counts: DataFrame, tie_breakers: Sequence[str], top: int
) -> DataFrame:
    """Return the top rows by `row_count`, ranked from 1. Ties are broken by the given columns, nulls last."""
    return page(
        counts, [F.desc("row_count"), *map(F.asc_nulls_last, tie_breakers)], top
    )
