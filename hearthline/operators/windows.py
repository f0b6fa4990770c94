"""Skew-tolerant window functions for groups of any size.

A standard window sends each group to a single task. These functions detect oversized groups by sampling and
range-partition them into slices along the sort order. Each slice is processed independently, and a small broadcast
table supplies the aggregates of the group's preceding slices.

An order is a list of ascending sort keys (see functions.ordering) with no ties within a group.
Rows are shuffled once, but their keys are read several times, so materialize inputs that are expensive to compute.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hearthline.functions.ordering import count_leading
from hearthline.operators.rows import with_columns_once
from hearthline.operators.sizes import is_broadcastable
from hearthline.session import get_shuffle_partitions

# Tables with at most this many rows, or small enough to broadcast, are not worth slicing.
SINGLE_SLICE_ROWS = 5_000

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
ROLLING_BLOCK_ROWS = 1_024

SortOrder = Sequence[Column | str]

_PIECE = ["_group", "_slice"]


def _to_sort_struct(columns: SortOrder) -> Column:
    """Combine the columns into a struct that sorts by them in order. An empty list gives a constant."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ] or [F.lit(0)]
    return F.struct(*(value.alias(f"k{i}") for i, value in enumerate(values)))


def _sample_range_bounds(df: DataFrame, key: Column) -> tuple[Column, list[int]]:
    """Return a sorted array literal of range bounds for evenly sized slices, and the hash of each bound's group.

    The sample size depends on the number of shuffle partitions, not on the data.
    Sampling affects only how balanced the slices are: any bounds give the same results.
    """
    if is_broadcastable(df) or (row_count := df.count()) <= SINGLE_SLICE_ROWS:
        return F.array(), []
    keys_df = df.select(key.alias("key"))
    sample_size = (
        get_shuffle_partitions(df.sparkSession)
        * SLICES_PER_PARTITION
        * SAMPLES_PER_SLICE
    )
    bounds = F.filter(
        F.sort_array(F.collect_list("key")),
        lambda _, i: (i + 1) % SAMPLES_PER_SLICE == 0,
    )
    aggs = F.to_json(bounds), F.transform(
        bounds, lambda bound: F.xxhash64(bound["group"])
    )
    bounds_json, group_hashes = (
        keys_df.sample(min(1.0, sample_size / row_count), seed=0).agg(*aggs).first()
    )
    return (
        F.sort_array(
            F.from_json(F.lit(bounds_json), ArrayType(keys_df.schema["key"].dataType))
        ),
        group_hashes,
    )


def _assign_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add `_group`, `_split` (true for groups with multiple range bounds) and `_slice` (0 for unsplit groups)."""
    key = F.struct(
        _to_sort_struct(group_cols).alias("group"),
        _to_sort_struct(order).alias("order"),
    )
    bounds, group_hashes = _sample_range_bounds(
        df if keys_like is None else keys_like, key
    )
    skewed_hashes_sql = ", ".join(
        f"{group_hash}L"
        for group_hash, count in Counter(group_hashes).items()
        if count > 1
    )
    if not skewed_hashes_sql:
        return with_columns_once(
            df, _group=_to_sort_struct(group_cols), _slice=F.lit(0)
        ).withColumn("_split", F.lit(False))

    keyed_df = with_columns_once(df, _group=_to_sort_struct(group_cols), _key=key)
    slice_index = count_leading(
        bounds, len(group_hashes), lambda bound: bound <= F.col("_key")
    )
    flagged_df = keyed_df.withColumn(
        "_split", F.expr(f"xxhash64(_group) IN ({skewed_hashes_sql})")
    )
    return with_columns_once(
        flagged_df, _slice=F.when(F.col("_split"), slice_index).otherwise(0)
    ).drop("_key")


def _slice_window(order: SortOrder) -> WindowSpec:
    return Window.partitionBy(*_PIECE).orderBy(*order)


def _add_prior_slice_aggregates(
    sliced_df: DataFrame, slice_aggs: dict[str, Column], prior_aggs: dict[str, Column]
) -> DataFrame:
    """Compute `slice_aggs` per slice of each split group, then add `prior_aggs` computed over the preceding slices.

    Each range bound splits one group, so the broadcast table has at most two rows per bound.
    """
    prior_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs_df = (
        sliced_df.filter("_split")
        .groupBy(*_PIECE)
        .agg(*(agg.alias(name) for name, agg in slice_aggs.items()))
    )
    prior_aggs_df = slice_aggs_df.coalesce(1).select(
        *_PIECE,
        *(agg.over(prior_window).alias(name) for name, agg in prior_aggs.items()),
    )
    return sliced_df.join(F.broadcast(prior_aggs_df), _PIECE, "left")


def running_sums(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add a per-group cumulative sum of each non-null expression in `values`, including the current row."""
    slice_aggs = {f"_total_{name}": F.sum(value) for name, value in values.items()}
    prior_aggs = {f"_before_{name}": F.sum(f"_total_{name}") for name in values}
    window = _slice_window(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = [
        (F.zeroifnull(f"_before_{name}") + F.sum(value).over(window)).alias(name)
        for name, value in values.items()
    ]
    return _add_prior_slice_aggregates(
        _assign_slices(df, group_cols, order), slice_aggs, prior_aggs
    ).select(*df.columns, *sums)


def running_max(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, *columns: str
) -> DataFrame:
    """Replace each of the given columns with its per-group cumulative maximum, ignoring nulls."""
    slice_aggs = {f"_top_{name}": F.max(name) for name in columns}
    prior_aggs = {f"_before_{name}": F.max(f"_top_{name}") for name in columns}
    window = _slice_window(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_exprs = {
        name: F.greatest(f"_before_{name}", F.max(name).over(window)).alias(name)
        for name in columns
    }
    joined_df = _add_prior_slice_aggregates(
        _assign_slices(df, group_cols, order), slice_aggs, prior_aggs
    )
    return joined_df.select(*(max_exprs.get(name, name) for name in df.columns))


def as_of_join(
    df: DataFrame, events: DataFrame, group_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Add the maximum of each event value column over the group's events at or before each row's time.

    A struct whose first field is the time therefore comes from the latest event. Rows and events are unioned and
    sorted rather than joined, so the cost stays linear for groups with many of both.
    """
    value_cols = [
        name for name in events.columns if name not in (*group_cols, time_col)
    ]
    left_df = df.withColumn("_asks", F.lit(True))
    right_df = events.withColumn("_asks", F.lit(False))
    merged_df = running_max(
        left_df.unionByName(right_df, allowMissingColumns=True),
        group_cols,
        [time_col, "_asks"],
        *value_cols,
    )
    return merged_df.filter("_asks").select(*df.columns, *value_cols)


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, or across the table if there are no group columns."""
    return running_sums(df, group_cols, order, position=F.lit(1))


def add_lag_column(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    column: str,
    name: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add `name`, the value of `column` in the group's previous row, or null for its first row.

    Pass a materialized table with a similar key distribution as `keys_like` to sample the slice bounds from it.
    """
    slice_aggs = {"_last": F.max_by(column, _to_sort_struct(order))}
    window = _slice_window(order)
    previous = F.when(F.row_number().over(window) == 1, F.col("_before")).otherwise(
        F.lag(column).over(window)
    )
    joined_df = _add_prior_slice_aggregates(
        _assign_slices(df, group_cols, order, keys_like),
        slice_aggs,
        {"_before": F.last("_last")},
    )
    return joined_df.select(*df.columns, previous.alias(name))


def add_rolling_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    size: int,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over the current row and up to `size - 1` preceding rows in its group.

    Groups are split into blocks of consecutive rows. Each block's trailing rows are replicated to the next block
    so that windows crossing a block boundary are complete.
    """
    if size < 1:
        raise ValueError(f"A rolling window needs at least one row, not {size}.")
    block_size = max(ROLLING_BLOCK_ROWS, 8 * size)
    primary_block = F.expr(f"position div {block_size}")
    last_block = F.expr(f"(position + {size - 1}) div {block_size}")
    replicated_df = add_row_number(df, group_cols, order).withColumn(
        "_block", F.explode(F.sequence(primary_block, last_block))
    )
    window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy("position")
        .rowsBetween(1 - size, Window.currentRow)
    )
    aggregated_df = replicated_df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    return aggregated_df.filter(F.col("_block") == primary_block).select(
        *df.columns, *aggregates
    )


def concat_text_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    column: str,
    separator: str,
) -> DataFrame:
    """Return one row per group with its `row_count` and the values of `column` concatenated in order.

    Nulls are skipped, and an all-null group gives null. Each slice sorts and concatenates its own values,
    so the final aggregation for a group receives one string per slice.
    """

    def concat_sorted(sort_keys: SortOrder) -> Column:
        items = F.sort_array(
            F.collect_list(F.struct(_to_sort_struct(sort_keys), column))
        )
        return F.when(
            F.count(column) > 0, F.array_join(items[column], separator)
        ).alias(column)

    slice_aggs_df = (
        _assign_slices(df, group_cols, order)
        .groupBy(*group_cols, "_slice")
        .agg(concat_sorted(order), F.count("*").alias("row_count"))
    )
    return slice_aggs_df.groupBy(*group_cols).agg(
        concat_sorted(["_slice"]), F.sum("row_count").alias("row_count")
    )
