"""Row-level helpers for deduplicating by key, assigning surrogate IDs and preparing rows for export."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

ID_LANES = 65_536


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source(source_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column with the key of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(source).alias(source_col), "*") for source, df in dfs.items()
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, evaluating each only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    It does not inline through a generator, and filters on other columns are still pushed down to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline_outer(F.array(values)))


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], row_agg: Column, totals: dict[str, Column]
) -> DataFrame:
    grouped_df = rows.groupBy(*key).agg(
        row_agg.alias("_row"), *(agg.alias(name) for name, agg in totals.items())
    )
    return grouped_df.select(*key, "_row.*", *totals)


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in key))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Return the first row per key in ascending order, plus any `totals` aggregated over all rows of that key.

    This uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    Null is treated as a regular key value.
    """
    return _deduplicate_by_key(
        rows, key, F.min_by(_non_key_struct(rows, key), F.struct(*order)), totals
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Like first_per_key, but keeps the last row."""
    return _deduplicate_by_key(
        rows, key, F.max_by(_non_key_struct(rows, key), F.struct(*order)), totals
    )


def assign_surrogate_ids(
    rows: DataFrame, target_df: DataFrame, unique: str
) -> DataFrame:
    """Assign each row a deterministic surrogate ID greater than every ID in the target table.

    Rows are hashed on the `unique` column into independently numbered buckets, so no single task numbers them all.
    As with a database sequence, the IDs may have gaps.
    """
    max_id = target_df.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    bucket = F.pmod(F.xxhash64(unique), F.lit(ID_LANES))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(unique)).cast("long") - 1
    )
    return rows.withColumn("id", row_index * ID_LANES + bucket + 1).withColumn(
        "id", F.col("id") + max_id
    )


def filter_new_keys(
    incoming_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the target table. The target may contain duplicate keys."""
    return incoming_df.join(target_df.select(*key).distinct(), list(key), "left_anti")


def upsert_by_key(
    target_df: DataFrame, keys_df: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the target table with the rows matching `keys_df` removed and `rows` appended."""
    return (
        target_df.join(keys_df, keys_df.columns, "left_anti")
        .unionByName(rows)
        .select(*target_df.columns)
    )


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize every map, array, struct or variant column to a JSON string, which any sink can store."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    nested_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, nested_types)
    ]
    return rows.withColumns(
        {name: F.to_json(name, {"ignoreNullFields": "false"}) for name in nested_cols}
    )
