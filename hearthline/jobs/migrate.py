"""Copy tables between stores, adding missing tables and rows without duplicating or overwriting existing rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.operators.rows import (
    filter_new_keys,
    serialize_nested_columns,
    union_all,
)
from hearthline.schemas import PRIMARY_KEYS
from hearthline.session import map_concurrently
from hearthline.sources.database import Database, DatabaseTable
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Table, Warehouse

Store = Warehouse | Database


def compare_tables(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Return one row with the source and target row counts and the number of rows that match on key but differ.

    Only keys and 64-bit row hashes are shuffled. xxhash64 skips nulls, so each column's null flag is hashed too.
    """

    def hash_rows(rows: DataFrame, hash_column: str) -> DataFrame:
        values = [F.col(field.name).cast(field.dataType) for field in source.schema]
        return rows.select(
            *key, F.xxhash64(*values, *map(F.isnull, source.columns)).alias(hash_column)
        )

    joined = hash_rows(source, "_source").join(
        hash_rows(target, "_target"), key, "full"
    )
    return joined.agg(
        F.count("_source").alias("source_rows"),
        F.count("_target").alias("target_rows"),
        F.count_if(F.col("_source") != F.col("_target")).alias("differing_rows"),
    )


@temporary_scratch()
def insert_if_absent(
    table: Table | DatabaseTable, rows: DataFrame, key: list[str]
) -> None:
    """Append rows whose key is not in the table.

    Keys are compared first to avoid shuffling full rows when none are missing.
    """
    missing_keys = materialize(
        filter_new_keys(rows.select(*key), table.read(), key), "missing-keys"
    )
    if not missing_keys.isEmpty():
        table.append(rows.join(missing_keys, key, "left_semi").select(*rows.columns))


def _copy_table(
    source: Store, target: Store, table_name: str, key: list[str]
) -> DataFrame:
    rows = serialize_nested_columns(source.table(table_name).read())
    table = target.table(table_name)
    table.create(rows)
    if initial_count := table.read().count():
        insert_if_absent(table, rows, key)
    else:
        table.append(rows)
    return compare_tables(rows, table.read(), key).select(
        F.lit(table_name).alias("table_name"),
        "source_rows",
        (F.col("target_rows") - initial_count).alias("inserted_rows"),
        "target_rows",
        "differing_rows",
    )


def copy_tables(
    source: Store, target: Store, primary_keys: Mapping[str, list[str]] = PRIMARY_KEYS
) -> DataFrame:
    """Insert source rows whose key is missing from the target. Nested values are serialized as JSON.

    Existing rows are left unchanged, so an interrupted copy can be resumed by rerunning it.
    Returns one row of counts per table, measured against the target after the write.
    """
    reports = map_concurrently(
        source.spark,
        lambda name: _copy_table(source, target, name, primary_keys[name]),
        primary_keys,
    )
    return materialize(union_all(reports), "copy-report")
