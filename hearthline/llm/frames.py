"""Helpers for adding columns without name collisions and running Arrow UDFs with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from hearthline.operators.joins import bloom_might_contain
from hearthline.operators.rows import with_columns_once

# Maximum input size per call to a batch function. A single row may exceed it.
PIECE_BYTES = 4 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size a little below PIECE_BYTES, unless the session already sets a limit.

    With Spark's default of 64 MB, in-flight batches use hundreds of megabytes of off-heap memory per executor.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, PIECE_BYTES * 3 // 4)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase name until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_lossless_json(value: Column) -> Column:
    """Serialize a value of any type to JSON so that distinct values produce distinct strings."""
    micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return F.to_json(
        F.struct(value),
        {"timestampFormat": f"{micros_format}XXX", "timestampNTZFormat": micros_format},
    )


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns in a form that can be hashed and sized, serializing non-scalar types to JSON."""
    columns = []
    for field in df.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        is_scalar = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        columns.append(column if is_scalar else to_lossless_json(column))
    return columns


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a seeded 64-bit hash of all columns and their null flags."""
    columns = hashable_columns(df)
    return F.xxhash64(F.lit(seed), *columns, *(column.isNull() for column in columns))


def digest(*values: Column | str) -> Column:
    """Return a 128-bit hash as a struct. The collision risk is negligible even across trillions of rows."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and add its fields as columns, replacing any with the same name."""
    temp_name = unused_name(df, "result")
    struct_df = with_columns_once(df, **{temp_name: struct_col})
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches against the single-column DataFrame `keys`.

    A Bloom filter separates them without a shuffle, so only the candidates need an exact join. Candidates are
    returned as (key, row, spread), where `spread` is a hash of the whole row.
    """
    packed_df = df.select(key.alias("value"), F.struct("*").alias("row"))
    keyed_df = with_columns_once(packed_df, key=F.col("value"))
    might_match = bloom_might_contain(F.col("key"), keys)
    candidates_df = keyed_df.filter(might_match).select("row.*")
    candidate_cols = (
        key.alias("key"),
        F.struct("*").alias("row"),
        row_hash(df).alias("spread"),
    )
    return keyed_df.filter(~might_match).select("row.*"), candidates_df.select(
        *candidate_cols
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` and its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pieces(batch: pa.Array, appetite: int = 1) -> Iterator[pa.Array]:
    """Split an array into non-empty chunks of at most `PIECE_BYTES / appetite` bytes. A single row may exceed this."""
    if len(batch) > 1 and batch.nbytes * appetite > PIECE_BYTES:
        yield from pieces(batch[: len(batch) // 2], appetite)
        yield from pieces(batch[len(batch) // 2 :], appetite)
    elif len(batch):
        yield batch


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    appetite: int = 1,
) -> Column:
    """Apply a function that maps an Arrow array to another of equal length. Only this column is sent to Python.

    `appetite` is the function's memory usage as a multiple of the typical amount. The chunk size is divided by it.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, pieces(batch, appetite))

    return apply_in_chunks(values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the exact sum of each consecutive segment of an integer array. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)
