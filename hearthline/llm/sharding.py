"""Shuffle a table of any size into training shards using a two-pass external shuffle.

The first pass uses a seeded hash to partition the rows into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation of the table, which is split into shards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hearthline.llm.frames import to_lossless_json, hashable_columns, row_hash
from hearthline.llm.words import GOLDEN_GAMMA, mix64
from hearthline.operators.windows import running_sums
from hearthline.sources.scratch import materialize

BUCKET_BYTES = 32 << 20

# Minimum number of buckets per shard, to maintain parallelism on small tables.
MIN_BUCKETS_PER_SHARD = 8

# Per-row memory overhead in a bucket: sort keys, offsets and the permutation index.
ROW_OVERHEAD_BYTES = 128

COPIES_PER_BLOCK = 1_024


def fisher_yates_permutation(count: int, seed: int) -> np.ndarray:
    """Return a uniform permutation of 0 to `count - 1`. Uses SplitMix64 to stay reproducible across library versions."""
    bounds = np.arange(count, 1, -1, dtype=np.uint64)
    swap_indices = mix64(np.uint64(seed % 2**64) + bounds * GOLDEN_GAMMA) % bounds
    order = list(range(count))
    for i, j in zip(range(count - 1, 0, -1), swap_indices.tolist()):
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def _number_duplicates(hashed: DataFrame) -> DataFrame:
    """Number each row's duplicates from 0 so they spread across buckets. Large groups are split across tasks."""
    # Group by a digest because Spark normalizes maps and floats in grouping keys.
    grouped = hashed.groupBy(
        "high", "low", F.sha2(to_lossless_json(F.col("row")), 256).alias("digest")
    )
    counts = grouped.agg(F.first("row").alias("row"), F.count("*").alias("copies"))
    blocks = counts.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_BLOCK))),
    )
    is_large = F.col("copies") > COPIES_PER_BLOCK
    rebalanced = blocks.filter(~is_large).unionByName(
        blocks.filter(is_large).repartition("high", "block")
    )
    copy_indices = F.sequence(
        "block", F.least(F.col("block") + COPIES_PER_BLOCK, "copies") - 1
    )
    return rebalanced.select(
        "row", "high", "low", F.explode(copy_indices).alias("copy")
    )


def _shuffle_bucket(bucket: pa.Table, plan: pa.Table) -> pa.Table:
    # Input order is nondeterministic. Sort first so a retried task produces the same result.
    sorted_indices = pc.sort_indices(
        bucket, [(name, "ascending") for name in ("high", "low", "copy")]
    )
    order = sorted_indices.take(
        fisher_yates_permutation(len(bucket), plan["seed"][0].as_py())
    )
    return pa.table(
        {
            "row": bucket["row"].take(order),
            "position": plan["start"][0].as_py() + np.arange(len(bucket)),
        }
    )


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows and add `shard` (0 to `num_shards - 1`) and `slot` (a contiguous 0-based index within the shard).

    Shard sizes differ by at most one row. The order depends only on the data and the arguments, not on the input
    partitioning. Rows with nulls are retained, and duplicate rows are distributed like any others. A row larger than
    `bucket_bytes` just produces an oversized bucket. With fewer rows than shards, some shards are empty.
    Existing `shard` and `slot` columns are replaced. The input is scanned three times and must not change between scans.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "The number of shards and the size of a bucket must be positive."
        )
    df = df.drop("shard", "slot")
    row_bytes = sum(
        (
            F.zeroifnull(F.octet_length(column.cast("string")))
            for column in hashable_columns(df)
        ),
        F.lit(0),
    )
    hashes = row_hash(df, 2 * seed).alias("high"), row_hash(df, 2 * seed + 1).alias(
        "low"
    )
    row_stats = df.select(*hashes, (row_bytes + ROW_OVERHEAD_BYTES).alias("size"))
    num_rows, num_distinct, total_bytes = row_stats.agg(
        F.count("*"), F.count_distinct("high", "low"), F.sum("size")
    ).first()
    num_buckets = max(
        MIN_BUCKETS_PER_SHARD * num_shards, math.ceil((total_bytes or 0) / bucket_bytes)
    )

    hashed = df.select(F.struct("*").alias("row"), *hashes)
    numbered = (
        _number_duplicates(hashed)
        if num_distinct < num_rows
        else hashed.withColumn("copy", F.lit(0).cast("long"))
    )
    bucketed = numbered.withColumn(
        "bucket", F.pmod(F.xxhash64("high", "low", "copy"), F.lit(num_buckets))
    )

    bucket_counts = materialize(bucketed.groupBy("bucket").count(), "buckets")
    plans = running_sums(bucket_counts, [], ["bucket"], end=F.col("count")).select(
        "bucket",
        (F.col("end") - F.col("count")).alias("start"),
        F.xxhash64(F.lit(seed), "bucket").alias("seed"),
    )
    output_schema = StructType(
        [bucketed.schema["row"], StructField("position", LongType())]
    )
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(plans.groupBy("bucket"))
        .applyInArrow(_shuffle_bucket, output_schema)
    )

    shard_expr = f"(position * {num_shards} div {max(num_rows, 1)})"
    shard_start_expr = (
        f"(({shard_expr} * {num_rows} + {num_shards - 1}) div {num_shards})"
    )
    return shuffled.selectExpr(
        "row.*",
        f"CAST({shard_expr} AS INT) AS shard",
        f"position - {shard_start_expr} AS slot",
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows, write them to a new Parquet table partitioned by `shard`, and return that table.

    Each file is sorted by `slot`. Fails if the path already exists.
    """
    sharded = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
