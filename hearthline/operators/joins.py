"""A salted equi-join for skewed keys, and Bloom filters that drop unmatched rows before a join."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.bitmaps import bit_mask
from hearthline.operators.sizes import (
    estimate_size_bytes,
    is_expensive_to_recompute,
    is_broadcastable,
)
from hearthline.session import get_shuffle_partitions
from hearthline.sources.scratch import materialize

HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 8

# Sample size for hot key detection, in stored bytes per shuffle partition.
SAMPLE_BYTES_PER_PARTITION = 2**20

# Bloom filter sizing: keys per 64-bit word, with the total size capped at 8 MB.
KEYS_PER_FILTER_WORD = 1
MAX_FILTER_WORDS = 2**20
FILTER_PROBES = 7


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, list[int]]:
    """Return the hashes of the most frequent keys in a sample, grouped by their assigned salt count.

    A fixed salt budget is allocated in proportion to row counts, which bounds replication on the other side of the join.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(
        1.0,
        num_partitions * SAMPLE_BYTES_PER_PARTITION / max(estimate_size_bytes(rows), 1),
    )
    # Enforce a minimum fraction: Spark treats a table of unknown size as huge, which would leave the sample empty.
    fraction = max(fraction, 1 / HOT_KEY_ROWS)
    frequent_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * fraction)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
    rows_per_salt = sum(counts.values()) / (SALTS_PER_PARTITION * num_partitions)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in counts.items():
        if count > rows_per_salt:
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(count / rows_per_salt))
            ].append(hash_value)
    return hashes_by_salt_count


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be heavily skewed, to a `table` with few rows per key.

    If `table` is within the session's broadcast threshold, Spark does not shuffle `rows` at all.
    Otherwise hot keys, including null, are detected by sampling. Their rows are salted with a hash of `spread_by`,
    which is deterministic across task retries, and the matching `table` rows are replicated for each salt.

    The sample is drawn from `keys_like`, if the caller has a stored table with the same keys. Otherwise it is drawn
    from `rows`, which is materialized first if it is expensive to recompute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}.")
    if is_broadcastable(table):
        return rows.join(table, list(on), how)
    if keys_like is None:
        keys_like = rows = (
            materialize(rows, "join-input") if is_expensive_to_recompute(rows) else rows
        )
    # Equal keys of different types hash differently, so cast both sides to the key types of `rows` before hashing.
    key_hash = F.xxhash64(
        *(
            F.col(name).try_cast(rows.schema[name].dataType.simpleString())
            for name in on
        )
    )
    if not (hot_keys := _find_hot_keys(keys_like, key_hash)):
        return rows.join(table, list(on), how)
    num_salts = F.coalesce(
        *(F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()),
        F.lit(1),
    )
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def bloom_might_contain(value: Column, keys: DataFrame) -> Column:
    """Test `value` against a size-bounded Bloom filter of the single column of `keys`, allowing a few false positives.

    `value` must have the same type as the keys. The filter is rebuilt on each execution, so materialize `keys` first.
    """
    num_words = min(keys.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)

    def get_word_index(hash_value: Column) -> Column:
        return F.pmod(
            F.shiftrightunsigned(hash_value, 6 * FILTER_PROBES), F.lit(num_words)
        ).cast("int")

    def build_probe_mask(hash_value: Column) -> Column:
        probes = (
            bit_mask(F.shiftright(hash_value, 6 * probe))
            for probe in range(FILTER_PROBES)
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), probes)

    key_hash = F.xxhash64(*keys.columns)
    value_hash = F.xxhash64(value)
    zero_words = keys.sparkSession.range(num_words).select("id", F.lit(0))
    masks = keys.select(
        get_word_index(key_hash).alias("id"), build_probe_mask(key_hash).alias("bits")
    ).union(zero_words)
    filter_words = masks.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = filter_words.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()
    return (
        F.bitwise_not(F.get(bloom_filter, get_word_index(value_hash))).bitwiseAND(
            build_probe_mask(value_hash)
        )
        == 0
    )


def approx_semi_join(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Semi-join `rows` to the materialized `keys` on `column` without shuffling `rows`, allowing a few false positives.

    Keys above the broadcast threshold are reduced to a size-bounded Bloom filter, so follow up with an exact join.
    """
    if is_broadcastable(keys):
        return rows.join(keys, column, "left_semi")
    return rows.filter(bloom_might_contain(F.col(column), keys.select(column)))


def prefilter_for_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop nearly all unmatched rows before a shuffle join to a materialized table. Join key types must match."""
    if is_broadcastable(table):
        return rows
    return rows.filter(
        bloom_might_contain(F.struct(*on), table.select(F.struct(*on).alias("key")))
    )
