"""Parquet table layouts for data skipping: range partitioning, sort order and Bloom filters.

Sorting gives each file, row group and page narrow min/max statistics, which Spark checks against pushed-down filters.
Bloom filters also let it skip row groups whose range covers a lookup value that they do not contain.

By default, Spark finds range boundaries with an extra pass that recomputes every row and column. A job that already
knows the keys it will write can avoid that pass by computing the boundaries from the keys alone.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hearthline.functions.ordering import count_leading
from hearthline.session import get_shuffle_partitions

# These bound the cost of a point lookup, which reads one row group's index and one page per column.
ROW_GROUP_BYTES = 16 * 2**20
PAGE_ROWS = 2_000

# Keep false positives rare: a row group is read if any value matches its Bloom filter, and a lookup may have thousands.
BLOOM_ERROR_RATE = 1e-6

# Use one range per shuffle partition, provided each range gets roughly this many rows or more.
MIN_RANGE_ROWS = 5_000
SAMPLES_PER_RANGE = 100


class RangePartitioning(NamedTuple):
    """Contiguous sort key ranges. They cover the whole key space, so the boundaries only affect file size balance."""

    count: int = 1
    starts: str = (
        "[]"  # Inclusive lower bound of every range except the first, as a JSON array of objects.
    )

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Compute balanced ranges by sampling `keys`. The sample size scales with the range count, not the row count."""
        row_count = keys.count()
        num_ranges = min(
            get_shuffle_partitions(keys.sparkSession),
            math.ceil(row_count / MIN_RANGE_ROWS),
        )
        if num_ranges <= 1:
            return cls()
        sampled_keys = keys.sample(
            min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=0
        )
        sorted_sample = sampled_keys.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("sample")
        )
        boundaries_sql = f"transform(sequence(1L, {num_ranges - 1}), n -> get(sample, int(n * size(sample) div {num_ranges})))"
        return cls(
            num_ranges,
            sorted_sample.select(
                F.to_json(F.array_compact(F.expr(boundaries_sql)))
            ).first()[0],
        )

    def dealt(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Repartition `df` into one partition per range."""
        key_schema = df.select(*sort_columns).schema.toNullable()
        # Spark constant-folds this expression. Adding a lambda, as array_compact does, would re-sort it for every row.
        boundaries = F.sort_array(
            F.from_json(F.lit(self.starts), ArrayType(key_schema))
        )
        sort_key = F.struct(*sort_columns).cast(key_schema)
        return df.repartitionById(
            self.count,
            count_leading(
                boundaries, self.count - 1, lambda boundary: boundary <= sort_key
            ),
        )


class TableLayout(NamedTuple):
    """A table's sort order and Bloom filter columns.

    `order` should end with a unique column so that skewed values can be spread across files. If `ranged` is set, rows
    are shuffled so that each file covers a distinct key range. Otherwise they are only sorted within partitions.
    If `order` is empty, rows are written as is. `compact` uses zstd compression, trading write time for smaller files.
    """

    order: Sequence[str]
    bloom: Sequence[str] = ()
    ranged: bool = True
    ranges: RangePartitioning | None = None
    compact: bool = False

    def ranged_like(self, *tables: DataFrame) -> Self:
        """Return a copy with ranges computed from the union of the given stored tables. Only key columns are read.

        A table may omit trailing sort columns, e.g. when new rows have not been assigned IDs yet.
        """
        key_dfs = (
            table.select(*(name for name in self.order if name in table.columns))
            for table in tables
        )
        keys = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), key_dfs
        )
        return self._replace(ranges=RangePartitioning.of(keys))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Partition and sort `df` according to this layout."""
        if not self.order:
            return df
        if self.ranged:
            df = (
                self.ranges.dealt(df, self.order)
                if self.ranges
                else df.repartitionByRange(*self.order)
            )
        return df.sortWithinPartitions(*self.order)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer for `df` configured with this layout."""
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        if self.compact:
            options["compression"] = "zstd"
        for column in self.bloom:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.fpp#{column}"] = BLOOM_ERROR_RATE
            # Parquet does not write Bloom filters for dictionary-encoded columns.
            options[f"parquet.enable.dictionary#{column}"] = False
        return self.arranged(df).write.options(**options)


# Layouts for the tables that serve key lookups.
LAYOUTS = {
    "listings": TableLayout(["listing_key", "id"], bloom=["listing_key"]),
    "crm_contacts": TableLayout(["id"], bloom=["id"]),
}
