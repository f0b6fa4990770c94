"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table so that it scales with its input.

The sketch is divided into small pages. Each key maps to one page and to one counter in each row of that page, so a
single equi-join retrieves all its counters. Each partition builds a sparse sketch of its keys, and the sketches are
summed in stripes of consecutive pages. Neither a task nor the driver ever holds the whole sketch.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.frames import to_list_array
from hearthline.operators.joins import salted_join
from hearthline.sources.scratch import materialize

# A page has DEPTH rows of WIDTH counters, and each row is indexed by one byte of the key.
DEPTH, WIDTH = 4, 256
COUNTERS_PER_PAGE = DEPTH * WIDTH
PAGES_PER_STRIPE = 32
COUNTERS_PER_STRIPE = PAGES_PER_STRIPE * COUNTERS_PER_PAGE

# At this load factor about 1 in 40 keys is overestimated, regardless of input size.
KEYS_PER_PAGE = 128

# Counters are single bytes that saturate at this value.
MAX_COUNT = 127

# Number of Arrow batches of keys a task processes at a time, which bounds its memory use.
MAX_BUFFERED_BATCHES = 50


def _build_partition_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero sketch counters by stripe. A frequent key takes no more space than a rare one."""
    while chunk := list(islice(batches, MAX_BUFFERED_BATCHES)):
        pages, keys = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        counter_indices = [
            pages * COUNTERS_PER_PAGE + row * WIDTH + (keys >> 8 * row) % WIDTH
            for row in range(DEPTH)
        ]
        cells, counts = np.unique(counter_indices, return_counts=True)
        stripes, lengths = np.unique(cells // COUNTERS_PER_STRIPE, return_counts=True)
        cells = (cells % COUNTERS_PER_STRIPE).astype(np.int16)
        counts = np.minimum(counts, MAX_COUNT).astype(np.int8)
        yield pa.record_batch(
            {
                "stripe": stripes,
                "cells": to_list_array(cells, lengths),
                "counts": to_list_array(counts, lengths),
            }
        )


def _merge_stripe(sketches: pa.Table) -> pa.Table:
    cells, counts = (
        pc.list_flatten(sketches[name]).to_numpy() for name in ("cells", "counts")
    )
    merged = np.minimum(
        np.bincount(cells, counts, COUNTERS_PER_STRIPE), MAX_COUNT
    ).astype(np.uint8)
    pages = sketches["stripe"][0].as_py() * PAGES_PER_STRIPE + np.arange(
        PAGES_PER_STRIPE
    )
    return pa.table(
        {
            "page": pages,
            "counters": [
                page.tobytes() for page in merged.reshape(PAGES_PER_STRIPE, -1)
            ],
        }
    )


def with_estimated_counts(df: DataFrame, key: str) -> DataFrame:
    """Add an `estimate` column: an upper bound on the number of rows with the same key, capped at MAX_COUNT.

    The key must be a non-null, well-mixed 64-bit hash. The input is read several times, so materialize it first.
    """
    paged = df.withColumn(
        "page", F.pmod(F.xxhash64(key), F.lit(df.count() // KEYS_PER_PAGE + 1))
    )
    sparse_schema = "stripe long, cells array<smallint>, counts array<tinyint>"
    partial_sketches = paged.select("page", key).mapInArrow(
        _build_partition_sketches, sparse_schema
    )
    sketch = materialize(
        partial_sketches.groupBy("stripe").applyInArrow(
            _merge_stripe, "page long, counters binary"
        ),
        "sketch",
    )

    offsets = (
        row * WIDTH + F.pmod(F.shiftright(key, 8 * row), F.lit(WIDTH)).cast("int")
        for row in range(DEPTH)
    )
    estimate = F.least(
        *(
            F.ascii(F.substring("counters", offset + 1, 1).cast("string"))
            for offset in offsets
        )
    )
    joined = salted_join(
        paged, sketch, ["page"], spread_by=F.struct(*df.columns), how="inner"
    )
    return joined.select(*df.columns, estimate.alias("estimate"))
