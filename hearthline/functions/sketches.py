"""Fixed-size sketches of large groups, built independently by each task and merged by Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets give a standard error of 0.8%, so a 5% error would be six standard errors.
_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the distinct non-null values."""
    return F.hll_sketch_agg(value, _LG_CONFIG_K)
