"""Size and cost estimates from Spark's optimized logical plan. They affect plan selection only, never results."""

import re

from pyspark.sql import DataFrame

_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[\s:+-]*(?:Aggregate|Join|Window|Generate|Repartition|\w*Arrow)", re.MULTILINE
)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes. It is reliable for stored tables but far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def is_expensive_to_recompute(df: DataFrame) -> bool:
    """Return whether recomputing the DataFrame would repeat a shuffle, a parse or a Python step, not just a scan."""
    return bool(
        _EXPENSIVE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
    )
