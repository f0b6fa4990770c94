"""Record the outcome of every job run in the run history."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from hearthline.runs import FAILED, SUCCESS
from hearthline.sources.warehouse import Warehouse


@contextmanager
def logged_run(warehouse: Warehouse, job: str) -> Iterator[None]:
    """Append the wrapped run's start time, duration, status and error to sync_runs. Exceptions are re-raised.

    The start time in microseconds is also the `run_id`, which gives increasing ids without scanning the history.
    """
    start_micros = time.time_ns() // 1_000
    start_monotonic = time.monotonic()

    def record_run(status: str, error: str | None = None) -> None:
        run = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(start_micros).alias("run_id"),
            F.lit(job).alias("job"),
            F.timestamp_micros(F.lit(start_micros)).alias("started_at"),
            F.lit(time.monotonic() - start_monotonic).alias("duration"),
            F.lit(status).alias("status"),
            F.lit(error).cast("string").alias("error"),
        )
        warehouse.table("sync_runs").append(run)

    try:
        yield
    except Exception as error:
        record_run(FAILED, f"{type(error).__name__}: {error}")
        raise
    record_run(SUCCESS)
