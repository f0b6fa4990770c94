"""Scratch space for intermediate results, in the shared folder that spark.checkpoint.dir names."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthline.sources.files import remove_folder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="hearthline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, rows_per_file: int = 0, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage, and the result survives executor loss. Downstream steps benefit from column pruning,
    and Spark picks join strategies from the actual file sizes. Set `rows_per_file` for megabyte-sized rows, since
    Spark reads thousands of rows from a file per batch. `compact` uses zstd, trading time for smaller files.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression="zstd" if compact else None
    )
    if cleanup := _cleanup_stack.get():
        cleanup.callback(remove_folder, rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the block or decorated function.

    Use this when results are persisted to a warehouse. DataFrames that still read the deleted tables will fail.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `build_df`, then immediately delete the intermediate tables it materialized."""
    outer_context = copy_context()
    with temporary_scratch():
        return outer_context.run(materialize, build_df(), purpose)
