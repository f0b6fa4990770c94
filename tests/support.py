"""Helpers for building small test tables and comparing results as multisets of rows."""

import json
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from random import Random
from string import ascii_letters
from typing import NamedTuple
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hearthline.schemas import SCHEMAS
from hearthline.sources.warehouse import Table

MIDNIGHT = datetime(2025, 4, 14, tzinfo=UTC)


class Shuffled(NamedTuple):
    """A callable's result, with the shuffle records and bytes written by its Spark jobs."""

    result: object
    rows: int
    size: int


def data_folder(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def failing_write(name: str) -> Iterator[None]:
    """Make every write to the named warehouse table fail, simulating a job failure at that point."""
    original_write = Table._write

    def patched_write(table: Table, *args: object) -> DataFrame:
        if table.name == name:
            raise OSError("the store is unreachable")
        return original_write(table, *args)

    with patch.object(Table, "_write", patched_write):
        yield


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight UTC on the test data's reference date."""
    return MIDNIGHT + timedelta(hours=hours)


def listing(
    row_id: int,
    key: str | None,
    document: dict | None = None,
    hours: float = -1,
    **columns: object,
) -> dict:
    """Build a row for the listings table."""
    return {
        "id": row_id,
        "listing_key": key,
        "data": json.dumps(document or {}),
        "updated_at": at(hours),
        **columns,
    }


def feed_file(
    file_id: int,
    hours: float,
    feed_type: str,
    content: str | bytes | None,
    board: str = "a",
) -> dict:
    """Build a row for the feed_files table."""
    return {
        "file_id": file_id,
        "landed_at": at(hours),
        "file_name": f"idx_{feed_type}_{board}.txt",
        "feed_type": feed_type.upper(),
        "content": content.encode() if isinstance(content, str) else content,
    }


def request(
    seq: int, action: str, body: dict | str | None = None, **target_ids: int | None
) -> dict:
    """Build a row for the api_requests table."""
    raw_body = json.dumps(body) if isinstance(body, dict) else body
    return {
        "seq": seq,
        "received_at": at(seq / 60),
        "action": action,
        "body": raw_body,
        **target_ids,
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def create_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of the named Parquet table in `data_dir`."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return rows if len(columns) > 1 else [value for value, in rows]


def count_scanned_rows(df: DataFrame, table: Table) -> int:
    """Count the rows output by the query's Parquet scans of a warehouse table, after data skipping."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query_df = df.select("*")
        query_df.collect()
        leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    file_scans = [
        scan
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    table_scans = [
        scan
        for scan in file_scans
        if f"/{table.name}/" in scan.relation().location().rootPaths().toString()
    ]
    assert table_scans, f"The table {table.name} is not read at all."
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def shuffled(spark: SparkSession, func: Callable[[], object]) -> Shuffled:
    """Call `func` and sum the shuffle write metrics across all of its Spark jobs."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = func()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long-running sessions evict skipped stages from the status store early. They wrote nothing, so ignore them.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = [*map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)]
    assert stages, "Nothing has run."
    num_rows = sum(s.shuffleWriteRecords() for s in stages)
    num_bytes = sum(s.shuffleWriteBytes() for s in stages)
    return Shuffled(result, num_rows, num_bytes)


def random_text(seed: object, length: int) -> str:
    """Generate random text that compresses poorly, so its size is visible in shuffle metrics."""
    return "".join(Random(str(seed)).choices(ascii_letters, k=length))


def read_query_sql(query: Callable) -> str | None:
    """Return a predefined query's SQL from its companion `_sql` module, or None if it has none."""
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    columns = expected[0] if expected else []
    names = sorted(
        columns, key=lambda name: any(isinstance(row[name], float) for row in expected)
    )
    left, right = (
        sorted((tuple(row[n] for n in names) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"got {dict(zip(names, actual_row))}, expected {dict(zip(names, expected_row))}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result of `sql`."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
