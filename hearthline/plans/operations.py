"""Queries that monitor tables, scheduled jobs and feed ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline import runs
from hearthline.operators.intervals import to_intervals
from hearthline.operators.rows import union_with_source
from hearthline.schemas import PRIMARY_KEYS
from hearthline.sources.tables import read_table, stream_table
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.monitors import (
    FEED_ARRIVALS,
    RUN_HEALTH,
    start_feed_arrivals,
    start_run_health,
)


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run statistics and the latest status for each scheduled job."""
    return runs.run_stats(read_table(spark, data_dir, "sync_runs"))


def rolling_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each successful run, compute the mean duration of successful runs among the job's last 50 runs."""
    return runs.rolling_run_duration(read_table(spark, data_dir, "sync_runs"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten runs of each job, oldest first."""
    recent_df = runs.recent_runs(read_table(spark, data_dir, "sync_runs"))
    return recent_df.select(
        "run_id", "job", "position", "started_at", "duration", "status", "error"
    )


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's failure streaks with start time, failure count, last error and recovery time."""
    return runs.find_failure_streaks(read_table(spark, data_dir, "sync_runs"))


def run_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that follow a missed scheduled run or overlap an earlier run of the same job."""
    return runs.audit_schedule(read_table(spark, data_dir, "sync_runs"))


def request_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous `seq` ranges in the request log. Late-arriving requests may still fill the gaps."""
    seq_ranges = to_intervals(read_table(spark, data_dir, "api_requests").select("seq"))
    return seq_ranges.selectExpr(
        "low AS first_seq", "high AS last_seq", "high - low + 1 AS requests"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the listings table and each CRM table as a health check."""
    counts = {
        name: read_table(spark, data_dir, name).agg(F.count("*").alias("row_count"))
        for name in PRIMARY_KEYS
    }
    return union_with_source("table_name", counts)


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run history and return run and error counts per job and operating day."""
    warehouse = Warehouse.scratch(spark)
    start_run_health(
        warehouse, stream_table(spark, data_dir, "sync_runs")
    ).awaitTermination()
    return warehouse.table(RUN_HEALTH).read()


def stream_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return hourly metrics on volume, redeliveries, missing keys and late-arriving rows."""
    warehouse = Warehouse.scratch(spark)
    start_feed_arrivals(
        warehouse, stream_table(spark, data_dir, "feed_rows")
    ).awaitTermination()
    return warehouse.table(FEED_ARRIVALS).read()
