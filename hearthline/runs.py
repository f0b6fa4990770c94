"""Statistics over the run history of scheduled jobs (the sync_runs table)."""

import math
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.times import EPOCH, MICROSECOND, period_start
from hearthline.operators.paging import validate_pagination, top_per_group
from hearthline.operators.windows import (
    add_rolling_aggregates,
    running_sums,
    add_lag_column,
)

SUCCESS, FAILED = "success", "failed"

# Error counts reset daily at this offset from midnight UTC.
DAILY_RESET_OFFSET = timedelta(hours=2)

MAX_RECENT_RUNS = 100

# Schedule interval by job name prefix, and how late a run may start before it counts as missed.
SCHEDULES = {"sync_": timedelta(hours=1), "cleanup_": timedelta(days=1)}
GRACE_PERIOD = timedelta(minutes=5)

_RUN_ORDER = ["started_at", "run_id"]


def operating_day_start(timestamp: Column) -> Column:
    """Return the latest daily reset at or before `timestamp`."""
    return period_start(timestamp, timedelta(days=1), DAILY_RESET_OFFSET)


def get_last_reset(as_of: datetime) -> datetime:
    """Return the latest daily reset at or before `as_of`, which must be timezone-aware."""
    return as_of - (as_of - EPOCH - DAILY_RESET_OFFSET) % timedelta(days=1)


def _when_status(status: str, column: str) -> Column:
    return F.when(F.col("status") == status, F.col(column))


def _last_status() -> Column:
    return F.max_by("status", F.struct(*_RUN_ORDER)).alias("last_status")


def run_stats(runs: DataFrame) -> DataFrame:
    """Return each job's run counts, latest outcomes and error count since the latest reset in the run history."""
    with_reset = runs.withColumn(
        "reset_at", runs.agg(operating_day_start(F.max("started_at"))).scalar()
    )
    return with_reset.groupBy("job").agg(
        F.count("*").alias("total_runs"),
        F.count(_when_status(SUCCESS, "run_id")).alias("successful_runs"),
        F.count(_when_status(FAILED, "run_id")).alias("failed_runs"),
        F.max(_when_status(SUCCESS, "started_at")).alias("last_success"),
        F.max(_when_status(FAILED, "started_at")).alias("last_failure"),
        _last_status(),
        F.count_if(_when_status(FAILED, "started_at") >= F.col("reset_at")).alias(
            "errors_since_reset"
        ),
    )


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Aggregate run count, error count, mean successful run duration and last status by job and operating day.

    Supports streaming DataFrames.
    """
    return runs.groupBy(
        "job", operating_day_start(F.col("started_at")).alias("day_start")
    ).agg(
        F.count("*").alias("runs"),
        F.count(_when_status(FAILED, "run_id")).alias("errors"),
        F.avg(_when_status(SUCCESS, "duration")).alias("mean_duration"),
        _last_status(),
    )


def rolling_run_duration(runs: DataFrame, window_size: int = 50) -> DataFrame:
    """For each successful run, return the count and mean duration of successes in the job's last `window_size` runs."""
    duration = _when_status(SUCCESS, "duration")
    rolling_stats = add_rolling_aggregates(
        runs,
        ["job"],
        _RUN_ORDER,
        window_size,
        successes=F.count(duration),
        average_duration=F.avg(duration),
    )
    return rolling_stats.filter(F.col("status") == SUCCESS).select(
        "run_id",
        "job",
        "started_at",
        F.col("successes").cast("int"),
        "average_duration",
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of failures between a job's successes. `recovered_at` is null for an ongoing streak."""
    success_flag = (F.col("status") == SUCCESS).cast("int")
    with_success_count = running_sums(runs, ["job"], _RUN_ORDER, successes=success_flag)
    failed_run = F.when(F.col("status") == FAILED, F.struct(*_RUN_ORDER))
    streaks = with_success_count.groupBy(
        "job", (F.col("successes") - success_flag).alias("successes_before")
    ).agg(
        F.min_by("run_id", failed_run).alias("first_run_id"),
        F.min(_when_status(FAILED, "started_at")).alias("failing_since"),
        F.count(failed_run).alias("failures"),
        F.max_by("error", failed_run).alias("last_error"),
        F.max(_when_status(SUCCESS, "started_at")).alias("recovered_at"),
    )
    return streaks.filter("failures > 0").drop("successes_before")


def recent_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` runs of each job, numbered from oldest to newest."""
    validate_pagination(limit, max_limit=MAX_RECENT_RUNS)
    latest_runs = top_per_group(
        runs, ["job"], [F.desc(column) for column in _RUN_ORDER], limit
    )
    return latest_runs.withColumn(
        "position", F.row_number().over(Window.partitionBy("job").orderBy(*_RUN_ORDER))
    )


def _find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return (run_id, still_running) for runs that start before an earlier run of the same job has ended.

    Uses a sweep line to avoid a self-join: each run increments a counter at its start and decrements it at its end.
    """
    start_micros = F.unix_micros("started_at")
    duration = F.col("duration")
    rounded_micros = F.round(F.least(duration * 1e6, F.lit(2.0**62))).cast("long")
    valid_micros = F.when((duration > 0) & (duration < math.inf), rounded_micros)
    duration_micros = F.zeroifnull(valid_micros)

    def build_event(event_time: Column, delta: int) -> Column:
        effective_delta = F.when(duration_micros > 0, delta).otherwise(0)
        return F.struct(
            event_time.alias("at"),
            F.lit(delta > 0).alias("starts"),
            effective_delta.alias("step"),
        )

    events = runs.select(
        "job",
        "run_id",
        F.inline(
            F.array(
                build_event(start_micros, 1),
                build_event(start_micros + duration_micros, -1),
            )
        ),
    )
    with_concurrency = running_sums(
        events, ["job"], ["at", "starts", "run_id"], running=F.col("step")
    )
    return with_concurrency.filter("starts AND running > step").selectExpr(
        "run_id", "running - step AS still_running"
    )


def audit_schedule(
    runs: DataFrame,
    schedules: Mapping[str, timedelta] = SCHEDULES,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return the runs that follow a missed run or overlap an earlier run of the same job.

    `missed_runs` counts the scheduled times since the previous start that were overdue by more than `grace_period`.
    It is 0 for jobs without a schedule. A negative or non-finite duration is treated as 0.
    """
    run_starts = runs.select(
        "run_id", "job", "started_at", F.struct(*_RUN_ORDER).alias("run")
    )
    with_previous = add_lag_column(run_starts, ["job"], _RUN_ORDER, "run", "previous")
    gap_micros = F.unix_micros("started_at") - F.unix_micros("previous.started_at")
    intervals = (
        F.when(F.col("job").startswith(prefix), interval // MICROSECOND)
        for prefix, interval in schedules.items()
    )
    missed_runs = F.call_function(
        "div",
        gap_micros - grace_period // MICROSECOND - 1,
        F.coalesce(*intervals, F.lit(None)).cast("long"),
    )
    audited = with_previous.join(_find_overlapping_runs(runs), "run_id", "left").select(
        "run_id",
        "job",
        "started_at",
        F.col("previous.run_id").alias("previous_run_id"),
        (gap_micros / 1e6).alias("gap_seconds"),
        F.greatest(missed_runs, F.lit(0)).alias("missed_runs"),
        F.zeroifnull("still_running").alias("still_running"),
    )
    return audited.filter("missed_runs > 0 OR still_running > 0")
