"""DuckDB SQL equivalents of the monitoring queries."""

from hearthline.schemas import PRIMARY_KEYS

_DAY_START = "(date_trunc('day', started_at AT TIME ZONE 'UTC' - INTERVAL 2 HOUR) + INTERVAL 2 HOUR) AT TIME ZONE 'UTC'"

RUN_STATS = f"""
SELECT job, count(*) AS total_runs, count(*) FILTER (status = 'success') AS successful_runs,
    count(*) FILTER (status = 'failed') AS failed_runs,
    max(started_at) FILTER (status = 'success') AS last_success,
    max(started_at) FILTER (status = 'failed') AS last_failure,
    last(status ORDER BY started_at, run_id) AS last_status,
    count(*) FILTER (status = 'failed' AND started_at >= (SELECT max({_DAY_START}) FROM sync_runs))
        AS errors_since_reset
FROM sync_runs GROUP BY job
"""

ROLLING_RUN_DURATION = """
SELECT run_id, job, started_at, (count(*) FILTER (status = 'success') OVER history)::INT AS successes,
    avg(duration) FILTER (status = 'success') OVER history AS average_duration
FROM sync_runs WINDOW history AS (PARTITION BY job ORDER BY started_at, run_id ROWS 49 PRECEDING)
QUALIFY status = 'success'
"""

RECENT_RUNS = """
SELECT run_id, job, (row_number() OVER (PARTITION BY job ORDER BY started_at, run_id))::INT AS position,
    started_at, duration, status, error
FROM (FROM sync_runs QUALIFY row_number() OVER (PARTITION BY job ORDER BY started_at DESC, run_id DESC) <= 10)
"""

RUN_FAILURE_STREAKS = """
WITH followed AS (
    SELECT *, min((started_at, run_id)) FILTER (status = 'success') OVER later AS recovery FROM sync_runs
    WINDOW later AS (PARTITION BY job ORDER BY started_at, run_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT job, first(run_id ORDER BY started_at, run_id) AS first_run_id, min(started_at) AS failing_since,
    count(*) AS failures, last(error ORDER BY started_at, run_id) AS last_error, recovery[1] AS recovered_at
FROM followed WHERE status = 'failed' GROUP BY job, recovery
"""

RUN_SCHEDULE_AUDIT = """
WITH timed AS (
    SELECT run_id, job, started_at, epoch_us(started_at) AS starts, lag(run_id) OVER history AS previous_run_id,
        starts - lag(epoch_us(started_at)) OVER history AS gap,
        starts + if(isfinite(duration) AND duration > 0, round(least(duration, 1e12) * 1e6), 0)::BIGINT AS ends,
        CASE WHEN starts_with(job, 'sync_') THEN 3600 WHEN starts_with(job, 'cleanup_') THEN 86400 END::BIGINT AS every
    FROM sync_runs WINDOW history AS (PARTITION BY job ORDER BY started_at, run_id))
FROM (
    SELECT run_id, job, started_at, previous_run_id, gap / 1e6 AS gap_seconds,
        coalesce(len([k FOR k IN range(1, gap // (every * 1000000) + 2) IF (k * every + 300) * 1000000 < gap]), 0)
            AS missed_runs,
        (SELECT count(*) FROM timed e
         WHERE e.job = t.job AND (e.starts, e.run_id) < (t.starts, t.run_id) AND e.ends > t.starts) AS still_running
    FROM timed t)
WHERE missed_runs > 0 OR still_running > 0
"""

REQUEST_LOG_COVERAGE = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS requests
FROM (SELECT seq, seq - row_number() OVER (ORDER BY seq) AS stretch FROM api_requests) GROUP BY stretch
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in PRIMARY_KEYS
)

STREAM_RUN_HEALTH = f"""
SELECT job, {_DAY_START} AS day_start, count(*) AS runs, count(*) FILTER (status = 'failed') AS errors,
    avg(duration) FILTER (status = 'success') AS mean_duration, last(status ORDER BY started_at, run_id) AS last_status
FROM sync_runs GROUP BY job, day_start
"""

STREAM_FEED_ARRIVALS = """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, count(*) AS deliveries,
    count(DISTINCT row_id) AS distinct_rows, count(DISTINCT row_id) FILTER (coalesce(list_no, '') = '') AS keyless,
    count(DISTINCT row_id) FILTER (received_at > snapshot_at + INTERVAL 1 HOUR) AS late,
    floor(max(epoch_us(received_at) - epoch_us(snapshot_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM feed_rows GROUP BY window_start
"""
