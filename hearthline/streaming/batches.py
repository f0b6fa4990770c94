"""Shared helpers for starting streaming queries and writing micro-batches exactly once.

No stream uses a watermark. Streams that need history append their input to a Parquet *journal*, from which each batch
reads only what it needs to handle late-arriving rows.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthline.operators.rows import upsert_by_key
from hearthline.sources.scratch import temporary_scratch
from hearthline.sources.warehouse import Table, Warehouse

# A journal is compacted once it exceeds this many active commit directories.
JOURNAL_FOLDERS = 1_000


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, str], None],
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its label to `apply_batch`.

    The query triggers every `interval`. Without an interval, it processes all available input and stops.

    On restart, Spark replays the unfinished batch with the same label, and tables skip writes already committed.
    The query is named after its checkpoint path, so Spark refuses to start it while another run is active.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            apply_batch(batch, f"{name}-{batch_id}")

    checkpoint = warehouse.checkpoint(name)
    trigger = (
        {"processingTime": f"{interval.total_seconds():f} seconds"}
        if interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(checkpoint)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )


def upsert(table: Table, keys: DataFrame, updates: DataFrame, label: str) -> None:
    """Upsert `updates` into the table, replacing all rows that match `keys`."""
    table.replace(
        upsert_by_key(table.read(), keys, updates) if table.exists() else updates, label
    )


def compact_journal_if_needed(journal: Table) -> None:
    """Compact the journal if it has too many active commits. Call this once a batch has finished using it."""
    journal.compact(beyond=JOURNAL_FOLDERS)
