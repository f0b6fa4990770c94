from random import Random

import pytest

from hearthline.operators import intervals
from hearthline.operators.intervals import outside, to_intervals
from hearthline.operators.windows import as_of_join
from hearthline.sources.layout import TableLayout
from hearthline.sources.scratch import materialize
from hearthline.sources.warehouse import Warehouse
from tests.support import count_scanned_rows, values


def _consecutive_ranges(numbers: set[int]) -> list[tuple[int, int]]:
    return list(
        zip(
            *(sorted(n for n in numbers if n + step not in numbers) for step in (-1, 1))
        )
    )


@pytest.mark.parametrize("skipped", [2, 1_000], ids=["looked up", "filtered"])
def test_incremental_batches_merge_into_minimal_intervals(
    spark, large_table_plans, monkeypatch, skipped
):
    monkeypatch.setattr(intervals, "SKIPPED_INTERVALS", skipped)
    rng, seen, intervals_df = Random(1), set(), None
    for batch in (
        [*range(64, 192), -(2**63), 2**63 - 2],
        [2**63 - 1, -(2**63) + 1, 100],
    ):
        batch += [None, *rng.choices(range(-150, 250), k=400)]
        batch_df = spark.createDataFrame([(seq,) for seq in batch], "seq long")
        new_df = outside(batch_df, "seq", intervals_df) if seen else batch_df.dropna()
        assert values(new_df, "seq") == sorted(
            seq for seq in batch if seq is not None and seq not in seen
        )
        intervals_df, seen = materialize(
            to_intervals(new_df, intervals_df), "intervals"
        ), seen | set(batch) - {None}
        assert values(intervals_df, "low", "high") == _consecutive_ranges(seen)


def test_sorted_log_scan_skips_processed_intervals(spark, small_row_groups):
    log_table = Warehouse.scratch(spark).table("log", TableLayout(["seq"]))
    log_table.replace(spark.range(5_000).toDF("seq"))
    unprocessed_df = outside(
        log_table.read(),
        "seq",
        spark.createDataFrame([(0, 2_049), (2_051, 4_989)], "low long, high long"),
    )
    assert values(unprocessed_df, "seq") == [2_050, *range(4_990, 5_000)]
    assert count_scanned_rows(unprocessed_df, log_table) <= 200


def test_as_of_join_matches_brute_force_on_skewed_keys(spark, large_table_plans):
    rng = Random(2)
    keys = ["hot"] * 8 + ["cold", "other", None]
    rows = [(row_id, rng.choice(keys), rng.randrange(300)) for row_id in range(600)]
    event_times = range(20, 300, 2)
    events = [
        (rng.choice(keys[:-1]), time, rng.choice([None, time + rng.randrange(9)]))
        for time in event_times
    ]
    joined_df = as_of_join(
        spark.createDataFrame(rows, "id long, key string, time long"),
        spark.createDataFrame(events, "key string, time long, value long"),
        ["key"],
        "time",
    )
    assert values(joined_df, "id", "value") == [
        (
            row_id,
            max(
                (
                    value
                    for event_key, event_time, value in events
                    if event_key == key and event_time <= time and value
                ),
                default=None,
            ),
        )
        for row_id, key, time in rows
    ]
