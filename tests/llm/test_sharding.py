from collections import Counter
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64_intdigest

from hearthline.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


def _assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_permutations_are_approximately_uniform():
    counts = Counter(
        tuple(fisher_yates_permutation(4, seed)) for seed in range(-2_400, 2_400)
    )
    assert counts.keys() == set(permutations(range(4)))
    assert 150 < min(counts.values()) and max(counts.values()) < 250


def test_shards_are_balanced_shuffled_and_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, [f"text {i}" for i in range(1_003)])
    rows = collect_rows(
        write_shards(docs, str(tmp_path / "shards"), 5, bucket_bytes=2_000).orderBy(
            "shard", "slot"
        )
    )
    _assert_balanced_and_contiguous(rows, 5)
    ids = [row["doc_id"] for row in rows]
    assert sorted(ids) == list(range(1_003)) and all(
        row["text"] == f"text {row['doc_id']}" for row in rows
    )
    assert abs(np.corrcoef(ids, range(1_003))[0, 1]) < 0.12
    assert 0.45 < np.mean(np.diff(ids) > 0) < 0.55
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, str(tmp_path / "shards"), 5)


def _reference_shuffle_order(texts: list[str], seed: int, buckets: int) -> list[int]:
    """Run the two-pass shuffle in plain Python and return the shuffled document IDs (indices into `texts`)."""

    def spark_hash(*fields: bytes) -> int:
        return (
            reduce(lambda state, field: xxh64_intdigest(field, state), fields, 42)
            + 2**63
        ) % 2**64 - 2**63

    def pack_int(value: int, size: int = 8) -> bytes:
        return value.to_bytes(size, "little", signed=True)

    def split_mix(state: int) -> int:
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> shift) * multiplier % 2**64
        return state

    rows_by_bucket = [[] for _ in range(buckets)]
    for doc_id, text in enumerate(texts):
        fields = pack_int(doc_id), text.encode(), bytes(4), bytes(4)
        hashes = [
            spark_hash(pack_int(2 * seed + seed_offset, 4), *fields)
            for seed_offset in (0, 1)
        ]
        rows_by_bucket[spark_hash(*map(pack_int, [*hashes, 0])) % buckets].append(
            (hashes, doc_id)
        )
    for bucket, rows in enumerate(rows_by_bucket):
        rows.sort()
        for size in range(len(rows), 1, -1):
            swap_index = (
                split_mix(
                    (
                        spark_hash(pack_int(seed, 4), pack_int(bucket))
                        + size * 0x9E3779B97F4A7C15
                    )
                    % 2**64
                )
                % size
            )
            rows[size - 1], rows[swap_index] = rows[swap_index], rows[size - 1]
    return [doc_id for rows in rows_by_bucket for _, doc_id in rows]


def test_shuffle_order_matches_reference(spark):
    texts = [f"text {i}" for i in range(500)]
    assignments = values(
        shuffle_into_shards(documents(spark, texts), 3, seed=5),
        "shard",
        "slot",
        "doc_id",
    )
    assert [doc_id for _, _, doc_id in assignments] == _reference_shuffle_order(
        texts, seed=5, buckets=24
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [str(i) for i in range(200)])
    runs = [(docs, 1), (docs.orderBy("text").coalesce(1), 1), (docs, 2)]
    baseline, repartitioned, reseeded = (
        values(shuffle_into_shards(df, 2, seed), "doc_id", "shard", "slot")
        for df, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_heavily_duplicated_row_is_distributed_across_shards(spark, large_table_plans):
    docs = documents(
        spark, [(0, "same")] * 1_500 + [(doc_id, "other") for doc_id in range(1, 3_001)]
    )
    rows = collect_rows(shuffle_into_shards(docs, 3))
    _assert_balanced_and_contiguous(rows, 3)
    duplicates_per_shard = Counter(row["shard"] for row in rows if row["doc_id"] == 0)
    assert (
        sum(duplicates_per_shard.values()) == 1_500
        and min(duplicates_per_shard.values()) > 420
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    sharded = collect_rows(shuffle_into_shards(docs, 20))
    _assert_balanced_and_contiguous(sharded, 20)
    assert sort_null_safe(
        [sorted((row | {"shard": "shard", "slot": "slot"}).items()) for row in sharded]
    ) == sort_null_safe([sorted(row.items()) for row in collect_rows(docs)])


def test_empty_table_produces_empty_shards(spark, tmp_path):
    result_df = write_shards(documents(spark, []), str(tmp_path / "shards"), 4)
    assert (
        result_df.columns == ["doc_id", "text", "shard", "slot"] and result_df.isEmpty()
    )
