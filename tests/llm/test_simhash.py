from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.llm import simhash
from hearthline.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    near_duplicate_groups,
    plan_segments,
)
from hearthline.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    count_shuffled_rows,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


def _brute_force_components(
    fingerprints: list[int], distance: int
) -> set[frozenset[int]]:
    """Find connected components by checking the Hamming distance between all pairs."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= distance
            }
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def _spark_components(
    spark, fingerprints: list[int], distance: int, segments=None
) -> set[frozenset[int]]:
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    labels = dict(
        values(fingerprint_groups(df, distance, segments), "fingerprint", "label")
    )
    components = {}
    for fingerprint in fingerprints:
        components.setdefault(labels.get(fingerprint, fingerprint), set()).add(
            fingerprint
        )
    return set(map(frozenset, components.values()))


def _to_signed_int64(fingerprints: list[int]) -> list[int]:
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_simhash_is_bitwise_majority_of_spark_shingle_hashes(spark):
    shingles = {
        "The É\tb\n c  THE É b c": [
            "the É b c",
            "É b c the",
            "b c the É",
            "c the É b",
            "the É b c",
        ],
        "a tie of five words": ["a tie of five", "tie of five words"],
        " Two\x0cwords here ": ["two words here"],
        " ": [],
    }
    df = spark.createDataFrame(
        list(shingles.items()), "text string, shingles array<string>"
    )
    hashes_col = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    for fingerprint, hashes in df.select(
        simhash.simhash(F.col("text")), hashes_col
    ).collect():
        bits = [
            2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(bit << pos for pos, bit in enumerate(bits))


@pytest.mark.parametrize("distance", range(11))
@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**12])
def test_segments_cover_all_bits_and_satisfy_pigeonhole_bound(fingerprints, distance):
    segments = plan_segments(fingerprints, distance)
    assert sum(segment.mask() for segment in segments) == 2**64 - 1
    assert sum(segment.radius + 1 for segment in segments) == distance + 1


@pytest.mark.parametrize(
    ("distance", "planned_for"), [(4, 10**3), (4, 10**10), (7, 10**3), (0, 10**3)]
)
def test_components_match_brute_force(spark, distance, planned_for):
    rng, fingerprints = Random(distance), []
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, distance, distance + 1])
                )
            )
            fingerprints.append(fingerprint)
    signed = _to_signed_int64(fingerprints)
    assert _spark_components(
        spark, signed, distance, plan_segments(planned_for, distance)
    ) == _brute_force_components(signed, distance)


def test_skewed_buckets_are_split_into_blocks_without_losing_edges(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 40)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 3_000)
    rng = Random(3)
    skewed_fingerprints = _to_signed_int64(
        [2**63 + rng.getrandbits(23) for _ in range(700)]
    )
    expected = _brute_force_components(skewed_fingerprints, 4)
    assert 100 < len(expected) < 600
    assert _spark_components(spark, skewed_fingerprints, 4) == expected


def test_exact_and_near_duplicates_use_min_doc_id_as_component_id(spark):
    rng = Random(4)
    text = generate_random_text(rng, 2_000)
    rows = [
        (5, text),
        (3, text + " more"),
        (9, text),
        (1, generate_random_text(rng, 2_000)),
    ]
    assert values(
        near_duplicate_groups(documents(spark, rows)), "doc_id", "component_id"
    ) == [(1, 1), (3, 3), (5, 3), (9, 3)]


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    blanks = [(1, 1), (2, 1), (3, 1), (None, 1)]
    duplicates = [(8, 8), (8, 8), (9, 8)]
    singletons = [(doc_id, doc_id) for doc_id in (4, 5, None, 6, 6, -7)]
    assert sort_null_safe(
        values(near_duplicate_groups(docs), "doc_id", "component_id")
    ) == sort_null_safe(blanks + duplicates + singletons)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_null_safe(
        [(row["doc_id"], row["text"], row["key"]) for row in collect_rows(deduped_df)]
    ) == sort_null_safe([(*rows[i], "key") for i in (0, 3, 4, 6, 7, 8, 9, 10)])


def test_shuffles_only_duplicate_candidates_even_without_broadcasts(
    spark, large_table_plans
):
    rng = Random(5)
    rows = [(doc_id, generate_random_text(rng, 40)) for doc_id in range(2_000)]
    rows += [rows[0], (2_000, rows[1][1]), *[(2_001, rows[2][1])] * 1_000]
    deduped_df = drop_near_duplicates(materialize(documents(spark, rows), "docs"))
    assert sorted(map(tuple, deduped_df.collect())) == rows[:2_000]
    assert count_shuffled_rows(deduped_df) < 20


def test_removes_duplicate_rows_of_retained_and_dropped_documents(
    spark, large_table_plans
):
    rng = Random(6)
    text_a = generate_random_text(rng, 50)
    text_b = generate_random_text(rng, 50)
    rows = [
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (2, text_b),
        (2, text_b),
        (3, text_b),
    ]
    assert values(drop_near_duplicates(documents(spark, rows)), "doc_id", "text") == [
        (1, text_a),
        (2, text_b),
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
