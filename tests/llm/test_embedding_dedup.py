import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthline.llm import embedding_dedup
from hearthline.llm.embedding_dedup import embedding_groups
from hearthline.llm.multi_index import MultiIndex, IndexConfig, fit_index
from tests.llm.corpora import sort_null_safe
from tests.support import values

RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def _make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(vectors.astype(np.float32)),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def _brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency, component_ids = (unit_vectors @ unit_vectors.T >= 0.93) & (
        labels[:, None] == labels
    ), np.arange(len(unit_vectors))
    while not np.array_equal(
        updated_ids := np.where(adjacency, component_ids, len(unit_vectors)).min(
            axis=1
        ),
        component_ids,
    ):
        component_ids = updated_ids
    return [
        (vec_id, degree - 1, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in enumerate(
            zip(adjacency.sum(axis=1), component_ids)
        )
    ]


def _sample_near_centers(
    rng: np.random.Generator, centers: np.ndarray, cosine_similarity: float
) -> np.ndarray:
    """Sample one vector near each center. Samples sharing a center have roughly the given cosine similarity."""
    unit_vectors = centers / np.linalg.norm(centers, axis=1, keepdims=True)
    return unit_vectors + rng.normal(size=unit_vectors.shape) * math.sqrt(
        (1 / cosine_similarity - 1) / unit_vectors.shape[1]
    )


def test_traversal_probes_exactly_the_cells_within_slack_in_distance_order():
    rng = np.random.default_rng(0)
    index = MultiIndex(
        rng.normal(size=(7, 2)) / 3, rng.normal(size=(5, 3)) / 3, slack=0.6
    )
    vectors = rng.normal(size=(200, 5))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for vector, cells in zip(vectors, index.cells(pa.array(list(vectors))).to_pylist()):
        distances = ((centroids - vector / np.linalg.norm(vector)) ** 2).sum(axis=1)
        assert cells == [
            cell
            for cell in distances.argsort()
            if distances[cell] <= distances.min() + 0.6
        ]


@pytest.mark.parametrize(
    "tuning",
    [IndexConfig(), IndexConfig(cell_vectors=1, sample_values=64_000)],
    ids=["coarse", "fine"],
)
def test_near_threshold_pairs_have_high_recall_and_no_false_positives(spark, tuning):
    rng = np.random.default_rng(1)
    vectors = _sample_near_centers(
        rng, rng.normal(size=(1_500, 64)).repeat(2, axis=0), 0.935
    )
    labels = np.arange(3_000) // 1_501
    expected = _brute_force_dedup(vectors, labels)
    actual = values(
        embedding_groups(
            _make_embeddings_df(spark, vectors, labels), within="label", tuning=tuning
        ),
        *RESULT_COLUMNS,
    )
    assert all(
        row in (expected_row, (expected_row[0], 0, expected_row[0], True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.95 * sum(row[1] for row in expected) > 1_000
    )


def test_fine_grained_index_probes_few_cells_and_reports_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(4_000, 64))
    vectors_df = _make_embeddings_df(spark, vectors, np.zeros(4_000, int)).toDF(
        "node", "vector", "group"
    )
    index = fit_index(vectors_df, 0.93, IndexConfig(cell_vectors=1))
    probe_counts = index.cells(pa.array(list(vectors))).value_lengths().to_numpy()
    assert index.recall >= 0.97 and probe_counts.mean() < 0.02 * len(index.first) * len(
        index.second
    )


def test_dense_cells_split_into_blocks_and_cores_without_missing_or_duplicate_links(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 60)
    # With this slack every vector probes every cell, so the result must be exact.
    monkeypatch.setattr(
        embedding_dedup,
        "fit_index",
        lambda *_: MultiIndex(np.eye(2, 8) / 2, np.eye(2, 8) / 2, 9.0),
    )
    rng = np.random.default_rng(3)
    dense_center = np.ones((1, 16))
    diffuse_center = rng.normal(size=(1, 16))
    samples = [
        _sample_near_centers(rng, dense_center.repeat(300, axis=0), 0.99),
        _sample_near_centers(rng, dense_center.repeat(80, axis=0), 0.88),
    ]
    samples += [
        _sample_near_centers(rng, diffuse_center.repeat(90, axis=0), 0.93),
        diffuse_center.repeat(70, axis=0),
        rng.normal(size=(100, 16)),
    ]
    vectors = rng.permutation(np.concatenate(samples))
    labels = (np.arange(len(vectors)) % 20 == 0).astype(int)
    result = embedding_groups(
        _make_embeddings_df(spark, vectors, labels), within="label"
    )
    assert values(result, *RESULT_COLUMNS) == _brute_force_dedup(vectors, labels)


def test_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    vectors = _sample_near_centers(np.random.default_rng(4), np.ones((2_000, 64)), 0.99)
    columns = {
        "width": F.lit(64),
        "cell": F.lit(0),
        "home": F.lit(True),
        "weight": F.lit(1),
    }
    dense_cell_df = (
        _make_embeddings_df(spark, vectors, np.zeros(2_000, int))
        .toDF("node", "vector", "group")
        .withColumns(columns)
    )
    comparison_blocks, core_links = embedding_dedup._split_dense_cells(
        dense_cell_df, 0.93
    )
    assert comparison_blocks.isEmpty() and set(values(core_links, "links", "root")) == {
        (1_999, 0)
    }


def test_probe_vectors_from_other_cells_are_not_replicated(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    vectors = np.random.default_rng(5).normal(size=(1_000, 64))
    columns = {
        "width": F.lit(64),
        "cell": F.lit(0),
        "home": F.col("node") < 20,
        "weight": F.lit(1),
    }
    dense_cell_df = (
        _make_embeddings_df(spark, vectors, np.zeros(1_000, int))
        .toDF("node", "vector", "group")
        .withColumns(columns)
    )
    comparison_blocks, _ = embedding_dedup._split_dense_cells(dense_cell_df, 0.93)
    assert values(comparison_blocks.filter("NOT home"), "node") == list(
        range(20, 1_000)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], "b"),
        (4, [1.0, 2.0, 0.0], "a"),
    ]
    rows += [
        (7, [1.0, 2.0], "a"),
        (7, [1.0, 2.0], "a"),
        (None, [1e300, 2e300], "a"),
        (9, [1e-310, 2e-310], "a"),
    ]
    rows += [(None, [-1.0, 0.0], "a"), (10, [3.0], "a"), (11, [0.5], "a")]
    rows += [(12, [1.0] * 50_000, "a"), (13, [2.0] * 50_000, "a")]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    conflicting_df = embeddings_df.withColumns(
        {name: F.lit(name) for name in "id key group vector node kept a.b".split()}
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 114), 1, 2, 3, 4, None)
    ]
    expected += [(vec_id, 3, 7, vec_id == 7) for vec_id in (7, 7, None, 9)]
    expected += [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        (13, 1, 12, False),
    ]
    assert sort_null_safe(
        values(embedding_groups(conflicting_df, within="label"), *RESULT_COLUMNS)
    ) == sort_null_safe(expected)
    assert embedding_groups(embeddings_df.limit(0)).collect() == []
