"""Connected components: cluster rows that are transitively linked by shared values.

Uses graph contraction, following Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into the lowest-hash connected node found by any task. This shrinks any graph by a
constant factor, so the iteration count is logarithmic in the longest path. Fully contracted components are dropped.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.joins import salted_join
from hearthline.sources.scratch import materialize

# Maximum number of Arrow batches of edges that a task processes at a time, to bound memory usage.
BATCHES_AT_ONCE = 200

# Tasks with more edges contract longer paths, so the graph is coalesced into fewer partitions as it shrinks.
MIN_EDGES_PER_TASK = 50_000


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabeled nodes unchanged."""
    lookup = labels.toDF(column, "_label")
    joined = salted_join(rows, lookup, [column], spread_by=F.struct(*rows.columns))
    return joined.withColumn(column, F.coalesce("_label", column)).select(*rows.columns)


def min_connected_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest connected node for each node from 0 to `num_nodes - 1`. `edges` has shape (2, num_edges)."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, label) for every node with an edge, where the label is the node to merge into."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # Distinct 64-bit integers have distinct hashes, so nodes can be indexed in hash order.
            hashes, first_indices, endpoints = np.unique(
                np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            root = min_connected_nodes(endpoints.reshape(2, -1), len(hashes))
            yield pa.record_batch(
                [nodes, nodes[root], hashes[root]], ["node", "label", "hash"]
            )

    hashed = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        ),
    )
    candidates = hashed.mapInArrow(
        find_local_components, "node long, label long, hash long"
    )
    return candidates.groupBy("node").agg(F.min_by("label", "hash").alias("label"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Return (node, label) for each node in the edges (a, b). Nodes share a label if and only if they are connected."""
    edges = materialize(edges, "edges")
    label_history = []
    while (num_edges := edges.count()) or not label_history:
        coalesced = edges.coalesce(num_edges // MIN_EDGES_PER_TASK + 1)
        label_history.append(
            materialize(_merge_targets(coalesced, seed=len(label_history)), "labels")
        )
        contracted = _relabel(
            _relabel(edges, "a", label_history[-1]), "b", label_history[-1]
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "edges",
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = _relabel(previous_labels, "label", labels)
    return labels


def with_clusters(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Replace the `tokens` array with `cluster_id`, the minimum `id` among rows connected through shared tokens.

    `aggregates` are computed per cluster and added as columns. Null tokens are ignored. Rows that share a token
    are linked to one representative instead of pairwise, so the edge count stays linear even for frequent tokens.
    """
    rows = materialize(rows, "tokens")
    row_tokens = rows.select(
        F.col("id").alias("a"), F.explode("tokens").alias("token")
    ).filter(F.isnotnull("token"))
    shared_tokens = (
        row_tokens.groupBy("token")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = (
        salted_join(row_tokens, shared_tokens, ["token"], spread_by="a", how="inner")
        .filter("a != b")
        .select("a", "b")
    )

    labeled = rows.drop("tokens").join(
        component_labels(edges).toDF("id", "label"), "id", "left"
    )
    members = materialize(
        labeled.withColumn("label", F.coalesce("label", "id")), "members"
    )
    aggregates = {"cluster_id": F.min("id"), **aggregates}
    clusters = members.groupBy("label").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(members, clusters, ["label"], spread_by="id").drop("label")
