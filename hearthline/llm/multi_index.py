"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012), tuned to a target recall.

Each half of a vector is quantized with its own codebook, and the codeword pairs form a grid of cells. Each vector is
assigned to its nearest cell. A neighbor search uses the multi-sequence algorithm to visit cells in order of distance,
stopping once the distance exceeds that of the assigned cell by more than the *slack*. A vector far from any cell
boundary therefore visits only its own cell. The slack is set to the smallest value that reaches the target recall
when measured against brute-force search.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.frames import to_list_array

KMEANS_ITERATIONS = 10
MIN_CODEWORDS = 8

# Step size and step count for tuning the slack. The range covers any squared distance from a unit vector to a cell.
SLACK_STEP = 0.002
SLACK_STEPS = 3_000

# Approximate size limit for a distance or cosine similarity matrix.
MAX_MATRIX_ENTRIES = 1_000_000


class IndexConfig(NamedTuple):
    """Parameters for fitting an index. Every vector is indexed regardless of the sample limits."""

    recall: float = (
        0.97  # Target recall of similar pairs, including those right at the similarity threshold.
    )
    cell_vectors: int = (
        1_024  # Target vectors per cell for the largest group. Determines the grid size.
    )
    sample_values: int = (
        2**21
    )  # Maximum total components across the vectors sampled to fit the codebooks.
    probes: int = (
        256  # Number of sampled vectors compared against all vectors to measure recall.
    )
    seed: int = 0


def normalize_rows(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision. Components beyond `dim` wrap around."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1][row_indices]
    )
    values /= np.sqrt(np.add.reduceat(values**2, offsets))[row_indices]
    if (lengths != dim).any():
        flat_indices = (
            row_indices * dim + (np.arange(len(values)) - offsets[row_indices]) % dim
        )
        values = np.bincount(flat_indices, values, len(lengths) * dim)
    return values.reshape(-1, dim)


def row_blocks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Return row slices that limit each block of a matrix to roughly MAX_MATRIX_ENTRIES entries."""
    block_size = MAX_MATRIX_ENTRIES // (num_cols + 1) + 1
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def _distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm because it is constant across codewords."""
    return (codewords**2).sum(axis=1) - 2 * points @ codewords.T


def _fit_codebook(
    points: np.ndarray, max_codewords: int, min_separation: float
) -> np.ndarray:
    """Fit up to `max_codewords` codewords with k-means.

    Farthest-point initialization keeps the squared distance between initial codewords above `min_separation`, so a
    cluster of near-duplicates gets a single codeword instead of being split across several.
    """
    seed_indices = [0]
    min_distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(seed_indices) < max_codewords and min_distances.max() > min_separation:
        seed_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
    codewords = points[seed_indices]
    for _ in range(KMEANS_ITERATIONS):
        blocks = row_blocks(len(points), len(codewords))
        assignments = np.concatenate(
            [_distances(points[block], codewords).argmin(axis=1) for block in blocks]
        )
        # Include each codeword in its own cluster mean, so an empty cluster leaves it unchanged.
        np.add.at(codewords, assignments, points)
        codewords /= np.bincount(assignments, minlength=len(codewords))[:, None] + 1
    return codewords


class MultiIndex(NamedTuple):
    """A fitted index: one codebook per vector half, the traversal slack, and the recall measured at that slack."""

    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0
    recall: float = 0.0

    @property
    def width(self) -> int:
        """The dimension of the vectors that the index was fitted on."""
        return self.first.shape[1] + self.second.shape[1]

    def excesses(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return each vector's squared distance to every codeword minus that to its nearest one."""
        half_distances = map(
            _distances,
            np.hsplit(unit_vectors, [self.first.shape[1]]),
            (self.first, self.second),
        )
        return [
            distances - distances.min(axis=1, keepdims=True)
            for distances in half_distances
        ]

    def _traverse(self, unit_vectors: np.ndarray) -> pa.Array:
        excesses = self.excesses(unit_vectors)
        row_order, col_order = (excess.argsort(axis=1) for excess in excesses)
        row_costs, col_costs = (
            np.take_along_axis(excess, order, axis=1)
            for excess, order in zip(excesses, (row_order, col_order))
        )
        col_costs = np.column_stack([col_costs, np.full(len(unit_vectors), np.inf)])
        # The frontier is the multi-sequence algorithm's priority queue: the next unvisited column of each row reached.
        frontier = np.zeros(row_costs.shape, np.int32)
        active = np.arange(len(unit_vectors))
        visits = []
        while len(active):
            reached_rows = slice(len(visits) + 1)
            costs = (
                row_costs[active, reached_rows]
                + col_costs[active[:, None], frontier[active, reached_rows]]
            )
            within_slack = costs.min(axis=1) <= self.slack
            active = active[within_slack]
            row = costs.argmin(axis=1)[within_slack]
            visits.append(
                (
                    active,
                    row_order[active, row] * len(self.second)
                    + col_order[active, frontier[active, row]],
                )
            )
            frontier[active, row] += 1
        vector_indices, cells = map(np.concatenate, zip(*visits))
        return to_list_array(
            cells[vector_indices.argsort(kind="stable")], np.bincount(vector_indices)
        )

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the cells to search for each vector in order of distance, starting with its assigned cell."""
        blocks = row_blocks(
            len(vectors), len(self.first) + len(self.second) + self.width
        )
        return pa.concat_arrays(
            [
                self._traverse(normalize_rows(vectors[block], self.width))
                for block in blocks
            ]
        )

    def steps_to_reach(
        self,
        query_excesses: list[np.ndarray],
        query_idx: np.ndarray,
        targets: np.ndarray,
        target_idx: np.ndarray,
    ) -> np.ndarray:
        """For each (query_idx, target_idx) pair, return the slack steps the query needs to reach the target's cell."""
        required_slack = sum(
            query[query_idx, target.argmin(axis=1)[target_idx]]
            for query, target in zip(query_excesses, self.excesses(targets))
        )
        return np.minimum(np.ceil(required_slack / SLACK_STEP), SLACK_STEPS - 1).astype(
            np.int64
        )


def _recall_at_threshold(
    index: MultiIndex, unit_vectors: np.ndarray, min_cosine: float, seed: int
) -> np.ndarray:
    """Return recall per slack step for synthetic neighbors placed exactly at the threshold in random directions."""
    orthogonal = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    neighbors = min_cosine * unit_vectors + math.sqrt(1 - min_cosine**2) * orthogonal
    hits = np.zeros(SLACK_STEPS)
    for block in row_blocks(len(unit_vectors), len(index.first) + len(index.second)):
        indices = np.arange(len(unit_vectors[block]))
        np.add.at(
            hits,
            index.steps_to_reach(
                index.excesses(unit_vectors[block]), indices, neighbors[block], indices
            ),
            1,
        )
    return hits.cumsum() / len(unit_vectors)


def _recall_of_links(
    index: MultiIndex, probes: pa.Table, points: DataFrame, min_cosine: float
) -> np.ndarray:
    """Return mean recall per slack step for the probes' true neighbors, found in one brute-force scan of `points`."""
    nodes = probes["node"].to_numpy()
    groups = probes["group"].to_numpy()
    queries = normalize_rows(probes["vector"].combine_chunks(), index.width)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_excesses = index.excesses(queries)
        counts = np.zeros(len(queries) * SLACK_STEPS, np.int64)
        for chunk in (
            batch[block]
            for batch in batches
            for block in row_blocks(len(batch), len(queries) + index.width)
        ):
            targets = normalize_rows(chunk["vector"], index.width)
            comparable = (groups[:, None] == chunk["group"].to_numpy()) & (
                nodes[:, None] != chunk["node"].to_numpy()
            )
            query_idx, target_idx = np.nonzero(
                comparable & (queries @ targets.T >= min_cosine)
            )
            matched_idx, target_idx = np.unique(target_idx, return_inverse=True)
            np.add.at(
                counts,
                query_idx * SLACK_STEPS
                + index.steps_to_reach(
                    query_excesses, query_idx, targets[matched_idx], target_idx
                ),
                1,
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "links": counts[counts > 0]}
        )

    totals = (
        points.mapInArrow(count_links, "place long, links long")
        .groupBy("place")
        .sum("links")
        .toArrow()
    )
    link_counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(queries) * SLACK_STEPS
    )
    hits = link_counts.reshape(-1, SLACK_STEPS).cumsum(axis=1)
    hits = hits[hits[:, -1] > 0]
    return (hits / hits[:, -1:]).mean(axis=0) if len(hits) else np.ones(SLACK_STEPS)


def fit_index(
    points: DataFrame, min_cosine: float, config: IndexConfig = IndexConfig()
) -> MultiIndex:
    """Fit an index on distinct (node, group, vector) rows to find same-group pairs with similarity >= `min_cosine`.

    The slack must meet the target recall for both the probes' true neighbors and synthetic neighbors at the
    threshold. The synthetic neighbors cover pairs that are too rare to appear in the probe sample.
    """
    group_sizes_df = points.groupBy("group", F.size("vector").alias("width")).count()
    max_group_size, dim = (
        group_sizes_df.agg(F.max(F.struct("count", "width")).alias("largest"))
        .select("largest.*")
        .first()
    )
    if not max_group_size:
        return MultiIndex(np.zeros((1, 0)), np.zeros((1, 1)), recall=1.0)
    same_dim_df = points.filter(F.size("vector") == dim).select(
        "node", F.xxhash64("group").alias("group"), "vector"
    )
    sample_size = max(config.sample_values // dim, 1)
    sample_key = F.pmod(F.xxhash64(F.lit(config.seed), "vector"), F.lit(2**40))
    # Prefilter so that each task sends only its share of the sample.
    prefiltered_df = same_dim_df.filter(
        sample_key < 2**40 * min(1.0, (2 * sample_size + 100) / same_dim_df.count())
    )
    sample = prefiltered_df.orderBy(sample_key, "group").limit(sample_size).toArrow()
    unit_vectors = normalize_rows(sample["vector"].combine_chunks(), dim)

    max_codewords = max(
        MIN_CODEWORDS, math.ceil(math.sqrt(max_group_size / config.cell_vectors))
    )
    index = MultiIndex(
        *(
            _fit_codebook(half, max_codewords, 1 - min_cosine)
            for half in np.hsplit(unit_vectors, [dim // 2])
        )
    )
    recalls = np.minimum(
        _recall_at_threshold(index, unit_vectors, min_cosine, config.seed),
        _recall_of_links(index, sample[: config.probes], same_dim_df, min_cosine),
    )
    steps = min(np.searchsorted(recalls, config.recall), SLACK_STEPS - 1)
    return index._replace(slack=float(steps * SLACK_STEP), recall=float(recalls[steps]))
