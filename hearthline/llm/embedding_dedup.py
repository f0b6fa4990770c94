"""Detect near-duplicate embeddings: find candidates with an inverted multi-index, then verify exact cosine similarity.

Two vectors are compared in the lower-numbered of their home cells, provided the other vector probes it. Each pair is
therefore verified at most once, and links are counted locally. Tasks emit counts and spanning forests, never pairs.

Skew is handled in three ways. Exact duplicates are collapsed into one weighted vector. Dense cells are split into
blocks, and block pairs are distributed across the cluster. Finally, vectors within half the threshold angle of a dense
cell's centroid (its *core*) are all linked by the triangle inequality, so they are counted without being compared.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from hearthline.functions.text import null_as_false
from hearthline.llm.frames import digest, apply_arrow_udf, to_list_array
from hearthline.llm.multi_index import (
    MultiIndex,
    IndexConfig,
    fit_index,
    row_blocks,
    normalize_rows,
)
from hearthline.operators.components import component_labels, min_connected_nodes
from hearthline.operators.joins import salted_join
from hearthline.sources.scratch import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

# Cells with more entries than this are split into blocks of roughly this size.
BLOCK_VECTORS = 4_096

# Safety margin on the core boundary, so that rounding errors cannot link a pair below the threshold.
CORE_MARGIN = 1e-9

_CELL = ["group", "width", "cell"]


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and nonzero, and that all its components are finite numbers."""
    max_value = F.array_max(vector)
    min_value = F.array_min(vector)
    is_finite = (
        (max_value < math.inf)
        & (min_value > -math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )
    return null_as_false(is_finite & ((max_value > 0) | (min_value < 0)))


def _assign_cells(points: DataFrame) -> DataFrame:
    """Explode each point into one row for its `home` cell and one for each lower-numbered cell it probes."""
    home_cell = F.col("cells")[0]
    entries = points.withColumn("cell", F.explode("cells")).filter(
        F.col("cell") <= home_cell
    )
    return entries.select(
        *_CELL, (F.col("cell") == home_cell).alias("home"), "node", "weight", "vector"
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    """Scale vectors to unit length. Their dimensions may differ."""
    dims = vectors.value_lengths().to_numpy()
    values = np.zeros(dims.sum())
    for dim in np.unique(dims):
        values[np.repeat(dims == dim, dims)] = normalize_rows(
            vectors.filter(dims == dim), dim
        ).ravel()
    return to_list_array(values, dims)


def _with_core_flag(dense_entries: DataFrame, cosine: float) -> DataFrame:
    """Add a `core` flag for entries within half the threshold angle of the centroid of their cell's home entries."""
    normalized = dense_entries.withColumn(
        "unit", apply_arrow_udf(_normalize_vectors, F.col("vector"), "array<double>")
    )
    components = normalized.filter("home").select(*_CELL, F.posexplode("unit"))
    sums = components.groupBy(*_CELL, "pos").agg(F.sum("col").alias("total"))
    centroids = sums.groupBy(*_CELL).agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("center"),
        F.sqrt(F.sum(F.col("total") ** 2)).alias("norm"),
    )
    dot = F.aggregate(
        F.zip_with("unit", "center", lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    in_core = dot > F.col("norm") * (math.sqrt((1 + cosine) / 2) + CORE_MARGIN)
    with_centroids = salted_join(
        normalized,
        materialize(centroids, "centers"),
        _CELL,
        "node",
        keys_like=dense_entries,
    )
    return with_centroids.select(
        *dense_entries.columns, null_as_false(in_core).alias("core")
    )


def _split_dense_cells(
    dense_entries: DataFrame, cosine: float
) -> tuple[DataFrame, DataFrame]:
    """Split dense cells into blocks. Return the entries of each block pair (low, high) and the links within cores.

    Each block holds one kind of entry, encoded as bit flags in its id: 1 for core entries and 2 for probes from other
    cells. Two blocks are paired unless they share a flag, so however many probes a cell receives, each is replicated
    only once per block of home entries.
    """
    is_core = F.col("core")
    is_home = F.col("home")
    weight = F.col("weight")
    kind = is_core.cast("int") + 2 * (~is_home).cast("int")
    classified = materialize(
        _with_core_flag(dense_entries, cosine).withColumn("kind", kind), "crowds"
    )
    cell_stats = classified.groupBy(*_CELL).agg(
        F.array(
            *(
                F.ceil(F.count_if(F.col("kind") == kind_id) / BLOCK_VECTORS)
                for kind_id in range(4)
            )
        ).alias("blocks"),
        F.sum(F.when(is_core, weight)).alias("core_weight"),
        F.sum(F.when(is_core & is_home, weight)).alias("resident_weight"),
        F.min(F.when(is_core & is_home, F.col("node"))).alias("root"),
    )
    with_stats = salted_join(
        classified, materialize(cell_stats, "census"), _CELL, "node"
    )
    link_count = F.when(is_home, F.col("core_weight") - weight).otherwise(
        F.col("resident_weight")
    )
    core_links = with_stats.filter(is_core & F.isnotnull("root")).select(
        "node", link_count.alias("links"), "root"
    )

    block = F.expr("4 * pmod(xxhash64(node), blocks[kind]) + kind")
    partner_blocks = F.expr(
        "filter(sequence(0, 4 * array_max(blocks) - 1), n -> n & kind = 0 AND n div 4 < blocks[n % 4])"
    )
    paired = with_stats.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    pair_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return paired.select(*dense_entries.columns, "block", *pair_key), core_links


def _verify_block_pair(block_pair: pa.Table, cosine: float) -> pa.Table:
    """Compare two blocks, or a block with itself, and return (node, links, root) for each linked entry."""
    entries = block_pair.sort_by([("home", "descending")])
    nodes, weights, blocks, is_home = (
        entries[name].to_numpy() for name in ("node", "weight", "block", "home")
    )
    unit_vectors = normalize_rows(
        entries["vector"].combine_chunks(), entries["width"][0].as_py()
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    pair_key = entries["low"][0].as_py(), entries["high"][0].as_py()
    for home_block, probe_block in {pair_key, pair_key[::-1]}:
        home_rows = np.flatnonzero(is_home & (blocks == home_block))
        probe_rows = np.flatnonzero(blocks == probe_block)
        probe_vectors = unit_vectors[probe_rows].T
        for batch in row_blocks(len(home_rows), len(probe_rows)):
            batch_rows = home_rows[batch]
            # Home entries sort first, so the earlier entry of every pair assigned to this cell is a home entry.
            row_idx, col_idx = np.nonzero(
                (unit_vectors[batch_rows] @ probe_vectors >= cosine)
                & (batch_rows[:, None] < probe_rows)
            )
            edges = np.stack([batch_rows[row_idx], probe_rows[col_idx]])
            np.add.at(link_counts, edges.ravel(), weights[edges[::-1].ravel()])
            roots = min_connected_nodes(roots[edges], len(nodes))[roots]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": nodes[roots[has_links]],
        }
    )


def _find_links(points: DataFrame, index: MultiIndex, cosine: float) -> DataFrame:
    """Return (node, links, root) rows, each with a partial weighted link count and a node in the same component."""
    entries = _assign_cells(
        points.withColumn(
            "cells", apply_arrow_udf(index.cells, F.col("vector"), "array<long>")
        )
    )
    cell_sizes = entries.groupBy(*_CELL).count()
    dense_cells = materialize(
        cell_sizes.filter(F.col("count") > BLOCK_VECTORS).select(*_CELL), "crowded"
    )
    single_block_cols = dict.fromkeys(("block", "low", "high"), F.lit(0).cast("long"))

    def verify_pairs(block_pairs: DataFrame) -> DataFrame:
        grouped = block_pairs.groupBy(*_CELL, "low", "high")
        return grouped.applyInArrow(
            lambda block_pair: _verify_block_pair(block_pair, cosine),
            "node long, links long, root long",
        )

    if dense_cells.isEmpty():
        return verify_pairs(entries.withColumns(single_block_cols))
    flagged = salted_join(
        entries, dense_cells.withColumn("crowded", F.lit(True)), _CELL, "node"
    )
    sparse_entries, dense_entries = (
        flagged.filter(predicate("crowded")).drop("crowded")
        for predicate in (F.isnull, F.isnotnull)
    )
    block_pairs, core_links = _split_dense_cells(dense_entries, cosine)
    return verify_pairs(
        sparse_entries.withColumns(single_block_cols).unionByName(block_pairs)
    ).unionByName(core_links)


def embedding_groups(
    embeddings: DataFrame,
    cosine: float = 0.93,
    within: str | None = None,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tuning: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return (id, n_links, component_id, kept) per row, with its direct link count and its component's minimum id.

    Rows are linked if they share a non-null value in the `within` column and their double-precision cosine similarity
    is at least `cosine`. There are no false positives, and recall for the weakest links is about `tuning.recall`.
    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Vectors of different
    dimensions are not linked to each other.

    Duplicate rows are all returned, linked to each other. A row with a null id can be linked, but its id is ignored
    when choosing the component id. `kept` is true for every row whose id equals its component id, including rows that
    share that id. Other columns are dropped.
    """
    if not 0 < cosine <= 1:
        raise ValueError(f"The cosine must be above 0 and at most 1, not {cosine}.")
    vector_type = embeddings.select(vector_column).schema[0].dataType
    is_float32 = isinstance(vector_type, ArrayType) and isinstance(
        vector_type.elementType, FloatType
    )
    inputs = embeddings.select(
        F.col(id_column).alias("id"),
        (F.col(within) if within else F.lit(0)).alias("group"),
        F.col(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_valid = _is_valid_vector(F.col("vector")) & F.isnotnull("group")
    keyed = inputs.withColumn("key", F.when(is_valid, digest("group", "vector")))
    deduplicated = (
        keyed.filter(F.isnotnull("key"))
        .groupBy("key", "group", "vector")
        .agg(F.count("*").alias("weight"))
    )
    with_node_ids = deduplicated.withColumns(
        {"width": F.size("vector"), "node": F.monotonically_increasing_id()}
    )
    points = materialize(with_node_ids, "points")

    index = fit_index(points, cosine, tuning)
    log.info(
        "A grid of %d by %d cells has a recall of %.3f.",
        len(index.first),
        len(index.second),
        index.recall,
    )
    links = materialize_with_cleanup(
        partial(_find_links, points, index, cosine), "findings"
    )
    labels = component_labels(
        links.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    )
    with_link_counts = points.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    labeled_keys = with_link_counts.join(labels, "node", "left").selectExpr(
        "key",
        "coalesce(links, 0) + weight - 1 AS n_links",
        "coalesce(label, node) AS label",
    )

    rows = materialize(
        keyed.select("id", "key", F.monotonically_increasing_id().alias("spread")),
        "rows",
    )
    members = materialize(
        salted_join(rows, labeled_keys.filter("n_links > 0"), ["key"], "spread").drop(
            "key"
        ),
        "members",
    )
    min_ids = (
        members.filter(F.isnotnull("label"))
        .groupBy("label")
        .agg(F.min("id").alias("least"))
    )
    component_id = F.coalesce("least", "id")
    return salted_join(members, min_ids, ["label"], "spread").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
