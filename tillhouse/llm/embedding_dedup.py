"""Near-duplicate embedding detection using lattice-based locality-sensitive hashing.

Vectors that share an E8 cell are compared in half precision to form candidate clusters while shuffling a quarter of
the bytes. Links are then verified and counted in double precision, once per cluster rather than once per hash table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import matrix_to_binary_array, bytes_to_matrix
from tillhouse.llm.jobs import map_groups, deduplicate_by_key, stored
from tillhouse.llm.lattice import LatticeHash, cells, plan_hash_tables
from tillhouse.llm.linking import (
    TILE_KEYS,
    find_connected_components,
    find_min_reachable_nodes,
    link_groups,
    assign_tiles,
)
from tillhouse.llm.vectors import as_matrix, normalize_embeddings
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import CountedFrame, materialize

# Upper bound on the cosine similarity error from rounding two unit vectors to half precision.
_FLOAT16_TOLERANCE = 0.002
_VECTORS_PER_PROJECTION = 1024


@stored
def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = "label",
    recall: float = 0.999,
    probes: int = 3,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates and return ``vec_id, n_links, component_id, kept`` for each vector.

    Vectors are linked if their cosine similarity is at least ``min_cosine`` and they share a non-null value in the
    ``within`` column (pass None to compare across all vectors). ``recall`` is the probability of finding a pair exactly
    at the threshold. Each group is identified by its minimum ``vec_id``, and that vector is marked as ``kept``.

    Vectors filtered out by ``normalize_embeddings`` have no links; other identical vectors link to each other. Rows
    with a null ``vec_id`` are dropped, and duplicate IDs keep the vector that sorts last. Other columns are ignored,
    and empty input returns an empty result.
    """
    if not 0.5 <= min_cosine < 1 or not 0 < recall < 1:
        raise ValueError("need 0.5 <= min_cosine < 1 and 0 < recall < 1")
    label = (F.col(within) if within else F.lit(0)).alias("label")
    deduplicated = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding", label),
        "vec_id",
        "embedding",
    )
    digest = F.struct(
        F.xxhash64("label", "unit").alias("high"), F.hash("label", "unit").alias("low")
    )
    normalized = materialize(
        normalize_embeddings(
            deduplicated.filter("label IS NOT NULL"), "label"
        ).withColumn("digest", digest)
    ).frame

    # Deduplicate identical vectors so that only one representative of each enters the similarity search.
    representatives = normalized.groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    points = materialize(
        representatives.join(
            normalized.selectExpr("vec_id AS id", "label", "unit"), "id"
        )
    ).frame
    max_points_per_label = (
        points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    plan = plan_hash_tables(
        max_points_per_label, min_cosine, recall, probes, block_size // 4, seed
    )
    candidates = _find_candidate_components(
        points, plan, min_cosine, block_size
    ).withColumnRenamed("component", "group")
    verified_links = _verify_candidates(
        candidates.join(points.select("id", "copies", "unit"), "id"),
        min_cosine,
        block_size,
    )

    result = points.join(
        verified_links.frame.groupBy("id").agg(F.sum("links").alias("links")),
        "id",
        "left",
    )
    result = result.join(
        find_connected_components(verified_links), "id", "left"
    ).selectExpr(
        "digest",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, id) AS component",
    )
    result = join_skewed(normalized.select("vec_id", "digest"), result, ["digest"])
    return (
        deduplicated.select("vec_id")
        .join(result, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _find_candidate_components(
    points: DataFrame, plan: LatticeHash, min_cosine: float, block_size: int
) -> DataFrame:
    """Return ``id, component`` for points that share a lattice cell with a candidate match."""
    salted = points.select("id", F.xxhash64("label").alias("salt"), "unit")
    cell_assignments = materialize(
        salted.mapInArrow(partial(_assign_cells, plan), "group long, id long")
    ).frame
    float16_payloads = points.select("id", "unit").mapInArrow(
        _to_half_precision, "id long, payload binary"
    )
    memberships = cell_assignments.withColumn("load", F.lit(1 / block_size))
    return find_connected_components(
        link_groups(
            memberships, float16_payloads, partial(_is_candidate_pair, min_cosine)
        )
    )


def _verify_candidates(
    members: DataFrame, min_cosine: float, block_size: int
) -> CountedFrame:
    """Verify candidate clusters and return ``id, root, links`` rows.

    ``root`` connects linked points, and summing ``links`` by ``id`` gives each point's match count.

    The core of a large cluster consists of the points within half the threshold angle of its centroid. By the triangle
    inequality all core pairs match, so they are counted without being compared and a large group of near-duplicates
    takes linear time.
    """
    members = materialize(members).frame
    large_clusters = (
        members.groupBy("group")
        .count()
        .filter(F.col("count") > block_size)
        .select("group")
    )
    coordinates = join_skewed(members, large_clusters, ["group"]).select(
        "group", F.posexplode("unit")
    )
    coordinate_sums = coordinates.groupBy("group", "pos").agg(
        F.sum("col").alias("total")
    )
    centroids = coordinate_sums.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("centre")
    )
    core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    in_core = _dot("unit", "centre") > core_cosine * F.sqrt(_dot("centre", "centre"))
    flagged_members = join_skewed(members, centroids, ["group"], "left").withColumn(
        "open", ~F.coalesce(in_core, F.lit(False))
    )
    flagged_members = materialize(flagged_members.drop("centre")).frame

    core_members = flagged_members.filter("NOT open").select("group", "id", "copies")
    core_totals = core_members.groupBy("group").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    core_links = join_skewed(core_members, core_totals, ["group"]).selectExpr(
        "id", "root", "total - copies AS links"
    )
    tiled_members = assign_tiles(
        flagged_members.withColumn("load", F.lit(1 / block_size))
    )
    pairwise_links = map_groups(
        tiled_members,
        TILE_KEYS,
        partial(_count_links, min_cosine),
        "id long, root long, links long",
    )
    return materialize(core_links.union(pairwise_links))


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _assign_cells(
    plan: LatticeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_PROJECTION):
            chunk = batch.slice(start, _VECTORS_PER_PROJECTION)
            cell_ids = (
                cells(plan, as_matrix(chunk["unit"])).view(np.int64)
                ^ chunk["salt"].to_numpy()[:, None]
            )
            yield pa.record_batch(
                {
                    "group": cell_ids.ravel(),
                    "id": chunk["id"].to_numpy().repeat(cell_ids.shape[1]),
                }
            )


def _to_half_precision(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch(
            {
                "id": batch["id"],
                "payload": matrix_to_binary_array(
                    as_matrix(batch["unit"]).astype(np.float16)
                ),
            }
        )


def _is_candidate_pair(
    min_cosine: float, payloads: list[bytes], rows: slice, columns: slice
) -> np.ndarray:
    unit_vectors = bytes_to_matrix(payloads, np.float16).astype(np.float32)
    return (
        unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine - _FLOAT16_TOLERANCE
    )


def _count_links(
    min_cosine: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Count each point's matches and find its component root within each tile.

    Non-core (``open``) points count their matches as tile rows. Core points are never rows, so they count as columns.
    """
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    unit_vectors = as_matrix(batch["unit"])
    is_row = np.asarray(batch["is_row"])
    is_non_core = np.asarray(batch["open"])
    roots = ids.copy()
    link_counts = np.zeros_like(ids)
    for start, end in pairwise(bounds):
        rows = start + np.flatnonzero(is_row[start:end])
        columns = start + np.flatnonzero(~is_row[start:end])
        adjacency = (unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine) & (
            ids[rows, None] != ids[None, columns]
        )
        link_counts[rows] = adjacency @ copies[columns]
        link_counts[columns] = np.where(
            is_non_core[columns], 0, copies[rows] @ adjacency
        )
        left, right = adjacency.nonzero()
        roots[start:end] = ids[
            start
            + find_min_reachable_nodes(
                end - start, rows[left] - start, columns[right] - start
            )
        ]
    return pa.record_batch({"id": ids, "root": roots, "links": link_counts}).filter(
        (ids != roots) | (link_counts > 0)
    )
