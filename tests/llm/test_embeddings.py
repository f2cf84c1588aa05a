"""Tests for embedding deduplication and nearest neighbour search, validated against brute-force cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import find_component_roots, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.embedding_dedup import embedding_groups
from tillhouse.llm.jobs import read_table
from tillhouse.llm.lattice import (
    E8_ROOTS,
    find_nearest_lattice_points,
    plan_hash_tables,
)
from tillhouse.llm.permutation_index import build_index, nearest_neighbours

EMBEDDING_DIM = 24
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    [1.0] * 3,
    *(
        [invalid_value] + [1.0] * (EMBEDDING_DIM - 1)
        for invalid_value in (None, math.nan, math.inf)
    ),
]


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = find_nearest_lattice_points(points)
    assert (
        len(E8_ROOTS) == 240
        and not (nearest.sum(axis=1) % 2).any()
        and not np.ptp(nearest % 1, axis=1).any()
    )
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


def test_larger_datasets_use_finer_cells_and_more_hash_tables():
    small_plan, large_plan = (
        plan_hash_tables(num_vectors, 0.93, 0.99, probes=3, cell_size=128, seed=0)
        for num_vectors in (10**3, 10**9)
    )
    assert (
        small_plan.blocks < large_plan.blocks and small_plan.tables < large_plan.tables
    )


def test_threshold_boundary_dense_clusters_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(120, EMBEDDING_DIM)))
    dense_cluster = generate_vectors_at_cosine(
        base_vectors[[0] * 200], rng.uniform(0.92, 1, (200, 1)), rng
    )
    above_threshold = generate_vectors_at_cosine(base_vectors[:60], 0.9301, rng)
    below_threshold = generate_vectors_at_cosine(base_vectors[60:], 0.9299, rng)
    vectors = np.vstack(
        [
            base_vectors,
            above_threshold,
            below_threshold,
            dense_cluster,
            dense_cluster[:20] * 2,
            base_vectors[[5] * 70],
        ]
    )
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_roots = find_component_roots(
        range(len(vectors)), zip(*adjacency.nonzero())
    )
    groups_df = embedding_groups(
        table(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        block_size=32,
    )
    assert sorted(groups_df.collect()) == [
        (i, adjacency[i].sum() - 1, root, i == root)
        for i, root in component_roots.items()
    ]


def test_invalid_vectors_and_null_labels_form_singleton_groups(spark):
    huge = [1e300] * EMBEDDING_DIM
    tiny = [1e-300] * EMBEDDING_DIM
    ones = [1.0] * EMBEDDING_DIM
    singletons = [
        *((vector, 0) for vector in INVALID_EMBEDDINGS * 2),
        (ones, None),
        (ones, None),
        (ones, 1),
    ]
    rows = [
        (-2, huge, 0),
        (-2, huge, 0),
        (-1, tiny, 0),
        (None, ones, 0),
        *((i, *row) for i, row in enumerate(singletons)),
    ]
    expected = [
        (-2, 1, -2, True),
        (-1, 1, -2, False),
        *((i, 0, i, True) for i in range(len(singletons))),
    ]
    assert sorted(embedding_groups(table(spark, rows)).collect()) == expected


def compute_recall(neighbours, ids, vectors, query_ids):
    similarities = dict(zip(ids, l2_normalize(vectors) @ l2_normalize(vectors).T))
    for row in neighbours:
        assert row.score == pytest.approx(
            similarities[row.query_id][ids.index(row.vec_id)], abs=1e-12
        )
    expected_pairs = {
        (query_id, ids[i])
        for query_id in query_ids
        for i in np.argsort(-similarities[query_id])[1:6]
    }
    assert sorted((row.query_id, row.rank) for row in neighbours) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    return len(
        expected_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) / len(expected_pairs)


def test_reranking_five_percent_of_each_shard_achieves_high_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, EMBEDDING_DIM))
    ids = list(range(3000))
    embeddings_df = table(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    index = build_index(embeddings_df, pivots=1024)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 50 = 0"),
        index,
        rerank=50,
        shard_size=1000,
        block_size=30,
    )
    assert (
        index.size == 3000
        and compute_recall(neighbours_df.collect(), ids, vectors, ids[::50]) >= 0.95
    )


def test_search_on_sample_embeddings_achieves_high_recall(spark, test_data):
    sf_dir = str(test_data / "sf0.1")
    ids, vectors, _ = map(
        list, zip(*sorted(read_table(spark, sf_dir, "embeddings").collect()))
    )
    neighbours = queries.embedding_neighbours(spark, sf_dir).collect()
    assert (
        compute_recall(
            neighbours, ids, np.array(vectors), [i for i in ids if i % 50 == 0]
        )
        >= 0.95
    )


def test_breaks_ties_by_lowest_id_regardless_of_tie_count(spark):
    embeddings_df = table(
        spark, [(i, [0.1, 0.7, -0.3 if i % 3 else 0.2], 0) for i in range(300)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 3"),
        build_index(embeddings_df),
        rerank=8,
        shard_size=150,
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        6,
        9,
        12,
        15,
    ]


def test_excludes_invalid_vectors_from_queries_and_results(spark):
    positive = [1.0] * EMBEDDING_DIM
    negative = [-2.0] * EMBEDDING_DIM
    rows = [
        (-1, positive, None),
        (-1, positive, None),
        (-2, negative, 0),
        (None, positive, 0),
        *((i, v, 0) for i, v in enumerate(INVALID_EMBEDDINGS)),
    ]
    neighbours_df = nearest_neighbours(
        table(spark, rows), build_index(table(spark, rows))
    )
    assert sorted(neighbours_df.collect()) == [
        (-2, 1, -1, pytest.approx(-1)),
        (-1, 1, -2, pytest.approx(-1)),
    ]
