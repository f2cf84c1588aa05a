"""Approximate nearest neighbour search using a permutation index.

See Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files" (2008). Similar vectors
rank a fixed set of pivots in a similar order. Each vector is therefore added to the posting lists of its nearest
pivots, along with each pivot's rank. A query reads the posting lists of its own nearest pivots, ranks the vectors by
Spearman's footrule distance, and computes exact cosine similarity only for the top candidates.

The index is sharded by row, and each shard has its own inverted index, so popular pivots do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import get_parent_indices, concat_ranges
from tillhouse.llm.jobs import deduplicate_by_key, stored
from tillhouse.llm.vectors import as_lists, as_matrix, normalize_embeddings
from tillhouse.scratch import materialize

# A vector this similar to an existing pivot would rank the others the same way, so it is not selected as a pivot.
_SAME_PIVOT_COSINE = 0.95
_VECTORS_PER_PRODUCT = 256


class PermutationIndex(NamedTuple):
    """The pivot matrix, a materialized ``vec_id, unit, permutation`` table, and its row count."""

    pivots: np.ndarray
    entries: DataFrame
    size: int


def build_index(
    embeddings: DataFrame,
    pivots: int = 4096,
    prefix: int = 48,
    sample_size: int = 8192,
    seed: int = 0,
) -> PermutationIndex:
    """Index each valid vector by its ``prefix`` nearest pivots, nearest first.

    Pivots are selected by farthest-first traversal of at most ``sample_size`` vectors; only this sample is collected to
    the driver. Vectors dropped by ``normalize_embeddings`` and rows with a null ``vec_id`` are excluded. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and empty input returns an empty index.
    """
    unit_vectors_df = _prepare_unit_vectors(embeddings)
    sample = (
        unit_vectors_df.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    pivot_vectors = (
        _select_farthest_first(as_matrix(sample["unit"]), pivots)
        if len(sample)
        else np.zeros((0, 0), np.float32)
    )
    return PermutationIndex(
        pivot_vectors,
        *materialize(_with_permutations(unit_vectors_df, pivot_vectors, prefix)),
    )


@stored
def nearest_neighbours(
    queries: DataFrame,
    index: PermutationIndex,
    k: int = 5,
    prefix: int = 96,
    rerank: int = 512,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by cosine similarity as ``query_id, rank, vec_id, score``.

    ``queries`` is preprocessed like the embeddings in ``build_index``. Each block of about ``block_size`` queries is
    searched against every shard, using the posting lists of each query's ``prefix`` nearest pivots. The top ``rerank``
    candidates by footrule distance, including ties, are reranked by cosine similarity, with the smaller id first on
    equal scores. A query never matches its own id. If there are fewer than ``k`` candidates, all are returned. Queries
    whose dimension differs from the index return no rows.
    """
    valid_queries_df = _prepare_unit_vectors(
        queries.filter(F.array_size("embedding") == index.pivots.shape[1])
    )
    encoded_queries = materialize(
        _with_permutations(valid_queries_df, index.pivots, prefix)
    )
    num_shards = max(1, math.ceil(index.size / shard_size))
    num_blocks = max(1, math.ceil(encoded_queries.rows / block_size))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        replica_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))
        )
        replicated_df = df.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).alias(partition_col),
            replica_id.alias(replica_col),
        )
        return replicated_df.groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, max(rerank, k + 1))

    cogrouped = partition_and_replicate(
        encoded_queries.frame, "block", num_blocks, "shard", num_shards
    ).cogroup(
        partition_and_replicate(index.entries, "shard", num_shards, "block", num_blocks)
    )
    candidates_df = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _prepare_unit_vectors(embeddings: DataFrame) -> DataFrame:
    return normalize_embeddings(
        deduplicate_by_key(
            embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
        )
    )


def _select_farthest_first(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    sample = sample.astype(np.float32)
    pivot_indices = []
    nearest_pivot_cosine = np.full(len(sample), -1, np.float32)
    while (
        len(pivot_indices) < max_pivots
        and nearest_pivot_cosine.min() < _SAME_PIVOT_COSINE
    ):
        pivot_indices.append(nearest_pivot_cosine.argmin())
        nearest_pivot_cosine = np.maximum(
            nearest_pivot_cosine, sample @ sample[pivot_indices[-1]]
        )
    return sample[pivot_indices]


def _with_permutations(
    unit_vectors_df: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    schema = "vec_id long, unit array<double>, permutation array<int>"
    return unit_vectors_df.mapInArrow(
        partial(_order_pivots, pivots, min(prefix, len(pivots))), schema
    )


def _order_pivots(
    pivots: np.ndarray, prefix: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = pivots.astype(np.float64)
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_PRODUCT):
            chunk = batch.slice(start, _VECTORS_PER_PRODUCT)
            distances = -as_matrix(chunk["unit"]) @ pivots.T
            nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            yield chunk.append_column(
                "permutation",
                as_lists(np.take_along_axis(nearest, order, 1).astype(np.int32)),
            )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, rerank: int) -> pa.Table:
    results = {
        "query_id": [np.zeros(0, np.int64)],
        "vec_id": [np.zeros(0, np.int64)],
        "score": [np.zeros(0)],
    }
    if len(block) and len(shard):
        ids = shard["vec_id"].to_numpy()
        vectors = as_matrix(shard["unit"])
        footrule_distances = _compute_footrule_distances(
            as_matrix(block["permutation"]), as_matrix(shard["permutation"])
        )
        cutoff_idx = min(rerank, len(ids)) - 1
        for query_id, query_vector, distances in zip(
            block["vec_id"].to_numpy(), as_matrix(block["unit"]), footrule_distances
        ):
            candidates = np.flatnonzero(
                (distances <= np.partition(distances, cutoff_idx)[cutoff_idx])
                & (ids != query_id)
            )
            # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
            scores = (vectors[candidates] * query_vector).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results["query_id"].append(np.full(len(top_k), query_id))
            results["vec_id"].append(ids[candidates[top_k]])
            results["score"].append(scores[top_k])
    return pa.table({name: np.concatenate(arrays) for name, arrays in results.items()})


def _compute_footrule_distances(
    query_permutations: np.ndarray, index_permutations: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query's footrule distances to all indexed permutations, minus the distance with no shared pivots.

    A pivot missing from a permutation is assigned ``missing_rank``, one past the end. A shared pivot at ranks a and b
    reduces the distance by (missing_rank - a) + (missing_rank - b) - |a - b|, so only shared pivots need to be read.
    """
    pivot_order = np.argsort(index_permutations, axis=None)
    posting_rows, posting_ranks = np.divmod(pivot_order, index_permutations.shape[1])
    list_sizes = np.bincount(
        index_permutations.ravel(), minlength=query_permutations.max() + 1
    )
    list_starts = np.cumsum(list_sizes) - list_sizes
    missing_rank = max(query_permutations.shape[1], index_permutations.shape[1])
    for pivots in query_permutations:
        postings = concat_ranges(list_starts[pivots], list_sizes[pivots])
        max_ranks = np.maximum(
            get_parent_indices(list_sizes[pivots]), posting_ranks[postings]
        )
        yield np.bincount(
            posting_rows[postings],
            2 * (max_ranks - missing_rank),
            len(index_permutations),
        )
