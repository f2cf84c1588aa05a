"""Near-duplicate document detection using a chosen-path set similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node samples, on
average, 1 / threshold of the MinHash functions, and has one child for each token those functions select from a
document. A pair at the threshold therefore shares one path on average at every depth, while less similar pairs diverge
quickly. Small nodes are compared exhaustively, and enough independent trees are built to reach the target recall.

The trees generate candidates from MinHash signatures. Only candidate documents are read again, and every link is then
verified against the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    hash_windows,
    hash_words,
    mix64,
    get_parent_indices,
    concat_ranges,
    find_run_boundaries,
    split_words,
    bytes_to_matrix,
    slice_batches_by_text_size,
)
from tillhouse.llm.jobs import map_groups, deduplicate_by_key, stored
from tillhouse.llm.linking import (
    find_connected_components,
    link_groups,
    link_bipartite_groups,
    link_within_blocks,
)
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import CountedFrame, materialize

SIGNATURE_TOKENS = 128

# Tree levels between node size checks. The recall estimate assumes that pairs must descend twice this many levels.
_LEVELS_PER_STEP = 4
# A pair is a candidate unless its signature similarity is more than this many standard deviations below the threshold.
_MARGIN_STDDEVS = 4
# A document with this many candidate matches in its partition of a large node is in a dense cluster of near-duplicates.
_DENSE_CLUSTER_SIZE = 8
# Document and shingle capacity of one exact comparison block, and the number of shingles per matrix multiplication.
_BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 500_000
_PRODUCT_SHINGLES = 4096


@stored
def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    recall: float = 0.999,
    leaf_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each document.

    Two documents are linked if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is at least
    ``min_percent`` percent. ``recall`` is the probability of finding a pair exactly at that threshold. Each group is
    identified by its minimum ``doc_id``, and that document is marked as ``kept``.

    A text shorter than ``shingle_words`` words yields one shingle. Null or blank texts yield none and are never linked.
    Texts are never truncated. Rows with a null ``doc_id`` are dropped, and duplicate IDs keep the text that sorts last.
    Other columns are ignored, and empty input returns an empty result.
    """
    if (
        not 0 < min_percent <= 100
        or not 0 < recall < 1
        or shingle_words < 1
        or leaf_size < 4 * _DENSE_CLUSTER_SIZE
    ):
        raise ValueError(
            f"need 0 < min_percent <= 100, 0 < recall < 1, shingle_words >= 1, leaf_size >= {4 * _DENSE_CLUSTER_SIZE}"
        )
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    texts = texts.select(F.col("doc_id").cast("long").alias("id"), "text")
    schema = "id long, n_shingles long, digest binary, payload binary"
    hashed_docs = materialize(
        texts.mapInArrow(partial(_compute_signatures, shingle_words, seed), schema)
    ).frame

    # Deduplicate identical shingle sets so that only one representative of each enters the similarity join.
    representatives = materialize(
        hashed_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"))
    ).frame
    signatures = hashed_docs.select("id", "payload").join(
        representatives.select("id"), "id", "left_semi"
    )
    candidates = _find_candidate_components(
        signatures, min_percent / 100, recall, leaf_size, seed
    )

    block_load = F.least(
        F.lit(1.0),
        F.greatest(F.lit(1 / _BLOCK_DOCUMENTS), F.col("n_shingles") / _BLOCK_SHINGLES),
    )
    members = candidates.join(hashed_docs, "id").select(
        F.col("component").alias("group"), "id", block_load.alias("load")
    )
    members = materialize(members).frame
    candidate_texts = texts.join(
        members.select("id").hint("shuffle_hash"), "id", "left_semi"
    )
    shingle_sets = materialize(
        candidate_texts.mapInArrow(
            partial(_build_shingle_payloads, shingle_words), "id long, payload binary"
        )
    ).frame
    components = find_connected_components(
        link_groups(
            members, shingle_sets, partial(_meets_jaccard_threshold, min_percent)
        )
    )

    digest_components = representatives.join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component_id = F.coalesce("component", "id")
    return join_skewed(
        hashed_docs.drop("payload"), digest_components, ["digest"], "left"
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one document from each group found by ``near_duplicate_groups``, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = materialize(
        near_duplicate_groups(documents, **options).filter("NOT kept").select("doc_id")
    ).frame
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the number of trees needed for a pair at the threshold to share a leaf with probability ``recall``."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    collision_prob = 1.0
    for _ in range(2 * _LEVELS_PER_STEP):
        child_miss_prob = 1 - threshold * collision_prob
        collision_prob = 1 - child_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * child_miss_prob
        )
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _find_candidate_components(
    signatures: DataFrame, threshold: float, recall: float, leaf_size: int, seed: int
) -> DataFrame:
    """Return the connected components of the candidate pairs as ``id, component`` rows.

    A document that stops early in a dense cluster is compared with every member of its node that it is not yet
    connected to. Early stopping therefore misses no pair that further traversal would find, preserving recall near
    dense clusters.
    """
    links, dense_node_members = _build_trees(
        signatures, threshold, recall, leaf_size, seed
    )
    components = find_connected_components(links)
    if dense_node_members.isEmpty():
        return components

    labelled = dense_node_members.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    labelled = materialize(labelled).frame
    cluster_sizes = labelled.filter("stopped").groupBy("node", "component").count()
    largest_clusters = cluster_sizes.groupBy("node").agg(
        F.max(F.struct("count", "component"))["component"].alias("main")
    )
    is_stopped = F.col("stopped")
    in_largest = F.col("component") == F.col("main")
    # Compare documents outside the node's largest dense cluster with all of its stopped documents. Stopped documents
    # outside that cluster are also compared with the cluster's remaining members.
    comparisons = [
        (~in_largest, is_stopped),
        (~in_largest & is_stopped, in_largest & ~is_stopped),
    ]
    group_assignments = [
        F.when(
            condition,
            F.struct(
                F.xxhash64("node", F.lit(index)).alias("group"),
                F.lit(is_row).alias("is_row"),
            ),
        )
        for index, conditions in enumerate(comparisons)
        for condition, is_row in zip(conditions, (True, False))
    ]
    members = join_skewed(labelled, largest_clusters, ["node"]).select(
        "id", F.inline(F.array_compact(F.array(*group_assignments)))
    )
    cross_links = link_bipartite_groups(
        materialize(members).frame,
        signatures,
        partial(_is_candidate_pair, threshold),
        leaf_size,
    )
    if not cross_links.rows:
        return components
    return find_connected_components(
        CountedFrame(cross_links.frame.union(components), links.rows + cross_links.rows)
    )


def _build_trees(
    signatures: DataFrame, threshold: float, recall: float, leaf_size: int, seed: int
) -> tuple[CountedFrame, DataFrame]:
    """Return ``id, root`` candidate links from all trees, and ``node, id, stopped`` for nodes with a dense cluster.

    Large nodes are split into partitions of about ``leaf_size`` documents. These continue to child nodes, except for
    documents in dense clusters, which would not separate at any depth. Each tree partitions a dense cluster
    differently, so links from the other trees reconnect its partitions.
    """
    num_trees = max(2, trees_for_recall(threshold, recall))
    roots = np.random.default_rng([seed, 1]).integers(
        2**64, size=num_trees, dtype=np.uint64
    )
    frontier = materialize(
        signatures.mapInArrow(partial(_enter, roots, threshold), "id long, node long")
    ).frame
    step_results: list[CountedFrame] = []
    visited_frontiers: list[DataFrame] = []
    schema = "id long, root long, node long, stop long"
    while not step_results or not frontier.isEmpty():
        partition_counts = frontier.groupBy("node").count().filter("count > 1")
        partition_counts = partition_counts.select(
            "node", F.ceil(F.col("count") / leaf_size).alias("parts")
        )
        partitioned = join_skewed(frontier, partition_counts, ["node"]).join(
            signatures, "id"
        )
        partitioned = partitioned.withColumn(
            "part", F.pmod(F.xxhash64("node", "id"), F.col("parts"))
        )
        node_results = map_groups(
            partitioned, ["node", "part"], partial(_process_nodes, threshold), schema
        )
        visited_frontiers.append(frontier)
        step_results.append(materialize(node_results))
        frontier = (
            step_results[-1].frame.filter("node IS NOT NULL").select("id", "node")
        )
    all_results = reduce(DataFrame.union, (step.frame for step in step_results))
    links = CountedFrame(
        all_results.filter("root IS NOT NULL"), sum(step.rows for step in step_results)
    )
    stopped_docs = all_results.filter("stop IS NOT NULL").selectExpr(
        "stop AS node", "id", "true AS stopped"
    )
    if stopped_docs.isEmpty():
        return links, stopped_docs
    dense_node_members = join_skewed(
        reduce(DataFrame.union, visited_frontiers),
        stopped_docs.select("node").distinct(),
        ["node"],
    )
    return (
        links,
        materialize(
            dense_node_members.join(stopped_docs, ["node", "id"], "left").fillna(
                {"stopped": False}
            )
        ).frame,
    )


def _enter(
    roots: np.ndarray, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tokens = bytes_to_matrix(batch["payload"].to_pylist(), np.uint16)
        rows, nodes = _descend(
            np.arange(len(batch)).repeat(len(roots)),
            np.tile(roots, len(batch)),
            tokens,
            threshold,
        )
        yield pa.record_batch({"id": batch["id"].take(rows), "node": nodes})


def _descend(
    rows: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Extend all paths by ``_LEVELS_PER_STEP`` levels. A node's ID is its path hash, which also seeds its sampling."""
    nodes = nodes.view(np.uint64)
    for _ in range(_LEVELS_PER_STEP):
        branch_counts = (1 / threshold + (nodes >> 11) / 2**53).astype(np.int64)
        rows = rows.repeat(branch_counts)
        branch_hashes = mix64(
            nodes.repeat(branch_counts)
            + concat_ranges(1, branch_counts).astype(np.uint64) * GOLDEN_GAMMA
        )
        nodes = mix64(branch_hashes ^ tokens[rows, branch_hashes % SIGNATURE_TOKENS])
    return rows, nodes.view(np.int64)


def _process_nodes(
    threshold: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Compare documents within each node partition and advance the traversal.

    Each output row sets one of ``root`` (a candidate link), ``node`` (a node to visit next) or ``stop`` (the node where
    the document stopped early).
    """
    ids = batch["id"].to_numpy()
    payloads = batch["payload"].to_pylist()
    roots, match_counts = link_within_blocks(
        payloads, bounds, partial(_is_candidate_pair, threshold)
    )
    linked_rows = np.flatnonzero(ids != ids[roots])
    is_split = batch["parts"].to_numpy() > 1
    in_dense_cluster = match_counts >= _DENSE_CLUSTER_SIZE
    active_rows = np.flatnonzero(is_split & ~in_dense_cluster)
    stopped_rows = np.flatnonzero(is_split & in_dense_cluster)
    tokens = bytes_to_matrix(payloads, np.uint16)
    rows, nodes = _descend(
        active_rows, batch["node"].to_numpy()[active_rows], tokens, threshold
    )

    def build_batch(indices: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
        null_columns = dict.fromkeys(
            ("root", "node", "stop"), pa.nulls(len(indices), pa.int64())
        )
        return pa.record_batch({"id": ids[indices]} | null_columns | values)

    stopped_batch = build_batch(
        stopped_rows, stop=batch["node"].to_numpy()[stopped_rows]
    )
    return pa.concat_batches(
        [
            build_batch(linked_rows, root=ids[roots[linked_rows]]),
            build_batch(rows, node=nodes),
            stopped_batch,
        ]
    )


def _is_candidate_pair(
    threshold: float, payloads: list[bytes], rows: slice, columns: slice
) -> np.ndarray:
    tokens = bytes_to_matrix(payloads, np.uint16)
    expected_matches = threshold * SIGNATURE_TOKENS
    token_matches = (tokens[rows, None] == tokens[None, columns]).sum(
        axis=2, dtype=np.uint8
    )
    return token_matches >= expected_matches - _MARGIN_STDDEVS * math.sqrt(
        expected_matches * (1 - threshold)
    )


def _meets_jaccard_threshold(
    min_percent: int, payloads: list[bytes], rows: slice, columns: slice
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity is at least ``min_percent`` percent.

    Intersection sizes are computed by multiplying the incidence matrix of shared shingles by its transpose.
    """
    set_sizes = np.array([len(payload) // 8 for payload in payloads])
    shingles = np.frombuffer(b"".join(payloads), np.uint64)
    sort_order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_boundaries(shingles[sort_order]))
    doc_indices = get_parent_indices(set_sizes)[sort_order][
        (doc_freqs > 1).repeat(doc_freqs)
    ]
    shingle_indices = get_parent_indices(doc_freqs[doc_freqs > 1])
    size_sums = set_sizes[rows, None] + set_sizes[None, columns]
    intersection_sizes = np.zeros_like(size_sums)
    bounds = find_run_boundaries(shingle_indices // _PRODUCT_SHINGLES)
    for start, end in pairwise(bounds):
        incidence = np.zeros(
            (len(set_sizes), shingle_indices[end - 1] - shingle_indices[start] + 1),
            np.float32,
        )
        incidence[
            doc_indices[start:end], shingle_indices[start:end] - shingle_indices[start]
        ] = 1
        intersection_sizes += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return 100 * intersection_sizes >= min_percent * (size_sums - intersection_sizes)


def _compute_shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's single shingle does not include words from the next text.
    offsets = words.first + length * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + length * len(texts), np.uint64)
    padded_hashes[concat_ranges(offsets, words.counts)] = hash_words(words)
    shingles = hash_windows(padded_hashes, length)
    for start, count in zip(
        offsets, np.maximum(words.counts - length + 1, words.counts > 0)
    ):
        sorted_hashes = np.sort(shingles[start : start + count])
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def _compute_signatures(
    length: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(SIGNATURE_TOKENS, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_minhash(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), 1024):
            min_hashes = np.minimum(
                min_hashes,
                (multipliers * shingles[start : start + 1024].astype(np.uint32)).min(
                    axis=1
                ),
            )
        return min_hashes.astype(np.uint16).tobytes()

    for batch in slice_batches_by_text_size(batches):
        shingle_sets = list(_compute_shingle_sets(batch["text"], length))
        output_columns = {
            "id": batch["id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "payload": [compute_minhash(shingles) for shingles in shingle_sets],
        }
        yield pa.record_batch(output_columns)


def _build_shingle_payloads(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        payloads = [
            shingles.tobytes()
            for shingles in _compute_shingle_sets(batch["text"], length)
        ]
        yield pa.record_batch({"id": batch["id"], "payload": payloads})
