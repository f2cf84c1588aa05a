"""Tests for the operators' shared helpers: word splitting, batched group mapping and linking of large groups."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import settings
from tests.llm.corpus import find_component_roots, split
from tillhouse.llm.arrays import hash_words, split_words
from tillhouse.llm.jobs import map_groups
from tillhouse.llm.linking import (
    find_connected_components,
    find_min_reachable_nodes,
    link_groups,
)


@given(
    st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=40), min_size=1)
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = hash_words(words).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_each_node_maps_to_min_node_in_its_component(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(find_min_reachable_nodes(30, left, right))
    ) == find_component_roots(range(30), edges)


def test_map_groups_reassembles_groups_spanning_arrow_batches(spark):
    def count_group_rows(batch, bounds):
        return pa.record_batch(
            {"key": batch["key"].take(bounds[:-1]), "rows": np.diff(bounds)}
        )

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_groups(
            df, ["key"], count_group_rows, "key long, rows long"
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(20)]


def test_link_groups_preserves_connectivity_across_blocks(spark):
    def is_similar(payloads, rows, columns):
        values = np.array([int(payload) for payload in payloads])
        return np.abs(values[rows, None] - values[None, columns]) <= 2

    rng = random.Random(1)
    # One large cluster of identical values, plus random values that form short chains.
    values = {
        node_id: 5000 if node_id % 3 == 0 else rng.randrange(900)
        for node_id in range(-150, 150)
    }
    groups = {node_id: int(node_id < -140) for node_id in values}
    memberships_df = spark.createDataFrame(
        [(groups[n], n, 1 / 16) for n in values], "group long, id long, load double"
    )
    payloads_df = spark.createDataFrame(
        [(n, b"%d" % value) for n, value in values.items()], "id long, payload binary"
    )
    roots = dict(
        find_connected_components(
            link_groups(memberships_df, payloads_df, is_similar)
        ).collect()
    )
    edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if groups[a] == groups[b] and abs(values[a] - values[b]) <= 2
    ]
    assert {
        node_id: roots.get(node_id, node_id) for node_id in values
    } == find_component_roots(values, edges)
