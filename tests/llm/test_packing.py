"""Tests for best-fit packing into variable-length sequences."""

from __future__ import annotations

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.packing import pack_best_fit, pack_sequences, compute_sequence_costs

# Sequence length 16 has the lowest cost per token.
COSTS = {4: 6.0, 8: 10.0, 16: 18.0, 32: 40.0}


def test_best_fit_picks_cheapest_capacity_and_shrinks_last_sequence():
    # 20 and 12 fill a 32-token sequence. The next 12 and the 7 each open a 16-token sequence; the last shrinks to 8.
    assert pack_best_fit([20, 12, 12, 7, 4], COSTS) == (
        [0, 0, 1, 2, 1],
        [0, 20, 0, 0, 12],
        [32, 16, 8],
    )


@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_assignments_match_linear_scan(lengths):
    free_space, expected = [], []
    for index, length in enumerate(lengths):
        if not any(space >= length for space in free_space):
            sizes = [size for size in COSTS if size >= length]
            free_space.append(
                min(
                    sizes,
                    key=lambda size: COSTS[size] / min(size, sum(lengths[index:])),
                )
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[expected[-1]] -= length
    assert pack_best_fit(lengths, COSTS)[0] == expected


def test_packs_each_token_once_for_edge_case_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, 0),
        (3, -4),
        (None, 5),
        (None, 5),
        (4, 32),
        (5, 1000),
        *[(6, 7)] * 230,
    ]
    rows += [(doc_id, doc_id % 40) for doc_id in range(10, 200)]
    sizes_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, n_tokens long")
    )
    chunks = sorted(pack_sequences(sizes_df, COSTS, shard_size=100).collect())
    packed_tokens = Counter(
        (chunk.doc_id, chunk.start + offset)
        for chunk in chunks
        for offset in range(chunk.length)
    )
    assert packed_tokens == Counter(
        (doc_id, token) for doc_id, size in rows for token in range(size or 0)
    )
    assert sorted(chunk.copy for chunk in chunks if chunk.doc_id == 6) == list(
        range(230)
    )
    used_space = Counter()
    for chunk in chunks:
        assert chunk.position == used_space[chunk.sequence_id] and chunk.start % 32 == 0
        used_space[chunk.sequence_id] += chunk.length
    assert all(
        chunk.capacity == min(n for n in COSTS if n >= used_space[chunk.sequence_id])
        for chunk in chunks
    )
    assert chunks == sorted(
        pack_sequences(sizes_df.repartition(5), COSTS, shard_size=100).collect()
    )


def test_sample_corpus_padding_is_under_one_percent(spark, test_data):
    chunks = queries.packed_sequences(spark, str(test_data / "sf0.01")).toPandas()
    capacities = chunks.groupby("sequence_id").capacity.first()
    assert chunks.length.sum() > 0.99 * capacities.sum()
    assert {2048, 4096, 8192} <= set(capacities) <= set(compute_sequence_costs())
