"""Tests for balanced sampling and per-source targets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import split, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.mixing import (
    cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix_documents,
    plan_mix,
)

SCHEMA = "doc_id long, text string, source string"


@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(1, 3) | st.integers(1, 10**6)),
        min_size=1,
        max_size=60,
    )
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_units_undecided(units):
    probs, sizes = map(np.array, zip(*units))
    flight_probs = run_flight_phase(probs, sizes, np.random.default_rng(0))
    assert (
        np.count_nonzero(flight_probs % 1) <= 2
        and 0 <= flight_probs.min() <= flight_probs.max() <= 1
    )
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes), abs=0.1
    )
    assert (
        abs((run_landing_phase(flight_probs, sizes) - flight_probs) @ sizes)
        <= sizes.max() / 2 + 1e-6
    )


def test_flight_phase_preserves_inclusion_probabilities():
    probs = np.linspace(0.1, 0.9, 9)
    sizes = np.array([900, 400, 90, 60, 60, 20, 9, 3, 1])
    trials = [
        run_flight_phase(probs, sizes, np.random.default_rng(seed))
        for seed in range(2000)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(probs, abs=0.04)


def test_small_source_shortfall_is_redistributed_to_other_sources(spark):
    sizes = {"B": 10, "a": 400, "é": 90, None: 500}
    rows = [
        ("w " * 10, source) for source, size in sizes.items() for _ in range(size // 10)
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*rows, (None, "a"), (" \n", "a")])
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0], (None, "w", "B")], SCHEMA)
    )
    weights_df = cyclic_weights(docs_df, (3, 1, 2))
    assert dict(weights_df.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}

    plan = plan_mix(docs_df, weights_df, budget=1.5).collect()
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (doc_id, len(split(text))) for doc_id, text, _ in rows
    ]
    # Of the 1,500-word budget, B and é are capped at 20 and 180; the remaining 1,300 are split 1:3.
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"B": 20, "é": 180, "a": 325, None: 975}
    )
    assert {row.source: row.source_size for row in plan} == sizes
    mixed_df = mix_documents(docs_df, weights_df, budget=1.5)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        row.doc_id: row.copies for row in plan if row.taken
    }


def test_multi_block_source_is_sampled_deterministically_and_balanced_overall(spark):
    sizes = [*np.random.default_rng(0).integers(1, 200, 900), 50_000]
    rows = [
        (doc_id, "w " * size, "unweighted" if doc_id == 900 else "hot")
        for doc_id, size in enumerate(sizes)
    ]
    weights_df = spark.createDataFrame([("hot", 1)], "source string, weight int")
    plan, rerun_plan = (
        sorted(
            plan_mix(
                spark.createDataFrame(input_rows, SCHEMA),
                weights_df,
                budget=0.2,
                block_size=32,
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert plan == rerun_plan and plan[-1].target == plan[-1].taken == 0
    assert abs(sum(row.taken for row in plan) - plan[0].target) <= 100
    assert (
        abs(
            sum(row.copies for row in plan) - 900 * plan[0].target / plan[0].source_size
        )
        < 2
    )


def test_sample_corpus_sources_are_within_tolerance_of_targets(spark, test_data):
    plan = queries.source_mix(spark, str(test_data / "sf0.1")).toPandas()
    source_totals = plan.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.005
    )
    assert (plan.taken <= 2 * plan["size"]).all()
