"""Tests for the end-to-end pipeline, and for queries on empty tables and under executor loss."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import bag, losing_executors
from tests.llm.corpus import prose, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.jobs import read_table
from tillhouse.scratch import materialize


@pytest.fixture(scope="module")
def empty_tables(spark, test_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        read_table(spark, str(test_data / "sf0.001"), name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, test_data):
    original = prose(180, "original")
    footer = prose(12, "footer")
    texts = {doc_id: f"{prose(90, doc_id)}\n{footer}" for doc_id in range(10, 40)}
    # Synthetic spam, null and empty texts, an exact duplicate, and a duplicate with different line breaks.
    texts |= {
        1: "BUY!! NOW!! " * 40,
        2: None,
        3: "",
        4: original,
        5: original,
        6: original.replace(". ", ".\n"),
    }
    texts |= {7: "\n".join(prose(45, ("long", line)) for line in range(200))}
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (None, prose(50, "no id"), "en", "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = input_df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(test_data / "sf0.01"))).frame
        results.append(docs_df.collect())

    filtered, trimmed, deduped, mixed, _ = (
        {row.doc_id for row in rows} for rows in results
    )
    assert (
        filtered == {*texts, None} - {1, 2, 3}
        and trimmed == filtered - {None, 5}
        and deduped == trimmed - {6}
    )
    assert [row.doc_id for row in results[1] if footer in row.text] == [10]
    assert all(row.n_chars == len(row.text) for row in results[1])
    copy_counts = Counter(row.doc_id for row in results[3])
    assert mixed <= deduped and max(copy_counts.values()) == 2
    assert (
        Counter(chunk.doc_id for chunk in results[4] if chunk.start == 0) == copy_counts
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.embedding_near_duplicates,
        queries.page_main_text,
        queries.repeated_passage_removal,
        queries.embedding_neighbours,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.repeated_passage_removal,
        queries.packed_sequences,
        queries.embedding_neighbours,
    ],
)
def test_results_are_unchanged_by_executor_loss(spark, test_data, query):
    baseline = bag(query(spark, str(test_data / "sf0.001")))
    with losing_executors(spark):
        assert bag(query(spark, str(test_data / "sf0.001"))) == baseline
