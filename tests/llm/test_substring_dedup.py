"""Tests for substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.builders import settings
from tests.llm.corpus import replace_random_words, build_documents_df, prose, split
from tillhouse.llm import queries
from tillhouse.llm.substring_dedup import (
    plan_prefix_partitions,
    remove_repeated_spans,
    repeated_spans,
)


def brute_force_substring_dedup(texts, window):
    doc_words = {doc_id: split(text) for doc_id, text in texts.items()}
    doc_ngrams = {
        doc_id: [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for doc_id, words in doc_words.items()
    }
    counts = Counter(ngram for ngrams in doc_ngrams.values() for ngram in ngrams)
    for doc_id, words in doc_words.items():
        repeated = {
            i + j
            for i, ngram in enumerate(doc_ngrams[doc_id])
            if counts[ngram] > 1
            for j in range(window)
        }
        yield doc_id, len(words), len(repeated), [
            word for i, word in enumerate(words) if i not in repeated
        ]


def collect_deduplicated_rows(docs_df, window, **options):
    return sorted(
        (*row[:3], split(row.text))
        for row in remove_repeated_spans(docs_df, window, **options).collect()
    )


@pytest.mark.parametrize("window", [1, 8])
def test_small_vocabulary_matches_brute_force_across_groups_and_batches(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(
            rng.choices(["a", "b", "B", f"c{doc_id}"], [9, 5, 5, 1], k=doc_id)
        )
        for doc_id in range(90)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_deduplicated_rows(
            build_documents_df(spark, texts, odd=False), window, group_size=300
        ) == list(brute_force_substring_dedup(texts, window))


def test_handles_edge_case_texts_skew_and_single_window_repeats(spark):
    long_text = prose(90_000, "long")
    passage = prose(60, "passage")
    full_window, partial_window = (
        " ".join(split(long_text)[-count - 100 * count :][:count]) for count in (35, 34)
    )
    texts = [
        prose(50, 0),
        None,
        "",
        " \t",
        "short",
        "short",
        "la " * 35,
        "li " * 36,
        "lo " * 3000,
        "x y " * 19,
    ]
    texts += [
        long_text,
        f"a {full_window} z",
        f"a {partial_window} z",
        prose(99, 1),
        prose(99, 1).replace(" ", "\r\n "),
    ]
    texts += [
        prose(300, 2),
        replace_random_words(prose(300, 2), 4, 0),
        prose(80, 3),
        prose(80, 3),
    ]
    texts += [
        f"{prose(20, seed)} {passage} {prose(5, -seed)}" for seed in range(100, 140)
    ]
    texts = dict(enumerate(texts, -2))
    actual = collect_deduplicated_rows(
        build_documents_df(spark, texts), 35, group_size=1000
    )
    assert actual == list(brute_force_substring_dedup(texts, 35))
    assert [row[2] for row in actual[6:13]] == [0, 36, 3000, 38, 35, 35, 0]


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs_df = build_documents_df(
        spark, {1: "one\ttwo\na b c d\nthree  four", 2: "a b c x b c d"}
    )
    assert sorted(repeated_spans(docs_df, 3).collect()) == [
        (1, 2, 6),
        (2, 0, 3),
        (2, 4, 7),
    ]
    assert sorted(remove_repeated_spans(docs_df, 3).collect()) == [
        (1, 8, 4, "one\ttwo\nthree  four"),
        (2, 7, 6, "x "),
    ]


def test_frequent_prefixes_are_extended_until_partitions_fit_capacity():
    sample = np.random.default_rng(0).integers(1, 256, (3000, 6), dtype=np.uint8)
    sample[:1000, :3], sample[1000:2000] = 7, 9
    plan = plan_prefix_partitions(sample, capacity=100)
    assert plan.hot.tolist() == [bytes([9] * 6)]
    assert {1, 4} <= set(map(len, plan.starts))
    non_hot_keys = np.delete(sample, range(1000, 2000), axis=0).view("S6").ravel()
    assert np.bincount(np.searchsorted(plan.starts, non_hot_keys, "right")).max() <= 100


def test_sample_corpus_matches_reference_sql(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.execute(queries.REPEATED_PASSAGE_REMOVAL_SQL).fetchall()
    assert sorted(
        queries.repeated_passage_removal(spark, data_dir).collect()
    ) == sorted(expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
