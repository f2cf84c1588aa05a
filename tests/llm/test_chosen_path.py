"""Tests for near-duplicate text detection, validated against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    replace_random_words,
    build_documents_df,
    find_component_roots,
    prose,
    split,
)
from tillhouse.llm import chosen_path, queries
from tillhouse.llm.chosen_path import (
    drop_near_duplicates,
    near_duplicate_groups,
    trees_for_recall,
)
from tillhouse.llm.jobs import read_table


def brute_force_duplicate_groups(texts, shingle_words, min_percent):
    def build_shingles(text):
        words = split((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    component_roots = find_component_roots(
        shingle_sets,
        (pair for pair in combinations(shingle_sets, 2) if is_near_duplicate(*pair)),
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component_roots.items()
    )


def test_edge_case_texts_and_threshold_boundary_match_brute_force(spark):
    words = [f"w{i}" for i in range(102)]
    long_text = prose(60_000, "long")
    texts = [
        prose(40, 0),
        prose(40, 0),
        None,
        None,
        "",
        " \n",
        "a",
        "A",
        "a b",
        "a\tB\n",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 300, 1),
        long_text[: len(long_text) // 2] + prose(30_000, "other end"),
    ]
    # The two slices share 85 and 84 of the full text's 100 shingles: at and just below the threshold.
    texts += [" ".join(words), " ".join(words[:87]), " ".join(words[16:])]
    texts = dict(enumerate(texts, -3))
    actual = sorted(
        near_duplicate_groups(build_documents_df(spark, texts), 3, 85).collect()
    )
    assert actual == brute_force_duplicate_groups(texts, 3, 85)
    assert [row.component_id for row in actual[-6:]] == [11, 11, 13, 14, 14, 16]


def test_dense_clusters_shared_templates_and_chains_match_brute_force(spark):
    original = prose(200, "crowd")
    template = prose(120, "template")
    chain = [prose(200, "chain")]
    texts = [replace_random_words(original, 1 + i % 6, i) for i in range(700)]
    texts += [f"{template} {prose(50, i // 2)} {i}" for i in range(300)]
    for i in range(40):
        chain.append(replace_random_words(chain[-1], 4, f"link {i}"))
    texts = dict(enumerate(texts + chain))
    groups_df = near_duplicate_groups(
        build_documents_df(spark, texts, odd=False), leaf_size=32
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 5, 80)


def test_document_stopped_early_in_dense_cluster_is_compared_with_rest_of_node(
    spark, monkeypatch
):
    def assign_to_single_node(roots, threshold, batches):
        for batch in filter(len, batches):
            yield pa.record_batch({"id": batch["id"], "node": [1] * len(batch)})

    # Force a single node so that a missed pair cannot be recovered through another path.
    monkeypatch.setattr(chosen_path, "_enter", assign_to_single_node)
    shared_words = [f"w{i}" for i in range(200)]
    texts = []
    for pair_id in range(200):
        pair_words = [f"own{pair_id}x{i}" for i in range(27)]
        # The second text has 193 of the first one's 227 words, but is not similar to the rest of the cluster.
        texts += [
            " ".join(shared_words + pair_words),
            " ".join(random.Random(pair_id).sample(shared_words, 166) + pair_words),
        ]
    texts = dict(enumerate(texts))
    groups_df = near_duplicate_groups(
        build_documents_df(spark, texts, odd=False), 1, 85, leaf_size=64
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 1, 85)


def test_sample_corpus_groups_match_brute_force(spark, test_data):
    sf_dir = str(test_data / "sf0.01")
    texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        queries.text_near_duplicates(spark, sf_dir).collect()
    ) == brute_force_duplicate_groups(texts, 3, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = build_documents_df(
        spark, {1: prose(99, 0), 2: replace_random_words(prose(99, 0), 1, 0), 3: None}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, prose(99, 0)),
        (3, None),
    ]


def test_higher_recall_requires_more_trees_and_invalid_threshold_raises(spark):
    assert (
        trees_for_recall(1.0, 0.999)
        == 1
        < trees_for_recall(0.8, 0.9)
        < trees_for_recall(0.8, 0.999)
    )
    with pytest.raises(ValueError):
        near_duplicate_groups(build_documents_df(spark, {}), min_percent=0)
