"""Tests for fuzzy line deduplication, validated against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    replace_random_words,
    build_documents_df,
    find_component_roots,
    prose,
)
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    drop_repeated_lines,
    compute_line_fingerprints,
)
from tillhouse.scratch import materialize


def normal_words(line):
    return re.findall(r"[^\W_]+", line.lower())


def compute_reference_simhashes(spark, lines):
    """Compute each line's SimHash by a bit-by-bit majority vote over the hashes of its distinct words."""
    vocabulary_df = spark.createDataFrame(
        [(word,) for word in set().union(*lines)], "word string"
    )
    word_hashes = dict(vocabulary_df.select("word", F.xxhash64("word")).collect())
    votes = (
        np.array([word_hashes[word] for word in set(line)])[:, None] >> np.arange(64)
        & 1
        for line in lines
    )
    return [
        sum(1 << int(bit) for bit in np.flatnonzero(2 * bits.sum(axis=0) > len(bits)))
        for bits in votes
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, config):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    words = {line_key: normal_words(line) for line_key, line in lines.items()}

    def is_near_duplicate(a, b):
        max_length = max(len(words[a]), len(words[b]))
        return (
            100 * (max_length - edit_distance(words[a], words[b]))
            >= config.min_percent * max_length
        )

    component_roots = find_component_roots(
        lines, (pair for pair in combinations(lines, 2) if is_near_duplicate(*pair))
    )
    return {
        doc_id: "\n".join(
            lines[line_key]
            for line_key in lines
            if line_key[0] == doc_id and component_roots[line_key] == line_key
        )
        for doc_id in texts
    }


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs whose edit distance is computed in each pass."""
    pair_counts = []
    original_fn = line_dedup._spellings

    def record_pair_count(encoded_df, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_fn(encoded_df, pairs_df)

    monkeypatch.setattr(line_dedup, "_spellings", record_pair_count)
    return pair_counts


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *(prose(count, count) for count in range(1, 40)),
        " ".join(map(str, range(30_000))),
    ]
    actual = (
        compute_line_fingerprints(
            build_documents_df(spark, dict(enumerate(texts)), odd=False)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == compute_reference_simhashes(
        spark, list(map(normal_words, texts))
    )


def test_variant_clusters_match_brute_force(spark):
    base_line = prose(30, "common")
    chain = [prose(40, "chain")]
    for i in range(25):
        chain.append(replace_random_words(chain[-1], 1, f"link {i}"))
    # The first line in the cluster's buckets has the same words in reverse order, so it matches no cluster member.
    reversed_line = " ".join(reversed(base_line.split()))
    lines = [
        reversed_line,
        *(replace_random_words(base_line, i % 4, i) for i in range(90)),
        *chain,
    ]
    lines += [replace_random_words(reversed_line, 1, i) for i in range(10)]
    texts = {
        doc_id: f"{prose(12, doc_id)}\n{line}" for doc_id, line in enumerate(lines)
    }
    actual = {
        row.doc_id: row.text
        for row in dedup_lines(build_documents_df(spark, texts, odd=False)).collect()
    }
    assert actual == brute_force_line_dedup(texts, LineMatchConfig())
    assert actual[0] == texts[0] and actual[1] == texts[1]
    assert sum("\n" not in text for text in actual.values()) > 70


def test_detects_single_word_substitution_at_every_position_and_length(spark):
    pairs = []
    for length in range(1, 41):
        for position in range(length):
            line = [f"w{length}x{position}x{i}" for i in range(length)]
            pairs.append(
                (
                    " ".join(line),
                    " ".join([*line[:position], f"new{length}", *line[position + 1 :]]),
                )
            )
    docs_df = build_documents_df(
        spark, dict(enumerate(map("\n".join, pairs))), odd=False
    )
    actual = [row.text for row in sorted(dedup_lines(docs_df).collect())]
    # In lines shorter than five words, one substitution exceeds the 20% edit distance limit.
    assert actual == [
        line if len(line.split()) >= 5 else f"{line}\n{variant}"
        for line, variant in pairs
    ]


def test_detects_scattered_edits_only_within_threshold(spark):
    texts = {}
    for length in [*range(3, 32), 64, 130]:
        for num_edits in range(1, length // 4 + 2):
            for edit_template in ("", "{0}new", "{0} {0}new"):
                line = [f"w{len(texts)}x{i}" for i in range(length)]
                edit_positions = {
                    (2 * i + 1) * length // (2 * num_edits) for i in range(num_edits)
                }
                variant = [
                    edit_template.format(word) if position in edit_positions else word
                    for position, word in enumerate(line)
                ]
                texts[len(texts)] = f"{' '.join(line)}\n{' '.join(variant)}"
    actual = {
        row.doc_id: row.text
        for row in dedup_lines(build_documents_df(spark, texts, odd=False)).collect()
    }
    assert actual == {
        doc_id: brute_force_line_dedup({doc_id: text}, LineMatchConfig())[doc_id]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("min_percent", [60, 67, 80])
def test_small_vocabulary_lines_match_brute_force(spark, min_percent):
    rng, lines = random.Random(min_percent), []
    for group_id in range(40):
        vocabulary = [
            "common",
            *(f"w{group_id // 2}x{i}" for i in range(rng.randint(1, 9))),
        ]
        line = rng.choices(vocabulary, k=rng.randint(2, 20))
        for _ in range(5):
            lines.append(" ".join(line) or "common")
            for _ in range(rng.randint(1, 6)):
                position = rng.randint(0, len(line))
                line[position : position + rng.randint(0, 1)] = rng.choices(
                    vocabulary, k=rng.randint(0, 1)
                )
    texts = dict(enumerate(rng.sample(lines, len(lines))))
    config = LineMatchConfig(min_percent)
    actual = {
        row.doc_id: row.text
        for row in dedup_lines(
            build_documents_df(spark, texts, odd=False), config
        ).collect()
    }
    assert actual == brute_force_line_dedup(texts, config)


def test_smaller_blocks_detect_most_short_line_variants(spark):
    originals = [prose(10, i) for i in range(50)]
    texts = dict(
        enumerate(
            [*originals, *(replace_random_words(line, 1, line) for line in originals)]
        )
    )
    config = LineMatchConfig(blocks=8, max_distance=14)
    actual = {
        row.doc_id: row.text
        for row in dedup_lines(
            build_documents_df(spark, texts, odd=False), config
        ).collect()
    }
    assert actual == brute_force_line_dedup(texts, config)
    assert [actual[doc_id] for doc_id in range(50)] == originals
    assert sum(not text for text in actual.values()) >= 35


@pytest.mark.parametrize(
    "options",
    [{"min_percent": 0}, {"matching_blocks": 0}, {"blocks": 1}, {"blocks": 65}],
)
def test_rejects_invalid_match_config(options):
    with pytest.raises(ValueError, match="need"):
        LineMatchConfig(**options)


def test_handles_edge_case_lines_and_rows(spark):
    long_line = prose(5000, "long")
    longer_line = " ".join(map(str, range(70_000)))
    texts = {
        5: "Tom and Jerry\n\n***\nKept here.\ntom, AND  jerry!\r",
        6: "***\n\nTOM AND JERRY",
        7: "kept here",
        8: None,
        9: "",
        10: f"{long_line}\n{longer_line}",
        11: f"{longer_line}\nown\n{replace_random_words(long_line, 3, 0)}",
    }
    assert sorted(dedup_lines(build_documents_df(spark, texts)).collect()) == [
        (5, "Tom and Jerry\n\n***\nKept here.", 5, 1),
        (6, "***\n", 3, 1),
        (7, "", 1, 1),
        (8, None, 0, 0),
        (9, "", 1, 0),
        (10, texts[10], 2, 0),
        (11, "own", 3, 2),
    ]


def test_preserves_columns_and_drops_only_fully_duplicated_documents(spark):
    docs_df = build_documents_df(
        spark, {1: "one two", 2: "One two\n", 3: "one two\nthree", 4: None}
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.select("doc_id", "text", "removed").collect()) == [
        (1, "one two", "extra"),
        (3, "three", "extra"),
        (4, None, "extra"),
    ]


def test_small_edge_set_is_not_coalesced_to_single_partition(spark, monkeypatch):
    docs_df = build_documents_df(
        spark, {1: prose(20, 0), 2: replace_random_words(prose(20, 0), 1, 0)}, odd=False
    )

    def mock_coalesce(df, num_partitions):
        assert df.isEmpty(), "the links went to one task"
        return df

    monkeypatch.setattr(type(docs_df), "coalesce", mock_coalesce)
    assert sorted(dedup_lines(docs_df).select("doc_id", "n_removed").collect()) == [
        (1, 0),
        (2, 1),
    ]


def test_repetitive_lines_avoid_all_pairs_comparison(spark, compared):
    # Synthetic spam: sentences sharing only "of the", each repeated 40 times, and single-word runs of varying length.
    sentences = [
        f"of the {' '.join(f'w{doc_id}x{i}' for i in range(8))} " * 40
        for doc_id in range(100)
    ]
    runs = ["spam " * length for length in range(100, 300)]
    deduped_df = dedup_lines(
        build_documents_df(spark, dict(enumerate([*sentences, *runs])), odd=False)
    )
    assert [row.n_removed for row in sorted(deduped_df.collect())] == [0] * 101 + [
        1
    ] * 199
    assert sum(compared) < 4 * len(runs)


def test_ngram_ranking_uses_word_frequencies_from_all_lines(spark, capsys):
    # Across 90,000 lines, word codes 1 to 200 occur once and word codes 1001 to 1200 occur twice.
    code_expr = "int(CASE WHEN id < 200 THEN id + 1 WHEN id < 600 THEN id % 200 + 1001 ELSE 0 END)"
    encoded_df = spark.range(90_000).selectExpr(
        f"{code_expr} AS place", f"array({code_expr}) AS codes"
    )
    ranked_df = (
        line_dedup._rank_ngrams_by_rarity(materialize(encoded_df).frame, 1)
        .selectExpr("place", "grams[0]")
        .distinct()
    )
    frequency_levels = {code: ngram >> 48 for code, ngram in ranked_df.collect()}
    seen_once_levels, seen_twice_levels = (
        {frequency_levels[code] for code in range(start, start + 200)}
        for start in (1, 1001)
    )
    assert (
        max(seen_once_levels)
        < min(seen_twice_levels)
        == max(seen_twice_levels)
        < frequency_levels[0]
    )
    ranked_df.explain()
    plan = capsys.readouterr().out
    assert len(plan) < 50_000 and " AS table#" not in plan


def test_shared_boilerplate_avoids_all_pairs_join_without_missing_matches(
    spark, compared, monkeypatch
):
    # Each line is a 19-word prefix plus synthetic boilerplate, allowing 15 edits. Only near-duplicate pairs share the
    # other four prefix words, none of them adjacent, so these pairs collide only in the boilerplate's buckets.
    boilerplate = [f"p{i}" for i in range(60)]
    prefixes = [
        [f"t{doc_id // 2}x{i}" if i % 5 == 1 else f"w{doc_id}x{i}" for i in range(19)]
        for doc_id in range(300)
    ]
    join_row_counts = []
    original_fn = line_dedup._links

    def record_join_row_count(left_df, right_df, join_condition, *args):
        join_row_counts.append(
            left_df.alias("own").join(right_df.alias("other"), join_condition).count()
        )
        return original_fn(left_df, right_df, join_condition, *args)

    monkeypatch.setattr(line_dedup, "_links", record_join_row_count)
    texts = {
        doc_id: " ".join([*prefix, *boilerplate])
        for doc_id, prefix in enumerate(prefixes)
    }
    deduped_df = dedup_lines(build_documents_df(spark, texts, odd=False))
    assert [row.n_removed for row in sorted(deduped_df.collect())] == [0, 1] * 150
    assert sum(compared) < 4 * len(texts)
    assert sum(join_row_counts) < 30 * len(texts)


def test_ngram_counts_use_partial_aggregation_and_single_join_key(spark, capsys):
    line_key_expr = "named_struct('doc_id', id, 'line_no', 0) AS place"
    encoded_df = materialize(
        spark.range(10).selectExpr(
            line_key_expr, "sequence(int(id), int(id) + 9) AS codes"
        )
    ).frame
    line_dedup._compute_frequency_levels(encoded_df, 2).explain()
    pre_union_plan = capsys.readouterr().out.split("Union")[1]
    assert pre_union_plan.count("partial_count") == 2
    line_dedup._assign_ngram_buckets(encoded_df, LineMatchConfig()).explain()
    sort_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "- Sort [" in node
    ]
    assert [node.count(" ASC ") for node in sort_nodes] == [1, 1]


def test_skips_word_counts_for_lines_resolved_in_first_pass(spark, monkeypatch):
    row_counts, original_fn = [], line_dedup._tallies

    def record_row_count(encoded_df):
        row_counts.append(encoded_df.count())
        return original_fn(encoded_df)

    monkeypatch.setattr(line_dedup, "_tallies", record_row_count)
    texts = {
        doc_id: " ".join([*(f"w{doc_id // 2}x{i}" for i in range(19)), f"end{doc_id}"])
        for doc_id in range(40)
    }
    deduped_df = dedup_lines(build_documents_df(spark, texts, odd=False))
    assert [row.n_removed for row in sorted(deduped_df.collect())] == [0, 1] * 20
    assert sum(row_counts) == 0
