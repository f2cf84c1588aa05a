"""Tests for incremental token counts against re-encoding the full edited text."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import build_documents_df, prose
from tillhouse.llm.token_counts import (
    SegmentTree,
    apply_edits,
    build_trees,
    count_tokens,
    with_edits,
)

# Fragments that cause pre-tokens to merge or split at their boundaries.
FRAGMENTS = [
    *" \n\xa0\x1c\x85's",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "12",
    "!?",
    "é",
    "日本",
    "🙂",
    "a" * 90,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@cache
def tokenizer() -> Tokenizer:
    """Load the same vocabulary with Hugging Face Tokenizers as an independent reference."""
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference.encode_special_tokens = True
    return reference


def count(text):
    return len(tokenizer().encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(
    TEXTS, st.lists(st.tuples(st.floats(0, 1), st.integers(0, 200), TEXTS), max_size=6)
)
def test_segment_tree_root_matches_full_recount_after_each_edit(text, edits):
    tree = SegmentTree.of_text(text, count)
    for start_fraction, length, replacement in edits:
        start = int(start_fraction * len(text))
        end = min(start + length, len(text))
        tree.edit(text, start, end, replacement, count)
        text = text[:start] + replacement + text[end:]
        assert (tree.char_sums[1], tree.token_sums[1]) == (len(text), count(text))


def test_counts_tokens_for_each_edge_case_row(spark):
    docs_df = build_documents_df(
        spark,
        {
            1: "It's <|endoftext|>  two\n",
            2: None,
            3: "",
            4: prose(50_000, 0),
            5: "x" * 100_000,
        },
    )
    expected = sorted(
        ((row.doc_id, count(row.text)) for row in docs_df.collect()), key=str
    )
    for counts_df in (
        count_tokens(docs_df),
        build_trees(docs_df).select("doc_id", "n_tokens"),
    ):
        assert sorted(map(tuple, counts_df.collect()), key=str) == expected


def test_applies_edits_to_persisted_trees_incrementally(spark, tmp_path):
    long_text = prose(50_000, 0)
    build_trees(
        build_documents_df(spark, {1: long_text, 2: None, 3: None, 4: "abc"}, odd=False)
    ).write.parquet(f"{tmp_path}/t")
    edits = [
        (1, 2, 0, 4, ""),
        (1, 1, 200_000, 10, " new words "),
        (2, 1, 9, 9, "born"),
        (4, 1, None, 1, "x"),
    ]
    edits += [
        (4, 2, -1, 2, None),
        (4, 3, 99, None, "!"),
        (9, 1, 0, 0, "no such document"),
    ]
    edits = spark.createDataFrame(
        edits, "doc_id long, edit_no int, start int, length int, replacement string"
    )
    actual = sorted(
        apply_edits(with_edits(spark.read.parquet(f"{tmp_path}/t"), edits)).collect()
    )
    edited_text = f"{long_text[4:200_000]} new words {long_text[200_010:]}"
    assert [row.text for row in actual] == [edited_text, "born", None, "bc!"]
    assert [row.n_tokens for row in actual] == [count(row.text) for row in actual]
    assert (
        actual[0].n_tokens_before == count(long_text)
        and 0 < actual[0].encoded_chars < 500
    )


def test_empty_table_produces_no_trees(spark):
    edits = spark.createDataFrame(
        [], "doc_id long, edit_no int, start int, length int, replacement string"
    )
    assert (
        apply_edits(
            with_edits(build_trees(build_documents_df(spark, {})), edits)
        ).collect()
        == []
    )
