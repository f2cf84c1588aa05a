"""Incremental token counting that handles edits without re-encoding whole documents.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. A pre-token always ends where
whitespace follows a non-whitespace character, so splitting a text into segments there preserves its total token count.
Each document stores a segment tree of the character and token counts of those segments. An edit locates the affected
segments using the character sums, re-encodes only those segments, and updates their ancestors.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from operator import add
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_batches_by_text_size

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenization regex used by the byte-level BPE vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A segment takes this many characters, then extends to the next word end. Unlike the tokenizer, Python treats the
# separators U+001C to U+001F as whitespace, so the regex handles them explicitly.
SEGMENT_CHARS = 96
_SEGMENT_RE = re.compile(
    rf".{{1,{SEGMENT_CHARS}}}[^\S\x1c-\x1f]*[\S\x1c-\x1f]*", re.DOTALL
)

_TREE_SCHEMA = "doc_id long, text string, n_tokens long, encoded_chars long, char_sums array<int>, token_sums array<int>"


class SegmentTree:
    """Character and token sums, stored as two complete binary trees in heap layout. Unused leaves are zero."""

    def __init__(self, char_sums: list[int], token_sums: list[int]):
        self.char_sums = char_sums
        self.token_sums = token_sums

    @classmethod
    def of_text(cls, text: str, token_counter: Callable[[str], int]) -> SegmentTree:
        """Build a tree by encoding every segment of ``text``."""
        segments = _SEGMENT_RE.findall(text)
        return cls(
            _build_sum_tree(list(map(len, segments))),
            _build_sum_tree(list(map(token_counter, segments))),
        )

    def edit(
        self,
        text: str,
        start: int,
        end: int,
        replacement: str,
        token_counter: Callable[[str], int],
    ) -> int:
        """Update the tree for a replacement of ``text[start:end]`` and return the number of characters re-encoded.

        The re-encoded region includes the segments containing the characters on either side of the edit. Its first
        and last characters are therefore unchanged, which keeps its outer segment boundaries valid.
        """
        first_leaf, region_start = self._find(max(start - 1, 0))
        last_leaf, last_start = self._find(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_start + self.char_sums[last_leaf]]
        )
        segments = _SEGMENT_RE.findall(region)
        leaf_count = last_leaf - first_leaf + 1
        if sum(map(len, segments[leaf_count - 1 :])) <= 4 * SEGMENT_CHARS:
            segments[leaf_count - 1 :] = ["".join(segments[leaf_count - 1 :])]
        segments += [""] * (leaf_count - len(segments))
        self.char_sums = _replace_leaves(
            self.char_sums, first_leaf, last_leaf, list(map(len, segments))
        )
        self.token_sums = _replace_leaves(
            self.token_sums, first_leaf, last_leaf, list(map(token_counter, segments))
        )
        return len(region)

    def _find(self, offset: int) -> tuple[int, int]:
        """Return the index of the leaf containing ``offset`` and the text offset at which its segment starts."""
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if start + self.char_sums[node] <= offset:
                start += self.char_sums[node]
                node += 1
        return node, start


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id, n_tokens`` per row, for texts that will not be edited. See ``build_trees`` for input rules."""
    return _prepare_texts(documents).mapInArrow(
        partial(_count_batch_tokens, _read_ranks(vocabulary)),
        "doc_id long, n_tokens long",
    )


def build_trees(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id, text, n_tokens, encoded_chars, char_sums, token_sums`` per row, to persist for later edits.

    ``vocabulary`` is the path to a ``.tiktoken`` rank file on the machine that starts the job. It defaults to a file in
    the ``TOKENIZER_DIR`` directory. Special tokens are encoded as ordinary text, and invalid UTF-8 becomes U+FFFD.

    Null and empty texts have zero tokens, and long texts are never truncated. Each row is counted independently, even
    if its id is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    return _prepare_texts(documents).mapInArrow(
        partial(_build_batch_trees, _read_ranks(vocabulary)), _TREE_SCHEMA
    )


def with_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Attach each document's sorted ``edits`` from a table of ``doc_id, edit_no, start, length, replacement``."""
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("edit_no", "start", "length", "replacement"))
    )
    return trees.drop("edits").join(
        edits.groupBy("doc_id").agg(sorted_edits.alias("edits")), "doc_id", "left"
    )


def apply_edits(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply the ``edits`` column and return the updated ``build_trees`` table, plus ``n_tokens_before``.

    A row's edits apply sequentially, each to the previous result: ``replacement`` replaces ``length`` code points from
    the 0-based ``start``. Ranges are clamped to the text. Edits with a null ``start`` are skipped, a null length means
    0 and a null replacement means an empty string. Null text is treated as empty if edited, and otherwise stays null.
    """
    df = trees.select("doc_id", "text", "char_sums", "token_sums", "edits")
    return df.mapInArrow(
        partial(_apply_batch_edits, _read_ranks(vocabulary)),
        f"{_TREE_SCHEMA}, n_tokens_before long",
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )


def _read_ranks(vocabulary: str | None) -> bytes:
    return Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


def _with_token_counter(
    ranks: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Callable]]:
    """Yield each batch slice with a token-counting function. The tokenizer is built lazily, so empty tasks skip it."""
    encoding = None
    for batch in slice_batches_by_text_size(batches):
        if encoding is None:
            merges = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, ranks.splitlines())
            }
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=PRE_TOKENIZER_PATTERN,
                mergeable_ranks=merges,
                special_tokens={},
            )
        yield batch, lambda text, encode=encoding.encode_ordinary: len(encode(text))


def _count_batch_tokens(
    ranks: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, token_counter in _with_token_counter(ranks, batches):
        counts = [token_counter(text or "") for text in batch["text"].to_pylist()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})


def _build_batch_trees(
    ranks: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, token_counter in _with_token_counter(ranks, batches):
        trees = [
            SegmentTree.of_text(text or "", token_counter)
            for text in batch["text"].to_pylist()
        ]
        yield _trees_to_record_batch(
            batch["doc_id"], batch["text"], trees, [tree.char_sums[1] for tree in trees]
        )


def _apply_batch_edits(
    ranks: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, token_counter in _with_token_counter(ranks, batches):
        sums = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("char_sums", "token_sums")
        )
        trees = [
            SegmentTree(char_sums.tolist(), token_sums.tolist())
            for char_sums, token_sums in zip(*sums)
        ]
        texts = batch["text"].to_pylist()
        encoded_chars = [0] * len(batch)
        tokens_before = [tree.token_sums[1] for tree in trees]
        for row, edits in enumerate(batch["edits"].to_pylist()):
            for edit in edits or ():
                if edit and edit["start"] is not None:
                    text = texts[row] or ""
                    replacement = edit["replacement"] or ""
                    start = min(max(edit["start"], 0), len(text))
                    end = min(
                        max(edit["start"] + (edit["length"] or 0), start), len(text)
                    )
                    encoded_chars[row] += trees[row].edit(
                        text, start, end, replacement, token_counter
                    )
                    texts[row] = text[:start] + replacement + text[end:]
        edited_batch = _trees_to_record_batch(
            batch["doc_id"], pa.array(texts, batch["text"].type), trees, encoded_chars
        )
        yield edited_batch.append_column("n_tokens_before", pa.array(tokens_before))


def _trees_to_record_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    trees: list[SegmentTree],
    encoded_chars: list[int],
) -> pa.RecordBatch:
    columns = {
        "doc_id": doc_ids,
        "text": texts,
        "n_tokens": [tree.token_sums[1] for tree in trees],
        "encoded_chars": encoded_chars,
        "char_sums": pa.array([tree.char_sums for tree in trees], pa.list_(pa.int32())),
        "token_sums": pa.array(
            [tree.token_sums for tree in trees], pa.list_(pa.int32())
        ),
    }
    return pa.record_batch(columns)


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a sum tree over ``leaves``, with the root at index 1 and the children of node i at 2i and 2i + 1."""
    tree = level = leaves + [0] * (
        (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
    )
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


def _replace_leaves(
    tree: list[int], first: int, last: int, leaves: list[int]
) -> list[int]:
    """Replace a range of leaves and update their ancestors. Rebuild the tree if the new leaves overflow the range."""
    if len(leaves) > last - first + 1:
        return _build_sum_tree(
            [
                leaf
                for leaf in tree[len(tree) // 2 : first] + leaves + tree[last + 1 :]
                if leaf
            ]
        )
    tree[first : last + 1] = leaves
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree
