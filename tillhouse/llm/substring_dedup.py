"""Exact substring deduplication using prefix-partitioned suffix trees.

See Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011). A
corpus's suffix tree splits into independent subtrees, one per prefix. Frequent prefixes are extended until their
subtrees fit in a task's memory, and rare prefixes share a task. A subtree is represented by its sorted leaves and the
longest common prefix (LCP) of each leaf with the previous one. Leaves under a full-depth node mark the start of a
repeat, and overlapping repeats in a document are merged into maximal spans.

Three optimizations keep the trees small:

- Suffixes are truncated to one window. Each is encoded as one byte per word, followed by an eight-byte hash of the
  whole window that resolves collisions between the single-byte codes.
- Most suffixes are ruled out before sorting. Identical windows have the same anchor (their minimizer, the n-gram with
  the smallest hash), so a window whose anchor occurs nowhere else cannot repeat.
- The remaining candidate passages are deduplicated, so exact copies are indexed only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    matrix_to_binary_array,
    hash_windows,
    hash_words,
    mix64,
    get_parent_indices,
    concat_ranges,
    find_run_boundaries,
    split_words,
    slice_batches_by_text_size,
)
from tillhouse.llm.jobs import map_groups, deduplicate_by_key, stored
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize

# Number of suffixes to sample per group for partition planning, and the cap on the total. The plan only affects load
# balancing: an oversized group spills to disk during the sort and produces the same result.
_SAMPLE_PER_GROUP, _MAX_SAMPLE = 64, 2_000_000


class PrefixPartitionPlan(NamedTuple):
    """The lower-bound prefix of each group after the first, and the hot suffixes too frequent for a single group."""

    starts: np.ndarray
    hot: np.ndarray


def remove_repeated_spans(
    documents: DataFrame, window: int = 50, **options
) -> DataFrame:
    """Remove each document's ``repeated_spans`` and return ``doc_id, n_words, n_removed, text``.

    Spans are removed with their trailing whitespace; all other bytes are preserved. Null text becomes an empty string.
    """
    texts = _prepare_texts(documents)
    spans = repeated_spans(texts, window, **options)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    joined = texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


@stored
def repeated_spans(
    documents: DataFrame, window: int = 50, group_size: int = 250_000
) -> DataFrame:
    """Return ``doc_id, start, end`` for the maximal word ranges (0-based, end-exclusive) covered by repeated windows.

    A window is ``window`` consecutive words. It is repeated if it also occurs elsewhere, in the same document or
    another. Every occurrence is reported, including the first. ``group_size`` is the target suffix count per task.

    Null texts and texts shorter than a window have no spans, and long texts are never truncated. Rows with a null
    ``doc_id`` are dropped, and rows that share one are deduplicated, keeping the text that sorts last. Other columns
    are ignored, and empty input produces an empty result.
    """
    if window < 1 or group_size < 1:
        raise ValueError("need window >= 1 and group_size >= 1")
    candidates = materialize(
        _find_candidate_passages(_prepare_texts(documents), window)
    ).frame
    deduplicated = candidates.groupBy("digest", "words", "text").agg(
        (F.count("*") > 1).alias("repeated")
    )
    passages = materialize(
        deduplicated.withColumn("passage", F.monotonically_increasing_id())
    ).frame

    suffix_count = passages.agg(F.sum(F.col("words") - window + 1)).first()[0] or 1
    rate = min(1.0, _SAMPLE_PER_GROUP / group_size, _MAX_SAMPLE / suffix_count)
    passage_texts = passages.select("passage", "repeated", "text")
    sample = passage_texts.mapInArrow(
        partial(_sample_suffixes, window, rate), "suffix binary"
    ).toArrow()["suffix"]
    plan = plan_prefix_partitions(
        _to_byte_matrix(sample.combine_chunks(), window),
        max(group_size * rate, _SAMPLE_PER_GROUP),
    )

    schema = "group int, suffix binary, passage long, offset int, repeated boolean"
    suffixes = passage_texts.mapInArrow(
        partial(_partition_suffixes, window, plan), schema
    )
    subtrees = (
        suffixes.repartitionById(len(plan.starts) + 1, "group")
        .drop("group")
        .sortWithinPartitions("suffix")
    )
    matches = subtrees.mapInArrow(
        partial(_find_repeated_suffixes, window), "passage long, offset int"
    )
    repeats = map_groups(
        matches,
        ["passage"],
        partial(_find_maximal_repeats, window),
        "passage long, first long, last long",
    )

    repeats_with_digest = repeats.join(passages.select("passage", "digest"), "passage")
    spans = join_skewed(
        candidates.select("doc_id", "start", "digest"), repeats_with_digest, ["digest"]
    )
    return spans.selectExpr("doc_id", "start + first AS start", "start + last AS end")


def plan_prefix_partitions(sample: np.ndarray, capacity: float) -> PrefixPartitionPlan:
    """Extend each prefix until it matches at most ``capacity`` sample rows, and pack adjacent prefixes into groups."""
    sorted_sample = (
        np.sort(_to_byte_strings(sample)).view(np.uint8).reshape(sample.shape)
    )
    starts, hot_suffixes, group_rows = [], [], 0
    stack = [(0, len(sorted_sample), 0)]
    while stack:
        start, end, depth = stack.pop()
        if end - start <= capacity:
            if group_rows + end - start > capacity:
                starts.append(sorted_sample[start, :depth].tobytes())
                group_rows = 0
            group_rows += end - start
        elif depth == sorted_sample.shape[1]:
            hot_suffixes.append(sorted_sample[start].tobytes())
        else:
            children = pairwise(
                start + find_run_boundaries(sorted_sample[start:end, depth])
            )
            stack += reversed([(low, high, depth + 1) for low, high in children])
    return PrefixPartitionPlan(
        *(
            np.array(prefixes, f"S{sample.shape[1]}")
            for prefixes in (starts, hot_suffixes)
        )
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, start, words, text, digest`` for passages covered by windows with a repeated anchor."""
    schema = "doc_id long, start int, end int, anchor long, occurrences int"
    runs = materialize(
        texts.mapInArrow(partial(_find_anchor_runs, window), schema)
    ).frame
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("all"))
        .filter("all > 1")
        .select("anchor")
    )
    candidates = join_skewed(
        runs, repeated_anchors.hint("shuffle_hash"), ["anchor"], "left_semi"
    )
    spans_by_doc = materialize(
        candidates.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
    )
    joined = texts.join(spans_by_doc.frame.hint("shuffle_hash"), "doc_id")
    passages = joined.mapInArrow(
        _extract_passages, "doc_id long, start long, words long, text binary"
    )
    return passages.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _find_anchor_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows sharing an anchor, with the anchor's occurrence count in the run."""
    ngram_size = max(1, 2 * window // 5)
    for batch in slice_batches_by_text_size(batches):
        words = split_words(batch["text"])
        ngram_hashes = hash_windows(hash_words(words), ngram_size)
        # Pack the position into the low 32 bits, so the minimum identifies the leftmost n-gram with the smallest hash.
        minimizers = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while (step := min(width, window - ngram_size + 1 - width)) > 0:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        row, offset = _find_window_starts(words, window)
        anchor_positions = minimizers[words.first[row] + offset].astype(np.uint32)
        bounds = find_run_boundaries(row, ngram_hashes[anchor_positions])
        first, last = bounds[:-1], bounds[1:] - 1
        runs = {
            "doc_id": batch["doc_id"].take(row[first]),
            "start": offset[first],
            "end": offset[last] + window,
            "anchor": ngram_hashes[anchor_positions[first]].view(np.int64),
            "occurrences": np.diff(
                np.searchsorted(find_run_boundaries(anchor_positions), bounds)
            ).astype(np.int32),
        }
        yield pa.record_batch(runs)


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        words = split_words(batch["text"])
        row, start, end = _merge_span_lists(batch["spans"])
        byte_ranges = zip(
            words.starts[words.first[row] + start],
            words.ends[words.first[row] + end - 1],
        )
        texts = pa.array(
            [words.data[low:high].tobytes() for low, high in byte_ranges], pa.binary()
        )
        doc_ids = batch["doc_id"].take(row)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start, "words": end - start, "text": texts}
        )


def _extract_suffixes(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return the row index, word offset, encoded bytes and position hash of each window-length suffix."""
    words = split_words(batch["text"])
    word_hashes = hash_words(words)
    row, offset = _find_window_starts(words, window)
    positions = words.first[row] + offset
    word_codes = sliding_window_view(word_hashes.astype(np.uint8), window)[positions]
    suffix_bytes = np.hstack(
        [word_codes, hash_windows(word_hashes, window)[positions, None].view(np.uint8)]
    )
    position_hashes = mix64(
        mix64(batch["passage"].to_numpy().view(np.uint64) + GOLDEN_GAMMA)[row]
        + offset.astype(np.uint64)
    )
    return row, offset, suffix_bytes, position_hashes


def _sample_suffixes(
    window: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        _, _, suffix_bytes, position_hashes = _extract_suffixes(batch, window)
        yield pa.record_batch(
            {
                "suffix": matrix_to_binary_array(
                    suffix_bytes[position_hashes / 2.0**64 < rate]
                )
            }
        )


def _partition_suffixes(
    window: int, plan: PrefixPartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign suffixes to groups by prefix. Hot suffixes are known repeats, so they can be spread across all groups."""
    for batch in slice_batches_by_text_size(batches):
        row, offset, suffix_bytes, position_hashes = _extract_suffixes(batch, window)
        suffixes = _to_byte_strings(suffix_bytes)
        is_hot = np.searchsorted(plan.hot, suffixes, "right") > np.searchsorted(
            plan.hot, suffixes, "left"
        )
        group_ids = np.searchsorted(plan.starts, suffixes, "right").astype(np.int32)
        group_ids[is_hot] = position_hashes[is_hot] % (len(plan.starts) + 1)
        columns = {
            "group": group_ids,
            "suffix": matrix_to_binary_array(suffix_bytes),
            "passage": batch["passage"].take(row),
            "offset": offset,
            "repeated": np.asarray(batch["repeated"])[row] | is_hot,
        }
        yield pa.record_batch(columns)


def _find_repeated_suffixes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan the sorted suffixes and emit those that equal an adjacent suffix or are already flagged as repeated."""
    last_leaf, last_was_emitted = None, False
    for batch in filter(len, batches):
        leaves = batch if last_leaf is None else pa.concat_batches([last_leaf, batch])
        suffix_bytes = _to_byte_matrix(leaves["suffix"], window)
        mismatches = suffix_bytes[1:] != suffix_bytes[:-1]
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), suffix_bytes.shape[1]
        )
        is_full_match = np.pad(lcp_lengths == suffix_bytes.shape[1], 1)
        is_repeated = (
            is_full_match[:-1] | is_full_match[1:] | np.asarray(leaves["repeated"])
        )
        is_repeated[0] &= not last_was_emitted
        last_leaf = leaves.slice(len(leaves) - 1)
        last_was_emitted = is_repeated[-1]
        yield leaves.select(["passage", "offset"]).filter(is_repeated)


def _find_maximal_repeats(
    window: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    offsets = batch["offset"].to_numpy()
    group_index, starts, ends = _merge_intervals(
        get_parent_indices(np.diff(bounds)), offsets, offsets + window
    )
    return pa.record_batch(
        {
            "passage": batch["passage"].take(bounds[group_index]),
            "first": starts,
            "last": ends,
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        words = split_words(batch["text"])
        row, start, end = _merge_span_lists(batch["spans"])
        low = words.starts[words.first[row] + start]
        high = np.minimum(
            np.append(words.starts, len(words.data))[words.first[row] + end],
            words.text_starts[row + 1],
        )
        removed_bytes = (
            np.bincount(row + 1, high - low, len(batch) + 1).cumsum().astype(np.int64)
        )
        buffers = map(
            pa.py_buffer,
            (
                words.text_starts - removed_bytes,
                np.delete(words.data, concat_ranges(low, high - low)),
            ),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(row, end - start, len(batch)).astype(np.int64),
            "text": pa.LargeStringArray.from_buffers(len(batch), *buffers).cast(
                batch["text"].type
            ),
        }
        yield pa.record_batch(columns)


def _find_window_starts(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and starting word offset of every window."""
    counts = np.maximum(words.counts - window + 1, 0)
    return get_parent_indices(counts), concat_ranges(0, counts).astype(np.int32)


def _merge_span_lists(span_lists: pa.Array) -> tuple[np.ndarray, ...]:
    spans = span_lists.flatten()
    rows = get_parent_indices(span_lists.value_lengths().fill_null(0).to_numpy())
    return _merge_intervals(
        rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )


def _merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each row."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _to_byte_matrix(suffixes: pa.Array, window: int) -> np.ndarray:
    width = window + 8
    fixed_width = suffixes.cast(pa.binary(width))
    data = np.frombuffer(
        fixed_width.buffers()[1] or b"",
        np.uint8,
        len(fixed_width) * width,
        fixed_width.offset * width,
    )
    return data.reshape(len(fixed_width), width)


def _to_byte_strings(byte_matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(byte_matrix).view(f"S{byte_matrix.shape[1]}").ravel()
