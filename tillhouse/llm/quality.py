"""A quality classifier that labels each line as good or bad using a conditional random field (CRF).

Line features are language-independent: character classes, word lengths and word repetition. The CRF uses the features
of each line and its two neighbours. A document's score is the expected fraction of its characters that belong to good
lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TokenizedTexts,
    hash_words,
    get_parent_indices,
    concat_ranges,
    find_run_boundaries,
    split_words,
    slice_batches_by_text_size,
)
from tillhouse.llm.chain_crf import fit, compute_marginals
from tillhouse.llm.jobs import deduplicate_by_key
from tillhouse.llm.vectors import as_lists, as_matrix
from tillhouse.scratch import materialize, temporary_scratch

# Character classes by byte. A non-ASCII character counts as lowercase via its leading byte; unlisted bytes are symbols.
(
    _SYMBOL,
    _SMALL,
    _CAPITAL,
    _DIGIT,
    _STOP,
    _EXCLAMATION,
    _PUNCTUATION,
    _SPACE,
    _CONTINUATION,
) = _KINDS = range(9)
_BYTES_BY_CHAR_CLASS = {
    _SMALL: ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    _CAPITAL: ascii_uppercase.encode(),
    _DIGIT: digits.encode(),
    _STOP: b".",
    _EXCLAMATION: b"!?",
    _PUNCTUATION: b",;:'\"()-",
    _SPACE: b" \t\n\v\f\r",
    _CONTINUATION: bytes(range(0x80, 0xC0)),
}
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class in _BYTES_BY_CHAR_CLASS
                if byte in _BYTES_BY_CHAR_CLASS[char_class]
            ),
            _SYMBOL,
        )
        for byte in range(256)
    ]
)

# A line inherits its document's label unless a per-line model gives that label a probability below this threshold.
_LABEL_UNCERTAINTY = 0.2
# Training splits long documents into chains of this many lines. All first chains are sampled before any second chain.
_CHAIN_LINES = 500


class QualityModel(NamedTuple):
    """Feature standardization parameters, CRF weights, and the coupling between neighbouring labels."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float


class _LineFeatures(NamedTuple):
    """Non-blank lines of a batch: the count per text, and each line's number, character count and features."""

    per_text: np.ndarray
    numbers: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def train_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 120_000,
    penalty: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train the CRF on a ``doc_id, quality`` label table, where 1 is good and 0 is bad.

    Training uses at most ``max_lines`` lines from a random sample of up to ``max_documents`` labelled documents; only
    those lines' features are collected to the driver. Each line starts with its document's label. A per-line model then
    flips labels that are clearly wrong, such as a well-formed footer on a junk page, so the CRF also learns how often
    labels change.

    Labels other than 0 and 1, null ids and blank texts are ignored. If an id has multiple labels, the lowest is used.
    With no training data, the model assigns every line a probability of 0.5.
    """
    texts_df = deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    quality = F.col("quality").cast("int")
    valid_labels_df = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("quality"))
    )
    candidates_df = valid_labels_df.join(
        texts_df.select("doc_id"), "doc_id"
    ).withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
    sample_df = texts_df.join(
        F.broadcast(candidates_df.orderBy("lot").limit(max_documents)), "doc_id"
    ).drop("doc_id")
    features_df = sample_df.mapInArrow(
        _featurize_sample, "lot long, line_no long, quality int, features array<float>"
    )
    sort_keys = ["chain", "lot", "line_no"]
    with temporary_scratch(documents.sparkSession):
        features_df = materialize(
            features_df.withColumn("chain", F.floor(F.col("line_no") / _CHAIN_LINES))
        ).frame
        sampled_keys_df = (
            features_df.select(*sort_keys).orderBy(*sort_keys).limit(max_lines)
        )
        lines = features_df.join(F.broadcast(sampled_keys_df), sort_keys).toArrow()
    if not len(lines):
        num_features = _extract_line_features(pa.array([""])).features.shape[1]
        return QualityModel(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(3 * num_features + 1),
            0.0,
        )
    lines = lines.sort_by([(name, "ascending") for name in sort_keys])
    chain_lengths = np.diff(
        find_run_boundaries(lines["chain"].to_numpy(), lines["lot"].to_numpy())
    )
    return _fit_lines(
        as_matrix(lines["features"]),
        lines["quality"].to_numpy(),
        chain_lengths,
        penalty,
    )


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score, bad_lines`` per row, where ``bad_lines`` holds zero-based indices of lines predicted bad.

    Blank lines are not labelled, and null or blank text scores 0. Text is never truncated. Each row is scored
    independently, even if its id is null or duplicated. Other columns are ignored, and empty input returns an empty
    result.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        partial(_score_rows, model), "doc_id long, score double, bad_lines array<long>"
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.7
) -> DataFrame:
    """Keep rows whose ``score_documents`` score is at least ``min_score``, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            yield batch.filter(_score_texts(model, batch["text"])[0] >= min_score)

    packed_df = documents.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    filtered_df = packed_df.mapInArrow(filter_batches, packed_df.schema)
    return filtered_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _fit_lines(
    features: np.ndarray, labels: np.ndarray, chain_lengths: np.ndarray, penalty: float
) -> QualityModel:
    # Floor the standard deviation so that a feature that is nearly constant in the sample cannot dominate predictions.
    mean = features.mean(axis=0, dtype=np.float64)
    std = np.maximum(features.std(axis=0, dtype=np.float64), 0.05)
    context_features = _with_neighbour_features((features - mean) / std, chain_lengths)
    line_features = np.ascontiguousarray(context_features[:, : len(mean) + 1])
    singleton_lengths = np.ones(len(labels), np.int64)
    prob_good = compute_marginals(
        line_features @ fit(line_features, labels, singleton_lengths, penalty)[0],
        singleton_lengths,
        0.0,
    )
    corrected_labels = np.where(
        np.abs(prob_good - labels) > 1 - _LABEL_UNCERTAINTY, 1 - labels, labels
    )
    return QualityModel(
        mean, std, *fit(context_features, corrected_labels, chain_lengths, penalty)
    )


def _score_texts(model: QualityModel, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    lines = _extract_line_features(texts)
    emission_scores = (
        _with_neighbour_features(
            (lines.features - model.centre) / model.spread, lines.per_text
        )
        @ model.weights
    )
    prob_good = compute_marginals(emission_scores, lines.per_text, model.coupling)
    text_indices = get_parent_indices(lines.per_text)
    total_chars = np.maximum(np.bincount(text_indices, lines.chars, len(texts)), 1)
    bad_offsets = np.searchsorted(
        text_indices[prob_good < 0.5], np.arange(len(texts) + 1)
    ).astype(np.int32)
    # Round off floating-point noise from matrix products, which varies with the other texts in the batch.
    scores = np.round(
        np.bincount(text_indices, prob_good * lines.chars, len(texts)) / total_chars, 9
    )
    return scores, pa.ListArray.from_arrays(bad_offsets, lines.numbers[prob_good < 0.5])


def _score_rows(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        scores, bad_lines = _score_texts(model, batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "bad_lines": bad_lines}
        )


def _featurize_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        lines = _extract_line_features(batch["text"])
        text_indices = get_parent_indices(lines.per_text)
        columns = {
            "lot": batch["lot"].take(text_indices),
            "line_no": lines.numbers,
            "quality": batch["quality"].take(text_indices),
            "features": as_lists(lines.features),
        }
        yield pa.record_batch(columns)


def _with_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Stack a bias term with current, previous and next line features, using the current line at chain boundaries."""
    line_idx = np.arange(len(features))
    position = concat_ranges(0, chain_lengths)
    chain_length = chain_lengths.repeat(chain_lengths)
    prev_features = features[line_idx - (position > 0)]
    next_features = features[line_idx + (position < chain_length - 1)]
    return np.hstack(
        [np.ones((len(features), 1)), features, prev_features, next_features]
    )


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    lines = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
    line_counts = lines.value_lengths().to_numpy()
    words = split_words(lines.flatten())
    char_classes = _CHAR_CLASS_BY_BYTE[words.data]
    bin_indices = (
        get_parent_indices(np.diff(words.text_starts)) * len(_KINDS) + char_classes
    )
    has_words = words.counts > 0
    class_counts = np.bincount(
        bin_indices, minlength=len(has_words) * len(_KINDS)
    ).reshape(-1, len(_KINDS))
    class_counts = class_counts[has_words, :_CONTINUATION]
    char_counts = class_counts.sum(axis=1)
    words = words._replace(first=words.first[has_words], counts=words.counts[has_words])
    features = np.column_stack(
        [
            class_counts / char_counts[:, None],
            np.log(char_counts),
            *_extract_word_features(words, char_classes),
        ]
    )
    non_blank_counts = np.bincount(
        get_parent_indices(line_counts)[has_words], minlength=len(texts)
    )
    return _LineFeatures(
        non_blank_counts,
        concat_ranges(0, line_counts)[has_words],
        char_counts,
        features.astype(np.float32),
    )


def _extract_word_features(
    words: TokenizedTexts, char_classes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-line features: the fraction of words matching each mask, inverse word count, and start/end flags."""
    hashes = hash_words(words)
    word_lengths = words.ends - words.starts
    line_word_keys = (
        get_parent_indices(words.counts).astype(np.uint64) << 32 | hashes >> 32
    )
    sorted_keys = np.sort(line_word_keys)
    first_classes = char_classes[words.starts]
    last_classes = char_classes[words.ends - 1]
    word_masks = (
        np.diff(line_word_keys, prepend=~line_word_keys[:1]) == 0,
        np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0,
        word_lengths <= 3,
        word_lengths > 20,
        first_classes == _CAPITAL,
        first_classes == _SYMBOL,
        last_classes == _SYMBOL,
    )
    for mask in word_masks:
        yield np.add.reduceat(mask, words.first, dtype=np.int64) / words.counts
    yield 1 / words.counts
    yield first_classes[words.first] == _CAPITAL
    yield last_classes[words.first + words.counts - 1] == _STOP
