"""Pipeline that turns raw documents into packed training sequences using the ``tillhouse.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the last
preserves the input columns. See the operator docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chosen_path import drop_near_duplicates
from tillhouse.llm.jobs import read_table
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import cyclic_weights, mix_documents
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import (
    MIN_QUALITY,
    MIX_LIMITS,
    SOURCE_WEIGHTS,
    train_quality_model,
)
from tillhouse.llm.token_counts import count_tokens
from tillhouse.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including blank ones, using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keeping the first), drop documents with no lines left, and update ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity on five-word shingles, keeping the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep the original document ID."""
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_LIMITS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).frame
    return docs
