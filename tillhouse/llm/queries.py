"""Queries that run each operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chosen_path import near_duplicate_groups
from tillhouse.llm.embedding_dedup import embedding_groups
from tillhouse.llm.jobs import read_table
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.permutation_index import build_index, nearest_neighbours
from tillhouse.llm.quality import QualityModel, score_documents, train_model
from tillhouse.llm.style_tree import extract_main_text
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.token_counts import count_tokens

SOURCE_WEIGHTS = (3, 1, 2)
MIX_LIMITS = {"budget": 1.5, "max_epochs": 2}
MIN_QUALITY = 0.7

# Reference implementation of ``repeated_passage_removal`` in DuckDB SQL. The results must match.
REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM split),
windows AS (
    SELECT *, CASE WHEN place + 34 <= size THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (SELECT phrase FROM windows GROUP BY phrase HAVING count(phrase) > 1),
judged AS (
    SELECT doc_id, place, word, count(repeats.phrase) OVER behind > 0 AS removed
    FROM windows LEFT JOIN repeats USING (phrase)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix 1.5 times the corpus size, with at most two epochs per source."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS), **MIX_LIMITS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, bad lines and holdout flag."""
    scored_df = score_documents(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "bad_lines"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(count_tokens(read_table(spark, data_dir, "documents")))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label into connected components, linking pairs with cosine similarity >= 0.93."""
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main content as plain text, with its character count."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated spans of 35 or more words, and hash the remaining text."""
    deduplicated_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), build_index(embeddings), k=5
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_model(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
