"""Helpers for building small test corpora. All words, pages and noise are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha ji ké lo mu na ñe pi qua ro su ta vi wö xe yo zu".split()
# Possible user column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "id row count rank size copies kept score words lines removed group root unit start page site".split()


def generate_words(count: int, seed: Hashable) -> list[str]:
    """Generate ``count`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def prose(count: int, seed: Hashable) -> str:
    """Generate a single line of ``count`` random words, grouped into sentences."""
    words = generate_words(count, seed)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def replace_random_words(text: str, num_replacements: int, seed: Hashable) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for position, word in zip(
        random.Random(str(seed)).sample(range(len(words)), num_replacements),
        generate_words(num_replacements, seed),
    ):
        words[position] = f"{word}x"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None], odd: bool = True
) -> DataFrame:
    """Build a documents DataFrame. ``odd`` adds a duplicate row, a duplicate ID, a null ID and conflicting columns."""
    rows = list(texts.items())
    if odd and rows:
        rows += [rows[0], (rows[0][0], None), (None, rows[0][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return with_conflicting_columns(df) if odd else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
