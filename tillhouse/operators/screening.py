"""Scan pruning for looking up a small batch of keys in a very large table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import CountedFrame, materialize

# Maximum number of buckets used to summarize a batch's keys, and of ranges those buckets are merged into.
MAX_CELLS, MAX_RANGES = 4096, 64
# Pruning takes several passes over the batch, so it only pays off above this table-to-batch size ratio.
MIN_PRUNING_RATIO = 4


class _KeyType(NamedTuple):
    """SQL to encode a key as a number or bytes, decode it, and bucket it from finest (one value) to coarsest (all)."""

    plain: str
    restored: str
    cells: list[str]


_NUMERIC_BUCKET_EXPRS = [
    *(f"shiftright(key, {bits})" for bits in (0, 4, 8, 12, 16, 20, 24, 32, 40)),
    "0",
]
_STRING_BUCKET_EXPRS = [
    *(
        f"substr(key, 1, length(key) - {suffix_len})"
        for suffix_len in (0, 1, 2, 3, 4, 5, 6, 8, 12)
    ),
    "X''",
]
_KEY_TYPES = {
    "bigint": _KeyType("{}", "{}L", _NUMERIC_BUCKET_EXPRS),
    "date": _KeyType("unix_date({})", "date_from_unix_date({})", _NUMERIC_BUCKET_EXPRS),
    # Handle strings as bytes so that they round-trip regardless of encoding and sort as they do in Spark.
    "string": _KeyType("binary({})", "string(X'{}')", _STRING_BUCKET_EXPRS),
}


def narrow_to_batch(
    stored: CountedFrame, batch: CountedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a subset of ``stored`` that includes every row whose ``keys`` are in ``batch``, using null-safe equality.

    This keeps an hourly load from scanning years of history. Range predicates on the batch's first key are pushed
    down to the scan so that Parquet skips the files and pages between the ranges, and a late-arriving id reads only
    its own page. A table that is not much larger than the batch is returned unfiltered. The result is only valid
    for joins on these keys, not for lookups on other columns.
    """
    if stored.rows <= MIN_PRUNING_RATIO * batch.rows:
        return stored.frame
    batch_keys_df = materialize(batch.frame.select(*keys).distinct()).frame
    pruned_df = stored.frame.filter(build_range_filter(batch_keys_df, keys[0]))
    return materialize(join_skewed(pruned_df, batch_keys_df, keys, "left_semi")).frame


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of ``column`` in ``rows`` and can be pushed down to Parquet."""
    if not (key_type := _KEY_TYPES.get(dict(rows.dtypes)[column])):
        return F.lit(True)

    def to_sql_literal(value: int | bytes) -> str:
        return key_type.restored.format(
            value if isinstance(value, int) else value.hex()
        )

    keys_df = rows.selectExpr(key_type.plain.format(f"`{column}`")).toDF("key")
    levels_df = keys_df.selectExpr(
        "key", f"posexplode(array({', '.join(key_type.cells)})) AS (level, cell)"
    )
    bound_exprs = F.min("key").alias("low"), F.max("key").alias("high")
    bounds_df = levels_df.groupBy("level", "cell", F.isnull("key")).agg(*bound_exprs)
    buckets = (
        bounds_df.orderBy(F.desc("level"))
        .select("level", "low", "high")
        .take(MAX_CELLS)
    )
    finest_complete_level = buckets[-1].level + 1 if len(buckets) == MAX_CELLS else 0
    ranges = _merge_ranges(
        sorted(
            row[1:]
            for row in buckets
            if row.level == finest_complete_level and row.low is not None
        )
    )
    predicates = [
        f"`{column}` >= {to_sql_literal(low)} AND `{column}` <= {to_sql_literal(high)}"
        for low, high in ranges
    ]
    null_predicate = (
        f"`{column}` IS NULL" if any(row.low is None for row in buckets) else "false"
    )
    return F.expr(" OR ".join([null_predicate, *predicates]))


def _merge_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted ranges into at most ``MAX_RANGES`` ranges, preserving the widest gaps."""

    def get_gap_width(index: int) -> int:
        prev_high = ranges[index - 1][1]
        next_low = ranges[index][0]
        return (
            next_low - prev_high
            if isinstance(next_low, int)
            else -len(commonprefix([prev_high, next_low]))
        )

    boundaries = sorted(
        {
            0,
            len(ranges),
            *sorted(range(1, len(ranges)), key=get_gap_width, reverse=True)[
                : MAX_RANGES - 1
            ],
        }
    )
    return [
        (ranges[start][0], max(high for _, high in ranges[start:end]))
        for start, end in pairwise(boundaries)
    ]
