"""Checksums and bitmaps that summarize sets of rows or keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(columns: Iterable[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum."""
    # xxhash64 skips nulls, so without the null flags ('a', null) and (null, 'a') would collide.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), name)]
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set. Combine masks into a bitmap with ``bit_or``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
