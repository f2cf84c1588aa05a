"""Parallel generation of gapless surrogate keys."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Enough parallelism for a thousand executors. Changing this value changes the key assigned to each member.
NUM_BUCKETS = 4096


def new_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    after: int = 0,
    together: Column | None = None,
) -> Column:
    """Return a column of consecutive surrogate keys, starting at ``after + 1``, for rows with distinct natural keys.

    Rows are hashed into buckets. One pass counts the rows per bucket to compute each bucket's offset, and a window
    numbers the rows within each bucket. Assignment depends only on the set of natural keys, so a task retried after
    an executor failure generates the same keys. For the same reason, the column can be applied to any DataFrame with
    the same natural keys, such as ``df`` after further lookups.

    Rows with the same ``together`` value go to the same bucket. It must be derived from the natural key and have
    only a few rows per value.
    """
    key_hash = F.xxhash64(*natural_key) if together is None else F.xxhash64(together)
    bucket = F.pmod(key_hash, F.lit(NUM_BUCKETS)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(bucket_id, 0) for bucket_id in range(NUM_BUCKETS - 1)),
            initial=after,
        )
    )
    # Serialize the offsets as JSON to send them to the JVM in one call; Spark constant-folds them into a literal.
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[bucket]
    return offset + F.row_number().over(
        Window.partitionBy(bucket).orderBy(*natural_key)
    )
