"""Pack documents into variable-length training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024), and Kang and Park, "Algorithms for the Variable
Sized Bin Packing Problem" (2003). Chunks are processed longest first, and each goes into the open sequence with the
tightest fit. If none has room, a new sequence is opened at the length with the lowest cost per token that can still be
filled. Finally, each sequence is resized to the cheapest length that fits its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.jobs import stored
from tillhouse.scratch import materialize

_SCHEMA = "sequence_id long, capacity long, position long, doc_id long, copy long, start long, length long"


def compute_sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32768,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in units of one token's pass through the model.

    ``overhead`` is the fixed cost per sequence. ``attention_parity`` is the length at which attention costs as much as
    the rest of the model.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


@stored
def pack_sequences(
    sizes: DataFrame, costs: Mapping[int, float] | None = None, shard_size: int = 20_000
) -> DataFrame:
    """Pack all tokens of a ``doc_id, n_tokens`` table into sequences. ``costs`` maps each allowed length to its cost.

    Returns one row per chunk: the ``length`` tokens at offset ``start`` of a document are placed at ``position`` in
    sequence ``sequence_id``, whose length is ``capacity``. Only documents that exceed the maximum length are split.
    Chunks are hash-partitioned into shards of about ``shard_size`` rows, which are packed independently.

    Duplicate rows are all packed and distinguished by a zero-based ``copy`` index. A null ``doc_id`` is treated as a
    regular id, rows with a null or non-positive size are dropped, and chunks of equal length are placed in id order.
    Other columns are ignored, and empty input returns an empty result.
    """
    costs = dict(sorted((compute_sequence_costs() if costs is None else costs).items()))
    if not costs or min(costs) < 1:
        raise ValueError("need at least one sequence length, and none below 1")
    max_length = max(costs)
    sizes = sizes.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long")
    ).filter("n_tokens > 0")
    chunks = materialize(
        sizes.groupBy("doc_id", "n_tokens")
        .count()
        # Avoid skew by numbering the copies of a heavily duplicated row across tasks, in ranges of shard_size.
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(shard_size))),
        )
        .repartition("doc_id", "n_tokens", "first")
        .withColumn(
            "copy",
            F.explode(
                F.sequence("first", F.least(F.col("first") + shard_size, "count") - 1)
            ),
        )
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(max_length))),
        )
        .select(
            "doc_id",
            "copy",
            "start",
            F.least(F.col("n_tokens") - F.col("start"), F.lit(max_length)).alias(
                "length"
            ),
        )
    )
    num_shards = max(1, math.ceil(chunks.rows / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((key, "ascending") for key in ("doc_id", "copy", "start")),
            ]
        )
        sequence_ids, positions, capacities = map(
            np.array, pack_best_fit(shard["length"].to_pylist(), costs)
        )
        placement_columns = {
            "sequence_id": sequence_ids * num_shards + shard["shard"].to_numpy(),
            "capacity": capacities[sequence_ids],
            "position": positions,
        }
        return pa.table(
            placement_columns
            | {name: shard[name] for name in ("doc_id", "copy", "start", "length")}
        )

    shard_id = F.pmod(
        F.xxhash64("doc_id", "copy", "start", "length"), F.lit(num_shards)
    )
    return (
        chunks.frame.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, _SCHEMA)
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks in input order. Return each chunk's sequence id and position, and each sequence's capacity."""
    sequence_ids, positions, used_tokens = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_idx = bisect_left(open_sequences, (length, 0))
        if best_fit_idx < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_idx)
        else:
            _, free_space = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        positions.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    return (
        sequence_ids,
        positions,
        [
            min((size for size in costs if size >= used), key=costs.get)
            for used in used_tokens
        ],
    )
