"""Membership tests against a large set of ids that avoid shuffling wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.digests import single_bit_mask
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize

# Maximum number of bitmaps to broadcast: about 50 MB, covering up to 256 million ids.
BROADCAST_BITMAPS = 500_000


def split_by_ids(
    rows: DataFrame, ids: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose bigint ``id_column`` is in ``ids`` and the rest. Nulls never match.

    The ids are packed into bitmaps of 512 consecutive values. If they are still too numerous or too sparse to
    broadcast, the lookup falls back to a sort-merge join, which shuffles the rows.
    """
    block_id = F.shiftright(id_column, 9)
    word_index = F.shiftright(id_column, 6).bitwiseAND(7).cast("int")
    bit_mask = single_bit_mask(F.col(id_column))
    bitmap = F.array(
        *(F.bit_or(F.when(word_index == i, bit_mask).otherwise(0)) for i in range(8))
    )
    bitmaps = materialize(
        ids.groupBy(block_id.alias("_block")).agg(bitmap.alias("_bitmap"))
    )
    lookup_df = (
        F.broadcast(bitmaps.frame)
        if bitmaps.rows <= BROADCAST_BITMAPS
        else bitmaps.frame.hint("merge")
    )
    joined_df = join_skewed(
        rows.withColumn("_block", block_id), lookup_df, ["_block"], "left"
    )
    is_match = F.coalesce(
        F.col("_bitmap")[word_index].bitwiseAND(bit_mask) != 0, F.lit(False)
    )
    return joined_df.filter(is_match).select(*rows.columns), joined_df.filter(
        ~is_match
    ).select(*rows.columns)
