"""Find connected components among the members of arbitrarily large groups.

Each task receives at most two blocks of a group, and returns a spanning forest of its links instead of all linked pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.jobs import map_groups
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import CountedFrame, materialize

# compare(payloads, rows, columns) returns the boolean adjacency matrix between payloads[rows] and payloads[columns].
CompareFn = Callable[[list[bytes], slice, slice], np.ndarray]

TILE_KEYS = ("group", "row_block", "column_block")
_NUM_HUBS = 12
_LINKS_PER_TASK = 1_000_000


def find_connected_components(links: CountedFrame) -> DataFrame:
    """Return ``id, component`` for each linked ID, first contracting each partition's ``id, root`` links to star graphs."""
    num_partitions = max(1, math.ceil(links.rows / _LINKS_PER_TASK))
    star_links = (
        links.frame.select("id", "root")
        .repartition(num_partitions)
        .mapInArrow(_contract_to_stars, "id long, root long")
    )
    return connected_components(star_links).withColumnRenamed("node", "id")


def link_groups(
    memberships: DataFrame, payloads: DataFrame, compare: CompareFn
) -> CountedFrame:
    """Return ``id, root`` links with exactly the same connectivity as an all-pairs comparison within each group.

    ``memberships`` has ``group, id, load``, where ``load`` is the fraction of a block that the member fills, and
    ``payloads`` has ``id, payload``. Members are first compared within their block and with a few hubs, which are
    members replicated to every block of the group. Members connected to the same hub need no further comparison, so a
    large group of duplicates takes linear time. Only the remaining members are then compared with the whole group.
    """
    group_sizes = memberships.groupBy("group").agg(
        F.count("*").alias("members"), _count_blocks(F.col("load")).alias("blocks")
    )
    members = join_skewed(
        memberships.drop("load"), group_sizes.filter("members > 1"), ["group"]
    )
    is_split = F.col("blocks") > 1
    is_hub = is_split & (
        F.pmod(F.xxhash64("id", "group"), F.col("members")) < _NUM_HUBS
    )
    block_ids = F.when(is_hub, _all_block_ids("blocks")).otherwise(
        F.array(_assign_block_id("blocks"))
    )
    assignment_columns = (
        is_split.alias("split"),
        is_hub.alias("is_hub"),
        F.explode(block_ids).alias("block"),
    )
    assigned = members.join(payloads, "id").select(
        "group", "id", "payload", *assignment_columns
    )
    schema = "group long, id long, root long, hub long, split boolean"
    block_links = materialize(
        map_groups(assigned, ["group", "block"], partial(_link_blocks, compare), schema)
    )
    links = block_links.frame.select("id", "root")
    split_members = block_links.frame.filter("split")
    if split_members.isEmpty():
        return CountedFrame(links, block_links.rows)

    member_hubs = split_members.groupBy("group", "id").agg(F.min("hub").alias("hub"))
    main_hubs = member_hubs.groupBy("group").agg(
        F.mode("hub", deterministic=True).alias("main")
    )
    is_unresolved = ~F.coalesce(F.col("hub") == F.col("main"), F.lit(False))
    flagged = join_skewed(member_hubs, main_hubs, ["group"]).select(
        "group", "id", is_unresolved.alias("open")
    )
    assigned = assign_tiles(
        materialize(
            flagged.join(memberships, ["group", "id"]).join(payloads, "id")
        ).frame
    )
    tile_links = materialize(
        map_groups(
            assigned, TILE_KEYS, partial(_link_tiles, compare), "id long, root long"
        )
    )
    return CountedFrame(
        links.union(tile_links.frame), block_links.rows + tile_links.rows
    )


def link_bipartite_groups(
    members: DataFrame, payloads: DataFrame, compare: CompareFn, block_size: int
) -> CountedFrame:
    """Return ``id, root`` links with the same connectivity as comparing every row of a group with all of its columns.

    ``members`` has ``group, id, is_row``. A member that is both a row and a column is listed twice.
    """
    sides = {"row_blocks": F.col("is_row"), "column_blocks": ~F.col("is_row")}
    block_counts = [
        F.ceil(F.count_if(side) / block_size).alias(name)
        for name, side in sides.items()
    ]
    grid_shapes = (
        members.groupBy("group")
        .agg(*block_counts)
        .filter("row_blocks > 0 AND column_blocks > 0")
    )
    row_assignments = F.transform(
        _all_block_ids("column_blocks"),
        lambda block: _build_tile_assignment(
            _assign_block_id("row_blocks"), block, True
        ),
    )
    column_assignments = F.transform(
        _all_block_ids("row_blocks"),
        lambda block: _build_tile_assignment(
            block, _assign_block_id("column_blocks"), False
        ),
    )
    with_shape = join_skewed(members, grid_shapes, ["group"]).join(payloads, "id")
    assigned = with_shape.select(
        "group",
        "id",
        "payload",
        F.inline(
            F.when(F.col("is_row"), row_assignments).otherwise(column_assignments)
        ),
    )
    return materialize(
        map_groups(
            assigned, TILE_KEYS, partial(_link_tiles, compare), "id long, root long"
        )
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign ``group, id, load, open`` rows to tiles, pairing each ``open`` member once with every member of its group.

    Adds ``TILE_KEYS`` and ``is_row``. The ``open`` members form the rows of their tiles, and all members form the columns.
    """
    grid_shapes = members.groupBy("group").agg(
        _count_blocks(F.when(F.col("open"), F.col("load"))).alias("row_blocks"),
        _count_blocks(F.col("load")).alias("column_blocks"),
    )
    with_shape = join_skewed(members, grid_shapes.filter("row_blocks > 0"), ["group"])
    row_assignments = F.transform(
        _all_block_ids("column_blocks"),
        lambda block: _build_tile_assignment(
            _assign_block_id("row_blocks"), block, True
        ),
    )
    column_assignments = F.transform(
        _all_block_ids("row_blocks"),
        lambda block: _build_tile_assignment(
            block, _assign_block_id("column_blocks"), False
        ),
    )
    assignments = F.when(
        F.col("open"), F.concat(row_assignments, column_assignments)
    ).otherwise(column_assignments)
    return with_shape.select(*members.columns, F.inline(assignments))


def link_within_blocks(
    payloads: list[bytes], bounds: np.ndarray, compare: CompareFn
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs within each block of a batch. Returns each row's root (lowest connected row index) and degree."""
    roots = np.arange(len(payloads))
    degrees = np.zeros(len(payloads), np.int64)
    for start, end in pairwise(bounds.tolist()):
        adjacency = compare(payloads[start:end], slice(None), slice(None))
        np.fill_diagonal(adjacency, False)
        if adjacency.any():
            degrees[start:end] = adjacency.sum(axis=1)
            roots[start:end] = (
                start
                if adjacency[0, 1:].all()
                else start + find_min_reachable_nodes(end - start, *adjacency.nonzero())
            )
    return roots, degrees


def find_min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest node reachable over the links ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _count_blocks(load: Column) -> Column:
    # Decimal sums are order-independent, so a retried task assigns its rows to the same blocks as the first attempt.
    return F.ceil(F.sum(load.cast("decimal(8, 6)"))).cast("long")


def _all_block_ids(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _assign_block_id(count_column: str) -> Column:
    return F.pmod(F.xxhash64("group", "id"), F.col(count_column))


def _build_tile_assignment(
    row_block: Column, column_block: Column, is_row: bool
) -> Column:
    return F.struct(
        row_block.alias("row_block"),
        column_block.alias("column_block"),
        F.lit(is_row).alias("is_row"),
    )


def _link_blocks(
    compare: CompareFn, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    roots, _ = link_within_blocks(batch["payload"].to_pylist(), bounds, compare)
    hub_indices = np.flatnonzero(batch["is_hub"])
    min_hub_by_root = np.full(len(ids), ids.max())
    np.minimum.at(min_hub_by_root, roots[hub_indices], ids[hub_indices])
    hub_ids = pa.array(min_hub_by_root[roots], mask=~np.isin(roots, roots[hub_indices]))
    columns = {
        "group": batch["group"],
        "id": ids,
        "root": ids[roots],
        "hub": hub_ids,
        "split": batch["split"],
    }
    return pa.record_batch(columns).filter(
        (ids != ids[roots]) | np.asarray(batch["split"])
    )


def _link_tiles(
    compare: CompareFn, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    is_row = np.asarray(batch["is_row"])
    payloads = batch["payload"].to_pylist()
    roots = ids.copy()
    for start, end in pairwise(bounds):
        order, num_rows = (
            start + np.argsort(~is_row[start:end]),
            is_row[start:end].sum(),
        )
        left, right = compare(
            [payloads[i] for i in order], slice(num_rows), slice(num_rows, None)
        ).nonzero()
        roots[order] = ids[
            order[find_min_reachable_nodes(len(order), left, num_rows + right)]
        ]
    return pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        ids, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "id": ids,
                "root": ids[
                    find_min_reachable_nodes(len(ids), *node_indices.reshape(2, -1))
                ],
            }
        )
