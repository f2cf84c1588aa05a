"""Steps that load a star schema from Silver: dimensions first, then facts. Regular loads are insert-only."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.constraints import (
    KeyConstraint,
    enforce_keys,
    require_counts_reconcile,
)
from tillhouse.operators.id_sets import split_by_ids
from tillhouse.operators.keys import new_keys
from tillhouse.operators.members import find_new_members, with_surrogate_keys
from tillhouse.operators.screening import narrow_to_batch
from tillhouse.plans.runs import Counts
from tillhouse.plans.silver import SILVER_REBUILD_MARKER
from tillhouse.plans.updates import upsert
from tillhouse.schema import SALES_STAR, SILVER, Dimension, StarSchema, Table
from tillhouse.scratch import CountedFrame, materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.star import resolve_fact_table
from tillhouse.sources.warehouse import Transaction

# Maps each dimension to the members referenced by a batch of order lines. May include other members too.
_MembersByDimension = dict[Dimension, DataFrame]
# Returns the dimension members for a batch, either by looking them up or by inserting the missing ones.
_MemberSource = Callable[[Transaction, CountedFrame, StarSchema], _MembersByDimension]


class _NewFacts(NamedTuple):
    """Dated order lines not yet in the fact table, their surrogate key column, and the existing ids checked against."""

    lines: DataFrame
    keys: Column
    known_ids: DataFrame


def merge(tx: Transaction, star: StarSchema = SALES_STAR) -> Counts:
    """Insert dimension members and facts for unprocessed Silver rows in a single transaction."""
    if tx.mark(_bookmark_key(star, "dimensions")) != tx.mark(
        _bookmark_key(star, "facts")
    ):
        return merge_dimensions(tx, star) | merge_facts(tx, star)
    tx.set_mark(_bookmark_key(star, "dimensions"), tx.revision(SILVER))
    counts = _load_incremental_facts(tx, star, _insert_members)
    return _count_members(tx, star) | counts


def merge_dimensions(tx: Transaction, star: StarSchema = SALES_STAR) -> Counts:
    """Run the dimension phase of ``merge``, for jobs that commit dimensions separately."""
    bookmark_key = _bookmark_key(star, "dimensions")
    lines = tx.counted(SILVER, after=tx.mark(bookmark_key))
    for dimension in star.dimensions:
        tx.create(dimension.table)
    if lines.rows:
        _insert_members(tx, lines, star)
    tx.set_mark(bookmark_key, tx.revision(SILVER))
    return {"rows_read": lines.rows} | _count_members(tx, star)


def merge_facts(tx: Transaction, star: StarSchema = SALES_STAR) -> Counts:
    """Run the fact phase of ``merge``, reading only Silver rows whose dimension members are already loaded.

    A Silver rebuild can change a sale's row id, so existing facts are also resynchronized after a rebuild.
    """
    return _load_incremental_facts(tx, star, _lookup_members)


def merge_lines(
    tx: Transaction,
    lines: CountedFrame,
    star: StarSchema = SALES_STAR,
    first_load_wins: bool = False,
) -> Counts:
    """Merge caller-supplied Silver rows into the star schema. See ``find_new_members`` for ``first_load_wins``."""
    counts = _insert_facts(
        tx, lines, star, partial(_insert_members, first_load_wins=first_load_wins)
    )
    return _count_members(tx, star) | counts


def reload_facts(tx: Transaction, star: StarSchema = SALES_STAR) -> Counts:
    """Truncate and reload the fact table after a Silver rebuild. Dimension surrogate keys are preserved."""
    tx.clear(star.facts)
    tx.set_mark(_bookmark_key(star, "facts"), 0)
    return merge(tx, star)


def apply_corrections(tx: Transaction, star: StarSchema = SALES_STAR) -> Counts:
    """Run ``merge``, then update facts whose Silver row has since been corrected, preserving ``fact_sk``.

    ``merge`` alone does not update existing facts, so an order that has since shipped would stay open in Gold.
    """
    bookmark_key = _bookmark_key(star, "corrections")
    lines = tx.counted(SILVER, after=tx.mark(bookmark_key))
    existing_facts = tx.counted(star.facts)
    counts, updated = merge(tx, star), 0
    if lines.rows:
        compare_columns = [
            name for name in star.facts.columns if name not in ("fact_sk", "row_id")
        ]
        facts = narrow_to_batch(existing_facts, lines, ["row_id"])
        existing_df = facts.select(
            "row_id", "fact_sk", F.struct(*compare_columns).alias("_stored")
        )
        current_df = with_surrogate_keys(
            _filter_dated_lines(lines).join(existing_df, "row_id"),
            _lookup_members(tx, lines, star),
        )
        changed_df = current_df.filter(F.struct(*compare_columns) != F.col("_stored"))
        updated = upsert(tx, *_apply_fact_layout(tx, changed_df, star), ["row_id"]).rows
    tx.set_mark(bookmark_key, tx.revision(SILVER))
    return counts | {"updated": updated}


def _filter_dated_lines(lines: CountedFrame) -> DataFrame:
    return lines.frame.filter(F.col("order_date").isNotNull())


def _lookup_members(
    tx: Transaction, lines: CountedFrame, star: StarSchema
) -> _MembersByDimension:
    lookups = (
        partial(narrow_to_batch, tx.counted(dim.table), lines, dim.natural_key)
        for dim in star.dimensions
    )
    return dict(zip(star.dimensions, run_in_parallel(tx.spark, *lookups)))


def _apply_fact_layout(
    tx: Transaction, facts: DataFrame, star: StarSchema
) -> tuple[Table, DataFrame]:
    """Return the fact table and facts, rebalanced by ``order_date`` month if partitioned to avoid small files."""
    table = resolve_fact_table(tx, star)
    if table.partition_by:
        facts = facts.withColumn("order_month", month_start("order_date")).select(
            *table.columns
        )
        facts = facts.hint("rebalance", "order_month").sortWithinPartitions(
            "order_month", *table.sort_by
        )
    return table, facts


def _bookmark_key(star: StarSchema, part: str) -> str:
    """Return the key of the bookmark tracking the last Silver revision processed by a part of the star schema."""
    return f"{star.name} {part} have consumed silver"


def _load_incremental_facts(
    tx: Transaction, star: StarSchema, member_source: _MemberSource
) -> Counts:
    bookmark_key = _bookmark_key(star, "facts")
    dimensions_bookmark = tx.mark(_bookmark_key(star, "dimensions"))
    needs_sync = (
        tx.count(star.facts)
        and tx.mark(bookmark_key)
        < tx.mark(SILVER_REBUILD_MARKER)
        <= dimensions_bookmark
    )
    lines = tx.counted(SILVER, after=tx.mark(bookmark_key), until=dimensions_bookmark)
    counts = _insert_facts(tx, lines, star, member_source)
    if needs_sync:
        counts[star.facts.name] = _sync_facts(tx, lines, star)
    tx.set_mark(bookmark_key, dimensions_bookmark)
    return counts


def _count_members(tx: Transaction, star: StarSchema) -> Counts:
    return {
        dimension.table.name: tx.count(dimension.table) for dimension in star.dimensions
    }


def _insert_members(
    tx: Transaction,
    lines: CountedFrame,
    star: StarSchema,
    first_load_wins: bool = False,
) -> _MembersByDimension:
    loads = (
        partial(_extend_dimension, tx, lines, dimension, first_load_wins)
        for dimension in star.dimensions
    )
    return dict(zip(star.dimensions, run_in_parallel(tx.spark, *loads)))


def _extend_dimension(
    tx: Transaction, lines: CountedFrame, dimension: Dimension, first_load_wins: bool
) -> DataFrame:
    """Insert missing members, check natural and surrogate key uniqueness, and return all members for the batch."""
    table = dimension.table
    max_key = tx.highest(dimension.table)
    existing_df = narrow_to_batch(tx.counted(table), lines, dimension.natural_key)
    new_members = materialize(
        find_new_members(lines.frame, existing_df, dimension, first_load_wins)
    )
    if not new_members.rows:
        return existing_df
    surrogate_keys = new_keys(new_members.frame, dimension.natural_key, after=max_key)
    inserted_df = tx.append(
        table, new_members.frame.withColumn(dimension.surrogate_key, surrogate_keys)
    ).frame
    enforce_keys(
        KeyConstraint(
            f"{table.name} natural key", inserted_df, dimension.natural_key, existing_df
        ),
        _build_surrogate_key_constraint(dimension.surrogate_key, inserted_df, max_key),
    )
    return existing_df.unionByName(inserted_df)


def _build_surrogate_key_constraint(
    name: str, inserted_df: DataFrame, max_key: int
) -> KeyConstraint:
    """Require unique keys above ``max_key``. Treating all keys up to it as used avoids scanning existing rows."""
    return KeyConstraint(
        name, inserted_df, [name], stored=inserted_df.filter(F.col(name) <= max_key)
    )


def _insert_facts(
    tx: Transaction, lines: CountedFrame, star: StarSchema, member_source: _MemberSource
) -> Counts:
    """Insert missing facts for dated order lines. New facts and dimension members are resolved in parallel."""
    for table in star.tables:
        tx.create(table)
    inserted = null_date_count = 0
    if lines.rows:
        members, new_facts, null_date_count = run_in_parallel(
            tx.spark,
            partial(member_source, tx, lines, star),
            partial(_find_new_facts, tx, lines, star),
            lines.frame.filter("order_date IS NULL").count,
        )
        inserted = _append_facts(tx, new_facts, star, members)
    counts = {
        "rows_read": lines.rows,
        "rows_rejected": null_date_count,
        "inserted": inserted,
    }
    return counts | {star.facts.name: tx.count(star.facts)}


def _find_new_facts(
    tx: Transaction, lines: CountedFrame, star: StarSchema
) -> _NewFacts:
    existing_ids_df = narrow_to_batch(
        tx.counted(star.facts).select("row_id"), lines, ["row_id"]
    )
    new_lines_df = _filter_dated_lines(lines)
    if tx.count(star.facts):
        _, new_lines_df = split_by_ids(new_lines_df, existing_ids_df, "row_id")
    # Co-locate adjacent ids: lines of the same order share their keys, so the files compress better.
    surrogate_keys = new_keys(
        new_lines_df,
        ["row_id"],
        after=tx.highest(star.facts),
        together=F.shiftright("row_id", 8),
    )
    return _NewFacts(new_lines_df, surrogate_keys, existing_ids_df)


def _append_facts(
    tx: Transaction,
    new_facts: _NewFacts,
    star: StarSchema,
    members: _MembersByDimension,
) -> int:
    """Append the new facts, validate counts and key constraints, and return the number of rows inserted."""
    max_key = tx.highest(star.facts)
    inserted = tx.append(
        *_apply_fact_layout(
            tx,
            with_surrogate_keys(new_facts.lines, members).withColumn(
                "fact_sk", new_facts.keys
            ),
            star,
        )
    )
    require_counts_reconcile(
        "new fact keys", tx.highest(star.facts) - max_key, facts=inserted.rows
    )
    enforce_keys(
        KeyConstraint("fact row id", inserted.frame, ["row_id"], new_facts.known_ids),
        _build_surrogate_key_constraint("fact_sk", inserted.frame, max_key),
        *_build_foreign_key_constraints(inserted.frame, members),
    )
    return inserted.rows


def _sync_facts(tx: Transaction, lines: CountedFrame, star: StarSchema) -> int:
    """Overwrite the fact table with exactly one up-to-date row per dated line, preserving each row id's ``fact_sk``."""
    members = _lookup_members(tx, lines, star)
    # Replace the string attributes with surrogate keys before joining to the existing facts.
    keyed_df = with_surrogate_keys(_filter_dated_lines(lines), members).join(
        tx.read(star.facts).select("row_id", "fact_sk"), "row_id"
    )
    facts = tx.replace(*_apply_fact_layout(tx, keyed_df, star))
    require_counts_reconcile(
        "dated Silver rows", _filter_dated_lines(lines).count(), facts=facts.rows
    )
    enforce_keys(
        KeyConstraint("fact row id", facts.frame, ["row_id"]),
        *_build_foreign_key_constraints(facts.frame, members),
    )
    return facts.rows


def _build_foreign_key_constraints(
    facts: DataFrame, members: _MembersByDimension
) -> list[KeyConstraint]:
    return [
        KeyConstraint(dim.surrogate_key, dim_df, [dim.surrogate_key], referrers=facts)
        for dim, dim_df in members.items()
    ]
