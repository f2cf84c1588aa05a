"""Database-style constraints, validated before a transaction commits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.digests import single_bit_mask


class ConstraintError(RuntimeError):
    """Raised when data violates a warehouse constraint. None of the failing step's writes are committed."""


@dataclass(frozen=True)
class KeyConstraint:
    """A unique key constraint, with an optional foreign key that references it.

    Each key (``columns``) in ``rows`` must be unique across ``rows`` and ``stored``. Duplicates that exist only
    within ``stored`` are ignored because the current load did not cause them. Every key in ``referrers`` must
    exist in ``rows`` or ``stored``.
    """

    name: str
    rows: DataFrame
    columns: Sequence[str]
    stored: DataFrame | None = None
    referrers: DataFrame | None = None


def require(condition: bool, message: str) -> None:
    """Raise a ``ConstraintError`` unless the condition holds."""
    if not condition:
        raise ConstraintError(message)


def require_counts_reconcile(label: str, total: int, **counts: int) -> None:
    """Raise a ``ConstraintError`` unless ``counts`` sum to ``total``."""
    require(
        total == sum(counts.values()),
        f"{total} {label} are not accounted for by {counts}",
    )


def has_any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def find_key_violations(constraints: Sequence[KeyConstraint]) -> DataFrame:
    """Return ``key, repeated_rows, orphan_keys`` for each violated constraint. All constraints share one shuffle.

    Comparisons are null-safe. ``repeated_rows`` counts duplicates beyond the first row per key value, and
    ``orphan_keys`` counts distinct foreign key values with no match. A DataFrame used in several constraints is
    scanned only once.
    """
    key_exprs_by_df = defaultdict(list)
    for index, constraint in enumerate(constraints):
        for role, df in enumerate(
            (constraint.rows, constraint.stored, constraint.referrers)
        ):
            if df is not None:
                key_exprs_by_df[df].append(
                    f"struct({index} AS index, {role} AS role, {_normalized_key_expr(df, constraint.columns)})"
                )
    key_dfs = (
        df.selectExpr(f"inline(array({', '.join(exprs)}))")
        for df, exprs in key_exprs_by_df.items()
    )
    # Ids and surrogate keys are dense, so pack 64 consecutive values into one bitmap before the shuffle.
    # Each string key gets its own bitmap.
    role, bit_mask = F.col("role"), single_bit_mask(F.zeroifnull("number"))
    incoming, existing, referenced = (
        F.bit_or(F.when(role == role_id, bit_mask).otherwise(0)) for role_id in range(3)
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("index", F.shiftright("number", 6), "text")
        .agg(
            (
                F.count_if(role == 0) - _count_bitmap_difference(incoming, existing)
            ).alias("repeated_rows"),
            _count_bitmap_difference(referenced, incoming.bitwiseOR(existing)).alias(
                "orphan_keys"
            ),
        )
        .filter("repeated_rows > 0 OR orphan_keys > 0")
        .groupBy(
            F.lit([constraint.name for constraint in constraints])[
                F.col("index")
            ].alias("key")
        )
        .agg(
            F.sum("repeated_rows").alias("repeated_rows"),
            F.sum("orphan_keys").alias("orphan_keys"),
        )
    )


def enforce_keys(*constraints: KeyConstraint) -> None:
    """Validate the key constraints and raise a ``ConstraintError`` listing any that are violated."""
    violations = find_key_violations(constraints).collect() if constraints else []
    messages = (
        f"{row.key}: {row.repeated_rows} repeated rows and {row.orphan_keys} orphan keys"
        for row in violations
    )
    require(not violations, "; ".join(sorted(messages)))


def _normalized_key_expr(df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL that maps a key to a common schema: ``number`` for a single bigint, JSON ``text`` otherwise."""
    column_list = ", ".join(f"`{name}`" for name in columns)
    if [dtype for name, dtype in df.dtypes if name in columns] == ["bigint"]:
        return f"{column_list} AS number, CAST(NULL AS string) AS text"
    return f"CAST(NULL AS bigint) AS number, to_json(struct({column_list})) AS text"


def _count_bitmap_difference(bitmap: Column, other: Column) -> Column:
    return F.bit_count(bitmap.bitwiseAND(F.bitwise_not(other)))
