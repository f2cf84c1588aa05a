"""Business rules that determine whether a raw row is approved, quarantined or rejected."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import (
    is_negative_decimal,
    is_zero_integer,
    to_date,
    to_integer,
)
from tillhouse.functions.text import is_blank
from tillhouse.schema import LENGTH_LIMITS

ROUTES = ("approved", "quarantine", "rejected")


def faults(day_first: bool = False) -> dict[str, Column]:
    """Return the named checks that exclude a row from Silver. Blank dates pass, as the order may still be open."""
    bad_order_date, bad_ship_date = (
        ~is_blank(name) & to_date(name, day_first).isNull()
        for name in ("order_date", "ship_date")
    )
    return {
        "bad_row_id": to_integer("row_id").isNull(),
        "bad_date": bad_order_date | bad_ship_date,
        "no_customer": is_blank("customer_id"),
    }


def exceeds_length_limit() -> Column:
    """Return a predicate that is true when any trimmed string exceeds its Silver column's declared length."""
    return reduce(
        or_,
        (
            F.zeroifnull(F.length(F.trim(name))) > limit
            for name, limit in LENGTH_LIMITS.items()
        ),
    )


def get_warning_checks() -> dict[str, Column]:
    """Return the named checks that flag a row for review without excluding it."""
    return {
        "negative_sale": is_negative_decimal("sales"),
        "zero_quantity": is_zero_integer("quantity"),
    }


def matches_any(checks: Mapping[str, Column]) -> Column:
    """Return a predicate that is true when a row matches at least one check."""
    return reduce(or_, checks.values())


def get_matched_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the checks that a row matches."""
    return F.array_remove(
        F.array(*(F.when(check, name).otherwise("") for name, check in checks.items())),
        "",
    )


def route_rows(bronze_df: DataFrame, error_checks: Mapping[str, Column]) -> DataFrame:
    """Add a flag per check, the matching ``reasons`` and the ``route``. ``error_checks`` must include ``faults``."""
    checks = {**error_checks, **get_warning_checks()}
    flags = {name: F.col(name) for name in checks}
    route = (
        F.when(flags["no_customer"], "rejected")
        .when(matches_any({name: flags[name] for name in error_checks}), "quarantine")
        .otherwise("approved")
    )
    return bronze_df.withColumns(checks).withColumns(
        {"reasons": get_matched_check_names(flags), "route": route}
    )
