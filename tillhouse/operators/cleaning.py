"""Validate, clean and cast raw string columns to the Silver schema."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import to_feed_type
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.text import clean_text, clean_upper, fold_accents
from tillhouse.operators import routing
from tillhouse.operators.dedup import ID, with_ids
from tillhouse.schema import FEED_COLUMNS, FEED_TYPES, SALE_KEY

# Reports group by these columns, so normalize their case to keep "Trade" and "TRADE" in one group.
UPPER_CASE_COLUMNS = (
    "segment",
    "country",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
)
PLACE_COLUMNS = ("city", "state")


@dataclass(frozen=True)
class SilverRules:
    """Cleaning options for a feed. Use the same rules for every load into a given Silver table.

    Attributes:
        day_first: Parse dates as day/month/year instead of month/day/year.
        business_rules: Also quarantine rows with an invalid date or a missing customer, instead of loading them
            with a null date or an UNKNOWN customer.
        clean_keys: Trim the sale key columns before deduplication, so that extra spaces do not hide a duplicate.
        text_order: Keep a sale's lexicographically first row id ('10' before '2') instead of the numerically lowest.
        fold_places: Remove accents from city and state names.
        length_limits: Also quarantine rows with a string longer than ``LENGTH_LIMITS`` allows.
    """

    day_first: bool = False
    business_rules: bool = False
    clean_keys: bool = False
    text_order: bool = False
    fold_places: bool = False
    length_limits: bool = False

    def faults(self) -> dict[str, Column]:
        """Return the quarantine conditions enabled by these rules, keyed by check name."""
        checks = routing.faults(self.day_first)
        checks = checks if self.business_rules else {"bad_row_id": checks["bad_row_id"]}
        return (
            checks | {"too_long": routing.exceeds_length_limit()}
            if self.length_limits
            else checks
        )

    def strict(self) -> SilverRules:
        """Return a copy with ``business_rules`` enabled, as used when auditing a feed."""
        return replace(self, business_rules=True)


DEFAULT_RULES = SilverRules()


def get_accepted_rows(
    bronze: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that pass validation, with numeric ids added for deduplication."""
    accepted = with_ids(bronze.filter(~routing.matches_any(rules.faults())))
    return (
        accepted.withColumns({name: clean_text(name) for name in SALE_KEY})
        if rules.clean_keys
        else accepted
    )


def get_quarantined_rows(
    bronze: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that fail validation, with the failed checks listed in ``reasons``."""
    checks = rules.faults()
    return bronze.filter(routing.matches_any(checks)).withColumn(
        "reasons", routing.get_matched_check_names(checks)
    )


def clean_column(name: str, rules: SilverRules = DEFAULT_RULES) -> Column:
    """Clean and cast a raw column for Silver. Missing text becomes UNKNOWN, invalid dates null, invalid numbers 0."""
    data_type = FEED_TYPES[name]
    if name == "row_id":
        return F.col(ID)
    if data_type == "date":
        return to_feed_type(name, rules.day_first)
    if data_type != "string":
        return F.coalesce(to_feed_type(name), F.lit(0).cast(data_type))
    if rules.fold_places and name in PLACE_COLUMNS:
        return fold_accents(name)
    return clean_upper(name) if name in UPPER_CASE_COLUMNS else clean_text(name)


def build_silver_columns(
    processed_at: datetime, rules: SilverRules = DEFAULT_RULES
) -> list[Column]:
    """Return the column expressions that project an accepted raw row to the Silver schema."""
    columns = [clean_column(name, rules).alias(name) for name in FEED_COLUMNS]
    return [*columns, timestamp_ntz_literal(processed_at).alias("_processed_at")]
