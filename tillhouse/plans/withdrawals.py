"""Roll back a bad load in Silver and Gold. Bronze retains its rows for auditing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal, utc_now
from tillhouse.operators.cleaning import DEFAULT_RULES, SilverRules
from tillhouse.plans import gold, silver
from tillhouse.plans.runs import Counts
from tillhouse.plans.silver import WITHDRAWN_LOADS
from tillhouse.schema import STARS
from tillhouse.sources.warehouse import Transaction


def withdraw_load(
    tx: Transaction, load_id: str, rules: SilverRules = DEFAULT_RULES
) -> Counts:
    """Rebuild Silver and the fact tables without the given load, and exclude it from all future runs.

    Records that the load superseded are restored. Dimension members and remaining facts keep their surrogate keys. As
    in any rebuild, sales whose Bronze rows are no longer in the warehouse are also removed. Repeat calls are no-ops.
    """
    if not tx.read(WITHDRAWN_LOADS).filter(F.col("_load_id") == load_id).isEmpty():
        return {"withdrawn": 0}
    audit_columns = {
        "_load_id": F.lit(load_id),
        "withdrawn_at": timestamp_ntz_literal(utc_now()),
        "withdrawn_by": F.lit(tx.load_id),
    }
    tx.append(
        WITHDRAWN_LOADS, tx.spark.range(1, numPartitions=1).withColumns(audit_columns)
    )
    counts = silver.rebuild(tx, rules) | {"withdrawn": 1}
    for star in STARS:
        if tx.revision(star.facts):
            counts[star.facts.name] = gold.merge(tx, star)[star.facts.name]
    return counts
