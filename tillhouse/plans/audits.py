"""Audit steps that validate the warehouse and persist their results for review."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal, utc_now
from tillhouse.operators.cleaning import DEFAULT_RULES, SilverRules
from tillhouse.operators.constraints import require, require_counts_reconcile
from tillhouse.operators.routing import ROUTES, route_rows
from tillhouse.plans.runs import Counts
from tillhouse.plans.silver import read_active_bronze_rows
from tillhouse.plans.updates import overwrite_table, upsert
from tillhouse.reports import integrity, lineage, loads, monitoring, quality
from tillhouse.schema import BRONZE, FACTS, QUARANTINE, SILVER, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.star import StarTables
from tillhouse.sources.warehouse import Transaction


def check_landing_files(
    tx: Transaction, lines: DataFrame, listing: DataFrame
) -> Counts:
    """Write each landing file's validation result to ``file_integrity`` and malformed lines to ``damaged_lines``."""
    file_results, malformed_lines = run_in_parallel(
        tx.spark,
        lambda: overwrite_table(
            tx, "ops", "file_integrity", loads.file_integrity(lines, listing)
        ),
        lambda: overwrite_table(tx, "ops", "damaged_lines", loads.damaged_lines(lines)),
    )
    return {"files": file_results.rows, "rows_rejected": malformed_lines.rows}


def route_bronze(tx: Transaction, rules: SilverRules = DEFAULT_RULES) -> Counts:
    """Write every Bronze row with its flags and reasons to ``routed_rows``, partitioned by route."""
    written, source_count = run_in_parallel(
        tx.spark,
        lambda: overwrite_table(
            tx,
            "silver",
            "routed_rows",
            route_rows(tx.read(BRONZE), rules.strict().faults()),
            ["route"],
        ),
        lambda: tx.count(BRONZE),
    )
    route_counts = (
        written.frame.agg(
            *(F.count_if(F.col("route") == name).alias(name) for name in ROUTES)
        )
        .first()
        .asDict()
    )
    require_counts_reconcile("Bronze rows", source_count, **route_counts)
    return {
        "rows_read": source_count,
        "rows_rejected": source_count - route_counts["approved"],
    } | route_counts


def record_load_indicators(
    tx: Transaction, rules: SilverRules = DEFAULT_RULES
) -> Counts:
    """Append each load's Silver metrics to ``load_indicators``, with the measurement's timestamp and duration."""
    measured_at = utc_now()
    start_time = time.monotonic()
    metrics_df = materialize(
        quality.load_indicators(tx.read(BRONZE), rules.strict())
    ).frame
    output_df = metrics_df.withColumns(
        {
            "measured_by": F.lit(tx.load_id),
            "measured_at": timestamp_ntz_literal(measured_at),
            "duration_seconds": F.lit(time.monotonic() - start_time),
        }
    )
    return {
        "loads": tx.append(
            Table("ops", "load_indicators", dict(output_df.dtypes)), output_df
        ).rows
    }


def follow_up_quarantine(tx: Transaction, rules: SilverRules = DEFAULT_RULES) -> Counts:
    """Write ``quarantine_status``, the corrections in ``released_rows``, and the rows that remain quarantined.

    A row leaves quarantine only when a later delivery corrects it. A Silver load that applies the business rules
    picks up the correction as part of that delivery's Bronze load.
    """
    bronze_df, quarantine_df, rules = (
        read_active_bronze_rows(tx).frame,
        tx.read(QUARANTINE),
        rules.strict(),
    )
    status_df = overwrite_table(
        tx,
        "silver",
        "quarantine_status",
        quality.get_quarantine_status(bronze_df, rules),
    ).frame
    released, pending = run_in_parallel(
        tx.spark,
        lambda: overwrite_table(
            tx,
            "silver",
            "released_rows",
            quality.get_releasing_rows(bronze_df, status_df, rules),
        ),
        lambda: tx.replace(
            QUARANTINE,
            quality.get_unreleased_rows(bronze_df, quarantine_df, status_df, rules),
        ),
    )
    return {"released": released.rows, "waiting": pending.rows}


def check_silver_constraints(tx: Transaction, strict: bool = False) -> Counts:
    """Write Bronze rows that violate Silver's constraints to ``constraint_violations``. If ``strict``, fail on any."""
    violations_df = integrity.constraint_violations(tx.read(BRONZE), tx.read(SILVER))
    written = overwrite_table(tx, "ops", "constraint_violations", violations_df)
    require(
        not (strict and written.rows),
        f"{written.rows} violations of Silver's constraints",
    )
    return {"violations": written.rows}


def check_orphans(tx: Transaction, strict: bool = False) -> Counts:
    """Write the ``orphan_summary`` and ``orphan_facts`` tables. If ``strict``, fail on any orphan key."""
    star = StarTables.read(tx)
    unmatched_df = materialize(integrity.find_unmatched_keys(star)).frame
    orphans, _ = run_in_parallel(
        tx.spark,
        lambda: overwrite_table(
            tx, "ops", "orphan_facts", integrity.orphan_facts(star, unmatched_df)
        ),
        lambda: overwrite_table(
            tx, "ops", "orphan_summary", integrity.summarize_orphans(star, unmatched_df)
        ),
    )
    require(
        not (strict and orphans.rows),
        f"{orphans.rows} keys in the facts point at no member",
    )
    return {"orphans": orphans.rows}


def keep_discarded_sales(tx: Transaction) -> Counts:
    """Write the Silver rows excluded from Gold for a missing order date to ``discarded_sales``."""
    return {
        "stored": overwrite_table(
            tx, "ops", "discarded_sales", tx.read(SILVER).filter("order_date IS NULL")
        ).rows
    }


def trace_lineage(tx: Transaction) -> Counts:
    """Write the ``row_lineage`` table."""
    lineage_df = lineage.row_lineage(tx.read(BRONZE), tx.read(SILVER), tx.read(FACTS))
    return {"stored": overwrite_table(tx, "ops", "row_lineage", lineage_df).rows}


def record_health(tx: Transaction, run_log: DataFrame) -> Counts:
    """Upsert daily metrics into ``run_health``, retaining days that the run log no longer covers."""
    health_df = monitoring.summarize_daily_health(run_log)
    table = Table("ops", "run_health", dict(health_df.dtypes))
    return {"stored": upsert(tx, table, health_df, ["run_date", "feed", "step"]).rows}


def raise_volume_alerts(
    tx: Transaction, run_log: DataFrame, factor: float = 2
) -> Counts:
    """Write ``volume_drift`` for all loads and ``volume_alerts`` for loads with a volume spike or drop."""
    drift_df = overwrite_table(
        tx, "ops", "volume_drift", monitoring.detect_volume_drift(run_log, factor)
    ).frame
    return {
        "alerts": overwrite_table(
            tx,
            "ops",
            "volume_alerts",
            drift_df.filter(F.col("alert").isin("grew", "shrank")),
        ).rows
    }
