"""Tests for the audit tables written by data quality checks, and for the checks' strict modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    HOUR,
    NOON,
    bag,
    frame,
    raw_row,
    silver_line,
    append_rows,
    values,
)
from tillhouse import ConstraintError, SilverRules, open_tables
from tillhouse.plans import audits, gold, lookups, marts, silver
from tillhouse.reports import loads
from tillhouse.schema import (
    BRONZE,
    FACTS,
    LANDING_FILES,
    LANDING_LINES,
    QUARANTINE,
    RUN_LOG,
    SILVER,
)


def build_bronze_run_log(spark, *row_counts: int, first_hour: int = 0):
    """Build a run log of successful hourly Bronze loads with the given row counts."""
    common_fields = {
        "feed": "north",
        "step": "bronze",
        "status": "ok",
        "started_at": NOON,
    }
    runs = enumerate(row_counts, start=first_hour)
    rows = [
        {
            "run_id": n,
            "load_id": str(n),
            "scheduled_at": NOON + n * HOUR,
            "rows_read": count,
        }
        for n, count in runs
    ]
    return frame(spark, RUN_LOG, [row | common_fields for row in rows])


def test_malformed_lines_are_stored_with_file_and_line_number(run, spark):
    lines = [
        {"source_file": "a.csv", "line_no": line_no, "line": "cut"}
        for line_no in (1, 2)
    ]
    run.step(
        "check",
        audits.check_landing_files,
        frame(spark, LANDING_LINES, lines),
        frame(spark, LANDING_FILES, []),
    )
    assert bag(run.warehouse.read("damaged_lines")) == {("a.csv", 2, "cut"): 1}


def test_routed_rows_keep_their_raw_values_and_reasons(run):
    rows = [
        raw_row(1, sales="-1", ship_date=""),
        raw_row(2, order_date="99/99/2025"),
        raw_row("x", customer_id=" "),
    ]
    append_rows(run.warehouse, BRONZE, *rows)
    assert run.step("routing", audits.route_bronze)["rows_rejected"] == 2
    routed_df = run.warehouse.read("routed_rows")
    assert values(routed_df, "row_id", "route", "reasons") == [
        ("1", "approved", ["negative_sale"]),
        ("2", "quarantine", ["bad_date"]),
        ("x", "rejected", ["bad_row_id", "no_customer"]),
    ]
    assert bag(routed_df.select(*BRONZE.columns)) == bag(run.warehouse.read(BRONZE))


def test_load_metrics_are_appended_on_each_run(run):
    append_rows(run.warehouse, BRONZE, raw_row(1), raw_row(1), raw_row("x"))
    for _ in range(2):
        run.step("indicators", audits.record_load_indicators)
    history_df = run.warehouse.read("load_indicators").filter("duration_seconds > 0")
    assert (
        values(history_df, "received", "rejected", "duplicated", "transformed")
        == [(3, 1, 1, 1)] * 2
    )


def test_quarantine_retains_only_unresolved_rows(run):
    invalid_rows = [raw_row(row_id, customer_id=None) for row_id in (1, 2, "x")]
    append_rows(
        run.warehouse,
        BRONZE,
        *invalid_rows,
        raw_row(1, _ingested_at=NOON + HOUR, _load_id="fix"),
    )
    run.step("silver", silver.merge)
    run.step("quarantine", audits.follow_up_quarantine)
    assert values(run.warehouse.read("released_rows"), "row_id", "_load_id") == [
        ("1", "fix")
    ]
    unresolved_rows = values(run.warehouse.read(QUARANTINE), "row_id", "reasons")
    assert unresolved_rows == [("2", ["no_customer"]), ("x", ["bad_row_id"])]


def test_audits_use_feed_date_format_and_keep_invalid_redelivery_quarantined(run):
    rules = SilverRules(day_first=True, business_rules=True)
    redelivery = raw_row(1, order_date="11/25/2024", _ingested_at=NOON + HOUR)
    append_rows(
        run.warehouse,
        BRONZE,
        raw_row(1, order_date="25/11/2024"),
        redelivery,
        raw_row(2, customer_id=None),
    )
    run.step("silver", silver.merge, rules)
    quarantined_rows = bag(run.warehouse.read(QUARANTINE).drop("reasons"))
    run.step("quarantine", audits.follow_up_quarantine, rules)
    assert (
        bag(run.warehouse.read(QUARANTINE).drop("reasons")) == quarantined_rows
        and quarantined_rows.total() == 2
    )
    run.step("routing", audits.route_bronze, rules)
    assert values(
        run.warehouse.read("routed_rows").filter("route = 'approved'"), "order_date"
    ) == ["25/11/2024"]
    append_rows(run.warehouse, BRONZE, raw_row(3, order_date="26/11/2024"))
    run.step("indicators", audits.record_load_indicators, rules)
    assert values(run.warehouse.read("load_indicators"), "rejected", "transformed") == [
        (2, 2)
    ]


def test_lookup_tables_refresh_incrementally(run):
    for row_id in (1, 2):
        append_rows(
            run.warehouse,
            BRONZE,
            raw_row(
                f"0{row_id}",
                customer_id=f"C{row_id}",
                _ingested_at=NOON + row_id * HOUR,
            ),
        )
        append_rows(
            run.warehouse,
            SILVER,
            silver_line(
                row_id, customer_id=f"C{row_id}", _processed_at=NOON + row_id * HOUR
            ),
        )
        assert run.step("lookup tables", lookups.refresh) == {
            "silver_by_customer": 1,
            "bronze_by_id": 1,
        }
    audit_trail_df = lookups.get_customer_audit_trail(
        run.warehouse.snapshot(), ["C2", "c1", "C2"]
    )
    assert values(audit_trail_df, "customer_id", "row_id", "raw_row_id") == [
        ("C2", 2, "02")
    ]


def test_constraint_violations_are_stored_or_raise_in_strict_mode(run):
    append_rows(run.warehouse, BRONZE, raw_row(1, postal_code=" " + "9" * 20))
    assert run.step("check", audits.check_silver_constraints, strict=True) == {
        "violations": 0
    }
    append_rows(run.warehouse, SILVER, silver_line(2))
    append_rows(run.warehouse, BRONZE, raw_row(2, postal_code="9" * 21))
    run.step("check", audits.check_silver_constraints)
    violations = values(run.warehouse.read("constraint_violations"), "rule", "row_id")
    assert violations == [("length_postal_code", "2"), ("row_id_new", "2")]
    with pytest.raises(ConstraintError, match="2 violations"):
        run.step("check", audits.check_silver_constraints, strict=True)


def test_orphan_facts_are_stored_or_raise_in_strict_mode(run):
    append_rows(run.warehouse, SILVER, silver_line(1))
    run.step("gold", gold.merge)
    assert run.step("check", audits.check_orphans, strict=True) == {"orphans": 0}
    append_rows(
        run.warehouse,
        FACTS,
        silver_line(
            2, fact_sk=2, customer_sk=9, product_sk=1, location_sk=1, date_sk=9
        ),
    )
    run.step("check", audits.check_orphans)
    assert values(run.warehouse.read("orphan_facts"), "dimension", "row_id") == [
        ("customer", 2),
        ("date", 2),
    ]
    counts = run.step("dashboard", marts.refresh_dashboard)
    assert [
        counts[f"{name}_orphans"]
        for name in ("customer", "product", "location", "date")
    ] == [1, 0, 0, 1]
    with pytest.raises(ConstraintError, match="point at no member"):
        run.step("check", audits.check_orphans, strict=True)


def test_sales_without_order_date_are_stored_for_investigation(run):
    append_rows(
        run.warehouse,
        SILVER,
        silver_line(1, order_date=None),
        silver_line(2, ship_date=None),
    )
    run.step("discards", audits.keep_discarded_sales)
    assert values(run.warehouse.read("discarded_sales"), "row_id") == [1]


def test_health_history_is_retained_after_run_log_entries_expire(run, spark):
    for log_df in (
        build_bronze_run_log(spark, 5),
        build_bronze_run_log(spark, 7, first_hour=24),
        build_bronze_run_log(spark, 7, 1, first_hour=24),
    ):
        run.step("health", audits.record_health, log_df)
    assert values(run.warehouse.read("run_health"), "loads", "rows_read") == [
        (1, 5),
        (2, 8),
    ]


def test_volume_alerts_fire_only_when_change_exceeds_threshold(run, spark):
    run.step(
        "alerts",
        audits.raise_volume_alerts,
        build_bronze_run_log(spark, 10, 20, 41, 20, 10),
    )
    assert values(run.warehouse.read("volume_alerts"), "load_id", "alert") == [
        ("2", "grew"),
        ("3", "shrank"),
    ]


def test_duplicate_load_detection_is_exact_despite_hash_collisions(spark, data_dirs):
    bronze_df = open_tables(spark, data_dirs["awkward"]).read(BRONZE)
    duplicates_df = loads.find_duplicate_loads(bronze_df, digest=F.max(F.lit(0)))
    assert bag(duplicates_df) == {
        ("copy", "another copy", 3, 2): 1,
        ("original", "another copy", 3, 3): 1,
    }
