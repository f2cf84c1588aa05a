"""Tests for loading the Gold star schema from Silver, and for tables derived from both layers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    HOUR,
    NOON,
    write_landing_csv,
    frame,
    raw_row,
    silver_line,
    append_rows,
    values,
)
from tillhouse import ConstraintError, StarTables
from tillhouse.plans import (
    compaction,
    gold,
    marts,
    medallion,
    repairs,
    silver,
    summary,
    withdrawals,
)
from tillhouse.plans.summary import MONTHLY_SUMMARY
from tillhouse.plans.updates import upsert
from tillhouse.queries.gold import gold_fact_corrections
from tillhouse.reports.dashboard import Slicers
from tillhouse.schema import (
    BRONZE,
    CUSTOMER,
    DATE_PAIR,
    FACTS,
    LOCATION,
    PRODUCT,
    SILVER,
)
from tillhouse.sources.warehouse import FOLDER_COLUMN


def load(run, *lines):
    append_rows(run.warehouse, SILVER, *lines)
    return run.step("gold", gold.merge)


def test_resolves_attribute_conflicts_without_updating_existing_members(run):
    load(
        run,
        silver_line(1, product_name="Saw", category="B"),
        silver_line(2, product_name="Tool", category="A"),
    )
    load(
        run,
        silver_line(3, product_name="Zero", region="WEST"),
        silver_line(4, product_id="P2"),
    )
    products = values(
        run.warehouse.read(PRODUCT.table),
        "product_sk",
        "product_id",
        "category",
        "product_name",
    )
    assert products == [(1, "P1", "B", "Tool"), (2, "P2", "WORKSHOP", "Hand Saw")]
    assert values(run.warehouse.read(LOCATION.table), "region") == ["NORTH"]
    assert values(run.warehouse.read(FACTS), "fact_sk") == [1, 2, 3, 4]


def test_null_ship_dates_share_date_key_distinct_from_real_dates(run):
    load(
        run, silver_line(1, ship_date=None), silver_line(2, ship_date=date(1900, 1, 1))
    )
    load(
        run, silver_line(3, ship_date=None), silver_line(4, ship_date=date(1970, 1, 1))
    )
    keys = dict(values(run.warehouse.read(FACTS), "row_id", "date_sk"))
    assert keys[1] == keys[3]
    assert len(set(keys.values())) == run.warehouse.read(DATE_PAIR.table).count() == 3


def test_null_order_date_creates_dimension_members_but_no_fact(run):
    counts = load(run, silver_line(1, order_date=None))
    dimension_counts = {
        "dim_customer": 1,
        "dim_product": 1,
        "dim_location": 1,
        "dim_date": 0,
    }
    assert (
        counts
        == {"rows_read": 1, "rows_rejected": 1, "inserted": 0, "fact_sales": 0}
        | dimension_counts
    )


def test_orphan_facts_are_never_committed(run, monkeypatch):
    monkeypatch.setattr(
        gold,
        "_extend_dimension",
        lambda tx, lines, dimension, _: tx.read(dimension.table),
    )
    with pytest.raises(ConstraintError, match="fact_sales"):
        load(run, silver_line(1))
    assert list(run.warehouse.snapshot().tables) == [SILVER.name]


@pytest.mark.parametrize(
    "customers", [1, 50], ids=["read whole", "narrowed to the batch"]
)
def test_surrogate_key_collision_fails_load(run, monkeypatch, customers):
    load(
        run,
        *(silver_line(row_id, customer_id=f"C{row_id}") for row_id in range(customers)),
    )
    monkeypatch.setattr(
        gold, "new_keys", lambda *args, **kwargs: F.lit(1).cast("bigint")
    )
    append_rows(run.warehouse, SILVER, silver_line(99, customer_id="new"))
    with pytest.raises(ConstraintError, match="customer_sk: 1 repeated"):
        run.step("dimensions", gold.merge_dimensions)


def test_gold_replaces_fact_when_silver_rebuild_keeps_lower_row_id(run):
    append_rows(run.warehouse, BRONZE, raw_row(10, order_id="A"), raw_row(11))
    medallion.process_pending_loads(run)
    append_rows(run.warehouse, BRONZE, raw_row(5, order_id="A"))
    run.step("silver", silver.rebuild)
    assert (
        run.step("gold", gold.merge_facts)["fact_sales"]
        == run.step("gold", gold.merge)["fact_sales"]
        == 2
    )
    assert values(run.warehouse.read(FACTS), "row_id", "fact_sk") == [(5, 3), (11, 2)]


def test_withdraw_load_restores_superseded_rows_and_excludes_load_permanently(run):
    faulty_rows = [
        raw_row(row_id, sales="999", _load_id="faulty", _ingested_at=NOON - HOUR)
        for row_id in (1, 2, 3)
    ]
    append_rows(
        run.warehouse,
        BRONZE,
        *faulty_rows,
        raw_row(2),
        raw_row(4, order_id="O3"),
        raw_row(5),
    )
    medallion.process_pending_loads(run)
    assert [
        run.step("undo", withdrawals.withdraw_load, "faulty")["withdrawn"]
        for _ in range(2)
    ] == [1, 0]
    price = Decimal("10.50")
    facts = values(run.warehouse.read(FACTS), "row_id", "fact_sk", "sales")
    assert facts == [(2, 2, price), (4, 5, price), (5, 4, price)]
    run.step("silver", repairs.apply_latest_deliveries)
    assert (
        values(run.warehouse.read(SILVER), "row_id"),
        run.warehouse.read(BRONZE).count(),
    ) == ([2, 4, 5], 6)


def test_reports_single_column_corrections(run, spark):
    changes = {
        "customer_id": "C2",
        "product_id": "P2",
        "city": "X",
        "order_date": date(2020, 1, 1),
        "ship_date": None,
    }
    changes |= {
        "ship_mode": "Air",
        "sales": Decimal(1),
        "quantity": 9,
        "discount": Decimal(0),
        "profit": Decimal(0),
    }
    load(run, *map(silver_line, range(len(changes) + 1)))
    corrected = [
        silver_line(row_id, **{name: value})
        for row_id, (name, value) in enumerate(changes.items())
    ]
    with run.warehouse.transaction() as tx:
        upsert(tx, SILVER, frame(spark, SILVER, corrected), ["row_id"])
    reported = (
        gold_fact_corrections(spark, run.warehouse.root).orderBy("fact_sk").collect()
    )
    comparisons = [
        (name, row[f"old_{name}"], row[f"new_{name}"])
        for row in reported
        for name in changes
    ]
    assert [(name, new) for name, old, new in comparisons if old != new] == list(
        changes.items()
    )
    assert (
        run.step("gold", gold.apply_corrections)["updated"]
        == len(reported)
        == len(changes)
    )


def test_defers_facts_with_late_arriving_dimensions(run):
    append_rows(run.warehouse, SILVER, silver_line(1))
    run.step("dimensions", gold.merge_dimensions)
    append_rows(run.warehouse, SILVER, silver_line(2, customer_id="C2"))
    assert run.step("gold", gold.merge_facts)["inserted"] == 1
    assert run.step("gold", gold.merge)["inserted"] == 1


def test_silver_correction_updates_fact_and_preserves_surrogate_key(run):
    load(run, silver_line(1, ship_date=None), silver_line(2))
    keys = values(run.warehouse.read(FACTS), "row_id", "fact_sk")
    append_rows(
        run.warehouse,
        BRONZE,
        raw_row(1, ship_date="11/20/2024", sales="7", _ingested_at=NOON + HOUR),
    )
    run.step("silver", repairs.apply_latest_deliveries)
    assert [run.step("gold", gold.apply_corrections)["updated"] for _ in range(2)] == [
        1,
        0,
    ]
    facts_df = StarTables.read(run.warehouse.snapshot()).flattened()
    assert values(facts_df, "row_id", "fact_sk") == keys
    assert values(facts_df.filter("row_id = 1"), "ship_date", "sales") == [
        (date(2024, 11, 20), 7)
    ]


@pytest.mark.parametrize("job", [medallion.hourly_increment, medallion.full_refresh])
def test_loads_small_batch_into_large_table(run, tmp_path, job):
    history = [
        raw_row(row_id, customer_id=f"C{row_id}", product_id=None)
        for row_id in range(200)
    ]
    job(run, write_landing_csv(tmp_path / "history", "a.csv", *history))
    duplicate_sale = history[7] | {"row_id": "500"}
    existing_customer = raw_row(501, customer_id="C9")
    new_customer = raw_row(502, customer_id="new")
    job(
        run,
        write_landing_csv(
            tmp_path / "hour",
            "b.csv",
            history[3],
            duplicate_sale,
            existing_customer,
            new_customer,
        ),
    )
    facts_df = StarTables.read(run.warehouse.snapshot()).joined(CUSTOMER)
    expected = [
        *((row_id, f"C{row_id}") for row_id in range(200)),
        (501, "C9"),
        (502, "new"),
    ]
    assert values(facts_df, "row_id", "customer_id") == expected
    assert values(run.warehouse.read(CUSTOMER.table), "customer_sk") == list(
        range(1, 202)
    )


def test_slicers_are_optional_and_accept_multiple_values(run):
    load(
        run,
        silver_line(1),
        silver_line(2, city="X", region="WEST"),
        silver_line(3, order_date=date(2023, 1, 5)),
    )
    star = StarTables.read(run.warehouse.snapshot())
    expected = {
        Slicers(): [1, 2, 3],
        Slicers(year=2024): [1, 2],
        Slicers(quarter=4, region="NORTH"): [1],
        Slicers(category=""): [],
        Slicers(year=(2023, 2024, 2023), quarter=(), region=("WEST", "NORTH")): [
            1,
            2,
            3,
        ],
        Slicers(quarter=(1, 2), category=("WORKSHOP", "DEVICES")): [3],
    }
    assert {
        slicers: values(slicers.apply(star).facts, "row_id") for slicers in expected
    } == expected


def test_dashboard_counts_each_fact_once_after_loads_compaction_and_corrections(run):
    def refresh_and_get_kpis() -> list[tuple]:
        run.step("dashboard", marts.refresh_dashboard)
        return values(
            run.warehouse.read("dashboard").filter("visual = 'kpi'"),
            "total_orders",
            "total_sales",
        )

    load(run, silver_line(1))
    assert refresh_and_get_kpis() == refresh_and_get_kpis() == [(1, Decimal("10.50"))]
    load(run, silver_line(2, customer_id="C2"))
    run.step("compaction", compaction.compact, FACTS)
    assert refresh_and_get_kpis() == [(2, Decimal("21.00"))]
    append_rows(run.warehouse, BRONZE, raw_row(1, sales="1", _ingested_at=NOON + HOUR))
    run.step("silver", repairs.apply_latest_deliveries)
    run.step("gold", gold.apply_corrections)
    assert refresh_and_get_kpis() == [(2, Decimal("11.50"))]


def test_export_is_partitioned_by_month_and_overwritten_on_rerun(run):
    load(run, silver_line(1), silver_line(2, order_date=date(2023, 1, 5)))
    for _ in range(2):
        run.step("export", marts.export_star)
    export_df = run.warehouse.read("star_export")
    partitions = sorted(
        "/".join(file.split("/")[-3:-1]) for file in export_df.inputFiles()
    )
    assert partitions == [
        "order_year=2023/order_month=1",
        "order_year=2024/order_month=11",
    ]
    assert values(export_df, "row_id", "order_year", "order_month") == [
        (1, 2024, 11),
        (2, 2023, 1),
    ]


def test_summary_rewrites_only_months_with_new_rows(run):
    def get_folders_by_month() -> dict[date, str]:
        snapshot = run.warehouse.snapshot()
        summary_df = snapshot.scan(
            MONTHLY_SUMMARY, snapshot.segments(MONTHLY_SUMMARY), with_folder=True
        )
        return dict(values(summary_df, "order_month", FOLDER_COLUMN))

    january = date(2024, 1, 1)
    november = date(2024, 11, 1)
    append_rows(
        run.warehouse,
        SILVER,
        silver_line(1),
        silver_line(2, region="WEST"),
        silver_line(3, order_date=january),
    )
    run.step("summary", summary.update)
    before = get_folders_by_month()
    append_rows(run.warehouse, SILVER, silver_line(4, _processed_at=NOON + HOUR))
    assert [run.step("summary", summary.update)["rewritten"] for _ in range(2)] == [
        2,
        0,
    ]
    after = get_folders_by_month()
    assert after[january] == before[january] and after[november] != before[november]
    stored = values(
        run.warehouse.read(MONTHLY_SUMMARY), "order_month", "region", "line_count"
    )
    assert stored == [
        (january, "NORTH", 1),
        (november, "NORTH", 2),
        (november, "WEST", 1),
    ]


def test_summary_rebuilds_after_silver_correction(run):
    append_rows(run.warehouse, SILVER, silver_line(1), silver_line(2))
    run.step("summary", summary.update)
    append_rows(run.warehouse, BRONZE, raw_row(1, sales="1", _ingested_at=NOON + HOUR))
    run.step("silver", repairs.apply_latest_deliveries)
    run.step("summary", summary.update)
    assert values(run.warehouse.read(MONTHLY_SUMMARY), "line_count", "total_sales") == [
        (2, Decimal("11.50"))
    ]
