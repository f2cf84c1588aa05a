"""Tests for Bronze-to-Silver loads: full rebuilds, incremental merges, optional rules and repairs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import HOUR, NOON, bag, raw_row, silver_line, append_rows, values
from tillhouse import ConstraintError, SilverRules
from tillhouse.plans import gate, repairs, silver
from tillhouse.schema import BRONZE, FEED_COLUMNS, QUARANTINE, SILVER

parametrize_load_modes = pytest.mark.parametrize("load", [silver.rebuild, silver.merge])


@parametrize_load_modes
def test_rows_are_cleaned_and_typed(run, load):
    dirty = {
        "segment": " trade ",
        "customer_name": "Ana Lima  ",
        "sales": "10.495",
        "order_date": "11/08/2024",
    }
    nulls = dict.fromkeys(FEED_COLUMNS[1:])
    append_rows(
        run.warehouse,
        BRONZE,
        raw_row(" +01", order_id="O1", **dirty),
        raw_row(2, **nulls),
    )
    run.step("silver", load)
    cleaned_row, defaulted_row = (
        run.warehouse.read(SILVER).select(*FEED_COLUMNS).orderBy("row_id").collect()
    )
    assert cleaned_row.asDict() == {name: silver_line(1)[name] for name in FEED_COLUMNS}
    assert tuple(defaulted_row) == (
        2,
        "UNKNOWN",
        None,
        None,
        *["UNKNOWN"] * 13,
        0,
        0,
        0,
        0,
    )


@parametrize_load_modes
def test_row_counts_reconcile_with_bronze(run, load):
    same_sale = [raw_row(row_id, order_id="A") for row_id in ("10", "2", "2", "x")]
    same_id = [
        raw_row(5, order_id="B", _ingested_at=NOON + HOUR),
        raw_row(5, order_id="C"),
    ]
    append_rows(run.warehouse, BRONZE, *same_sale, *same_id)
    counts = run.step("silver", load)
    assert values(run.warehouse.read(SILVER), "row_id", "order_id") == [
        (2, "A"),
        (5, "C"),
    ]
    assert values(run.warehouse.read(QUARANTINE), "row_id", "reasons") == [
        ("x", ["bad_row_id"])
    ]
    assert [
        counts[name]
        for name in ("rows_read", "rows_rejected", "duplicated", "inserted")
    ] == [6, 1, 3, 2]


def test_rebuild_overwrites_silver_and_quarantine(run):
    append_rows(run.warehouse, SILVER, silver_line(99))
    append_rows(
        run.warehouse, BRONZE, raw_row(1, order_date="99/99/2025"), raw_row("x")
    )
    run.step("silver", silver.rebuild)
    assert run.step("silver", silver.rebuild)["null_order_dates"] == 1
    assert values(run.warehouse.read(SILVER), "row_id") == [1]
    assert run.warehouse.read(QUARANTINE).count() == 1


def test_merge_deduplicates_across_loads(run):
    append_rows(
        run.warehouse, BRONZE, raw_row(1, order_id="A"), raw_row(2, order_id="A")
    )
    run.step("silver", silver.merge)
    append_rows(
        run.warehouse,
        BRONZE,
        raw_row(2, order_id="A"),
        raw_row(0, order_id="A"),
        raw_row(3),
    )
    assert run.step("silver", silver.merge)["rows_read"] == 3
    assert values(run.warehouse.read(SILVER), "row_id") == [1, 3]


def test_merge_preserves_existing_rows_and_rerun_is_noop(run):
    append_rows(run.warehouse, SILVER, silver_line(5))
    before = bag(run.warehouse.read(SILVER))
    append_rows(
        run.warehouse, BRONZE, raw_row(5, sales="99"), raw_row(4, order_id="O5")
    )
    run.step("silver", silver.merge)
    version = run.warehouse.version
    assert run.step("silver", silver.merge)["rows_read"] == 0
    assert (run.warehouse.version, bag(run.warehouse.read(SILVER))) == (version, before)


@parametrize_load_modes
def test_nothing_is_committed_if_duplicates_remain_after_deduplication(
    run, monkeypatch, load
):
    monkeypatch.setattr(silver, "lowest_id_per_sale", lambda df, *args, **kwargs: df)
    append_rows(run.warehouse, BRONZE, raw_row(1), raw_row(1), raw_row("x"))
    with pytest.raises(ConstraintError):
        run.step("silver", load)
    assert list(run.warehouse.snapshot().tables) == [BRONZE.name]


@pytest.mark.parametrize(
    ("rule", "rows", "column", "without", "with_rule"),
    [
        (
            "day_first",
            [raw_row(1)],
            "order_date",
            [date(2024, 11, 8)],
            [date(2024, 8, 11)],
        ),
        (
            "business_rules",
            [raw_row(1, customer_id=" "), raw_row(2, ship_date="2/30/2024")],
            "row_id",
            [1, 2],
            [],
        ),
        (
            "clean_keys",
            [raw_row(1, order_id="A"), raw_row(2, order_id=" A")],
            "row_id",
            [1, 2],
            [1],
        ),
        (
            "text_order",
            [raw_row(2, order_id="A"), raw_row(10, order_id="A")],
            "row_id",
            [2],
            [10],
        ),
        (
            "fold_places",
            [raw_row(1, city=" São Paulo ")],
            "city",
            ["SÃO PAULO"],
            ["SAO PAULO"],
        ),
        (
            "length_limits",
            [raw_row(1, city=" " + "é" * 50), raw_row(2, city="é" * 51)],
            "row_id",
            [1, 2],
            [1],
        ),
    ],
)
def test_each_optional_rule(run, rule, rows, column, without, with_rule):
    append_rows(run.warehouse, BRONZE, *rows)
    for rules, expected in (
        (SilverRules(), without),
        (SilverRules(**{rule: True}), with_rule),
    ):
        run.step("silver", silver.rebuild, rules)
        assert values(run.warehouse.read(SILVER), column) == expected


def test_quarantined_sale_is_loaded_after_correction(run):
    for order_date, expected in (("99/99/2025", []), ("11/8/2024", [1])):
        append_rows(run.warehouse, BRONZE, raw_row(1, order_date=order_date))
        run.step("silver", silver.merge, SilverRules(business_rules=True))
        assert values(run.warehouse.read(SILVER), "row_id") == expected


def test_quality_gate_quarantines_row_until_correction_is_loaded(run):
    rules = SilverRules(day_first=True, length_limits=True)
    first_batch = [
        raw_row(1, order_date="25/11/2024"),
        raw_row(2, postal_code="9" * 21),
        raw_row(3, customer_id=" "),
    ]
    second_batch = [
        raw_row(1, order_date="11/25/2024"),
        raw_row(2),
        raw_row(3, order_id="O1"),
    ]
    for load_id, ingested_at, rows in (
        ("a", NOON, first_batch),
        ("b", NOON + HOUR, second_batch),
    ):
        append_rows(
            run.warehouse,
            BRONZE,
            *(row | {"_load_id": load_id, "_ingested_at": ingested_at} for row in rows),
        )
        run.step("silver", gate.load, rules)
    assert values(
        gate.get_validation_outcomes(run.warehouse.snapshot()),
        "row_id",
        "_load_id",
        "reason",
        "outcome",
    ) == [
        ("1", "a", None, "loaded"),
        ("1", "b", "bad_date", "quarantine"),
        ("2", "a", "too_long", "released"),
        ("2", "b", None, "loaded"),
        ("3", "a", "no_customer", "rejected"),
        ("3", "b", None, "duplicate"),
    ]
    assert values(run.warehouse.read(SILVER), "row_id") == [1, 2]


def test_dates_parsed_with_wrong_format_can_be_repaired(run):
    append_rows(
        run.warehouse,
        BRONZE,
        raw_row(1),
        raw_row(2, order_date="8/29/2016"),
        raw_row(3, order_date="never"),
    )
    run.step("silver", silver.merge, SilverRules(day_first=True))
    counts = run.step("repair", repairs.reread_dates)
    assert counts == {
        "updated": 2,
        "null_order_dates_before": 2,
        "null_order_dates_after": 1,
    }
    assert values(run.warehouse.read(SILVER), "order_date") == [
        None,
        date(2016, 8, 29),
        date(2024, 11, 8),
    ]
    assert run.step("repair", repairs.reread_dates)["updated"] == 0


def test_upsert_applies_newer_valid_values_and_timestamps_changed_rows(run):
    append_rows(
        run.warehouse,
        SILVER,
        silver_line(1, ship_date=None),
        silver_line(2),
        silver_line(3),
    )
    newer_rows = [
        row | {"_ingested_at": NOON + HOUR}
        for row in (raw_row(1, sales="n/a"), raw_row(3))
    ]
    append_rows(run.warehouse, BRONZE, *newer_rows, raw_row(2, sales="1"), raw_row(4))
    first, second = (
        run.step("silver", repairs.apply_latest_deliveries) for _ in range(2)
    )
    assert (
        first["inserted"],
        first["updated"],
        second["inserted"],
        second["updated"],
    ) == (1, 1, 0, 0)
    silver_df = run.warehouse.read(SILVER)
    assert bag(silver_df.select("ship_date", "sales")) == {
        (date(2024, 11, 11), Decimal("10.50")): 4
    }
    assert [
        row_id
        for row_id, timestamp in values(silver_df, "row_id", "_processed_at")
        if timestamp > NOON
    ] == [1, 4]
