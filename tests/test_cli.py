"""End-to-end CLI tests, from the initial load to reporting."""

from __future__ import annotations

import json

import pytest

from tests.builders import write_landing_csv, raw_row, settings, values
from tillhouse import ConstraintError, Warehouse, cli
from tillhouse.queries.catalog import QUERIES


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_initial_load_and_reports_end_to_end(command, spark, tmp_path):
    root = tmp_path / "warehouse"
    landing_dir = tmp_path / "in"
    write_landing_csv(
        landing_dir, "a.csv", raw_row(1, city="São Paulo"), raw_row(2, city="Sao Paulo")
    )
    counts = json.loads(
        command("load", root, landing_dir, "--rule", "fold_places", "--feed", "north")
    )
    assert (counts["gold"]["fact_sales"], counts["gold"]["dim_location"]) == (2, 1)
    assert json.loads(command("catch-up", root))["gold"]["inserted"] == 0
    assert "|21.00" in command("query", root, "kpi_cards")
    assert "SAO PAULO" in command("sql", root, "SELECT city FROM dim_location")
    assert "São Paulo" in command(
        "sql", root, "SELECT city FROM bronze_raw", "--as-of", 1
    )
    assert "north" in command("log", root)
    assert "|false" in command(
        "query", root, "monthly_summary_incremental", "first_run_at=2999-01-01"
    )
    command(
        "query",
        root,
        "sliced_dashboard",
        "year=2024",
        "region=null",
        "--output",
        tmp_path / "page",
    )
    assert set(values(spark.read.parquet(str(tmp_path / "page")), "total_orders")) == {
        2
    }


def test_received_files_support_validation_and_dry_run_load(command, spark, tmp_path):
    root = tmp_path / "warehouse"
    for name in ("a.csv", "b.csv"):
        command(
            "receive",
            root,
            write_landing_csv(tmp_path / name, name, raw_row(1), "cut").path,
            "--sent-by",
            "night shift",
        )
    warehouse = Warehouse(spark, str(root))
    assert values(warehouse.read("file_integrity"), "source_file", "status") == [
        ("b.csv", "damaged")
    ]
    assert values(warehouse.read("evidence"), "sent_by") == ["night shift"] * 4
    assert "|10.50" in command("query", root, "medallion_hourly_increment")
    assert "bronze_raw" not in warehouse.snapshot().tables


def test_ingests_api_and_erp_sources_into_same_bronze_table(
    command, data_dirs, tmp_path
):
    (tmp_path / "responses").mkdir()
    (tmp_path / "responses" / "page.json").write_text('{"id": 1}')
    command("ingest", tmp_path / "warehouse", "api", tmp_path / "responses")
    command("ingest", tmp_path / "warehouse", "erp", data_dirs["awkward"])
    assert (
        json.loads(command("catch-up", tmp_path / "warehouse"))["silver"]["rows_read"]
        == 81
    )


def test_streaming_ingests_each_file_once(command, tmp_path):
    write_landing_csv(tmp_path / "in", "a.csv", raw_row(1))
    for _ in range(2):
        command("stream", tmp_path / "warehouse", tmp_path / "in")
    assert "|1 " in command(
        "sql", tmp_path / "warehouse", "SELECT count(*) FROM bronze_raw"
    )


def test_every_step_runs_on_adopted_tables(command, data_dirs, tmp_path):
    assert (
        json.loads(command("adopt", tmp_path / "warehouse", data_dirs["awkward"]))[
            "silver_lines"
        ]
        == 120
    )
    output = command("step", tmp_path / "warehouse", *cli.STEPS)
    assert [name for line in output.splitlines() for name in json.loads(line)] == list(
        cli.STEPS
    )
    assert command("unused", tmp_path / "warehouse") == ""
    assert "/silver/silver_lines/" in command(
        "unused", tmp_path / "warehouse", "--keep", 0
    )


def test_strict_check_raises_on_violation(command, data_dirs, tmp_path):
    command("adopt", tmp_path / "warehouse", data_dirs["awkward"])
    with pytest.raises(ConstraintError):
        command("step", tmp_path / "warehouse", "orphan-check", "--strict")


def test_preserves_existing_spark_config(command, spark, data_dirs):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {key: "false"}):
        assert "|false" in command("sql", data_dirs["empty"], f"SET {key}")


def test_list_prints_all_queries(command):
    assert [line.split(":")[0] for line in command("list").splitlines()] == list(
        QUERIES
    )
