"""Tests for step execution: run logging, restarts and scratch file cleanup."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import write_landing_csv, raw_row, append_rows, values
from tillhouse import Run, Warehouse
from tillhouse.plans import compaction, medallion, runs, silver
from tillhouse.plans.runs import LOG_ARCHIVE, archive_run_log, read_run_log
from tillhouse.queries import monitoring
from tillhouse.schema import BRONZE, EVIDENCE, FACTS, SILVER
from tillhouse.scratch import materialize, new_scratch_path
from tillhouse.session import run_in_parallel


def test_each_step_is_logged_with_its_counts_and_lineage(run, tmp_path):
    assert read_run_log(run.warehouse).count() == 0
    folder = write_landing_csv(
        tmp_path / "in", "a.csv", raw_row(1), raw_row("x"), "cut"
    )
    medallion.hourly_increment(run, folder)
    log = read_run_log(run.warehouse).orderBy("started_at").collect()
    actual = [(row.step, row.status, row.rows_read, row.rows_rejected) for row in log]
    assert actual == [
        ("bronze", "ok", 3, 1),
        ("silver", "ok", 2, 1),
        ("gold", "ok", 1, 0),
    ]
    assert [row.origin for row in log] == [
        [folder.path],
        ["bronze_raw"],
        ["silver_lines"],
    ]
    assert log[1].transformation == "tillhouse.plans.silver.merge"
    assert log[1].destination == ["known_sales", "quarantine", "silver_lines"]
    assert all(
        row.started_at < row.ended_at and row.load_id == run.load_id for row in log
    )


def test_failed_run_is_pending_and_resumes_without_reprocessing(run, spark, tmp_path):
    def fail_at_gold(step: str) -> None:
        if step == "gold":
            raise OSError("power lost")

    with pytest.raises(OSError, match="power lost"):
        medallion.hourly_increment(
            replace(run, on_step=fail_at_gold),
            write_landing_csv(tmp_path / "in", "a.csv", raw_row(1)),
        )
    pending_df = monitoring.pending_loads(spark, run.warehouse.root)
    assert values(pending_df, "_load_id", "next_step", "last_status") == [
        (run.load_id, "gold", "failed")
    ]

    assert medallion.process_pending_loads(run)["silver"]["rows_read"] == 0
    assert values(run.warehouse.read(FACTS), "row_id") == [1]
    attempts = values(
        read_run_log(run.warehouse).filter("step = 'gold'"),
        "attempt",
        "status",
        "error_text",
    )
    assert attempts == [(1, "failed", "OSError: power lost"), (2, "ok", None)]
    assert monitoring.pending_loads(spark, run.warehouse.root).count() == 0
    assert values(
        monitoring.load_count_reconciliation(spark, run.warehouse.root), "status"
    ) == ["match"]


@pytest.mark.parametrize("rebuild", [False, True])
def test_restart_at_every_step_is_idempotent(run, tmp_path, rebuild):
    def fail_at_step(failing_step: str, step: str) -> None:
        if step == failing_step:
            raise OSError("power lost")

    folder = write_landing_csv(
        tmp_path / "in", "a.csv", raw_row(1), raw_row(2), raw_row(None)
    )
    for step in ("bronze", "silver", "gold", "dashboard"):
        with pytest.raises(OSError, match="power lost"):
            medallion.load_and_refresh_dashboard(
                replace(run, on_step=partial(fail_at_step, step)),
                folder,
                rebuild=rebuild,
            )
    assert "dashboard" not in run.warehouse.snapshot().tables
    counts = medallion.load_and_refresh_dashboard(run, folder, rebuild=rebuild)
    assert (counts["bronze"]["inserted"], counts["dashboard"]["facts"]) == (3, 2)
    stored_ids = [
        values(run.warehouse.read(table), "row_id")
        for table in (BRONZE, "quarantine", SILVER, FACTS)
    ]
    assert stored_ids == [[None, "1", "2"], [None], [1, 2], [1, 2]]


def test_file_is_archived_once_per_load_id(run, tmp_path):
    folder = write_landing_csv(tmp_path / "in", "a.csv", raw_row(1))
    for load_id in ("first", "second", "first"):
        medallion.validate_and_archive_files(replace(run, load_id=load_id), folder)
    assert values(run.warehouse.read(EVIDENCE), "_load_id") == ["first", "second"]


def test_in_progress_step_is_logged_as_running(run):
    def assert_logged_as_running(tx):
        assert values(read_run_log(run.warehouse), "status", "ended_at") == [
            ("running", None)
        ]
        return {}

    run.step("slow", assert_logged_as_running)
    assert values(read_run_log(run.warehouse), "status") == ["ok"]


def test_log_archiving_preserves_attempts_and_avoids_reading_old_json_files(
    run, monkeypatch
):
    def set_day(day: int) -> dict[str, int]:
        monkeypatch.setattr(runs, "utc_now", lambda: datetime(2024, 12, day, 23, 59))
        return {"day": day}

    def read_load_attempts():
        return (
            read_run_log(run.warehouse)
            .filter("step != 'archive'")
            .orderBy("run_id")
            .collect()
        )

    set_day(1)
    for name, end_day in (("quick", 1), ("overnight", 2), ("recent", 3)):
        run.step(name, lambda tx, day: set_day(day), end_day)
    before = read_load_attempts()
    assert [(row.status, row.counts) for row in before] == [
        ("ok", {"day": day}) for day in (1, 2, 3)
    ]
    for day, expected_count in ((3, 3), (3, 0), (4, 2)):
        set_day(day)
        assert run.step("archive", archive_run_log, run.warehouse) == {
            "rows_read": expected_count
        }
        assert read_load_attempts() == before
    assert run.step("archive", compaction.compact, LOG_ARCHIVE) == {"rows_read": 5}
    assert read_load_attempts() == before
    files = map(Path, read_run_log(run.warehouse).inputFiles())
    assert {file.parent.name for file in files if file.suffix == ".json"} == {
        "2024-12-03",
        "2024-12-04",
    }


def test_step_retries_on_latest_snapshot_after_commit_conflict(run):
    append_rows(run.warehouse, BRONZE, raw_row(1))

    def merge_with_conflict(tx):
        counts = silver.merge(tx)
        Run(run.warehouse).step("silver", silver.merge)
        return counts

    assert run.step("silver", merge_with_conflict)["inserted"] == 0
    assert values(run.warehouse.read(SILVER), "row_id") == [1]


def test_step_removes_only_its_own_scratch_files(run, spark, spark_folder):
    def list_input_files(materialized) -> list[Path]:
        return [
            Path(file.removeprefix("file:")) for file in materialized.frame.inputFiles()
        ]

    def write_scratch_files(tx):
        (materialized,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
        step_files.extend(list_input_files(materialized))
        return {}

    step_files = []
    other_files = list_input_files(materialize(spark.range(3)))
    run.step("work", write_scratch_files)
    assert step_files and not any(file.exists() for file in step_files)
    assert all(
        file.exists() and spark_folder / "checkpoints" in file.parents
        for file in other_files
    )


def test_external_session_config_is_unchanged(spark, tmp_path):
    external_session = spark.newSession()
    before = external_session.conf.getAll
    Run(Warehouse(external_session, str(tmp_path))).step("silver", silver.merge)
    assert external_session.conf.getAll == before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")
