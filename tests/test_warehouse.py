"""Tests for the warehouse: atomic commits, versioning, concurrent runs, upserts and compaction."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    HOUR,
    NOON,
    build_arrow_table,
    bag,
    frame,
    raw_row,
    settings,
    silver_line,
    append_rows,
    values,
)
from tillhouse import ConstraintError, Warehouse, open_tables
from tillhouse.plans import compaction, history, silver
from tillhouse.plans.updates import consume_new_rows, upsert
from tillhouse.schema import BRONZE, SILVER, Table
from tillhouse.sources.warehouse import FOLDER_COLUMN

NOTES = Table(
    "ops",
    "notes",
    {"id": "int", "text": "string"},
    required=("id",),
    counter="id",
    sort_by=("id",),
)
OTHER_NOTES = Table("ops", "other_notes", NOTES.columns)


@pytest.fixture
def notes(spark):
    return lambda *ids, text="old": frame(
        spark, NOTES, [{"id": note_id, "text": text} for note_id in ids]
    ).coalesce(1)


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_unwritten_table_reads_as_empty(warehouse):
    df = warehouse.read(NOTES)
    assert (df.dtypes, df.count(), warehouse.version) == (
        list(NOTES.columns.items()),
        0,
        0,
    )


def test_multi_table_commit_is_atomic(warehouse, notes):
    with warehouse.transaction() as tx:
        tx.append(NOTES, notes(1, 5))
        tx.append(OTHER_NOTES, tx.read(NOTES))
        assert warehouse.snapshot().tables == {}
    snapshot = Warehouse(warehouse.spark, warehouse.root).snapshot()
    assert (snapshot.version, snapshot.count(NOTES), snapshot.highest(NOTES)) == (
        1,
        2,
        5,
    )
    assert values(snapshot.read(OTHER_NOTES), "id") == [1, 5]


def test_failed_transaction_removes_its_files_and_reraises(warehouse, notes, tmp_path):
    append_rows(warehouse, NOTES, {"id": 1})
    before = list_data_files(tmp_path)
    with pytest.raises(
        ConstraintError, match="notes: 1 rows lack a required value"
    ), warehouse.transaction() as tx:
        tx.replace(NOTES, notes(2))
        tx.append(NOTES, notes(3, None))
    assert (values(warehouse.read(NOTES), "id"), list_data_files(tmp_path)) == (
        [1],
        before,
    )


def test_earlier_versions_stay_readable(warehouse, notes):
    append_rows(warehouse, NOTES, {"id": 1})
    append_rows(warehouse, NOTES, {"id": 2})
    with warehouse.transaction() as tx:
        tx.replace(NOTES, notes(3))
    assert [
        values(warehouse.snapshot(version).read(NOTES), "id") for version in range(4)
    ] == [[], [1], [1, 2], [3]]
    with pytest.raises(ValueError, match="no version 4"):
        warehouse.snapshot(4)
    assert warehouse.folders_unused_since(2) == []
    assert warehouse.folders_unused_since(3) == sorted(
        seg.path for seg in warehouse.snapshot(2).segments(NOTES)
    )


def test_concurrent_transactions_on_different_tables_both_commit(warehouse, notes):
    with warehouse.transaction() as outer_tx:
        outer_tx.append(NOTES, notes(1))
        append_rows(warehouse, OTHER_NOTES, {"id": 2})
    assert [values(warehouse.read(table), "id") for table in (NOTES, OTHER_NOTES)] == [
        [1],
        [2],
    ]


def test_concurrent_commits_are_not_lost(warehouse):
    def commit(job_id: int) -> None:
        with Warehouse(warehouse.spark, warehouse.root).transaction() as tx:
            tx.set_mark(f"job {job_id}", job_id)

    job_ids = range(1, 25)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit, job_ids))
    snapshot = warehouse.snapshot()
    assert (
        snapshot.version,
        [snapshot.mark(f"job {job_id}") for job_id in job_ids],
    ) == (len(job_ids), list(job_ids))


def test_upsert_after_compacting_unsorted_backfill_rewrites_only_affected_key_range(
    run, spark, notes
):
    warehouse = run.warehouse
    append_rows(
        warehouse,
        NOTES,
        *({"id": note_id, "text": "old"} for note_id in (4, 1, 5, 0, 3, 2)),
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert [
            run.step("compaction", compaction.compact, NOTES)["rows_read"]
            for _ in range(2)
        ] == [6, 0]
    with warehouse.transaction() as tx:
        upsert(tx, NOTES, notes(0, 9, text="new"), ["id"])
    snapshot = warehouse.snapshot()
    df = snapshot.scan(NOTES, snapshot.segments(NOTES), with_folder=True)
    assert values(df, "id", "text") == [
        (0, "new"),
        *((note_id, "old") for note_id in range(1, 6)),
        (9, "new"),
    ]
    untouched_ids = [
        note_id
        for note_id, folder in values(df, "id", FOLDER_COLUMN)
        if "key_range=" in folder
    ]
    assert (untouched_ids, snapshot.count(NOTES)) == ([2, 3, 4, 5], 7)
    assert [
        Path(folder).name for seg in snapshot.segments(NOTES) for folder in seg.retired
    ] == ["key_range=0"]
    assert values(warehouse.snapshot(2).read(NOTES), "text") == ["old"] * 6


def test_incremental_read_scans_only_unconsumed_files(warehouse):
    def load_increment() -> tuple[list[int], int]:
        with warehouse.transaction() as tx:
            new_df = consume_new_rows(tx, NOTES, OTHER_NOTES)
            tx.append(OTHER_NOTES, new_df)
        return values(new_df, "id"), len(new_df.inputFiles())

    for note_id in (-5, 0, 3):
        append_rows(warehouse, NOTES, {"id": note_id})
        assert [load_increment(), load_increment()] == [([note_id], 1), ([], 0)]


def test_registered_external_files_are_never_modified(run, spark, tmp_path):
    (tmp_path / "old").mkdir()
    file = tmp_path / "old" / "silver_lines.parquet"
    pq.write_table(build_arrow_table(SILVER, [silver_line(1), silver_line(2)]), file)
    original_bytes = file.read_bytes()
    source = open_tables(spark, str(tmp_path / "old"))
    assert run.step("adopt", history.adopt, source) == {"silver_lines": 2}
    with pytest.raises(ConstraintError, match="already holds"):
        run.step("adopt", history.adopt, source)
    with run.warehouse.transaction() as tx:
        upsert(
            tx, SILVER, frame(spark, SILVER, [silver_line(1, city="NEW")]), ["row_id"]
        )
    assert values(run.warehouse.read(SILVER), "city") == ["NEW", "PORTVALE"]
    assert (list((tmp_path / "old").iterdir()), file.read_bytes()) == (
        [file],
        original_bytes,
    )
    assert run.warehouse.folders_unused_since(run.warehouse.version) == []


def test_open_tables_reads_partitioned_parquet(spark, tmp_path):
    silver_df = frame(spark, SILVER, [silver_line(1), silver_line(2, region="WEST")])
    silver_df.write.partitionBy("region").parquet(
        str(tmp_path / "silver_lines.parquet")
    )
    assert bag(open_tables(spark, str(tmp_path)).read(SILVER)) == bag(silver_df)


def test_small_loads_are_compacted_into_one_file_per_day(run, capsys):
    for hours in range(8, 16):
        row = raw_row(hours % 3, city="", state=None, _ingested_at=NOON + hours * HOUR)
        append_rows(run.warehouse, BRONZE, row, row)
    before = bag(run.warehouse.read(BRONZE))
    assert [
        run.step("compaction", compaction.compact_bronze)["rows_read"] for _ in range(2)
    ] == [16, 0]
    partitions = sorted(
        file.split("/")[-2] for file in run.warehouse.read(BRONZE).inputFiles()
    )
    assert partitions == ["ingest_date=2024-12-01", "ingest_date=2024-12-02"]
    assert bag(run.warehouse.read(BRONZE)) == before

    append_rows(run.warehouse, BRONZE, raw_row(9))
    first_day_df = compaction.read_bronze_by_day(run.warehouse.snapshot()).filter(
        "ingest_date = DATE '2024-12-01'"
    )
    first_day_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*ingest_date#\d+ = 2024-12-01", capsys.readouterr().out
    )
    assert first_day_df.count() == 9


def test_compaction_keeps_unconsumed_bronze_rows_separate(run):
    for row_id in (3, 1, 2):
        append_rows(run.warehouse, BRONZE, raw_row(row_id))
        run.step("silver", silver.merge)
    append_rows(run.warehouse, BRONZE, raw_row(4))
    assert run.step("compaction", compaction.compact_all)[SILVER.name] == 3
    assert len(run.warehouse.read(SILVER).inputFiles()) == 1
    assert [row.row_id for row in run.warehouse.read(SILVER).collect()] == [1, 2, 3]
    counts = run.step("silver", silver.merge)
    assert (counts["rows_read"], counts["inserted"]) == (1, 1)


def test_compaction_that_changes_rows_is_not_committed(run, monkeypatch):
    original_by_day = compaction._by_day
    monkeypatch.setattr(
        compaction, "_by_day", lambda df: original_by_day(df.fillna(""))
    )
    append_rows(run.warehouse, BRONZE, raw_row(1, city=None))
    with pytest.raises(ConstraintError, match="differ from the original"):
        run.step("compaction", compaction.compact_bronze)
    assert run.warehouse.version == 1
