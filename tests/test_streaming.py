"""Tests for streaming jobs: exactly-once processing across restarts and independence from batch boundaries."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import MICROSECOND
from tests.builders import HOUR, NOON, bag, write_landing_csv, frame, raw_row, values
from tillhouse import Warehouse, open_tables
from tillhouse.plans.runs import read_run_log
from tillhouse.queries.monitoring import pending_loads
from tillhouse.schema import BRONZE, FACTS, SILVER
from tillhouse.streaming import loads, repeats, totals
from tillhouse.streaming.replay import split_into_batches, replay_rows


def simulate_crash_before_checkpoint_commit(warehouse: Warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the warehouse commits but before Spark does."""
    (commits_dir,) = Path(warehouse.root.removeprefix("file:")).glob(
        "_streams/*/*/commits"
    )
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in commits_dir.glob(f"*{last_batch_id}*"):
        file.unlink()


def test_each_file_name_is_ingested_once_across_restarts(spark, warehouse, tmp_path):
    for name in ("a.csv", "a.csv", "copy of a.csv"):
        loads.bronze_ingest(
            spark, write_landing_csv(tmp_path / "in", name, raw_row(1), raw_row(1))
        ).drain(warehouse)
    bronze_df = warehouse.read(BRONZE)
    assert bag(bronze_df.select("_source_file")) == {
        ("a.csv",): 2,
        ("copy of a.csv",): 2,
    }
    assert list(bag(bronze_df.select("_load_id")).values()) == [2, 2]


def test_batch_replay_is_idempotent(spark, warehouse, tmp_path):
    loads.bronze_ingest(
        spark, write_landing_csv(tmp_path / "in", "a.csv", raw_row(1))
    ).drain(warehouse)
    simulate_crash_before_checkpoint_commit(warehouse)
    loads.bronze_ingest(
        spark, write_landing_csv(tmp_path / "in", "b.csv", raw_row(2))
    ).drain(warehouse)
    assert values(warehouse.read(BRONZE), "row_id") == ["1", "2"]


def test_state_is_consistent_after_batch_replay(spark, warehouse, tmp_path):
    def process_batch(*rows) -> None:
        frame(spark, BRONZE, rows).write.mode("append").parquet(str(tmp_path / "in"))
        totals.load_monitor(
            spark.readStream.schema(BRONZE.schema).parquet(str(tmp_path / "in"))
        ).drain(warehouse)

    process_batch(raw_row(1), raw_row("x"))
    simulate_crash_before_checkpoint_commit(warehouse)
    process_batch(raw_row(2), raw_row(3, _ingested_at=NOON + HOUR))
    hourly_counts = values(
        warehouse.read(totals.HOURLY_INDICATORS), "hour_start", "row_count", "bad_ids"
    )
    assert hourly_counts == [(NOON, 3, 1), (NOON + HOUR, 1, 0)]


def test_late_arriving_rows_are_counted(spark, warehouse, tmp_path):
    for ingested_at in (NOON, NOON + 96 * HOUR, NOON):
        frame(spark, BRONZE, [raw_row(1, _ingested_at=ingested_at)]).write.mode(
            "append"
        ).parquet(str(tmp_path / "in"))
        totals.load_monitor(
            spark.readStream.schema(BRONZE.schema).parquet(str(tmp_path / "in"))
        ).drain(warehouse)
    hourly_counts = values(
        warehouse.read(totals.HOURLY_INDICATORS), "hour_start", "row_count"
    )
    assert hourly_counts == [(NOON, 2), (NOON + 96 * HOUR, 1)]


def test_same_file_name_in_different_subfolders_is_tracked_separately(
    spark, warehouse, tmp_path
):
    write_landing_csv(tmp_path / "in" / "магазин 1", "a.csv", raw_row(1))
    loads.bronze_ingest(
        spark, write_landing_csv(tmp_path / "in", "a.csv", raw_row(2))
    ).drain(warehouse)
    assert values(warehouse.read(BRONZE), "row_id", "_source_file") == [
        ("1", "магазин 1/a.csv"),
        ("2", "a.csv"),
    ]


def test_batch_that_failed_in_gold_completes_after_restart(spark, warehouse, tmp_path):
    def fail(tx):
        raise OSError("disk full")

    def count_layer_rows() -> list[int]:
        return [warehouse.snapshot().count(table) for table in (BRONZE, SILVER, FACTS)]

    job = loads.medallion(
        spark, write_landing_csv(tmp_path / "in", "a.csv", raw_row(1))
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        replace(job, then={**job.then, "gold": fail}).drain(warehouse)
    assert (
        count_layer_rows(),
        values(pending_loads(spark, warehouse.root), "next_step"),
    ) == ([1, 1, 0], ["gold"])
    job.drain(warehouse)
    assert (
        count_layer_rows(),
        values(pending_loads(spark, warehouse.root), "next_step"),
    ) == ([1, 1, 1], [])
    assert values(
        read_run_log(warehouse).filter("step = 'bronze'"), "status", "rows_read"
    ) == [("ok", 1)]


def test_backlog_is_processed_in_bounded_batches(spark, warehouse, tmp_path):
    for row_id in range(5):
        folder = write_landing_csv(tmp_path / "in", f"{row_id}.csv", raw_row(row_id))
    loads.bronze_ingest(spark, replace(folder, files_per_batch=2)).drain(warehouse)
    assert sorted(bag(warehouse.read(BRONZE).select("_load_id")).values()) == [1, 2, 2]


def test_polling_stream_ingests_files_as_they_arrive(spark, warehouse, tmp_path):
    job = loads.bronze_ingest(
        spark, write_landing_csv(tmp_path / "in", "a.csv", raw_row(1))
    )
    query = job.start(warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_landing_csv(tmp_path / "in", ".upload", raw_row(2))
        (tmp_path / "in" / ".upload").rename(tmp_path / "in" / "b.csv")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(BRONZE), "row_id") == ["1", "2"]


def test_file_with_old_modification_time_is_ingested(spark, warehouse, tmp_path):
    loads.bronze_ingest(
        spark, write_landing_csv(tmp_path / "in", "today.csv", raw_row(1))
    ).drain(warehouse)
    folder = write_landing_csv(tmp_path / "in", "from the backup.csv", raw_row(2))
    os.utime(tmp_path / "in" / "from the backup.csv", (10**9, 10**9))
    loads.bronze_ingest(spark, folder).drain(warehouse)
    assert values(warehouse.read(BRONZE), "row_id") == ["1", "2"]


def test_duplicates_reset_state_ttl_and_inactive_ids_expire(spark, warehouse):
    events = [
        (1, NOON),
        (1, NOON + 24 * HOUR),
        (1, NOON + 48 * HOUR),
        (1, NOON + 72 * HOUR + MICROSECOND),
        (2, NOON),
    ]
    bronze_df = frame(
        spark,
        BRONZE,
        [raw_row(row_id, _ingested_at=ingested_at) for row_id, ingested_at in events],
    )
    replay_rows(warehouse, bronze_df, "_ingested_at", repeats.suppress_repeats, waves=5)
    assert values(warehouse.read(repeats.PASSED_ROWS), "row_id", "passed_at") == [
        ("1", NOON),
        ("1", NOON + 72 * HOUR + MICROSECOND),
        ("2", NOON),
    ]
    assert values(warehouse.read(repeats.RECENT_IDS), "row_id") == ["1"]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.silver_merge, SILVER),
        (repeats.suppress_repeats, repeats.PASSED_ROWS),
        (totals.load_monitor, totals.HOURLY_INDICATORS),
    ],
)
def test_results_are_independent_of_batch_boundaries(
    spark, data_dirs, tmp_path, job, table
):
    def replay_in_batches(num_batches: int):
        warehouse = Warehouse(spark, str(tmp_path / f"{num_batches} waves"))
        replay_rows(
            warehouse,
            open_tables(spark, data_dirs["awkward"]).read(BRONZE),
            "_ingested_at",
            job,
            num_batches,
        )
        return bag(warehouse.read(table).drop("_processed_at"))

    assert replay_in_batches(1) == replay_in_batches(5)


def test_batches_contain_each_row_once_and_keep_equal_keys_together(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1500 THEN 40 ELSE id % 100 END AS place"
    )
    batches = [
        values(batch_df, "place") for batch_df in split_into_batches(df, "place", 4)
    ]
    assert [key for batch in batches for key in batch] == values(df, "place")
    assert len(batches) > 1 and sum(len(set(batch)) for batch in batches) == 100
