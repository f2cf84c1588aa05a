"""Scalability tests: data skew, scan and shuffle volume, and recovery from executor loss."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path
from random import Random

import duckdb
import pytest

from tests.builders import (
    bag,
    write_landing_csv,
    frame,
    losing_executors,
    raw_row,
    settings,
    silver_line,
    append_rows,
)
from tillhouse import StarTables, open_tables
from tillhouse.plans import compaction, gold, history, medallion, silver, withdrawals
from tillhouse.queries.catalog import QUERIES
from tillhouse.reports.dashboard import Slicers, build_filtered_visuals
from tillhouse.reports.duplicates import find_duplicate_sales
from tillhouse.schema import BRONZE, CORE_TABLES, FACTS, SILVER
from tillhouse.scratch import CountedFrame

# Skew to inject per table. Each (seed, bucket) entry sets its columns to a constant in a third of the rows.
# Buckets with the same seed are disjoint; buckets with different seeds are independent.
HOT_VALUES = {
    "bronze_raw": {
        (1, 0): {"order_id": "'hot'", "product_id": "'hot'", "customer_id": "'hot'"},
        (1, 1): {"row_id": "'777'"},
        (2, 0): {
            "_load_id": "'hot'",
            "_source_file": "'hot.csv'",
            "_ingested_at": "TIMESTAMP '2024-12-10'",
        },
    },
    "silver_lines": {
        (1, 0): {"customer_id": "'hot'"},
        (2, 0): {"product_id": "'hot'"},
        (3, 0): {"order_id": "'hot'"},
    },
    "fact_sales": {
        (1, 0): {"customer_sk": "7"},
        (2, 0): {"product_sk": "7"},
        (3, 0): {"location_sk": "7"},
    },
    "lineitem": {(1, 0): {"l_partkey": "7"}},
    "orders": {(1, 0): {"o_custkey": "7"}},
    "run_log": {
        (1, 0): {"feed": "'hot'"},
        (2, 0): {"load_id": "'hot'"},
        (3, 0): {"status": "'failed'", "error_text": "'hot'"},
    },
}
# Simulate large inputs: disable auto-broadcast joins and scale Spark's skew thresholds down to the test data.
MINI_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}
LARGE_PAYLOAD_CHARS = 2_000_000
HOT_KEY_QUERIES = [
    "silver_full_refresh",
    "silver_incremental_merge",
    "silver_upsert_changes",
    "silver_constraint_check",
    "quarantine_release",
    "gold_initial_build",
    "gold_orphan_check",
    "customer_history",
    "bronze_change_feed",
    "bronze_repeated_loads",
    "bronze_load_audit",
    "duplicate_identity_clusters",
    "layer_reconciliation",
    "row_lineage",
    "dashboard_refresh",
    "slicer_cube",
    "top_products_per_slice",
    "star_view_export",
    "sliced_dashboard",
    "gold_serving_layout",
    "averages_by_discount",
    "discount_margin_model",
    "erp_extract_to_bronze",
    "silver_gated_load",
    "customer_evidence_lookup",
    "stream_silver_merge",
    "stream_keyed_dedup",
    "stream_dashboard_totals",
    "stream_load_monitor",
]
RUN_LOG_QUERIES = [
    "run_health",
    "load_turnaround",
    "missed_hourly_loads",
    "load_volume_drift",
    "load_anomaly_model",
    "repeated_errors",
    "run_order_violations",
    "pending_loads",
    "load_count_reconciliation",
]


@pytest.fixture(scope="module")
def hot_data(test_data, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hot")
    scales = {table.name: "sf0.1" for table in CORE_TABLES}
    scales |= dict.fromkeys(
        ("lineitem", "orders", "customer", "part", "nation", "region"), "sf0.01"
    )
    for table, scale in scales.items():
        skew_exprs = [
            f"if(hash(file_row_number, {seed}) % 3 = {bucket}, {value}, {name}) AS {name}"
            for (seed, bucket), hot_values in HOT_VALUES.get(table, {}).items()
            for name, value in hot_values.items()
        ]
        columns = "* EXCLUDE (file_row_number)" + (
            f" REPLACE ({', '.join(skew_exprs)})" if skew_exprs else ""
        )
        source = f"read_parquet('{test_data}/{scale}/{table}.parquet', file_row_number = true)"
        target = folder / f"{table}.parquet"
        duckdb.execute(
            f"COPY (SELECT {columns} FROM {source}) TO '{target}' (ROW_GROUP_SIZE 2048)"
        )
    return str(folder)


@pytest.fixture(scope="module")
def task_metrics(spark, spark_folder: Path) -> Callable[..., list[list[int]]]:
    """Return a function that runs an action and collects one metric per task, grouped by stage."""
    (event_log,) = (spark_folder / "events").glob("local-*")

    def measure(
        metric_group: str, metric: str, action: Callable[[], object]
    ) -> list[list[int]]:
        measurement_id = uuid.uuid4().hex
        offset = event_log.stat().st_size
        spark.sparkContext.setLocalProperty("measurement", measurement_id)
        action()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        stage_ids = set()
        metrics_by_stage = defaultdict(list)
        for event in read_spark_events(event_log, offset):
            if event.get("Properties", {}).get("measurement") == measurement_id:
                stage_ids.update(event["Stage IDs"])
            elif event.get("Stage ID") in stage_ids and "Task Metrics" in event:
                metrics_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"][metric_group][metric]
                )
        return list(metrics_by_stage.values())

    return measure


@pytest.fixture(scope="module")
def shuffled(task_metrics) -> Callable[[Callable[[], object]], list[list[int]]]:
    """Return a function that counts an action's shuffle records read per task, grouped by stage."""
    return partial(task_metrics, "Shuffle Read Metrics", "Total Records Read")


@pytest.fixture(scope="module")
def rows_read(task_metrics) -> Callable[[Callable[[], object]], int]:
    """Return a function that counts the rows an action reads from files."""
    return lambda action: sum(
        map(sum, task_metrics("Input Metrics", "Records Read", action))
    )


@pytest.fixture(scope="module")
def bytes_shuffled(task_metrics) -> Callable[[Callable[[], object]], int]:
    """Return a function that counts the shuffle bytes an action writes."""
    return lambda action: sum(
        map(sum, task_metrics("Shuffle Write Metrics", "Shuffle Bytes Written", action))
    )


def generate_large_rows() -> list[dict]:
    """Return 500 sales whose random product names total ``LARGE_PAYLOAD_CHARS`` characters, plus five duplicates."""
    product_names = (
        Random(seed).randbytes(LARGE_PAYLOAD_CHARS // 1000).hex() for seed in range(500)
    )
    rows = [
        raw_row(row_id, product_name=name, product_id="P")
        for row_id, name in enumerate(product_names)
    ]
    return rows + rows[:5]


def read_spark_events(event_log: Path, offset: int) -> Iterator[dict]:
    event_prefixes = (
        b'{"Event":"SparkListenerJobStart"',
        b'{"Event":"SparkListenerTaskEnd"',
    )
    with event_log.open("rb") as log_file:
        log_file.seek(offset)
        yield from (
            json.loads(line)
            for line in log_file
            if line.startswith(event_prefixes) and line.endswith(b"\n")
        )


@pytest.mark.parametrize(
    ("names", "large_stage"),
    [(HOT_KEY_QUERIES, 25_000), (RUN_LOG_QUERIES, 2_000)],
    ids=["sales", "run_log"],
)
def test_hot_keys_do_not_cause_shuffle_skew(
    spark, shuffled, hot_data, names, large_stage
):
    def measure_max_task_share(name: str) -> float:
        stages = shuffled(
            lambda: QUERIES[name](spark, hot_data)
            .write.format("noop")
            .mode("append")
            .save()
        )
        assert any(map(sum, stages))
        return max(
            (max(tasks) / sum(tasks) for tasks in stages if sum(tasks) > large_stage),
            default=0,
        )

    with settings(spark, MINI_CLUSTER_CONF), ThreadPoolExecutor(4) as pool:
        shares = dict(zip(names, pool.map(measure_max_task_share, names)))
    assert {name: share for name, share in shares.items() if share > 0.25} == {}


def test_duplicate_report_avoids_partition_skew_on_tied_counts(spark):
    pairs_df = spark.range(20_000).selectExpr(
        "string(id div 2) AS order_id", "'P' AS product_id", "'C' AS customer_id"
    )
    with settings(spark, MINI_CLUSTER_CONF):
        rows_per_task = bag(
            find_duplicate_sales(pairs_df).selectExpr("spark_partition_id()")
        )
    assert max(rows_per_task.values()) < 0.25 * rows_per_task.total()


def test_hourly_load_does_not_shuffle_history(
    run, spark, shuffled, test_data, tmp_path
):
    run.step("adopt", history.adopt, open_tables(spark, str(test_data / "sf0.01")))
    medallion.process_pending_loads(run)
    folder = write_landing_csv(
        tmp_path / "in", "hour.csv", *map(raw_row, range(10**9, 10**9 + 5))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = shuffled(lambda: medallion.hourly_increment(run, folder))
    assert 0 < max(map(sum, stages)) < 50


def test_hourly_load_scan_size_is_stable_as_history_grows_tenfold(
    run, rows_read, tmp_path
):
    def make_sale(index: int, **overrides) -> dict:
        return raw_row(10**6 + index, customer_id=f"C{10**6 + index}") | overrides

    def run_hourly_load(name: str, start: int) -> None:
        # Five new sales, plus a late-arriving duplicate of one of the oldest sales with a new row ID.
        rows = [
            *map(make_sale, range(start, start + 5)),
            make_sale(7, row_id=str(10**6 + start + 5)),
        ]
        assert (
            medallion.hourly_increment(
                run, write_landing_csv(tmp_path / name, "a.csv", *rows)
            )["gold"]["inserted"]
            == 5
        )

    read_counts = []
    for name, indices in (("young", range(1000)), ("old", range(2000, 11_000))):
        append_rows(run.warehouse, BRONZE, *map(make_sale, indices))
        medallion.process_pending_loads(run)
        read_counts.append(rows_read(partial(run_hourly_load, name, indices.stop)))
    assert read_counts[1] < 1.05 * read_counts[0]


def test_quarter_filter_prunes_facts_from_other_months(run, rows_read):
    def count_scanned_rows(slicers: Slicers) -> int:
        return rows_read(
            build_filtered_visuals(
                StarTables.read(run.warehouse.snapshot()), slicers
            ).collect
        )

    for start_id in (0, 1200):
        lines = (
            silver_line(start_id + i, order_date=date(2024, i % 12 + 1, 9))
            for i in range(1200)
        )
        append_rows(run.warehouse, SILVER, *lines)
        run.step("gold", gold.merge)
        if not start_id:
            run.step("compaction", compaction.compact_facts)
    assert 600 <= count_scanned_rows(
        Slicers(2024, 2)
    ) < 650 and 2400 <= count_scanned_rows(Slicers())


def test_load_result_is_unaffected_by_executor_loss(spark, data_dirs):
    def build_star():
        return bag(QUERIES["gold_initial_build"](spark, data_dirs["sample"]))

    baseline = build_star()
    with losing_executors(spark):
        assert build_star() == baseline


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("bronze_row_lookup", "PushedFilters: [In(row_id, [1,2,3])]"),
        ("sliced_dashboard", "EqualTo(region,NORTH)"),
        ("kpi_cards", "ReadSchema: struct<sales:decimal(18,2),profit:decimal(18,2)>"),
        (
            "duplicate_report",
            "ReadSchema: struct<order_id:string,customer_id:string,product_id:string>",
        ),
        ("top_products", "TakeOrderedAndProject"),
        ("top_products_per_slice", "row_number(), 10, Partial"),
    ],
)
def test_plans_use_pushdown_and_avoid_python_udfs_and_cross_joins(
    spark, data_dirs, capsys, name, expected
):
    QUERIES[name](spark, data_dirs["sample"]).explain("formatted")
    plan = capsys.readouterr().out
    assert expected in plan
    assert not [
        node
        for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
        if node in plan
    ]


def test_withdrawal_shuffles_only_rows_with_duplicate_keys(run, bytes_shuffled):
    append_rows(
        run.warehouse, BRONZE, *generate_large_rows(), raw_row(900, _load_id="faulty")
    )
    assert (
        bytes_shuffled(
            lambda: run.step("withdrawal", withdrawals.withdraw_load, "faulty")
        )
        < LARGE_PAYLOAD_CHARS / 4
    )
    assert run.warehouse.snapshot().count(SILVER) == 500


def test_micro_batch_shuffles_only_rows_with_duplicate_keys(run, spark, bytes_shuffled):
    batch = CountedFrame(frame(spark, BRONZE, generate_large_rows()), 505)
    assert (
        bytes_shuffled(lambda: run.step("silver", silver.merge_streamed, batch))
        < LARGE_PAYLOAD_CHARS / 4
    )
    assert run.warehouse.snapshot().count(SILVER) == 500


def test_compacting_and_counting_bronze_shuffles_its_rows_once(
    run, spark, bytes_shuffled
):
    # These rows differ, but their hashes collide because the hash function skips nulls.
    colliding_rows = raw_row(900, city="x", state=None), raw_row(
        900, city=None, state="x"
    )
    append_rows(run.warehouse, BRONZE, *generate_large_rows(), *colliding_rows)
    daily_stats = []
    total_bytes = bytes_shuffled(
        lambda: daily_stats.extend(
            QUERIES["bronze_compaction"](spark, run.warehouse.root).collect()
        )
    )
    assert total_bytes < 1.5 * LARGE_PAYLOAD_CHARS
    assert [(row.row_count, row.distinct_rows, row.loads) for row in daily_stats] == [
        (507, 502, 1)
    ]


def test_gold_merge_finds_new_facts_without_shuffling_already_loaded_lines(
    run, spark, bytes_shuffled
):
    lines = [
        silver_line(int(row["row_id"]), ship_mode=row["product_name"])
        for row in generate_large_rows()[:500]
    ]
    run.step(
        "gold", gold.merge_lines, CountedFrame(frame(spark, SILVER, lines[5:]), 495)
    )
    batch = CountedFrame(frame(spark, SILVER, lines), 500)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            bytes_shuffled(lambda: run.step("gold", gold.merge_lines, batch))
            < LARGE_PAYLOAD_CHARS / 4
        )
    assert run.warehouse.snapshot().count(FACTS) == 500


def test_silver_merge_shuffles_only_rows_with_duplicate_keys(run, bytes_shuffled):
    append_rows(run.warehouse, SILVER, silver_line(3), silver_line(7))
    append_rows(
        run.warehouse,
        BRONZE,
        *generate_large_rows(),
        raw_row(900, order_id="O7", product_id="P"),
        raw_row(8, order_id="X"),
    )
    assert (
        bytes_shuffled(lambda: run.step("silver", silver.merge))
        < LARGE_PAYLOAD_CHARS / 4
    )
    assert bag(run.warehouse.read(SILVER).select("row_id")) == {
        (row_id,): 1 for row_id in range(500)
    }
