"""Tests for Bronze ingestion from CSV files, JSON documents, an order system and arbitrary DataFrames."""

from __future__ import annotations

import csv
import gzip
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    HOUR,
    generate_all_strings,
    bag,
    to_csv_line,
    write_landing_csv,
    frame,
    raw_row,
    settings,
    append_rows,
    values,
)
from tillhouse import LandingFolder
from tillhouse.functions.dates import utc_now
from tillhouse.plans import bronze, medallion
from tillhouse.queries.bronze import bronze_load_append
from tillhouse.schema import (
    BRONZE,
    EVIDENCE,
    FEED_COLUMNS,
    LANDING_LINES,
    SKIPPED_FILES,
    UNREADABLE_LINES,
)
from tillhouse.sources import archive, landing
from tillhouse.sources.erp import OrderSystem
from tillhouse.sources.landing import FEED_HEADER


def test_preserves_raw_values(run, tmp_path):
    # Synthetic values that are invalid or hard to quote.
    names = [
        " joao ",
        'say "hi", twice',
        "ends in \\",
        '\\"',
        '"',
        "two\nlines",
        "#1",
        "null",
        "é😀",
        "x" * 10**5,
        " ",
    ]
    rows = [
        raw_row(
            1, customer_name=name, profit=name, order_date="99/99/2026", sales="ABC"
        )
        for name in names
    ]
    write_landing_csv(tmp_path / "in", "plain.csv", *rows)
    folder = write_landing_csv(
        tmp_path / "in",
        "quoted.csv",
        *(to_csv_line(row, csv.QUOTE_ALL) for row in rows),
    )
    run.step("bronze", bronze.load_files, folder)
    stored = bag(run.warehouse.read(BRONZE).select(*FEED_COLUMNS))
    assert stored == {tuple(row[name] for name in FEED_COLUMNS): 2 for row in rows}


@pytest.mark.parametrize(
    "place", ["{}" + "," * 19, "," * 19 + "{}"], ids=["first", "last"]
)
def test_line_is_readable_iff_valid_csv(spark, place):
    def get_csv_representations(value: str) -> list[str]:
        quoted = '"' + value.replace('"', '""') + '"'
        return [quoted] if set(value) & set('",\r\n') else [quoted, value]

    alphabet, max_length = '", \\\r\n\0', 6
    fields = {
        text: value or None
        for value in generate_all_strings(alphabet, max_length - 1)
        for text in get_csv_representations(value)
    }
    expected = {}
    for text in generate_all_strings(alphabet, max_length):
        splits = (
            (text[:index], text[index + 1 :])
            for index, char in enumerate(text)
            if char == ","
        )
        pairs = [
            [fields[left], fields[right]]
            for left, right in splits
            if left in fields and right in fields
        ]
        expected[place.format(text)] = pairs[0] if pairs else None
    columns = FEED_COLUMNS[:2] if place.startswith("{}") else FEED_COLUMNS[-2:]
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    parsed_df = landing.parse_lines(landing.with_readable_flag(lines_df))
    assert (
        dict(
            parsed_df.select(
                "line", F.when(parsed_df.readable, F.array(*columns))
            ).collect()
        )
        == expected
    )


def test_preserves_bom_in_first_record_of_partition(spark):
    lines_df = spark.createDataFrame(
        [(to_csv_line(raw_row("\ufeff1")),)] * 2, "line string"
    ).coalesce(1)
    assert (
        values(landing.parse_lines(landing.with_readable_flag(lines_df)), "row_id")
        == ["\ufeff1"] * 2
    )


def test_empty_fields_are_null_whether_quoted_or_not(run, tmp_path):
    run.step(
        "bronze",
        bronze.load_files,
        write_landing_csv(tmp_path / "in", "a.csv", "," * 20, ",".join(['""'] * 21)),
    )
    assert bag(run.warehouse.read(BRONZE).select(*FEED_COLUMNS)) == {(None,) * 21: 2}


def test_quarantines_malformed_lines_with_file_and_line_number(run, tmp_path):
    # Malformed lines: blank, truncated, too many fields, and incorrectly quoted.
    valid_line = to_csv_line(raw_row(1))
    malformed_lines = [
        "",
        valid_line[:30],
        valid_line + ",extra",
        '"' + valid_line,
        'a"b' + valid_line,
    ]
    counts = run.step(
        "bronze",
        bronze.load_files,
        write_landing_csv(
            tmp_path / "in", "store 1+2 100%.csv", valid_line, *malformed_lines
        ),
    )
    assert counts == {
        "rows_read": 6,
        "rows_rejected": 5,
        "inserted": 1,
        "skipped": 0,
        "files_skipped": 0,
    }
    quarantined = values(
        run.warehouse.read(UNREADABLE_LINES), "line_no", "line", "_source_file"
    )
    assert quarantined == [
        (line_no, line, "store 1+2 100%.csv")
        for line_no, line in enumerate(malformed_lines, start=3)
    ]


def test_reload_appends_rows_with_new_load_id(warehouse, tmp_path):
    folder = write_landing_csv(tmp_path / "in", "a.csv", raw_row(1), raw_row(1))
    for load_id in ("first", "second"):
        with warehouse.transaction(load_id) as tx:
            bronze.load_files(tx, folder)
    assert values(warehouse.read(BRONZE), "_load_id") == [
        "first",
        "first",
        "second",
        "second",
    ]


def test_only_new_compares_ids_as_strings_and_always_inserts_nulls(run, tmp_path):
    append_rows(run.warehouse, BRONZE, raw_row(7), raw_row(7), raw_row(None))
    folder = write_landing_csv(
        tmp_path / "in", "a.csv", *map(raw_row, ["7", "07", " 7", "8", "8", None])
    )
    first, second = (
        run.step("bronze", bronze.load_files, folder, only_new=True) for _ in range(2)
    )
    assert (
        first["inserted"],
        first["skipped"],
        second["inserted"],
        second["skipped"],
    ) == (5, 1, 1, 5)


def test_ingestion_timestamp_increases_despite_clock_skew(run, tmp_path):
    append_rows(run.warehouse, BRONZE, raw_row(1, _ingested_at=utc_now() + 100 * HOUR))
    run.step(
        "bronze",
        bronze.load_files,
        write_landing_csv(tmp_path / "in", "a.csv", raw_row(0)),
    )
    assert [
        row_id
        for _, row_id in values(run.warehouse.read(BRONZE), "_ingested_at", "row_id")
    ] == ["1", "0"]


def test_numbers_lines_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(2, 5000)]
    folder = write_landing_csv(tmp_path / "in", "large.csv", *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        text_df = folder.read(spark.read)
        assert text_df.select("_offset").distinct().count() > 20
        with folder.numbered_lines(text_df, skip=1) as numbered:
            assert numbered.rows == len(lines)
            assert values(numbered.frame, "line_no", "line") == list(
                enumerate(lines, start=2)
            )
            # Simulate losing the executors that cached the text.
            spark.catalog.clearCache()
            assert values(numbered.frame, "line_no", "line") == list(
                enumerate(lines, start=2)
            )


def test_reads_lf_line_endings_latin1_and_gzip(run, tmp_path):
    content = f"{FEED_HEADER}\n{to_csv_line(raw_row(1, city='São João'))}".encode(
        "latin-1"
    )
    (tmp_path / "in" / "old").mkdir(parents=True)
    (tmp_path / "in" / "old" / "a.csv").write_bytes(content)
    (tmp_path / "in" / "b.csv.gz").write_bytes(gzip.compress(content))
    run.step(
        "bronze",
        bronze.load_files,
        LandingFolder(str(tmp_path / "in"), encoding="ISO-8859-1"),
    )
    stored = values(run.warehouse.read(BRONZE), "_source_file", "city")
    assert stored == [("b.csv.gz", "São João"), ("old/a.csv", "São João")]


def test_quarantines_misencoded_line_with_original_bytes(run, tmp_path):
    line = to_csv_line(raw_row(1, city="São João")).encode("latin-1")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(b"header\n" + line)
    assert (
        run.step("bronze", bronze.load_files, LandingFolder(str(tmp_path / "in")))[
            "inserted"
        ]
        == 0
    )
    assert (
        run.warehouse.read(UNREADABLE_LINES)
        .select(F.col("line").cast("binary"))
        .first()[0]
        == line
    )


@pytest.mark.parametrize(
    "name", ["_in/a 1%.csv", "", "after-3-of-b.csv", "продажи" * 40]
)
def test_restores_archived_file_from_chunks(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(archive, "PIECE_RECORDS", 3)
    # A record would lose its byte-order mark if it were written at the very start of a chunk.
    rows = [
        {"source_file": name, "line_no": line_no, "line": f"\ufeff{line_no}"}
        for line_no in range(1, 12)
    ]
    folder = archive.restore_files(
        frame(spark, LANDING_LINES, reversed(rows)), str(tmp_path / "in 100%")
    )
    assert len(list((tmp_path / "in 100%").glob("*.csv"))) == 4
    with folder.numbered_lines(folder.read(spark.read), skip=1) as lines:
        assert bag(lines.frame) == bag(frame(spark, LANDING_LINES, rows[1:]))


def test_identifies_source_file_by_relative_path(run, spark, tmp_path):
    paths = [
        "after-3-of-b.csv",
        "s1/sales.csv",
        "s2/sales.csv",
        "продажи" * 14 + ".csv",
    ]
    for row_id, path in enumerate(paths):
        write_landing_csv(
            (tmp_path / "in" / path).parent, path.rpartition("/")[2], raw_row(row_id)
        )
    assert (
        medallion.validate_and_archive_files(run, LandingFolder(str(tmp_path / "in")))[
            "archive"
        ]["files"]
        == 4
    )
    assert values(run.warehouse.read(EVIDENCE), "source_file", "line_no") == [
        (path, 2) for path in paths
    ]
    loaded_df = bronze_load_append(spark, run.warehouse.root)
    assert values(loaded_df, "row_id", "_source_file") == [
        (str(row_id), path) for row_id, path in enumerate(paths)
    ]


def test_reports_skipped_files(run, tmp_path):
    write_landing_csv(tmp_path / "in" / "south", ".upload", raw_row(1))
    write_landing_csv(tmp_path / "in", "_north.csv", raw_row(2))
    folder = write_landing_csv(tmp_path / "in", "west.csv", raw_row(3))
    counts = run.step("bronze", bronze.load_files, folder)
    assert (counts["inserted"], counts["files_skipped"]) == (1, 2)
    assert values(run.warehouse.read(SKIPPED_FILES), "_source_file") == [
        "_north.csv",
        "south/.upload",
    ]
    medallion.validate_and_archive_files(run, folder)
    line_counts = values(
        run.warehouse.read("file_integrity"), "source_file", "total_lines"
    )
    assert line_counts == [("_north.csv", 0), ("south/.upload", 0), ("west.csv", 2)]


def test_reassembles_multiline_records_across_splits(run, spark, tmp_path):
    # Synthetic names with embedded line breaks, followed by a deliberately truncated record.
    names = [
        "a\r\nb",
        "\r\n",
        '"\r\n\r\n""',
        "plain",
        "x\ry\nz",
        f"\r\n{to_csv_line(raw_row(0))}\r\n",
    ]
    rows = [
        raw_row(row_id, customer_name=name, profit=name)
        for row_id, name in enumerate(names * 3)
    ]
    folder = replace(
        write_landing_csv(tmp_path / "in", "a.csv", *rows, '1,"cut'), multiline=True
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        run.step("bronze", bronze.load_files, folder)
    stored = bag(run.warehouse.read(BRONZE).select(*FEED_COLUMNS))
    assert stored == {tuple(row[name] for name in FEED_COLUMNS): 1 for row in rows}
    assert values(run.warehouse.read(UNREADABLE_LINES), "line") == ['1,"cut']


def test_flattens_documents_to_strings_and_quarantines_invalid_responses(run, tmp_path):
    # Synthetic sales API responses; the last three are deliberately invalid.
    sale = {
        "id": 7,
        "amount": "12,50",
        "customer": {"id": "C1", "name": " Ana "},
        "unknown": [1],
    }
    lines = [json.dumps(sale), json.dumps({"error": "try again"}), '{"id": 8', ""]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "page-1.json").write_text("\n".join(lines) + "\n")
    counts = run.step("bronze", bronze.load_documents, str(tmp_path / "in"))
    stored = values(
        run.warehouse.read(BRONZE),
        "row_id",
        "sales",
        "customer_name",
        "city",
        "_source_file",
        "_load_id",
    )
    assert stored == [("7", "12,50", " Ana ", None, "page-1.json", run.load_id)]
    assert counts["rows_rejected"] == 3
    assert values(run.warehouse.read(UNREADABLE_LINES), "line") == sorted(lines[1:])


def test_loads_documents_with_custom_field_mapping(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "deals.json").write_text(
        json.dumps({"deal": {"number": "9", "value": 3}})
    )
    run.step(
        "bronze",
        bronze.load_documents,
        str(tmp_path / "in"),
        {"row_id": "deal.number", "sales": "deal.value"},
    )
    assert values(run.warehouse.read(BRONZE), "row_id", "sales", "profit") == [
        ("9", "3", None)
    ]
    with pytest.raises(ValueError, match="not feed columns: price"):
        run.step(
            "bronze",
            bronze.load_documents,
            str(tmp_path / "in"),
            {"price": "deal.value"},
        )


def test_generated_order_system_row_ids_are_unique(run, spark, data_dirs):
    system = OrderSystem.from_parquet(spark, data_dirs["awkward"])
    inserted_count = sum(
        run.step("bronze", bronze.load_order_system, system)["inserted"]
        for _ in range(2)
    )
    ids = set(map(int, values(run.warehouse.read(BRONZE), "row_id")))
    assert len(ids) == inserted_count == 2 * system.lineitem.count()
    assert min(ids) >= bronze.FIRST_GENERATED_ROW_ID


def test_loads_any_dataframe_with_string_feed_columns(run, spark):
    feed_df = frame(spark, BRONZE, [raw_row(1)]).select(*FEED_COLUMNS)
    run.step("bronze", bronze.load_rows, feed_df, "webshop")
    assert values(run.warehouse.read(BRONZE), "row_id", "_source_file") == [
        ("1", "webshop")
    ]
    with pytest.raises(ValueError, match="row_id, city"):
        run.step(
            "bronze",
            bronze.load_rows,
            feed_df.drop("city").withColumn("row_id", feed_df.row_id.cast("int")),
            "webshop",
        )
