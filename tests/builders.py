"""Test data builders and helpers. All names and values are synthetic; tests override only the fields they need."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from threading import Event
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse import LandingFolder, Warehouse
from tillhouse.schema import FEED_COLUMNS, Table
from tillhouse.sources.landing import CRLF, FEED_HEADER

NOON = datetime(2024, 12, 1, 12)
HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def silver_line(row_id: int, **changes: Any) -> dict[str, Any]:
    """Build a valid Silver row. Each ``row_id`` produces a distinct sale."""
    return {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": date(2024, 11, 8),
        "ship_date": date(2024, 11, 11),
        "ship_mode": "Ground",
        "customer_id": "C1",
        "customer_name": "Ana Lima",
        "segment": "TRADE",
        "country": "NORLAND",
        "city": "PORTVALE",
        "state": "UPLAND",
        "postal_code": "01234",
        "region": "NORTH",
        "product_id": "P1",
        "category": "WORKSHOP",
        "sub_category": "SAWS",
        "product_name": "Hand Saw",
        "sales": Decimal("10.50"),
        "quantity": 2,
        "discount": Decimal("0.20"),
        "profit": Decimal("1.25"),
        "_processed_at": NOON,
    } | changes


def raw_row(row_id: int | str | None, **changes: Any) -> dict[str, Any]:
    """Build the Bronze row that the pipeline transforms into ``silver_line(row_id)``."""
    feed_values = {
        column: str(value)
        for column, value in silver_line(row_id).items()
        if column in FEED_COLUMNS
    }
    dates = {"order_date": "11/8/2024", "ship_date": "11/11/2024"}
    load_metadata = {
        "_ingested_at": NOON,
        "_source_file": "sales.csv",
        "_load_id": "load-1",
    }
    return (
        feed_values
        | {"row_id": None if row_id is None else str(row_id)}
        | dates
        | load_metadata
        | changes
    )


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    """Return every string over ``alphabet`` with at most ``max_length`` characters."""
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def to_csv_line(row: Mapping[str, Any], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a row's feed columns as a CSV line with no line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(row[column] for column in FEED_COLUMNS)
    return buffer.getvalue().removesuffix(CRLF)


def write_landing_csv(
    folder: Path, name: str, *records: Mapping[str, Any] | str
) -> LandingFolder:
    """Write a CSV file with a header. Each record is either a row mapping or a raw line."""
    lines = [
        FEED_HEADER,
        *(
            record if isinstance(record, str) else to_csv_line(record)
            for record in records
        ),
    ]
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes("".join(line + CRLF for line in lines).encode())
    return LandingFolder(str(folder), line_end=CRLF)


def build_arrow_table(table: Table, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``table``."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of ``table``."""
    return spark.createDataFrame(build_arrow_table(table, rows), table.schema)


def append_rows(warehouse: Warehouse, table: Table, *rows: Mapping[str, Any]) -> None:
    """Append rows to a table in a separate transaction."""
    with warehouse.transaction() as tx:
        tx.append(table, frame(warehouse.spark, table, rows).coalesce(1))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect columns into a sorted list, nulls first: scalars for one column, tuples for several."""
    sorted_rows = sorted(
        map(tuple, rows.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def bag(rows: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, rows.collect()))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss within the context by discarding all shuffle output at increasing intervals."""
    stop_event = Event()

    def discard_shuffle_output() -> None:
        spark_env = spark.sparkContext._jsc.sc().env()
        for iteration in range(1, 30):
            if stop_event.wait(iteration / 20):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(discard_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
