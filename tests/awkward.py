"""Edge-case test data for every table, within the limits of the declared schemas. All text is synthetic, and much of
it is deliberately malformed.

Values are sampled from small pools so that IDs, sales, timestamps and amounts collide in every combination and every
tie-breaking rule is exercised.
"""

from __future__ import annotations

import csv
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import HOUR, build_arrow_table, to_csv_line, raw_row
from tillhouse.schema import (
    API_LINES,
    BRONZE,
    FACTS,
    LANDING_FILES,
    LANDING_LINES,
    RUN_LOG,
    SALES_STAR,
    SILVER,
)
from tillhouse.sources.landing import FEED_HEADER

# This local time does not exist in the test session's time zone because of daylight saving time.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
MICROSECOND = timedelta(microseconds=1)
TIMESTAMPS = [
    DST_GAP_TIMESTAMP + offset
    for offset in (
        -3 * HOUR,
        -MICROSECOND,
        0 * HOUR,
        24 * HOUR,
        48 * HOUR + MICROSECOND,
        6000 * HOUR,
    )
]

BLANKS = [None, "", "  "]
EDGE_CASE_IDS = [
    *BLANKS,
    " 7",
    "07",
    "+7",
    "-7",
    "7.0",
    "7\t",
    "x7",
    "1e2",
    "٧",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
VALID_DATES = [
    "1/2/2024",
    "01/02/2024",
    " 3/1/2024 ",
    "12/30/2023",
    "2/29/2024",
    "10/10/2023",
    "1/1/1900",
]
INVALID_DATES = [
    *BLANKS,
    "2/30/2024",
    "29/8/2024",
    "2024-01-02",
    "1/2/24",
    "1/2/2024 10:00",
    "99/99/2025",
    "1/1/0000",
]
NUMBERS = [
    *BLANKS,
    "0",
    "-0",
    "3",
    " 2 ",
    ".5",
    "5.",
    "12.345",
    "-12.345",
    "-0.001",
    "1,5",
    "1e3",
    "$4",
    "999.995",
]
NUMBERS += ["NaN", ".", "+", "2147483648", "9" * 17, "0" * 40 + "1"]
TEXTS = [*BLANKS, "a", "A", " a ", "\ta", "\u00a0a", 'say "a", twice', "back\\slash\\"]
TEXTS += ["São", "Sa\u0303o", "ø", "😀", "ｚ"]
RAW_VALUE_POOLS = {
    **dict.fromkeys(BRONZE.columns, TEXTS),
    "row_id": [*map(str, range(1, 90)), *EDGE_CASE_IDS],
    "order_id": [*BLANKS, " O1", "o1", *(f"O{i}" for i in range(12))],
    "order_date": [*VALID_DATES * 3, *INVALID_DATES],
    "ship_date": [*VALID_DATES * 3, *INVALID_DATES, "10/10/1582", "12/31/9999"],
    "customer_id": [None, " ", "C1", "C1", "C1 ", "c1", "C2"],
    "product_id": [None, "", "P1", "P1", "P2"],
    "postal_code": ["01234", "1234", " " + "9" * 20, "9" * 21],
    **dict.fromkeys(("sales", "quantity", "discount", "profit"), NUMBERS),
    "_ingested_at": TIMESTAMPS,
    "_source_file": ["a.csv", "b.csv"],
    "_load_id": [f"load-{i}" for i in range(6)],
}

DAYS = [
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 10, 2),
    date(2023, 12, 31),
    date(2024, 2, 29),
]
AMOUNTS = [Decimal(text) for text in ("0", "0.01", "10", "10", "-10", "250.75")]
LABELS = ["UNKNOWN", "A", "a", "É", "😀", "ｚ"]
TYPED_VALUE_POOLS = {
    **dict.fromkeys(SILVER.columns, LABELS),
    "order_id": ["UNKNOWN", *(f"O{i}" for i in range(20))],
    "order_date": [None, *DAYS],
    "ship_date": [None, date(1900, 1, 1), *DAYS],
    "customer_id": ["UNKNOWN", "c1", *(f"C{i}" for i in range(8))],
    "product_id": ["UNKNOWN", *(f"P{i}" for i in range(40))],
    **dict.fromkeys(("country", "state", "city", "postal_code"), ["A", "UNKNOWN"]),
    "region": ["NORTH", "NORTH", "north", "UNKNOWN"],
    "category": ["WORKSHOP", "WORKSHOP", "UNKNOWN"],
    "sales": AMOUNTS,
    "quantity": [0, 1, -1, 2**31 - 1],
    "discount": [Decimal(text) for text in ("0", "0.2", "0.8")],
    "profit": AMOUNTS,
    "_processed_at": [
        datetime(2021, 5, 5),
        datetime(2024, 1, 1) - MICROSECOND,
        datetime(2024, 1, 1),
        *TIMESTAMPS,
    ],
}
FILE_NAMES = [
    "a.csv",
    "A.csv",
    "_hidden.csv",
    ".dot",
    "in/sub folder.csv",
    "50%+1 [x]*:é.csv",
    "a%20b",
    "old.csv.gz",
]


def tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all edge-case tables, keyed by table name."""
    rng = Random(seed)
    rows_by_table = {
        BRONZE.name: _generate_bronze_rows(rng),
        SILVER.name: [
            _generate_row(rng, TYPED_VALUE_POOLS) | {"row_id": row_id}
            for row_id in rng.sample(range(-9, 300), 120)
        ],
        LANDING_LINES.name: _generate_landing_lines(rng),
        LANDING_FILES.name: [
            {"source_file": name, "arrived_at": TIMESTAMPS[0]}
            for name in ["lost.csv", *FILE_NAMES[1:]]
        ],
        RUN_LOG.name: _generate_run_log(rng),
        **_generate_star_tables(rng),
        API_LINES.name: _generate_api_lines(Random(seed)),
    }
    table_defs = (
        BRONZE,
        SILVER,
        LANDING_LINES,
        LANDING_FILES,
        API_LINES,
        RUN_LOG,
        *SALES_STAR.tables,
    )
    return {
        table.name: build_arrow_table(table, rows_by_table[table.name])
        for table in table_defs
    } | _generate_order_system_tables(rng)


def save(tables_by_name: dict[str, pa.Table], folder: Path) -> str:
    """Write each table as ``<name>.parquet``."""
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_row(rng: Random, pools: dict[str, list]) -> dict[str, Any]:
    return {column: rng.choice(pool) for column, pool in pools.items()}


def _generate_bronze_rows(rng: Random) -> list[dict]:
    rows = [_generate_row(rng, RAW_VALUE_POOLS) for _ in range(300)]
    rows += rng.choices(rows, k=30)
    for original in rng.choices(rows, k=120):
        column = rng.choice(list(RAW_VALUE_POOLS))
        rows.append(original | {column: rng.choice(RAW_VALUE_POOLS[column])})
    rows += [
        raw_row(500 + step + offset, order_id=f"chain-{step}")
        for step in range(9)
        for offset in (0, 1)
    ]
    first = raw_row(600, city=None, state="x")
    second = raw_row(601, customer_name="two\nlines")
    loads = {
        "original": [first, first, second],
        "copy": [second, first, first],
        "another copy": [first, second, first],
        "other repeats": [first, second, second],
        "empty for null": [first, first | {"city": ""}, second],
        "shifted null": [first, first | {"city": "x", "state": None}, second],
    }
    return rows + [
        row | {"_load_id": load_id}
        for load_id, load_rows in loads.items()
        for row in load_rows
    ]


def _generate_landing_lines(rng: Random) -> list[dict]:
    valid_line = to_csv_line(raw_row(700))
    malformed_lines = [
        "",
        " ",
        valid_line[:40],
        valid_line + ",",
        valid_line.replace(",", ";"),
        '"' + valid_line,
        'x"y' + valid_line,
        '"x"y' + valid_line,
    ]
    edge_case_lines = [
        valid_line,
        FEED_HEADER,
        "\ufeff" + FEED_HEADER,
        "," * 20,
        '"",' * 20 + '""',
        f"#{valid_line}",
        f" {valid_line} ",
    ]
    pools = RAW_VALUE_POOLS | {"row_id": [*map(str, range(60, 130)), *EDGE_CASE_IDS]}
    files = {"header only.csv": [FEED_HEADER]}
    for name in FILE_NAMES:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        body = [
            to_csv_line(_generate_row(rng, pools), quoting) for _ in range(20)
        ] + rng.sample(malformed_lines + edge_case_lines, 6)
        header = rng.choice(
            [FEED_HEADER, "\ufeff" + FEED_HEADER.upper(), "", valid_line]
        )
        files[name] = [header, *rng.sample(body, len(body))]
    rows = [
        {"source_file": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [
        {"source_file": "headless.csv", "line_no": 2, "line": valid_line},
        *rng.sample(rows, len(rows)),
    ]


def _generate_api_lines(rng: Random) -> list[dict]:
    sales = [_generate_row(rng, RAW_VALUE_POOLS) for _ in range(20)]
    sales.append({"row_id": 7, "sales": 1.25, "City": "x", "billing": {"city": "y"}})
    valid_bodies = [
        json.dumps({"event": "sale", "sale": sale, "region": "outer"}, default=str)
        for sale in sales
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        '{"sale": null}',
        '{"sale": "x"}',
        "{'sale': {'row_id': '1'}}",
    ]
    malformed_bodies += [
        valid_bodies[0][:50],
        valid_bodies[0] * 2,
        f"{valid_bodies[0]},{valid_bodies[0]}",
        f"[{valid_bodies[0]}]",
    ]
    bodies = [*valid_bodies, f"  {valid_bodies[0]} ", *malformed_bodies]
    return [
        {"line_id": line_id, "source_file": "page.json", "body": body}
        for line_id, body in enumerate(bodies)
    ]


def _generate_star_tables(rng: Random) -> dict[str, list[dict]]:
    """Generate star schema rows with surrogate key gaps, a few duplicate dimension members and some orphaned facts."""
    rows_by_table = {}
    for dimension in SALES_STAR.dimensions:
        members = [
            _generate_row(rng, TYPED_VALUE_POOLS | {"order_date": DAYS})
            for _ in range(16)
        ]
        if dimension.attributes:
            members = list(
                {
                    tuple(member[column] for column in dimension.natural_key): member
                    for member in members
                }.values()
            )
        surrogate_keys = rng.sample(range(1, len(members) + 3), len(members))
        rows_by_table[dimension.table.name] = [
            member | {dimension.surrogate_key: key}
            for member, key in zip(members, surrogate_keys)
        ]
    pools = TYPED_VALUE_POOLS | {
        dimension.surrogate_key: list(range(1, 16))
        for dimension in SALES_STAR.dimensions
    }
    row_ids = rng.sample(range(600), 250)
    return rows_by_table | {
        FACTS.name: [
            _generate_row(rng, pools) | {"fact_sk": 3 * row_id, "row_id": row_id}
            for row_id in row_ids
        ]
    }


def _generate_run_log(rng: Random) -> list[dict]:
    pools = {
        "load_id": [f"load-{i}" for i in range(2, 40)],
        "feed": ["north", "North", "south"],
        "step": ["bronze", "bronze", "silver", "gold", "Bronze"],
        "scheduled_at": [
            DST_GAP_TIMESTAMP + half_hours * HOUR / 2 for half_hours in range(-12, 60)
        ],
        "attempt": [1, 2],
        "status": ["ok", "ok", "failed", "running", "OK"],
        "rows_read": [None, 0, 10, 20, 21, 40],
        "rows_rejected": [None, 0, 1],
        "error_text": [
            *BLANKS,
            "timeout after 30 s",
            " timeout after 4 s\nat line 7",
            "Timeout after 1 s",
            "\nlate",
        ],
    }
    rows = []
    for run_id in rng.sample(range(1000), 300):
        row = _generate_row(rng, pools)
        started_at = row["scheduled_at"] + rng.choice([0, 1]) * HOUR
        duration = rng.choice(
            [
                None,
                -HOUR,
                0 * HOUR,
                MICROSECOND,
                HOUR / 2,
                HOUR,
                HOUR + MICROSECOND,
                9 * HOUR,
            ]
        )
        ended_at = None if duration is None else started_at + duration
        rows.append(
            row | {"run_id": run_id, "started_at": started_at, "ended_at": ended_at}
        )
    return rows + rng.choices(rows, k=40)


def _generate_order_system_tables(rng: Random) -> dict[str, pa.Table]:
    keys = [None, *range(7)]
    dates = [None, datetime(1996, 1, 2), DST_GAP_TIMESTAMP]
    numbers = [
        None,
        0.0,
        -0.001,
        0.125,
        2.5,
        -2.5,
        1.005,
        12345678.9,
        float("nan"),
        float("inf"),
    ]
    table_specs = {
        "orders": ("o_orderkey", {"o_custkey": keys, "o_orderdate": dates}),
        "customer": (
            "c_custkey",
            {"c_nationkey": keys, "c_name": TEXTS, "c_mktsegment": TEXTS},
        ),
        "nation": ("n_nationkey", {"n_regionkey": keys, "n_name": TEXTS}),
        "region": ("r_regionkey", {"r_name": TEXTS}),
        "part": ("p_partkey", dict.fromkeys(("p_type", "p_brand", "p_name"), TEXTS)),
    }
    rows_by_table = {
        name: [_generate_row(rng, pools) | {primary_key: i} for i in range(6)]
        for name, (primary_key, pools) in table_specs.items()
    }
    lineitem_pools = {"l_orderkey": keys[1:], "l_partkey": keys, "l_shipdate": dates}
    lineitem_pools |= dict.fromkeys(
        ("l_extendedprice", "l_quantity", "l_discount"), numbers
    )
    rows_by_table["lineitem"] = [
        _generate_row(rng, lineitem_pools) for _ in range(40)
    ] * 2
    return {name: pa.Table.from_pylist(rows) for name, rows in rows_by_table.items()}
