"""Reference DuckDB SQL that defines the expected result of each query.

The statements in ``sql/`` reference tables by name and share no code with the Spark jobs, so tests can compare
the two implementations. A ``$name`` placeholder expands to the contents of ``sql/parts/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_LOAD_METADATA_COLUMNS = ("_ingested_at", "_load_id")
_SURROGATE_KEYS = ("fact_sk", "customer_sk", "product_sk", "location_sk", "date_sk")

# Result columns omitted from the reference SQL because their values can vary between runs.
NONDETERMINISTIC_COLUMNS = {
    "bronze_load_append": _LOAD_METADATA_COLUMNS,
    "bronze_load_new_rows": _LOAD_METADATA_COLUMNS,
    "bronze_extended_metadata": _LOAD_METADATA_COLUMNS,
    "stream_bronze_ingest": _LOAD_METADATA_COLUMNS,
    "api_events_to_bronze": _LOAD_METADATA_COLUMNS,
    "erp_extract_to_bronze": ("row_id",),
    "gold_initial_build": _SURROGATE_KEYS,
    "gold_incremental_merge": _SURROGATE_KEYS,
    "stream_gold_load": _SURROGATE_KEYS,
    "gold_daily_star_load": ("fact_sk", "customer_sk", "product_sk", "date_sk"),
    "dim_customer_merge": ("customer_sk",),
    "dim_product_merge": ("product_sk",),
    "dim_location_merge": ("location_sk",),
    "dim_date_pair_merge": ("date_sk",),
}


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def render_expected_sql(name: str) -> str:
    """Return a query's reference SQL with its placeholders expanded recursively."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: render_expected_sql(f"parts/{match[1]}"), template
    ).strip()
