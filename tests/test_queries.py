"""Test every query on sample, edge-case and empty data, comparing with reference SQL where available."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.expected import (
    NONDETERMINISTIC_COLUMNS,
    render_expected_sql,
    list_queries_with_sql,
)
from tillhouse.schema import DAILY_STAR, SALES_STAR

DATA_SETS = ("sample", "awkward", "empty")
ESTIMATE_QUERIES = sorted(set(QUERIES) - set(list_queries_with_sql()))

parametrize_data_sets = pytest.mark.parametrize("data_set", DATA_SETS)


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_set: str) -> pa.Table:
        return QUERIES[name](spark, data_dirs[data_set]).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys((c["name"], c["data_set"]) for c in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, name: str, data_set: str) -> pa.Table:
    return results[name, data_set].result()


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return conn.sql(sql).to_arrow_table()


def approx_or_none(value: float | None):
    return None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)


def sort_table(table: pa.Table, sort_columns: list[str]) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in sort_columns])


@pytest.mark.parametrize("name", list_queries_with_sql())
@parametrize_data_sets
def test_query_matches_reference_sql(result, data_dirs, name, data_set):
    ignored_columns = list(NONDETERMINISTIC_COLUMNS.get(name, ()))
    assert not any(result[column].null_count for column in ignored_columns)
    actual, expected = result.drop_columns(ignored_columns), run_duckdb_query(
        render_expected_sql(name), data_dirs[data_set]
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    exact_columns = [
        column.name for column in actual.schema if column.type != pa.float64()
    ]
    actual, expected = sort_table(actual, exact_columns), sort_table(
        expected, exact_columns
    )
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for column in actual.drop_columns(exact_columns).column_names:
        assert actual[column].to_pylist() == [
            approx_or_none(value) for value in expected[column].to_pylist()
        ]


@pytest.mark.parametrize("name", ESTIMATE_QUERIES)
@parametrize_data_sets
def test_estimates_are_finite(result, name, data_set):
    estimates = [
        value
        for row in result.to_pylist()
        for value in row.values()
        if isinstance(value, float)
    ]
    assert all(abs(estimate) < float("inf") for estimate in estimates)
    assert result.num_rows or data_set != "sample"


@pytest.mark.parametrize(
    ("name", "star"),
    [
        ("gold_initial_build", SALES_STAR),
        ("gold_incremental_merge", SALES_STAR),
        ("stream_gold_load", SALES_STAR),
        ("gold_daily_star_load", DAILY_STAR),
    ],
)
@parametrize_data_sets
def test_surrogate_keys_map_one_to_one_to_natural_keys(result, name, data_set, star):
    def count_distinct(*columns: str) -> int:
        return result.group_by(list(columns)).aggregate([]).num_rows

    assert count_distinct("fact_sk") == result.num_rows
    for dimension in star.dimensions:
        surrogate = dimension.surrogate_key
        natural = dimension.natural_key
        assert (
            count_distinct(surrogate)
            == count_distinct(*natural)
            == count_distinct(surrogate, *natural)
        )


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("dim_customer_merge", "dim_customer", "customer_sk"),
        ("dim_product_merge", "dim_product", "product_sk"),
        ("dim_location_merge", "dim_location", "location_sk"),
        ("dim_date_pair_merge", "dim_date", "date_sk"),
        ("gold_incremental_merge", "fact_sales", "fact_sk"),
    ],
)
@parametrize_data_sets
def test_new_surrogate_keys_continue_from_max_without_gaps(
    result, data_dirs, name, data_set, table, key
):
    max_key = run_duckdb_query(
        f"SELECT coalesce(max({key}), 0) FROM {table}", data_dirs[data_set]
    )[0][0].as_py()
    new_keys = sorted(row[key] for row in result.to_pylist() if row.get("is_new", True))
    assert new_keys == list(range(max_key + 1, max_key + 1 + len(new_keys)))


@pytest.mark.parametrize(
    "name", ["bronze_load_append", "bronze_load_new_rows", "bronze_extended_metadata"]
)
@parametrize_data_sets
def test_load_has_single_id_and_ingestion_timestamp(result, name, data_set):
    assert result.group_by(["_load_id", "_ingested_at"]).aggregate([]).num_rows == min(
        result.num_rows, 1
    )


@pytest.mark.parametrize("name", ["duplicate_report"])
@parametrize_data_sets
def test_duplicates_are_sorted_by_descending_count(result, name, data_set):
    occurrences = result["occurrences"].to_pylist()
    assert occurrences == sorted(occurrences, reverse=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data_set", ["sample"])
def test_docs_list_query_summary_and_columns(result, name, data_set):
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    summary = inspect.getdoc(QUERIES[name]).splitlines()[0].replace("``", "`")
    assert (
        f"**{name}**: {summary} Columns: `{', '.join(result.column_names)}`"
        in " ".join(docs.split())
    )
