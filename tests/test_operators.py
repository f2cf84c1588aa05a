"""Tests for the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import bag, settings, values
from tillhouse import ConstraintError
from tillhouse.operators import id_sets, screening, sequences
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import (
    KeyConstraint,
    enforce_keys,
    find_key_violations,
)
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.joins import absent_from
from tillhouse.operators.keys import new_keys
from tillhouse.scratch import CountedFrame


def test_new_keys_are_contiguous_and_independent_of_partitioning(spark):
    def assign_keys(num_partitions: int) -> list[tuple[int, str]]:
        df = (
            spark.range(500)
            .selectExpr("concat('member ', id) AS name")
            .repartition(num_partitions)
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            return values(
                df.withColumn("key", new_keys(df, ["name"], after=2**40)), "key", "name"
            )

    keys = assign_keys(1)
    assert [key for key, _ in keys] == list(range(2**40 + 1, 2**40 + 501))
    assert assign_keys(7) == keys


def test_deduplicate_keeps_first_row_per_key_and_excludes_existing_keys(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", None), (None, 5), (None, 4), ("b", None)],
        "key string, rank int",
    )
    assert bag(deduplicate_by_key(df, ["key"], ["rank"])) == {
        ("a", None): 1,
        (None, 4): 1,
        ("b", None): 1,
    }
    existing_df = spark.createDataFrame([("b",), ("b",), (None,), ("c",)], "key string")
    assert bag(deduplicate_by_key(df, ["key"], ["rank"], existing_df)) == {
        ("a", None): 1
    }


def test_anti_join_always_keeps_null_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "key int")
    existing_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert values(absent_from(df, existing_df, ["key"]), "key") == [None, 2, 2]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_key_violation_counts_match_brute_force(spark, kind):
    rng = Random(1)
    key_pool = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    batch_keys, existing_keys, foreign_keys = (
        rng.choices(key_pool, k=150) + [None] * extra_nulls for extra_nulls in (2, 0, 1)
    )
    dfs = [
        spark.createDataFrame([(key,) for key in keys], "k bigint")
        for keys in (batch_keys, existing_keys, foreign_keys)
    ]
    batch_df, *other_dfs = (df.select(F.col("k").cast(kind)) for df in dfs)
    duplicate_count = sum(
        count - (key not in existing_keys) for key, count in Counter(batch_keys).items()
    )
    orphan_count = len(set(foreign_keys) - set(batch_keys) - set(existing_keys))
    assert bag(
        find_key_violations([KeyConstraint("k", batch_df, ["k"], *other_dfs)])
    ) == {("k", duplicate_count, orphan_count): 1}


def test_multiple_key_constraints_share_one_scan(spark, capsys):
    df = spark.range(10).selectExpr("id", "id % 4 AS parent", "string(id % 5) AS name")
    violations_df = find_key_violations(
        [KeyConstraint(name, df, [name]) for name in df.columns]
    )
    violations_df.explain()
    assert capsys.readouterr().out.count("Range") == 1
    assert bag(violations_df) == {("parent", 6, 0): 1, ("name", 5, 0): 1}


def test_composite_key_is_compared_column_by_column(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null")],
        "x string, y string",
    )
    enforce_keys(KeyConstraint("place", df, ["x", "y"]))
    with pytest.raises(
        ConstraintError, match="^x alone: 2 repeated rows and 0 orphan keys$"
    ):
        enforce_keys(
            KeyConstraint("place", df, ["x", "y"]), KeyConstraint("x alone", df, ["x"])
        )


@pytest.mark.parametrize(
    "key", ["id", "concat('é', id, string(X'ff'))", "date_from_unix_date(int(id))"]
)
@pytest.mark.parametrize("most_cells", [40, 4096])
def test_batch_prefilter_keeps_all_matches_and_prunes_most_other_rows(
    spark, monkeypatch, key, most_cells
):
    monkeypatch.setattr(screening, "MAX_CELLS", most_cells)
    columns = "id", f"if(id = 7, NULL, {key}) AS key", "nullif(id % 7, 0) AS part"
    existing_df = spark.range(-20_000, 30_000).selectExpr(*columns)
    # Recent keys, two late-arriving keys and a null.
    batch_df = existing_df.filter(
        "id > 29500 AND id % 3 = 0 OR id IN (-15000, 7, 12345)"
    )
    filtered_df = screening.narrow_to_batch(
        CountedFrame(existing_df, 50_000), CountedFrame(batch_df, 169), ["key", "part"]
    )
    assert values(filtered_df, "id") == values(batch_df, "id")
    assert (
        existing_df.filter(screening.build_range_filter(batch_df, "key")).count() < 1000
    )


@pytest.mark.parametrize("one_task_edges", [0, 1000])
def test_connected_components_match_brute_force(spark, one_task_edges):
    rng = Random(2)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + list(
        zip(chain, chain[1:])
    )
    components: dict[int, frozenset] = {}
    for edge in edges + [(7000, 7000)]:
        merged = frozenset(edge).union(
            *(components.get(endpoint, ()) for endpoint in edge)
        )
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(edges + [(7000, 7000)], "a bigint, b bigint"),
        one_task_edges,
    )
    assert bag(result_df) == {
        (node, min(component)): 1
        for node, component in components.items()
        if len(component) > 1
    }


def test_running_aggregates_carry_across_partitions(spark):
    rng = Random(3)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, *range(-5, 50)]))
        for position in range(200)
    ]
    aggregates = {
        "total": sequences.sum_preceding("amount"),
        "greatest": sequences.max_preceding("amount"),
    }
    df = spark.createDataFrame(rows, "key string, place int, amount int")
    expected = []
    for key, position, _ in rows:
        preceding = [
            amount
            for other_key, _, amount in rows[:position]
            if other_key == key and amount is not None
        ]
        expected.append((position, sum(preceding), max(preceding, default=None)))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            values(
                sequences.with_running_aggregates(df, ["key"], ["place"], aggregates),
                "place",
                *aggregates,
            )
            == expected
        )


@pytest.mark.parametrize("broadcast_bitmaps", [0, id_sets.BROADCAST_BITMAPS])
def test_split_by_ids_supports_full_bigint_range(spark, monkeypatch, broadcast_bitmaps):
    monkeypatch.setattr(id_sets, "BROADCAST_BITMAPS", broadcast_bitmaps)
    rows = [
        (value,)
        for value in (None, -(2**63), 2**63 - 1, 10**12, 2, *range(-1100, 1100))
    ]
    selected_rows = [*rows[:3], *rows[4::7]]
    df, ids_df = (
        spark.createDataFrame(data, "id long") for data in (rows, selected_rows * 2)
    )
    matched = Counter(row for row in rows[1:] if row in selected_rows)
    assert list(map(bag, id_sets.split_by_ids(df, ids_df, "id"))) == [
        matched,
        Counter(rows) - matched,
    ]


def test_prefilter_skips_batch_scan_when_table_is_twice_batch_size(spark):
    existing_df = spark.range(200)
    fail_on_read_df = spark.range(100).selectExpr(
        "bigint(raise_error('the batch was read')) AS id"
    )
    assert bag(
        screening.narrow_to_batch(
            CountedFrame(existing_df, 200), CountedFrame(fail_on_read_df, 100), ["id"]
        )
    ) == bag(existing_df)
