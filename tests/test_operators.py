"""Test core operators on small fixtures and compare ordered scans with window functions."""

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, zeroifnull

from normalform.operators import (
    catalogs,
    cleaning,
    columns,
    constraints,
    dedup,
    merge,
    reshape,
)
from normalform.operators.ordering import SortedGroups, number_rows
from normalform.operators.quantiles import summarize
from normalform.schema import ColumnSpec, ForeignKey, TableSpec
from tests import plain_python as plain
from tests.support import assert_same_rows


def test_column_names_are_matched_exactly(spark):
    names = ["id", "d1_x", "D1_x", "d10_x", "a.1", "Unnamed: 5"]
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6)]).toDF(*names)
    base_df, metrics_df = columns.split_by_pattern(
        columns.drop_unnamed(df), "^d1_", ["id"]
    )
    assert base_df.first().asDict() == {"id": 1, "D1_x": 3, "d10_x": 4, "a.1": 5}
    assert metrics_df.first().asDict() == {"id": 1, "d1_x": 2}
    assert columns.select_existing(df, ["a.1", "ID", "id"]).columns == ["a.1", "id"]
    with pytest.raises(ValueError, match="absent: ID"):
        columns.select_required(df, ["ID"])


def test_fills_missing_values(spark):
    schema = "a int, b double, c string, d boolean"
    df = spark.createDataFrame([(None, math.nan, None, None)], schema)
    assert_same_rows(cleaning.impute_by_type(df), [(0, 0.0, "N/A", None)])
    filled_df = cleaning.fill_text(cleaning.replace_nans_with_null(df), ["c", "absent"])
    assert_same_rows(filled_df, [(None, None, "N/A", None)])
    strings_df = spark.createDataFrame([("17850.9",), ("-1.5",), (None,)], "id string")
    assert_same_rows(cleaning.fill_integer(strings_df, "id"), zip([17850, -1, 0]))


def test_deduplication_keeps_expected_row_per_key(spark):
    rows = [
        (1, None, 1),
        (1, "A", 2),
        (1, "B", 3),
        (1, "A", 4),
        (None, "C", 5),
        (None, "D", 6),
    ]
    df = spark.createDataFrame(rows[::-1], "key int, value string, n int")
    assert_same_rows(dedup.keep_first(df, ["key"], "n"), [rows[0], rows[4]])
    assert_same_rows(dedup.keep_last(df, ["key"], "n"), [rows[3], rows[5]])
    assert_same_rows(dedup.keep_last_distinct(df, ["key"], "n"), [rows[2], rows[5]])


def test_insert_ignore_skips_existing_keys_and_appends_all_without_key_columns(spark):
    existing_df = spark.createDataFrame([(1, "a")], "key int, value string")
    incoming_df = spark.createDataFrame(
        [(1, "b"), (2, "c"), (None, "d")], existing_df.schema
    )
    merged_df = merge.insert_ignore(existing_df, incoming_df, ["key"])
    assert_same_rows(
        merge.insert_ignore(merged_df, incoming_df, ["key"]), [(1, "a"), (2, "c")]
    )
    assert merge.insert_ignore(existing_df, incoming_df, []).count() == 4


def test_unpivot_preserves_nulls_and_coerces_types(spark):
    df = spark.createDataFrame([(7, 1, None, "x")], "id int, z int, a double, t string")
    numeric_df, mixed_df = (
        reshape.unpivot(df.drop(name), ["id"], "n", "v") for name in "ta"
    )
    assert_same_rows(numeric_df, [(7, "z", 1.0), (7, "a", None)])
    assert_same_rows(mixed_df, [(7, "z", "1"), (7, "t", "x")])


def test_constraints_report_all_violations_and_cascade_to_child_rows(spark):
    key = ColumnSpec("key", "VARCHAR(2)")
    parent = TableSpec("parent", [key, ColumnSpec("n", "INT", required=True)], ["key"])
    child = TableSpec("child", [key], foreign_keys=[ForeignKey("key", "parent")])
    parent_rows = [("ok", 1), ("no", None), ("long", 2**31)]
    tables = {
        "parent": spark.createDataFrame(parent_rows, "key string, n long"),
        "child": spark.createDataFrame([("ok",), ("no",), (None,)], "key string"),
    }
    assert_same_rows(
        constraints.column_violations(tables["parent"], parent).drop("row"),
        [("n", "null_value"), ("key", "too_long"), ("n", "out_of_range")],
    )
    assert_same_rows(
        constraints.filter_valid_rows(tables, [parent, child])["child"],
        zip(["ok", None]),
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    cells=st.lists(
        st.lists(st.text(max_size=3), min_size=1).map(", ".join), max_size=20
    )
)
def test_bridge_and_catalog_round_trip_items(spark, like_a_cluster, cells):
    source_df = spark.createDataFrame(list(enumerate(cells)), "key int, cell string")
    items_df = catalogs.explode_items(source_df, "cell", ["key"])
    catalog_df = catalogs.build_catalog(items_df, "name", "id")
    expected = [
        (key, item) for key, cell in enumerate(cells) for item in plain.items(cell)
    ]
    names_by_id = dict(catalog_df.collect())
    assert names_by_id == dict(
        enumerate(sorted({item for _, item in expected}), start=1)
    )
    bridge_rows = catalogs.build_bridge(items_df, catalog_df).collect()
    assert_same_rows(
        [(key, names_by_id[item_id]) for key, item_id in bridge_rows], expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    df = spark.range(5000).orderBy(F.hash("id"))
    assert_same_rows(
        number_rows(df, ["id"], "n", first=11), enumerate(range(5000), start=11)
    )


def test_running_values_match_window_functions(spark, like_a_cluster):
    rng = random.Random(4)
    keys = [None, "a", "z", *["hot"] * 9]
    values = [*[None] * 150, 1, -2]
    rows = [(rng.choice(keys), n, rng.choice(values)) for n in range(900)]
    df = spark.createDataFrame(rows, "key string, n int, value int")
    value = col("value")
    groups = SortedGroups.of(df, ["key"], ["n"])
    result_df = (
        groups.with_previous("previous", value).with_sum_before("sum", value).rows
    )
    window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = last(value, True).over(window)
    total = zeroifnull(F.sum(value).over(window))
    assert_same_rows(result_df, df.select("*", previous, total))


def test_quantiles_are_exact(spark, like_a_cluster):
    rng = random.Random(6)
    groups = {
        size: [round(rng.gauss(0, 9), 1) for _ in range(size)]
        for size in (1, 2, 7, 2000)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "key int, value double")
    expected = [
        (
            size,
            size,
            min(v),
            max(v),
            float(np.mean(v)),
            *np.quantile(v, [0.5, 0.9]).tolist(),
        )
        for size, v in groups.items()
    ]
    assert_same_rows(
        summarize(df, ["key"], "value", {"median": 0.5, "p90": 0.9}), expected
    )
