"""Discovery recovers known keys and dependencies, and the resulting decomposition is lossless."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from normalform.operators import keys
from normalform.operators.inclusions import discover_inclusions
from normalform.sinks.table_set import TableSet
from normalform.sources.tables import read_table
from tests import plain_python as plain
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def enrolments(spark):
    """Build a table where student -> town (approximate), town -> region, (course, term) -> room."""
    rng = random.Random(9)
    rooms = {
        (course, term): rng.randrange(9) for course in range(12) for term in range(6)
    }
    rows = []
    for row_no in range(3000):
        student, course, term = rng.randrange(200), rng.randrange(12), rng.randrange(6)
        town = student % 20 if rng.random() < 0.98 else rng.randrange(20)
        tags = ", ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 4)))
        region = town % 4 or None
        room = rooms[course, term]
        rows.append((row_no, student, town, region, course, term, room, tags, "x"))
    columns = "row_no student town region course term room tags constant".split()
    return spark.createDataFrame(rows, columns)


def denormalize_tables(spark, table_specs, output_dir):
    """Rejoin normalized tables in pure Python and return {row_no: {column: value}}."""
    target = TableSet(spark, str(output_dir))
    rows = {
        name: [row.asDict() for row in df.collect()]
        for name, df in target.read_all().items()
    }
    primary_keys = {
        table.table_name: table.primary_key.split(",") for table in table_specs
    }

    def index_by_key(name):
        return {
            tuple(row[column] for column in primary_keys[name]): row
            for row in rows[name]
        }

    for bridge in (table for table in table_specs if table.table_role == "bridge"):
        parent, catalog = bridge.parent_tables.split(",")
        column, parent_rows, items = (
            catalog.removesuffix("_items"),
            index_by_key(parent),
            index_by_key(catalog),
        )
        for row in parent_rows.values():
            row[column] = []
        for link in sorted(
            rows[bridge.table_name], key=lambda link: link["item_position"]
        ):
            row = parent_rows[tuple(link[name] for name in primary_keys[parent])]
            row[column].append(items[(link["item_id"],)]["item"])

    entities = [
        table.table_name for table in table_specs if table.table_role == "entity"
    ]
    for name in entities * len(entities):
        entity_rows = index_by_key(name)
        exceptions = index_by_key(f"{name}_exceptions")
        for row in filter(
            lambda row: row.keys() >= set(primary_keys[name]), rows["main"]
        ):
            row |= (
                exceptions.get((row["row_no"],))
                or entity_rows[tuple(row[c] for c in primary_keys[name])]
            )
    return {row["row_no"]: row for row in rows["main"]}


def assert_matches_flat_rows(denormalized_rows, flat_rows):
    assert len(denormalized_rows) == len(flat_rows)
    for row in flat_rows:
        actual = denormalized_rows[row["row_no"]]
        parsed_lists = {
            name: plain.items(row[name])
            for name in row
            if isinstance(actual[name], list)
        }
        nans_as_nulls = {name: None for name, value in row.items() if value != value}
        assert actual == row | nans_as_nulls | parsed_lists


@pytest.mark.parametrize("estimate", [0, 10**9])
def test_key_discovery_is_exact_despite_bad_cardinality_estimates(
    enrolments, monkeypatch, estimate
):
    monkeypatch.setattr(
        keys,
        "_estimate_distinct",
        lambda df, column_sets, rows: dict.fromkeys(column_sets, estimate),
    )
    df = enrolments.select("course", "room", "student", "tags", "term")
    rows, expected = set(df.collect()), []
    for columns in (
        columns for size in range(1, 6) for columns in combinations(df.columns, size)
    ):
        distinct_count = len({tuple(row[name] for name in columns) for row in rows})
        if distinct_count >= 0.95 * len(rows) and not any(
            set(key) < set(columns) for key, *_ in expected
        ):
            expected.append((list(columns), distinct_count, len(rows)))
    assert_same_rows(keys.discover_keys(df, 95), expected)


def test_discovers_inclusion_dependencies_across_more_than_64_columns(spark):
    tables = {
        "wide": spark.range(4).selectExpr(
            *(f"id + {100 * i} AS c{i}" for i in range(70))
        ),
        "parent": spark.range(6302, 6401),
    }
    assert_same_rows(
        discover_inclusions(tables, {"parent": "id"}),
        [("wide.c63", "parent.id", 4, 2), ("wide.c64", "parent.id", 4, 1)],
    )


def test_discovers_candidate_keys_in_wide_table(spark):
    key_exprs = [
        "id % 10 AS a",
        "id div 10 % 10 AS b",
        "id div 100 AS c",
        "id AS serial",
    ]
    df = spark.range(1000).selectExpr(
        *key_exprs, *(f"id % 2 + {n} AS z{n}" for n in range(11))
    )
    candidate_keys = keys.discover_keys(df, 95)
    assert_same_rows(
        candidate_keys, [(["serial"], 1000, 1000), (["a", "b", "c"], 1000, 1000)]
    )
