"""Exports compute their tables once, with a bounded number of scans. All test data is synthetic."""

from pathlib import Path

import pytest

from normalform.execution import materialize, materialize_all
from normalform.operators.partitioning import KeyLayout
from normalform.plans.deliveries.manifest import export_manifest
from normalform.plans.exports import export_csv
from normalform.plans.retail import model as retail
from normalform.sinks.table_set import TableSet
from normalform.sources.tables import read_table
from tests.support import assert_same_rows, count_rows_read

ROWS = 5000


def test_second_export_reuses_normalized_tables(spark, small_dir, tmp_path):
    rows_read_single = count_rows_read(
        spark, lambda: export_manifest(spark, small_dir, f"{tmp_path}/1", exports=1)
    )
    rows_read_double = count_rows_read(
        spark, lambda: export_manifest(spark, small_dir, f"{tmp_path}/2", exports=2)
    )
    assert 0 < rows_read_double < 1.8 * rows_read_single


def test_repeated_exports_match_single_export_on_edge_cases(
    spark, awkward_dir, tmp_path
):
    def read_data_lines(folder):
        files = Path(folder).glob("*.csv")
        return sorted(
            line for file in files for line in file.read_bytes().split(b"\n")[1:-1]
        )

    export_manifest(spark, awkward_dir, f"{tmp_path}/1", exports=1)
    manifest = export_manifest(spark, awkward_dir, f"{tmp_path}/2").collect()
    assert len(manifest) == 18
    for entry in manifest:
        [baseline_dir] = TableSet(spark, f"{tmp_path}/1/{entry.dataset}").folders()[
            entry.table_name
        ]
        [superseded_dir] = entry.superseded_folders
        for folder in (entry.folder, superseded_dir):
            assert read_data_lines(tmp_path / "2" / folder) == read_data_lines(
                baseline_dir
            )


def test_empty_and_single_column_tables_can_be_exported_twice(spark, tmp_path):
    tables = {
        "narrow": spark.range(2),
        "empty": spark.range(0).selectExpr("id", "id AS other"),
    }
    exported = export_csv(spark, tables, str(tmp_path), exports=2)
    assert {name: df.count() for name, df in exported.items()} == {
        "narrow": 2,
        "empty": 0,
    }


def test_retail_normalization_scans_input_fewer_than_five_times(spark):
    lines_df = spark.range(ROWS).selectExpr(
        "id AS row_no",
        "string(id div 10) AS invoice_no",
        "string(id % 10) AS stock_code",
        "'Mug' AS description",
        "1L AS quantity",
        "'1/1/2024 7:00' AS invoice_date",
        "2.5D AS unit_price",
        "id div 100 AS customer_id",
        "'Nowhere' AS country",
    )
    materialized_df = materialize(lines_df)
    assert (
        ROWS
        <= count_rows_read(
            spark, lambda: materialize_all(retail.normalize(materialized_df))
        )
        < 5 * ROWS
    )


def test_normalize_matches_line_level_results_with_nulls_and_duplicates(
    spark, awkward_dir
):
    lines_df = read_table(spark, awkward_dir, "retail_rows")
    lines_df = lines_df.union(lines_df.where("row_no % 3 = 0"))
    tables = retail.normalize(lines_df)
    assert_same_rows(tables["Customers"], retail.customers(lines_df))
    assert_same_rows(tables["Invoices"], retail.invoices(lines_df))
    assert_same_rows(tables["Order_Details"], retail.order_details(lines_df))


def test_detects_hot_keys_in_preaggregated_data(spark):
    # Key 0 has a single row with a large weight; key 1 has many rows with weight 1.
    summary_df = spark.range(60_001).selectExpr(
        "if(id BETWEEN 1 AND 20000, 1, id) AS key", "if(id = 0, 20000, 1) AS copies"
    )
    layout = KeyLayout.of(summary_df, ["key"], "copies")
    assert layout.row_count == 80_000
    assert_same_rows(layout.split(summary_df)[1].select("key").distinct(), [[0], [1]])
