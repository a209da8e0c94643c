"""Checks for primary key, foreign key and column constraint violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from normalform.operators.catalogs import explode_items
from normalform.operators.columns import key_as_text, union_with_label, union_all
from normalform.operators.constraints import (
    key_violations,
    length_report,
    find_orphan_keys,
)
from normalform.plans.clinical import model as clinical
from normalform.plans.retail import model as retail
from normalform.plans.titles import model as titles
from normalform.sources.tables import ROW_NO, read_table

# Expected foreign keys of the stored tables, as (child table, column, parent table).
STORED_FOREIGN_KEYS = (
    ("stored_show_actors", "actor_id", "stored_actors"),
    ("stored_invoices", "customer_id", "stored_customers"),
    ("stored_details", "invoice_no", "stored_invoices"),
    ("stored_details", "stock_code", "stored_products"),
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate values of four declared primary keys in the source data."""
    title_rows = read_table(spark, data_dir, "title_rows")
    cast = explode_items(title_rows, titles.ACTORS.column, keep=["show_id", ROW_NO])
    checks = {
        titles.SHOWS.name: (title_rows, titles.SHOWS.primary_key),
        titles.ACTORS.bridge: (cast, ["show_id", "name"]),
        retail.ORDER_DETAILS.name: (
            read_table(spark, data_dir, "retail_rows"),
            retail.ORDER_DETAILS.primary_key,
        ),
        clinical.ENCOUNTERS: (
            read_table(spark, data_dir, "icu_rows"),
            ["encounter_id"],
        ),
    }
    report_columns = ["problem", "row_count", col("first_row").alias("first_row_no")]
    return union_with_label(
        {
            name: key_violations(df, key, ROW_NO).select(
                *key_as_text(key, 2), *report_columns
            )
            for name, (df, key) in checks.items()
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign key values in the stored tables, with a row count for each."""
    reports = []
    for child, column, parent in STORED_FOREIGN_KEYS:
        child_df, parent_df = (
            read_table(spark, data_dir, name) for name in (child, parent)
        )
        reports.append(
            find_orphan_keys(child_df, parent_df, column).select(
                lit(child).alias("child_table"),
                lit(column).alias("child_column"),
                col(column).cast("string").alias("missing_key"),
                "child_rows",
            )
        )
    return union_all(reports)


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count length and NOT NULL violations per length-limited column of shows and catalogs."""
    flat = read_table(spark, data_dir, "title_rows")
    reports = {titles.SHOWS.name: length_report(titles.shows(flat), titles.SHOWS)}
    for list_spec in titles.LISTS:
        names = explode_items(flat, list_spec.column).distinct()
        reports[list_spec.catalog] = length_report(names, list_spec.catalog_spec)
    return union_with_label(reports)
