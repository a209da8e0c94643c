"""Exact profiles of the flat tables, used to choose keys, defaults and column lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from normalform.operators.columns import union_with_label, union_all
from normalform.operators.dependencies import value_votes
from normalform.operators.profiling import (
    profile_columns,
    profile_lists,
    measure_redundancy,
)
from normalform.plans.clinical import model as clinical
from normalform.plans.retail import model as retail
from normalform.sources.tables import FLAT_TABLES, ROW_NO, read_table

# Functional dependencies assumed by entity extraction, as (key, *attributes) per flat table.
ASSUMED_DEPENDENCIES = {
    "retail_rows": (
        ("customer_id", "country"),
        ("stock_code", "description"),
        ("invoice_no", "customer_id"),
    ),
    "icu_rows": (clinical.PATIENT_COLUMNS, clinical.CARE_UNIT_COLUMNS),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null count, distinct count, top value frequency and max length for each column."""
    tables = {
        name: read_table(spark, data_dir, name).drop(ROW_NO) for name in FLAT_TABLES
    }
    return union_with_label({name: profile_columns(df) for name, df in tables.items()})


def list_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delimited lists in each string column to size its catalog and bridge tables."""
    return union_with_label(
        {name: profile_lists(read_table(spark, data_dir, name)) for name in FLAT_TABLES}
    )


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with conflicting attribute values, where deduplication would lose data."""
    reports = []
    for table, dependencies in ASSUMED_DEPENDENCIES.items():
        flat = read_table(spark, data_dir, table)
        for key, *attributes in dependencies:
            reports += [
                _find_dependency_violations(flat, key, attribute)
                for attribute in attributes
            ]
    return union_all(reports)


def redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the redundant text removed by extracting each entity from its flat table."""
    lines = retail.fill_missing_values(read_table(spark, data_dir, "retail_rows"))
    encounters = clinical.clean_encounters(read_table(spark, data_dir, "icu_rows"))
    entities = {
        retail.CUSTOMERS.name: (lines, "customer_id", ["country"]),
        retail.PRODUCTS.name: (lines, "stock_code", ["description"]),
        clinical.CARE_UNITS: (encounters, "icu_id", ["icu_type", "icu_admit_source"]),
        clinical.DIAGNOSES: (
            encounters,
            "apache_3j_diagnosis",
            ["apache_3j_bodysystem"],
        ),
    }
    reports = {
        name: measure_redundancy(*entity, ROW_NO) for name, entity in entities.items()
    }
    return union_with_label(reports, "entity_name")


def _find_dependency_violations(flat: DataFrame, key: str, attribute: str) -> DataFrame:
    value_stats = value_votes(
        flat.where(col(key).isNotNull()), key, col(attribute), ROW_NO
    )
    return value_stats.where(col("distinct_values") > 1).select(
        lit(key).alias("key_column"),
        lit(attribute).alias("attribute_column"),
        col(key).cast("string").alias("key_value"),
        "row_count",
        "distinct_values",
        col("first.value").cast("string").alias("first_seen"),
        (col("row_count") - col("first.rows")).alias("differing_rows"),
    )
