"""Approximate statistics for load planning. Each scans a table once and shuffles only sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from normalform.operators.catalogs import explode_items
from normalform.operators.columns import union_all
from normalform.operators.sketches import (
    estimate_distinct,
    estimate_overlap,
    estimate_quantiles,
    find_heavy_hitters,
    key_hash,
    key_sketches,
)
from normalform.plans.clinical import model as clinical
from normalform.plans.retail import model as retail
from normalform.plans.retail.loads import STORED_TABLE_SPECS
from normalform.plans.titles import model as titles
from normalform.sources.tables import read_table

PERCENTILES = (1, 25, 50, 75, 99)
KEY_COLUMNS = {
    "retail_rows": ("customer_id", "stock_code", "invoice_no"),
    "icu_rows": ("patient_id", "icu_id"),
}


def approx_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key cardinality of each keyed table after normalization."""
    title_rows = read_table(spark, data_dir, "title_rows")
    lines = retail.fill_missing_values(read_table(spark, data_dir, "retail_rows"))
    encounters = clinical.clean_encounters(read_table(spark, data_dir, "icu_rows"))
    sources: list[tuple[DataFrame, dict[str, Column]]] = [
        (title_rows, {titles.SHOWS.name: key_hash("show_id")}),
        (lines, {spec.name: key_hash(*spec.primary_key) for spec in retail.SPECS}),
        (
            encounters.withColumnsRenamed(clinical.DIAGNOSIS_NAMES),
            {name: key_hash(key) for name, key in clinical.PRIMARY_KEYS.items()},
        ),
    ]
    for list_spec in titles.LISTS:
        keys = {
            list_spec.catalog: key_hash("name"),
            list_spec.bridge: key_hash("show_id", "name"),
        }
        sources.append((explode_items(title_rows, list_spec.column, ["show_id"]), keys))
    estimates = union_all(estimate_distinct(df, keys) for df, keys in sources)
    return estimates.toDF("table_name", "estimated_keys")


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles per metric, with a relative rank error of at most 0.001."""
    flat = read_table(spark, data_dir, "icu_rows")
    quantiles = estimate_quantiles(
        flat, clinical.get_metric_columns(flat), PERCENTILES, 0.0005
    )
    return quantiles.withColumnRenamed("name", "metric_name")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find all keys in at least `share` of a flat table's rows, and none below `share / 2`."""
    hot_keys = union_all(
        find_heavy_hitters(read_table(spark, data_dir, table), columns, share)
        for table, columns in KEY_COLUMNS.items()
    )
    return hot_keys.withColumnRenamed("name", "column_name")


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of incoming keys per stored table and how many already exist in it."""
    retail_keys = {
        name: key_hash(*spec.primary_key) for name, spec in STORED_TABLE_SPECS.items()
    }
    patient_keys = {"stored_patients": key_hash(zeroifnull("patient_id"))}
    lines = retail.fill_missing_values(read_table(spark, data_dir, "retail_rows"))
    incoming = key_sketches(lines, retail_keys).union(
        key_sketches(read_table(spark, data_dir, "icu_rows"), patient_keys)
    )
    stored = union_all(
        key_sketches(read_table(spark, data_dir, name), {name: key})
        for name, key in (retail_keys | patient_keys).items()
    )
    return estimate_overlap(stored, incoming).withColumnRenamed("name", "table_name")
