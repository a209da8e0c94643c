"""Steps that read files and select columns."""

from pyspark.sql import DataFrame, SparkSession

from normalform.operators import columns
from normalform.operators.ordering import number_rows
from normalform.operators.profiling import summarize_table
from normalform.plans.clinical import model as clinical
from normalform.plans.deliveries.inspection import read_raw_files
from normalform.plans.titles import model as titles
from normalform.sources.csv_input import open_dataset
from normalform.sources.csv_layouts import read_inferred_delivery
from normalform.sources.tables import FLAT_TABLES, ROW_NO, read_table


def csv_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read all clinical files into one DataFrame, matching columns by header and inferring types."""
    dataset = clinical.LAYOUT.dataset
    delivery = read_inferred_delivery(open_dataset(spark, source, dataset), dataset)
    return delivery.good.drop(delivery.order)


def drop_unnamed_columns(spark: SparkSession, source: str) -> DataFrame:
    """Read the clinical files and drop columns with blank headers."""
    return columns.drop_unnamed(csv_scan(spark, source))


def sanitize_column_names(spark: SparkSession, source: str) -> DataFrame:
    """Read the clinical files and convert column names to safe SQL identifiers."""
    return columns.sanitize_names(drop_unnamed_columns(spark, source))


def source_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number source records across all files in the order used by keep-first and keep-last logic."""
    sort_keys = ["file_id", "record_no"]
    return number_rows(
        read_raw_files(spark, data_dir).records().select(sort_keys),
        sort_keys,
        "source_no",
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each flat table."""
    table_stats = {
        name: summarize_table(read_table(spark, data_dir, name)) for name in FLAT_TABLES
    }
    return columns.union_with_label(table_stats).select(
        "table_name", "row_count", "column_count"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the patient columns from the encounters, raising an error if any is missing."""
    flat_df = read_table(spark, data_dir, "icu_rows")
    return columns.select_required(flat_df, clinical.PATIENT_COLUMNS)


def project_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the care unit columns from the encounters, skipping any that are missing."""
    flat_df = read_table(spark, data_dir, "icu_rows")
    return columns.select_existing(flat_df, clinical.CARE_UNIT_COLUMNS)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the multivalued columns from the title rows."""
    flat_df = read_table(spark, data_dir, "title_rows")
    return columns.drop_existing(
        flat_df, [list_spec.column for list_spec in titles.LISTS]
    )


def split_columns_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the wide encounter table by column name pattern and return the keys and metrics."""
    flat_df = read_table(spark, data_dir, "icu_rows")
    _, metrics = columns.split_by_pattern(
        flat_df, clinical.METRIC_PATTERN, [ROW_NO, "encounter_id"]
    )
    return metrics


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each encounter's diagnosis columns and rename them to match the diagnoses table."""
    flat_df = read_table(spark, data_dir, "icu_rows")
    diagnoses = columns.select_existing(flat_df, [ROW_NO, *clinical.DIAGNOSIS_COLUMNS])
    return diagnoses.withColumnsRenamed(clinical.DIAGNOSIS_NAMES)
