"""Jobs that normalize invoice lines, either end to end or one table at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from normalform.execution import materialize_all, resolve_output_path, run_concurrently
from normalform.functions.dates import TIMESTAMP_FORMATS
from normalform.operators.catalogs import build_catalog
from normalform.operators.columns import columns_of_type, union_with_label
from normalform.operators.dedup import deduplicate_rows
from normalform.operators.profiling import summarize_table
from normalform.plans.exports import (
    ScriptExportResult,
    export_csv,
    export_files,
    export_script,
)
from normalform.plans.retail import model
from normalform.sources.csv_files import CsvFiles
from normalform.sources.csv_input import open_dataset
from normalform.sources.csv_layouts import RECORD_ORDER, read_delivery
from normalform.sources.tables import ROW_NO, read_table

_SURROGATE_KEYS = {
    "country": "country_key",
    "stock_code": "product_key",
    "invoice_no": "invoice_key",
}

# Date formats used by upstream sources, in the order they are tried.
KNOWN_DATE_FORMATS = (
    *TIMESTAMP_FORMATS,
    "yyyy-MM-dd HH:mm",
    "M/d/yyyy H:mm:ss",
    "yyyy-MM-dd",
    "d/M/yyyy H:mm",
)


def write_script(
    files: CsvFiles,
    output: str,
    skip_invalid: bool = False,
    date_formats: Sequence[str] = TIMESTAMP_FORMATS,
) -> ScriptExportResult:
    """Normalize the valid records in the retail files and write a SQL load script."""
    delivery = read_delivery(files, model.LAYOUT)
    tables = materialize_all(
        model.normalize(
            delivery.good, RECORD_ORDER, for_database=True, date_formats=date_formats
        )
    )
    return export_script(
        delivery,
        model.SPECS,
        tables,
        output,
        title="Normalized retail",
        skip_invalid=skip_invalid,
    )


def retail_csv_to_sql(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    date_formats: Sequence[str] = TIMESTAMP_FORMATS,
) -> DataFrame:
    """Convert retail CSV files to a SQL script for four tables and return its INSERT statements."""
    files = open_dataset(spark, source, model.LAYOUT.dataset)
    output = resolve_output_path(spark, output, "retail-script")
    return write_script(files, output, date_formats=date_formats).statements()


def retail_date_spellings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    date_formats: Sequence[str] = KNOWN_DATE_FORMATS,
) -> DataFrame:
    """Summarize the date formats in each retail file and write unparseable dates to a report."""
    delivery = read_delivery(
        open_dataset(spark, source, model.LAYOUT.dataset), model.LAYOUT
    )
    format_matches = [
        when(model.moment([fmt]).isNotNull(), fmt) for fmt in date_formats
    ]
    fallback = when(col("invoice_date").isNull(), "missing").otherwise("unreadable")
    dates = delivery.good.select(f"{RECORD_ORDER}.*", "invoice_date").withColumns(
        {
            "spelling": coalesce(*format_matches, fallback),
            "moment": model.moment(date_formats),
        }
    )
    unparseable = dates.where(col("spelling") == "unreadable").drop(
        "spelling", "moment"
    )
    export_files(
        spark,
        {"unreadable_dates": unparseable},
        resolve_output_path(spark, output, "dates"),
    )
    return dates.groupBy("file_id", "spelling").agg(
        count("*").alias("record_count"),
        F.min("record_no").alias("first_record_no"),
        F.min("moment").cast("string").alias("earliest"),
        F.max("moment").cast("string").alias("latest"),
    )


def retail_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None, exports: int = 1
) -> DataFrame:
    """Export retail_rows as four CSV tables and return statistics from the written files."""
    tables = model.normalize(read_table(spark, data_dir, "retail_rows"))
    exported = export_csv(
        spark, tables, resolve_output_path(spark, output, "retail-csv"), exports
    )
    stats = {
        name: summarize_table(df, columns_of_type(df.drop("invoice_time"), "string"))
        for name, df in exported.items()
    }
    return union_with_label(stats).select(
        "table_name", "row_count", "null_cells", "text_chars"
    )


def retail_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert invoice lines to 1NF: fill missing values, deduplicate, and split date and time."""
    lines = deduplicate_rows(
        model.clean_lines(read_table(spark, data_dir, "retail_rows"), ROW_NO), ROW_NO
    )
    split_df = model.split_timestamp(lines)
    return split_df.select(*split_df.drop("copies").columns, "copies")


def retail_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with the country from their first line."""
    return model.customers(read_table(spark, data_dir, "retail_rows"))


def retail_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock code, with the description from its first line."""
    return model.products(read_table(spark, data_dir, "retail_rows"))


def retail_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice, with the customer, date and time from its first line."""
    return model.invoices(read_table(spark, data_dir, "retail_rows"))


def retail_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total quantity and mean price per invoice and product over deduplicated lines."""
    return model.order_details(read_table(spark, data_dir, "retail_rows"))


def retail_surrogate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace natural keys in invoice lines with dense surrogate keys and write lookup tables."""
    lines = model.fill_missing_values(read_table(spark, data_dir, "retail_rows"))
    catalog_dfs = run_concurrently(
        lambda pair: build_catalog(lines, *pair), _SURROGATE_KEYS.items()
    )
    exported = export_files(
        spark,
        {
            f"{key}s": catalog
            for key, catalog in zip(_SURROGATE_KEYS.values(), catalog_dfs)
        },
        resolve_output_path(spark, output, "retail-keys"),
    )
    for column, key in _SURROGATE_KEYS.items():
        lines = lines.join(exported[f"{key}s"], column, "left")
    return lines.select(ROW_NO, "invoice_key", "product_key", "country_key", "quantity")
