"""Steps that fill missing values, parse timestamps and deduplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from normalform.functions.dates import day_of, format_time_of_day
from normalform.operators import cleaning, dedup
from normalform.plans.clinical import model as clinical
from normalform.plans.retail import model as retail
from normalform.sources.tables import ROW_NO, read_table


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing director, cast, country, date, rating and duration in title rows with 'N/A'."""
    text_columns = [
        "director",
        "cast_list",
        "country",
        "date_added",
        "rating",
        "duration",
    ]
    return cleaning.fill_text(read_table(spark, data_dir, "title_rows"), text_columns)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer_id, description and country in invoice lines with defaults."""
    return retail.fill_missing_values(read_table(spark, data_dir, "retail_rows"))


def fill_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's diagnosis group: the integer part of its code, or 0 if missing."""
    codes = read_table(spark, data_dir, "icu_rows").select(
        ROW_NO, "apache_3j_diagnosis"
    )
    return cleaning.fill_integer(
        codes.toDF(ROW_NO, "diagnosis_group"), "diagnosis_group"
    )


def impute_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing encounter values with 0 in numeric columns and 'N/A' in string columns."""
    return cleaning.impute_by_type(read_table(spark, data_dir, "icu_rows"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw invoice date and parsed timestamp, which is null if parsing fails."""
    lines = read_table(spark, data_dir, "retail_rows")
    return lines.select(ROW_NO, "invoice_date", retail.moment().alias("moment"))


def extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each line's invoice timestamp."""
    lines = read_table(spark, data_dir, "retail_rows")
    return lines.select(ROW_NO, day_of(retail.moment()).alias("invoice_day"))


def extract_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the time of day from each line's invoice timestamp."""
    lines = read_table(spark, data_dir, "retail_rows")
    return lines.select(
        ROW_NO, format_time_of_day(retail.moment()).alias("invoice_time")
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the title rows, keeping the first occurrence."""
    return dedup.deduplicate_rows(read_table(spark, data_dir, "title_rows"), ROW_NO)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw line of each invoice, with all columns."""
    return dedup.keep_first(
        read_table(spark, data_dir, "retail_rows"), ["invoice_no"], ROW_NO
    )


def dedup_keep_last_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's last distinct raw record, with the row number where it first occurs."""
    versions = read_table(spark, data_dir, "icu_rows").select(
        *clinical.PATIENT_COLUMNS, ROW_NO
    )
    return dedup.keep_last_distinct(versions, ["patient_id"], ROW_NO)


def extract_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price list with the description and price from each stock code's first line."""
    lines = retail.fill_missing_values(read_table(spark, data_dir, "retail_rows"))
    return dedup.extract_entity(
        lines, "stock_code", ["description", "unit_price"], ROW_NO
    )


def group_sum_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines into order details without deduplicating them first."""
    lines = retail.get_lines_with_keys(read_table(spark, data_dir, "retail_rows"))
    return lines.groupBy(*retail.ORDER_DETAILS.primary_key).agg(
        *retail.order_detail_aggregates()
    )
