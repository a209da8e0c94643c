"""Profiling and validation of delivered files before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_remove,
    array_size,
    array_sort,
    col,
    concat_ws,
    count_if,
    length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from normalform.execution import resolve_output_path
from normalform.functions import csv_syntax
from normalform.functions.names import UNNAMED, sql_safe_names
from normalform.operators.ordering import SortedGroups, number_rows
from normalform.plans.clinical import model as clinical
from normalform.plans.exports import export_files
from normalform.plans.retail import model as retail
from normalform.plans.titles import model as titles
from normalform.sources import csv_layouts
from normalform.sources.csv_files import CsvFiles, from_contents, has_extra_fields
from normalform.sources.csv_input import open_dataset
from normalform.sources.csv_layouts import RECORD_ORDER
from normalform.sources.tables import read_table

LAYOUTS = (titles.LAYOUT, retail.LAYOUT, clinical.LAYOUT)


def read_raw_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return from_contents(read_table(spark, data_dir, "raw_files"))


def csv_scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every file by record and column, with null for missing values."""
    return read_raw_files(spark, data_dir).cells()


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    return read_raw_files(spark, data_dir).column_types()


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file as UTF-8, falling back to ISO-8859-1 if any part is invalid."""
    content = col("content")
    encoding = when(csv_syntax.is_utf8(content), csv_syntax.UTF_8)
    return (
        read_table(spark, data_dir, "raw_files")
        .withColumn("file_encoding", encoding.otherwise(csv_syntax.FALLBACK_ENCODING))
        .withColumn("file_text", csv_syntax.decode(content))
        .withColumn("char_count", length("file_text").cast("long"))
        .select("file_id", "file_encoding", "char_count", "file_text")
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's column and record counts, and whether it has the required columns."""
    file_exprs = {
        "column_count": size("header"),
        "missing_columns": concat_ws(",", csv_layouts.missing_columns(LAYOUTS)),
        "usable": csv_layouts.is_usable(LAYOUTS),
    }
    count_conditions = {
        "record_count": col("record_no") > 0,
        "short_records": array_size("fields") < col("column_count"),
        "overlong_records": has_extra_fields(),
    }
    return (
        read_raw_files(spark, data_dir)
        .records(with_header=True, **file_exprs)
        .groupBy("file_id", "dataset", *file_exprs)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select(
            "file_id",
            "dataset",
            "column_count",
            *count_conditions,
            "missing_columns",
            "usable",
        )
    )


def csv_header_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file column's role (dropped, metric or base) and SQL-safe name.

    Empty or colliding SQL names are flagged in `problem`.
    """
    name = col("column_name")
    sql_name = col("sql_name")
    sql_names = col("sql_names")
    safe_names = transform(
        "header", lambda h: when(~h.contains(UNNAMED), sql_safe_names(h))
    )
    role = (
        when(name.contains(UNNAMED), "dropped")
        .when(name.rlike(clinical.METRIC_PATTERN), "metric")
        .otherwise("base")
    )
    occurrences = array_size(sql_names) - array_size(array_remove(sql_names, sql_name))
    return (
        read_raw_files(spark, data_dir)
        .headers.withColumn("sql_names", safe_names)
        .select(
            "file_id",
            "sql_names",
            posexplode("header").alias("position", "column_name"),
        )
        .withColumn("sql_name", sql_names[col("position")])
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            "column_name",
            role.alias("column_role"),
            "sql_name",
            when(sql_name == "", "empty")
            .when(occurrences > 1, "collision")
            .alias("problem"),
        )
    )


def csv_typed_read(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid records of all retail files into one typed table, numbered in source order."""
    layout = retail.LAYOUT.with_type("unit_price", "double")
    valid_df = csv_layouts.read_delivery(
        open_dataset(spark, source, layout.dataset), layout
    ).good
    records_df = valid_df.select(f"{RECORD_ORDER}.*", "*").drop(RECORD_ORDER)
    return number_rows(records_df, ["file_id", "record_no"], "source_no")


def csv_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that would fail a load and return their locations and error reasons."""
    validated_df = csv_layouts.validate_records(
        read_raw_files(spark, data_dir), LAYOUTS
    )
    tables = {"bad_records": csv_layouts.bad_records(validated_df)}
    exported_tables = export_files(
        spark, tables, resolve_output_path(spark, output, "quarantine")
    )
    return exported_tables["bad_records"].drop("fields")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with columns added, removed or reordered since the dataset's previous file."""
    headers_df = (
        read_raw_files(spark, data_dir)
        .headers.drop("file_name")
        .where(size("header") > 0)
    )
    sorted_groups = SortedGroups.of(headers_df, ["dataset"], ["file_id"])
    files_df = sorted_groups.with_previous("previous", struct("file_id", "header")).rows
    current = col("header")
    previous = col("previous.header")
    return files_df.where(current != previous).select(
        "file_id",
        "dataset",
        col("previous.file_id").alias("previous_file_id"),
        array_sort(array_except(current, previous)).alias("added_columns"),
        array_sort(array_except(previous, current)).alias("removed_columns"),
        (
            array_intersect(current, previous) != array_intersect(previous, current)
        ).alias("reordered"),
    )
