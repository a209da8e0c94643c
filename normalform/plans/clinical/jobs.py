"""Clinical normalization jobs: end-to-end exports and single-table queries."""

from pyspark.sql import DataFrame, SparkSession

from normalform.execution import materialize_all, resolve_output_path
from normalform.functions.constants import create_literal_table
from normalform.functions.names import UNNAMED
from normalform.operators.columns import union_with_label
from normalform.operators.profiling import summarize_table
from normalform.plans.clinical import model
from normalform.plans.exports import (
    ScriptExportResult,
    export_csv,
    export_script,
    count_table_rows,
)
from normalform.sinks.sql_script import ScriptStyle, build_insert_statement
from normalform.sources.csv_files import CsvFiles
from normalform.sources.csv_input import open_dataset
from normalform.sources.csv_layouts import read_inferred_delivery
from normalform.sources.tables import read_table

# The schema depends on the input files, so INSERTs list their columns and follow their table's DDL.
SCRIPT_STYLE = ScriptStyle(named_columns=True, ddl_first=False)


def write_script(
    files: CsvFiles,
    output: str,
    skip_invalid: bool = False,
    max_measurements: int | None = None,
) -> ScriptExportResult:
    """Infer the schema of clinical files, normalize the valid records and write the SQL script.

    All measurements are written by default. Set `max_measurements` to limit them for a preview.
    """
    delivery = read_inferred_delivery(
        files,
        model.LAYOUT.dataset,
        model.REQUIRED,
        types=["long", "double"],
        repeating=model.METRIC_PATTERN,
        ignored=UNNAMED,
    )
    valid_df = delivery.good
    order_by = delivery.order
    values_col = delivery.good.columns[-1]
    tables = model.normalize(valid_df.drop(values_col), order_by, one_row_per_key=True)
    # Skip measurements: they are by far the largest table and only a projection of stored records.
    tables |= materialize_all(
        {name: df for name, df in tables.items() if name != model.MEASUREMENTS}
    )
    tables[model.MEASUREMENTS] = model.explode_measurements(
        valid_df, values_col, delivery.repeating, order_by, max_measurements
    )
    return export_script(
        delivery,
        model.infer_table_specs(tables),
        tables,
        output,
        title="Normalized clinical encounters",
        style=SCRIPT_STYLE,
        skip_invalid=skip_invalid,
    )


def clinical_csv_to_sql(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert wide clinical CSV files to a five-table SQL script and return its column metadata."""
    files = open_dataset(spark, source, model.LAYOUT.dataset)
    result = write_script(files, resolve_output_path(spark, output, "clinical-script"))
    columns_df = create_literal_table(
        spark,
        [
            (spec.name, column.name, column.sql_type, column.name in spec.primary_key)
            for spec in result.specs
            for column in spec.columns
        ],
        "table_name string, column_name string, sql_type string, is_primary_key boolean",
    )
    return columns_df.join(
        count_table_rows(result.tables, "insert_count"), "table_name"
    )


def clinical_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None, exports: int = 1
) -> DataFrame:
    """Export icu_rows as five CSV tables and return summary statistics of the written files."""
    tables = model.normalize(read_table(spark, data_dir, "icu_rows"))
    output = resolve_output_path(spark, output, "clinical-csv")
    projections = [model.ENCOUNTERS, model.MEASUREMENTS]
    exported_tables = export_csv(spark, tables, output, exports, cheap=projections)
    stats_df = union_with_label(
        {name: summarize_table(df) for name, df in exported_tables.items()}
    )
    return stats_df.drop("null_cells")


def clinical_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest distinct version of each patient."""
    return model.patients(_read_cleaned_encounters(spark, data_dir))


def clinical_icu_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per care unit, taken from its first encounter."""
    return model.extract_care_units(_read_cleaned_encounters(spark, data_dir))


def clinical_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per diagnosis code, taken from its first encounter. Missing codes become 0."""
    return model.diagnoses(_read_cleaned_encounters(spark, data_dir))


def clinical_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all encounter rows without metric columns or dimension attributes."""
    return model.encounters(_read_cleaned_encounters(spark, data_dir))


def clinical_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter row and metric, imputing missing readings with 0."""
    return model.measurements(_read_cleaned_encounters(spark, data_dir))


def measurements_export_limit(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Preview the first `limit` measurements, ordered by metric position, then by source row."""
    preview_df = model.get_first_measurements(
        _read_cleaned_encounters(spark, data_dir), limit
    )
    return preview_df.withColumnRenamed("position", "export_no")


def clinical_named_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one INSERT per encounter, with an explicit column list to be order-independent."""
    df = model.first_encounters(_read_cleaned_encounters(spark, data_dir))
    [spec] = model.infer_table_specs({model.ENCOUNTERS: df})
    return df.select(
        "encounter_id", build_insert_statement(df, spec, named_columns=True)
    )


def _read_cleaned_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.clean_encounters(read_table(spark, data_dir, "icu_rows"))
