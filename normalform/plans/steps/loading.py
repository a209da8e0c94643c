"""Steps that validate, merge and write tables."""

from pyspark.sql import DataFrame, SparkSession

from normalform.execution import materialize_all, resolve_output_path
from normalform.functions import sql_literals
from normalform.operators import constraints, merge
from normalform.operators.columns import map_columns
from normalform.plans.clinical import model as clinical
from normalform.plans.clinical.jobs import SCRIPT_STYLE, clinical_patients
from normalform.plans.exports import export_files, count_table_rows
from normalform.plans.retail import model as retail
from normalform.plans.retail.loads import STORED_TABLE_SPECS
from normalform.plans.titles import model as titles
from normalform.sinks.sql_script import SqlScript, build_insert_statement
from normalform.sources.tables import read_table


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast shows to their declared types and add the column and rule of each row's first violation."""
    shows = titles.shows(read_table(spark, data_dir, "title_rows"))
    return constraints.conform_to_spec(shows, titles.SHOWS).select(
        *shows.columns, "problem.*"
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check actor_name as a primary key of the stored actors, returning null and duplicate names."""
    actors = read_table(spark, data_dir, "stored_actors")
    return constraints.key_violations(actors, ["actor_name"], "actor_id")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock codes on invoice lines that are missing from the stored products."""
    lines, products = (
        read_table(spark, data_dir, t) for t in ("retail_rows", "stored_products")
    )
    return constraints.find_orphan_keys(lines, products, "stock_code")


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customers plus new ones from the invoice lines, skipping existing keys."""
    incoming_df = retail.customers(read_table(spark, data_dir, "retail_rows"))
    stored_df = read_table(spark, data_dir, "stored_customers")
    return merge.insert_ignore(stored_df, incoming_df, retail.CUSTOMERS.primary_key)


def sql_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every value in the stored invoices as a SQL literal."""
    invoices = read_table(spark, data_dir, "stored_invoices")
    return map_columns(
        invoices, lambda column, field: sql_literals.sql_literal(column, field.dataType)
    )


def sql_insert_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an INSERT statement for each show, with values in declared column order."""
    shows = titles.shows(read_table(spark, data_dir, "title_rows"))
    return shows.select(build_insert_statement(shows, titles.SHOWS))


def sql_insert_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an INSERT statement for each patient, with an explicit column list."""
    patients = clinical_patients(spark, data_dir)
    [spec] = clinical.infer_table_specs({clinical.PATIENTS: patients})
    return patients.select(build_insert_statement(patients, spec, named_columns=True))


def sql_dump_declared(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dump the stored retail tables to a SQL script with declared DDL and return row counts."""
    tables = {
        spec.name: read_table(spark, data_dir, name)
        for name, spec in STORED_TABLE_SPECS.items()
    }
    script = SqlScript(spark, resolve_output_path(spark, output, "retail-dump"))
    script.write("Stored retail tables", retail.SPECS, tables)
    return count_table_rows(tables)


def sql_dump_inferred(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dump the normalized icu_rows to a SQL script with inferred DDL and return row counts."""
    flat_df = read_table(spark, data_dir, "icu_rows")
    tables = materialize_all(clinical.normalize(flat_df, one_row_per_key=True))
    script = SqlScript(spark, resolve_output_path(spark, output, "clinical-dump"))
    script.write(
        "Normalized encounters",
        clinical.infer_table_specs(tables),
        tables,
        SCRIPT_STYLE,
    )
    return count_table_rows(tables)


def export_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the stored retail tables in a Spark file format and count the rows read back."""
    tables = {
        spec.name: read_table(spark, data_dir, name)
        for name, spec in STORED_TABLE_SPECS.items()
    }
    output = resolve_output_path(spark, output, "retail-export")
    return count_table_rows(export_files(spark, tables, output, file_format))
