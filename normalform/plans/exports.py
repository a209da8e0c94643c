"""Export steps shared by the jobs of all datasets."""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from normalform.execution import materialize_all, scratch_scope
from normalform.operators.columns import union_with_label
from normalform.operators.constraints import column_violations, filter_valid_rows
from normalform.schema import TableSpec
from normalform.sinks.sql_script import ScriptStyle, SqlScript, build_insert_statement
from normalform.sinks.table_set import TableSet
from normalform.sources.csv_layouts import Delivery

# Reports written alongside each delivery's SQL script.
REPORTS = ("unusable_files", "bad_records", "violations")


@dataclass(frozen=True)
class ScriptExportResult:
    """A delivery and the normalized tables written to its SQL script."""

    delivery: Delivery
    specs: Sequence[TableSpec]
    tables: Mapping[str, DataFrame]

    def statements(self) -> DataFrame:
        """Return (table_name, statement) with a positional INSERT for every row."""
        inserts = {}
        for spec in self.specs:
            df = self.tables[spec.name]
            inserts[spec.name] = df.select(build_insert_statement(df, spec))
        return union_with_label(inserts)


def export_script(
    delivery: Delivery,
    specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
    output: str,
    *,
    title: str,
    style: ScriptStyle = ScriptStyle(),
    skip_invalid: bool = False,
) -> ScriptExportResult:
    """Write the SQL load script and its `REPORTS`. `tables` should be cheap to read repeatedly.

    Constraint violations are always reported. Invalid rows remain in the script and will fail the
    database load, unless `skip_invalid` is set to exclude them and their child rows.
    """
    violations_df = union_with_label(
        {spec.name: column_violations(tables[spec.name], spec) for spec in specs}
    )
    if skip_invalid:
        tables = filter_valid_rows(tables, specs)
    reports = {**delivery.reports, "violations": violations_df}
    SqlScript(violations_df.sparkSession, output).write(
        title, specs, tables, style, reports
    )
    return ScriptExportResult(delivery, specs, tables)


def export_files(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Overwrite the table set at `output` with `tables` and read them back from the files."""
    target = TableSet(spark, output)
    target.replace(tables, file_format)
    return target.read_all()


def export_csv(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output: str,
    exports: int = 1,
    cheap: Container[str] = (),
) -> dict[str, DataFrame]:
    """Export `tables` as CSV `exports` times, materializing them as needed to avoid recomputation.

    Tables named in `cheap` are already simple scans, so they are not worth materializing.
    """
    if exports < 1:
        raise ValueError(f"exports must be at least 1, not {exports}")
    # Materializing makes columns nullable, which the CSV export rejects for single-column tables.
    to_materialize = {
        name: df
        for name, df in tables.items()
        if name not in cheap and len(df.columns) > 1
    }
    with scratch_scope():
        materialized = materialize_all(to_materialize) if exports > 1 else {}
        for _ in range(exports):
            exported_tables = export_files(
                spark, {**tables, **materialized}, output, "csv"
            )
    return exported_tables


def count_table_rows(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return row counts as (table_name, `count_col`) for all tables, including empty ones."""
    return union_with_label(
        {name: df.agg(count("*").alias(count_col)) for name, df in tables.items()}
    )
