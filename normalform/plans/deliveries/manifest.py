"""Manifest of exported CSV table locations, for consumers that do not read the commit log."""

from pyspark.sql import DataFrame, SparkSession

from normalform.execution import resolve_output_path, run_concurrently
from normalform.functions.constants import create_literal_table
from normalform.operators.columns import union_with_label
from normalform.plans.clinical.jobs import clinical_normalize
from normalform.plans.exports import count_table_rows
from normalform.plans.retail.jobs import retail_normalize
from normalform.plans.titles.jobs import titles_normalize
from normalform.sinks.table_set import TableSet

_EXPORTS = {
    "titles": titles_normalize,
    "retail": retail_normalize,
    "clinical": clinical_normalize,
}


def list_exported_tables(spark: SparkSession, output: str) -> DataFrame:
    """List each committed table in `output` with its folder, superseded folders and row count."""
    manifests = {}
    for dataset in _EXPORTS:
        table_set = TableSet(spark, f"{output}/{dataset}")
        rows = [
            (
                name,
                f"{dataset}/{folder}",
                [f"{dataset}/{old_folder}" for old_folder in superseded],
            )
            for name, ([folder], superseded) in table_set.listing().items()
        ]
        if rows:
            schema = (
                "table_name string, folder string, superseded_folders array<string>"
            )
            folders_df = create_literal_table(spark, rows, schema)
            manifests[dataset] = folders_df.join(
                count_table_rows(table_set.read_all()), "table_name"
            )
    if not manifests:
        raise FileNotFoundError(f"{output} holds no finished export")
    return union_with_label(manifests, "dataset")


def export_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None, exports: int = 2
) -> DataFrame:
    """Export all normalized tables `exports` times and return their current locations."""
    output = resolve_output_path(spark, output, "export")

    def export_dataset(dataset: str) -> None:
        _EXPORTS[dataset](spark, data_dir, f"{output}/{dataset}", exports)

    if exports > 0:
        run_concurrently(export_dataset, _EXPORTS)
    return list_exported_tables(spark, output)
