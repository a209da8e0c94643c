"""Resolve a job's input path to CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from normalform.functions.constants import create_literal_table
from normalform.sources.csv_files import CsvFiles, from_contents
from normalform.sources.csv_on_disk import from_path, list_files
from normalform.sources.tables import STREAM_SCHEMAS, read_table, table_path
from normalform.storage import Location

DATASETS = ("titles", "retail", "clinical")


def open_dataset(spark: SparkSession, source: str, dataset: str) -> CsvFiles:
    """Open the files of `dataset` at `source`, raising an error if the path does not exist.

    `source` can be a data directory containing the raw_files table, a directory with one CSV
    subdirectory per dataset, or a CSV file, directory or glob pattern. If only other datasets have
    subdirectories, the result is empty.
    """
    resolved = _resolve_dataset_source(spark, source, dataset)
    return (
        from_path(spark, resolved, dataset)
        if isinstance(resolved, str)
        else from_contents(resolved)
    )


def fingerprint(spark: SparkSession, source: str, dataset: str) -> str:
    """Return a fingerprint that changes when a file of `dataset` is added, removed or modified."""
    resolved = _resolve_dataset_source(spark, source, dataset)
    files = list_files(spark, resolved) if isinstance(resolved, str) else resolved
    file_count, hash_sum = files.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(28,0)"))
    ).first()
    return f"{file_count}:{hash_sum or 0}"


def has_dataset_labels(spark: SparkSession, source: str) -> bool:
    """Check whether `source` assigns files to datasets through raw_files or subdirectories."""
    paths = [
        table_path(source, "raw_files"),
        *(f"{source}/{name}" for name in DATASETS),
    ]
    return any(Location(spark, path).exists() for path in paths)


def _resolve_dataset_source(
    spark: SparkSession, source: str, dataset: str
) -> DataFrame | str:
    """Return the dataset's rows in raw_files, or the path to its files."""
    if Location(spark, table_path(source, "raw_files")).exists():
        return read_table(spark, source, "raw_files").where(col("dataset") == dataset)
    if (dataset_dir := Location(spark, source) / dataset).exists():
        return dataset_dir.path
    if has_dataset_labels(spark, source):
        return create_literal_table(spark, [], STREAM_SCHEMAS["raw_files"])
    return source
