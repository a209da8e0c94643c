"""Titles normalization jobs, both end-to-end and for individual tables."""

from pyspark.sql import DataFrame, SparkSession

from normalform.execution import materialize_all, resolve_output_path
from normalform.operators.columns import union_with_label
from normalform.operators.profiling import summarize_table
from normalform.plans.exports import ScriptExportResult, export_csv, export_script
from normalform.plans.titles import model
from normalform.sources.csv_files import CsvFiles
from normalform.sources.csv_input import open_dataset
from normalform.sources.csv_layouts import RECORD_ORDER, read_delivery
from normalform.sources.tables import read_table


def write_script(
    files: CsvFiles, output: str, skip_invalid: bool = False
) -> ScriptExportResult:
    """Normalize the valid records in the titles files and write a SQL load script."""
    delivery = read_delivery(files, model.LAYOUT)
    tables = model.normalize(delivery.good, RECORD_ORDER)
    bridges = {
        list_col.bridge: tables[list_col.bridge].distinct() for list_col in model.LISTS
    }
    tables |= materialize_all({model.SHOWS.name: tables[model.SHOWS.name], **bridges})
    return export_script(
        delivery,
        model.SPECS,
        tables,
        output,
        title="Normalized titles",
        skip_invalid=skip_invalid,
    )


def titles_csv_to_sql(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert titles CSV files to a nine-table load script and return its INSERT statements."""
    files = open_dataset(spark, source, model.LAYOUT.dataset)
    return write_script(
        files, resolve_output_path(spark, output, "titles-script")
    ).statements()


def titles_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None, exports: int = 1
) -> DataFrame:
    """Export title_rows as nine CSV tables and return statistics for the written files."""
    tables = model.normalize(read_table(spark, data_dir, "title_rows"))
    output = resolve_output_path(spark, output, "titles-csv")
    written = export_csv(
        spark, tables, output, exports, cheap=[c.catalog for c in model.LISTS]
    )
    stats = union_with_label(
        {name: summarize_table(df) for name, df in written.items()}
    )
    return stats.select("table_name", "row_count", "null_cells", "text_chars")


def titles_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per show, without the list columns."""
    return model.shows(read_table(spark, data_dir, "title_rows"))


def titles_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the four catalogs, each with consecutive IDs in name order."""
    tables = model.normalize(read_table(spark, data_dir, "title_rows"))
    catalogs = {
        c.catalog: tables[c.catalog].toDF("item_id", "item_name") for c in model.LISTS
    }
    return union_with_label(catalogs, "catalog_name")


def titles_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the four bridge tables, with one row per list item occurrence."""
    tables = model.normalize(read_table(spark, data_dir, "title_rows"))
    bridges = {
        c.catalog: tables[c.bridge].toDF("show_id", "item_id") for c in model.LISTS
    }
    return union_with_label(bridges, "catalog_name")


def titles_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actor catalog."""
    return model.catalog(read_table(spark, data_dir, "title_rows"), model.ACTORS)


def titles_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the director catalog."""
    return model.catalog(read_table(spark, data_dir, "title_rows"), model.DIRECTORS)


def titles_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country catalog."""
    return model.catalog(read_table(spark, data_dir, "title_rows"), model.COUNTRIES)


def titles_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre catalog."""
    return model.catalog(read_table(spark, data_dir, "title_rows"), model.GENRES)


def titles_shows_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the show-to-actor bridge table."""
    return _build_bridge(read_table(spark, data_dir, "title_rows"), model.ACTORS)


def titles_shows_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the show-to-director bridge table."""
    return _build_bridge(read_table(spark, data_dir, "title_rows"), model.DIRECTORS)


def titles_shows_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the show-to-country bridge table."""
    return _build_bridge(read_table(spark, data_dir, "title_rows"), model.COUNTRIES)


def titles_shows_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the show-to-genre bridge table."""
    return _build_bridge(read_table(spark, data_dir, "title_rows"), model.GENRES)


def _build_bridge(titles: DataFrame, list_col: model.ListColumn) -> DataFrame:
    return model.bridge(titles, list_col, model.catalog(titles, list_col))
