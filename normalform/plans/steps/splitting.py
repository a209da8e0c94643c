"""Steps that explode multivalued columns and unpivot repeating columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from normalform.functions import text
from normalform.operators import catalogs
from normalform.operators.cleaning import replace_nans_with_null
from normalform.operators.columns import map_columns
from normalform.operators.ordering import number_rows
from normalform.plans.clinical import model as clinical
from normalform.plans.titles import model as titles
from normalform.sources.tables import ROW_NO, read_table


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose cast_list is neither null nor 'N/A'."""
    cast_lists = read_table(spark, data_dir, "title_rows").select(
        ROW_NO, "show_id", "cast_list"
    )
    return cast_lists.where(text.is_present(col("cast_list")))


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column of the title rows to string, as required for splitting."""
    flat_df = read_table(spark, data_dir, "title_rows")
    return map_columns(flat_df, lambda column, _: column.cast("string"))


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cast_list into untrimmed tokens with their zero-based positions."""
    tokens = posexplode(text.split_list(col("cast_list"))).alias("piece_no", "piece")
    return read_table(spark, data_dir, "title_rows").select(ROW_NO, tokens)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cast_list token with its trimmed value in `item`."""
    return split_list(spark, data_dir).withColumn("item", text.strip(col("piece")))


def explode_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cast_list into first normal form, with one row per show and name occurrence."""
    flat_df = read_table(spark, data_dir, "title_rows")
    return catalogs.explode_items(flat_df, "cast_list", ["show_id"])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cast names, before IDs are assigned."""
    return explode_multivalued(spark, data_dir).select("name").distinct()


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored actors by name in code point order, breaking ties by ID."""
    actors = read_table(spark, data_dir, "stored_actors")
    return number_rows(actors, ["actor_name", "actor_id"], "name_rank")


def dense_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate IDs to the stored details, ordered by their composite key."""
    details = read_table(spark, data_dir, "stored_details")
    return number_rows(details, ["invoice_no", "stock_code"], "detail_id")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog (lookup table) of the distinct descriptions on invoice lines."""
    lines = read_table(spark, data_dir, "retail_rows")
    return catalogs.build_catalog(lines, "description", "description_id")


def build_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table linking each stock code to the catalog IDs of its descriptions."""
    pairs = read_table(spark, data_dir, "retail_rows").select(
        "stock_code", "description"
    )
    return catalogs.build_bridge(pairs.distinct(), build_catalog(spark, data_dir))


def catalog_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each director occurrence to the catalog to look up its ID."""
    flat_df = read_table(spark, data_dir, "title_rows")
    directors = catalogs.explode_items(flat_df, titles.DIRECTORS.column, ["show_id"])
    return directors.join(titles.catalog(flat_df, titles.DIRECTORS), "name")


def unpivot_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the measurements without imputation, so missing readings stay null."""
    return clinical.measurements(
        replace_nans_with_null(read_table(spark, data_dir, "icu_rows"))
    )


def limit_measurements(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Preview the first `limit` measurements without imputation."""
    return clinical.get_first_measurements(
        replace_nans_with_null(read_table(spark, data_dir, "icu_rows")), limit
    )
