"""Normalize repeated or delimited text into catalog (lookup) tables and bridge tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from normalform.execution import materialize
from normalform.functions.text import LIST_SEPARATOR, split_list, strip
from normalform.operators.ordering import number_rows


def explode_items(
    df: DataFrame,
    column: str,
    keep: Sequence[str] = (),
    item: str = "name",
    separator: str = LIST_SEPARATOR,
) -> DataFrame:
    """Explode a delimited column into one row per trimmed `item`, with the `keep` columns.

    Empty and duplicate items are preserved.
    """
    exploded = df.select(*keep, explode(split_list(col(column), separator)).alias(item))
    return exploded.withColumn(item, strip(col(item)))


def build_catalog(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return (id, value) for each distinct non-null value, numbered from 1 in code point order.

    The catalog is materialized, so a join to it behaves like `joins.lookup`.
    """
    return number_rows(_distinct_values(df, column), [column], id_column)


def build_bridge(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace each value in `items` with its catalog id, without deduplicating."""
    _, value_column = catalog.columns
    return items.join(catalog, value_column).drop(value_column)


def build_new_catalog_entries(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (id, value) entries for the values in `df` that are missing from `catalog`.

    Ids are assigned in code point order, starting after the current maximum; gaps are not reused.
    As long as the values are small enough to broadcast, the catalog is scanned but not shuffled.
    """
    id_column, value_column = catalog.columns
    max_id = catalog.agg(F.max(id_column)).first()[0]
    values = materialize(_distinct_values(df, value_column))
    existing_values = (
        catalog.join(values, value_column, "left_semi").select(value_column).distinct()
    )
    new_values = values.join(existing_values, value_column, "left_anti")
    return number_rows(new_values, [value_column], id_column, first=(max_id or 0) + 1)


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(col(column).isNotNull()).distinct()
