"""Exact table and column statistics. Each takes one scan, regardless of the number of columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    try_divide,
    when,
    zeroifnull,
)

from normalform.functions.constants import create_literal_table
from normalform.functions.names import column
from normalform.functions.numbers import sum_or_zero
from normalform.functions.text import is_present, split_list, strip
from normalform.operators.cleaning import replace_nans_with_null
from normalform.operators.columns import columns_of_type
from normalform.operators.reshape import explode_cells


def summarize_table(
    df: DataFrame, text_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a one-row summary for reconciling a table against another copy or run."""
    if text_columns is None:
        text_columns = columns_of_type(df, "string")
    double_columns = columns_of_type(df, "double")
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        _sum_columns((column(name).isNull().cast("int") for name in df.columns)).alias(
            "null_cells"
        ),
        _sum_columns(length(column(name)) for name in text_columns).alias("text_chars"),
        _sum_columns(column(name) for name in double_columns)
        .cast("double")
        .alias("double_total"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null/NaN, distinct and top-value counts and the max text length per column."""
    cells_df = explode_cells(replace_nans_with_null(df))
    frequency = col("count")
    is_null = reduce(
        and_, (column(data_type).isNull() for data_type in cells_df.columns[1:])
    )
    text = col("string") if "string" in cells_df.columns else lit(None).cast("string")
    stats_df = (
        cells_df.groupBy(*map(column, cells_df.columns))
        .count()
        .groupBy("position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, frequency)).alias("top_count"),
            F.max(length(text)).alias("max_length"),
        )
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    return _complete_column_stats(stats_df, df.columns).fillna(0, count_columns)


def profile_lists(df: DataFrame) -> DataFrame:
    """Profile each text column as a delimited list, to size its catalog and bridge tables."""
    text_columns = columns_of_type(df, "string")
    cells_df = df.select(
        posexplode(array(*map(column, text_columns))).alias("position", "cell")
    )
    cell_counts_df = (
        cells_df.where(is_present(col("cell"))).groupBy("position", "cell").count()
    )
    items_df = (
        cell_counts_df.withColumn("pieces", split_list(col("cell")))
        .withColumn("size", size("pieces"))
        .select(
            "position",
            "count",
            "size",
            posexplode_outer("pieces").alias("offset", "piece"),
        )
    )
    # Count each cell on its first item, so cell and item statistics share one pass.
    frequency = col("count")
    is_first = col("offset") == 0
    item_stats_df = items_df.groupBy("position", strip(col("piece"))).agg(
        F.sum(when(is_first, frequency)).alias("filled_cells"),
        count_if(is_first).alias("distinct_cells"),
        F.sum(when(is_first & (col("size") > 1), frequency)).alias("list_cells"),
        F.sum(frequency).alias("item_count"),
        F.max("size").alias("max_items"),
    )
    sum_columns = ["filled_cells", "distinct_cells", "list_cells", "item_count"]
    stats_df = item_stats_df.groupBy("position").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        count("*").alias("distinct_items"),
        F.max("max_items").alias("max_items"),
    )
    return _complete_column_stats(stats_df, text_columns).fillna(0)


def measure_redundancy(
    df: DataFrame, key: str, attributes: Sequence[str], order_by: str
) -> DataFrame:
    """Summarize the text size of `attributes` before and after keeping each key's first row."""
    char_count = sum(zeroifnull(length(name)).cast("long") for name in attributes)
    key_stats_df = df.groupBy(key).agg(
        count("*").alias("rows"),
        F.sum(char_count).alias("chars"),
        min_by(char_count, order_by).alias("kept_chars"),
    )
    totals_df = key_stats_df.agg(
        sum_or_zero("rows").alias("flat_rows"),
        sum_or_zero("chars").alias("flat_chars"),
        count("*").alias("entity_rows"),
        sum_or_zero("kept_chars").alias("entity_chars"),
    )
    return totals_df.withColumn(
        "saved_share", 1 - try_divide("entity_chars", "flat_chars")
    )


def _sum_columns(values: Iterable[Column]) -> Column:
    return sum(map(sum_or_zero, values), lit(0).cast("long"))


def _complete_column_stats(
    stats_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Replace positions in `stats_df` with column names, and add rows for missing columns."""
    schema = "position int, column_name string"
    columns_df = create_literal_table(
        stats_df.sparkSession, enumerate(column_names), schema
    )
    return columns_df.join(stats_df, "position", "left").drop("position")
