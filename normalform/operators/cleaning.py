"""Fill missing values. Both null and NaN are treated as missing."""

from collections.abc import Iterable, Mapping
from math import nan

from pyspark.sql import DataFrame

from normalform.functions.names import backticked, column
from normalform.functions.text import NOT_AVAILABLE
from normalform.operators.columns import columns_of_type


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = columns_of_type(df, "double", "float")
    return (
        df.replace(nan, None, subset=list(map(backticked, float_columns)))
        if float_columns
        else df
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, int | float | str]
) -> DataFrame:
    """Fill missing values with per-column `defaults`, skipping columns not in `df`."""
    fill_values = {
        backticked(name): value
        for name, value in defaults.items()
        if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def fill_text(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fill nulls in the given string columns with `NOT_AVAILABLE`, skipping columns not in `df`."""
    return fill_defaults(df, dict.fromkeys(names, NOT_AVAILABLE))


def fill_integer(df: DataFrame, name: str) -> DataFrame:
    """Fill missing values with 0 and truncate a numeric or numeric-string column to bigint."""
    value = column(name)
    if name in columns_of_type(df, "string"):
        value = value.cast("decimal(38,19)")
    return fill_defaults(df, {name: 0}).withColumn(name, value.cast("long"))


def impute_by_type(df: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with `NOT_AVAILABLE`, including keys."""
    return df.fillna(0).fillna(NOT_AVAILABLE)
