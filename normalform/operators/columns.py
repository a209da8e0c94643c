"""Select and rename columns, and union DataFrames.

Source file headers may contain dots or differ only in case, which makes them ambiguous to Spark's
name resolution. These operators reference columns by position, so names are matched exactly.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from normalform.functions.names import UNNAMED, sql_safe_name


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to _0, _1 and so on."""
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError if any of the given columns is missing, without triggering a Spark job."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def select_required(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising if any is missing."""
    require_columns(df, names)
    positional_names = [f"_{df.columns.index(name)}" for name in names]
    return rename_by_position(df).selectExpr(*positional_names).toDF(*names)


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, ignoring any that are missing."""
    return select_required(df, [name for name in names if name in df.columns])


def drop_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that are missing."""
    to_drop = set(names)
    return select_required(df, [name for name in df.columns if name not in to_drop])


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop the columns generated from blank headers, regardless of their contents."""
    return drop_existing(df, [name for name in df.columns if UNNAMED in name])


def columns_of_type(df: DataFrame, *data_types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in data_types]


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex `pattern`, in schema order."""
    return [name for name in df.columns if re.search(pattern, name)]


def split_by_pattern(
    df: DataFrame, pattern: str, shared_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` vertically into (non-matching columns, `shared_columns` plus matching columns)."""
    matching = columns_matching(df, pattern)
    return drop_existing(df, matching), select_required(
        df, [*shared_columns, *matching]
    )


def sanitize_names(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Make all column names except `keep` SQL-safe, raising on empty or duplicate results."""
    names = [name if name in keep else sql_safe_name(name) for name in df.columns]
    name_counts = Counter(names)
    if invalid := [
        old for old, new in zip(df.columns, names) if not new or name_counts[new] > 1
    ]:
        raise ValueError(f"columns whose SQL names are empty or collide: {invalid}")
    return df.toDF(*names)


def map_columns(
    df: DataFrame, transform: Callable[[Column, StructField], Column]
) -> DataFrame:
    """Apply `transform` to every column in a single projection."""
    exprs = [
        transform(col(f"_{position}"), field)
        for position, field in enumerate(df.schema)
    ]
    return rename_by_position(df).select(*exprs).toDF(*df.columns)


def key_as_text(key: Sequence[str], width: int) -> list[Column]:
    """Cast a key to string columns key_1 to key_`width`, null-padded for multi-table reports."""
    parts = [*map(col, key), *[lit(None)] * (width - len(key))]
    return [
        part.cast("string").alias(f"key_{i}") for i, part in enumerate(parts, start=1)
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union tables with the same columns, prepending a `label` column with the table name."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )
