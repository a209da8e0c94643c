"""Deterministic deduplication.

`order_by` must be a non-null column that defines a total order on the rows. Null keys form one
group. Every operator uses partial aggregation before the shuffle, so a hot key contributes only one
row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct
from pyspark.sql.types import NumericType

from normalform.operators.key_filter import split_by_keys


def deduplicate_rows(df: DataFrame, order_by: str) -> DataFrame:
    """Deduplicate on all columns except `order_by`, keeping the first row and a `copies` count."""
    value_columns = [name for name in df.columns if name != order_by]
    deduped = df.groupBy(*value_columns).agg(
        F.min(order_by).alias(order_by), count("*").alias("copies")
    )
    return deduped.select(*df.columns, "copies")


def keep_first(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key. Nulls are not filled from later rows."""
    return _keep_one_per_key(df, key, order_by, min_by)


def keep_first_of_many(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, optimized for keys with many identical rows.

    Selecting a whole row requires a sort aggregate. When `order_by` is numeric, a hash aggregate
    can remove duplicates before the sort.
    """
    if isinstance(df.schema[order_by].dataType, NumericType):
        df = deduplicate_rows(df, order_by).drop("copies")
    return keep_first(df, key, order_by)


def keep_first_of_few(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, optimized for wide rows with few duplicate keys.

    For most rows, only the key is shuffled.
    """
    duplicate_keys = (
        df.groupBy(*key).agg(count("*").alias("_rows")).where(col("_rows") > 1)
    )
    possible_duplicates, unique_rows = split_by_keys(df, duplicate_keys.select(*key))
    return unique_rows.union(keep_first(possible_duplicates, key, order_by))


def keep_last(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the last row for each key."""
    return _keep_one_per_key(df, key, order_by, max_by)


def keep_last_distinct(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the distinct row with the latest first occurrence for each key: A, B, A yields B."""
    return keep_last(deduplicate_rows(df, order_by).drop("copies"), key, order_by)


def extract_entity(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    order_by: str,
    deduplicate: Callable[[DataFrame, Sequence[str], str], DataFrame] = keep_first,
) -> DataFrame:
    """Build a table of `key` and `attributes`, using `deduplicate` to select one row per key."""
    return deduplicate(df.select(key, *attributes, order_by), [key], order_by).drop(
        order_by
    )


def _keep_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in key))
    deduped = df.groupBy(*key).agg(agg_func(payload, order_by).alias("_winner"))
    return deduped.select(*key, "_winner.*").select(*df.columns)
