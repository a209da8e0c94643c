"""Inserts and upserts into a table with a primary key. Keys must be unique on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from normalform.execution import materialize


def rows_to_insert(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """What ON CONFLICT DO NOTHING would add: incoming rows whose key is complete and not stored.

    A table without a key has no conflicts and takes every row.
    """
    if not key:
        return source
    valid_df = source.dropna(subset=list(key))
    return valid_df.join(target.select(*key), list(key), "left_anti").select(
        *source.columns
    )


def rows_to_insert_small_batch(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute `rows_to_insert` for a batch that is usually much smaller than the target.

    The target is first semi-joined to the source keys. As long as those are small enough to
    broadcast, the target is scanned but not shuffled.
    """
    batch_df = materialize(source)
    return rows_to_insert(target.join(batch_df, list(key), "left_semi"), batch_df, key)


def insert_ignore(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `target` with the source rows appended, keeping the existing row on a key conflict."""
    return target.unionByName(rows_to_insert(target, source, key))


def find_discarded_values(
    target: DataFrame, source: DataFrame, key: str, column: str
) -> DataFrame:
    """Return the source rows `insert_ignore` drops whose `column` differs from `stored_value`."""
    joined_df = source.join(target.select(key, col(column).alias("stored_value")), key)
    return joined_df.where(~col(column).eqNullSafe(col("stored_value")))


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `target` merged with `source`, keeping the source row on a key conflict.

    `merge_action` marks each row as inserted, updated, unchanged or kept (absent from the source).
    """
    values = struct(*(name for name in target.columns if name not in key))
    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined_df = target.select(*key, values.alias("_old")).join(
        source.select(*key, values.alias("_new")), list(key), "full"
    )
    merged_df = joined_df.select(
        *key, coalesce(new, old).alias("_row"), action.alias("merge_action")
    )
    return merged_df.select(*key, "_row.*", "merge_action")
