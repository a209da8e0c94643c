"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from normalform.execution import materialize
from normalform.operators.ordering import SortedGroups
from normalform.operators.partitioning import KeyLayout


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | KeyLayout,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a derived `lookup_df` of unknown size, such as a per-key aggregate.

    The lookup table is materialized first, for two reasons. Spark then knows its size and
    broadcasts it only if it is small, which avoids shuffling `df`. If it is large, both sides are
    plain shuffles, the only plan shape that AQE's skew join optimization handles; AQE skips a join
    directly on top of an aggregation by the same key. By default it also skips a join followed by
    such an aggregation, so aggregate `df` before the lookup rather than after it.

    If the lookup table grows with `df`, pass the `KeyLayout` of `df` as `on`. `df` is then
    shuffled once and never sorted, regardless of its size.
    """
    materialized_df = materialize(lookup_df)
    if isinstance(on, KeyLayout):
        return on.join(df, materialized_df, how)
    return df.join(materialized_df, list(on), how)


def with_membership(df: DataFrame, keys_df: DataFrame, output_col: str) -> DataFrame:
    """Flag in `output_col` the rows that match `keys_df`, a materialized table of distinct keys."""
    flagged_df = df.join(
        keys_df.withColumn(output_col, lit(True)), keys_df.columns, "left"
    )
    return flagged_df.select(*df.columns, col(output_col).isNotNull().alias(output_col))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, as the struct `match`.

    Ties on time are resolved by the highest `tiebreak_col`. Null keys and times never match.
    Both sides are unioned into one sorted timeline, which avoids generating candidate pairs.
    """
    filtered_right = lookup(
        right, left.select(*on).dropna().distinct(), on, "left_semi"
    )
    right_struct = struct(*(name for name in right.columns if name not in on))
    payload = when(col(time_col).isNotNull(), right_struct).alias("_offer")
    right_events = filtered_right.select(
        *on, time_col, tiebreak_col, payload, lit(False).alias("_asks")
    )
    timeline = left.withColumn("_asks", lit(True)).unionByName(
        right_events, allowMissingColumns=True
    )
    # Null times sort before every matchable row, and right rows precede left rows at the same time.
    sorted_groups = SortedGroups.of(timeline, on, [time_col, "_asks", tiebreak_col])
    matched_df = sorted_groups.with_previous("match", col("_offer")).rows
    return matched_df.where("_asks").select(*left.columns, "match")
