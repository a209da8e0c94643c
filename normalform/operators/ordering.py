"""Row numbers and running aggregates that avoid moving a whole table or group to one task.

A regular window function processes each group in a single task. Here the rows are sorted into range
partitions, called blocks, which stay balanced regardless of group size. Each block is processed
independently, and only one summary per block crosses block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from normalform.execution import materialize
from normalform.functions.constants import typed_literal

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend a bigint `output_col` of consecutive row numbers starting at `first`."""
    sorted_df = _sort_into_blocks(df, order_by)
    block_sizes = dict(
        sorted_df.groupBy("_block").count().collect()
    )  # one row per partition
    ordered_sizes = [
        block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))
    ]
    block_offsets = typed_literal(
        list(accumulate(ordered_sizes, initial=first)), "array<bigint>"
    )
    return sorted_df.select(
        (block_offsets[col("_block")] + col("_place")).alias(output_col), *df.columns
    )


@dataclass(frozen=True)
class SortedGroups:
    """Rows sorted within their groups, with methods for adding running aggregates."""

    _rows: DataFrame
    _keys: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SortedGroups":
        return cls(_sort_into_blocks(df, [*keys, *order_by]), keys)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_block", "_place")

    def with_previous(self, output_col: str, value: Column) -> "SortedGroups":
        """Add the last non-null `value` among the preceding rows of the group."""
        df = self._look_back(
            value,
            per_block=max_by(value, when(value.isNotNull(), col("_place"))),
            running=lambda values: last(values, ignorenulls=True),
        )
        return self._with(df, output_col, coalesce("_in_block", "_carried"))

    def with_sum_before(self, output_col: str, value: Column) -> "SortedGroups":
        """Add the sum of `value` over the preceding rows of the group, or 0 for its first row."""
        df = self._look_back(value, per_block=F.sum(value), running=F.sum)
        return self._with(
            df, output_col, zeroifnull("_in_block") + zeroifnull("_carried")
        )

    def _look_back(
        self, value: Column, per_block: Column, running: Callable[[Column], Column]
    ) -> DataFrame:
        """Aggregate a group's preceding rows into `_in_block` and, for prior blocks, `_carried`."""
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        group_key = struct(*self._keys)

        # Only the first group in a block can have started in another block, so each broadcast
        # holds at most one row per block.
        first_groups_df = self._rows.where(col("_place") == 0).select(
            group_key.alias("_group")
        )
        block_window = preceding.partitionBy("_group").orderBy("_block")
        carryover_df = (
            self._rows.join(
                broadcast(first_groups_df), group_key == col("_group"), "left_semi"
            )
            .groupBy("_block", group_key.alias("_group"))
            .agg(per_block.alias("_carried"))
            .withColumn("_carried", running(col("_carried")).over(block_window))
            .where(col("_carried").isNotNull())
        )

        row_window = preceding.partitionBy("_block", *self._keys).orderBy("_place")
        return (
            self._rows.withColumn("_in_block", running(value).over(row_window))
            .withColumn("_group", group_key)
            .join(broadcast(carryover_df), ["_block", "_group"], "left")
        )

    def _with(self, df: DataFrame, output_col: str, value: Column) -> "SortedGroups":
        return replace(
            self, _rows=df.select(*self._rows.columns, value.alias(output_col))
        )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `rank_col`.

    Spark applies the limit within each task before the shuffle, so skewed groups stay small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= limit)


def _sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `_block` and row offset `_place`.

    Range bounds are sampled and differ between runs, so the result is materialized.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns({"_block": spark_partition_id(), "_place": row_offset})
    )
