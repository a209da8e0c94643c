"""Exact quantiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from normalform.operators.joins import lookup
from normalform.operators.ordering import SortedGroups


def summarize(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute count, min, max, mean and the named `quantiles` of each group's non-null values.

    Quantiles are exact and linearly interpolated. Spark's built-in exact percentile holds a
    group's distinct values in one task; here they are counted, sorted across tasks and ranked.
    """
    value = col(column)
    frequency = col("_copies")
    start_rank = col("_below")
    non_null_df = df.where(value.isNotNull())
    histogram_df = non_null_df.groupBy(*keys, column).agg(count("*").alias("_copies"))
    sorted_groups = SortedGroups.of(histogram_df, keys, [column])
    group_key = struct(*keys).alias("_group")
    totals_df = sorted_groups.rows.groupBy(group_key).agg(
        F.sum(frequency).alias("count")
    )
    ranked_df = sorted_groups.with_sum_before("_below", frequency).rows
    ranked_df = lookup(ranked_df.select("*", group_key), totals_df, ["_group"])

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            when((start_rank <= rank) & (rank < start_rank + frequency), value)
        )

    def compute_quantile(fraction: float) -> Column:
        rank = (col("count") - 1) * fraction
        low = get_value_at_rank(floor(rank))
        high = get_value_at_rank(ceil(rank))
        weight = rank - floor(rank)
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked_df.groupBy(*keys, "count").agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (F.sum(value * frequency) / col("count")).alias("mean"),
        *(
            compute_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )
