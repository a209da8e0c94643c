"""Approximate statistics from mergeable sketches, using one scan and fixed-size state per task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from normalform.functions.constants import typed_literal
from normalform.operators.reshape import unpivot

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14

# Each task emits a sketch to be merged, so cap the number of tasks that scan a large table.
MAX_TASKS = 8192


def key_hash(*columns: Column | str) -> Column:
    """Hash the key columns into one bigint for counting, or return null if any of them is null."""
    all_non_null = reduce(and_, map(isnotnull, columns))
    return when(all_non_null, xxhash64(*columns))


def estimate_distinct(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return (name, estimate): the approximate non-null distinct count of each `key_hash`."""
    return _aggregate_by_name(
        df,
        {
            name: [
                hll_sketch_estimate(hll_sketch_agg(key, SKETCH_BITS)).alias("estimate")
            ]
            for name, key in keys.items()
        },
    )


def key_sketches(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return (name, rows, sketch): the exact row count and a theta sketch of each `key_hash`."""
    return _aggregate_by_name(
        df,
        {
            name: [
                count("*").alias("rows"),
                theta_sketch_agg(key, SKETCH_BITS).alias("sketch"),
            ]
            for name, key in keys.items()
        },
    )


def estimate_overlap(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Estimate key overlap per name from the `key_sketches` of keyed tables and incoming rows."""
    joined_df = stored.toDF("name", "stored_keys", "stored").join(
        incoming.select("name", col("sketch").alias("incoming")), "name"
    )
    incoming_estimate = theta_sketch_estimate("incoming")
    overlap_estimate = theta_sketch_estimate(theta_intersection("stored", "incoming"))
    return joined_df.select(
        "name",
        "stored_keys",
        incoming_estimate.alias("incoming_estimate"),
        least(overlap_estimate, incoming_estimate, "stored_keys").alias(
            "shared_estimate"
        ),
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return (name, percent_point, value_count, estimate) for each of `columns` that has values."""
    fractions = typed_literal([p / 100 for p in percentiles], "array<double>")
    estimates = percentile_approx("value", fractions, round(1 / rank_error))
    quantiles_df = (
        unpivot(df.select(*columns).coalesce(MAX_TASKS), [], "name", "value")
        .dropna()
        .groupBy("name")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "name", "value_count", posexplode("estimates").alias("index", "estimate")
        )
    )
    percentile = typed_literal(list(percentiles), "array<int>")[col("index")]
    return quantiles_df.select(
        "name", percentile.alias("percent_point"), "value_count", "estimate"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return (name, key_value, estimated_rows, table_rows) for the heavy hitters in `columns`.

    Every non-null value in at least `min_fraction` of the rows is reported, and none in less than
    half that fraction. The frequent-items sketch's error is at most 3.5 * rows / counters, which is
    kept below an eighth of `min_fraction`, and the cutoff lies halfway between the two bounds.
    """
    top_k = lit(round(2 / min_fraction))
    num_counters = lit(round(28 / min_fraction))
    aggregates = {
        name: [
            call_function("approx_top_k", col(name), top_k, num_counters)
            .cast("array<struct<key_value:string,estimated_rows:bigint>>")
            .alias("top"),
            count("*").alias("table_rows"),
        ]
        for name in columns
    }
    candidates_df = _aggregate_by_name(df, aggregates).select(
        "name", inline("top"), "table_rows"
    )
    is_hot = col("estimated_rows") >= col("table_rows") * (0.75 * min_fraction)
    return candidates_df.where(col("key_value").isNotNull() & is_hot)


def _aggregate_by_name(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per name."""
    structs = [
        struct(lit(name).alias("name"), *exprs) for name, exprs in aggregates.items()
    ]
    return (
        df.coalesce(MAX_TASKS)
        .agg(array(*structs).alias("rows"))
        .select(inline_outer("rows"))
    )
