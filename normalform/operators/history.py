"""Build the version history (SCD Type 2) of an attribute that changes over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from normalform.execution import materialize
from normalform.operators.joins import lookup
from normalform.operators.ordering import SortedGroups


def build_attribute_history(
    df: DataFrame, key: str, attribute: str, time_column: str, tiebreaker: str
) -> DataFrame:
    """Return one row per key and run of consecutive equal `attribute` values, in time order.

    Each version has `version_no` (starting at 1), `valid_from`, `valid_to` (the next version's
    start, or null for the latest) and `row_count`. A, B, A yields three versions. Rows with a null
    key or attribute are ignored.
    """
    non_null_rows = df.dropna(subset=[key, attribute])
    events = _merge_same_time_rows(
        non_null_rows, key, attribute, time_column, tiebreaker
    )
    starts_version = ~col(attribute).eqNullSafe(col("_previous"))
    sorted_events = (
        SortedGroups.of(events, [key], [time_column, tiebreaker])
        .with_previous("_previous", col(attribute))
        .with_sum_before("_earlier_versions", starts_version.cast("long"))
        .rows
    )

    # A row that starts a version also closes the previous one, which avoids a self-join.
    prior_versions = col("_earlier_versions")
    version_no = prior_versions + starts_version.cast("long")
    current = struct(version_no.alias("no"), lit(False).alias("closes"))
    previous = struct(prior_versions.alias("no"), lit(True).alias("closes"))
    versions = when(
        starts_version & (prior_versions > 0), array(current, previous)
    ).otherwise(array(current))
    closes_version = col("closes")
    return (
        sorted_events.select(key, attribute, time_column, "_rows", inline(versions))
        .groupBy(key, col("no").alias("version_no"))
        .agg(
            F.max(when(~closes_version, col(attribute))).alias(attribute),
            F.min(time_column).alias("valid_from"),
            F.max(when(closes_version, col(time_column))).alias("valid_to"),
            F.sum(when(~closes_version, col("_rows"))).alias("row_count"),
        )
    )


def _merge_same_time_rows(
    df: DataFrame, key: str, attribute: str, time_column: str, tiebreaker: str
) -> DataFrame:
    """Collapse each (key, time) group that has a single `attribute` value to reduce sort input."""
    has_single_value = F.min(attribute) == F.max(attribute)
    aggregated = materialize(
        df.groupBy(key, time_column).agg(
            when(has_single_value, F.min(attribute)).alias(attribute),
            F.min(tiebreaker).alias(tiebreaker),
            count("*").alias("_rows"),
        )
    ).where(col(time_column).isNotNull())
    join_key = struct(key, time_column).alias("_instant")
    conflicting_keys = aggregated.where(col(attribute).isNull()).select(join_key)
    unmerged = df.select(join_key, attribute, tiebreaker, lit(1).alias("_rows"))
    unmerged = materialize(
        lookup(unmerged, conflicting_keys, ["_instant"], "left_semi")
    )
    merged = aggregated.where(col(attribute).isNotNull())
    return merged.union(unmerged.select("_instant.*", attribute, tiebreaker, "_rows"))
