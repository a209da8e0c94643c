"""Fuzzy matching of catalog values to find likely spelling variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    least,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from normalform.execution import materialize, spread
from normalform.functions.text import fold_spelling
from normalform.operators.joins import lookup

# For longer values, possible edit positions are first narrowed down to candidate spans.
_SHORT_LENGTH = 64


def find_spelling_variants(
    counts_df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find values that differ from another value only in case, accents or whitespace.

    `counts_df` has one row per value, with its `occurrences`. The result adds `group_size` and
    `canonical_name`, the group's most frequent spelling, with ties broken by sort order.
    """
    normalized_df = materialize(
        counts_df.withColumn("_folded", fold_spelling(col(column)))
    )
    group_keys = [*within, "_folded"]
    groups_df = normalized_df.groupBy(*group_keys).agg(
        count("*").alias("group_size"),
        min_by(column, struct(-col("occurrences"), column)).alias("canonical_name"),
    )
    return lookup(
        normalized_df, groups_df.where(col("group_size") > 1), group_keys
    ).drop("_folded")


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Find all row pairs, as structs `a` and `b`, with distinct `column` values at edit distance 1.

    Two values are one insertion, deletion or substitution apart if and only if they share a pattern
    'prefix?suffix'. Values are self-joined on their pattern hashes, so only actual matches are
    paired, and the alphabet size bounds how many values can share a pattern.
    """
    indexed_df = df.select(
        monotonically_increasing_id().alias("id"), struct("*").alias("row")
    )
    indexed_df = materialize(indexed_df)
    length = F.length("text")
    # The wildcard either replaces a character or is inserted between two.
    texts_df = spread(
        indexed_df.select("id", col("row")[column].alias("text"))
    ).withColumn("width", explode(array_remove(array(length, length + 1), 0)))
    is_short = col("width") <= _SHORT_LENGTH
    full_spans_df = texts_df.where(is_short).withColumns(
        {"start": lit(0), "stop": col("width")}
    )
    spans_df = full_spans_df.unionByName(
        _find_candidate_spans(texts_df.where(~is_short))
    )

    edit_position = col("place")
    patterns_df = spans_df.withColumn(
        "place", explode(sequence("start", col("stop") - 1))
    ).select(
        "id", _hash_outside_span(edit_position, edit_position + 1).alias("pattern")
    )
    # The planner underestimates the exploded size, so force a sort-merge join to avoid a broadcast.
    left = patterns_df.toDF("id_1", "pattern")
    right = patterns_df.toDF("id_2", "pattern")
    matches_df = left.hint("merge").join(right, "pattern")
    candidates_df = (
        matches_df.where(col("id_1") < col("id_2")).select("id_1", "id_2").distinct()
    )

    pairs_df = candidates_df.join(indexed_df.toDF("id_1", "x"), "id_1").join(
        indexed_df.toDF("id_2", "y"), "id_2"
    )
    x, y = col("x"), col("y")
    in_order = x[column] < y[column]
    return pairs_df.where(levenshtein(x[column], y[column], threshold=1) == 1).select(
        when(in_order, x).otherwise(y).alias("a"),
        when(in_order, y).otherwise(x).alias("b"),
    )


def _find_candidate_spans(texts_df: DataFrame) -> DataFrame:
    """Split long values into spans and keep those whose prefix and suffix match another value's.

    With spans of length sqrt(n), a value of n characters costs O(n^1.5) instead of O(n^2).
    """
    width, start = col("width"), col("start")
    span_length = ceil(sqrt(width)).cast("int")
    spans_df = (
        texts_df.withColumn("start", explode(sequence(lit(0), width - 1, span_length)))
        .withColumn("stop", least(start + span_length, width))
        .withColumn("outside", _hash_outside_span(start, col("stop")))
        .drop("text")
    )
    shared_hashes_df = (
        spans_df.groupBy("outside").count().where(col("count") > 1).select("outside")
    )
    candidates_df = lookup(spans_df, shared_hashes_df, ["outside"], "left_semi").drop(
        "outside"
    )
    return texts_df.join(candidates_df, ["id", "width"])


def _hash_outside_span(start: Column, stop: Column) -> Column:
    """Hash `text` as a pattern of `width` characters with wildcards from `start` to `stop`."""
    return xxhash64(
        "width", start, F.left("text", start), F.right("text", col("width") - stop)
    )
