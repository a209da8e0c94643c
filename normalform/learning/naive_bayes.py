"""Multinomial naive Bayes with the model stored as a table, so vocabulary size is unbounded.

Per-label token frequencies are interpolated with global frequencies (Jelinek-Mercer smoothing). A
token then contributes only to labels it co-occurred with, so only those pairs are stored and joined.

A frequent token contributes to nearly every label. Tokens are therefore partitioned by example
before being exploded by label, in a task that outputs only the best label for each example.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    min_by,
    posexplode,
    rint,
    sort_array,
    struct,
)

from normalform.execution import materialize
from normalform.operators.joins import lookup
from normalform.operators.ordering import number_rows
from normalform.operators.partitioning import partition_by

# Smoothing weight of per-label token frequencies, relative to 1 for global frequencies.
_OWN_WEIGHT = 0.3

# Broadcast up to this much of the model, most frequent tokens first. The rest is joined on token.
_BROADCAST_BYTES = 64 << 20
_BYTES_PER_TOKEN = 128
_BYTES_PER_LABEL = 8


def classify(examples: DataFrame, tokens: DataFrame, key: Sequence[str]) -> DataFrame:
    """Train on the `examples` with a non-null `label` and add a `predicted` label to every example.

    `tokens` has one row per token occurrence, with the `key` columns, `label` and `token`. Both
    inputs should be cheap to rescan. An example with no informative tokens gets the most common
    label, or null if there are no labels.
    """
    has_label = col("label").isNotNull()
    count = col("count")
    counts = materialize(tokens.where(has_label).groupBy("token", "label").count())
    labels = number_rows(
        examples.where(has_label)
        .groupBy("label")
        .agg(_fixed_point_log(F.count("*")).alias("prior"))
        .join(
            counts.groupBy("label").agg(F.sum(count).alias("of_label")), "label", "left"
        ),
        ["label"],
        "label_no",
    )
    total_tokens, majority_label = labels.agg(
        F.sum("of_label"), _best_label(col("prior"))
    ).first()

    # Discount each count by one, since a single occurrence is not reliable evidence.
    lift = (count - 1) / col("of_label") / (col("of_token") / lit(total_tokens))
    evidence = _fixed_point_log(1 + _OWN_WEIGHT * lift).cast("int").alias("evidence")
    label_evidence = struct(col("label_no").cast("int").alias("favoured"), evidence)
    model = materialize(
        counts.where(count > 1)
        .join(counts.groupBy("token").agg(F.sum(count).alias("of_token")), "token")
        .join(broadcast(labels), "label")
        .groupBy("token", "of_token")
        .agg(sort_array(collect_list(label_evidence)).alias("pairs"))
        .select("token", "of_token", "pairs.favoured", "pairs.evidence")
    )
    predictions = (
        _sum_evidence(tokens.select(*key, "token"), model, key, examples.count())
        .join(broadcast(labels), "label_no")
        .groupBy(*key)
        .agg(_best_label(col("prior") + col("evidence")).alias("predicted"))
    )
    predicted = coalesce("predicted", lit(majority_label))
    return examples.join(predictions, list(key), "left").withColumn(
        "predicted", predicted
    )


def _sum_evidence(
    tokens: DataFrame, model: DataFrame, key: Sequence[str], example_count: int
) -> DataFrame:
    """Sum `evidence` per example and `label_no`. The result is partitioned by example.

    `model` has one row per token, with parallel arrays of labels (`favoured`) and their `evidence`.
    """
    n_labels = F.size("favoured")
    size = F.sum(_BYTES_PER_TOKEN + _BYTES_PER_LABEL * n_labels)
    # Safe to collect: n token occurrences have at most sqrt(2n) distinct frequencies.
    freq_stats = sorted(
        model.groupBy("of_token").agg(size, F.max(n_labels)).collect(), reverse=True
    )
    cum_sizes = accumulate(row[1] for row in freq_stats)
    overflow = (
        row.of_token
        for row, size in zip(freq_stats, cum_sizes)
        if size > _BROADCAST_BYTES
    )
    is_common = col("of_token") > next(overflow, 0)
    max_labels = max((row[2] for row in freq_stats), default=1)

    evidence_struct = struct("favoured", "evidence")
    common_model = model.where(is_common).select(
        "token", evidence_struct.alias("shared")
    )
    rare_model = model.where(~is_common).select(
        "token", evidence_struct.alias("fetched")
    )
    rare_tokens = tokens.join(
        broadcast(common_model.select("token")), "token", "left_anti"
    )
    rare_evidence = lookup(rare_tokens, rare_model, ["token"]).drop("token")
    combined = tokens.unionByName(rare_evidence, allowMissingColumns=True)
    return (
        partition_by(combined, example_count * max_labels, key)
        .join(broadcast(common_model), "token", "left")
        .select(*key, coalesce("shared", "fetched").alias("found"))
        .select(
            *key,
            "found.evidence",
            posexplode("found.favoured").alias("place", "label_no")
        )
        .groupBy(*key, "label_no")
        .agg(F.sum(col("evidence")[col("place")]).alias("evidence"))
    )


def _best_label(score: Column) -> Column:
    return min_by("label", struct(-score, "label"))


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as a long, so sums are independent of row order."""
    return rint(log(value) * 1e6).cast("long")
