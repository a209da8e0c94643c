"""Record linkage between incoming names and a stored catalog, trained without labelled pairs.

A candidate pair is confirmed, and almost certainly a match, when the name appears in a context
(such as a show) that the catalog entry is already linked to. Exact matches give an estimate of the
confirmation rate for true matches. The modelled confirmation rate of a fuzzy match, divided by that
estimate, is its prior match probability (Elkan and Noto, "Learning classifiers from only positive
and unlabeled data", KDD 2008). The prior is then updated with each pair's own contexts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    regexp_replace,
    struct,
    when,
)

from normalform.execution import materialize, materialize_all
from normalform.functions.numbers import sum_or_zero
from normalform.functions.text import fold_spelling
from normalform.learning.linear import fit_logistic
from normalform.operators.joins import lookup, with_membership
from normalform.operators.spelling import find_one_edit_pairs

# Clamp the prior so that string similarity alone never makes a match certain or impossible.
_PRIOR_RANGE = (0.001, 0.999)


def link_names(
    mentions: DataFrame, catalog: DataFrame, links: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Link each incoming name to its most likely catalog entry.

    Expects `mentions` as (context, name), `catalog` as (id, name) and `links` as (context, id).
    Returns one row per name with `id`, `stored_name`, `shared_contexts` and `probability`; `id` and
    `stored_name` are null if the probability is below `threshold`. Candidates are at most one edit
    apart after normalizing case, accents and whitespace.
    """
    mentions = mentions.toDF("context", "name")
    catalog = catalog.toDF("id", "name").dropna()
    links = links.toDF("context", "id")
    mentions, entries, contexts = materialize_all(
        {
            "sightings": mentions.distinct(),
            "entries": catalog.withColumn("stored_form", fold_spelling(col("name"))),
            "contexts": links.select("context").distinct(),
        }
    ).values()
    names, linked_forms = materialize_all(
        {
            "names": _aggregate_incoming_names(mentions, entries, contexts),
            "linked": links.join(entries, "id")
            .groupBy("context", "stored_form")
            .agg(F.min("id").alias("linked_id")),
        }
    ).values()

    candidates = materialize(_generate_candidates(names, entries, linked_forms))
    confirmations = (
        mentions.join(candidates, "name")
        .join(linked_forms, ["context", "stored_form"])
        .groupBy("name", "stored_form")
        .agg(count("*").alias("shared"), F.min("linked_id").alias("linked_id"))
    )
    pairs = materialize(
        candidates.join(confirmations, ["name", "stored_form"], "left")
        .fillna(0, ["shared"])
        .withColumn("features", _edit_features())
    )

    match = struct(
        F.round(_match_probability(pairs, contexts.count()), 6).alias("probability"),
        col("shared").alias("shared_contexts"),
        coalesce("linked_id", "exact_id", "first_id").alias("id"),
    )
    best_matches = (
        pairs.groupBy("name").agg(F.max(match).alias("match")).select("name", "match.*")
    )
    return (
        names.join(best_matches, "name", "left")
        .fillna(0, ["probability", "shared_contexts"])
        .withColumn("id", when(col("probability") >= threshold, col("id")))
        .join(catalog.toDF("id", "stored_name"), "id", "left")
        .select("name", "id", "stored_name", "shared_contexts", "probability")
    )


def _aggregate_incoming_names(
    mentions: DataFrame, entries: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Aggregate mentions to one row per name.

    Returns the normalized `form`, the mention count (`sightings`), the number of mentions in stored
    contexts (`trials`) and the id of any exact catalog match (`exact_id`).
    """
    return (
        with_membership(mentions, contexts, "is_stored")
        .groupBy("name")
        .agg(count("*").alias("sightings"), count_if("is_stored").alias("trials"))
        .join(
            entries.groupBy("name").agg(F.min("id").alias("exact_id")), "name", "left"
        )
        .withColumn("form", fold_spelling(col("name")))
    )


def _generate_candidates(
    names: DataFrame, entries: DataFrame, linked_forms: DataFrame
) -> DataFrame:
    """Pair each name with its candidate stored forms. Entries that share a form yield one row."""
    forms = materialize(
        names.select("form", lit(True).alias("arrives"))
        .unionByName(entries.select(col("stored_form").alias("form"), "id"), True)
        .unionByName(
            linked_forms.select(col("stored_form").alias("form"), "linked_id"), True
        )
        .groupBy("form")
        .agg(
            (count("arrives") > 0).alias("arrives"),
            F.min("id").alias("first_id"),
            count("linked_id").alias("stored_contexts"),
        )
    )
    directions = [
        struct(col(f"{x}.form"), col(y).alias("stored")) for x, y in ("ab", "ba")
    ]
    fuzzy_pairs = find_one_edit_pairs(forms, "form").select(inline(array(*directions)))
    candidate_forms = (
        fuzzy_pairs.union(forms.select("form", struct("*")))
        .where(col("stored.first_id").isNotNull())
        .select("form", "stored.*")
        .toDF("form", "stored_form", *forms.columns[1:])
    )
    is_eligible = col("exact_id").isNull() | (col("form") == col("stored_form"))
    return lookup(names, candidate_forms, ["form"]).where(is_eligible)


def _edit_features() -> Column:
    def keep_alphanumeric(col_name: str) -> Column:
        return regexp_replace(col_name, r"[^\p{L}\p{N}]", "")

    is_fuzzy = col("form") != col("stored_form")
    fuzzy_features = [
        lit(1),
        keep_alphanumeric("form") == keep_alphanumeric("stored_form"),
        length("form") == length("stored_form"),
        log(length("form") + 1) - 3,
        log("sightings"),
        col("arrives"),
    ]
    return array(
        *(when(is_fuzzy, x.cast("double")).otherwise(0.0) for x in fuzzy_features)
    )


def _match_probability(pairs: DataFrame, context_count: int) -> Column:
    """Fit a model on `pairs` and return an expression for each pair's match probability."""
    shared = col("shared")
    trials = col("trials")
    is_exact = col("exact_id").isNotNull()
    smoothed_rate = (sum_or_zero(shared) + 1) / (sum_or_zero(trials) + 2)
    confirmation_rate = lit(pairs.where(is_exact).agg(smoothed_rate).first()[0])

    model = fit_logistic(pairs.where(~is_exact), shared, trials)
    min_prior, max_prior = map(lit, _PRIOR_RANGE)
    prior = least(
        greatest(model.probability() / confirmation_rate, min_prior), max_prior
    )

    chance_rate = least(
        (col("stored_contexts") + 0.5) / (context_count + 1), confirmation_rate
    )
    log_odds = (
        log(prior / (1 - prior))
        + shared * log(confirmation_rate / chance_rate)
        + (trials - shared) * log((1 - confirmation_rate) / (1 - chance_rate))
    )
    return when(is_exact, 1.0).otherwise(1 / (1 + exp(-log_odds)))
