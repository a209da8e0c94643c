"""Tests for quality rule counts, Jensen-Shannon distances and agreement with the labels."""

import math
import re

import pytest

from normalform.llm import duckdb_sql
from normalform.llm.quality_rules import LanguageProfile, evaluate_quality, fit_profiles
from normalform.llm.queries import quality_verdicts
from tests.llm.corpus import (
    assert_matches_sql,
    create_dataframe,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"


def distance(counts, reference):
    def entropy(values):
        return -sum(value * math.log2(value) for value in values if value)

    observed = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed, reference)]
    return math.sqrt(entropy(mixture) - (entropy(observed) + entropy(reference)) / 2)


def test_counts_match_sql(spark, any_corpus):
    assert_matches_sql(
        quality_verdicts(spark, any_corpus), any_corpus, duckdb_sql.QUALITY_COUNTS
    )


def test_distances_use_nearest_profile(spark):
    class_shares = [0.7, 0.05, 0.0, 0.05, 0.0, 0.2]
    profiles = [
        LanguageProfile("de", class_shares, {"der": 0.3, "und": 0.1}),
        LanguageProfile("tie", class_shares, {"the": 0.3, "of": 0.1}),
        LanguageProfile("en", class_shares, {"the": 0.3, "of": 0.1}),
    ]
    docs = create_dataframe(spark, [(1, "The end, of the 42 éé!"), (2, None)])
    result = evaluate_quality(docs, profiles)
    char_distance = distance([12, 1, 2, 1, 1, 5], class_shares)
    word_distance = distance([2, 1, 3], [0.3, 0.1, 0.6])
    assert_same_rows(
        result.select(
            "nearest_language", "character_distance", "word_distance", "kept"
        ),
        [
            ("en", char_distance, word_distance, False),
            (None, None, None, False),
        ],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|Exchange", plan)


def test_profile_fitted_on_noisy_corpus_rejects_low_quality_text(spark):
    # Synthetic low-quality text: all caps, a table row, and text with short words removed.
    low_quality = [
        generate_text(1, 300).upper(),
        generate_text(2, 300).replace(" ", " | "),
    ]
    low_quality.append(
        " ".join(word for word in generate_text(3, 500).split() if len(word) > 5)
    )
    rows = [
        (text, None)
        for text in [
            *(generate_text(seed, 60 * seed) for seed in range(1, 9)),
            *low_quality,
        ]
    ]
    docs = create_dataframe(spark, rows, LABELLED_SCHEMA)
    [profile] = fit_profiles(docs)
    assert profile.language == "und"
    assert max(profile.word_shares, key=profile.word_shares.get) == "the"
    assert_same_rows(
        evaluate_quality(docs, [profile]).where("NOT kept").select("text"),
        zip(low_quality),
    )
    assert all(
        row.kept != row.base_failed for row in evaluate_quality(docs, []).collect()
    )


def test_duplicate_spam_does_not_skew_profiles(spark):
    clean = [generate_text(seed, 60 * seed) for seed in range(1, 9)]
    # Synthetic spam: uppercase text with short words removed.
    spam = " ".join(
        word for word in generate_text(9, 300).upper().split() if len(word) > 5
    )
    docs = create_dataframe(
        spark, [(text, "en") for text in [*clean, *[spam] * 50]], LABELLED_SCHEMA
    )
    accepted_docs = evaluate_quality(docs, fit_profiles(docs)).where("kept")
    assert_same_rows(accepted_docs.select("text"), zip(clean))


def test_fit_profiles_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        fit_profiles(
            create_dataframe(spark, [("a", "en"), ("b", None)], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_verdicts_agree_with_labels(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in quality_verdicts(spark, medium_dir).collect()
        if row.doc_id in labels
    ]
    assert all(row.kept != row.base_failed for row in rows if labels[row.doc_id])
    false_positive_flags = [row.kept for row in rows if not labels[row.doc_id]]
    assert sum(false_positive_flags) <= 0.1 * len(false_positive_flags)
