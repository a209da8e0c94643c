"""Naive Bayes scoring shuffles each token once, regardless of how many labels it occurs with."""

import pytest

from normalform.learning import naive_bayes
from tests.support import assert_same_rows, measure_shuffle_metric


def classify_synthetic_examples(spark):
    """Classify 600 examples over 30 labels, each with one label-specific and nine shared tokens."""
    examples_df = spark.range(600).selectExpr(
        "id", "if(id < 300, string(id % 30), NULL) AS label"
    )
    token_expr = "explode(array_append(sequence(1L, 9L), 100 + id % 30)) AS token"
    result = naive_bayes.classify(
        examples_df, examples_df.selectExpr("*", token_expr), ["id"]
    )
    return result.select("id", "predicted")


def test_tokens_are_not_shuffled_once_per_label(spark, like_a_cluster):
    assert (
        measure_shuffle_metric(
            classify_synthetic_examples(spark), "shuffleRecordsWritten"
        )
        < 600 * 10 * 1.5
    )


@pytest.mark.parametrize("budget", [0, 4000, 10**6])
def test_predictions_are_independent_of_broadcast_limit(spark, monkeypatch, budget):
    monkeypatch.setattr(naive_bayes, "_BROADCAST_BYTES", budget)
    assert_same_rows(
        classify_synthetic_examples(spark), [(n, str(n % 30)) for n in range(600)]
    )
