"""Tests that the classifier learns from document labels and attends to the relevant passages."""

import numpy as np
import pyarrow as pa
import pytest

from normalform.llm.gated_attention import ForwardPass, Weights, fit
from normalform.llm.passages import NUM_FEATURES, encode_passages
from normalform.llm.quality_classifier import score_quality, train_classifier
from normalform.llm.queries import quality_scores
from tests.llm.corpus import (
    create_dataframe,
    tokenize_lowercase,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(rng.normal(0, 0.5, w.shape) for w in Weights.untrained(5, rng)))
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])

    def compute_loss():
        p = ForwardPass(weights, instances, sizes).probabilities
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for weight, gradient in zip(
        weights, ForwardPass(weights, instances, sizes).gradients(labels)
    ):
        step = rng.normal(0, 1e-7, weight.shape)
        previous_loss = compute_loss()
        weight += step
        assert compute_loss() - previous_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_attention_identifies_corrupted_passage():
    def make_document(seed, corrupt_index):
        # The uppercase passage simulates low-quality text.
        passages = [generate_text(8 * seed + i, 63) for i in range(8)]
        return " ".join(
            p.upper() if i == corrupt_index else p for i, p in enumerate(passages)
        )

    corrupt_indices = [seed % 16 for seed in range(192)]
    features, sizes = encode_passages(
        pa.array([make_document(*pair) for pair in enumerate(corrupt_indices)])
    )
    bags = np.split(features, len(sizes))
    labels = np.array(corrupt_indices) >= 8
    weights = fit(bags[:160], labels[:160].astype(np.float32), NUM_FEATURES, steps=300)

    held_out = ForwardPass(weights, np.concatenate(bags[160:]), sizes[160:])
    assert ((held_out.probabilities > 0.5) == labels[160:]).all()
    top_attention_indices = held_out.attention.reshape(-1, 8).argmax(axis=1)
    assert (top_attention_indices == corrupt_indices[160:])[~labels[160:]].all()


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_training_skips_documents_exceeding_max_passages(spark):
    docs = create_dataframe(
        spark,
        [(1, generate_text(1, 200), "own")],
        "doc_id long, text string, score string",
    )
    labels = create_dataframe(spark, [(1, 1)], "doc_id long, quality int")
    scored = score_quality(docs, train_classifier(docs, labels, max_passages=3)).first()
    assert (scored.score, len(scored.attention)) == (0.5, 4)


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert_same_rows(
        quality_scores(spark, odd_corpus).selectExpr(
            "doc_id", "score > 0", "n_passages"
        ),
        [
            (n, bool(tokenize_lowercase(t)), len(tokenize_lowercase(t)) // 64 + 1)
            for n, t in make_edge_case_documents()
        ],
    )
    assert quality_scores(spark, empty_corpus).collect() == []
