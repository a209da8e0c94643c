"""Test that scores from the sharded tries match an in-memory reference n-gram model."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from normalform.llm.arrays import compress_integers, decompress_integers, factorize_rows
from normalform.llm.elias_fano import EliasFano
from normalform.llm.lm_scoring import TrigramModel, score_corpus, train_model
from normalform.llm.ngram_trie import STEPS_PER_DECADE, Smoothing
from normalform.llm.queries import language_model_scores
from tests.llm.corpus import (
    create_dataframe,
    tokenize_lowercase,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

INTEGER_LISTS = st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=300)


class ReferenceNgramModel:
    """A textbook interpolated trigram model that applies each weight directly to its own token."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for ngram in (ngram for text in texts for ngram in self.trigrams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
            self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.tokens, self.words = self.contexts[()], sum(
            len(ngram) == 1 for ngram in self.counts
        )

    @staticmethod
    def trigrams(text):
        tokens = ("", *tokenize_lowercase(text), "")
        return [tokens[max(end - 3, 0) : end] for end in range(2, len(tokens) + 1)]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + self.words + 1)
        context_count = self.contexts[ngram[:-1]]
        pseudo_count = (
            Smoothing().lent_by_word(context_count)
            if len(ngram) == 2
            else Smoothing().pair_weight
        )
        return (self.counts[ngram] + pseudo_count * self.probability(ngram[1:])) / (
            context_count + pseudo_count
        )

    def figures(self, text):
        ngrams = self.trigrams(text)
        num_in_vocab = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(math.log10(self.probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, 3)
        )
        return len(ngrams), num_in_vocab, self.tokens, *scores


def assert_scores_close(actual, expected):
    """Assert that rows match, with the trailing score within half a quantization step per token."""
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    sorted_rows = (
        sorted(rows, key=lambda r: (repr(r[:4]), r[-2])) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert actual_row[-1] == pytest.approx(
            expected_row[-1], abs=actual_row[2] / STEPS_PER_DECADE / 2
        )


@settings(deadline=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_access_and_search_match_sorted_array(values, targets):
    values, targets = np.array(sorted(values), int), np.array(targets + values, int)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 32, 10_000))
    assert EliasFano.encode(values).nbytes < len(values)


@settings(deadline=None)
@given(INTEGER_LISTS)
def test_integer_compression_and_row_factorization_round_trip(values):
    values = np.array(values, int)
    assert decompress_integers(compress_integers(values)).tolist() == values.tolist()
    rows = list(zip(values % 3, values, values[::-1]))
    unique_indices, ranks = factorize_rows(values % 3, values, values[::-1])
    assert [rows[index] for index in unique_indices] == sorted(set(rows))
    assert [rows[index] for index in unique_indices[ranks]] == rows


def test_query_scores_match_reference_model(spark, any_corpus):
    docs = [
        (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2, text)
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    reference = ReferenceNgramModel(text for _, held_out, text in docs if not held_out)
    scores = language_model_scores(spark, any_corpus).drop("perplexity").collect()
    assert_scores_close(
        scores, [(*doc[:2], *reference.figures(doc[2])) for doc in docs]
    )
    if len(held_out := [row for row in scores if row.held_out]) > 100:
        assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_scores_are_unaffected_by_sharding_hot_bigrams_and_save_load(spark, tmp_path):
    rows = [
        (n, " hot pair ".join(generate_text(n % 30, 12).split())) for n in range(40)
    ]
    rows += [
        (n, f"{generate_text(n, 5)} hot pair {'new unseen ' * 90}")
        for n in range(40, 50)
    ]
    docs = create_dataframe(spark, rows)
    is_train = col("doc_id") < 20
    reference = ReferenceNgramModel(text for _, text in rows[:20])

    sharded_scores = score_corpus(
        docs, is_train, shard_tokens=60, block_bytes=2000
    ).collect()
    assert_scores_close(
        sharded_scores, [(n, n < 20, *reference.figures(text)) for n, text in rows]
    )

    train_model(docs.where(is_train), shard_tokens=300).save(str(tmp_path / "model"))
    loaded_model = TrigramModel.load(spark, str(tmp_path / "model"))
    assert loaded_model._layout.hot_pairs.shape[1] > 0
    scores = (
        loaded_model.score(docs, block_bytes=2000).select("doc_id", "score").collect()
    )
    assert dict(scores) == {row.doc_id: row.score for row in sharded_scores}


def test_empty_training_set_produces_zero_scores(spark):
    scores = score_corpus(
        create_dataframe(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean")
    )
    assert_same_rows(
        scores, [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    )
