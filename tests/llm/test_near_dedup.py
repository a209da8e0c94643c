"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from normalform.llm import duckdb_sql
from normalform.llm.minhash import SimilarityConfig
from normalform.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from normalform.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    assert_matches_sql,
    replace_random_words,
    create_dataframe,
    tokenize_lowercase,
    generate_text,
)
from tests.support import assert_same_rows


def shingles(text, size):
    words = tokenize_lowercase(text)
    return set(zip(*(words[start:] for start in range(size))))


def brute_force_duplicate_groups(texts, size):
    shingle_sets, group_ids = [shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if group_ids[a] != group_ids[b] and 100 * len(left & right) >= 80 * len(
                left | right
            ):
                low, high = sorted([group_ids[a], group_ids[b]])
                group_ids = [low if group == high else group for group in group_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), group)
        for doc_id, group in enumerate(group_ids)
    ]


def test_near_duplicate_groups_match_sql(spark, any_corpus):
    result = near_duplicate_groups(spark, any_corpus)
    assert_matches_sql(result, any_corpus, duckdb_sql.NEAR_DUPLICATE_GROUPS)


def test_groups_match_brute_force_for_large_buckets_and_long_chains(
    spark, like_a_cluster
):
    # The original comes first in every bucket. Each variant is below the similarity threshold
    # against it, but has a near duplicate of its own.
    original = generate_text(1, 100)
    variants = [
        replace_random_words(original, 6 + seed % 3, seed) for seed in range(60)
    ]
    texts = [
        original,
        *variants,
        *(replace_random_words(text, 5, -1 - n) for n, text in enumerate(variants)),
    ]
    texts += [
        replace_random_words(original, seed % 7, 100 + seed) for seed in range(100)
    ]
    chain = generate_text(2, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    docs = create_dataframe(spark, list(enumerate(texts)))
    groups = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=2), block_shingles=20_000
    )
    assert_same_rows(groups, brute_force_duplicate_groups(texts, 2))


def test_lsh_miss_rate_matches_miss_probability():
    config = SimilarityConfig(shingle_words=1, half_keys=4)
    num_pairs = 3000
    texts = [
        " ".join(f"{n}-{w}" for w in range(s, s + 45))
        for n in range(num_pairs)
        for s in (0, 5)
    ]
    half_keys = config.halves(config.shingle_sets(pa.array(texts)))
    left, right = (
        np.array(half_keys.flatten()).reshape(num_pairs, 2, 2, 4).swapaxes(0, 1)
    )
    miss_rate = 1 - (left == right).any(axis=2).all(axis=1).mean()
    assert miss_rate == pytest.approx(config.miss_probability(0.8), abs=0.025)
    assert SimilarityConfig().miss_probability(0.8) < 1e-4


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other = generate_text(2)
    expected = [
        (2, text, "a"),
        (2, other, "b"),
        (None, generate_text(3), "c"),
        (7, None, "d"),
        (8, "", "e"),
    ]
    duplicates = [
        (2, text, "a"),
        (3, replace_random_words(text, 2, 0), "f"),
        (None, other, "g"),
        (8, "", "e"),
    ]
    docs = create_dataframe(
        spark, duplicates + expected, "doc_id long, text string, document string"
    )
    assert_same_rows(drop_near_duplicates(docs), expected)
