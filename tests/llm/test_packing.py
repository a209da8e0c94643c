"""Tests that packing places each token exactly once and meets its bound on sequence count."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from normalform.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from normalform.llm.packing import assemble_sequences, pack_pieces
from normalform.llm.queries import SEQUENCE_LENGTH, TOKENIZER_FILE, packed_pieces
from normalform.llm.tokenization import _build_encoder
from tests.llm.corpus import create_dataframe, read_rows
from tests.support import assert_same_rows

CAPACITY = 30
FRAGMENTS = [
    "a",
    "The",
    "'s",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "1",
    "é",
    "<|endoftext|>",
]
FRAGMENTS += [" ía", " à", ".", "?!", ", ", "s."]
FRAGMENTS += ["\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\N{OGHAM SPACE MARK}"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@cache
def tokenizer_and_encoder(name=TOKENIZER_FILE):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), _build_encoder(tokenizer_json)


def encode_text(text, name=TOKENIZER_FILE):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


@cache
def fewest_bins(lengths, loads=()):
    if not lengths:
        return len(loads)
    first, rest = lengths[0], lengths[1:]
    placements = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(rest, tuple(sorted(p))) for p in placements if max(p) <= CAPACITY
    )


def get_bin_loads(plan):
    return sorted(
        sum(a * b for a, b in bins.contents) for bins in plan for _ in range(bins.count)
    )


def sequence_lengths(rows):
    """Return the token count of each sequence, asserting that there are no gaps or overlaps."""
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining = reduce_by_dominance(Counter(lengths), CAPACITY)
    remaining = tuple(Counter(remaining).elements())
    packed = [
        n
        for bins in fixed
        for n, copies in bins.contents
        for _ in range(copies * bins.count)
    ]
    assert sorted([*packed, *remaining]) == sorted(lengths)
    assert max(get_bin_loads(fixed), default=0) <= CAPACITY
    assert len(get_bin_loads(fixed)) + fewest_bins(remaining) == fewest_bins(
        tuple(lengths)
    )


def test_reduction_fixes_single_items_pairs_and_triples():
    lengths = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    fixed, _ = reduce_by_dominance(Counter(lengths), 100)
    assert [bins.contents for bins in fixed] == [((99, 1),), ((94, 1), (6, 1))]
    triples = ((60, 1), (24, 1), (15, 1)), 7
    assert reduce_by_dominance({60: 7, 24: 7, 15: 7}, 100) == ([triples], {})


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(1, 5), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(Counter(lengths), CAPACITY)) == sorted(
        loads
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, SEQUENCE_LENGTH).tolist()
    assert (
        len(plan_bins(dict(enumerate(counts, 1)), SEQUENCE_LENGTH))
        < 4 * SEQUENCE_LENGTH
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoder_matches_reference_tokenizer(name, texts):
    for text, ids in zip(
        texts, tokenizer_and_encoder(name)[1](pa.array(texts)), strict=True
    ):
        assert np.frombuffer(ids, "<u4").tolist() == encode_text(text, name)


def test_packed_pieces_places_every_token_once(spark, any_corpus):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        ids = np.array([*encode_text(text), 0], "<u4")
        first_length = len(ids) % SEQUENCE_LENGTH or SEQUENCE_LENGTH
        starts = [0, *range(first_length, len(ids), SEQUENCE_LENGTH)]
        for piece, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    rows = packed_pieces(spark, any_corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    token_counts = sequence_lengths(rows)
    assert max(token_counts, default=0) <= SEQUENCE_LENGTH
    assert len(token_counts) <= 1.002 * sum(token_counts) / SEQUENCE_LENGTH + 1


def test_sequences_preserve_pieces_regardless_of_partitioning(spark, like_a_cluster):
    lengths = [4] * 30 + list(range(1, 11)) * 3 + [None, 0, 11]
    rows = [
        (n, 0, length, bytes([n]) * (length or 0), "own")
        for n, length in enumerate(lengths)
    ]
    pieces = create_dataframe(
        spark, rows, "doc_id long, piece int, length long, ids binary, key string"
    )
    packed = pack_pieces(pieces, 10)
    assert_same_rows(pack_pieces(pieces.repartition(2), 10), packed)
    unassigned = packed.where("sequence_id IS NULL").select("length", "key")
    assert_same_rows(unassigned, [(None, "own"), (0, "own"), (11, "own")])

    tokens_by_doc = defaultdict(bytes)
    for _, ids, doc_ids, offsets in assemble_sequences(packed).collect():
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 10]):
            tokens_by_doc[doc_id] += ids[start:end]
    assert tokens_by_doc == {row[0]: row[3] for row in rows[:-3]}
