"""Shingle sets, their tensored MinHash keys, and the comparison of two blocks of such sets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from normalform.llm.arrays import (
    hash_rows,
    hash_strings,
    positions_within_runs,
    mark_run_starts,
    split_tokens,
)

# An odd multiplier with well-spread bits, by which a shingle's hash depends on its word order.
_ORDER_FACTOR = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how hard to look for them.

    A text gets two collections of `half_keys` keys, each made of `rows` minhashes. Every pair of a
    left and a right half is a table key (Christiani, "Fast locality-sensitive hashing frameworks
    for approximate near neighbor search", SISAP 2019). So the default 400 tables of 8 minhashes
    cost 160 minhashes, not 3,200.
    """

    shingle_words: int = 5
    min_percent: int = 80  # of Jaccard similarity
    half_keys: int = 20
    rows: int = 4

    def miss_probability(self, similarity: float) -> float:
        """The chance that a pair shares no table key: by default 5e-5 at 0.8, and 1e-9 at 0.9."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.half_keys) ** 2

    def is_met(self, shared, left_size, right_size):
        """For numbers, arrays or columns of set sizes."""
        return 100 * shared >= self.min_percent * (left_size + right_size - shared)

    def shingle_sets(self, texts: pa.StringArray) -> pa.ListArray:
        """The distinct 64-bit hashes of each text's shingles. A shorter text is one shingle."""
        words, codes, lengths = split_tokens(pc.ascii_lower(texts))
        word_hashes = np.pad(hash_strings(words)[codes], (0, self.shingle_words))
        place = positions_within_runs(lengths)
        words_left = np.repeat(lengths - 1, lengths) - place
        hashes = np.zeros(len(codes), np.uint64)
        for ahead in range(self.shingle_words):
            hashes *= _ORDER_FACTOR
            hashes += word_hashes[ahead : ahead + len(codes)] * (words_left > ahead)
        opens = (words_left >= self.shingle_words) | (place == 0) & (words_left > 0)
        hashes = hash_rows(hashes[opens]).view(np.int64)
        text = np.repeat(np.arange(len(texts)), lengths)[opens]

        for of_text in np.split(hashes, np.flatnonzero(mark_run_starts(text))):
            of_text.sort()
        distinct = mark_run_starts(text, hashes)
        offsets = np.searchsorted(text[distinct], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, hashes[distinct])

    def halves(self, sets: pa.ListArray) -> pa.ListArray:
        """The left and then the right half keys of each set. An empty set has none."""
        filled = sets.value_lengths().to_numpy() > 0
        starts = sets.offsets.to_numpy()[:-1][filled]
        # Shingle hashes are random already, so multiplying by an odd number reorders them enough.
        values = sets.values.to_numpy().astype(np.uint32) | 1
        keys = 2 * self.half_keys
        factors = hash_rows(np.arange(self.rows * keys)).astype(np.uint32) | 1
        minima = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in factors]
        )
        halves = hash_rows(
            np.arange(keys)[:, None], *minima.reshape(self.rows, keys, len(starts))
        )
        offsets = np.append(0, np.cumsum(filled)) * keys
        return pa.ListArray.from_arrays(offsets, halves.T.ravel().view(np.int64))

    def are_similar(self, left: pa.StringArray, right: pa.StringArray) -> np.ndarray:
        """For pairs of texts, by their full sets."""
        pairs = zip(
            *(
                self.shingle_sets(t).to_numpy(zero_copy_only=False)
                for t in (left, right)
            )
        )
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        ]
        return self.is_met(*np.array(sizes).T)

    def spanning_links(
        self, texts: pa.StringArray, components: np.ndarray, is_left: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Enough links to connect all components that a similar left and right text would.

        Pairs that share a table key and are not connected yet are compared on their full sets.
        """
        sets, components = self.shingle_sets(texts), components.copy()
        halves = np.array(self.halves(sets).flatten()).reshape(
            len(texts), 2, self.half_keys
        )
        coded = sets.flatten().dictionary_encode()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        members = np.split(coded.indices.to_numpy(), np.cumsum(sizes)[:-1])
        marked = np.zeros(len(coded.dictionary), bool)

        for this in np.flatnonzero(is_left):
            others = np.flatnonzero(~is_left & (components != components[this]))
            others = others[(halves[others] == halves[this]).any(axis=2).all(axis=1)]
            if not len(others):
                continue
            marked[members[this]] = True
            hits = marked[np.concatenate([members[other] for other in others])]
            marked[members[this]] = False
            shared = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others])
            reached = np.unique(
                components[others[self.is_met(shared, sizes[this], sizes[others])]]
            )
            yield from ((components[this], component) for component in reached)
            components[np.isin(components, reached)] = components[this]
