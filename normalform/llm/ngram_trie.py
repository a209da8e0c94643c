"""One shard of a smoothed trigram model, stored as an Elias-Fano trie.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(SIGIR 2017). A trigram u v w is stored as the path w, v, u. Each level holds monotone pointers
from its parent level, word ids (made monotone by adding the previous context's last value), and
one quantised log probability per node.

With c for a count, and m(c) for the pseudocount that a context seen c times gives to the
lower-order model:

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w)   + m(c(v))   P(w))     / (c(v)   + m(c(v)))
    P(w | u v) = (c(u v w) + m(c(u v)) P(w | v)) / (c(u v) + m(c(u v)))

For bigram contexts m is constant, so the last line is (c(u v w) / m + P(w | v)) times the backoff
weight m / (c(u v) + m). That weight is applied one token early, at the node for u v (Heafield,
Koehn and Lavie, "Language model rest costs and space-efficient storage", EMNLP 2012). The
probability of a text is unchanged, and a token needs only the shard that holds its last two words.
"""

import mmap
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from normalform.llm.arrays import mark_run_starts
from normalform.llm.elias_fano import EliasFano, PackedIntegers

# The id for out-of-vocabulary words. Also used as padding before the start of a text.
UNKNOWN_ID = 0

# Log probabilities are quantised in steps of 1/128 between -48 and 16. Integer sums do not depend
# on order, and using one grid for all shards keeps scores independent of the sharding.
STEPS_PER_DECADE = 128
_VALUE_BITS = 13
LOWEST_VALUE = -48 * STEPS_PER_DECADE

_QUERY_BATCH_SIZE = 1 << 15


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int64)


@dataclass(frozen=True)
class Smoothing:
    """Pseudocounts that weight the lower-order model.

    More frequent words have more distinct successors (Heaps' law), so a word's pseudocount
    grows as `word_weight * count ** word_growth`.
    """

    word_weight: float = 20.0
    word_growth: float = 0.7
    pair_weight: float = 20.0

    def lent_by_word(self, counts: np.ndarray) -> np.ndarray:
        return self.word_weight * np.maximum(counts, 1) ** self.word_growth


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded counts for all word ids.

    Ids are assigned by descending count, so one entry per distinct count is enough. A corpus of
    N tokens has at most sqrt(2 N) distinct counts.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int
    end: int  # id of the end-of-text token

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        return (self.count(ids) + 1) / (self.tokens + self.words + 1)


class _Level(NamedTuple):
    pointers: EliasFano
    ids: EliasFano  # has a leading zero, so node i is at index i + 1
    values: PackedIntegers

    @staticmethod
    def encode(
        parents: np.ndarray, num_contexts: int, ids: np.ndarray, values: np.ndarray
    ) -> list:
        pointers = np.cumsum(np.bincount(parents + 1, minlength=num_contexts + 1))
        gaps = np.where(mark_run_starts(parents), ids, np.diff(ids, prepend=0))
        return [
            EliasFano.encode(pointers),
            EliasFano.encode(np.cumsum(np.append(0, gaps))),
            PackedIntegers.encode(quantise(values) - LOWEST_VALUE, _VALUE_BITS),
        ]

    def descend(self, contexts: np.ndarray, context_idx: np.ndarray, ids: np.ndarray):
        """Look up the child `ids` under the nodes `contexts[context_idx]`.

        Return the matching query indices and their child nodes. A context of -1 is a missing node.
        """
        parents = np.maximum(contexts, 0)
        base = self.ids[self.pointers[parents]]
        end = self.pointers[parents + 1]
        query_idx = np.flatnonzero((contexts[context_idx] >= 0) & (ids != UNKNOWN_ID))
        context_idx = context_idx[query_idx]
        position, is_exact = self.ids.successor(base[context_idx] + ids[query_idx])
        is_match = is_exact & (position <= end[context_idx])
        return query_idx[is_match], position[is_match] - 1


def build_trie(
    trigrams: np.ndarray,
    counts: np.ndarray,
    bigram_totals: np.ndarray,
    unigrams: Unigrams,
    smoothing: Smoothing,
) -> bytes:
    """Encode sorted, distinct columns (w, v, u) with their training counts.

    `bigram_totals` is the count of v w if its trigrams span several shards, and 0 otherwise.
    """
    seen = (counts > 0) | (bigram_totals > 0)
    (w, v, u), counts = trigrams[:, seen], counts[seen]
    is_new_bigram = mark_run_starts(w, v)
    bigram_idx = np.cumsum(is_new_bigram) - 1
    starts = np.flatnonzero(is_new_bigram)
    bigram_counts = np.maximum(
        np.add.reduceat(counts, starts), bigram_totals[seen][starts]
    )
    w, v = w[starts], v[starts]
    is_new_word = mark_run_starts(w)

    context_counts = unigrams.count(v)
    pseudocounts = smoothing.lent_by_word(context_counts)
    p_bigram = (bigram_counts + pseudocounts * unigrams.probability(w)) / (
        context_counts + pseudocounts
    )
    backoff = smoothing.pair_weight / (bigram_counts + smoothing.pair_weight)
    backoff[w == unigrams.end] = 1

    is_trigram = (counts > 0) & (u != UNKNOWN_ID)
    bigram_idx = bigram_idx[is_trigram]
    u = u[is_trigram]
    counts = counts[is_trigram]
    trigram_scores = counts / smoothing.pair_weight + p_bigram[bigram_idx]
    parts = [
        EliasFano.encode(w[is_new_word]),
        *_Level.encode(
            np.cumsum(is_new_word) - 1, is_new_word.sum(), v, p_bigram * backoff
        ),
        *_Level.encode(
            bigram_idx, len(starts), u, trigram_scores * backoff[bigram_idx]
        ),
    ]
    header = np.array([len(parts), *map(len, parts)], np.uint64)
    return b"".join(part.data for part in (header, *parts))


class Trie:
    """A shard's trie levels, searched in a single memory map without decoding them.

    Tasks receive the shard as a row, so the map is anonymous and leaves no files on the executor.
    """

    def __init__(self, encoded: bytes, unigrams: Unigrams, smoothing: Smoothing):
        self._unigrams = unigrams
        self._smoothing = smoothing
        buffer = mmap.mmap(-1, len(encoded))
        buffer.write(encoded)
        mapped = np.frombuffer(buffer, np.uint64)
        sizes, body = np.split(mapped[1:], [int(mapped[0])])
        words, *parts = np.split(body, np.cumsum(sizes[:-1], dtype=np.int64))
        self._words = EliasFano(words)
        self._pairs, self._triples = (
            _Level(
                EliasFano(pointers), EliasFano(ids), PackedIntegers(values, _VALUE_BITS)
            )
            for pointers, ids, values in (parts[:3], parts[3:])
        )

    def lookup(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the quantised score contribution of each of the sorted columns (w, v, u)."""
        starts = range(0, trigrams.shape[1], _QUERY_BATCH_SIZE)
        return np.concatenate(
            [self._walk(*trigrams[:, i : i + _QUERY_BATCH_SIZE]) for i in starts]
        )

    def _walk(self, w: np.ndarray, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Return the value of each query's longest match, traversing shared prefixes only once."""
        is_new_bigram = mark_run_starts(w, v)
        w = w[is_new_bigram]
        v = v[is_new_bigram]
        bigram_idx = np.cumsum(is_new_bigram) - 1
        context_counts = self._unigrams.count(v)
        pseudocounts = self._smoothing.lent_by_word(context_counts)
        values = quantise(
            pseudocounts
            / (context_counts + pseudocounts)
            * self._unigrams.probability(w)
        )

        is_new_word = mark_run_starts(w)
        position, is_exact = self._words.successor(w[is_new_word])
        contexts = np.where(is_exact, position, -1)
        match_idx, nodes = self._pairs.descend(contexts, np.cumsum(is_new_word) - 1, v)
        values[match_idx] = self._pairs.values[nodes] + LOWEST_VALUE

        contexts = np.full(len(v), -1)
        contexts[match_idx] = nodes
        match_idx, nodes = self._triples.descend(contexts, bigram_idx, u)
        values = values[bigram_idx]
        values[match_idx] = self._triples.values[nodes] + LOWEST_VALUE
        return values
