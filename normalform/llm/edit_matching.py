"""Approximate matching of word sequences under bounded insertions, deletions and substitutions.

A pattern allowing k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains at least one piece unchanged, so a single Aho-Corasick pass finds all candidate windows.
Candidates are verified as in Myers, "A fast bit-vector algorithm for approximate string matching
based on dynamic programming" (JACM 1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick


class Pattern(NamedTuple):
    words: Sequence[str]
    budget: int


class Occurrence(NamedTuple):
    distance: int
    start: int
    end: int


class PieceIndex:
    """Aho-Corasick index of pattern pieces. Pattern words must not contain spaces."""

    def __init__(self, patterns: Sequence[Pattern]):
        extents_by_piece = defaultdict(list)
        for pattern_idx, (words, max_edits) in enumerate(patterns):
            boundaries = (
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(boundaries):
                extent = (pattern_idx, end + max_edits, len(words) - end + max_edits)
                extents_by_piece[f" {' '.join(words[start:end])} "].append(extent)
        self._automaton = ahocorasick.Automaton()
        for piece, extents in extents_by_piece.items():
            self._automaton.add_word(piece, extents)
        self._automaton.make_automaton()

    def windows(self, text: str) -> dict[int, list[list[int]]]:
        """Return candidate word ranges in the space-delimited `text`, keyed by pattern index."""
        windows = defaultdict(list)
        padded, offset, word_pos = f" {text} ", 0, 0
        for end, extents in (
            self._automaton.iter(padded) if len(self._automaton) else ()
        ):
            word_pos = word_pos + padded.count(" ", offset, end)
            offset = end
            for pattern_idx, before, after in extents:
                ranges = windows[pattern_idx]
                lo = max(word_pos - before, 0)
                hi = word_pos + after
                while ranges and lo <= ranges[-1][1]:
                    overlapping = ranges.pop()
                    lo = min(lo, overlapping[0])
                    hi = max(hi, overlapping[1])
                ranges.append([lo, hi])
        return windows


def find_best_occurrence(
    pattern: Pattern, words: Sequence[str], windows: Sequence[Sequence[int]]
) -> Occurrence | None:
    """Return the match with the lowest edit distance, or None if it exceeds the edit budget.

    Ties are broken by earliest end position, then by shortest span.
    """
    distance, end = min(
        (distance, end)
        for lo, hi in windows
        for end, distance in enumerate(
            edit_distances(pattern.words, words[lo:hi]), lo + 1
        )
    )
    if distance > pattern.budget:
        return None
    candidate_words = words[max(end - len(pattern.words) - distance, 0) : end]
    length = (
        list(edit_distances(pattern.words[::-1], candidate_words[::-1])).index(distance)
        + 1
    )
    return Occurrence(distance, end - length, end)


def edit_distances(pattern: Sequence[str], words: Sequence[str]) -> Iterator[int]:
    """For each word, yield the minimum edit distance between `pattern` and any span ending there.

    Bit i of `v_pos` or `v_neg` marks a vertical delta of +1 or -1, respectively, from row i to
    i + 1 in the current column of the edit distance matrix.
    """
    masks = {}
    for i, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << i
    distance = len(pattern)
    last_row = len(pattern) - 1
    v_pos = full_mask = (1 << len(pattern)) - 1
    v_neg = 0
    for word in words:
        match_mask = masks.get(word, 0)
        diag_zero = (
            (match_mask & v_pos) + v_pos ^ v_pos | match_mask | v_neg
        ) & full_mask
        h_pos = v_neg | full_mask & ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero
        yield distance
