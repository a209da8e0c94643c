"""Detect documents that leak benchmark test items, using approximate word-level matching.

Texts are tokenized into alphanumeric runs, ignoring case, punctuation and line breaks. Each Chinese
or Japanese character counts as one word. A document leaks an item if it contains the full item, or
one of its overlapping excerpts, within the edit budget. By default this includes any 13 consecutive
words. Items short enough to occur by chance must match the entire document.

Documents and items that are null, empty or contain no words never match. Benchmark rows with the
same `item_id`, including null, are variants of one item. Documents are searched independently, so
null IDs and duplicate rows are preserved.

The corpus is not shuffled. The benchmark is measured and sent to the executors in slices of bounded
size, at the cost of one corpus scan per slice.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from normalform.llm.columns import null_to_empty
from normalform.llm.edit_matching import (
    Occurrence,
    Pattern,
    PieceIndex,
    find_best_occurrence,
)
from normalform.llm.staging import cache_per_worker, store

SLICE_CHARS = 2_000_000

# Kana and CJK unified ideographs, which are written without spaces.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

# Per-row overhead added to the text length when sizing benchmark slices.
_ROW_CHARS = 32


@dataclass(frozen=True)
class MatchTolerance:
    error_percent: int = 20  # edits allowed per 100 words of an item or excerpt
    min_words: int = 8  # shorter items must match the entire document
    excerpt_words: int | None = 16  # None matches full items only
    excerpt_stride: int = 4

    def __post_init__(self):
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99")


class Leak(NamedTuple):
    """The best match for a benchmark item in a document.

    Full matches take precedence over excerpts, then lowest edit distance, then earliest position.
    """

    item_id: int | None
    item_words: int
    matched_words: int  # word count of the matched item or excerpt
    distance: int
    start: int  # span in the document, as zero-based code point offsets
    end: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """Return one row per document and leaked item, with `doc_id` and the fields of `Leak`."""
    leak_dfs = [
        store(docs.select("doc_id", inline(leaks)))
        for leaks in _build_leak_searches(benchmark, tolerance, slice_chars)
    ]
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all input columns."""
    for slice_idx, leaks in enumerate(
        _build_leak_searches(benchmark, tolerance, slice_chars)
    ):
        docs = (store(docs) if slice_idx else docs).where(size(leaks) == 0)
    return docs


def _build_leak_searches(
    benchmark: DataFrame, tolerance: MatchTolerance, slice_chars: int
) -> Iterator[Column]:
    """Return one array column per benchmark slice, listing the leaks found in `text`."""
    leaks_type = pa.list_(pa.struct({name: pa.int64() for name in Leak._fields}))

    def build_leaks_column(items: list[tuple]) -> Column:
        finder = cache_per_worker(
            benchmark.sparkSession, partial(_LeakFinder, tolerance), items
        )

        @arrow_udf(from_arrow_type(leaks_type))
        def find_leaks_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [finder().leaks(text.as_py()) for text in texts], leaks_type
            )

        return find_leaks_udf(null_to_empty("text"))

    items = benchmark.select(col("item_id").cast("bigint"), "text").where(
        col("text") != ""
    )
    return map(build_leaks_column, _split_benchmark(items.distinct(), slice_chars))


def _split_benchmark(
    items: DataFrame, slice_chars: int, depth: int = 0
) -> Iterator[list[tuple]]:
    """Recursively split items by ID hash until each slice fits `slice_chars` or has one item."""
    n_chars, n_items = items.agg(
        F.sum(F.length("text") + _ROW_CHARS), count_distinct(struct("item_id"))
    ).first()
    if n_items <= 1 or n_chars <= slice_chars:
        if n_items or not depth:
            yield [tuple(item) for item in items.collect()]
        return
    for bucket in (0, 1):
        in_bucket = pmod(xxhash64(lit(depth), "item_id"), 2) == bucket
        yield from _split_benchmark(items.where(in_bucket), slice_chars, depth + 1)


def _normalize_text(text: str) -> str:
    return " ".join(_WORD.findall(text)).casefold()


class _LeakFinder:
    def __init__(self, tolerance: MatchTolerance, items: Sequence[tuple]):
        self._patterns = []
        self._items = []
        self._short_items = defaultdict(list)
        for item_id, text in items:
            words = _normalize_text(text).split()
            if not words:
                continue
            if len(words) < tolerance.min_words:
                self._short_items[" ".join(words)].append((item_id, len(words)))
                continue
            passages = [words]
            if (last_start := len(words) - (tolerance.excerpt_words or len(words))) > 0:
                starts = [*range(0, last_start, tolerance.excerpt_stride), last_start]
                passages += [
                    words[start : start + tolerance.excerpt_words] for start in starts
                ]
            for passage in passages:
                max_edits = len(passage) * tolerance.error_percent // 100
                self._patterns.append(Pattern(passage, max_edits))
                self._items.append((item_id, len(words)))
        self._index = PieceIndex(self._patterns)

    def leaks(self, text: str) -> list[Leak]:
        best_by_item = {}
        for (item_id, item_words), n_matched, match in self._occurrences(
            _normalize_text(text)
        ):
            candidate = (n_matched < item_words, match, item_words, n_matched)
            best_by_item[item_id] = min(best_by_item.get(item_id, candidate), candidate)
        spans = [word.span() for word in _WORD.finditer(text)] if best_by_item else []
        return [
            Leak(
                item_id,
                item_words,
                n_matched,
                distance,
                spans[start][0],
                spans[end - 1][1],
            )
            for item_id, (
                _,
                (distance, start, end),
                item_words,
                n_matched,
            ) in best_by_item.items()
        ]

    def _occurrences(
        self, normalized_text: str
    ) -> Iterator[tuple[tuple, int, Occurrence]]:
        for item_id, length in self._short_items.get(normalized_text, ()):
            yield (item_id, length), length, Occurrence(0, 0, length)
        windows = self._index.windows(normalized_text)
        words = normalized_text.split() if windows else []
        fully_matched_ids = set()
        # Full items precede their excerpts, so the excerpts can be skipped after a full match.
        for pattern_idx in sorted(windows):
            pattern, (item_id, length) = (
                self._patterns[pattern_idx],
                self._items[pattern_idx],
            )
            if item_id in fully_matched_ids and len(pattern.words) < length:
                continue
            if match := find_best_occurrence(pattern, words, windows[pattern_idx]):
                if len(pattern.words) == length:
                    fully_matched_ids.add(item_id)
                yield (item_id, length), len(pattern.words), match
