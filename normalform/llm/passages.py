"""Split texts into passages and extract word histogram features from each."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from normalform.llm.arrays import (
    hash_strings,
    positions_within_runs,
    mark_run_starts,
    split_tokens,
)

PASSAGE_WORDS = 64

# A word shape combines the word's case, the first pattern below it matches, and its length bucket.
_MARK_PATTERNS = (r"[^\pL\pM\pN.,;:!?'\"()-]", r"[!?]", r"\pN", r"\.$", r"[,;:]$")
_LENGTH_BOUNDS = (3, 6, 12)
_NUM_CASES = 4
_NUM_SHAPES = _NUM_CASES * (len(_MARK_PATTERNS) + 1) * (len(_LENGTH_BOUNDS) + 1)
_WORD_BUCKETS = 128

NUM_FEATURES = _NUM_SHAPES + _WORD_BUCKETS + 3


def encode_passages(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature vector per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` tokens. The end-of-text token
    is included, so even an empty text has one passage. The features are the square roots of the
    relative frequencies of word shapes, hashed words, consecutive repeats and all repeats, and of
    the passage's relative length.
    """
    words, codes, lengths = split_tokens(texts)
    num_passages = -(-lengths // PASSAGE_WORDS)
    passage_ids = (
        positions_within_runs(lengths)
        * np.repeat(num_passages, lengths)
        // np.repeat(lengths, lengths)
    )
    passage_ids += np.repeat(np.cumsum(num_passages) - num_passages, lengths)
    num_tokens = np.bincount(passage_ids)

    def build_histograms(word_bins: np.ndarray, num_bins: int) -> np.ndarray:
        flat_idx = passage_ids * num_bins + word_bins[codes]
        return np.bincount(flat_idx, minlength=len(num_tokens) * num_bins).reshape(
            -1, num_bins
        )

    buckets = hash_strings(pc.utf8_lower(pc.utf8_trim(words, ".,;:!?"))) % _WORD_BUCKETS
    passage_word_keys = passage_ids * len(words) + codes
    counts = [
        build_histograms(_encode_word_shapes(words), _NUM_SHAPES),
        build_histograms(buckets.astype(np.int64), _WORD_BUCKETS),
        np.bincount(passage_ids, ~mark_run_starts(passage_word_keys)),
        np.bincount(passage_ids, ~mark_run_starts(np.sort(passage_word_keys))),
        num_tokens**2 / PASSAGE_WORDS,
    ]
    return (
        np.sqrt(np.column_stack(counts) / num_tokens[:, None], dtype=np.float32),
        num_passages,
    )


def _encode_word_shapes(words: pa.StringArray) -> np.ndarray:
    def first_true(masks: list[pa.BooleanArray]) -> np.ndarray:
        return np.select(
            [np.array(mask) for mask in masks], range(len(masks)), len(masks)
        )

    case = first_true(
        [pc.utf8_is_lower(words), pc.utf8_is_title(words), pc.utf8_is_upper(words)]
    )
    mark = first_true(
        [pc.match_substring_regex(words, pattern) for pattern in _MARK_PATTERNS]
    )
    length_bucket = np.searchsorted(_LENGTH_BOUNDS, pc.utf8_length(words))
    return (case * (len(_MARK_PATTERNS) + 1) + mark) * (
        len(_LENGTH_BOUNDS) + 1
    ) + length_bucket
