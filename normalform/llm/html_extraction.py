"""Extract the main text of web pages by finding the highest-scoring contiguous token sequence.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (WWW 2009). Each word is scored by its probability of being inside the content region.
Each tag is penalized in proportion to its probability of being outside it. Both probabilities are
estimated from labelled pages, by token kind and zone.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from normalform.llm.columns import null_to_empty
from normalform.llm.html_tokens import (
    ARTICLE,
    LINK_WORDS,
    OUTSIDE,
    UNMARKED,
    WORDS,
    Token,
    tokenize_html,
)

# (kind, zone, boilerplate flag). Cardinality stays below 1,000 regardless of page content.
Feature = tuple[str, str, bool]

# Number of words needed to offset one tag when the labels are uninformative for both.
_TAG_COST = 3.25

# Strength of the prior, as a pseudocount of labelled tokens.
_PRIOR_TOKENS = 5


def fit_weights(
    pages: DataFrame, content_col: str | None = None
) -> dict[Feature, float]:
    """Fit feature weights on all labelled pages, without deduplicating them.

    If `content_col` is given, train on pages whose main text is in that column. Otherwise, derive
    labels from pages with article markup. Every token is also counted under the UNMARKED zone,
    which trains the weights for pages without such markup.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, expected in zip(batch["html"], batch["expected"]):
                tokens = tokenize_html(html.as_py())
                labelled = (
                    _label_by_text(tokens, expected.as_py())
                    if content_col
                    else _label_by_markup(tokens)
                )
                for token, is_content in labelled:
                    counts[*token[:3], is_content] += (
                        token.words if _is_text(token.kind) else 1
                    )
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(columns, ["kind", "zone", "furniture", "inside", "n"])

    expected = col(content_col) if content_col else lit("")
    feature_counts = (
        pages.select("html", expected.alias("expected"))
        .dropna()
        .mapInArrow(
            count_features,
            "kind string, zone string, furniture boolean, inside boolean, n bigint",
        )
        .groupBy("kind", "zone", "furniture", "inside")
        .sum("n")
    )
    content_counts, totals = Counter(), Counter()
    for kind, zone, is_boilerplate, is_content, n_tokens in feature_counts.collect():
        for feature in {(kind, zone, is_boilerplate), (kind, UNMARKED, is_boilerplate)}:
            content_counts[feature] += is_content * n_tokens
            totals[feature] += n_tokens
    return {
        key: _feature_weight(key, content_counts[key], totals[key]) for key in totals
    }


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Add a `text` column with the visible text of the highest-scoring region of `html`.

    Marked boilerplate within the region, such as an ad between two paragraphs, is removed.
    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and features missing from `weights` fall back to their prior weight. Rows are
    processed independently and all other columns are preserved.
    """

    def score_token(token: Token) -> float:
        weight = weights.get(token[:3]) or _feature_weight(token[:3], 0, 0)
        return weight * token.words if _is_text(token.kind) else weight

    def extract_text(html: str) -> str:
        tokens = tokenize_html(html)
        region = tokens[find_best_region([score_token(token) for token in tokens])]
        fragments = (
            token.text for token in region if not (token.furniture and token.words)
        )
        return " ".join("".join(fragments).split())

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(html.as_py()) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(null_to_empty("html")))


def find_best_region(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no sum is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, region = running_sum, slice(start, end)
    return region


def _is_text(kind: str) -> bool:
    return kind in (WORDS, LINK_WORDS)


def _feature_weight(feature: Feature, n_content: int, n_total: int) -> float:
    p_content = (n_content + _PRIOR_TOKENS * _content_prior(*feature)) / (
        n_total + _PRIOR_TOKENS
    )
    return p_content if _is_text(feature[0]) else -_TAG_COST * (1 - p_content)


def _content_prior(kind: str, zone: str, is_boilerplate: bool) -> float:
    """Return the prior probability that a token is in the content region."""
    if zone == ARTICLE:
        return 0.995
    if zone == OUTSIDE or is_boilerplate:
        return 0.005
    return 0.2 if kind == LINK_WORDS else 0.5


def _label_by_markup(tokens: Sequence[Token]) -> Iterator[tuple[Token, bool]]:
    return (
        (token, token.zone == ARTICLE) for token in tokens if token.zone != UNMARKED
    )


def _label_by_text(
    tokens: Sequence[Token], expected_text: str
) -> Iterator[tuple[Token, bool]]:
    """Label the region with the best bigram overlap with `expected_text` as content."""
    expected_words = expected_text.split()
    ngrams = {*zip(expected_words), *zip(expected_words, expected_words[1:])}

    def score_overlap(token: Token) -> int:
        words = token.text.split()
        return sum(
            1 if ngram in ngrams else -1
            for ngram in [*zip(words, words[1:])] or zip(words)
        )

    region = find_best_region(
        [0 if token.furniture else score_overlap(token) for token in tokens]
    )
    # Include the opening tag of the region's first block and the closing tag of its last.
    content_indices = range(region.start - 1, region.stop + 1) if region.stop else ()
    return ((token, i in content_indices) for i, token in enumerate(tokens))
