"""Quality rules that compare a document's histograms with per-language profiles.

All rules are Spark SQL expressions, and evaluating a document requires no shuffle.
"""

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log2,
    lower,
    map_from_arrays,
    median,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from normalform.execution import scratch_scope
from normalform.llm.columns import (
    WHITESPACE,
    evaluate_once,
    null_to_empty,
    unnest_row,
    nest_row,
)
from normalform.llm.staging import releasing_shuffles, stage, store
from normalform.operators.ordering import top_per_group

# Lowercase and caseless letters, then the other character classes. Anything unmatched is a symbol.
_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
_OTHER_CLASSES = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "punctuation": r"""[.,;:'"、。，\p{Pd}\p{Pi}\p{Pf}]""",
}
CHARACTER_CLASSES = ("letter", *_OTHER_CLASSES, "symbol", "white space")

_MARKUP_SYMBOLS = r"[#*$%&|<>]"

# A duplicated text is hot if its copies exceed this share of a language's documents or bytes.
_HOT_TEXT_SHARE = 0.001


@dataclass(frozen=True)
class LanguageProfile:
    """Typical character and term distributions of a language."""

    language: str
    character_shares: Sequence[float]  # in the order of CHARACTER_CLASSES
    word_shares: dict[
        str, float
    ]  # frequency of the most common terms, relative to all terms


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.17
    max_word_distance: float = 0.2
    # Histograms of short texts are noisy, so the squared thresholds are raised by these multiples
    # of the divergence expected from sampling noise. One long number adds many digits at once.
    character_noise: float = 4.0
    word_noise: float = 2.0


def fit_profiles(
    docs: DataFrame,
    language_col: str = "lang",
    num_top_terms: int = 20,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Fit a profile for each language from all its documents. A null language maps to `und`.

    Each character class uses its median share across documents, which is robust unless most
    documents are junk. Hot texts are deduplicated so they cannot dominate a profile and cause all
    other documents to fail. Terms are lowercased runs of letters; frequency ties are broken by
    code point order. A language with no terms gets no profile.
    """
    texts = docs.select(coalesce(language_col, lit("und")).alias("language"), "text")
    word_shares = defaultdict(dict)
    with scratch_scope(), releasing_shuffles(docs.sparkSession):
        texts = _deduplicate_hot_texts(texts, max_languages)
        medians = dict(_median_character_shares(texts).collect())
        for lang, term, share in sorted(
            _find_common_terms(texts, num_top_terms).collect()
        ):
            word_shares[lang][term] = share
    return [
        LanguageProfile(
            lang, [m / max(sum(medians[lang]), 1) for m in medians[lang]], shares
        )
        for lang, shares in word_shares.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, Jensen-Shannon distances (0 to 1) to the nearest profile, and pass/fail flags.

        n_words, word_chars  number of words (split on ASCII whitespace) and of their code points
        n_symbols            characters among #*$%&|<>
        n_dup_lines          non-blank lines that duplicate an earlier line
        n_repeat_words       words covered by a trigram that occurs more than once
        base_failed          too short or too repetitive for meaningful histograms
        kept                 not base_failed, and both distances within their thresholds
        nearest_language, character_distance, word_distance

    The nearest profile minimises the larger of the two divergence-to-threshold ratios, with ties
    broken by name; the document's own language label is ignored. A null or empty text has no words,
    fails the base rules and has null distances. Without profiles, only the base rules apply. Rows
    are evaluated independently, and other columns are preserved.
    """
    text = null_to_empty("row.text")
    df = _with_repetition_stats(_with_character_stats(nest_row(docs), text), text)
    df = _with_nearest_profile(
        evaluate_once(df, terms=_extract_terms(text)), profiles, thresholds
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    n_words = col("n_words").cast("bigint")
    nearest = col("nearest")
    too_repetitive = 100 * col("repeat_words") > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    return unnest_row(
        df,
        n_words=n_words,
        word_chars=col("word_chars").cast("bigint"),
        n_symbols=regexp_count("rest", lit(_MARKUP_SYMBOLS)).cast("bigint"),
        n_dup_lines=(size(lines) - size(array_distinct(lines))).cast("bigint"),
        n_repeat_words=col("repeat_words"),
        base_failed=base_failed,
        kept=~base_failed & coalesce(nearest.strain <= 1, lit(True)),
        nearest_language=nearest.language,
        character_distance=sqrt(nearest.characters),
        word_distance=sqrt(nearest.words),
    )


def _deduplicate_hot_texts(texts: DataFrame, max_languages: int) -> DataFrame:
    """Keep one copy of each hot text, without shuffling any other text."""
    texts = texts.withColumn("hash", xxhash64("language", "text"))
    size_aggs = F.count("*").alias("documents"), F.sum(octet_length("text")).alias(
        "bytes"
    )
    stats = store(texts.groupBy("language", "hash").agg(*size_aggs))
    limits = (_HOT_TEXT_SHARE * F.sum(size_col) for size_col in ("documents", "bytes"))
    limits = (
        stats.groupBy("language")
        .agg(*limits)
        .toDF("language", "max_documents", "max_bytes")
    )
    if limits.count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    is_hot = "documents > 1 AND (documents > max_documents OR bytes > max_bytes)"
    # Safe to broadcast: each language has fewer than 2 / _HOT_TEXT_SHARE hot texts.
    hot_hashes = broadcast(
        store(stats.join(limits, "language").where(is_hot).select("hash"))
    )
    deduplicated = store(texts.join(hot_hashes, "hash", "left_semi").distinct())
    return (
        texts.join(hot_hashes, "hash", "left_anti")
        .unionByName(deduplicated)
        .drop("hash")
    )


def _median_character_shares(texts: DataFrame) -> DataFrame:
    """Return the median share of each character class per language, in thousandths."""
    shares = _with_character_stats(texts, null_to_empty("text")).where(
        col("word_chars") > 0
    )
    # Rounding limits the exact median's aggregation state to about a thousand distinct values.
    medians = [
        median(rint(col("characters")[i] * 1000)) for i in range(len(CHARACTER_CLASSES))
    ]
    return shares.groupBy("language").agg(array(*medians))


@stage
def _find_common_terms(texts: DataFrame, limit: int) -> DataFrame:
    terms = texts.select("language", explode(_extract_terms(col("text"))).alias("term"))
    counts = store(terms.groupBy("language", "term").count())
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    top_terms = top_per_group(
        counts, ["language"], [desc("count"), col("term")], limit, "rank"
    )
    share = col("count") / col("total")
    return top_terms.join(totals, "language").select(
        "language", "term", share.alias("share")
    )


def _words(text: Column) -> Column:
    """Split text on whitespace. Using a single-character delimiter avoids the regex engine."""
    for separator in WHITESPACE.replace(" ", ""):
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[a-z[\p{L}\p{M}]]+"), 0)


def _with_character_stats(df: DataFrame, text: Column) -> DataFrame:
    """Add `word_chars`, `characters` (class shares) and `rest` (no plain letters or spaces)."""
    # An ASCII class is one table lookup, so strip it first to leave less for the Unicode classes.
    prefiltered = regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")
    df = evaluate_once(
        df,
        length=F.length(text),
        spaces=octet_length(text) - octet_length(replace(text, lit(" "))),
        rest=regexp_replace(prefiltered, f"{_PLAIN_LETTERS}+", ""),
    )
    patterns = [*_OTHER_CLASSES.values(), r"\s"]
    match_counts = array(*(regexp_count("rest", lit(pattern)) for pattern in patterns))
    df = evaluate_once(df, in_rest=match_counts)
    *others, breaks = (col("in_rest")[i] for i in range(len(patterns)))
    length = col("length")
    spaces = col("spaces")
    rest_len = F.length("rest")
    counts = [
        length - spaces - rest_len,
        *others,
        rest_len - sum(others) - breaks,
        spaces + breaks,
    ]
    shares = array(*(try_divide(count, length) for count in counts))
    return evaluate_once(df, word_chars=length - spaces - breaks, characters=shares)


def _with_repetition_stats(df: DataFrame, text: Column) -> DataFrame:
    """Add `n_words` and `repeat_words`. Trigrams are sorted so that duplicates are adjacent."""
    df = evaluate_once(df, words=_words(text))
    n_words = size("words")
    trigrams = col("windows")
    # Trailing trigrams are padded with nulls, so they never match another trigram.
    shifted = [
        F.slice("words", offset + 1, n_words).alias(f"word_{offset}")
        for offset in range(3)
    ]
    starts = sequence(lit(0), n_words).alias("start")
    sorted_trigrams = sort_array(arrays_zip(*shifted, starts))
    df = evaluate_once(df, n_words=n_words, windows=sorted_trigrams)

    def equals_next(index: Column) -> Column:
        current = trigrams[index]
        following = get(trigrams, index + 1)
        matches = (
            current[f"word_{offset}"] == following[f"word_{offset}"]
            for offset in (2, 1, 0)
        )
        return reduce(and_, matches)

    def get_word_positions(index: Column) -> Column:
        return array(
            *(trigrams[index + step].start + n for step in (0, 1) for n in range(3))
        )

    duplicate_idx = F.filter(sequence(lit(0), "n_words"), equals_next)
    count = size(array_distinct(flatten(transform(duplicate_idx, get_word_positions))))
    return evaluate_once(df, repeat_words=count.cast("bigint"))


def _with_nearest_profile(
    df: DataFrame, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> DataFrame:
    """Add a `nearest` struct with the closest profile's language and divergences.

    Its `strain` field is the larger ratio of divergence to noise-adjusted squared threshold.
    """
    if not profiles:
        schema = "struct<strain:double,language:string,characters:double,words:double>"
        return df.withColumn("nearest", lit(None).cast(schema))

    vocabulary = sorted({term for profile in profiles for term in profile.word_shares})
    df = evaluate_once(df, common=F.filter("terms", lambda term: term.isin(vocabulary)))
    # Words without a letter count as uncommon terms.
    n_terms = greatest(size("terms"), "n_words")
    distinct_terms = array_distinct("common")
    counts = transform(
        distinct_terms, lambda t: size("common") - size(array_remove("common", t))
    )
    df = evaluate_once(df, counts=map_from_arrays(distinct_terms, counts))

    def compute_divergences(profile: Column) -> Column:
        shares = transform(
            profile.terms, lambda t: zeroifnull(col("counts")[t]) / n_terms
        )
        return struct(
            profile.language.alias("language"),
            _jensen_shannon(col("characters"), profile.characters).alias("characters"),
            _jensen_shannon(
                array_append(shares, 1 - _array_sum(shares)), profile.words
            ).alias("words"),
        )

    def estimate_noise(num_bins: int, sample_size: Column) -> Column:
        return (num_bins - 1) / (8 * math.log(2)) / sample_size

    def with_max_ratio(candidate: Column) -> Column:
        word_bins = max(len(profile.word_shares) for profile in profiles) + 1
        char_margin = thresholds.character_noise * estimate_noise(
            len(CHARACTER_CLASSES), col("n_words")
        )
        word_margin = thresholds.word_noise * estimate_noise(word_bins, n_terms)
        max_ratio = greatest(
            candidate.characters / (thresholds.max_character_distance**2 + char_margin),
            candidate.words / (thresholds.max_word_distance**2 + word_margin),
        ).alias("strain")
        return struct(
            max_ratio,
            *(candidate[f].alias(f) for f in ("language", "characters", "words")),
        )

    candidates = transform(
        array(*map(_profile_to_struct, profiles)), compute_divergences
    )
    nearest = when(col("n_words") > 0, array_min(transform(candidates, with_max_ratio)))
    return evaluate_once(df, nearest=nearest)


def _profile_to_struct(profile: LanguageProfile) -> Column:
    shares = list(profile.word_shares.values())
    return struct(
        lit(profile.language).alias("language"),
        lit(list(profile.character_shares)).alias("characters"),
        lit(list(profile.word_shares)).alias("terms"),
        lit([*shares, 1.0 - sum(shares)]).alias("words"),
    )


def _jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon divergence in bits. The distance is its square root."""

    def half_kl(p: Column, q: Column) -> Column:
        return when(p > 0, p / 2 * log2(2 * p / (p + F.abs(q)))).otherwise(0.0)

    return F.abs(
        _array_sum(zip_with(left, right, lambda p, q: half_kl(p, q) + half_kl(q, p)))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
