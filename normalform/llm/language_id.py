"""Compression-based language identification using one zstd dictionary per language."""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from normalform.functions.constants import typed_literal
from normalform.llm.columns import null_to_empty
from normalform.llm.staging import cache_per_worker
from normalform.operators.ordering import top_per_group

UNDETERMINED = "und"

# Compress in chunks: longer input matches against itself more than against any dictionary.
_PASSAGE_BYTES = 2048

# Oversample because hash sampling is uneven and the distinct text counts are approximate.
_OVERSAMPLING_FACTOR = 4

_PREDICTION_TYPE = pa.struct(
    {
        "language": pa.string(),
        "best_language": pa.string(),
        "confidence": pa.float64(),
        "margin": pa.float64(),
    }
)


def build_dictionaries(
    docs: DataFrame,
    language_col: str = "lang",
    sample_documents: int = 512,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language, ordered by descending document count.

    Each dictionary concatenates one excerpt from each of up to `sample_documents` documents.
    Documents and excerpts are selected by text hash, so the sample is independent of partitioning
    and duplicates count once. Rows with a null language or no letters are ignored.
    """
    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    excerpts = docs.where(
        col(language_col).isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col(language_col).alias("language"),
        text_hash.alias("draw"),
        substring("text", start.cast("int"), excerpt_chars).alias("excerpt"),
    )
    counts = excerpts.groupBy("language").agg(
        count("*").alias("documents"), approx_count_distinct("draw").alias("texts")
    )
    sorted_counts = counts.orderBy(desc("documents"), "language").select(
        "language", "texts"
    )
    texts_per_language = dict(sorted_counts.take(max_languages + 1))
    if len(texts_per_language) > max_languages:
        raise ValueError(f"{language_col} has more than {max_languages} values")

    # Only the lowest hashes can be sampled, so filter first to avoid shuffling the other rows.
    n_texts = typed_literal(texts_per_language, "map<string,bigint>")[col("language")]
    candidates = excerpts.where(
        (col("draw") / 2.0**64 + 0.5) * n_texts
        <= _OVERSAMPLING_FACTOR * sample_documents
    )
    sample = top_per_group(
        candidates.distinct(), ["language"], ["draw"], sample_documents, "rank"
    )
    sample = sample.toArrow().sort_by("rank")
    contents = defaultdict(list)
    for lang, excerpt in zip(
        sample["language"].to_pylist(), _normalize_texts(sample["excerpt"])
    ):
        contents[lang].append(excerpt.as_py())
    return {lang: b"".join(contents[lang]) for lang in texts_per_language}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.03,
    min_margin_bytes: int = 2,
) -> DataFrame:
    """Compress each full text with every dictionary and add these prediction columns:

        best_language  language with the smallest compressed size; ties go to the first dictionary
        margin         fraction of bytes saved relative to the runner-up
        confidence     score from 0 to 1, where each byte saved doubles a language's odds
        language       best_language, or `und` if either minimum margin is not met

    Only letters are used, ignoring case. If a text is null or has no letters, or there are no
    dictionaries, both language columns are `und` and margin and confidence are 0. With a single
    dictionary, the baseline is compression without a dictionary. Rows are classified
    independently, and other columns are preserved.
    """
    get_compressors = cache_per_worker(
        docs.sparkSession, _build_compressors, list(dictionaries.values())
    )
    languages = list(dictionaries)

    def predict(text: bytes) -> tuple:
        chunks = [
            text[i : i + _PASSAGE_BYTES] for i in range(0, len(text), _PASSAGE_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in get_compressors()
        ]
        best = min(range(len(languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best)
        bytes_saved = max(min(sizes) - best_size, 0)
        margin = bytes_saved / min(sizes)
        meets_margin = margin >= min_margin and bytes_saved >= min_margin_bytes
        confidence = 1 / (1 + sum(2.0 ** min(best_size - size, 0) for size in sizes))
        return (
            languages[best] if meets_margin else UNDETERMINED,
            languages[best],
            confidence,
            margin,
        )

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_batch(texts: pa.Array) -> pa.Array:
        fallback = UNDETERMINED, UNDETERMINED, 0.0, 0.0
        rows = zip(
            _normalize_texts(texts), pc.match_substring_regex(texts, r"\pL").to_pylist()
        )
        predictions = [
            predict(text.as_py()) if has_letter and languages else fallback
            for text, has_letter in rows
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    prediction = predict_batch(null_to_empty("text"))
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Return each text as UTF-8 bytes of lowercase words, separated and padded by spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    words = pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
    return words.cast(pa.binary())


def _build_compressors(contents: list[bytes]) -> list[zstandard.ZstdCompressor]:
    # Short matches distinguish languages. The frame header carries no signal, so keep it minimal.
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    compressors = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    if len(contents) == 1:
        compressors.append(zstandard.ZstdCompressor(compression_params=params))
    return compressors
