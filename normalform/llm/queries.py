"""Queries that run the corpus operators on the full tables in a data directory.

The directory holds `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Models are trained on all but a held-out fold,
and `held_out` flags the rows that can be used for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from normalform.llm.decontamination import find_leaks
from normalform.llm.html_extraction import extract_main_text, fit_weights
from normalform.llm.language_id import build_dictionaries, identify_language
from normalform.llm.line_dedup import drop_repeated_lines
from normalform.llm.lm_scoring import score_corpus
from normalform.llm.minhash import SimilarityConfig
from normalform.llm.near_dedup import group_near_duplicates
from normalform.llm.packing import pack_pieces
from normalform.llm.quality_classifier import score_quality, train_classifier
from normalform.llm.quality_rules import evaluate_quality, fit_profiles
from normalform.llm.tokenization import tokenize_into_pieces
from normalform.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from normalform.sources.tables import read_table

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

MIN_QUALITY = 0.7

_HELD_OUT_FOLD = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models."""
    scores = score_corpus(
        read_table(spark, data_dir, "documents"), learn=~_is_held_out(folds=7)
    )
    return scores.select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by URL rule, falling back to its host's links."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in a training sequence and its token id checksum."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into pieces with `ids_crc32`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH, SEPARATOR_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging ambiguous predictions as `rejected`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    return identify_language(docs, build_dictionaries(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        (col("language") != col("best_language")).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled high quality."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(folds=4)
    return score_quality(docs, train_classifier(docs, labels.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, profile distances and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs.select("doc_id", "text"), fit_profiles(docs)).drop(
        "text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of its remaining text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles and flag the first in each group."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SimilarityConfig(shingle_words=2))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _is_held_out(folds: int) -> Column:
    """Check whether `doc_id` hashes to the held-out fold. A null id is never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(_HELD_OUT_FOLD)
