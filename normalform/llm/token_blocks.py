"""Build a vocabulary and encode a corpus as blocks of word ids.

A block is one row holding the tokens of a few megabytes of whole documents. Blocks are
dictionary-encoded, so word counts and lookups need only one row per (block, word) pair, and no word
becomes a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from normalform.llm.arrays import (
    compress_integers,
    decompress_integers,
    split_tokens,
    rebatch_by_text_size,
)
from normalform.llm.columns import null_to_empty
from normalform.llm.ngram_trie import UNKNOWN_ID, Unigrams
from normalform.llm.staging import releasing_shuffles, stage, store
from normalform.operators.ordering import number_rows

# End-of-text token. It cannot collide with a word, because words are never empty.
END = ""

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<int>, learn array<boolean>, tokens binary"
)


def cell(block: pa.Table, col_name: str) -> np.ndarray:
    """Return the value of an array column in a single-row table as a NumPy array."""
    return block[col_name][0].values.to_numpy(zero_copy_only=False)


@stage
def split_into_blocks(docs: DataFrame, learn: Column, block_bytes: int) -> DataFrame:
    """Build blocks whose `tokens` index into their own `words`, with per-word training `counts`."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, block_bytes):
            words, codes, lengths = split_tokens(pc.ascii_lower(batch["text"]))
            train_mask = np.repeat(
                batch["learn"].to_numpy(zero_copy_only=False), lengths
            )
            arrays = {
                "words": words,
                "counts": np.bincount(codes[train_mask], minlength=len(words)),
                "doc_ids": batch["doc_id"],
                "lengths": lengths,
                "learn": batch["learn"],
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
            yield pa.record_batch({**row, "tokens": [compress_integers(codes)]})

    texts = docs.select(
        col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        coalesce(learn, lit(False)).alias("learn"),
    )
    blocks = texts.mapInArrow(
        to_blocks, f"words array<string>, counts array<bigint>, {_BLOCK_SCHEMA}"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


@stage
def count_words(blocks: DataFrame) -> DataFrame:
    """Return (id, word, count) for all training words, numbered from 1 by descending count."""
    word_counts = (
        blocks.select(inline(arrays_zip("words", "counts")).alias("word", "count"))
        .where(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = store(word_counts).withColumn("rarity", -col("count"))
    with releasing_shuffles(blocks.sparkSession):
        return number_rows(word_counts, ["rarity", "word"], "id").drop("rarity")


def collect_unigrams(vocabulary: DataFrame) -> Unigrams:
    runs = vocabulary.groupBy("count").agg(
        F.min("id").alias("first_id"),
        count("*").alias("words"),
        F.max(when(col("word") == END, col("id")).otherwise(UNKNOWN_ID)).alias("end"),
    )
    counts, first_ids, num_words, end_ids = map(
        np.array, runs.toArrow().sort_by("first_id").columns
    )
    return Unigrams(
        first_ids=np.append(UNKNOWN_ID, first_ids),
        counts=np.append(0, counts),
        tokens=int(counts @ num_words),
        words=int(num_words.sum()),
        end=int(end_ids.max(initial=UNKNOWN_ID)),
    )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the block-local codes in `tokens` with vocabulary ids."""

    def remap_tokens(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        codes = decompress_integers(block["tokens"][0].as_py())
        ids = np.full(codes.max() + 1, UNKNOWN_ID)
        ids[id_mapping["code"].to_numpy()] = id_mapping["id"].to_numpy()
        tokens = pa.array([compress_integers(ids[codes])])
        return block.drop_columns("tokens").append_column("tokens", tokens)

    id_mapping = (
        blocks.select("block", posexplode("words").alias("code", "word"))
        .join(vocabulary, "word")
        .select(col("block").alias("of_block"), "code", "id")
    )
    return (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(id_mapping.groupBy("of_block"))
        .applyInArrow(remap_tokens, f"block bigint, {_BLOCK_SCHEMA}")
    )
