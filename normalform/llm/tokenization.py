"""Tokenize documents into pieces that each fit in one training sequence."""

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from normalform.llm.arrays import rebatch_by_text_size
from normalform.llm.columns import null_to_empty
from normalform.llm.staging import cache_per_worker

ID_BYTES = 4

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# A space followed by Latin letters is a single pre-token, so it can be passed directly to the model.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD = re.compile(f" {_LETTERS}")

# A byte-level vocabulary maps unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]

_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_CHARS = 64
_BATCH_BYTES = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, separator_id: int
) -> DataFrame:
    """Tokenize each text, append `separator_id` and return (doc_id, piece, start, length, ids).

    Only documents longer than `max_length` tokens are split. The first piece holds the remainder
    and the rest are full length. `ids` is packed as little-endian uint32. Null or empty text yields
    one piece containing only the separator. Rows with a null `doc_id` and duplicate rows are
    processed like any other row. Other columns are ignored.

    `tokenizer_file` is a `tokenizers` JSON file. It only needs to exist on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, _build_encoder, definition)
    separator = separator_id.to_bytes(ID_BYTES, "little")

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        length, start = len(ids) // ID_BYTES, 0
        for piece, end in enumerate(
            range((length - 1) % max_length + 1, length + 1, max_length)
        ):
            yield doc_id, piece, start, end - start, ids[
                start * ID_BYTES : end * ID_BYTES
            ]
            start = end

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            encoded = zip(batch["doc_id"].to_pylist(), get_encoder()(batch["text"]))
            rows = [
                piece
                for doc_id, ids in encoded
                for piece in split_into_pieces(doc_id, ids + separator)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _PIECE_TYPE))

    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(pa.schema(_PIECE_TYPE)))


def _build_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """Build an encoder from texts to packed token ids, caching per word if results are identical."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    if not _supports_per_word_encoding(tokenizer):
        return lambda texts: list(map(encode, texts.to_pylist()))
    model = tokenizer.model

    @lru_cache(_MAX_CACHED_WORDS)
    def encode_cached(word: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(word):
            return encode(word)
        pre_token = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        return array("I", [token.id for token in model.tokenize(pre_token)]).tobytes()

    def encode_by_word(texts: pa.Array) -> list[bytes]:
        words = _split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [
            encode_cached(w) if len(w) <= _MAX_CACHED_WORD_CHARS else encode(w)
            for w in unique_words
        ]
        ids = pa.array(ids, pa.binary()).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    return encode_by_word


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts at boundaries that no byte-level token spans.

    Splits before a space that follows a word, and before a period or comma that follows a-z.
    """
    text_bytes = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    spaces = np.flatnonzero((data[3:] == ord(" ")) & (data[2:-1] > ord(" "))) + 3
    for lookback in (2, 3):
        spaces = spaces[~np.isin(data[spaces - lookback], _WHITESPACE_LEAD_BYTES)]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punctuation = punctuation[
        (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
    ]
    offsets = np.sort(
        np.concatenate([spaces, punctuation, text_offsets], dtype=np.int32)
    )
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), words)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            t.rstrip or re.search(f"[ .,]|^{_LETTERS}$", t.content)
            for t in added_tokens
        )
    )
