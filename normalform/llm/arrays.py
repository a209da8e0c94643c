"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# What a row counts for beside its text, so that a batch of empty texts is bounded too.
_ROW_BYTES = 64


class Tokens(NamedTuple):
    """The words of several texts, each text closed by the empty string."""

    distinct: pa.StringArray
    codes: np.ndarray  # per token, its place in `distinct`
    lengths: np.ndarray  # per text, its number of words plus one


def split_tokens(texts: pa.StringArray) -> Tokens:
    """Split at ASCII white space."""
    closed = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))
    coded = lists.flatten().dictionary_encode()
    return Tokens(
        coded.dictionary, coded.indices.to_numpy(), lists.value_lengths().to_numpy()
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end with the row at which `text` reaches `size` bytes."""
    held, room = [], size
    for batch in batches:
        while len(batch):
            used = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
            taken = min(int(np.searchsorted(used, room)) + 1, len(batch))
            held.append(batch[:taken])
            batch = batch[taken:]
            room = room - used[taken - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of integer columns, by the finalizer of SplitMix64."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        hashes = hashes + column.astype(np.uint64, copy=False)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> shift
            hashes *= factor
        hashes ^= hashes >> 31
    return hashes


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index per distinct row of natural numbers, in sorted order, and each row's rank."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * width >= 2**63:
            key = factorize_rows(key)[1]
        key *= width
        key += column
    order = np.argsort(key)
    starts = mark_run_starts(key[order])
    key[order] = np.cumsum(starts) - 1
    return order[starts], key


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, … within each of consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def compress_integers(values: np.ndarray) -> bytes:
    """Natural numbers as compressed byte planes, in which small numbers take little room."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}", order="C").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.copy().data, 1)


def decompress_integers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.stack(planes, axis=1).view(f"<u{data[0]}").ravel().astype(np.int64)
