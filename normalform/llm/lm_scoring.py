"""Score documents with a distributed trigram language model that scales with its corpus.

The model is an unpruned table of Elias-Fano tries (see `ngram_trie`) and is never loaded in full on
one machine. Instead, each block of documents sends its distinct trigrams to the shards that store
them, in one compressed packet per shard, and receives a packet of values in response.

Trigrams are sharded by their last two words. If a hot pair would overload a shard, its trigrams are
salted with the remaining word and the pair's count is replicated to each of its shards. Sharding
and block sizes do not affect scores.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Scoring returns
one row per input document, including null ids and duplicate rows, and ignores other columns:

    doc_id, learned   passed through from the input
    n_tokens, n_known total token count, and count of tokens seen in training
    train_tokens      number of tokens the model was trained on
    unigram_score     log10 probability under the unigram model with add-one smoothing
    score             log10 probability under the trigram model

A null or empty text contains only the end token. Duplicate rows each count towards training. A
model with no training data contains only the unknown word and scores every text as 0.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from normalform.llm.arrays import (
    compress_integers,
    decompress_integers,
    factorize_rows,
    hash_rows,
    mark_run_starts,
)
from normalform.llm.ngram_trie import (
    LOWEST_VALUE,
    STEPS_PER_DECADE,
    UNKNOWN_ID,
    Smoothing,
    Trie,
    Unigrams,
    build_trie,
)
from normalform.llm.staging import stage, store
from normalform.llm.token_blocks import (
    cell,
    collect_unigrams,
    count_words,
    encode_blocks,
    split_into_blocks,
)
from normalform.storage import Location

# A worker needs about 150 bytes of memory per token in the block or shard it is processing.
BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1 << 20

# A word pair is hot if it accounts for at least a quarter of the tokens sampled per shard.
_SAMPLES_PER_SHARD = 256
_HOT_SAMPLE_THRESHOLD = _SAMPLES_PER_SHARD // 4

_PACKET_SCHEMA = "shard bigint, block bigint, data binary"
_SCORE_SCHEMA = (
    "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "unigram_score double, score double"
)


def score_corpus(
    docs: DataFrame,
    learn: Column,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `learn` is true, then score all documents.

    Equivalent to `train_model(docs.where(learn)).score(docs)`, but shuffles trigrams only once.
    """
    unigrams = None

    @stage
    def encode_corpus() -> DataFrame:
        nonlocal unigrams
        blocks = split_into_blocks(docs, learn, block_bytes)
        vocabulary = count_words(blocks)
        unigrams = collect_unigrams(vocabulary)
        return encode_blocks(blocks, vocabulary)

    blocks = encode_corpus()
    layout = _plan_layout(blocks, unigrams, smoothing, shard_tokens)

    def build_and_query(packets: pa.Table) -> pa.Table:
        request = _ShardRequest(packets, layout)
        return request.answer(request.build())

    responses = (
        layout.packets(blocks)
        .groupBy("shard")
        .applyInArrow(build_and_query, _PACKET_SCHEMA)
    )
    return layout.scores(blocks, responses)


def train_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> "TrigramModel":
    """Train on all of `docs` and return a model that can be saved and used on other documents."""
    blocks = split_into_blocks(docs, lit(True), block_bytes)
    vocabulary = count_words(blocks)
    blocks = store(encode_blocks(blocks, vocabulary))
    layout = _plan_layout(blocks, collect_unigrams(vocabulary), smoothing, shard_tokens)

    def build_shard(packets: pa.Table) -> pa.Table:
        trie = _ShardRequest(packets, layout).build()
        return pa.table({"shard": packets["shard"][:1], "trie": [trie]})

    tries = (
        layout.packets(blocks)
        .groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, trie binary")
    )
    return TrigramModel(vocabulary, store(tries), layout)


@dataclass(frozen=True)
class TrigramModel:
    vocabulary: DataFrame
    tries: DataFrame
    _layout: "_Layout"

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score documents, replicating shards if the input is larger than the training corpus."""
        layout = self._layout
        blocks = split_into_blocks(docs, lit(False), block_bytes)
        blocks = store(encode_blocks(blocks, self.vocabulary))
        n_replicas = _count_tokens(blocks) // (layout.shards * layout.shard_tokens) + 1

        def query_shard(packets: pa.Table, tries: pa.Table) -> pa.Table:
            if not len(packets):
                return packets.drop_columns("copy")
            request = _ShardRequest(packets, layout)
            return request.answer(
                tries["trie"][0].as_py() if len(tries) else request.build()
            )

        packets = layout.packets(blocks).withColumn(
            "copy", pmod(xxhash64("block"), n_replicas)
        )
        replica_id = explode(sequence(lit(0).cast("bigint"), lit(n_replicas - 1)))
        tries = self.tries.withColumn("copy", replica_id).groupBy("shard", "copy")
        responses = (
            packets.groupBy("shard", "copy")
            .cogroup(tries)
            .applyInArrow(query_shard, _PACKET_SCHEMA)
        )
        return layout.scores(blocks, responses)

    def save(self, path: str) -> None:
        """Save to a new directory. The layout is written last so a partial model cannot load."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self.tries.write.parquet(f"{path}/tries")
        layout_json = json.dumps(asdict(self._layout), default=np.ndarray.tolist)
        Location(self.tries.sparkSession, f"{path}/layout.json").create(layout_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrigramModel":
        def decode_arrays(fields: dict) -> dict:
            return {
                k: np.array(v, int) if isinstance(v, list) else v
                for k, v in fields.items()
            }

        layout_json = Location(spark, f"{path}/layout.json").read_text()
        fields = json.loads(layout_json, object_hook=decode_arrays)
        fields["unigrams"] = Unigrams(**fields["unigrams"])
        fields["smoothing"] = Smoothing(**fields["smoothing"])
        vocabulary, tries = (
            spark.read.parquet(f"{path}/{t}") for t in ("vocabulary", "tries")
        )
        return cls(vocabulary, tries, _Layout(**fields))


@dataclass(frozen=True)
class _Layout:
    """Model metadata shared with every task, mainly the trigram-to-shard mapping."""

    unigrams: Unigrams
    smoothing: Smoothing
    shards: int
    shard_tokens: int
    # One column (w, v, shard count, training count) per hot pair, sorted by hash_rows(w, v). The
    # threshold allows at most four hot pairs per shard.
    hot_pairs: np.ndarray

    def packets(self, blocks: DataFrame) -> DataFrame:
        """Pack each block's distinct trigrams and their training counts into one row per shard."""

        def build_packets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                trigrams, token_to_trigram, shard_ids, order = self._route(block)
                counts = np.bincount(
                    token_to_trigram[_training_mask(block)], minlength=len(order)
                )
                starts = np.flatnonzero(mark_run_starts(shard_ids))
                data = []
                for indices in np.split(order, starts[1:]):
                    w, v, u = trigrams[:, indices]
                    columns = [np.diff(w, prepend=0), v, u, counts[indices]]
                    data.append(compress_integers(np.concatenate(columns)))
                block_ids = pa.repeat(block["block"][0], len(data))
                yield pa.record_batch(
                    {"shard": shard_ids[starts], "block": block_ids, "data": data}
                )

        return blocks.drop("doc_ids").mapInArrow(build_packets, _PACKET_SCHEMA)

    def scores(self, blocks: DataFrame, responses: DataFrame) -> DataFrame:
        """Aggregate each block's shard responses into per-document scores."""

        def score_block(block: pa.Table, packets: pa.Table) -> pa.Table:
            trigrams, token_to_trigram, _, order = self._route(block)
            values = np.empty_like(order)
            data = packets.sort_by("shard")["data"].to_pylist()
            values[order] = np.concatenate(
                [decompress_integers(packet) for packet in data]
            )
            lengths = cell(block, "lengths").astype(np.int64)

            def sum_per_doc(trigram_values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(
                    trigram_values[token_to_trigram], np.cumsum(lengths) - lengths
                )

            return pa.table(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "learned": block["learn"][0].values,
                    "n_tokens": lengths,
                    "n_known": sum_per_doc(trigrams[0] != UNKNOWN_ID),
                    "train_tokens": np.full_like(lengths, self.unigrams.tokens),
                    "unigram_score": sum_per_doc(
                        np.log10(self.unigrams.probability(trigrams[0]))
                    ),
                    "score": sum_per_doc(values + LOWEST_VALUE) / STEPS_PER_DECADE,
                }
            )

        responses = responses.withColumnRenamed("block", "for_block").groupBy(
            "for_block"
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses)
            .applyInArrow(score_block, _SCORE_SCHEMA)
        )

    def trigrams(self, block: pa.Table) -> np.ndarray:
        """Return one column (w, v, u) per token: the token and the two preceding tokens.

        The end token serves as the start context of each text.
        """
        tokens = decompress_integers(block["tokens"][0].as_py())
        trigrams = np.stack([np.roll(tokens, lag) for lag in range(3)])
        trigrams[2, trigrams[1] == self.unigrams.end] = UNKNOWN_ID
        return trigrams

    def of_hot_pairs(self, pair_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Look up each pair in `values` (one entry per hot pair), returning 0 if it is not hot."""
        if not len(values):
            return np.zeros(len(pair_hashes), np.int64)
        hot_hashes = hash_rows(*self.hot_pairs[:2])
        indices = np.searchsorted(hot_hashes, pair_hashes) % len(hot_hashes)
        return np.where(hot_hashes[indices] == pair_hashes, values[indices], 0)

    def hot_pairs_in(self, shard: int) -> np.ndarray:
        """Return the hot pairs whose trigrams can be routed to this shard, as (w, v) columns."""
        first_shards = self._first_shard(hash_rows(*self.hot_pairs[:2]))
        return self.hot_pairs[
            :2, (shard - first_shards) % self.shards < self.hot_pairs[2]
        ]

    def _first_shard(self, pair_hashes: np.ndarray) -> np.ndarray:
        return (pair_hashes % self.shards).astype(np.int64)

    def _route(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Assign a block's distinct trigrams to shards.

        Return the distinct trigrams, each token's trigram index, and the shard ids and trigram
        indices in packet order.
        """
        trigrams = self.trigrams(block)
        distinct_indices, token_to_trigram = factorize_rows(*trigrams)
        trigrams = trigrams.take(distinct_indices, axis=1)
        pair_hashes = hash_rows(*trigrams[:2])
        shard_ids = self._first_shard(pair_hashes)
        shard_counts = self.of_hot_pairs(pair_hashes, self.hot_pairs[2])
        hot_indices = np.flatnonzero(shard_counts)
        salt = (
            hash_rows(trigrams[2, hot_indices]).astype(np.int64)
            % shard_counts[hot_indices]
        )
        shard_ids[hot_indices] = (shard_ids[hot_indices] + salt) % self.shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        return trigrams, token_to_trigram, shard_ids[order], order


class _ShardRequest:
    """All packets routed to one shard, merged into distinct trigrams."""

    def __init__(self, packets: pa.Table, layout: _Layout):
        self._senders = packets.select(["shard", "block"])
        self._layout = layout
        parts = [
            decompress_integers(data).reshape(4, -1)
            for data in packets["data"].to_pylist()
        ]
        for part in parts:
            np.cumsum(part[0], out=part[0])
        self._ends = np.cumsum([part.shape[1] for part in parts])
        # Store a hot pair in all of its shards, even those with none of its training trigrams.
        parts.append(
            np.pad(layout.hot_pairs_in(packets["shard"][0].as_py()), ((0, 2), (0, 0)))
        )
        parts = np.concatenate(parts, axis=1)
        distinct_indices, self._merged = factorize_rows(*parts[:3])
        self._trigrams = parts[:3].take(distinct_indices, axis=1)
        self._counts = np.bincount(self._merged, weights=parts[3])

    def build(self) -> bytes:
        layout = self._layout
        totals = layout.of_hot_pairs(
            hash_rows(*self._trigrams[:2]), layout.hot_pairs[3]
        )
        return build_trie(
            self._trigrams, self._counts, totals, layout.unigrams, layout.smoothing
        )

    def answer(self, encoded_trie: bytes) -> pa.Table:
        trie = Trie(encoded_trie, self._layout.unigrams, self._layout.smoothing)
        values = trie.lookup(self._trigrams) - LOWEST_VALUE
        values = np.split(values[self._merged], self._ends)[:-1]
        return self._senders.append_column(
            "data", [[compress_integers(part) for part in values]]
        )


def _plan_layout(
    blocks: DataFrame, unigrams: Unigrams, smoothing: Smoothing, shard_tokens: int
) -> _Layout:
    """Choose the shard count, detect hot pairs by sampling, and compute their exact counts."""
    n_shards = _count_tokens(blocks) // shard_tokens + 1
    base_layout = _Layout(
        unigrams, smoothing, n_shards, shard_tokens, np.zeros((4, 0), np.int64)
    )
    sample_rate = min(_SAMPLES_PER_SHARD / shard_tokens, 1)

    def sample_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            w, v, _ = base_layout.trigrams(block)
            mask = (
                np.random.default_rng(block["block"][0].as_py()).random(len(w))
                < sample_rate
            )
            yield pa.record_batch({"w": w[mask], "v": v[mask]})

    sample = blocks.select("block", "tokens").mapInArrow(
        sample_pairs, "w bigint, v bigint"
    )
    hot_pairs = (
        sample.groupBy("w", "v")
        .count()
        .where(col("count") >= _HOT_SAMPLE_THRESHOLD)
        .toArrow()
    )
    if not len(hot_pairs):
        return base_layout
    w, v, sample_counts = map(np.array, hot_pairs.columns)
    pairs = np.stack(
        [w, v, sample_counts // _HOT_SAMPLE_THRESHOLD + 1, np.zeros_like(w)]
    )
    layout = replace(base_layout, hot_pairs=pairs[:, np.argsort(hash_rows(w, v))])

    def count_hot_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_ids = np.arange(layout.hot_pairs.shape[1]) + 1
        for block in _rows(batches):
            hashes = hash_rows(*layout.trigrams(block)[:2])[_training_mask(block)]
            matched_ids = layout.of_hot_pairs(hashes, pair_ids)
            indices, counts = np.unique(
                matched_ids[matched_ids > 0] - 1, return_counts=True
            )
            yield pa.record_batch({"pair": indices, "count": counts})

    block_counts = blocks.drop("doc_ids").mapInArrow(
        count_hot_pairs, "pair bigint, count bigint"
    )
    indices, totals = map(
        np.array, block_counts.groupBy("pair").sum("count").toArrow().columns
    )
    layout.hot_pairs[3, indices] = totals
    return layout


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.select(explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0


def _training_mask(block: pa.Table) -> np.ndarray:
    return np.repeat(cell(block, "learn"), cell(block, "lengths"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
