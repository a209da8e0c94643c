"""Score document quality from passage features, training only on document-level labels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from normalform.execution import scratch_scope
from normalform.llm.arrays import rebatch_by_text_size
from normalform.llm.columns import WHITESPACE, null_to_empty
from normalform.llm.gated_attention import ForwardPass, Weights, fit
from normalform.llm.passages import NUM_FEATURES, encode_passages
from normalform.llm.staging import store

_BATCH_BYTES = 4 << 20
_WORD_CHARACTER = f"[^{WHITESPACE}]"


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8_000,
    max_passages: int = 60_000,
) -> Weights:
    """Train on whole documents, joined to their 0 or 1 `labels` on `doc_id`.

    Documents are sampled by a hash of the id, up to `max_documents` documents and `max_passages`
    passages of about a kilobyte each. Multiple labels for one id are averaged, and duplicate rows
    count once. Null ids, null labels and texts without words are ignored. If no training data
    remains, every text that has words scores 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").where(col("text").rlike(_WORD_CHARACTER))
    labelled = texts.join(broadcast(sampled_labels), "doc_id").distinct()

    def to_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            features, bag_sizes = encode_passages(batch["text"])
            doc_features = np.split(features.astype("<f2"), np.cumsum(bag_sizes)[:-1])
            bags = [matrix.tobytes() for matrix in doc_features]
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "size": bag_sizes,
                    "bag": bags,
                }
            )

    with scratch_scope():
        labelled = labelled.withColumn("draw", xxhash64("doc_id", "text"))
        bags = store(
            labelled.mapInArrow(
                to_bags, "draw long, label double, size int, bag binary"
            )
        )
        sample_keys, passage_budget = [], max_passages
        for key, size in (
            bags.select("draw", "size").orderBy("draw").take(max_documents)
        ):
            if size <= passage_budget:
                sample_keys.append(key)
                passage_budget -= size
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(sample_keys, pa.int64())})
        )
        sample = bags.join(broadcast(keys_df), "draw").toArrow().sort_by("draw")

    instances = [
        np.frombuffer(bag.as_buffer(), "<f2")
        .reshape(-1, NUM_FEATURES)
        .astype(np.float32)
        for bag in sample["bag"]
    ]
    return fit(instances, np.array(sample["label"], np.float32), NUM_FEATURES)


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add `score`, the probability of label 1, and each passage's `attention` weight.

    Only `text` is read. A text that is null, empty or has no words is one passage and scores 0.
    Rows are scored independently, and other columns are preserved.
    """
    # Use double precision so that batch composition has a negligible effect on scores.
    weights = Weights(*(weight.astype(np.float64) for weight in weights))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features, bag_sizes = encode_passages(texts)
        output = ForwardPass(weights, features, bag_sizes)
        has_words = pc.match_substring_regex(texts, _WORD_CHARACTER)
        scores = pc.if_else(has_words, output.probabilities, 0)
        attention = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(bag_sizes)), output.attention
        )
        return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])

    @arrow_udf("score double, attention array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.concat_arrays([score_batch(batch["text"]) for batch in batches])

    prediction = score_texts(null_to_empty("text"))
    return docs.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )
