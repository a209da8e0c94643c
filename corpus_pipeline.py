"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns. Null ids, null
languages and duplicate rows are handled as each operator documents. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from normalform.llm.columns import unnest_row, nest_row
from normalform.llm.decontamination import drop_contaminated
from normalform.llm.line_dedup import drop_repeated_lines
from normalform.llm.near_dedup import drop_near_duplicates
from normalform.llm.packing import pack_pieces
from normalform.llm.quality_rules import evaluate_quality, fit_profiles
from normalform.llm.queries import SEQUENCE_LENGTH, training_pieces
from normalform.llm.staging import stage, store
from normalform.session import get_session
from normalform.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or match no language profile.

    Null and empty texts count as too short.
    """
    evaluated = evaluate_quality(nest_row(docs, text=col("text")), fit_profiles(docs))
    return unnest_row(evaluated.where("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in its first document, and recompute `n_chars`.

    Documents left blank by deduplication are dropped. Null texts are kept as empty strings.
    """
    deduped = drop_repeated_lines(
        nest_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    retained = deduped.where((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return unnest_row(
        retained, **{c: expr for c, expr in updates.items() if c in docs.columns}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Empty texts are never clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token `ids` and position.

    An empty text produces only a separator token.
    """
    packed = pack_pieces(training_pieces(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


@stage
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, filter_stage in filter_stages:
        docs = store(filter_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
