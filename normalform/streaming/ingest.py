"""Exactly-once streaming ingestion of CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    count_if,
    sha2,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from normalform.execution import materialize, resolve_output_path, run_concurrently
from normalform.operators.joins import lookup
from normalform.plans.deliveries.inspection import LAYOUTS
from normalform.sinks.table_set import Load, TableSet
from normalform.sources import csv_layouts
from normalform.sources.csv_files import cell_at, from_contents
from normalform.sources.csv_layouts import Layout
from normalform.sources.tables import stream_table
from normalform.streaming.runner import AVAILABLE_NOW, BatchSteps, Trigger, start

LEDGER = "ledger"
QUARANTINE = "quarantine"

FILES_PER_COMMIT = 100_000


def ingest_files(
    files: DataFrame,
    layouts: Sequence[Layout],
    target: TableSet,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append valid records from incoming files to one table per dataset.

    Bad records go to `quarantine`. The `ledger` records each file as loaded, unusable, or resent
    (a duplicate of an earlier file in the same dataset). Files must arrive in file_id order.
    """

    def ingest_batch(batch: DataFrame, load: Load) -> None:
        digest = unhex(sha2("content", 256)).alias("digest")
        csv_files = from_contents(batch.select("file_id", "dataset", "content", digest))
        incoming_files = csv_files.headers.select(
            "file_id",
            "dataset",
            "digest",
            csv_layouts.is_usable(layouts).alias("usable"),
        )
        statuses = materialize(_classify_files(materialize(incoming_files), load))
        to_load = statuses.where(col("file_status") == "loaded").select("file_id")
        validated = csv_layouts.validate_records(csv_files.only(to_load), layouts)
        records = materialize(
            validated.select(
                "file_id",
                "record_no",
                "dataset",
                "problem",
                "texts",
                _collect_extra_fields(),
            )
        )

        is_valid = col("problem").isNull()
        counts = records.groupBy("file_id").agg(
            count_if(is_valid).alias("loaded_records"),
            count_if(~is_valid).alias("bad_records"),
        )
        rows_by_table = {
            LEDGER: statuses.join(counts, "file_id", "left").fillna(0, counts.columns),
            QUARANTINE: csv_layouts.bad_records(records),
        }
        for layout in layouts:
            valid_records = records.where(is_valid & (col("dataset") == layout.dataset))
            rows_by_table[layout.dataset] = csv_layouts.cast_records(
                valid_records, layout, "other_cells"
            )
        run_concurrently(
            lambda name: load.append(name, rows_by_table[name]), rows_by_table
        )

    return start(
        files,
        target,
        ingest_batch,
        trigger=trigger,
        steps=BatchSteps("file_id", FILES_PER_COMMIT),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new files from raw_files and return the ledger.

    Deduplication keeps the first copy of a file, so the backlog is processed in file_id ranges.
    """
    target = TableSet(spark, resolve_output_path(spark, output, "ingest-stream"))
    ingest_files(
        stream_table(spark, data_dir, "raw_files"), LAYOUTS, target
    ).awaitTermination()
    return target.read(LEDGER).drop("digest")


def _classify_files(incoming_files: DataFrame, load: Load) -> DataFrame:
    """Assign each incoming file a status, checking for duplicates in the batch and the ledger."""
    incoming_digests = incoming_files.select("file_id", "dataset", "digest")
    ledger = load.read_or_empty(LEDGER, like=incoming_digests)
    known_digests = ledger.join(incoming_digests, "digest", "left_semi").select(
        *incoming_digests.columns
    )
    first_seen = (
        incoming_digests.union(known_digests)
        .groupBy("dataset", "digest")
        .agg(F.min("file_id").alias("first"))
    )
    is_duplicate = col("usable") & (col("first") < col("file_id"))
    status = (
        when(is_duplicate, "resent").when(col("usable"), "loaded").otherwise("unusable")
    )
    return lookup(incoming_files, first_seen, ["dataset", "digest"]).select(
        "file_id",
        "dataset",
        status.alias("file_status"),
        when(is_duplicate, col("first")).alias("same_as_file_id"),
        "digest",
    )


def _collect_extra_fields() -> Column:
    """Collect a record's non-null values from columns outside its layout to avoid data loss."""

    def build_extra_field(name: Column, position: Column) -> Column:
        value = cell_at(position)
        is_extra = value.isNotNull() & ~array_contains("positions", position)
        return when(is_extra, struct(name.alias("column_name"), value.alias("value")))

    return array_compact(transform("header", build_extra_field)).alias("other_cells")
