"""Retail tables maintained incrementally from a stream of invoice lines.

Lines can arrive arbitrarily late, so no watermark is set and late data is never dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from normalform.execution import resolve_output_path
from normalform.functions.dates import day_of
from normalform.operators.joins import with_membership
from normalform.operators.merge import rows_to_insert_small_batch
from normalform.plans.retail import model
from normalform.sinks.table_set import Load, TableSet
from normalform.sources.tables import ROW_NO, read_table, stream_table
from normalform.streaming.runner import (
    BATCH_ID,
    BYTES_PER_BATCH,
    AVAILABLE_NOW,
    BatchSteps,
    Trigger,
    start,
)

LINES_PER_COMMIT = 1_000_000_000


def maintain_invoices(
    lines: DataFrame, target: TableSet, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Insert each new invoice into stored_invoices from its first line. Rows are never updated."""

    def insert_new_invoices(batch: DataFrame, load: Load) -> None:
        incoming = model.invoices(batch)
        existing = load.read_or_empty("stored_invoices", like=incoming)
        load.append(
            "stored_invoices",
            rows_to_insert_small_batch(existing, incoming, ["invoice_no"]),
        )

    steps = BatchSteps(ROW_NO, LINES_PER_COMMIT)
    return start(lines, target, insert_new_invoices, trigger=trigger, steps=steps)


def maintain_order_details(
    lines: DataFrame, target: TableSet, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert aggregates into order_details, deduplicating lines across all micro-batches.

    Seen lines and running totals live in the state store, so a batch touches only its own keys.
    """
    primary_key = model.ORDER_DETAILS.primary_key
    details = (
        _pre_deduplicate(model.get_lines_with_keys(lines))
        .dropDuplicates()
        .groupBy(*primary_key)
        .agg(count("*").alias("line_count"), *model.order_detail_aggregates())
    )

    def upsert_batch(updates: DataFrame, load: Load) -> None:
        versioned = updates.withColumn(BATCH_ID, lit(load.batch).cast("long"))
        load.upsert("order_details", versioned, primary_key, BATCH_ID)

    return start(details, target, upsert_batch, output_mode="update", trigger=trigger)


def maintain_daily_quality(
    lines: DataFrame,
    products: DataFrame,
    target: TableSet,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain daily_quality: line counts and data quality issue counts per invoice day."""
    stock_code = col("stock_code")
    metric_conditions = {
        "line_count": lit(True),
        "null_key_lines": col("invoice_no").isNull() | stock_code.isNull(),
        "guest_lines": col("customer_id") == model.GUEST,
        "no_amount_lines": col("quantity").isNull() | col("unit_price").isNull(),
    }
    unknown_product_lines = when(
        stock_code.isNotNull() & ~col("is_stored"), col("line_count")
    ).otherwise(0)

    def update_daily_counts(batch: DataFrame, load: Load) -> None:
        # Aggregate before the join to avoid skew: a hot product contributes one row per day.
        product_counts = (
            model.clean_lines(batch)
            .groupBy(day_of(col("moment")).alias("invoice_day"), stock_code)
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in metric_conditions.items()
                )
            )
        )
        batch_counts = with_membership(
            product_counts, products.select(stock_code), "is_stored"
        ).select(
            "invoice_day",
            *metric_conditions,
            unknown_product_lines.alias("unknown_product_lines"),
        )
        # The table holds the running totals itself; at one row per day, it is cheap to overwrite.
        counts = batch_counts.union(
            load.read_or_empty("daily_quality", like=batch_counts)
        )
        totals = [F.sum(name).alias(name) for name in batch_counts.columns[1:]]
        load.replace("daily_quality", counts.groupBy("invoice_day").agg(*totals))

    return start(lines, target, update_daily_counts, trigger=trigger)


def stream_invoices_insert_ignore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new invoices from retail_rows into a copy of stored_invoices and return it.

    Each invoice comes from its first line, so all pending files are read together and processed
    in row_no ranges.
    """
    target = TableSet(spark, resolve_output_path(spark, output, "invoices-stream"))
    target.seed({"stored_invoices": read_table(spark, data_dir, "stored_invoices")})
    maintain_invoices(
        stream_table(spark, data_dir, "retail_rows"), target
    ).awaitTermination()
    return target.read("stored_invoices")


def stream_order_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update order_details from retail_rows and return the table."""
    target = TableSet(spark, resolve_output_path(spark, output, "details-stream"))
    lines = stream_table(spark, data_dir, "retail_rows", BYTES_PER_BATCH)
    maintain_order_details(lines, target).awaitTermination()
    return target.read("order_details").drop(BATCH_ID)


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily_quality from retail_rows and return the table."""
    target = TableSet(spark, resolve_output_path(spark, output, "quality-stream"))
    lines = stream_table(spark, data_dir, "retail_rows", BYTES_PER_BATCH)
    products = read_table(spark, data_dir, "stored_products")
    maintain_daily_quality(lines, products, target).awaitTermination()
    return target.read("daily_quality")


def _pre_deduplicate(lines: DataFrame) -> DataFrame:
    """Deduplicate lines within each Arrow batch before the shuffle.

    Streaming deduplication has no partial aggregation, so without this all copies of a heavily
    duplicated line would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # Adding zero normalizes -0.0 to 0.0; they would otherwise be distinct state store keys.
    lines = lines.withColumn("unit_price", col("unit_price") + 0.0)
    return lines.mapInArrow(deduplicate_batches, lines.schema)
