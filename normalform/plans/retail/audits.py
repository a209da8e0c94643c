"""Audits of the information lost when normalizing invoice lines, and queries to preserve it."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    lit,
    when,
    zeroifnull,
)

from normalform.execution import materialize_all, run_concurrently
from normalform.functions.numbers import nan_to_null, sum_or_zero
from normalform.functions.text import NOT_AVAILABLE, is_present_and_nonempty, strip
from normalform.operators.components import find_linked_groups
from normalform.operators.dedup import extract_entity
from normalform.operators.dependencies import value_votes
from normalform.operators.history import build_attribute_history
from normalform.operators.joins import lookup
from normalform.operators.key_filter import split_by_keys
from normalform.operators.partitioning import KeyLayout
from normalform.plans.retail import model
from normalform.sources.tables import ROW_NO, read_table


def retail_lossless_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that change when rebuilt from invoices, customers and products.

    Distinct invoice and product variants are compared first, so that only lines that may have
    a mismatch are shuffled and rebuilt.
    """
    flat = read_table(spark, data_dir, "retail_rows")
    first_lines = extract_entity(
        model.fill_missing_values(flat),
        "invoice_no",
        ["customer_id", "invoice_date"],
        ROW_NO,
    )
    entities = materialize_all(
        {
            "invoices": first_lines.withColumn("moment", model.moment()).drop(
                "invoice_date"
            ),
            "customers": model.customers(flat),
            "products": model.products(flat),
        }
    )
    flags = {
        "customer_changed": "customer_id",
        "moment_changed": "moment",
        "country_changed": "country",
        "description_changed": "description",
    }
    rebuilt = {column: f"rebuilt_{column}" for column in flags.values()}

    def flag_changes(lines: DataFrame) -> DataFrame:
        """Replace each original/rebuilt column pair with a change flag to reduce shuffle size."""
        for flag, name in flags.items():
            if rebuilt[name] in lines.columns:
                changed = ~equal_null(name, rebuilt[name])
                lines = lines.withColumn(flag, changed).drop(name, rebuilt[name])
        return lines

    def find_mismatches(
        variants: DataFrame, table: DataFrame, layout: KeyLayout
    ) -> DataFrame:
        matches = (
            equal_null(name, rebuilt[name])
            for name in variants.columns
            if name in rebuilt
        )
        return layout.join(variants, table).where(~reduce(and_, matches))

    keys = ["invoice_no", "stock_code"]
    invoice_layout, product_layout = run_concurrently(
        lambda key: KeyLayout.of(flat, [key]), keys
    )
    invoices = entities["invoices"].join(entities["customers"], "customer_id")
    invoices, products = (
        t.withColumnsRenamed(rebuilt) for t in (invoices, entities["products"])
    )
    filled = model.fill_missing_values(flat).dropna(subset=keys)
    headers = filled.select(
        "invoice_no", "customer_id", "invoice_date", "country"
    ).distinct()
    descriptions = filled.select("stock_code", "description").distinct()
    header_diffs = find_mismatches(
        headers.withColumn("moment", model.moment()), invoices, invoice_layout
    )
    product_diffs = find_mismatches(descriptions, products, product_layout)
    header_candidates, remaining = split_by_keys(
        filled, header_diffs.select(*headers.columns)
    )
    product_candidates, _ = split_by_keys(
        remaining, product_diffs.select(*descriptions.columns)
    )

    lines = model.clean_lines(
        header_candidates.union(product_candidates), ROW_NO
    ).select(ROW_NO, *keys, *rebuilt)
    lines = flag_changes(
        product_layout.join(
            flag_changes(lookup(lines, invoices, invoice_layout)), products
        )
    )
    return lines.where(greatest(*flags)).select(ROW_NO, *keys, *flags)


def retail_revenue_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and revenue per invoice across raw, deduplicated and detail rows."""
    lines = model.clean_lines(read_table(spark, data_dir, "retail_rows"))
    amount = col("quantity") * col("unit_price")
    occurrences = col("count")
    detail_amount = F.sum(col("quantity").cast("double")) * avg("unit_price")
    per_product = (
        lines.where(col("invoice_no").isNotNull())
        .groupBy(*model.LINE_COLUMNS)
        .count()
        .groupBy("invoice_no", "stock_code")
        .agg(
            F.sum(occurrences).alias("raw_lines"),
            count("*").alias("clean_lines"),
            col("stock_code").isNotNull().cast("long").alias("detail_lines"),
            F.sum(amount * occurrences).alias("raw_total"),
            F.sum(amount).alias("clean_total"),
            when(col("stock_code").isNotNull(), detail_amount).alias("detail_total"),
        )
    )
    metrics = per_product.drop("invoice_no", "stock_code").columns
    return per_product.groupBy("invoice_no").agg(
        *(sum_or_zero(m).alias(m) for m in metrics)
    )


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each non-guest customer's country."""
    lines = read_table(spark, data_dir, "retail_rows").withColumn(
        "moment", model.moment()
    )
    eligible = lines.where(col("customer_id") != model.GUEST).dropna(
        subset=["country", "moment"]
    )
    history = build_attribute_history(
        eligible, "customer_id", "country", "moment", ROW_NO
    )
    return history.withColumnRenamed("row_count", "line_count")


def product_best_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent non-missing description, breaking ties by first use."""
    lines = read_table(spark, data_dir, "retail_rows").where(
        col("stock_code").isNotNull()
    )
    text = col("description")
    stripped = lines.withColumn("description", strip(text))
    return value_votes(
        stripped, "stock_code", when(is_present_and_nonempty(text), text), ROW_NO
    ).select(
        "stock_code",
        coalesce("best.value", lit(NOT_AVAILABLE)).alias("best_description"),
        zeroifnull("best.rows").alias("best_votes"),
        col("row_count").alias("total_votes"),
        col("distinct_values").alias("variant_count"),
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into products using connected components over shared descriptions.

    Only sales lines create edges, because other lines use the description field for notes.
    """
    lines = read_table(spark, data_dir, "retail_rows").where(
        col("stock_code").isNotNull()
    )
    description = col("description")
    is_sale = (col("quantity") > 0) & (nan_to_null(col("unit_price")) > 0)
    edges = lines.withColumn(
        "sold_as", when(is_sale & is_present_and_nonempty(description), description)
    )
    return find_linked_groups(edges, "stock_code", "sold_as").select(
        "stock_code",
        col("group").alias("group_code"),
        col("members").alias("group_size"),
    )
