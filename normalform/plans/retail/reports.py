"""Business reports on invoice lines and the stored retail tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    left,
    lit,
    nullif,
    timestamp_diff,
    when,
)

from normalform.functions.dates import day_of
from normalform.functions.numbers import nan_to_null, sum_or_zero
from normalform.operators.joins import as_of_join
from normalform.plans.retail import model
from normalform.sources.tables import ROW_NO, read_table


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue of the stored details by country and month, with subtotals and a grand total.

    Orphan rows are grouped under 'Unknown'. Metrics are pre-aggregated before each join to avoid
    skew from large invoices or high-volume customers.
    """
    details = read_table(spark, data_dir, "stored_details")
    invoices = read_table(spark, data_dir, "stored_invoices")
    customers = read_table(spark, data_dir, "stored_customers")
    invoice_totals = details.groupBy("invoice_no").agg(
        count("*").alias("detail_count"),
        lit(1).alias("invoice_count"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero(col("quantity") * col("unit_price")).alias("net_revenue"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in invoice_totals.drop("invoice_no").columns
    ]
    return (
        invoice_totals.join(invoices, "invoice_no", "left")
        .groupBy(
            "customer_id", date_format("invoice_day", "yyyy-MM").alias("invoice_month")
        )
        .agg(*sum_exprs)
        .join(customers, "customer_id", "left")
        .fillna(model.UNKNOWN, ["country", "invoice_month"])
        .rollup("country", "invoice_month")
        .agg(*sum_exprs)
    )


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recency, frequency and monetary value per customer from deduplicated lines."""
    lines = model.clean_lines(read_table(spark, data_dir, "retail_rows")).distinct()
    amount = col("quantity") * col("unit_price")
    return lines.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        count_distinct("invoice_no").alias("invoice_count"),
        count_distinct("stock_code").alias("product_count"),
        day_of(F.min("moment")).alias("first_day"),
        day_of(F.max("moment")).alias("last_day"),
        sum_or_zero(when(nan_to_null(amount) > 0, amount)).alias("sales_total"),
        sum_or_zero(when(amount < 0, amount)).alias("refund_total"),
    )


def returns_match_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credited return to the latest prior sale for its customer and product, if any.

    Invoice numbers start with C for credits and with A for stock adjustments.
    """
    lines = read_table(spark, data_dir, "retail_rows").withColumns(
        {
            "moment": model.moment(),
            "customer_id": nullif("customer_id", lit(model.GUEST)),
        }
    )
    prefix = left("invoice_no", lit(1))
    quantity = col("quantity")
    join_keys = ["customer_id", "stock_code"]
    columns = [*join_keys, "moment", ROW_NO, "invoice_no"]
    returns = lines.where((prefix == "C") & (quantity < 0)).select(*columns)
    sales = lines.where(~prefix.isin("C", "A") & (quantity > 0)).select(*columns)
    return as_of_join(returns, sales, join_keys, "moment", ROW_NO).select(
        ROW_NO,
        "invoice_no",
        col("match")[ROW_NO].alias("sale_row_no"),
        col("match.invoice_no").alias("sale_invoice_no"),
        timestamp_diff("SECOND", "match.moment", "moment").alias("gap_seconds"),
    )
