"""Schemas of the four retail tables and the transformations that build them from invoice lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from normalform.execution import materialize
from normalform.functions.dates import (
    TIMESTAMP_FORMATS,
    day_of,
    parse_moment,
    build_iso_rewrites,
    format_time_of_day,
)
from normalform.functions.numbers import (
    decimal_mean_in_cents,
    double_mean_in_cents,
    sum_or_zero,
)
from normalform.functions.text import NOT_AVAILABLE
from normalform.operators.cleaning import fill_defaults, replace_nans_with_null
from normalform.operators.columns import columns_of_type, require_columns
from normalform.operators.dedup import (
    deduplicate_rows,
    extract_entity,
    keep_first_of_many,
)
from normalform.operators.exact_means import (
    compute_carries,
    residual_digits,
    truncated_value,
)
from normalform.operators.key_filter import split_by_keys
from normalform.operators.partitioning import KeyLayout
from normalform.schema import ColumnSpec, TableSpec
from normalform.sources.csv_layouts import EXACT_NUMBER, Field, Layout
from normalform.sources.tables import ROW_NO

# Read prices at full precision so that their means can be computed exactly.
LAYOUT = Layout(
    "retail",
    [
        Field("InvoiceNo", "invoice_no"),
        Field("StockCode", "stock_code"),
        Field("Description", "description"),
        Field("Quantity", "quantity", "bigint", integer_text=True),
        Field("InvoiceDate", "invoice_date"),
        Field("UnitPrice", "unit_price", EXACT_NUMBER),
        Field("CustomerID", "customer_id", "bigint"),
        Field("Country", "country"),
    ],
)

GUEST = 0
UNKNOWN = "Unknown"
DEFAULTS = {"customer_id": GUEST, "description": NOT_AVAILABLE, "country": UNKNOWN}

_CUSTOMER_ID = ColumnSpec("customer_id", "INT", sql_name="CustomerID")
_STOCK_CODE = ColumnSpec("stock_code", "VARCHAR(50)", sql_name="StockCode")
_INVOICE_NO = ColumnSpec("invoice_no", "VARCHAR(50)", sql_name="InvoiceNo")

CUSTOMERS = TableSpec(
    "Customers",
    [_CUSTOMER_ID, ColumnSpec("country", "VARCHAR(100)", sql_name="Country")],
    primary_key=["customer_id"],
)
PRODUCTS = TableSpec(
    "Products",
    [_STOCK_CODE, ColumnSpec("description", "TEXT", sql_name="Description")],
    primary_key=["stock_code"],
)
INVOICES = TableSpec(
    "Invoices",
    [
        _INVOICE_NO,
        _CUSTOMER_ID,
        ColumnSpec("invoice_day", "DATE", sql_name="Date"),
        ColumnSpec("invoice_time", "TIME", sql_name="Time"),
    ],
    primary_key=["invoice_no"],
)
ORDER_DETAILS = TableSpec(
    "Order_Details",
    [
        _INVOICE_NO,
        _STOCK_CODE,
        ColumnSpec("quantity", "INT", sql_name="Quantity"),
        ColumnSpec("unit_price", "DECIMAL(10,2)", sql_name="UnitPrice"),
    ],
    primary_key=["invoice_no", "stock_code"],
)

# All tables in load order.
SPECS = (CUSTOMERS, PRODUCTS, INVOICES, ORDER_DETAILS)

# Cleaned lines that match on all of these columns are duplicates.
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
    "moment",
)


def moment(date_formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Parse invoice_date as a timestamp, returning null if it cannot be parsed."""
    return parse_moment(col("invoice_date"), build_iso_rewrites(*date_formats))


def fill_missing_values(flat_df: DataFrame) -> DataFrame:
    """Replace NaN with null and fill missing customer_id, description and country with defaults."""
    return fill_defaults(replace_nans_with_null(flat_df), DEFAULTS)


def clean_lines(
    flat_df: DataFrame, *keep: str, date_formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Fill defaults, parse timestamps and select `keep` and `LINE_COLUMNS`. Does not deduplicate."""
    return (
        fill_missing_values(flat_df)
        .withColumn("moment", moment(date_formats))
        .select(*keep, *LINE_COLUMNS)
    )


def split_timestamp(lines: DataFrame) -> DataFrame:
    """Replace the `moment` timestamp column with invoice_day and invoice_time."""
    date_time_columns = {
        "invoice_day": day_of(col("moment")),
        "invoice_time": format_time_of_day(col("moment")),
    }
    return lines.withColumns(date_time_columns).drop("moment")


# Duplicates do not affect the first line per key, so entity extraction needs no prior deduplication.


def extract_invoice_headers(flat_df: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return each distinct invoice header with its first `order_by` value and line count (`copies`).

    `customers` and `invoices` return the same result for these headers as for the full lines.
    """
    headers = flat_df.select(
        order_by, "invoice_no", "invoice_date", "customer_id", "country"
    )
    return deduplicate_rows(headers, order_by)


def customers(flat_df: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return each customer with the country from their first line. All guests share one ID."""
    return extract_entity(
        fill_missing_values(flat_df),
        "customer_id",
        ["country"],
        order_by,
        keep_first_of_many,
    )


def products(flat_df: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return each stock code with the description from its first line, even if it is 'N/A'."""
    return extract_entity(
        fill_missing_values(flat_df),
        "stock_code",
        ["description"],
        order_by,
        keep_first_of_many,
    )


def invoices(
    flat_df: DataFrame,
    order_by: str = ROW_NO,
    date_formats: Sequence[str] = TIMESTAMP_FORMATS,
) -> DataFrame:
    """Return each invoice with the customer, date and time from its first line."""
    first_lines = extract_entity(
        fill_missing_values(flat_df),
        "invoice_no",
        ["customer_id", "invoice_date"],
        order_by,
    )
    return split_timestamp(
        first_lines.withColumn("moment", moment(date_formats)).drop("invoice_date")
    )


def get_lines_with_keys(
    flat_df: DataFrame, date_formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Return the cleaned lines with a non-null invoice_no and stock_code."""
    keyed_df = flat_df.where(
        col("invoice_no").isNotNull() & col("stock_code").isNotNull()
    )
    return clean_lines(keyed_df, date_formats=date_formats)


def order_detail_aggregates() -> list[Column]:
    """Return the aggregates for deduplicated lines: total quantity and unweighted mean price."""
    return [
        sum_or_zero("quantity").alias("quantity"),
        avg("unit_price").alias("unit_price"),
    ]


def order_details(
    flat_df: DataFrame,
    date_formats: Sequence[str] = TIMESTAMP_FORMATS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate lines and compute `order_detail_aggregates` per invoice and product.

    Duplicates must match on key, quantity and price, which is rare. Only these four columns are
    therefore shuffled (once, by invoice), and full lines are compared only for keys with a match.
    Passing materialized `headers` from `extract_invoice_headers` supplies the invoice sizes and
    saves two scans of the lines.
    """
    key = ORDER_DETAILS.primary_key
    amounts = get_lines_with_keys(flat_df, date_formats).select(
        *key, "quantity", "unit_price"
    )
    if headers is None:
        layout = KeyLayout.of(amounts, ["invoice_no"])
    else:
        layout = KeyLayout.of(
            headers.dropna(subset="invoice_no"), ["invoice_no"], "copies"
        )
    counts = layout.per_key(amounts, lambda df: df.groupBy(*df.columns).count())
    duplicate_keys = counts.where(col("count") > 1).select(*key)

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*key).agg(*order_detail_aggregates())

    duplicate_free_details = layout.per_key(
        amounts, lambda df: aggregate_lines(split_by_keys(df, duplicate_keys)[1])
    )
    duplicate_candidates, _ = split_by_keys(
        flat_df.select(*(field.name for field in LAYOUT.fields)), duplicate_keys
    )
    return duplicate_free_details.union(
        aggregate_lines(
            get_lines_with_keys(duplicate_candidates, date_formats).distinct()
        )
    )


def build_exact_order_details(
    flat_df: DataFrame, date_formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Build order details for a database, with overflow-safe sums and mean prices rounded to cents.

    Input prices can be doubles or numeric strings with any number of decimal places.
    """
    lines = get_lines_with_keys(flat_df, date_formats)
    key = ORDER_DETAILS.primary_key
    price = col("unit_price")
    if "unit_price" in columns_of_type(flat_df, "string"):
        price_parts = {
            "unit_price": truncated_value(price),
            "digits": residual_digits(price),
        }
        lines = lines.withColumns(price_parts).distinct()
        lines = lines.unionByName(
            compute_carries(lines, key, "digits"), allowMissingColumns=True
        )
        mean_price = decimal_mean_in_cents(price, col("carried"))
    else:
        lines = lines.distinct()
        mean_price = double_mean_in_cents(price)
    total_quantity = sum_or_zero(col("quantity").cast("decimal(28,0)"))
    return lines.groupBy(*key).agg(
        total_quantity.alias("quantity"), mean_price.alias("unit_price")
    )


def normalize(
    flat_df: DataFrame,
    order_by: str = ROW_NO,
    *,
    for_database: bool = False,
    date_formats: Sequence[str] = TIMESTAMP_FORMATS,
) -> dict[str, DataFrame]:
    """Return the four tables in load order, using `build_exact_order_details` if `for_database`."""
    require_columns(flat_df, [order_by, *(field.name for field in LAYOUT.fields)])
    headers = materialize(extract_invoice_headers(flat_df, order_by))
    if for_database:
        details = build_exact_order_details(flat_df, date_formats)
    else:
        details = order_details(flat_df, date_formats, headers)
    return {
        CUSTOMERS.name: customers(headers, order_by),
        PRODUCTS.name: products(flat_df, order_by),
        INVOICES.name: invoices(headers, order_by, date_formats),
        ORDER_DETAILS.name: details,
    }
