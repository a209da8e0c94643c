"""DuckDB reference SQL for the retail queries."""

from normalform.plans.duckdb_sql import (
    CUSTOMERS,
    DETAILS,
    DISTINCT_LINES,
    INVOICES,
    LINES,
    INVOICE_TIMESTAMP,
    PRODUCTS,
    first_row_per_key,
    nan_to_null,
    strip_sql,
    union_all,
)

RETAIL_CUSTOMERS = f"FROM {CUSTOMERS}"
RETAIL_PRODUCTS = f"FROM {PRODUCTS}"
RETAIL_INVOICES = f"FROM {INVOICES}"
RETAIL_ORDER_DETAILS = f"SELECT * EXCLUDE (line_count) FROM {DETAILS}"

RETAIL_CLEAN_LINES = f"""
SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copies FROM {LINES} GROUP BY ALL
"""

RETAIL_NORMALIZE = f"""
SELECT table_name, row_count, null_cells, coalesce(chars, 0)::BIGINT AS text_chars FROM (
    SELECT 'Customers', count(*), 0, sum(length(country)) FROM {CUSTOMERS}
    UNION ALL
    SELECT 'Products', count(*), count(*) - count(stock_code),
        sum(length(concat(stock_code, description)))
    FROM {PRODUCTS}
    UNION ALL
    SELECT 'Invoices', count(*),
        3 * count(*) - count(invoice_no) - count(invoice_day) - count(invoice_time),
        sum(length(invoice_no))
    FROM {INVOICES}
    UNION ALL
    SELECT 'Order_Details', count(*), count(*) - count(unit_price),
        sum(length(invoice_no || stock_code))
    FROM {DETAILS}
) figures (table_name, row_count, null_cells, chars)
"""

RETAIL_SURROGATE_KEYS = f"""
SELECT row_no,
    if(invoice_no IS NULL, NULL, dense_rank() OVER (ORDER BY invoice_no NULLS LAST)) AS invoice_key,
    if(stock_code IS NULL, NULL, dense_rank() OVER (ORDER BY stock_code NULLS LAST)) AS product_key,
    dense_rank() OVER (ORDER BY country) AS country_key, quantity
FROM {LINES}
"""

# Sum prices as integer millionths and use integer division to avoid double rounding.
RETAIL_CONFORM_TO_SCHEMA = f"""
WITH sums AS (
    SELECT invoice_no, stock_code, coalesce(sum(quantity), 0) AS units, count(unit_price) AS prices,
        sum((try_cast(unit_price::VARCHAR AS DECIMAL(28, 6)) * 1000000)::HUGEINT) AS millionths,
        bool_or(abs(unit_price) >= 1e22) AS is_huge
    FROM {DISTINCT_LINES} WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL
),
means AS (
    SELECT *, sign(millionths) * ((abs(millionths) + 5000 * prices) // (10000 * prices)) AS cents
    FROM sums
)
SELECT invoice_no, stock_code, try_cast(units AS INT) AS quantity,
    if(is_huge, NULL, try_cast(cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(10, 2))) AS unit_price,
    CASE
        WHEN greatest(length(invoice_no), length(stock_code)) > 50 THEN 'key_too_long'
        WHEN quantity IS NULL THEN 'quantity_overflow'
        WHEN unit_price IS NULL AND prices > 0 THEN 'price_overflow'
    END AS problem
FROM means
"""

RETAIL_LOAD_STORED = union_all(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        count(*) FILTER (is_invalid) AS rejected,
        count(*) FILTER (NOT is_invalid AND is_stored) AS skipped,
        count(*) FILTER (NOT is_invalid AND is_stored IS NULL) AS inserted,
        (SELECT count(*) FROM {table}) + inserted AS rows_after
    FROM (SELECT {key}, {is_invalid} AS is_invalid FROM {incoming})
    LEFT JOIN (SELECT {key}, true AS is_stored FROM {table}) USING ({key})
    """
    for table, incoming, key, is_invalid in [
        ("stored_customers", CUSTOMERS, "customer_id", "length(country) > 100"),
        (
            "stored_products",
            PRODUCTS,
            "stock_code",
            "coalesce(length(stock_code) > 50, true)",
        ),
        (
            "stored_invoices",
            INVOICES,
            "invoice_no",
            "coalesce(length(invoice_no) > 50, true)",
        ),
        (
            "stored_details",
            f"({RETAIL_CONFORM_TO_SCHEMA})",
            "invoice_no, stock_code",
            "problem IS NOT NULL",
        ),
    ]
)

PRODUCTS_INSERT_IGNORE = f"""
SELECT *, 'stored' AS origin FROM stored_products
UNION ALL
SELECT *, 'inserted' FROM {PRODUCTS} ANTI JOIN stored_products USING (stock_code)
WHERE stock_code IS NOT NULL
"""

RETAIL_LOAD_CONFLICTS = union_all(
    f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value,
        kept.{column}::VARCHAR AS stored_value, sent.{column}::VARCHAR AS incoming_value, row_no
    FROM {table} kept JOIN {first_row_per_key(LINES, key)} sent USING ({key})
    WHERE stored_value IS DISTINCT FROM incoming_value
    """
    for table, key, column in [
        ("stored_customers", "customer_id", "country"),
        ("stored_products", "stock_code", "description"),
        ("stored_invoices", "invoice_no", "customer_id"),
    ]
)

STORED_PRUNE_ORPHANS = """
WITH removed AS (
    SELECT invoice_no FROM stored_invoices ANTI JOIN stored_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
)
SELECT 'stored_invoices' AS table_name, invoice_no, NULL AS stock_code, 'no_customer' AS reason
FROM removed
UNION ALL
SELECT 'stored_details', invoice_no, stock_code,
    CASE
        WHEN invoice_no NOT IN (SELECT invoice_no FROM stored_invoices) THEN 'no_invoice'
        WHEN invoice_no IN (FROM removed) THEN 'invoice_removed'
        WHEN stock_code NOT IN (SELECT stock_code FROM stored_products) THEN 'no_product'
    END AS reason
FROM stored_details WHERE reason IS NOT NULL
"""

RETAIL_LOSSLESS_JOIN = f"""
SELECT row_no, invoice_no, stock_code,
    line.customer_id != invoice.customer_id AS customer_changed,
    (line.invoice_day, line.invoice_time)
        IS DISTINCT FROM (invoice.invoice_day, invoice.invoice_time) AS moment_changed,
    line.country != buyer.country AS country_changed,
    line.description != product.description AS description_changed
FROM {LINES} line
JOIN {INVOICES} invoice USING (invoice_no)
JOIN {PRODUCTS} product USING (stock_code)
JOIN {CUSTOMERS} buyer ON buyer.customer_id = invoice.customer_id
WHERE customer_changed OR moment_changed OR country_changed OR description_changed
"""

RETAIL_REVENUE_RECONCILE = f"""
WITH amounts AS (
    SELECT 'raw' AS stage, invoice_no, quantity * unit_price AS amount FROM {LINES}
    UNION ALL SELECT 'clean', invoice_no, quantity * unit_price FROM {DISTINCT_LINES}
    UNION ALL SELECT 'detail', invoice_no, quantity * unit_price FROM {DETAILS}
)
SELECT invoice_no,
    count(*) FILTER (stage = 'raw') AS raw_lines,
    count(*) FILTER (stage = 'clean') AS clean_lines,
    count(*) FILTER (stage = 'detail') AS detail_lines,
    coalesce(sum(amount) FILTER (stage = 'raw'), 0) AS raw_total,
    coalesce(sum(amount) FILTER (stage = 'clean'), 0) AS clean_total,
    coalesce(sum(amount) FILTER (stage = 'detail'), 0) AS detail_total
FROM amounts WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

CUSTOMER_COUNTRY_HISTORY = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY moment, row_no) AS place,
        row_number() OVER (PARTITION BY customer_id, country ORDER BY moment, row_no) AS own_place
    FROM (SELECT *, {INVOICE_TIMESTAMP} AS moment FROM retail_rows)
    WHERE customer_id != 0 AND country IS NOT NULL AND moment IS NOT NULL
),
runs AS (
    SELECT customer_id, country, min(place) AS place, min(moment) AS valid_from,
        count(*) AS line_count
    FROM islands GROUP BY customer_id, country, place - own_place
)
SELECT customer_id, row_number() OVER in_order AS version_no, country, valid_from,
    lead(valid_from) OVER in_order AS valid_to, line_count
FROM runs WINDOW in_order AS (PARTITION BY customer_id ORDER BY place)
"""

PRODUCT_BEST_DESCRIPTION = f"""
WITH votes AS (
    SELECT stock_code, {strip_sql("description")} AS text, count(*) AS n, min(row_no) AS since
    FROM retail_rows WHERE text NOT IN ('', 'N/A') GROUP BY ALL
)
SELECT stock_code, coalesce(first(text ORDER BY n DESC, since), 'N/A') AS best_description,
    coalesce(max(n), 0) AS best_votes, coalesce(sum(n), 0)::BIGINT AS total_votes,
    count(text) AS variant_count
FROM (SELECT DISTINCT stock_code FROM retail_rows WHERE stock_code IS NOT NULL)
LEFT JOIN votes USING (stock_code)
GROUP BY stock_code
"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE sold AS (
    SELECT DISTINCT stock_code, description FROM {LINES}
    WHERE quantity > 0 AND unit_price > 0 AND description NOT IN ('', 'N/A')
        AND stock_code IS NOT NULL
),
reached (stock_code, other) AS (
    SELECT stock_code, stock_code FROM retail_rows WHERE stock_code IS NOT NULL
    UNION
    SELECT reached.stock_code, b.stock_code
    FROM reached JOIN sold a ON a.stock_code = other JOIN sold b USING (description)
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY stock_code
"""

REVENUE_BY_COUNTRY_MONTH = """
SELECT country, invoice_month, count(*) AS detail_count,
    count(DISTINCT invoice_no) AS invoice_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS net_revenue
FROM (
    SELECT * REPLACE (coalesce(country, 'Unknown') AS country),
        coalesce(strftime(invoice_day, '%Y-%m'), 'Unknown') AS invoice_month
    FROM stored_details
    LEFT JOIN stored_invoices USING (invoice_no)
    LEFT JOIN stored_customers USING (customer_id)
)
GROUP BY ROLLUP (country, invoice_month) HAVING count(*) > 0
"""

CUSTOMER_PURCHASE_SUMMARY = f"""
SELECT customer_id, count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT stock_code) AS product_count,
    min(invoice_day) AS first_day, max(invoice_day) AS last_day,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS sales_total,
    coalesce(sum(amount) FILTER (amount < 0), 0) AS refund_total
FROM (SELECT *, {nan_to_null("quantity * unit_price")} AS amount FROM {DISTINCT_LINES})
GROUP BY customer_id
"""

RETURNS_MATCH_SALES = f"""
WITH lines AS (SELECT *, {INVOICE_TIMESTAMP} AS moment FROM retail_rows),
sales AS (FROM lines WHERE quantity > 0 AND invoice_no[1] NOT IN ('A', 'C') AND customer_id != 0)
SELECT back.row_no, back.invoice_no, sale.row_no AS sale_row_no, sale.invoice_no AS sale_invoice_no,
    date_diff('second', sale.moment, back.moment) AS gap_seconds
FROM lines back
LEFT JOIN sales sale ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code
    AND sale.moment <= back.moment
WHERE back.invoice_no LIKE 'C%' AND back.quantity < 0
QUALIFY row_number() OVER (PARTITION BY back.row_no ORDER BY sale.moment DESC, sale.row_no DESC) = 1
"""
