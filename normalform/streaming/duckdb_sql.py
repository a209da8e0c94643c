"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from normalform.plans.duckdb_sql import DETAILS, INVOICES, LINES, PATIENTS, READINGS

STREAM_ORDER_DETAILS = f"FROM {DETAILS}"

STREAM_PATIENT_VERSIONS = f"FROM {PATIENTS}"

STREAM_INVOICES_INSERT_IGNORE = f"""
FROM stored_invoices
UNION ALL
FROM {INVOICES} ANTI JOIN stored_invoices USING (invoice_no) WHERE invoice_no IS NOT NULL
"""

STREAM_MEASUREMENTS_UPSERT = f"""
SELECT encounter_id, metric_name, arg_max(metric_value, row_no) AS metric_value,
    max(row_no) AS source_row_no
FROM {READINGS} WHERE encounter_id IS NOT NULL AND metric_value IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_QUALITY = f"""
SELECT invoice_day, count(*) AS line_count,
    count(*) FILTER (invoice_no IS NULL OR line.stock_code IS NULL) AS null_key_lines,
    count(*) FILTER (customer_id = 0) AS guest_lines,
    count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS no_amount_lines,
    count(line.stock_code) - count(product.stock_code) AS unknown_product_lines
FROM {LINES} line LEFT JOIN stored_products product ON product.stock_code = line.stock_code
GROUP BY invoice_day
"""
