"""SQL fragments shared by the `duckdb_sql` modules.

Each module defines DuckDB reference SQL over the input tables for the Spark queries in its package.
Constants are named after the corresponding query, and the tests compare their results.
"""

# Regex character class matching all Unicode whitespace.
_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"

METRICS = "COLUMNS('^(d1|h1)_')"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def split_list_sql(expr: str) -> str:
    return f"list_transform(string_split(nullif({expr}, 'N/A'), ', '), lambda x: {strip_sql('x')})"


def nan_to_null(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def quote_literal(expr: str) -> str:
    return f"coalesce('''' || replace({expr}::VARCHAR, '''', '''''') || '''', 'NULL')"


def first_row_per_key(table: str, key: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1)"


def union_all(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


LIST_COLUMNS = {
    "actors": "cast_list",
    "directors": "director",
    "countries": "country",
    "genres": "listed_in",
}

ITEMS = "({})".format(
    union_all(
        f"""SELECT '{catalog}' AS catalog_name, row_no, show_id, unnest({split_list_sql(column)}) AS item
        FROM title_rows"""
        for catalog, column in LIST_COLUMNS.items()
    )
)

CAST = f"(FROM {ITEMS} WHERE catalog_name = 'actors')"

CATALOGS = f"""(
    SELECT *, row_number() OVER (PARTITION BY catalog_name ORDER BY item) AS item_id
    FROM (SELECT DISTINCT catalog_name, item FROM {ITEMS})
)"""

SHOWS = f"""(
    SELECT show_id, show_type, title, coalesce(date_added, 'N/A') AS date_added,
        coalesce(release_year, 0) AS release_year, coalesce(rating, 'N/A') AS rating,
        coalesce(duration, 'N/A') AS duration, description
    FROM {first_row_per_key("title_rows", "show_id")}
)"""

INVOICE_TIMESTAMP = r"""CASE
    WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
END"""

LINES = f"""(
    SELECT row_no, invoice_no, stock_code, coalesce(description, 'N/A') AS description, quantity,
        {nan_to_null("unit_price")} AS unit_price, coalesce(customer_id, 0) AS customer_id,
        coalesce(country, 'Unknown') AS country, ({INVOICE_TIMESTAMP})::DATE AS invoice_day,
        strftime({INVOICE_TIMESTAMP}, '%H:%M:%S') AS invoice_time
    FROM retail_rows
)"""

DISTINCT_LINES = f"(SELECT DISTINCT * EXCLUDE (row_no) FROM {LINES})"

CUSTOMERS = (
    f"(SELECT customer_id, country FROM {first_row_per_key(LINES, 'customer_id')})"
)

PRODUCTS = (
    f"(SELECT stock_code, description FROM {first_row_per_key(LINES, 'stock_code')})"
)

INVOICES = f"""(
    SELECT invoice_no, customer_id, invoice_day, invoice_time FROM {first_row_per_key(LINES, "invoice_no")}
)"""

DETAILS = f"""(
    SELECT invoice_no, stock_code, count(*) AS line_count,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, avg(unit_price) AS unit_price
    FROM {DISTINCT_LINES} WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL
)"""

_TEXT_COLUMN_PATTERN = (
    "ethnicity|gender|icu_admit_source|icu_type|stay_type|apache_3j_bodysystem"
)
_DOUBLE_COLUMNS = "COLUMNS('^(bmi|.*_cm|.*_kg|.*_diagnosis|[dh]1_.*)$')"

IMPUTED = f"""(
    SELECT coalesce(COLUMNS('^(row_no|.*_id|age|elective|d10_score|died)$'), 0) AS "\\0",
        coalesce(COLUMNS('^({_TEXT_COLUMN_PATTERN})$'), 'N/A') AS "\\0",
        coalesce({nan_to_null(_DOUBLE_COLUMNS)}, 0) AS "\\0"
    FROM icu_rows
)"""

PATIENTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY patient_id) AS version_count
    FROM (
        SELECT patient_id, gender, ethnicity, min(row_no) AS since_row_no
        FROM {IMPUTED} GROUP BY ALL
    )
    QUALIFY since_row_no = max(since_row_no) OVER (PARTITION BY patient_id)
)"""

# One row per source row and metric, with null for missing readings.
READINGS = f"""(
    SELECT * REPLACE ({nan_to_null("metric_value")} AS metric_value)
    FROM icu_rows UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN ({METRICS}))
)"""

# The first 1,000 readings, ordered by metric column position, then by row number.
FIRST_READINGS = f"""(
    SELECT row_number() OVER (ORDER BY column_index, row_no)::INT AS position, encounter_id,
        metric_name, metric_value
    FROM {READINGS}
    JOIN duckdb_columns() ON table_name = 'icu_rows' AND column_name = metric_name
    QUALIFY position <= 1000
)"""
