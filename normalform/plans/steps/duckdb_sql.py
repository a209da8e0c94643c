"""DuckDB reference queries that define the expected output of each step."""

from normalform.plans.clinical.duckdb_sql import CLINICAL_LOAD_RESTART
from normalform.plans.duckdb_sql import (
    CAST,
    CATALOGS,
    CUSTOMERS,
    FIRST_READINGS,
    IMPUTED,
    ITEMS,
    LINES,
    METRICS,
    INVOICE_TIMESTAMP,
    PATIENTS,
    READINGS,
    SHOWS,
    first_row_per_key,
    quote_literal,
    strip_sql,
    union_all,
)

TABLE_SHAPE = union_all(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
        count(*)::INT AS column_count
    FROM (DESCRIBE {table})
    """ for table in ("title_rows", "retail_rows", "icu_rows"))

PROJECT_COLUMNS = "SELECT patient_id, gender, ethnicity FROM icu_rows"

PROJECT_EXISTING = (
    "SELECT icu_id, icu_type, hospital_id, icu_admit_source FROM icu_rows"
)

DROP_COLUMNS = (
    "SELECT * EXCLUDE (director, cast_list, country, listed_in) FROM title_rows"
)

SPLIT_COLUMNS_BY_PATTERN = f"SELECT row_no, encounter_id, {METRICS} FROM icu_rows"

RENAME_COLUMNS = """
SELECT row_no, apache_3j_diagnosis AS diagnosis_code, apache_3j_bodysystem AS body_system
FROM icu_rows
"""

FILL_TEXT = r"""
SELECT row_no, show_id, show_type, title, release_year, listed_in, description,
    coalesce(COLUMNS('^(director|cast_list|country|date_added|rating|duration)$'), 'N/A') AS "\0"
FROM title_rows
"""

FILL_DEFAULTS = f"""
SELECT * EXCLUDE (invoice_day, invoice_time)
FROM {LINES} JOIN (SELECT row_no, invoice_date FROM retail_rows) USING (row_no)
"""

FILL_CAST_INT = f"""
SELECT row_no, trunc(apache_3j_diagnosis)::BIGINT AS diagnosis_group FROM {IMPUTED}
"""

IMPUTE_BY_TYPE = f"FROM {IMPUTED}"

PARSE_TIMESTAMP = (
    f"SELECT row_no, invoice_date, {INVOICE_TIMESTAMP} AS moment FROM retail_rows"
)

EXTRACT_DATE = f"SELECT row_no, invoice_day FROM {LINES}"

EXTRACT_TIME = f"SELECT row_no, invoice_time FROM {LINES}"

DISTINCT_ROWS = """
SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copies FROM title_rows GROUP BY ALL
"""

DEDUP_KEEP_FIRST = f"FROM {first_row_per_key('retail_rows', 'invoice_no')}"

DEDUP_KEEP_LAST_DISTINCT = """
FROM (SELECT patient_id, gender, ethnicity, min(row_no) AS row_no FROM icu_rows GROUP BY ALL)
QUALIFY row_no = max(row_no) OVER (PARTITION BY patient_id)
"""

EXTRACT_ENTITY = f"""
SELECT stock_code, description, unit_price FROM {first_row_per_key(LINES, "stock_code")}
"""

GROUP_SUM_MEAN = f"""
SELECT invoice_no, stock_code, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    avg(unit_price) AS unit_price
FROM {LINES} WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL
"""

FILTER_PRESENT = (
    "SELECT row_no, show_id, cast_list FROM title_rows WHERE cast_list != 'N/A'"
)

CAST_TO_STRING = "SELECT COLUMNS(*)::VARCHAR FROM title_rows"

SPLIT_LIST = """
SELECT row_no, generate_subscripts(pieces, 1)::INT - 1 AS piece_no, unnest(pieces) AS piece
FROM (SELECT row_no, string_split(nullif(cast_list, 'N/A'), ', ') AS pieces FROM title_rows)
"""

STRIP_WHITESPACE = f"SELECT *, {strip_sql('piece')} AS item FROM ({SPLIT_LIST})"

EXPLODE_MULTIVALUED = f"SELECT show_id, item AS name FROM {CAST}"

DISTINCT_VALUES = f"SELECT DISTINCT item AS name FROM {CAST}"

SORT_BY_NAME = """
SELECT row_number() OVER (ORDER BY actor_name NULLS FIRST, actor_id) AS name_rank, *
FROM stored_actors
"""

DENSE_SURROGATE_IDS = """
SELECT row_number() OVER (ORDER BY invoice_no, stock_code) AS detail_id, * FROM stored_details
"""

BUILD_CATALOG = """
SELECT row_number() OVER (ORDER BY description) AS description_id, description
FROM retail_rows WHERE description IS NOT NULL GROUP BY description
"""

BUILD_BRIDGE = f"""
SELECT DISTINCT stock_code, description_id
FROM retail_rows JOIN ({BUILD_CATALOG}) USING (description)
"""

CATALOG_LOOKUP_JOIN = f"""
SELECT item AS name, show_id, item_id AS director_id
FROM {ITEMS} JOIN {CATALOGS} USING (catalog_name, item) WHERE catalog_name = 'directors'
"""

UNPIVOT_MEASUREMENTS = f"SELECT encounter_id, metric_name, metric_value FROM {READINGS}"

LIMIT_MEASUREMENTS = f"FROM {FIRST_READINGS}"

CONFORM_TO_SCHEMA = f"""
SELECT *,
    CASE
        WHEN show_id IS NULL OR length(show_id) > 20 THEN 'show_id'
        WHEN length(show_type) > 50 THEN 'show_type'
        WHEN length(title) > 500 THEN 'title'
        WHEN length(date_added) > 100 THEN 'date_added'
        WHEN release_year IS NULL THEN 'release_year'
        WHEN length(rating) > 50 THEN 'rating'
        WHEN length(duration) > 100 THEN 'duration'
    END AS column_name,
    CASE
        WHEN show_id IS NULL THEN 'null_key'
        WHEN column_name = 'release_year' THEN 'out_of_range'
        WHEN column_name IS NOT NULL THEN 'too_long'
    END AS rule
FROM (SELECT * REPLACE (try_cast(release_year AS INT) AS release_year) FROM {SHOWS})
"""

CHECK_PRIMARY_KEY = """
SELECT actor_name, if(actor_name IS NULL, 'null_key', 'repeated') AS problem,
    count(*) AS row_count, min(actor_id) AS first_row
FROM stored_actors GROUP BY actor_name HAVING actor_name IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY = """
SELECT stock_code, count(*) AS child_rows
FROM retail_rows ANTI JOIN stored_products USING (stock_code)
WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

INSERT_IGNORE = f"""
FROM stored_customers UNION ALL FROM {CUSTOMERS} ANTI JOIN stored_customers USING (customer_id)
"""

SQL_LITERAL = f"""
SELECT {quote_literal("invoice_no")} AS invoice_no, coalesce(customer_id::VARCHAR, 'NULL') AS customer_id,
    {quote_literal("invoice_day")} AS invoice_day, {quote_literal("invoice_time")} AS invoice_time
FROM stored_invoices
"""

SQL_INSERT_POSITIONAL = f"""
SELECT 'INSERT INTO shows VALUES (' || concat_ws(', ',
    {quote_literal("show_id")}, {quote_literal("show_type")}, {quote_literal("title")}, {quote_literal("date_added")},
    release_year, {quote_literal("rating")}, {quote_literal("duration")}, {quote_literal("description")}
) || ') ON CONFLICT DO NOTHING;' AS statement
FROM {SHOWS}
"""

SQL_INSERT_NAMED = f"""
SELECT 'INSERT INTO pacientes (patient_id, gender, ethnicity) VALUES ('
    || concat_ws(', ', patient_id, {quote_literal("gender")}, {quote_literal("ethnicity")})
    || ') ON CONFLICT DO NOTHING;' AS statement
FROM {PATIENTS}
"""

EXPORT_TABLES = SQL_DUMP_DECLARED = """
SELECT 'Customers' AS table_name, count(*) AS row_count FROM stored_customers
UNION ALL SELECT 'Products', count(*) FROM stored_products
UNION ALL SELECT 'Invoices', count(*) FROM stored_invoices
UNION ALL SELECT 'Order_Details', count(*) FROM stored_details
"""

SQL_DUMP_INFERRED = f"""
SELECT table_name, rows_after_restart AS row_count FROM ({CLINICAL_LOAD_RESTART})
"""
