"""DuckDB reference SQL for the exact data quality queries."""

from normalform.plans.duckdb_sql import (
    CAST,
    CATALOGS,
    IMPUTED,
    LINES,
    SHOWS,
    split_list_sql,
    union_all,
)

CHECK_PRIMARY_KEYS = union_all(
    f"""
    SELECT '{name}' AS table_name, key[1] AS key_1, key[2] AS key_2,
        if(list_count(key) < len(key), 'null_key', 'repeated') AS problem,
        count(*) AS row_count, min(row_no) AS first_row_no
    FROM (SELECT [{key}]::VARCHAR[] AS key, row_no FROM {table})
    GROUP BY key HAVING list_count(key) < len(key) OR count(*) > 1
    """
    for name, table, key in [
        ("shows", "title_rows", "show_id"),
        ("shows_actors", CAST, "show_id, item"),
        ("Order_Details", "retail_rows", "invoice_no, stock_code"),
        ("encuentros", "icu_rows", "encounter_id"),
    ]
)

CHECK_FOREIGN_KEYS = union_all(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, {key}::VARCHAR AS missing_key,
        count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """
    for child, key, parent in [
        ("stored_show_actors", "actor_id", "stored_actors"),
        ("stored_invoices", "customer_id", "stored_customers"),
        ("stored_details", "invoice_no", "stored_invoices"),
        ("stored_details", "stock_code", "stored_products"),
    ]
)


def _catalog_names_sql(catalog: str) -> str:
    return f"(SELECT item AS name FROM {CATALOGS} WHERE catalog_name = '{catalog}')"


CHECK_COLUMN_CONSTRAINTS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({required} AND {column} IS NULL) AS null_violations,
        count(*) FILTER (length({column}) > {limit}) AS length_violations,
        max(length({column}))::INT AS longest
    FROM {SHOWS if table == "shows" else _catalog_names_sql(table)}
    """
    for table, column, limit, required in [
        ("shows", "show_id", 20, True),
        ("shows", "show_type", 50, False),
        ("shows", "title", 500, False),
        ("shows", "date_added", 100, False),
        ("shows", "rating", 50, False),
        ("shows", "duration", 100, False),
        ("actors", "name", 500, False),
        ("directors", "name", 255, True),
        ("countries", "name", 100, True),
        ("genres", "name", 100, True),
    ]
)

_FLAT_TABLES = ("title_rows", "retail_rows", "icu_rows")

_COLUMNS = f"""(
    SELECT table_name, column_name, data_type FROM duckdb_columns()
    WHERE table_name IN {_FLAT_TABLES} AND column_name != 'row_no'
)"""

_CELLS = union_all(f"""
    SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_no)))
    """ for table in _FLAT_TABLES)

COLUMN_PROFILE = f"""
WITH counts AS (
    SELECT table_name, column_name, data_type, count(row_no) AS n,
        if(data_type = 'DOUBLE', if(cell = '-0.0', '0.0', nullif(cell, 'nan')), cell) AS value
    FROM {_COLUMNS} LEFT JOIN ({_CELLS}) USING (table_name, column_name) GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_count,
    max(if(value IS NULL, 0, n)) AS top_count,
    (max(length(value)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM counts GROUP BY ALL
"""

LIST_COLUMN_DETECTION = f"""
SELECT table_name, column_name, count(cell) AS filled_cells, count(DISTINCT cell) AS distinct_cells,
    count(*) FILTER (len(items) > 1) AS list_cells,
    coalesce(sum(len(items)), 0)::BIGINT AS item_count,
    list_unique(flatten(list(items)))::BIGINT AS distinct_items,
    coalesce(max(len(items)), 0)::INT AS max_items
FROM {_COLUMNS}
LEFT JOIN (SELECT *, {split_list_sql("cell")} AS items FROM ({_CELLS}) WHERE cell != 'N/A')
    USING (table_name, column_name)
WHERE data_type = 'VARCHAR' GROUP BY ALL
"""

DEPENDENCY_VIOLATIONS = union_all(
    f"""
    SELECT '{key}' AS key_column, '{attribute}' AS attribute_column, {key}::VARCHAR AS key_value,
        count(*) AS row_count, count(DISTINCT {attribute}) AS distinct_values,
        earliest::VARCHAR AS first_seen, count(*) FILTER ({attribute} != earliest) AS differing_rows
    FROM (
        SELECT *, first({attribute}) OVER (PARTITION BY {key} ORDER BY row_no) AS earliest
        FROM {table} WHERE {key} IS NOT NULL AND {attribute} IS NOT NULL
    )
    GROUP BY {key}, earliest HAVING distinct_values > 1
    """
    for table, key, attribute in [
        ("retail_rows", "customer_id", "country"),
        ("retail_rows", "stock_code", "description"),
        ("retail_rows", "invoice_no", "customer_id"),
        ("icu_rows", "patient_id", "gender"),
        ("icu_rows", "patient_id", "ethnicity"),
        ("icu_rows", "icu_id", "icu_type"),
        ("icu_rows", "icu_id", "hospital_id"),
        ("icu_rows", "icu_id", "icu_admit_source"),
    ]
)

REDUNDANCY_REPORT = union_all(
    f"""
    SELECT '{name}' AS entity_name, count(*) AS flat_rows,
        coalesce(sum(chars), 0)::BIGINT AS flat_chars, count(*) FILTER (is_first) AS entity_rows,
        coalesce(sum(chars) FILTER (is_first), 0)::BIGINT AS entity_chars,
        1 - entity_chars / nullif(flat_chars, 0) AS saved_share
    FROM (
        SELECT length({text}) AS chars, row_no = min(row_no) OVER (PARTITION BY {key}) AS is_first
        FROM {table}
    )
    """
    for name, table, key, text in [
        ("Customers", LINES, "customer_id", "country"),
        ("Products", LINES, "stock_code", "description"),
        ("unidades_uci", IMPUTED, "icu_id", "icu_type || icu_admit_source"),
        ("diagnosticos", IMPUTED, "apache_3j_diagnosis", "apache_3j_bodysystem"),
    ]
)
