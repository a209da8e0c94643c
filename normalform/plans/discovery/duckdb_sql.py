"""Brute-force DuckDB reference SQL for the discovery queries."""

from itertools import combinations, permutations

from normalform.plans.duckdb_sql import nan_to_null, union_all

_LINES = f"""(
    SELECT * EXCLUDE (row_no) REPLACE ({nan_to_null("unit_price")} AS unit_price) FROM retail_rows
)"""

_LINE_COLUMNS = "country customer_id description invoice_date invoice_no quantity stock_code unit_price".split()

_ENTITY_COLUMNS = """
apache_3j_bodysystem apache_3j_diagnosis ethnicity gender hospital_id icu_admit_source icu_id
icu_type patient_id
""".split()

_STORED_COLUMNS = {
    "stored_actors": ("actor_id", "actor_name"),
    "stored_customers": ("customer_id", "country"),
    "stored_products": ("stock_code", "description"),
    "stored_invoices": ("invoice_no", "customer_id", "invoice_time"),
    "stored_patients": ("patient_id", "gender", "ethnicity"),
    "stored_show_actors": ("show_id", "actor_id"),
    "stored_details": ("invoice_no", "stock_code"),
}


def _column_combinations(columns: list[str], max_size: int) -> list[str]:
    return [
        ",".join(cols)
        for size in range(max_size)
        for cols in combinations(columns, size + 1)
    ]


def _group_counts_sql(table: str, determinant: str, dependent: str) -> str:
    return f"""(
        SELECT sum(n) AS size, max(n) AS kept
        FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM {table} GROUP BY ALL)
        GROUP BY {determinant}
    )"""


DEPENDENCY_STRENGTH = union_all(f"""
    SELECT '{lhs}' AS determinant, '{rhs}' AS dependent, count(*) AS group_count,
        count(*) FILTER (size > kept) AS violating_groups,
        coalesce(sum(size - kept), 0)::BIGINT AS rows_to_remove,
        coalesce(1 - rows_to_remove / sum(size), 1) AS strength
    FROM {_group_counts_sql(_LINES, lhs, rhs)}
    """ for lhs, rhs in permutations(_LINE_COLUMNS, 2))

_VALID_DEPENDENCIES = union_all(
    union_all(
        f"""
        SELECT '{lhs}' AS determinant, '{rhs}' AS dependent,
            sum(size - kept)::BIGINT AS rows_to_remove
        FROM {_group_counts_sql("encounters", lhs, rhs)} HAVING 100 * rows_to_remove <= 5 * sum(size)
        """
        for lhs in _column_combinations(
            [name for name in _ENTITY_COLUMNS if name != rhs], 3
        )
    )
    for rhs in _ENTITY_COLUMNS
)

MINIMAL_DEPENDENCIES = f"""
WITH encounters AS (
    SELECT * REPLACE ({nan_to_null("apache_3j_diagnosis")} AS apache_3j_diagnosis) FROM icu_rows
),
holding AS MATERIALIZED ({_VALID_DEPENDENCIES})
FROM holding WHERE NOT EXISTS (
    FROM holding other
    WHERE other.dependent = holding.dependent AND other.determinant != holding.determinant
        AND list_has_all(split(holding.determinant, ','), split(other.determinant, ','))
)
"""

_DISTINCT_COUNTS = union_all(
    f"SELECT '{key}' AS key_columns, count(*) AS n FROM (SELECT DISTINCT {key} FROM lines)"
    for key in _column_combinations(_LINE_COLUMNS, len(_LINE_COLUMNS))
)

MINIMAL_KEYS = f"""
WITH lines AS {_LINES},
near_keys AS MATERIALIZED (
    SELECT key_columns, len(split(key_columns, ','))::INT AS key_size, n AS distinct_count,
        max(n) OVER () AS row_count
    FROM ({_DISTINCT_COUNTS}) QUALIFY 100 * n >= 95 * row_count AND n > 0
)
FROM near_keys WHERE NOT EXISTS (
    FROM near_keys other
    WHERE other.key_size < near_keys.key_size
        AND list_has_all(split(near_keys.key_columns, ','), split(other.key_columns, ','))
)
"""

_STORED_VALUES = union_all(f"""
    SELECT DISTINCT '{table}' AS table_name, '{table}.{column}' AS name, typeof({column}) AS type,
        {column == columns[0]} AS is_first, {column}::VARCHAR AS value
    FROM {table} WHERE {column} IS NOT NULL
    """ for table, columns in _STORED_COLUMNS.items() for column in columns)

INCLUSION_DISCOVERY = f"""
WITH cells AS (SELECT *, count(*) OVER (PARTITION BY name) AS n FROM ({_STORED_VALUES}))
SELECT child.name AS child_column, parent.name AS parent_column, child.n AS child_values,
    count(*) AS shared_values, count(*) / child.n AS containment,
    100 * count(*) >= 95 * child.n AS is_candidate
FROM cells child JOIN cells parent USING (type, value)
WHERE parent.is_first
    AND parent.table_name NOT IN (child.table_name, 'stored_show_actors', 'stored_details')
GROUP BY child.name, parent.name, child.n
"""
