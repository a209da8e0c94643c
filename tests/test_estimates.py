"""Approximate results stay within their documented error bounds."""

import pytest

from normalform.plans import duckdb_sql as sql
from normalform.plans.quality import estimates
from tests.support import fetch_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def keys(data_dir, columns, table):
    distinct_keys = fetch_rows(data_dir, f"SELECT DISTINCT {columns} FROM {table}")
    return {key for key in distinct_keys if None not in key}


def test_approx_table_sizes_within_tolerance(spark, data_dir):
    sources = {
        "shows": ("show_id", "title_rows"),
        "Customers": ("customer_id", sql.LINES),
        "Products": ("stock_code", sql.LINES),
        "Invoices": ("invoice_no", sql.LINES),
        "Order_Details": ("invoice_no, stock_code", sql.LINES),
        "pacientes": ("patient_id", sql.IMPUTED),
        "unidades_uci": ("icu_id", sql.IMPUTED),
        "diagnosticos": ("apache_3j_diagnosis", sql.IMPUTED),
        "encuentros": ("encounter_id", sql.IMPUTED),
    }
    for name in sql.LIST_COLUMNS:
        items_sql = f"{sql.ITEMS} WHERE catalog_name = '{name}'"
        sources |= {
            name: ("item", items_sql),
            f"shows_{name}": ("show_id, item", items_sql),
        }
    estimated_sizes = dict(estimates.approx_table_sizes(spark, data_dir).collect())
    assert estimated_sizes.keys() == sources.keys()
    for name, source in sources.items():
        assert estimated_sizes[name] == pytest.approx(
            len(keys(data_dir, *source)), rel=0.05, abs=2
        )


def test_approx_key_overlap_within_tolerance(spark, data_dir):
    sources = {
        "stored_customers": ("customer_id", sql.LINES),
        "stored_products": ("stock_code", sql.LINES),
        "stored_invoices": ("invoice_no", sql.LINES),
        "stored_details": ("invoice_no, stock_code", sql.LINES),
        "stored_patients": ("patient_id", sql.IMPUTED),
    }
    rows = estimates.approx_key_overlap(spark, data_dir).collect()
    assert sorted(row.table_name for row in rows) == sorted(sources)
    for name, stored_count, incoming_estimate, overlap_estimate in rows:
        incoming = keys(data_dir, *sources[name])
        stored = keys(data_dir, sources[name][0], name)
        assert stored_count == len(stored)
        assert incoming_estimate == pytest.approx(len(incoming), rel=0.05, abs=2)
        tolerance = max(0.03 * len(incoming | stored), 2)
        assert abs(overlap_estimate - len(incoming & stored)) <= tolerance
        assert 0 <= overlap_estimate <= min(stored_count, incoming_estimate)


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    hot_keys = estimates.approx_hot_keys(spark, data_dir).collect()
    for table, columns in estimates.KEY_COLUMNS.items():
        for column in columns:
            counts_sql = f"SELECT {column}::VARCHAR, count(*) FROM {table} GROUP BY 1"
            counts = dict(fetch_rows(data_dir, counts_sql))
            total = sum(counts.values())
            counts.pop(None, None)
            rows = {row.key_value: row for row in hot_keys if row.column_name == column}
            assert rows.keys() >= {
                value for value, n in counts.items() if n >= 0.005 * total
            }
            for value, row in rows.items():
                assert counts[value] >= 0.0025 * total and row.table_rows == total
                assert abs(row.estimated_rows - counts[value]) <= 0.0025 * total


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    readings = dict(
        fetch_rows(
            data_dir,
            f"""SELECT metric_name, list(metric_value) FROM {sql.READINGS}
            WHERE metric_value IS NOT NULL GROUP BY 1""",
        )
    )
    rows = estimates.approx_metric_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (m, p) for m in readings for p in (1, 25, 50, 75, 99)
    }
    for metric, percentile, count, estimate in rows:
        values = readings[metric]
        min_rank = sum(v < estimate for v in values) + 1
        max_rank = sum(v <= estimate for v in values)
        tolerance = 0.002 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
