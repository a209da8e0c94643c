"""Long text columns are shuffled only for rows that are potential duplicates."""

import pytest

from normalform.operators import key_filter
from normalform.plans.retail import model as retail
from normalform.plans.titles import model as titles
from tests.support import assert_same_rows, measure_shuffle_metric

ROWS = 5000
TEXT_BYTES = ROWS * 128


@pytest.fixture
def lines(spark):
    """Build invoice lines, duplicating the first exactly and the second with a new description."""
    return spark.range(ROWS + 2).selectExpr(
        f"string(id % {ROWS} div 10) AS invoice_no",
        "string(id % 10) AS stock_code",
        f"sha2(string(if(id = {ROWS}, 0, id)), 512) AS description",
        "1 + id % 2 AS quantity",
        "'1/1/2024 7:00' AS invoice_date",
        "double(id % 5) AS unit_price",
        "7L AS customer_id",
        "'Nowhere' AS country",
    )


def test_order_details_avoids_shuffling_most_descriptions(lines, like_a_cluster):
    assert measure_shuffle_metric(retail.order_details(lines)) < TEXT_BYTES / 4
    assert (
        measure_shuffle_metric(retail.order_details(lines), "shuffleRecordsWritten")
        < ROWS * 1.1
    )


@pytest.mark.parametrize("word_bits", [1, 20])
def test_drops_only_exact_duplicates_regardless_of_bitmap_size(
    lines, monkeypatch, word_bits
):
    monkeypatch.setattr(key_filter, "_WORD_BITS", word_bits)
    expected = [
        (str(n // 10), str(n % 10), 4 if n == 1 else 1 + n % 2, float(n % 5))
        for n in range(ROWS)
    ]
    assert_same_rows(retail.order_details(lines), expected)


def test_shows_without_duplicates_are_not_shuffled(spark, like_a_cluster):
    flat_df = spark.range(ROWS + 2).selectExpr(
        "id AS row_no",
        f"string(nullif(id % {ROWS}, 0)) AS show_id",
        "id AS release_year",
        "sha2(string(id), 512) AS description",
        *(
            f"'x' AS {name}"
            for name in ("show_type", "title", "date_added", "rating", "duration")
        ),
    )
    shows_df = titles.shows(flat_df)
    assert measure_shuffle_metric(shows_df) < TEXT_BYTES / 4
    expected = [(str(n) if n else None, n) for n in range(ROWS)]
    assert_same_rows(shows_df.select("show_id", "release_year"), expected)
