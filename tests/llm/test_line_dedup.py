"""Test line deduplication, which by default keeps a repeated line only in its first document."""

from normalform.llm import duckdb_sql
from normalform.llm.line_dedup import drop_repeated_lines
from normalform.llm.queries import deduplicated_lines
from tests.llm.corpus import assert_matches_sql, create_dataframe
from tests.support import assert_same_rows


def test_query_matches_sql(spark, any_corpus):
    result = deduplicated_lines(spark, any_corpus)
    assert_matches_sql(result, any_corpus, duckdb_sql.DEDUPLICATED_LINES)


def test_keep_first_false_drops_frequent_lines_from_all_documents(
    spark, like_a_cluster
):
    rows = [
        (1, "menu\npair\none", "a"),
        (2, "two\n MENU\r\npair\nmenu", "b"),
        (3, "menu", "c"),
    ]
    docs = create_dataframe(spark, rows, "doc_id long, text string, lines string")
    assert_same_rows(
        drop_repeated_lines(docs, min_documents=3, min_length=4, keep_first=False),
        [(1, "pair\none", "a", 3, 1), (2, "two\npair", "b", 4, 2), (3, "", "c", 1, 1)],
    )


def test_preserves_line_order_in_long_documents(spark):
    lines = [f"line number {n}" for n in range(60_000)]
    docs = create_dataframe(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    assert drop_repeated_lines(docs).where("doc_id = 2").first().text == "\n".join(
        lines[1::2]
    )
