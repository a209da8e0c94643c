"""Test held-out language identification accuracy and the rejection of ambiguous predictions."""

import pytest

from normalform.llm.language_id import (
    UNDETERMINED,
    build_dictionaries,
    identify_language,
)
from normalform.llm.queries import document_languages
from tests.llm.corpus import (
    create_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(0 < row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)


def test_narrow_margins_and_ties_are_rejected(spark):
    english = generate_text(1, 400)
    greek = "το γρήγορο καφέ σκυλί πηδάει πάνω από την τεμπέλα γάτα "
    docs = create_dataframe(
        spark,
        [(1, generate_text(2).upper()), (2, greek * 3), (3, "日本語"), (4, "1 + 2")],
    )
    dictionaries = {
        "en": english.encode(),
        "el": greek.encode(),
        "twin": greek.encode(),
    }
    assert_same_rows(
        identify_language(docs, dictionaries).select(
            "doc_id", "language", "best_language"
        ),
        [(1, "en", "en"), (2, "und", "el"), (3, "und", "en"), (4, "und", "und")],
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark):
    rows = [(generate_text(n), "bb" if n % 3 else "aa") for n in range(30)] + [
        ("x", None),
        ("1", "cc"),
    ]
    docs = create_dataframe(spark, rows, LABELLED_SCHEMA)
    dictionaries = build_dictionaries(docs, sample_documents=4, excerpt_chars=50)
    assert list(dictionaries) == ["bb", "aa"]
    assert all(len(content) <= 4 * 52 for content in dictionaries.values())
    duplicated_docs = docs.union(docs).repartition(5)
    assert (
        build_dictionaries(duplicated_docs, sample_documents=4, excerpt_chars=50)
        == dictionaries
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        build_dictionaries(docs, max_languages=1)


def test_duplicate_documents_do_not_change_dictionary(spark):
    rows = [(generate_text(seed), "en") for seed in range(6)]
    baseline, with_duplicates = (
        build_dictionaries(
            create_dataframe(spark, input_rows, LABELLED_SCHEMA), sample_documents=4
        )
        for input_rows in (rows, rows + rows[:1] * 2000)
    )
    assert baseline["en"] and with_duplicates == baseline


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert_same_rows(
        document_languages(spark, odd_corpus).select("doc_id", "lang_pred"),
        [
            (doc_id, "en" if any(map(str.isalpha, text or "")) else "und")
            for doc_id, text in make_edge_case_documents()
        ],
    )
    assert document_languages(spark, empty_corpus).collect() == []
    assert (
        identify_language(create_dataframe(spark, [(1, "text")]), {}).first().language
        == UNDETERMINED
    )
