"""Test leak detection against a reference edit distance implementation. All items are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from normalform.llm.decontamination import MatchTolerance, drop_contaminated, find_leaks
from normalform.llm.edit_matching import (
    Pattern,
    PieceIndex,
    find_best_occurrence,
    edit_distances,
)
from normalform.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    replace_random_words,
    create_dataframe,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

WORD_LISTS = st.lists(st.sampled_from(["a", "b", "ab", "c"]), min_size=1, max_size=80)
ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distances(pattern, words):
    column = list(range(len(pattern) + 1))
    for word in words:
        previous, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (word != pattern_word),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        yield column[-1]


@settings(deadline=None, max_examples=300)
@given(WORD_LISTS, WORD_LISTS, st.integers(0, 60))
def test_piece_index_and_bit_parallel_search_match_reference(
    item, words, max_edit_percent
):
    expected = list(reference_edit_distances(item, words))
    assert list(edit_distances(item, words)) == expected

    pattern = Pattern(item, len(item) * max_edit_percent // 100)
    windows = PieceIndex([pattern]).windows(" ".join(words))
    best_match = find_best_occurrence(pattern, words, windows[0]) if windows else None
    if min(expected) > pattern.budget:
        assert best_match is None
    else:
        assert (best_match.distance, best_match.end) == (
            min(expected),
            expected.index(min(expected)) + 1,
        )
        assert (
            min(
                reference_edit_distances(item, words[best_match.start : best_match.end])
            )
            == best_match.distance
        )


def test_finds_exact_fuzzy_and_partial_leaks_regardless_of_slice_size(spark):
    item = generate_text(1, 40).replace(".", "")
    prefix = f"Straße {generate_text(2)} "
    items = [
        (1, item),
        (1, item),
        (None, "Yes, it is"),
        (3, generate_text(3)),
        (4, "..."),
        (5, None),
    ]
    items.append((6, "这是一个用来测试的句子"))
    texts = {
        1: f"{prefix}{item.upper()}!! {item}",
        2: f"{prefix}{replace_random_words(item, 8, seed=1)}".replace(" ", ",\n"),
        3: prefix + " ".join(item.split()[9:22]),
        4: "yes it is.",
        5: "前面，这是一个用于测试的句子。",
        6: f"{prefix} yes it is " + " ".join(item.split()[:10]),
        7: None,
    }
    docs = create_dataframe(spark, list(texts.items()))
    benchmark = create_dataframe(spark, items, ITEMS_SCHEMA)
    leaks = find_leaks(docs, benchmark).collect()
    assert_same_rows(
        [leak[:5] for leak in leaks],
        [
            (1, 1, 40, 40, 0),
            (2, 1, 40, 40, 8),
            (3, 1, 40, 16, 3),
            (4, None, 3, 3, 0),
            (5, 6, 11, 11, 1),
        ],
    )
    [exact_match] = [leak for leak in leaks if leak.doc_id == 1]
    assert texts[1][exact_match.start : exact_match.end] == item.upper()

    assert_same_rows(find_leaks(docs, benchmark, slice_chars=600), leaks)
    clean_docs = drop_contaminated(
        docs, benchmark, MatchTolerance(excerpt_words=None), slice_chars=600
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == [3, 6, 7]


def test_query_finds_exactly_the_leaked_items(spark, medium_dir):
    docs = read_rows(medium_dir, "documents", "doc_id", "text")
    items = read_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (d, i)
        for d, text in docs
        for i, item in items
        if item.casefold() in text.casefold()
    ]
    assert expected
    assert_same_rows(
        benchmark_leaks(spark, medium_dir).select("doc_id", "item_id"), expected
    )


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert_same_rows(
        benchmark_leaks(spark, odd_corpus).select("doc_id", "item_id"), [(None, 1)]
    )
    assert benchmark_leaks(spark, empty_corpus).collect() == []
    assert (
        drop_contaminated(
            create_dataframe(spark, [(1, "a")] * 2),
            create_dataframe(spark, [], ITEMS_SCHEMA),
        ).count()
        == 2
    )
