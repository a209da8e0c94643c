import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    documents = [
        (doc_id, text, None if index % 5 == 4 else "en", None, None)
        for index, (doc_id, text) in enumerate(corpus.make_edge_case_documents())
    ]
    article = (
        f"<nav>Home</nav><article><p>{corpus.generate_text(5, 30_000)}</p></article>"
    )
    pages = [
        (1, "http://a.com/", article),
        (None, None, None),
        (2, "", ""),
        (2, "", ""),
    ]
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=documents,
        labels=[
            (1, 1),
            (1, 0),
            (None, 1),
            (4, 1),
            (6, None),
            (9, 0),
            (10, 1),
            (2**40, 1),
        ],
        benchmark=[
            (1, corpus.generate_text(3, 30)),
            (1, corpus.generate_text(3, 30)),
            (None, None),
            (2, ""),
        ],
        pages=pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["medium_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
