"""Test main content extraction and boilerplate removal. All pages are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from normalform.llm.html_extraction import (
    find_best_region,
    extract_main_text,
    fit_weights,
)
from normalform.llm.html_tokens import LINK_WORDS, WORDS, tokenize_html
from normalform.llm.queries import page_texts
from normalform.sources.tables import read_table
from tests.llm.corpus import create_dataframe, generate_text, read_rows
from tests.support import assert_same_rows

BODY = generate_text(1)
OTHER = generate_text(2, 200)
MENU_HTML = "<div><ul>" + "<li><a href=/>Some section</a></li>" * 6 + "</ul></div>"
MARKUP_FRAGMENTS = "< > </ <p> </p> <li> <!-- --> <![ <? <script> </script> &# &amp ; a <a x=' <br/>".split()

EXPECTED_TEXT_BY_HTML = {
    f"<header>Site</header><main><h1>A &amp;\n B</h1><p>{BODY}<p>End</main>": f"A & B {BODY} End",
    f"<article><p>{BODY}</p><div class='ad-slot'><p>Buy now</div><p>End</article>": f"{BODY} End",
    f"<article>{BODY}<section id=comments><article>{OTHER}</article></section></article>": BODY,
    f"<article><p>{BODY}</p></article><div><p>{OTHER}</p></div>": BODY,
    f"{MENU_HTML}<div><p>{BODY}</p><p>{OTHER}</p></div>{MENU_HTML}<div>All rights</div>": f"{BODY} {OTHER}",
    f"<body class=nav-open><div class=has-sidebar><p class=notice>Cookies<p>{BODY}": BODY,
    "<article>un<b>bro</b>ken<br>x&nbsp;&#x41;<script>'</p>'</script><!-- y -->": "unbroken x A",
    "<title>Only</title><nav>furniture here</nav><form><p>Sign in</p></form>": "",
    f"<article class='post tag-social category-ads'><p>{BODY}</article>": BODY,
    f"<form><article><p>{BODY}</p></article><button>Send</button></form>": BODY,
    f"<form><nav>{MENU_HTML}</nav><div><p>{BODY}</p></div><footer>Fine print</footer></form>": BODY,
    f"<article><p>{BODY}</p><form><p>Write to us</p></form></article>": BODY,
    "plain text": "plain text",
}


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_find_best_region_returns_maximum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_best_region(scores)]) == max(sums)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*MARKUP_FRAGMENTS, " ", "9" * 5000])).map("".join))
def test_tokenizer_handles_malformed_html(page):
    assert all(token.words == len(token.text.split()) for token in tokenize_html(page))


def test_weights_generalize_to_unseen_layouts(spark, small_dir):
    weights = fit_weights(read_table(spark, small_dir, "pages"))
    assert all(
        (weight > 0) == (feature[0] in (WORDS, LINK_WORDS))
        for feature, weight in weights.items()
    )
    pages = create_dataframe(
        spark, [(page,) for page in EXPECTED_TEXT_BY_HTML], "html string"
    )
    assert dict(extract_main_text(pages, weights).collect()) == EXPECTED_TEXT_BY_HTML


def test_training_on_labelled_pages_improves_extraction(spark):
    def make_labelled_page(seed):
        items = generate_text(seed + 100, 5).split()
        items_html = "".join(f"<li>{item}</li>" for item in items)
        markup = f"<div>Top</div><p>{generate_text(seed)}</p><ol>{items_html}</ol><div>Fine print</div>"
        return markup, " ".join([generate_text(seed), *items])

    train_df = create_dataframe(
        spark,
        [*map(make_labelled_page, range(200)), ("x", None)],
        "html string, main string",
    )
    test_df = create_dataframe(
        spark, [make_labelled_page(999)], "html string, main string"
    )
    result = extract_main_text(test_df, fit_weights(train_df, "main")).first()
    assert result.text == result.main != extract_main_text(test_df, {}).first().text


def test_query_extracts_article_text(spark, any_corpus):
    expected = []
    for page_id, url, page in read_rows(any_corpus, "pages", "page_id", "url", "html"):
        article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, any_corpus), expected)
