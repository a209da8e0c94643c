"""Tokenize HTML into a flat sequence of tags and text runs, each annotated with its page zone."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones. On pages without article markup, all tokens are UNMARKED.
ARTICLE = "article"
OUTSIDE = "outside"
UNMARKED = "unmarked"

WORDS, LINK_WORDS = "words", "link words"

# HTML elements grouped by how they are rendered.
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "iframe noscript object script select style svg template textarea title".split()
)
_SIBLING_CLOSED_TAGS = {"li", "dd", "dt", "td", "th", "tr"}

# Tags, ARIA roles and class/id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)"
    r"(ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|dialog|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|popup"
    r"|promo|related|search|share|sidebar|social|sponsor\w*|subscribe)(?![a-z])"
)

# Python's int conversion rejects thousands of digits, so long character references are truncated.
# Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    kind: str  # WORDS, LINK_WORDS, or a tag such as <p>, </p> or <inline>
    zone: str
    furniture: bool
    words: int
    text: str  # the token's contribution to the page text


class _Element(NamedTuple):
    """An open element, including state inherited from its ancestors."""

    name: str = ""
    block: str = ""
    unseen: bool = False
    furniture: bool = False
    article: bool = False
    link: bool = False


def tokenize_html(html: str) -> list[Token]:
    """Tokenize a page, skipping comments and the contents of hidden elements.

    Some sites wrap the entire page in a form, so forms are not treated as boilerplate on pages
    where a form contains the article or navigation.
    """
    html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
    tokenizer = _HtmlTokenizer(html, _BOILERPLATE_TAGS)
    if tokenizer.form_holds_page:
        tokenizer = _HtmlTokenizer(html, _BOILERPLATE_TAGS - {"form"})
    if any(t.zone == ARTICLE and t.words and not t.furniture for t in tokenizer.tokens):
        return tokenizer.tokens
    return [token._replace(zone=UNMARKED) for token in tokenizer.tokens]


class _HtmlTokenizer(HTMLParser):
    def __init__(self, html: str, boilerplate_tags: set[str]):
        super().__init__()
        self.tokens, self.form_holds_page = [], False
        self._furniture_tags = boilerplate_tags
        self._stack = [_Element()]
        self._open = Counter()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("article", "nav") and self._open["form"]:
            self.form_holds_page = True
        block = self._stack[-1].block
        if (
            block == "p"
            and tag in _BLOCK_TAGS
            and tag != "br"
            or block == tag in _SIBLING_CLOSED_TAGS
        ):
            self._close(block)
        element = self._opened(tag, dict(attrs))
        self._add_tag("<{}>", element)
        if tag not in _VOID_TAGS:
            self._stack.append(element)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        element = (
            self._close(tag) if self._open[tag] else self._stack[-1]._replace(name=tag)
        )
        self._add_tag("</{}>", element)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        self._add(
            LINK_WORDS if element.link else WORDS, element, len(data.split()), data
        )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do; the base implementation rejects most of them."""
        return self.parse_bogus_comment(i, report)

    def _opened(self, tag: str, attributes: dict) -> _Element:
        parent = self._stack[-1]
        is_root = tag in ("html", "body")
        is_main = tag == "main" or attributes.get("role") == "main"
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role")))
        ).lower()
        is_boilerplate = tag in self._furniture_tags or bool(
            names and _BOILERPLATE_NAME.search(names)
        )
        return _Element(
            name=tag,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            unseen=parent.unseen or tag in _HIDDEN_TAGS or "hidden" in attributes,
            furniture=(parent.furniture or is_boilerplate) and not (is_main or is_root),
            article=parent.article or is_main or tag == "article",
            link=tag == "a" or parent.link,
        )

    def _close(self, tag: str) -> _Element:
        """Close the innermost open `tag` element and any unclosed descendants."""
        while True:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.name == tag:
                return element

    def _add_tag(self, template: str, element: _Element) -> None:
        name, text = (
            (element.name, " ") if element.name in _BLOCK_TAGS else ("inline", "")
        )
        self._add(template.format(name), element, 0, text)

    def _add(self, kind: str, element: _Element, n_words: int, text: str) -> None:
        if not element.unseen:
            zone = ARTICLE if element.article else OUTSIDE
            self.tokens.append(Token(kind, zone, element.furniture, n_words, text))
