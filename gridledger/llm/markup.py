"""Extract lines of text from the standard HTML parser's event stream without building a DOM."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements, grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
CONTAINER_TAGS = frozenset("article body div main section td".split())
GROUPING_TAGS = frozenset(
    "address center details dl fieldset figure hgroup hr ol table tr ul".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | PROSE_TAGS | CONTAINER_TAGS | GROUPING_TAGS

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo recommended related replies
    reply respond share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())

# Keywords that mark a class as a layout modifier rather than boilerplate, e.g. "has-sidebar".
LAYOUT_WORDS = frozenset("has layout no with without".split())

NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")
TRUNCATED_MARKUP_RE = re.compile(r"<[A-Za-z/!?]")


@dataclass(eq=False)
class Container:
    """An element containing blocks. Containers with the same ``style`` (tag, class) share a role."""

    style: tuple[str, str]
    parent: Container | None


class Scope(NamedTuple):
    """The parsing context that text inherits from its enclosing elements."""

    tag: str
    block: str
    """The tag of the innermost block."""
    container: Container
    """The parent container of that block."""
    inner_container: Container
    article: Container | None = None
    """The innermost ``article`` or ``main``."""
    furniture: str = ""
    """The tag or keyword that marks this scope as boilerplate, if any."""
    in_link: bool = False
    is_unseen: bool = False


class Line(NamedTuple):
    """A block's text, its non-link character count, and the tag count since the previous line."""

    text: str
    plain_chars: int
    tags: int
    scope: Scope


def _classify_boilerplate(tag: str, attributes: dict[str, str | None]) -> str:
    if tag in BOILERPLATE_TAGS:
        return tag
    if tag in ("html", "body", "main") or not attributes:
        return ""
    # Ignore heading ids: they mirror the heading text, so they can contain any keyword.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        parts = [part.lower() for part in NAME_PART_RE.findall(name)]
        # Article classes also list topics (e.g. "tag-social"), so only check the first part.
        matched_keywords = BOILERPLATE_WORDS.intersection(
            parts[:1] if tag == "article" else parts
        )
        if matched_keywords and LAYOUT_WORDS.isdisjoint(parts):
            return min(matched_keywords)
    return ""


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_RE.search(attributes.get("style") or "")
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        root = Container(("", ""), None)
        self._scopes = [Scope("", "", root, root)]
        self._open = Counter()
        self._parts: list[str] = []
        self._plain_chars = self._tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self._scopes[-1].block, ()):
                self._leave(self._scopes[-1].block)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self.handle_data(" ")
            self._after_break = True
        self._tags += 1
        if tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.is_unseen:
            self._parts.append(data)
            if num_chars := len(data.strip()):
                self._after_break = False
                self._plain_chars += 0 if scope.in_link else num_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` sections as browsers do; the standard parser raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if TRUNCATED_MARKUP_RE.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        (
            _,
            block,
            container,
            inner_container,
            article,
            boilerplate,
            in_link,
            is_hidden,
        ) = self._scopes[-1]
        element_boilerplate = _classify_boilerplate(tag, attributes)
        if tag in BLOCK_TAGS:
            block, container = tag, inner_container
            if tag in CONTAINER_TAGS:
                inner_container = Container(
                    (tag, attributes.get("class") or ""), container
                )
            # Not boilerplate: some pages are wrapped in a form, and an article's header has its title.
            is_title = tag in HEADING_TAGS and article and boilerplate == "header"
            if tag == "main" or (tag, boilerplate) == ("article", "form") or is_title:
                boilerplate = ""
            elif tag == "article" and self._open["article"]:
                boilerplate = "comment"
            elif element_boilerplate and boilerplate in ("", "header"):
                boilerplate = element_boilerplate
            if tag in ("article", "main"):
                article = inner_container
        elif element_boilerplate:
            is_hidden = True
        is_hidden = is_hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        in_link = in_link or (tag == "a" and "href" in attributes)
        scope = Scope(
            tag,
            block,
            container,
            inner_container,
            article,
            boilerplate,
            in_link,
            is_hidden,
        )
        self._scopes.append(scope)
        self._open[tag] += 1

    def _leave(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._scopes[-1].tag in BLOCK_TAGS:
                self._end_line()
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(
                    Line(text, self._plain_chars, self._tags, self._scopes[-1])
                )
                self._tags = 0
            self._parts, self._plain_chars = [], 0


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order. One ``<br>`` is whitespace; two end a block."""
    parser = _LineParser()
    parser.feed(OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines
