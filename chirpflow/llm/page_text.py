"""The main text of a web page, found by scoring its element tree.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the further out they are. An element's points are discounted
by the share of its text that stands in links. The best element and those of
its siblings that also look like text are kept; menus, headers, footers,
sidebars, notices, adverts, forms and reader comments are left out
wherever they are.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from chirpflow.llm.texts import text_struct

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby
    rb rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold main text.
_LEFT_OUT = frozenset("""head script style template noscript svg math iframe object canvas audio video
    nav header footer aside menu dialog form button select textarea input""".split())
#: Words in a class, id or role that say what an element is for.
_MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    cookie cookies consent gdpr notice notices menu nav navbar navigation breadcrumb breadcrumbs
    header masthead footer contentinfo sidebar complementary comment comments replies disqus""".split())
_NEVER_MARKED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are a paragraph themselves and pass their points on.
_PARAGRAPHS = _HEADINGS | frozenset("p pre li dt dd td th caption figcaption summary address".split())
#: An opening tag ends an open element of these, up to the nearest one of the second kind.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
_AROUND_PARAGRAPHS = frozenset("td th table button object caption".split())
_UNFINISHED = re.compile(r"<(?:!--(?:(?!-->).)*|[a-zA-Z/!?][^<>]*)\Z", re.DOTALL)


class _Element:
    __slots__ = ("tag", "parent", "left_out", "linked", "points", "own", "chars", "link_chars", "kept")

    def __init__(self, tag: str, parent: _Element | None, left_out: bool):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.points = self.own = 0.0
        self.chars = self.link_chars = 0
        self.kept = False

    def density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


class _Page(HTMLParser):
    """Elements in page order, and blocks of text as pieces with their element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("html", None, False)]
        self.open = [self.elements[0]]
        self.blocks: list[tuple[_Element, list[tuple[_Element, str]]]] = []
        self.pieces: list[tuple[_Element, str]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.pieces:
            block = next(e for e in reversed(self.open) if e.tag not in _INLINE)
            self.blocks.append((block, self.pieces))
            self.pieces = []

    def end_open(self, tags, borders) -> None:
        """End the innermost open element of ``tags`` unless one of ``borders`` is inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                if any(e.tag not in _INLINE for e in self.open[i:]):
                    self.end_block()
                del self.open[i:]
                return
            if self.open[i].tag in borders:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag not in _INLINE:
            self.end_open({"p"}, _AROUND_PARAGRAPHS)
            self.end_block()
        if tag in _ENDED_BY:
            self.end_open(*_ENDED_BY[tag])
        if tag in _VOID:
            return
        marked = False
        if attrs and tag not in _NEVER_MARKED:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            marked = bool(names) and not _MARKS.isdisjoint(re.split(r"[^a-z0-9]+", names.lower()))
        element = _Element(tag, self.open[-1], marked or tag in _LEFT_OUT)
        if tag in ("article", "main"):  # what wraps the article is no sidebar, whatever its name
            for around in self.open:
                around.left_out = around.tag in _LEFT_OUT
        self.elements.append(element)
        self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash doesn't end an element that can have content

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.end_open({tag}, ())
        else:
            self.end_open({tag}, _PARAGRAPHS | {"div", "article", "section"})

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def main_text(html: str) -> str:
    """The main text of a page: one line for each block, white space inside
    a block as one space. Empty if the page has no text."""
    page = _Page(_UNFINISHED.sub("", html))
    for e in page.elements[1:]:  # parents come first
        e.left_out |= e.parent.left_out
    blocks = []
    for block, pieces in page.blocks:
        text = " ".join("".join(data for e, data in pieces if not e.left_out).split())
        if text:
            blocks.append((block, text))
            block.chars += len(text)
            block.link_chars += sum(len(data) for e, data in pieces if e.linked and not e.left_out)
            block.own += _points(text)
            around, level = block.parent if block.tag in _PARAGRAPHS and block.parent else block, 0
            while around is not None:
                around.points += _points(text) / (1, 2)[level] if level < 2 else _points(text) / (3 * level)
                around, level = around.parent, level + 1
    if not blocks:
        return ""
    for e in reversed(page.elements[1:]):
        e.parent.chars += e.chars
        e.parent.link_chars += e.link_chars

    best = max(page.elements, key=lambda e: e.points * (1 - e.density()))
    article = best
    while article is not None and article.tag != "article":
        article = article.parent
    best = article or best
    enough = best.points / 5

    def is_text(e: _Element) -> bool:
        return e.density() < 0.5 and (e.tag in _HEADINGS or max(e.points, e.own) >= enough)

    best.kept = True
    for e in page.elements[1:]:
        e.kept |= e.parent.kept or (e.parent is best.parent and e.chars > 0 and is_text(e))
    return "\n".join(text for block, text in blocks
                     if block.kept or (block is best.parent and _points(text) >= enough))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Null and empty pages, and pages without text outside menus and the
    like, have an empty text. Nothing is cut off, however long. Repeated
    rows stay; other columns are ignored.
    """
    found = pages.select("page_id", "url", text_struct(lambda html: (main_text(html),), "text string", "html").alias("page"))
    return found.selectExpr("page_id", "url", "page.text AS text", "CAST(length(page.text) AS bigint) AS n_chars")
