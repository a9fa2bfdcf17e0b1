"""Main text of web pages, by minimum cut.

The text blocks of a page are gathered into regions (blocks in a row with the
same parent and attributes).  What a classifier holds for and against a region
becomes the capacity of its edges to the two terminals; regions that follow each
other or share a parent are tied by smoothness edges.  The cheapest cut separates
the article from menus, adverts and the like, so an unclear region goes with its
surroundings.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import column

#: Elements whose content is never text of the page.
RAW = "script|style|title|textarea|iframe|xmp|noembed|noframes|annotation|annotation-xml"
HIDDEN = {"noscript", "template", "svg", "canvas", "object", "audio", "video", "select", "button", "datalist", "map"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "output", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    # Formulas run on in their sentence.
    "math", "menclose", "mfenced", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle",
    "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
}
#: Elements that hold an article's own text.
TEXTUAL = {"p", "blockquote", "pre", "figure", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "table", "tr", "td", "th"}
#: Elements that end at the next one of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements beside the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
#: Words in class, id or role that mark what stands beside the article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog", "disqus", "footer", "form", "header", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification", "pager", "pagination", "popup", "promo", "promotion",
    "recommended", "related", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Of these, the words that mark what readers wrote.
READER_WORDS = {"comment", "comments", "disqus", "respond"}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}

#: Capacities: evidence for the article, against it, and the ties between regions.
IN_ARTICLE, BESIDE, LINKED, HEADING = 12.0, 60.0, 6.0, 4.0
NEXT_TO, SAME_PARENT = 0.5, 1.0

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


def _own_words(tag: str, marks: list[tuple[str, str]]) -> set[str]:
    """The words by which an element inside an article can say that it does not belong there.

    Publishing tools make ids from headings and classes from topics, so an element
    of text is only judged by a whole class name, and an id only by the whole of it,
    unless it names the readers.
    """
    words = set()
    for kind, names in marks:
        for name in names.split():
            parts = set(_WORD.findall(name))
            if tag in TEXTUAL:
                words |= {name} if kind != "id" else set()
            elif kind == "id":
                words |= {name} | (parts & READER_WORDS)
            else:
                words |= parts
    return words


class Element:
    """An open element, with what it says about the text inside."""

    __slots__ = ("tag", "marks", "parent", "article", "beside", "marked", "hidden")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        marks = [(kind.lower(), "".join(names).lower()) for kind, *names in _MARKS.findall(attributes)] if "=" in attributes else []
        self.marks = " ".join(names for _, names in marks)
        within = parent is not None and parent.article
        words = _own_words(tag, marks) if within else set(_WORD.findall(self.marks))
        self.hidden = tag in HIDDEN or (parent is not None and parent.hidden)
        beside = tag in ASIDE or any(w in ASIDE_WORDS for w in words)
        if beside and within and (tag == "header" or (tag not in ASIDE and not (ASIDE_WORDS - {"header"}).intersection(words))):
            beside = False  # an article's own header holds its headline
        self.marked = beside
        self.beside = beside or (parent is not None and parent.beside)
        self.article = within or tag in ("article", "main") or any(w in ARTICLE_WORDS for w in words)


def _blocks(page: str) -> Iterator[tuple[Element, str, int]]:
    """(element, text, characters inside links) of every block with text, in page order."""
    here = root = Element("html", "", None)
    parts: list[str] = []
    links, in_link = 0, False

    def block() -> Iterator[tuple[Element, str, int]]:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text and not here.hidden:
            yield here, text, links
        parts.clear()
        links = 0

    for m in _TOKEN.finditer(page):
        token = m[0]
        if token[0] != "<" or token == "<":
            text = html.unescape(token) if "&" in token else token
            parts.append(text)
            if in_link:
                links += len(text)
            continue
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing = bool(m[2] or m[5])
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        yield from block()
        if tag in VOID:
            continue
        if closing:
            at = here
            while at is not root and at.tag != tag:
                at = at.parent
            if at is not root:
                here = at.parent
        else:
            if tag in SELF_CLOSING and here.tag == tag:
                here = here.parent
            here = Element(tag, m[4] or m[7] or "", here)
    yield from block()


def _source_side(towards: list[float], against: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source, by blocking flows."""
    n = len(towards)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for k in range(n):
        # What passes straight through a node needs no search.
        direct = min(towards[k], against[k])
        if towards[k] > direct:
            room[source][k], room[k][source] = towards[k] - direct, 0.0
        if against[k] > direct:
            room[k][sink], room[sink][k] = against[k] - direct, 0.0
    for a, b, tie in ties:
        room[a][b] = room[a].get(b, 0.0) + tie
        room[b][a] = room[b].get(a, 0.0) + tie
    while True:
        # All shortest paths are filled in one pass, so long pages need few passes.
        level = {source: 0}
        queue = deque([source])
        while queue:
            at = queue.popleft()
            for to, free in room[at].items():
                if free > 1e-9 and to not in level:
                    level[to] = level[at] + 1
                    queue.append(to)
        if sink not in level:
            return [k in level for k in range(n)]
        left = [list(edges) for edges in room]
        path = [source]
        while path:
            at = path[-1]
            if at == sink:
                steps = list(zip(path[:-1], path[1:], strict=True))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                path = path[: next(k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9) + 1]
            elif not left[at]:
                path.pop()
                if path:
                    left[path[-1]].pop()
            elif room[at][left[at][-1]] > 1e-9 and level.get(left[at][-1]) == level[at] + 1:
                path.append(left[at][-1])
            else:
                left[at].pop()


def _unwrap(regions: list[tuple[Element, list[str], int]]) -> None:
    """Lift the marks of elements that hold the page, such as a body with class has-sidebar or a form around everything.

    That is an element with more text, apart from links and what is marked further
    inside, than the page has without any mark, if it is the body or a form, or
    if an article or main element is in it.
    """
    while True:
        free, inside, holds = 0, {}, set()
        for element, texts, links in regions:
            size = max(0, sum(map(len, texts)) - links)
            marked, article, at = None, False, element
            while at is not None:
                if at.marked:
                    if marked is not None:
                        break
                    marked = at
                elif marked is None:
                    article = article or at.tag in ("article", "main")
                at = at.parent
            if marked is None:
                free += size
            elif at is None:
                inside[marked] = inside.get(marked, 0) + size
                if article or marked.tag in ("html", "body", "form"):
                    holds.add(marked)
        wrapper = max(holds, key=inside.__getitem__, default=None)
        if wrapper is None or inside[wrapper] <= free:
            return
        wrapper.marked = False
        for element, _, _ in regions:
            at = element
            while at is not None and not at.marked:
                at = at.parent
            element.beside = at is not None


def main_text(page: str) -> str:
    """The article's blocks, one per line, with character references decoded and white space folded."""
    regions: list[tuple[Element, list[str], int]] = []
    key = None
    for element, text, links in _blocks(page):
        own = (element.parent, element.tag, element.marks)
        if own == key:
            regions[-1][1].append(text)
            regions[-1] = (element, regions[-1][1], regions[-1][2] + links)
        else:
            regions.append((element, [text], links))
            key = own
    if not regions:
        return ""
    _unwrap(regions)
    has_article = any(e.article and not e.beside for e, _, _ in regions)
    towards, against, ties = [], [], []
    last_of: dict[Element, int] = {}
    for k, (element, texts, links) in enumerate(regions):
        size = sum(map(len, texts))
        heading = element.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        towards.append((IN_ARTICLE if element.article else 0.0) + min(size / 15, 10.0) + HEADING * heading)
        against.append(BESIDE * element.beside + LINKED * links / size + (IN_ARTICLE if has_article and not element.article else 0.5))
        if k:
            ties.append((k - 1, k, NEXT_TO))
        if element.parent in last_of:
            ties.append((last_of[element.parent], k, SAME_PARENT))
        last_of[element.parent] = k
    kept = _source_side(towards, against, ties)
    return "\n".join(t for keep, (_, texts, _) in zip(kept, regions, strict=True) if keep for t in texts)


def extract_main_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """One row per page: its id, url, `text` and `n_chars` (code points).

    Null and empty pages, and pages without an article, give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [id_col, url_col, "text", "n_chars"]
            )

    read = pages.select(column(pages, id_col).cast("long").alias(id_col), column(pages, url_col).cast("string").alias(url_col), column(pages, html_col).cast("string"))
    return read.mapInArrow(run, f"`{id_col}` long, `{url_col}` string, text string, n_chars long")
