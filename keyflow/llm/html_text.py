"""Main text of web pages by composite text density.

A node's density is its characters per tag, lowered the more of its text and tags belong to links.
Summing the densities of a node's children favours the element that holds many dense blocks, the
article, over single dense blocks and over the whole page. Titles, leads and further parts often lie
beside that element or its wrappers. What does belongs to the article, too, if it isn't mostly links
or is as dense as the least dense element between the article and the body.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article's text.
CHROME = frozenset(
    "nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu head title".split()
)
#: Words that mark menus, adverts, notices and comments.
MARKS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|nav\w*|menu\w*|breadcrumbs?|footer|header|masthead|comments?|"
    r"replies|disqus|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|"
    r"recommend\w*|widget|toolbar|pagination|complementary|contentinfo|search)"
)
#: Such a word anywhere in a class, id or role, which counts outside the article.
CHROME_WORDS = re.compile(rf"(?:^|[\s_-]){MARKS}(?:$|[\s_-])", re.I)
#: A whole name made of such a word and words for parts of a page. Within the article only these
#: count, since ids are made from titles there: side-effects, related-work.
CHROME_NAME = re.compile(rf"{MARKS}(?:[_-](?:area|articles?|bar|block|box|buttons?|container|form|inner|links?|list|panel|posts?|section|slot|thread|wrapper))*", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: An open element that a start tag ends, as browsers do.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"tr", "td", "th", "thead"}, "body": {"head"},
}


class Node:
    __slots__ = ("tag", "parent", "children", "chrome", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, chrome: bool = False):
        self.tag, self.parent, self.chrome = tag, parent, chrome
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]
        self.open: Counter = Counter()  # open elements by tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag not in INLINE:
            self._end({"p"}, {"td", "th", "li", "div", "article", "section", "body"})
        if tag in ENDS:
            self._end(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        within = bool(self.open["article"] or self.open["main"])
        chrome = self.at.chrome or tag in CHROME or (tag == "header" and not within)
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if marks and not chrome and tag not in ("body", "article", "main"):
            if not within:
                chrome = bool(CHROME_WORDS.search(marks))
            elif tag != "header" and tag not in HEADINGS:
                chrome = any(map(CHROME_NAME.fullmatch, marks.split()))
        node = Node(tag, self.at, chrome or any(k == "hidden" for k, _ in attrs))
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self._close(node)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _close(self, node: Node) -> None:
        """End an open element and all that it holds."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``within`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        self._close(node)


def _measure(nodes: list[Node]) -> None:
    """Counts and densities of all nodes; parents come before their children in ``nodes``."""
    for node in reversed(nodes):
        if not node.chrome:
            node.chars += sum(len(x.strip()) for x in node.children if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    page = nodes[0]
    share = page.link_chars / max(1, page.chars)
    for node in nodes:
        if node.chars:
            tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            node.density = node.chars / tags * math.log(max(1.0, node.chars / links * tags / link_tags)) / base
    for node in nodes[1:]:
        node.parent.total += node.density


def _beside(children: list[Node | str], inner: Node, threshold: float) -> Iterator[Node | str]:
    """``inner`` and those of its siblings that belong to the article; text and inline elements in a row are judged as one."""
    loose = lambda c: c is not inner and (isinstance(c, str) or c.tag in INLINE)
    for together, run in groupby(children, loose):
        for part in [list(run)] if together else ([c] for c in run):
            chars = sum(len(c.strip()) if isinstance(c, str) else c.chars for c in part)
            links = sum(c.link_chars for c in part if isinstance(c, Node))
            if part[0] is inner or 2 * links <= chars or (not together and part[0].density >= threshold):
                yield from part


def _article(root: Node, nodes: list[Node]) -> Node:
    """The element marked as the article, or the body, reduced to the densest element and what belongs to it."""
    body = next((n for n in nodes if n.tag == "body"), root)
    best = max((n for n in nodes if not n.chrome), key=lambda n: n.total, default=root)
    if not best.total:
        best = max((n for n in nodes if not n.chrome), key=lambda n: n.density, default=root)
    path, node = [best], best
    while node is not body and node.parent:
        node = node.parent
        path.append(node)
    # Within the innermost element that is marked as the article everything counts, and around it, up to
    # the outermost one, what belongs to it.
    marked = [i for i, n in enumerate(path) if n.tag in ("article", "main")]
    if marked:
        path = path[marked[0] : marked[-1] + 1]
    threshold = min(n.density for n in path)
    for inner, outer in zip(path, path[1:]):
        outer.children = list(_beside(outer.children, inner, threshold))
    return path[-1]


def _blocks(node: Node) -> Iterator[str]:
    """Texts of the blocks under ``node`` in page order, white space not yet reduced."""
    parts: list[str] = []
    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            yield "".join(parts)
            parts = []
        elif isinstance(item, str):
            parts.append(item)
        elif not item.chrome:
            inline = item.tag in INLINE
            if item.tag == "br":
                parts.append(" ")
            stack += ([] if inline else [None]) + item.children[::-1] + ([] if inline else [None])
    yield "".join(parts)


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, or an empty text if there is none.

    Character references are decoded and white space inside a block becomes one space. Null and
    empty pages have no text; a page without tags is one block.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _measure(tree.nodes)
    lines = (" ".join(block.split()) for block in _blocks(_article(tree.root, tree.nodes)))
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``text``; other columns stay, but for one named ``text``."""
    pages = pages.drop("text") if html_col != "text" else pages
    kept = [c for c in pages.columns if c != html_col]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, "text"])

    return pages.mapInArrow(work, pages.select(*kept, F.lit("").alias("text")).schema)
