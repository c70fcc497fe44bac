"""Extraction of a web page's main text by composite text density.

Every element of the page gets a density: its characters per tag, lowered the more of them stand in
links. Menus and link lists score near zero, running text scores high. The element whose children's
densities sum highest holds the article. The lowest density on the way from there up to the body is the
threshold below which parts of that element are left out. Where no article element holds the text,
sections beside it that are as dense as the page belong to the text too.

Elements that can't be article text by their tag or role (menus, forms, scripts and the like) are taken out
first. So are those whose class names say so, unless such an element wraps the page's text: pages often
carry names like ``with-sidebar`` on what surrounds everything. Reader comments go in any case. From an
article element nothing else is left out, lines of links neither.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never article text.
SKIPPED = frozenset("script style noscript template head title nav footer aside form button select textarea iframe "
                    "object embed svg canvas audio video dialog menu".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
                   "tr ul aside".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an open element of the kind ends, up to the nearest of the enclosing ones.
_CLOSED_BY = {"p": (BLOCKS - {"body", "html"}, frozenset("div article section main td th li blockquote body".split()))}
_CLOSED_BY |= {k: (frozenset([k]), frozenset(["ul", "ol", "menu"])) for k in ("li",)}
_CLOSED_BY |= {k: (frozenset(["dd", "dt"]), frozenset(["dl"])) for k in ("dd", "dt")}
_CLOSED_BY |= {k: (frozenset(["td", "th", "tr"]), frozenset(["table"])) for k in ("td", "th")}
_CLOSED_BY |= {"tr": (frozenset(["tr"]), frozenset(["table"]))}
#: Words in a class, id or role that mark page furniture rather than text.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|footer|"
    r"masthead|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social\w*|"
    r"related|recommended|pagination|pager|toolbar|widget\w*|search|skip|"
    r"contentinfo|complementary|navigation|alert)(?:$|[\s_-])", re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|comment\w*list|disqus\w*|replies|respond)(?:$|[\s_-])", re.I)
#: Class names that say what an element has or lacks, not what it is.
_STATED = re.compile(r"(?:^|(?<=\s))(?:no|has|with|without|is|show|hide)[_-]\S+", re.I)
#: Elements of which a page's text has at least one, if the page has any.
_LANDMARKS = frozenset(["article", "main", "h1"])


class _Node:
    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "skipped", "furniture")

    def __init__(self, tag: str, parent: _Node | None, skipped: bool, furniture: bool = False):
        self.tag, self.parent, self.skipped, self.furniture = tag, parent, skipped, furniture
        self.children: list[_Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class _Tree(HTMLParser):
    """Builds the element tree leniently; unclosed elements end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end_implied(tag)
        named = _STATED.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        skipped = (self.at.skipped or tag in SKIPPED or hidden or bool(tag != "main" and _COMMENTS.search(named))
                   or tag == "header" and not self._within("article", "main"))
        node = _Node(tag, self.at, skipped, tag not in ("article", "main") and bool(_FURNITURE.search(named)))
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent is not None and node.tag != tag:
            if node.tag in ("article", "main", "td", "table") and tag not in BLOCKS:
                return  # a stray inline end tag closes nothing outside its block
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _within(self, *tags: str) -> bool:
        node = self.at
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def _end_implied(self, tag: str) -> None:
        """End an open paragraph, item or cell that the new block can't be part of."""
        ended, limits = _CLOSED_BY.get(tag, (frozenset(), frozenset()))
        if tag != "p" and tag not in ("li", "dd", "dt", "td", "th", "tr"):
            ended, limits = frozenset(["p"]), _CLOSED_BY["p"][1]
        elif tag == "p":
            ended = frozenset(["p"])
        node = self.at
        while node.parent is not None and node.tag not in limits:
            if node.tag in ended:
                self.at = node.parent
                return
            node = node.parent


def _in_order(root: _Node) -> list[_Node]:
    """All kept elements, each before what it contains."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.skipped:
            out.append(node)
            todo.extend(c for c in reversed(node.children) if isinstance(c, _Node))
    return out


def _skip_furniture(root: _Node) -> None:
    """Leave out the elements with names of page furniture, but none that wraps the text: more than half of the
    page's characters and all of its landmarks."""
    nodes = _in_order(root)
    if not any(node.furniture for node in nodes):
        return
    holds = {id(node): [sum(len("".join(c.split())) for c in node.children if isinstance(c, str)), node.tag in _LANDMARKS] for node in nodes}
    for node in reversed(nodes):
        if node.parent is not None:
            above, own = holds[id(node.parent)], holds[id(node)]
            above[0], above[1] = above[0] + own[0], above[1] + own[1]
    chars, landmarks = holds[id(root)]
    for node in nodes:
        own = holds[id(node)]
        node.skipped = node.furniture and not (2 * own[0] > chars and own[1] == landmarks)


def _measure(nodes: list[_Node]) -> None:
    """Count characters, tags and their shares in links, then set every element's density."""
    for node in reversed(nodes):
        node.chars += sum(len("".join(c.split())) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if (up := node.parent) is not None:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + share * node.chars + math.e)
            node.density = node.chars / tags * max(0.0, math.log(node.chars / links * tags / link_tags + 1)) / max(base, 1.0)


def _blocks(root: _Node, threshold: float) -> list[str]:
    """The text blocks below ``root`` in page order, without parts less dense than ``threshold`` that are mostly links."""
    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            out.append(text)
        line.clear()

    todo: list[_Node | str | None] = [root]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif not item.skipped and not (item is not root and item.density < threshold and 2 * item.link_chars > item.chars and item.tag in BLOCKS
                                       and (item.tag != "p" or item.link_tags > 1)):
            block = item.tag in BLOCKS
            if block:
                end()
                todo.append(None)
            todo.extend(reversed(item.children))
    end()
    return out


def _has_title(node: _Node) -> bool:
    return any(n.tag == "h1" for n in _in_order(node))


def main_text(html: str | None) -> str:
    """The article of a page: its text blocks, one per line. Empty if the page has no text.

    Character references are decoded and white space inside a block is one space.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _skip_furniture(tree.root)
    nodes = _in_order(tree.root)
    _measure(nodes)
    best, found = -1.0, tree.root
    for node in nodes:
        total = sum(c.density for c in node.children if isinstance(c, _Node) and not c.skipped)
        total += node.density if any(isinstance(c, str) and c.strip() for c in node.children) else 0.0
        if total > best:
            best, found = total, node
    # an article that holds the densest element is wanted whole, with its title
    above, threshold = found, found.density
    while above.parent is not None:
        threshold = min(threshold, above.density)
        if above.tag in ("article", "main") or found.tag not in BLOCKS or found.tag in ("p", "li", "blockquote", "pre"):
            found = above if above.tag in BLOCKS else above.parent
            if above.tag in ("article", "main"):
                threshold = 0.0  # all of it is text
                break
            if found.tag in ("p", "li", "blockquote", "pre"):
                found = found.parent or found
        above = above.parent
    if above.tag not in ("article", "main"):
        inner = found
        while (outer := inner.parent) is not None:
            if any(isinstance(c, _Node) and c is not inner and not c.skipped and c.tag in BLOCKS and c.chars
                   and c.density >= tree.root.density for c in outer.children):
                found = outer
            inner = outer
    # a title usually stands beside the text, not in it
    while found.parent is not None and not _has_title(found) and any(
            isinstance(c, _Node) and not c.skipped and _has_title(c) for c in found.parent.children):
        found = found.parent
    return "\n".join(_blocks(found, threshold))


def extract_main_text(pages: DataFrame, *, id_column: str = "page_id", html: str = "html",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_column``, the columns ``keep``, ``text`` and ``n_chars`` (long) for every row.

    NULL and empty pages give an empty text.
    """
    columns = [id_column, *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], [*columns, "text", "n_chars"])

    rows = pages.select(*columns, html)
    kinds = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes[:-1])
    return rows.mapInArrow(run, f"{kinds}, text string, n_chars long")
