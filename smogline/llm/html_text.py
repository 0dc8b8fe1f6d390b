"""Main text of web pages by composite text density.

Each element of the page's tree gets a density: its characters per tag,
adjusted by how much of its text is links.  The main text is in the subtree
whose children's densities sum up highest; the least density on the path from
that element to the body is the threshold that separates text from page
furniture around it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
FURNITURE = frozenset("nav header footer aside button select dialog menu".split())
# Words in an element's class, id or role that mark menus, notices, adverts and
# comments.  Layouts use them too, for elements around the whole page.
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|contentinfo|copyright|disqus|footer|header|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|notification|pagination|popup|promo\w*|related|replies|search|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Those of them that mark what others add to a page, not a part of its layout.
REMARKS = re.compile(r"ads?|advert.*|comments?|cookies?|consent|disqus|newsletter|notice|notification|popup|promo.*|replies|sponsor.*|subscribe", re.I)
# Less text than this, without spaces, is no article.
LEAST_TEXT = 40
# A start tag of the first kind ends an open element of the second.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDERS = frozenset("ul ol dl table tbody thead tfoot select article section div body".split())
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Node:
    __slots__ = ("tag", "parent", "mark", "parts", "chars", "links", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, mark: str = ""):
        self.tag, self.parent, self.mark = tag, parent, mark
        self.parts: list[Node | str] = []
        self.chars = self.links = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def parse(source: str) -> Node:
    """The page's tree without scripts, styles and comments.  What may be
    furniture has a mark: the word in its names, or its tag."""
    root = here = Node("body", None)
    at = 0
    for m in _TOKEN.finditer(source):
        if m.start() > at:
            here.parts.append(source[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in ("html", "head", "body"):
            continue
        if m[2]:
            here = _close(here, (tag,), frozenset())
            continue
        if tag in _ENDS_PARAGRAPH:
            here = _close(here, ("p",), _HOLDERS)
        if tag in _CLOSES:
            here = _close(here, _CLOSES[tag], _HOLDERS)
        if tag in VOID:
            here.parts.append(Node(tag, here))
            continue
        mark = tag if tag in FURNITURE or tag == "form" else ""
        if m[4] and not mark and tag not in ("article", "main"):
            words = (FURNITURE_WORDS.search(n[0] or n[1] or n[2]) for n in _NAMED.findall(m[4]))
            mark = next((w[0].strip(" \t\r\n\f_-").lower() for w in words if w), "")
        node = Node(tag, here, mark)
        here.parts.append(node)
        here = node
    if at < len(source):
        here.parts.append(source[at:])
    return root


def _close(here: Node, tags: tuple[str, ...], within: frozenset) -> Node:
    """Where the page goes on once the nearest open element of ``tags`` ends."""
    node = here
    while node.parent is not None:
        if node.tag in tags:
            return node.parent
        if node.tag in within:
            return here
        node = node.parent
    return here


def _visible_chars(root: Node, without: set[Node]) -> int:
    """Unlinked text outside furniture elements and the given ones."""
    chars, waiting = 0, [root]
    for node in waiting:
        for part in node.parts:
            if isinstance(part, str):
                chars += len("".join(part.split()))
            elif part.tag not in FURNITURE and part.tag != "a" and part not in without:
                waiting.append(part)
    return chars


def drop_remarks(root: Node) -> None:
    """Take comments, adverts and notices out of the tree, however long they are,
    unless hardly any text is left without them."""
    nodes = _in_order(root)
    # An element with a main heading or a single article is around the text,
    # whatever its names say; remarks can be articles too, but of many.
    heads, articles = Counter(), Counter()
    for node in reversed(nodes):
        heads[node.parent] += heads[node] + (node.tag in ("h1", "main"))
        articles[node.parent] += articles[node] + (node.tag == "article")
    remarks = {n for n in nodes if REMARKS.fullmatch(n.mark) and not heads[n] and articles[n] != 1}
    if remarks and _visible_chars(root, remarks) >= LEAST_TEXT:
        for node in {n.parent for n in remarks}:
            node.parts = [p for p in node.parts if p not in remarks]


def drop_furniture(root: Node) -> None:
    """Take marked elements out of the tree, except those around the main text.

    Unlinked text counts for the innermost marked element that holds it, or for
    the page.  The one with most text holds the main text; each mark around a
    text makes it count a quarter, as comments can be longer than an article.
    Elements with the same mark, as deep in others, are parts of the same layout."""
    chars, depth, outer = {root: 0}, {root: 0}, {}
    waiting = [(root, root)]
    for node, holder in waiting:
        for part in node.parts:
            if isinstance(part, str):
                chars[holder] += len("".join(part.split()))
            elif part.tag in FURNITURE or part.tag == "a":
                continue
            elif part.mark:
                chars[part], depth[part], outer[part] = 0, depth[holder] + 1, holder
                waiting.append((part, part))
            else:
                waiting.append((part, holder))
    node = max((n for n in chars if chars[n]), key=lambda n: math.log(chars[n]) - depth[n] * math.log(4), default=root)
    layout = set()
    while node is not root:
        layout.add((depth[node], node.mark))
        node = outer[node]
    kept = [root]
    for node in kept:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.mark or (depth.get(p), p.mark) in layout]
        kept.extend(p for p in node.parts if isinstance(p, Node))


def _in_order(root: Node) -> list[Node]:
    """Every element after its parent."""
    found = [root]
    for node in found:
        found.extend(p for p in node.parts if isinstance(p, Node))
    return found


def weigh(root: Node) -> list[Node]:
    """Set each element's density and the sum of its children's."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        text = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        children = [p for p in node.parts if isinstance(p, Node)]
        node.chars = text + sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        node.links = node.chars if node.tag == "a" else sum(c.links for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
    body = root.links / max(1, root.chars)
    for node in nodes:
        if not node.chars:
            continue
        plain, links, tags = max(1, node.chars - node.links), max(1, node.links), max(1, node.tags)
        base = math.log(node.chars * links / plain + body * node.chars + math.e)
        link_share = node.chars / links * tags / max(1, node.link_tags)
        node.density = max(0.0, node.chars / tags * math.log(max(link_share, 1.0 + 1e-9)) / base)
    for node in nodes:
        # A phrase in bold is no part of the page on its own.
        node.total = sum(p.density for p in node.parts if isinstance(p, Node) and p.tag not in INLINE)
    return nodes


def main_nodes(root: Node) -> list[Node]:
    """The subtree of the highest sum.  The sparsest element between it and the
    body sets the threshold: where an element elsewhere is as dense, the subtree
    of the highest sum within it belongs to the text as well."""
    nodes = weigh(root)
    richest = {}
    for node in reversed(nodes):
        within = [richest[id(p)] for p in node.parts if isinstance(p, Node)]
        richest[id(node)] = max([node, *within], key=lambda n: n.total)
    node = richest[id(root)]
    threshold = node.density
    while node.parent is not None:
        node = node.parent
        threshold = min(threshold, node.density)
    chosen = {id(richest[id(n)]) for n in nodes if n.chars and n.density >= threshold}
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if id(node) in chosen:
            found.append(node)
        else:
            waiting.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return found


def blocks(node: Node) -> list[str]:
    """Texts of the node's blocks in page order, each with single spaces."""
    out, current, stack = [], [], [iter(node.parts)]
    ends = [True]

    def finish() -> None:
        text = " ".join(html.unescape("".join(current)).split())
        current.clear()
        if text:
            out.append(text)

    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                finish()
        elif isinstance(part, str):
            current.append(part)
        else:
            block = part.tag not in INLINE
            if block:
                finish()
            stack.append(iter(part.parts))
            ends.append(block)
    return out


def main_text(source: str | None) -> str:
    """Empty for a null page and for one without text."""
    if not source:
        return ""
    root = parse(source)
    drop_remarks(root)
    drop_furniture(root)
    return " ".join(b for node in main_nodes(root) for b in blocks(node))


def extracted(page: Column) -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return texts(page)
