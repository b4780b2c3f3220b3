"""The main text of web pages, by boosted trees over DOM nodes and a consistent choice of subtrees."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.boosting import BoostedTrees

#: At most so many pages teach the trees.
SAMPLE = 400
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "head", "template", "noscript", "iframe", "object", "svg", "select", "textarea", "button",
          "title"}
#: Elements that can stand in a page's head; any other one, or text, ends it where its end tag is left out.
HEAD_TAGS = {"head", "base", "link", "meta", "title", "noscript", "script", "style", "template"}
#: Elements that a new element of the same group ends.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "body", "aside", "nav", "footer", "header",
           "blockquote", "figure", "form"}
#: Words in class, id and role attributes that pages use for parts beside the article, and for the article.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "links", "login", "menu", "meta",
               "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo",
               "recommended", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social",
               "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget"}
ARTICLE_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
ASIDE_TAGS = {"nav", "footer", "aside", "header", "menu", "dialog"}
ARTICLE_TAGS = {"article", "main"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "td", "figcaption", "dd", "dt"}


class Node:
    __slots__ = ("tag", "words", "parent", "children", "items", "depth", "chars", "linked", "nodes", "hidden")

    def __init__(self, tag: str, words: frozenset[str], parent: Node | None, hidden: bool = False):
        self.tag, self.words, self.parent, self.hidden = tag, words, parent, hidden
        self.children: list[Node] = []
        self.items: list = []  # texts and child nodes in page order
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.linked = self.nodes = 0


class Tree(HTMLParser):
    """Block elements as nodes; text of inline elements belongs to the block around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", frozenset(), None)
        self.silent: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent == ["head"] and tag not in HEAD_TAGS:
            self.silent.clear()
        if self.silent:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "a":
            self.links += 1
        if tag in SILENT or tag in INLINE or tag in ("html", "body"):
            if tag == "br":
                self.handle_data(" ")
            return
        ended = CLOSES.get(tag, {"p"} if tag in HOLDERS or tag in TEXT_TAGS or tag == "hr" else set())
        node = self.at
        while node.parent and node.tag not in HOLDERS:
            if node.tag in ended:
                self.at = node.parent
            node = node.parent
        given = dict(attrs)
        words = frozenset(re.findall(r"[a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()))
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in (given.get("style") or "").replace(" ", "")
        node = Node(tag, words, self.at, hidden)
        self.at.children.append(node)
        self.at.items.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in ("html", "body"):
            return
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if not self.silent:
            self.at.items.append(data)
            self.at.chars += len(data)
            self.at.linked += len(data) * bool(self.links)


def nodes_of(html: str | None) -> list[Node]:
    """All nodes of a page, parents first, with text lengths and node counts of whole subtrees."""
    nodes = [Tree(html or "").root]
    for node in nodes:
        nodes.extend(node.children)
    for node in reversed(nodes):
        node.nodes += 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.nodes += node.nodes
    return nodes


def aside(node: Node, total: int) -> bool:
    """Whether the element stands beside an article; a form does unless it is wrapped around half of the page's text."""
    return node.tag in ASIDE_TAGS or node.tag == "form" and 2 * node.chars < total


def features(nodes: list[Node]) -> np.ndarray:
    """Density of the subtree, attribute words, element, depth, and how the node compares with its siblings."""
    total = nodes[0].chars or 1
    alike = {id(node): Counter(c.tag for c in node.children or [node]) for node in nodes if node.children or not node.parent}
    rows = []
    for node in nodes:
        parent = node.parent or node
        siblings = parent.children or [node]
        rows.append((
            node.chars / node.nodes, node.linked / (node.chars or 1), node.chars / total, node.nodes, node.depth,
            len(node.words & ASIDE_WORDS), len(node.words & ARTICLE_WORDS), aside(node, total),
            node.tag in ARTICLE_TAGS, node.tag in TEXT_TAGS, len(siblings), node.chars / (parent.chars or 1),
            len(parent.words & ASIDE_WORDS), parent.tag in ASIDE_TAGS, parent.tag in ARTICLE_TAGS,
            alike[id(parent)][node.tag] / len(siblings)))
    return np.array(rows, float)


def marked(nodes: list[Node]) -> np.ndarray | None:
    """What a page's own markup says of its nodes: 1 in the article, 0 beside it; None without an article element."""
    said: dict[int, int] = {}
    for node in nodes:
        above = said[id(node.parent)] if node.parent else 0
        beside = aside(node, nodes[0].chars) or node.words & ASIDE_WORDS
        said[id(node)] = int((above or node.tag in ARTICLE_TAGS) and not beside)
    values = np.array([said[id(n)] for n in nodes])
    return values if values.any() else None


def chosen(nodes: list[Node], odds: np.ndarray) -> set[int]:
    """Nodes that belong to the article, as one consistent choice for the whole tree.

    On the way down a page may enter the article once and leave it once: parts
    beside the article inside it stay out with all they hold. Of all such
    choices the one with the largest sum of log-odds is taken.
    """
    before, inside, after = 0, 1, 2
    place = {id(n): k for k, n in enumerate(nodes)}
    gain = np.zeros((len(nodes), 3))
    for k in range(len(nodes) - 1, -1, -1):
        node = nodes[k]
        below = [gain[place[id(c)]] for c in node.children]
        gain[k, after] = -odds[k] + sum(g[after] for g in below)
        gain[k, inside] = (-1e9 if node.hidden else odds[k]) + sum(max(g[inside], g[after]) for g in below)
        gain[k, before] = -odds[k] + sum(max(g[before], g[inside]) for g in below)
    states = {}
    for k, node in enumerate(nodes):
        above = states[id(node.parent)] if node.parent else before
        options = {before: (before, inside), inside: (inside, after), after: (after,)}[above]
        states[id(node)] = max(options, key=lambda s: gain[k, s])
    return {k for k, state in states.items() if state == inside}


def written(root: Node, kept: set[int]) -> str:
    """Texts of the kept nodes, a line per block, with white space inside a block as one space."""
    lines, run = [], []

    def end() -> None:
        line = " ".join("".join(run).split())
        run.clear()
        if line:
            lines.append(line)

    stack = [(root, iter(root.items))]
    while stack:
        node, items = stack[-1]
        item = next(items, None)
        if item is None:
            end()
            stack.pop()
        elif isinstance(item, Node):
            end()
            stack.append((item, iter(item.items)))
        elif id(node) in kept:
            run.append(item)
    return "\n".join(lines)


def train(pages: DataFrame, html: str = "html", sample: int = SAMPLE) -> BoostedTrees:
    """Trees that learn from pages whose markup names the article, without being told of them which element it is.

    Takes up to ``sample`` distinct pages, in the order of a hash. Each page is
    learned twice, once as it is and once with the names of article elements
    hidden, so that pages without such elements are read by density, depth
    and siblings. Its article's nodes are learned once more as they would look
    under a name for parts beside the article: there they are left out.
    """
    rows = (pages.select(F.col(html).alias("html"), F.xxhash64(html).alias("key")).where(F.length("html") > 0)
            .select("html", "key"))
    keys = rows.select("key").distinct().orderBy("key").limit(sample)
    x, y = [], []
    for row in rows.join(F.broadcast(keys), "key").dropDuplicates(["key"]).select("html").toLocalIterator():
        nodes = nodes_of(row.html)
        said = marked(nodes)
        if said is not None:
            named = features(nodes)
            plain = named.copy()
            plain[:, [6, 8, 14]] = 0
            x += [named, plain]
            y += [said, said]
            for name in (5, 7, 12, 13):
                beside = np.vstack([named, plain])[np.concatenate([said, said]) == 1]
                beside[:, name] = 1
                x.append(beside)
                y.append(np.zeros(len(beside), int))
    if not x:  # nothing to learn from: long texts with few links
        x, y = [np.eye(16)[:2] * 100], [np.array([1, 0])]
    return BoostedTrees().fit(np.vstack(x), np.concatenate(y))


def main_text(pages: DataFrame, trees: BoostedTrees, html: str = "html") -> DataFrame:
    """``row`` (the input's columns but the html, as a struct) and ``text``; null and empty pages have an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 256) for at in range(0, whole.num_rows, 256)):
                trees_of = [nodes_of(v.as_py()) for v in batch.column(1)]
                odds = trees.log_odds(np.vstack([features(nodes) for nodes in trees_of]))
                ends = np.cumsum([len(nodes) for nodes in trees_of])
                texts = [written(nodes[0], chosen(nodes, odds[end - len(nodes):end]))
                         for nodes, end in zip(trees_of, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    others = [F.col(f"`{c}`") for c in pages.columns if c != html]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html).cast("string").alias("html"))
    return rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
