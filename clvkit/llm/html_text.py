"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
text and tags that belong to links.  The element whose children have the
largest summed density holds the article.  Elements beside the path from the
body to it join in if they are as dense as the least dense element on that path.
Text that stands directly between elements counts as an element of its own,
together with the inline elements around it.
Elements that say by tag, role or class that they are not part of the article
(menus, adverts, notices, forms, comments) are left out first.  A form or an
element with such a class stays if it is a wrapper: if it holds the largest
``article`` or ``main`` of the page, or nearly all of its text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements without text of the article; those in PAGE_PARTS hold text of the page.
PAGE_PARTS = frozenset("nav aside footer menu dialog".split())
DROPPED = frozenset(
    "head script style noscript template button select textarea iframe svg canvas object input".split()
) | PAGE_PARTS
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
#: Words that name such elements, as the first or last part of a class or id.
NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|sidebar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|comments?|disqus|repl(?:y|ies)|related|shar(?:e|ing)|social|newsletter|subscribe|popup|modal|footer|"
    r"masthead|toolbar|pagination|pager", re.I,
)
#: "has-sidebar" and "post-with-comments" name elements around what they mention.
AROUND = frozenset(("has", "with", "no", "without"))
#: Share of the page's text that makes an element a wrapper.
WRAPPED = 0.9
HEADINGS = frozenset(("h1", "h2", "h3"))
#: Tag of the elements made for text that stands directly between others.
RUN = "#run"
#: Opening the key closes an open element of these kinds, unless a boundary element lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}


class Node:
    __slots__ = (
        "tag", "parent", "parts", "kept", "doubtful", "whole", "chars", "tags", "link_chars", "link_tags", "density", "total",
        "inline",
    )

    def __init__(self, tag: str, parent: Node | None, kept: bool, doubtful: bool = False):
        self.tag, self.parent, self.kept, self.doubtful, self.parts = tag, parent, kept, doubtful, []
        self.whole = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.inline = tag not in BLOCKS

    def tags_below(self, tag: str) -> bool:
        """Whether an element of this tag stands somewhere below."""
        todo = [self]
        while todo:
            for part in todo.pop().parts:
                if isinstance(part, Node):
                    if part.tag == tag:
                        return True
                    todo.append(part)
        return False

    def count(self, child: Node) -> None:
        """Add the text and tags of a child."""
        link = child.tag == "a"
        self.chars += child.chars
        self.tags += child.tags + 1
        self.link_chars += child.chars if link else child.link_chars
        self.link_tags += child.link_tags + link


def _names_other_part(value: str) -> bool:
    """Whether a class or id says that an element isn't part of the article."""
    for name in value.split():
        parts = re.split("[-_]+", name.strip("-_").lower())
        if not AROUND.intersection(parts[:-1]) and (NAMES.fullmatch(parts[0]) or NAMES.fullmatch(parts[-1])):
            return True
    return False


class _Tree(HTMLParser):
    """Builds the element tree; ``closed`` lists elements children first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("body", None, True)
        self.closed: list[Node] = []
        self.articles = 0

    def _close_to(self, node: Node) -> None:
        """Close open elements up to and including ``node``."""
        while True:
            done, self.open = self.open, self.open.parent
            self.articles -= done.tag in ("article", "main")
            if done.kept:
                self.open.whole += done.whole
                self.closed.append(done)
            if done is node:
                return

    def _find(self, tags, stop) -> Node | None:
        node = self.open
        while node.parent is not None and node.tag not in stop:
            if node.tag in tags:
                return node
            node = node.parent
        return None

    def _wanted(self, tag: str, attrs) -> bool:
        if tag in DROPPED or tag == "header" and not self.articles:
            return False
        for name, value in attrs if tag not in ("article", "main") else ():
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
                return False
            if value and name == "style" and "display:none" in value.replace(" ", "").lower():
                return False
        return True

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in CLOSES and (node := self._find(*CLOSES[tag])):
            self._close_to(node)
        elif tag in BLOCKS and (node := self._find({"p"}, {"table", "button"})):
            self._close_to(node)
        named = any(value and name in ("class", "id") and _names_other_part(value) for name, value in attrs)
        node = Node(tag, self.open, self.open.kept and self._wanted(tag, attrs), tag == "form" or named)
        if node.kept:
            self.open.parts.append(node)
        if tag in VOID:
            self.open.tags += node.kept
        else:
            self.open = node
            self.articles += tag in ("article", "main")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open.tag == tag:
            self._close_to(self.open)

    def handle_endtag(self, tag):
        if node := self._find({tag}, frozenset() if tag in BLOCKS or tag in DROPPED else BLOCKS - {tag}):
            self._close_to(node)

    def handle_data(self, data):
        if self.open.kept:
            self.open.parts.append(data)
            size = len(data.strip())
            self.open.whole += size
            self.open.chars += size
            if self.open.tag == "a":
                self.open.link_chars += size

    def finish(self) -> Node:
        self.close()
        if self.open is not self.root:
            top = self.open
            while top.parent is not self.root:
                top = top.parent
            self._close_to(top)
        return self.root

    def leave_out_other_parts(self) -> None:
        """Drop doubtful elements that aren't wrappers, and count what is left."""
        named = [n for n in self.closed if n.tag in ("article", "main")]
        wrapper = max((n for n in named if not n.doubtful), key=lambda n: n.whole, default=None)
        while wrapper is not None:
            wrapper.doubtful = False
            wrapper = wrapper.parent
        for node in named:
            node.doubtful = False
        for node in self.closed:
            if node.doubtful and (node.whole < WRAPPED * self.root.whole or not node.tags_below("p")):
                node.kept = False
            else:
                node.parent.count(node)
        for node in [*self.closed, self.root]:
            node.parts = [p for p in node.parts if isinstance(p, str) or p.kept]
        self.closed = [n for n in self.closed if n.kept]


def _density(node: Node, body_links: float) -> float:
    """Characters per tag, divided down as links take a larger share of the element."""
    if not node.chars:
        return 0.0
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars * node.link_chars / plain + body_links * node.chars + math.e)
    ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
    return node.chars / max(node.tags, 1) * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0 + 1e-9))


def _join_runs(node: Node, body_links: float) -> None:
    """Put text directly in ``node``, and the inline elements around it, into elements of their own."""
    parts, run = [], []
    for part in [*node.parts, None]:
        if isinstance(part, str) or part is not None and part.inline:
            run.append(part)
            continue
        if any(isinstance(p, str) and p.strip() for p in run):
            text = Node(RUN, node, True)
            text.parts = run
            for p in run:
                if isinstance(p, str):
                    text.chars += len(p.strip())
                    text.link_chars += len(p.strip()) if node.tag == "a" else 0
                else:
                    p.parent = text
                    text.count(p)
            text.density = _density(text, body_links)
            run = [text]
        parts += run if part is None else [*run, part]
        run = []
    node.parts = parts


def _blocks(node: Node) -> list[str]:
    """Text blocks below ``node`` in page order, white space turned into single spaces."""
    blocks, run, todo = [], [], [node]

    def end_block() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None:
            end_block()
        elif part.tag in BLOCKS:
            end_block()
            todo.append(None)
            todo.extend(reversed(part.parts))
        else:
            if part.tag in ("br", "td", "th"):
                run.append(" ")
            todo.extend(reversed(part.parts))
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, blocks joined by an empty line; empty if there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    body = tree.finish()
    tree.leave_out_other_parts()
    body_links = body.link_chars / max(body.chars, 1)
    best = body
    for node in [*tree.closed, body]:
        node.density = _density(node, body_links)
        inner = [p for p in node.parts if isinstance(p, Node)]
        if inner:
            node.inline = node.inline and all(p.inline for p in inner)
            _join_runs(node, body_links)
        # Only blocks split an element; inline parts of a paragraph don't.
        blocks = any(not p.inline for p in inner)
        node.total = blocks and sum(p.density for p in node.parts if isinstance(p, Node)) or node.density
        if node.total > best.total and not node.inline:
            best = node
    node = best
    while node is not None:  # a run of text, or an element that calls itself the article, is taken whole
        if node.tag in ("article", "main", RUN):
            best = node
        node = node.parent
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    threshold = min(node.density for node in path)
    chosen, on_path, todo = [], set(map(id, path)), [body]
    while todo:
        node = todo.pop()
        if node is best:
            chosen.extend(_blocks(node))
        elif id(node) in on_path:
            todo.extend(p for p in reversed(node.parts) if isinstance(p, Node))
        elif node.density >= threshold or node.tag in HEADINGS:
            chosen.extend(_blocks(node))
    return "\n\n".join(chosen)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for every page.

    A null or empty page has an empty text.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch.pop(html).map(main_text, na_action=None)
            yield batch.assign(text=text, n_chars=text.map(len))

    return pages.select("page_id", "url", html).mapInPandas(
        extract, "page_id long, url string, text string, n_chars long"
    )
