"""The main text of web pages, found by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.session import equip_workers

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
NEVER = set("""aside audio button canvas dialog footer form frameset head iframe input menu nav noscript object option script select
style svg template textarea title video""".split())
#: Words in a class or id that mark parts which are not the article.
MARKS = set("""ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs byline-share consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo
promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that mark what readers wrote; such parts go even if they hold article elements.
READERS = set("comment comments commentlist disqus replies reply respond".split())
ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: An opening tag ends these open elements.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "option": {"select"}}
MAIN = {"article", "main"}
#: A part with this many links that make up more than this share of its characters is a list of links.
LINKS, LINK_SHARE = 3, 0.6


class Node:
    __slots__ = ("tag", "parent", "parts", "aside", "readers", "main", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False, readers: bool = False):
        self.tag, self.parent, self.aside, self.readers = tag, parent, aside, readers
        self.parts: list[Node | str] = []


class Tree(HTMLParser):
    """Elements and texts of a page; missing and stray end tags are put up with."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.open = Counter()  # tags of the elements from ``at`` up

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end({"p"}, {"article", "div", "section", "td", "li", "blockquote", "button"})
        if tag in CLOSES:
            self._end(CLOSES[tag], HOLDS[tag])
        names = {word for name, value in attributes if name in ("class", "id") for word in re.split(r"[^a-z]+", (value or "").lower())}
        node = Node(tag, self.at, self._aside(tag, attributes, names), not READERS.isdisjoint(names))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.tag not in within | tags:
            node = node.parent
        if node.tag in tags:
            while self.at is not node.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def _aside(self, tag: str, attributes: list[tuple[str, str | None]], names: set[str]) -> bool:
        if tag in NEVER or tag != "main" and not MARKS.isdisjoint(names):
            return True
        for name, value in attributes:
            if name == "hidden" or name == "role" and value in ROLES or name == "aria-hidden" and value == "true":
                return True
        return tag == "header" and not any(self.open[tag] for tag in MAIN)


def _inner_first(root: Node) -> list[Node]:
    """All elements from ``root`` down, each after those inside it; pages may nest deeper than Python can recurse."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting.extend(part for part in node.parts if isinstance(part, Node))
    return found[::-1]


def _drop_asides(root: Node) -> None:
    """Remove marked parts below ``root``, except those around the article."""
    for node in _inner_first(root):
        node.parts = [p for p in node.parts if isinstance(p, str) or p.tag not in NEVER and not p.readers and (p.main or not p.aside)]
        node.main = node.tag in MAIN and not node.aside or any(isinstance(p, Node) and p.main for p in node.parts)


def _measure(root: Node) -> None:
    for node in _inner_first(root):
        node.chars = node.link_chars = node.link_tags = 0
        node.tags = 1
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len("".join(part.split()))
            else:
                node.chars += part.chars
                node.tags += part.tags
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1


def _weigh(root: Node, links: float) -> None:
    """Composite text density: characters per tag, the lower the more of them are in links."""
    for node in _inner_first(root):
        node.density = node.chars / node.tags
        if links and node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(math.log(node.chars / plain * node.link_chars + links * node.chars + math.e))
            ratio = node.chars / max(1, node.link_chars) * node.tags / max(1, node.link_tags)
            node.density *= math.log(max(1.0, ratio)) / max(base, 1e-3)
        node.sum = 0.0
        for part in node.parts:
            node.sum += part.density if isinstance(part, Node) else len(part.strip()) / node.tags


def _is_link_list(node: Node) -> bool:
    return node.tag in BLOCKS and node.link_tags >= LINKS and node.link_chars > LINK_SHARE * node.chars


def _blocks(root: Node, out: list[list[str]]) -> None:
    waiting: list[tuple[Node | str, bool]] = [(root, False)]
    while waiting:
        part, done = waiting.pop()
        if isinstance(part, str):
            out[-1].append(part)
            continue
        if part.tag in BLOCKS:
            out.append([])
        elif done and part.tag == "br":
            out[-1].append(" ")
        if not done:
            waiting.append((part, True))
            waiting.extend((p, False) for p in reversed(part.parts))


def main_text(html: str | None) -> str:
    """The article of a page, one line per block.

    Parts that their tag, role or name marks as no article go first, among them all comments of readers. Of the rest, the element with
    the largest sum of child densities is the core. Elements beside the path from the body to it stay if they are at least as dense as the
    thinnest element on that path. Where an ``article`` or ``main`` element holds the core, it takes the body's place: headings and short
    paragraphs inside it stay, and what lies outside must be as dense as the whole of it. Lists of links that are too thin go everywhere."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    body = tree.root
    _drop_asides(body)
    _measure(body)
    if not body.chars:
        return ""
    _weigh(body, body.link_chars / body.chars)
    core, waiting = body, [body]
    while waiting:
        node = waiting.pop()
        if node.sum > core.sum:
            core = node
        waiting.extend(part for part in node.parts if isinstance(part, Node))
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    article = next((k for k, node in enumerate(path) if node.tag in MAIN), None)
    threshold = min(node.density for node in path) if article is None else path[article].density
    for inner, node in list(zip(path, path[1:]))[article or 0:]:
        node.parts = [p for p in node.parts if p is inner or (article is None if isinstance(p, str) else p.density >= threshold)]
    for node in _inner_first(body):
        node.parts = [p for p in node.parts if isinstance(p, str) or p.density >= threshold or not _is_link_list(p)]
    out: list[list[str]] = [[]]
    _blocks(body, out)
    return "\n".join(filter(None, (" ".join("".join(block).split()) for block in out)))


def with_main_text(pages: DataFrame, column: str = "text", html_column: str = "html") -> DataFrame:
    """Add ``column``: the main text of each whole page; empty for a null, empty or text-free page."""
    equip_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in html.to_pylist()], pa.string())

    return pages.withColumn(column, extract.asNondeterministic()(F.col(html_column)))
