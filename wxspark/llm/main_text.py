"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A linear classifier over a block's place,
tags and links says how much it costs to call the block content or
boilerplate; neighbours in the page, and blocks in the same element, cost
something to tell apart. The labelling with the least total cost is a minimum
cut of that graph, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from html import unescape
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.DOTALL
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
#: Attributes whose values name an element's part in the page.
NAMING = ("class", "id", "role", "itemprop", "aria-label")
#: Class names that tell of another part of the page, like "with-sidebar".
ABOUT_OTHERS = re.compile(r"(?<![a-z])(?:no|with|has|without)[-_][a-z_-]+")
#: Class names that tell of an article's subject or kind, like "tag-politics"; lists of tags are no such names.
SUBJECT = re.compile(r"(?<![\w-])(?:tag|category|format|type|status|author)-(?!lists?\b|links?\b|clouds?\b|items?\b)[\w-]+")
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

#: Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "textarea", "select", "iframe", "svg", "math", "object", "head", "title", "button", "canvas", "audio", "video"}
#: Of those, the ones in which tags aren't markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Elements that don't end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr label".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes these open elements, back to the nearest container.
CLOSES = {tag: {"p"} for tag in "p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside nav header footer form pre blockquote figure main hr address details".split()}
CLOSES |= {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("body div section article aside nav header footer form main table ul ol dl blockquote figure details td th".split())

#: Parts of a page that are no main text, as elements and as words in class, id and role.
APART = {"nav", "aside", "footer", "header", "form", "menu", "dialog", "fieldset"}
APART_MARKS = re.compile(
    r"(?<![a-z])(?:nav(?:bar|igation)?|menu|header|masthead|footer|sidebar|side|aside|comments?|respond|repl(?:y|ies)|disqus|discussion|reviews?|"
    r"ads?|adverts?|advertisement|advertising|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"newsletter|subscribe|subscription|signup|login|search|form|share|sharing|social|related|recommend(?:ed|ations)?|breadcrumbs?|pag(?:er|ination)|"
    r"widget|toolbar|copyright|legal|disclaimer|tags?|complementary|contentinfo|skip)(?![a-z])"
)
MAIN_MARKS = re.compile(r"(?<![a-z])(?:article|main|content|post|entry|story|body|text|articlebody)(?![a-z])")

#: Classifier weights, in units of a cut's cost: positive speaks for content.
WEIGHTS = {"bias": -0.6, "words": 0.45, "links": -3.0, "main": 4.0, "apart": -9.0, "heading": 0.5, "paragraph": 1.0}
#: Cost of telling neighbours apart, divided by 1 + their distance in the tree, and blocks of one element.
NEIGHBOURS, SIBLINGS = 1.5, 0.5


class Block:
    """Text between two block boundaries, with its path of element numbers and what the classifier looks at."""

    __slots__ = ("parts", "linked", "path", "main", "apart", "tag")

    def __init__(self, path: tuple[int, ...], main: bool, apart: bool, tag: str):
        self.parts: list[str] = []
        self.linked = 0
        self.path, self.main, self.apart, self.tag = path, main, apart, tag


def read_blocks(html: str) -> list[tuple[str, Block]]:
    """The blocks of a page with their texts, in page order; blocks without text are left out."""
    # Open elements: tag, number, within main text, apart from it, silent.
    stack = [("", 0, False, False, False)]
    blocks: list[Block] = []
    current: Block | None = None
    number = at = links = 0
    while at < len(html):
        found = MARKUP.search(html, at)
        start, end = found.span() if found else (len(html), len(html))
        if start > at and not stack[-1][4]:
            if current is None:
                own = next((x for x in reversed(stack) if x[0] not in INLINE), stack[0])
                current = Block(tuple(x[1] for x in stack if x[0] not in INLINE), stack[-1][2], stack[-1][3], own[0])
                blocks.append(current)
            piece = html[at:start]
            current.parts.append(piece)
            if links:
                current.linked += len(piece)
        at = end
        if not found or not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag not in INLINE:
            current = None
        if found["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    links -= sum(x[0] == "a" for x in stack[i:])
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if closes := CLOSES.get(tag):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in closes:
                    links -= sum(x[0] == "a" for x in stack[i:])
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINERS:
                    break
        _, _, main, apart, silent = stack[-1]
        attrs = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(found["attrs"])}
        marks = SUBJECT.sub("", ABOUT_OTHERS.sub("", " ".join(attrs[x] for x in NAMING if x in attrs).lower()))
        number += 1
        is_main = tag in ("article", "main") or bool(marks and MAIN_MARKS.search(marks))
        is_apart = bool(tag not in ("html", "body", "article", "main") and marks and APART_MARKS.search(marks))
        if tag in APART and not (tag == "header" and main):  # an article's own header holds its title
            is_apart = True
        if found["attrs"].endswith("/"):
            continue
        unseen = "hidden" in attrs or attrs.get("aria-hidden", "").lower() == "true" or bool(UNSEEN.search(attrs.get("style", "")))
        silent = silent or tag in SILENT or unseen
        stack.append((tag, number, main or is_main, apart or is_apart, silent))
        links += tag == "a"
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = close.start() if close else len(html)
    texts = ((" ".join(unescape("".join(b.parts)).split()), b) for b in blocks)
    return [(text, b) for text, b in texts if text]


def content_cost(text: str, block: Block) -> float:
    """How much more it costs to call a block boilerplate than content."""
    w = WEIGHTS
    linked = min(1.0, block.linked / max(1, sum(map(len, block.parts))))
    cost = w["bias"] + w["words"] * min(log1p(text.count(" ")), 5) + w["links"] * linked
    cost += w["main"] * block.main + w["apart"] * block.apart
    if block.tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return cost + w["heading"]
    return cost + w["paragraph"] * (block.tag in ("p", "pre", "blockquote"))


def smoothness(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """Costs of telling pairs of blocks apart: neighbours by distance in the tree, and the next block of each element."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            a, b = blocks[i - 1].path, block.path
            shared = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            edges[i - 1, i] = NEIGHBOURS / (1 + len(a) + len(b) - 2 * shared)
        parent = block.path[-2] if len(block.path) > 1 else block.path[-1]
        if parent in last:
            pair = (last[parent], i)
            edges[pair] = edges.get(pair, 0.0) + SIBLINGS
        last[parent] = i
    return edges


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source: positive costs join a node to the source, negative ones to the sink.

    Each node on the sink's side searches the nearest source with flow left,
    until its cost is paid or none can be reached. Nodes that a vain search
    has seen stay out of reach, as later flow changes nothing there, so they
    are not searched again and long pages take time in proportion.
    """
    left = list(costs)
    room: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    cut_off: set[int] = set()
    for sink in range(len(costs)):
        while left[sink] < -1e-12 and sink not in cut_off:
            onward = {sink: sink}
            queue, source = deque([sink]), -1
            while queue and source < 0:
                b = queue.popleft()
                for a in room[b]:
                    if room[a][b] > 1e-12 and a not in onward and a not in cut_off:
                        onward[a] = b
                        if left[a] > 1e-12:
                            source = a
                            break
                        queue.append(a)
            if source < 0:
                cut_off.update(onward)
                break
            path = [source]
            while path[-1] != sink:
                path.append(onward[path[-1]])
            flow = min(-left[sink], left[source], *(room[a][b] for a, b in zip(path, path[1:])))
            left[sink] += flow
            left[source] -= flow
            for a, b in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    reached = {i for i, c in enumerate(left) if c > 1e-12}
    queue = deque(reached)
    while queue:
        a = queue.popleft()
        for b, capacity in room[a].items():
            if capacity > 1e-12 and b not in reached:
                reached.add(b)
                queue.append(b)
    return [i in reached for i in range(len(costs))]


def main_text(html: str | None) -> str:
    """The page's main text: its content blocks in page order, joined by one space; empty if there are none."""
    found = read_blocks(html or "")
    content = minimum_cut([content_cost(*x) for x in found], smoothness([b for _, b in found]))
    return " ".join(text for (text, _), keep in zip(found, content) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html, with ``text``, the main text of every page.

    A null or empty page has an empty text; repeated rows stay repeated; a
    column ``text`` of ``pages`` is replaced.
    """
    kept = [f for f in pages.schema if f.name not in (html_col, "text")]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = pa.array([main_text(x.as_py()) for x in part[html_col]], pa.string())
                yield pa.RecordBatch.from_arrays([*[part[f.name] for f in kept], texts], [*[f.name for f in kept], "text"])

    return pages.mapInArrow(extract, StructType([*kept, StructField("text", StringType())]))
