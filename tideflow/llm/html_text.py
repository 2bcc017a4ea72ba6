"""Main text of HTML pages by a minimum cut between content and boilerplate.

A page is read into blocks of text. Each block gets log-odds of being content from the
elements it stands in, their class and id words, its length and how much of it is link
text. Positive odds are its capacity to the content side, negative ones to the boilerplate
side. Neighbouring blocks, and more so those in one element, are tied by smoothness edges.
The minimum cut, found by maximum flow, is the labelling with the least total cost.

A null or empty page has an empty text. A page has to fit in a task's memory; its time grows with
its length. Repeated rows, and columns other than the page's text, stay as they are.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import workers_ready

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|noscript|template|textarea|title|select|button|svg|math|iframe|object)\b[^>]*/>"
    r"|<(script|style|noscript|template|textarea|title|select|button|svg|math|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^<>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?][^>]*>", re.I | re.S)
_SPACE = re.compile(r"\s+")
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_WORDS = re.compile(r"[a-z]+")

#: Elements that do not end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements that authors often leave open; they only end a block.
LOOSE = set("p li dt dd tr td th thead tbody tfoot option hr input meta link source col area base embed param "
            "html body head".split())
#: Log-odds of content inside an element.
ELEMENTS = {"article": 4.0, "main": 2.5, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "header": -6.0,
            "menu": -8.0, "dialog": -8.0, "figcaption": -1.0, "address": -3.0}
CONTENT_NAMES = set("article content story post entry main maincontent text articlebody".split())
BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies copyright disclaimer discussion disqus footer gdpr header legal login masthead menu modal "
    "nav navbar navigation newsletter notice notification outbrain pager pagination popup promo promotion rail "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription taboola tags toolbar topbar widget widgets".split())

#: Last words of class names that say nothing about what an element holds; the first word does.
SHAPES = set("area bar block body bottom box btn button buttons center column container counter entry field first form group icon "
             "icons image inner item items label last left line link links list main modal nav outer overlay page panel "
             "post posts right row section slot tab text title toggle top unit wrap wrapper zone".split())
#: In a class name, words after these tell what a page has or is about, not what the element is.
ABOUT = set("has no not with without is layout category tag type format".split())
#: A class name that ends so tells the state of something elsewhere on the page.
STATES = set("open opened closed collapsed expanded enabled disabled visible".split())


def blocks(html: str) -> list[tuple[str, int, float, float]]:
    """``(text, element, log-odds of its surroundings, share of link text)`` of each block in page order."""
    out, text, linked, at, count = [], [], 0, 0, 0
    stack = [("", 0, 0.0)]  # element name, its number, log-odds inside it
    links = 0

    def end():
        nonlocal linked
        if text:
            plain = _SPACE.sub(" ", unescape("".join(text))).strip()
            if plain:
                out.append((plain, stack[-1][1], stack[-1][2], min(1.0, linked / len(plain))))
            text.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            piece = html[at:token.start()]
            text.append(piece)
            if links:
                linked += len(piece)
        at = token.end()
        name = token[3]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links = 0 if token[2] else 1
            elif name == "br":
                text.append(" ")
            continue
        end()
        links = 0
        if name in LOOSE:
            continue
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif not token[4].endswith("/"):
            count += 1
            stack.append((name, count, stack[-1][2] + _odds(name, token[4], stack)))
    if at < len(html):
        text.append(html[at:])
    end()
    return out


def _odds(name: str, attributes: str, stack: list) -> float:
    odds = ELEMENTS.get(name, 0.0)
    if name in ("article", "main"):  # a form around them is the page's own, not one to fill in
        odds -= sum(ELEMENTS["form"] for s in stack if s[0] == "form")
    if name == "header" and any(s[0] == "article" for s in stack):
        odds = -1.0  # an article's own heading
    if attributes:
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        names = {w for k in ("class", "id", "role") for n in given.get(k, "").lower().split() for w in _kinds(n)}
        if names & BOILERPLATE_NAMES:
            odds -= 8.0
        elif names & CONTENT_NAMES:
            odds += 2.0
        if ("hidden" in given or given.get("aria-hidden", "").strip().lower() == "true"
                or _NOT_SHOWN.search(given.get("style", ""))):
            odds -= 8.0
    return odds


def _kinds(name: str) -> set[str]:
    """The words of a class name, id or role that may tell what its element is: the last, or before a mere shape the first.

    ``legal-news`` is news, ``comments-list`` are comments.
    """
    words = _WORDS.findall(name)
    words = words[:next((i for i, w in enumerate(words) if w in ABOUT), len(words))]
    if not words or words[-1] in STATES:
        return set()
    return {words[-1], words[0]} if words[-1] in SHAPES else {words[-1]}


def labels(found: list[tuple[str, int, float, float]], near: float = 0.3, same: float = 0.6) -> list[bool]:
    """Whether each block lies on the content side of the minimum cut."""
    odds = [around + min(len(text), 300) / 100 - 0.1 - 5.0 * links + 0.5 * (text[-1] in ".!?…\"”")
            for text, _, around, links in found]
    edges: list[dict[int, float]] = [{} for _ in found]
    last: dict[int, int] = {}
    for i, (_, element, _, _) in enumerate(found):
        for j, tie in ((i - 1, near), (last.get(element, -1), same)):
            if j >= 0:
                edges[i][j] = edges[i].get(j, 0.0) + tie
                edges[j][i] = edges[j].get(i, 0.0) + tie
        last[element] = i
    return _cut(odds, edges)


def _cut(left: list[float], room: list[dict[int, float]]) -> list[bool]:
    """Send flow from each positive node to the nearest negative one that it can reach, until none is in reach.

    Nodes that a positive one still reaches are content; no flow can leave them any more, so they are
    never searched again. Flow stays near where it comes from, so long pages take time in proportion.
    """
    content = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, goal = {start: start}, deque([start]), None
            while queue and goal is None:
                i = queue.popleft()
                for j, x in room[i].items():
                    if x > 1e-9 and j not in came and not content[j]:
                        came[j] = i
                        if left[j] < -1e-9:
                            goal = j
                            break
                        queue.append(j)
            if goal is None:
                for i in came:
                    content[i] = True
                break
            path = [goal]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min([left[start], -left[goal], *(room[i][j] for j, i in zip(path, path[1:]))])
            left[start] -= flow
            left[goal] += flow
            for j, i in zip(path, path[1:]):
                room[i][j] -= flow
                room[j][i] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by blank lines; empty if there are none."""
    found = blocks(html or "")
    return "\n\n".join(b[0] for b, keep in zip(found, labels(found)) if keep)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``; a null page gives an empty text."""
    workers_ready(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    pages = pages.select(F.col(html_col).cast("string").alias("page to read"), *kept)

    def run(batches):
        for b in batches:
            texts = pa.array([main_text(h) for h in b.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns[1:], texts], [*b.schema.names[1:], text_col])

    return pages.mapInArrow(run, ", ".join([*(f"`{c}` {t}" for c, t in pages.dtypes[1:]), f"`{text_col}` STRING"]))
