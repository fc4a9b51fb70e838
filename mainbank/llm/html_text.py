"""Main text of web pages by tree scoring.

Elements that are navigation, adverts, forms, comments and the like by their tag or name are left
out, unless the article turns out to be in them: names often tell of a page's layout ("layout
with-sidebar") and not of what an element holds. Each remaining paragraph then gives points for its length and its
commas to the element around it and half of them to the next one, less its share of link text.
The element with most points is the article's container; siblings that read like it are kept too. If
longer paragraphs stand elsewhere, as in pages that wrap every section, the container is the lowest
element around all of them.

Reading takes time in proportion to the page, whatever its markup looks like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.llm.tables import map_batches

#: A tag that is not closed reaches to the end of the page; a quote only counts behind an equals sign.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th blockquote figcaption".split())
ARTICLES = frozenset(("article", "main"))
#: Elements that never hold the article.
LEFT_OUT = frozenset("head nav footer aside button select option svg canvas menu dialog object".split())
#: Words in classes, ids and roles of elements that rarely hold the article; a form may be around a whole page.
DOUBTFUL_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus
    footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies reply respond share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Doubtful only outside an article, where they head the page and not the text.
PAGE_HEADS = frozenset("header masthead".split())
#: Names with one of these words tell what goes with an element, as in "no-comments" and "has-sidebar".
STATES = frozenset("no not non without with has free open closed enabled disabled".split())
#: Text under these names is often longer than the article beside it.
OFTEN_LONG = frozenset("comment comments consent cookie cookies disqus replies reply respond".split())
#: Elements nested deeper count as part of the one around them.
MAX_DEPTH = 128
#: A paragraph of this many characters, mostly outside links, belongs to the article if it has a fifth of the best one's points.
LONG_PARAGRAPH = 80


@dataclass
class _Element:
    tag: str
    parent: int
    points: float = 0.0
    chars: int = 0
    links: int = 0
    doubt: str = ""  # the word that speaks against it
    depth: int = 0
    in_article: bool = False


@dataclass
class _Page:
    """The elements and text blocks of a page; blocks are (element, text, characters in links)."""

    elements: list[_Element] = field(default_factory=lambda: [_Element("", -1)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def within(self, element: int) -> Iterator[int]:
        """The element and all around it, from inside to outside."""
        while element >= 0:
            yield element
            element = self.elements[element].parent


def _left_out(tag: str, attributes: str) -> bool:
    return tag in LEFT_OUT or bool(attributes and _HIDDEN.search(attributes) and tag not in ("html", "body"))


def _doubt(tag: str, attributes: str, in_article: bool) -> str:
    """The word in an element's tag or names by which it rarely holds the article, or an empty text."""
    if tag in {"html", "body", *ARTICLES}:
        return ""
    words = {tag}
    for match in _NAMES.finditer(attributes or ""):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            parts = re.split(r"[^a-z0-9]+", name)
            if STATES.isdisjoint(parts):
                words.update(parts)
    found = words & DOUBTFUL_WORDS or not in_article and words & PAGE_HEADS or words & {"form"}
    return min(found, key=lambda word: (word not in OFTEN_LONG, word)) if found else ""


def _read(source: str) -> _Page:
    page = _Page()
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, whether it is left out
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    links = link_depth = at = 0

    def flush() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                page.blocks.append((stack[-1][1], text, min(links, len(text))))
            parts.clear()
        links = 0

    while True:
        match = _TAG.search(source, at)
        if not stack[-1][2]:
            text = source[at : match.start() if match else len(source)]
            if text:
                parts.append(text)
                links += len(text) * (link_depth > 0)
        if not match:
            break
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not match[1]:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                flush()
            continue
        inline = tag in INLINE
        if match[1]:
            if inline and stack[-1][0] != tag:
                link_depth -= tag == "a" and link_depth > 0
                continue
            if open_tags[tag]:
                if not inline:
                    flush()
                    link_depth = 0
                closed = ""
                while closed != tag:
                    closed = stack.pop()[0]
                    open_tags[closed] -= 1
            continue
        doubt = _doubt(tag, match[3], page.elements[stack[-1][1]].in_article)
        left_out = stack[-1][2] or _left_out(tag, match[3]) or inline and doubt != ""
        if inline and (not left_out or stack[-1][2]):
            link_depth += tag == "a"
            continue
        if not inline:
            flush()
            if tag in PARAGRAPHS and tag != "blockquote" and stack[-1][0] in PARAGRAPHS and (stack[-1][0] == "p" or stack[-1][0] == tag):
                open_tags[stack.pop()[0]] -= 1
                doubt = _doubt(tag, match[3], True)
                left_out = stack[-1][2] or _left_out(tag, match[3])
        open_tags[tag] += 1
        parent = page.elements[stack[-1][1]]
        if left_out or parent.depth == MAX_DEPTH:
            stack.append((tag, stack[-1][1], left_out))
        else:
            in_article = parent.in_article or tag in ARTICLES
            page.elements.append(_Element(tag, stack[-1][1], doubt=doubt, depth=parent.depth + 1, in_article=in_article))
            stack.append((tag, len(page.elements) - 1, False))
    flush()
    return page


def _leave_out_doubtful(page: _Page) -> None:
    """Drops the text of doubtful elements, but for those that hold the article.

    These hold an article element while no other has text, or most of the page's text outside links
    while no article element beside them has text. Names in OFTEN_LONG need more for the latter: that
    no text is outside doubtful elements.
    """
    elements = page.elements
    marked: list[tuple[int, ...]] = []  # for each element, those from it outwards that are doubtful or an article
    for number, element in enumerate(elements):
        outer = marked[element.parent] if number else ()
        marked.append((number, *outer) if element.doubt or element.tag in ARTICLES else outer)
    around = [marked[element] for element, _, _ in page.blocks]
    sizes = [len(text) - links for _, text, links in page.blocks]
    while True:
        held: dict[int, int] = {}  # text in each outermost doubtful element
        with_article: set[int] = set()
        clear, articles = 0, set()  # text outside doubtful elements, and the article elements with such text
        for outer, size in zip(around, sizes):
            place = next((k for k in range(len(outer) - 1, -1, -1) if elements[outer[k]].doubt), None)
            if place is None:
                clear += size
                articles.update(outer[:1] if size else ())
                continue
            held[outer[place]] = held.get(outer[place], 0) + size
            if size and any(elements[e].tag in ARTICLES for e in outer[:place]):
                with_article.add(outer[place])
        total = clear + sum(held.values())
        most = [e for e, size in held.items() if 2 * size > total and articles.issubset(page.within(e)) and not (clear and elements[e].doubt in OFTEN_LONG)]
        holders = most or ([] if articles else list(with_article))
        if not holders:
            break
        elements[max(holders, key=lambda e: (held[e], -e))].doubt = ""
    page.blocks = [block for block, outer in zip(page.blocks, around) if not any(elements[e].doubt for e in outer)]


def main_text(source: str) -> str:
    """The article of a page as blocks of text with an empty line between them; empty if there is none."""
    page = _read(source)
    _leave_out_doubtful(page)
    if not page.blocks:
        return ""
    elements = page.elements
    worth = []
    for element, text, links in page.blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        worth.append(points)
        around = elements[element].parent if elements[element].tag in PARAGRAPHS else element
        elements[around].points += points
        if elements[around].parent >= 0:
            elements[elements[around].parent].points += points / 2
        elements[element].chars += len(text)
        elements[element].links += links
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
        elements[element.parent].links += element.links
    score = [e.points * (1 - e.links / e.chars) if e.chars else 0.0 for e in elements]
    best = max(range(len(elements)), key=score.__getitem__)
    container, most = best, max(worth)
    for (element, text, links), points in zip(page.blocks, worth):
        if len(text) >= LONG_PARAGRAPH and links < len(text) / 4 and points >= most / 5:
            container = _around_both(elements, container, element)
    # An article element holds all of its article, however it is divided.
    article = next((e for e in page.within(container) if elements[e].tag in ARTICLES), None)
    few_links = [e.links < e.chars / 4 for e in elements]
    if article is not None:
        kept = {article}
    elif container == best:
        beside = (n for n, e in enumerate(elements) if n and e.parent == elements[best].parent and few_links[n])
        kept = {best, *(n for n in beside if elements[n].tag in PARAGRAPHS or score[n] >= score[best] / 5)}
    else:
        kept = {best, *(n for n, e in enumerate(elements) if e.parent == container and few_links[n])}
    inside = [0 in kept]
    for number, element in enumerate(elements[1:], 1):
        inside.append(inside[element.parent] or number in kept)
    return "\n\n".join(text for element, text, _ in page.blocks if inside[element] or element == container)


def _around_both(elements: list[_Element], a: int, b: int) -> int:
    """The lowest element that holds both; parents have smaller numbers than what they hold."""
    while a != b:
        a, b = (elements[a].parent, b) if a > b else (a, elements[b].parent)
    return a


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page, from its whole html.

    A null or empty page, and one without an article, has an empty text. Repeated rows stay repeated;
    other columns are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source or "") for source in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    read = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return map_batches(read, rows, "page_id long, url string, text string, n_chars long")
