"""Extract the main text of web pages by a minimum cut.

A page is cut into text blocks.  Each block has a cost for being called
content and one for being called boilerplate, from its surroundings, links
and length.  Neighbouring blocks, and blocks close together in the page's
tree, also have a cost for being told apart.  The labelling of least total
cost is a minimum cut between a source (content) and a sink (boilerplate),
found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.llm.tables import corpus_table

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section select summary
    table tbody td tfoot th thead title tr ul
""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("title script style template noscript iframe object svg math head textarea select button datalist canvas audio video".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())

#: Evidence for content from the elements around a block, in log-odds; it adds up.
ELEMENT_EVIDENCE = {"article": 4.0, "main": 3.0}
#: Elements that are boilerplate with all they hold.
BOILERPLATE_ELEMENTS = frozenset("nav footer aside menu dialog".split())
#: Words in class, id and role attributes that name boilerplate, and content.
BOILERPLATE_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|foot|gdpr|login|masthead|menu|"
    r"modal|nav\w*|newsletter|notice|pager|pagination|popup|privacy|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"signup|skip|social|sponsor\w*|subscribe|tags|toolbar|widget|complementary|contentinfo|navigation)($|[\s_-])", re.I)
CONTENT_NAMES = re.compile(r"(^|[\s_-])(article|body|content|entry|main|post|story|text)($|[\s_-])", re.I)
#: Names that say what an element has beside it, and what a post is about; neither says what the element is.
_BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|with)-\S*", re.I)
_TOPICS = re.compile(r"(?:^|(?<=\s))(?:tag|category)-\S*", re.I)
#: Words that name reader comments. Ids of sections are link targets named after a topic, so only these count there.
_COMMENTS = re.compile(r"(^|[\s_-])(comments?|disqus|replies|respond)($|[\s_-])", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_POST = re.compile(r"(?:^|\s)h?(?:post|entry)(?:\s|$)", re.I)
#: Evidence of all boilerplate, whatever is around it, and of each name for content.
BOILERPLATE_EVIDENCE, CONTENT_NAME_EVIDENCE = -9.0, 2.0
#: Evidence from a block itself: per share of linked text, and up to the last for long texts.
LINK_EVIDENCE, LENGTH_EVIDENCE = -3.0, 2.0
#: Start value of a block where some element of the page is marked as content, and where none is.
MARKED_EVIDENCE, UNMARKED_EVIDENCE = -0.5, 1.0
#: Cost of telling apart blocks that follow each other, and that share a parent element.
ADJACENT_COST, SIBLING_COST = 0.3, 0.7

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CONCEALED = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Block:
    text: str
    linked: int      # characters inside links
    evidence: float  # of the elements around it
    parent: int      # number of the element that holds it


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    number: int
    outer: _Element | None
    hidden: bool = False
    linked: bool = False
    in_article: bool = False  # it is or lies in an article element
    content: float = 0.0      # evidence for content, with that of the elements around it
    excluded: bool = False    # it is or lies in an element that is always boilerplate
    named: bool = False       # it looks like boilerplate, unless it holds the leading article
    owner: _Element | None = None  # the article or main that its text counts for; the page itself if there is none
    own_text: int = 0         # characters outside links that count for it
    leading: bool = False     # it is or holds the leading article
    boilerplate: bool = False


def _judge(element: _Element, attributes: str) -> None:
    """Note what an element's name and attributes say; a header outside the article counts as boilerplate."""
    name, outer = element.name, element.outer
    element.in_article = outer.in_article or name == "article"
    element.content = outer.content + ELEMENT_EVIDENCE.get(name, 0.0)
    element.excluded = outer.excluded or name in BOILERPLATE_ELEMENTS or (name == "header" and not outer.in_article)
    element.named = name == "form"
    if "=" in attributes and name not in ("html", "body"):
        for kind, *names in _NAMES.findall(attributes):
            text = _BESIDE.sub("", "".join(names))
            if kind.lower() == "id" and (name in _HEADINGS or name == "section"):
                element.named |= name == "section" and bool(_COMMENTS.search(text))
                continue
            if name == "article" or _POST.search(text):
                text = _TOPICS.sub("", text)
            if BOILERPLATE_NAMES.search(text):
                element.named = True
            elif CONTENT_NAMES.search(text):
                element.content += CONTENT_NAME_EVIDENCE
    if name in ELEMENT_EVIDENCE and not element.excluded:
        element.owner = element
    elif outer.owner and not element.excluded and not element.named:
        element.owner = outer.owner


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate and all inside it.

    The leading article is the article or main with the most text of its own.
    Names such as "sidebar-right" on it or around it describe the layout, so
    they do not make it boilerplate; on other elements they do, even if
    these hold articles, as comments and teasers often are.
    """
    leader = max(elements, key=lambda e: e.own_text)
    while leader:
        leader.leading, leader = True, leader.outer
    for e in elements[1:]:
        e.boilerplate = e.outer.boilerplate or e.excluded or (e.named and not e.leading)


def page_blocks(page: str) -> list[Block]:
    """Cut a page into its visible blocks of text, in order; unclosed and stray tags are allowed."""
    root = _Element("", 0, None)
    root.owner = root
    stack, elements, blocks, parts, linked, at = [root], [root], [], [], 0, 0

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, linked, stack[-1]))
            if owner := stack[-1].owner:
                owner.own_text += max(0, len(text) - linked)
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].hidden:
            parts.append(text)
            linked += len(text) * stack[-1].linked

    while token := _TOKEN.search(page, at):
        add(page[at:token.start()])
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close_block()
        elif name == "br":
            add(" ")
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID and not token[3].endswith("/"):
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):  # these close an open one of their kind
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name in (name, "ul", "ol", "table", "div", "article", "section")), 0)
                if depth and stack[depth].name == name:
                    del stack[depth:]
            outer = stack[-1]
            hidden = outer.hidden or name in HIDDEN or bool(_CONCEALED.search(token[3]))
            element = _Element(name, len(elements), outer, hidden, outer.linked or name == "a")
            _judge(element, token[3])
            stack.append(element)
            elements.append(element)
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                if not hidden:
                    add(page[at:end.start() if end else len(page)])
                at = end.start() if end else len(page)
    add(page[at:])
    close_block()
    _mark_boilerplate(elements)
    return [Block(text, linked, BOILERPLATE_EVIDENCE if e.boilerplate else e.content, e.number) for text, linked, e in blocks]


def content_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes as content by a minimum cut.

    A node with score s > 0 costs s to call boilerplate, and one with s < 0
    costs -s to call content; each edge costs its weight if its ends differ.
    """
    source, sink = len(scores), len(scores) + 1
    to, room, out = [], [], [[] for _ in range(len(scores) + 2)]

    def connect(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, s in enumerate(scores):
        connect(source, i, s, 0.0) if s > 0 else connect(i, sink, -s, 0.0)
    for a, b, cost in edges:
        connect(a, b, cost, cost)

    while True:
        level = {source: 0}  # distance from the source along edges with room
        queue = deque([source])
        while queue:
            for e in out[a := queue.popleft()]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(len(scores))]
        following, path, a = [0] * len(out), [], source
        while True:  # push flow along shortest paths until none is left
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[full] ^ 1]
                del path[full:]
            while following[a] < len(out[a]):
                e = out[a][following[a]]
                if room[e] > 1e-9 and level.get(to[e], -1) == level[a] + 1:
                    path.append(e)
                    a = to[e]
                    break
                following[a] += 1
            else:
                if a == source:
                    break
                a = to[path.pop() ^ 1]
                following[a] += 1


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, references decoded, white space as single blanks."""
    blocks = page_blocks(page or "")
    start = MARKED_EVIDENCE if any(b.evidence > 0 for b in blocks) else UNMARKED_EVIDENCE
    scores = [start + b.evidence + LINK_EVIDENCE * min(1.0, b.linked / len(b.text)) + min(LENGTH_EVIDENCE, len(b.text) / 100) for b in blocks]
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT_COST))
        if b.parent in last:
            edges.append((last[b.parent], i, SIBLING_COST))
        last[b.parent] = i
    return "\n".join(b.text for b, content in zip(blocks, content_cut(scores, edges)) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add the main text of each page: ``(row, text)``, with all columns of the page but its html in ``row``.

    A null or empty page has an empty text.  Each page is worked on alone, so
    repeated pages and any other columns do no harm.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([main_text(p.as_py()) for p in batch.column(1)], pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*[c for c in pages.columns if c != html_column]).alias("row"), html_column)
    return rows.mapInArrow(extract, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
