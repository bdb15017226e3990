"""Extract the main text of web pages by a minimum cut.

A page is read into blocks, the runs of text between block-level tags. A classifier's costs
link every block to one of two terminals, main text or boilerplate. Smoothness edges link
blocks that follow each other and blocks of one parent element. The minimum cut between the
terminals then labels all blocks at once: one block in doubt goes with those around it.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.llm.common import scan_texts

#: Where markup begins: a comment, a declaration, or a tag as (slash, name).
MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
#: The rest of a tag. Quotation marks only count after an equals sign, and only if they close.
TAG_REST = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>")
#: An attribute's whole name and its value, so that neither is looked for inside another's.
ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

#: Elements whose content is no text of the page.
SILENT = frozenset("script style template title textarea noscript iframe svg math object canvas audio video select button".split())
#: Elements whose content is taken as it stands, up to their end tag.
VERBATIM = frozenset("script style title textarea iframe".split())
#: Elements that run on within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of their kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements that hold no main text.
MARGINAL = frozenset("nav footer aside menu dialog".split())
#: Words that name something other than main text where a class, id or role begins or ends with them.
MARGINAL_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs footer sidebar aside complementary contentinfo cookie cookies consent gdpr notice notices "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "recommendations widget comment comments disqus respond reply replies pagination pager toolbar search alert".split()
)
#: Words that name the head of a page, or of its article.
HEADERS = frozenset(["header", "masthead"])
#: First words of names that tell what an element is about, and last words of those that tell its state.
ABOUT, STATE = frozenset("category tag type status format author has with no is".split()), frozenset("open closed on off enabled disabled".split())

#: Capacities, in tenths: main text or boilerplate by its container, then by the block itself.
IN_ARTICLE, IN_MARGIN, OUTSIDE_ARTICLE, HEADING, PER_WORD, MOST_WORDS, LINKED = 120, 400, 120, 20, 2, 60, 60
#: The same for an article or main element that is named like something else.
IN_DOUBT = 60
#: Capacities of the edges between neighbours on the page and between blocks of one parent.
NEXT, SIBLING = 8, 12


class Element(NamedTuple):
    """An open element. ``margin`` is the capacity towards boilerplate that its blocks get."""

    name: str
    number: int = 0
    silent: bool = False
    margin: int = 0
    article: bool = False
    #: The innermost container around it that holds no main text unless it holds the article.
    box: int = 0


class Page:
    """The blocks of one page: their text, capacities and parent elements."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.gains: list[int] = []
        self.parents: list[int] = []
        # For each block: its margin, whether it is in an article, and its box.
        self.places: list[tuple[int, bool, int]] = []
        # For each box: the box around it, and whether it is a plain container. Box 0 is the page.
        self.boxes: list[list] = [[0, True]]
        self.form = 0
        self.open: list[Element] = [Element("")]
        self.count: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = self.letters = 0
        self.in_link = False
        self._read(html)
        self._weigh()

    def _weigh(self) -> None:
        """Settle the capacities that depend on where the article turned out to be."""
        marginal = []
        for around, plain in self.boxes:
            marginal.append(not plain or bool(marginal and marginal[around]))
        margins = [IN_MARGIN if marginal[box] else margin for margin, _, box in self.places]
        inside = [article and margin < IN_MARGIN for margin, (_, article, _) in zip(margins, self.places)]
        outside = OUTSIDE_ARTICLE if any(inside) else 0
        self.gains = [gain - margin - outside * (not own) for gain, margin, own in zip(self.gains, margins, inside)]

    def _read(self, html: str) -> None:
        at, number, strict = 0, 0, True
        while m := MARKUP.search(html, at):
            if m[0] == "<!--":
                end = html.find("-->", m.end()) + 3
                end = end if end > 2 else len(html)
            else:
                rest = TAG_REST.match(html, m.end()) if strict else None
                # Without such an end here there is none for later tags: they end at the next bracket.
                strict = rest is not None
                end = rest.end() if rest else html.find(">", m.end()) + 1
                if not end:
                    break
            self._text(html[at : m.start()])
            at = end
            if not (name := (m[2] or "").lower()):
                continue
            if m[1]:
                self._close(name)
            elif name in VOID:
                if name in ("br", "hr"):
                    self._end_block()
            else:
                number += 1
                self._start(name, html[m.end() : end - 1], number)
                if name in VERBATIM:
                    closing = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, at)
                    at = closing.start() if closing else len(html)
        self._text(html[at:])
        self._end_block()

    def _start(self, name: str, attributes: str, number: int) -> None:
        words, hidden = set(), False
        for key, value in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key in ("class", "id", "role"):
                for label in value.split():
                    named = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)]
                    if named and named[0] not in ABOUT and named[-1] not in STATE:
                        words |= {named[0], named[-1]}
            elif key == "style":
                hidden |= re.search(r"display\s*:\s*none", value, re.IGNORECASE) is not None
            elif key in ("hidden", "aria-hidden"):
                hidden |= value.lower() != "false"
        above = self.open[-1]
        named_so = not words.isdisjoint(MARGINAL_WORDS) or (not above.article and not words.isdisjoint(HEADERS))
        marginal = name not in ("html", "body") and named_so
        if name in INLINE and not (marginal or hidden or self.count.get(name)):
            self.in_link |= name == "a"
            return
        self._end_block()
        if name in SELF_CLOSING:
            self.in_link = False
            if self.open[-1].name == name:
                self._pop()
        above = self.open[-1]
        box, margin, article = above.box, above.margin, above.article or name in ("article", "main")
        if name in ("article", "main"):
            margin = max(margin, IN_DOUBT * marginal)
        elif name in MARGINAL or (name == "header" and not article):
            margin = IN_MARGIN
        elif marginal or (name == "form" and not self.form):
            self.boxes.append([box, False])
            box = len(self.boxes) - 1
            self.form = box if name == "form" else self.form
        if name in ("article", "main", "h1"):
            self.boxes[self.form][1] = True
        if name == "main" or (name == "h1" and article):
            around = box
            while not self.boxes[around][1] or around == self.form != 0:
                self.boxes[around][1] = True
                around = self.boxes[around][0]
        self.open.append(Element(name, number, above.silent or hidden or name in SILENT, margin, article, box))
        self.count[name] = self.count.get(name, 0) + 1

    def _close(self, name: str) -> None:
        if name == "a":
            self.in_link = False
        if name not in INLINE or self.count.get(name):
            self._end_block()
        if self.count.get(name):
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        name = self.open.pop().name
        self.count[name] -= 1
        self.form *= name != "form" or self.count[name] > 0
        return name

    def _text(self, raw: str) -> None:
        if raw and not self.open[-1].silent:
            self.parts.append(raw)
            self.letters += len(raw)
            self.linked += len(raw) * self.in_link

    def _end_block(self) -> None:
        words = unescape("".join(self.parts)).split() if self.parts else []
        if words:
            element = self.open[-1]
            gain = min(MOST_WORDS, PER_WORD * len(words)) - LINKED * self.linked // self.letters
            gain += HEADING * (element.name in ("h1", "h2", "h3")) + IN_ARTICLE * element.article
            self.texts.append(" ".join(words))
            self.gains.append(gain)
            self.parents.append(element.number if element.name not in SELF_CLOSING else self.open[-2].number)
            self.places.append((element.margin, element.article, element.box))
        self.parts, self.linked, self.letters = [], 0, 0

    def main_text(self) -> str:
        """The text of all blocks on the main side of the cut, in page order."""
        edges, last = [], {}
        for i, parent in enumerate(self.parents):
            if i:
                edges.append((i - 1, i, NEXT))
            if parent in last:
                edges.append((last[parent], i, SIBLING))
            last[parent] = i
        return " ".join(t for t, main in zip(self.texts, source_side(self.gains, edges)) if main)


def source_side(gains: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source; ties go to the sink.

    A node's gain is the capacity of its edge from the source or, if negative, to the sink.
    ``edges`` (a, b, capacity) work both ways. Flow is sent along shortest paths, all those
    of one length at a time, until none reaches the sink.
    """
    rest = list(gains)
    links: list[list[list]] = [[] for _ in gains]
    for a, b, capacity in edges:
        there, back = [b, capacity, None], [a, capacity, None]
        there[2], back[2] = back, there
        links[a].append(there)
        links[b].append(back)
    while True:
        queue = [i for i, r in enumerate(rest) if r > 0]
        level = [-1] * len(rest)
        for i in queue:
            level[i] = 0
        sources = list(queue)
        for node in queue:
            for to, capacity, _ in links[node]:
                if capacity and level[to] < 0:
                    level[to] = level[node] + 1
                    queue.append(to)
        if not any(rest[i] < 0 for i in queue):
            return [depth >= 0 for depth in level]
        tried = [0] * len(rest)
        for source in sources:
            path, node = [], source
            while rest[source] > 0:
                if rest[node] < 0:
                    flow = min(rest[source], -rest[node], *[link[1] for link in path])
                    rest[source] -= flow
                    rest[node] += flow
                    for link in path:
                        link[1] -= flow
                        link[2][1] += flow
                    path, node = [], source
                elif tried[node] < len(links[node]):
                    link = links[node][tried[node]]
                    if link[1] and level[link[0]] == level[node] + 1:
                        path.append(link)
                        node = link[0]
                    else:
                        tried[node] += 1
                elif path:
                    node = path.pop()[2][0]
                    tried[node] += 1
                else:
                    break


def extract_main_text(df: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns ``keep``, ``text`` and ``n_chars``, its code points.

    Character references are decoded, and white space inside a block becomes one space. A
    null or empty page, or one without main text, gives an empty text. Repeated rows each
    come back.
    """

    def scorer():
        def score(pages):
            texts = [Page(html).main_text() if html else "" for html in pages]
            return {"main_text": texts, "n_chars": [len(t) for t in texts]}

        return score

    columns = {f"kept_{name}": name for name in keep} | {"text": html_col}
    found = scan_texts(df, columns, "main_text string, n_chars long", scorer)
    return found.select(*[F.col(f"kept_{name}").alias(name) for name in keep], F.col("main_text").alias("text"), "n_chars")
