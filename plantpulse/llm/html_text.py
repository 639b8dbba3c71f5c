"""Extract a page's main text by a minimum cut between content and boilerplate.

A page is a sequence of text blocks. A classifier prices each block by its
ancestors, length and links; edges tie blocks that stand next to each other or
under the same element. The cheapest way to label all blocks is a minimum cut.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript ol option p pre search section select summary "
    "svg table tbody td template textarea tfoot th thead title tr ul".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold the main text.
NEVER = frozenset("aside button dialog footer head iframe menu nav noscript option script search select style svg template textarea title".split())
#: Elements and words in class, id or role that mark the main text.
MAIN, MAIN_WORDS = frozenset(("article", "main")), frozenset("article articlebody content entry main post story".split())
#: Words in class, id or role that mark everything else, unless they stand around the whole page's text.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that mark readers' comments, where each may be an article.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: What speaks for text without any mark: against it if the page marks its main text, for it otherwise.
OUTSIDE, UNMARKED = -0.5, 0.25
#: Share of a tie that is left between blocks that differ in what marks them, or of which one consists of links.
UNLIKE = 0.1
#: What text costs as content inside a mark, at most.
MARK_COST = 16.0
#: An element of the first kind ends open ones of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside body button details dialog div dl fieldset figure footer form header main menu nav ol section table td th ul".split())


class Blocks(HTMLParser):
    """Text blocks of a page as [text, characters in links, prior, chain of parent numbers, in a heading, marks around it]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple] = []
        self.stack: list[tuple[str, int, float, tuple[int, ...]]] = [("", 0, OUTSIDE, ())]
        self.of_comments: list[bool] = []  # for each mark
        self.parts: list[str] = []
        self.linked = self.links = self.headings = self.count = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.linked, self.stack[-1][2], [n for tag, n, *_ in self.stack[-5:] if tag in BLOCKS or not tag], self.headings > 0, self.stack[-1][3]))
        self.parts.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.parts.append(" ")
            if tag == "hr":
                self.flush()
            return
        if tag in BLOCKS:
            self.flush()
            ends = CLOSES.get(tag, ()) or {"p"}
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k][0] in ends:
                    self.close_from(k)
                    if tag != "tr":
                        break
                elif self.stack[k][0] in SCOPES:
                    break
        prior, marks = self.stack[-1][2:]
        words = {w for name, value in attrs if name in ("class", "id", "role", "itemprop") and value for w in re.split(r"[^a-z]+", value.lower())} if attrs else ()
        if tag in NEVER:
            prior = -100.0
        elif prior > -100.0:
            in_comments = any(self.of_comments[m] for m in marks)
            if tag in MAIN and not in_comments:
                prior, marks = 6.0, ()
            elif words and not MAIN_WORDS.isdisjoint(words):
                prior = 6.0
            elif tag == "header":
                prior = 0.0 if prior > 0 else -100.0
            if tag == "form" or (words and not OTHER_WORDS.isdisjoint(words) and tag not in MAIN and tag not in ("html", "body")):
                marks = (*marks, len(self.of_comments))
                self.of_comments.append(bool(words) and not COMMENT_WORDS.isdisjoint(words))
        self.count += 1
        self.links += tag == "a"
        self.headings += tag in HEADINGS
        self.stack.append((tag, self.count, prior, marks))

    def close_from(self, k: int) -> None:
        self.links -= sum(tag == "a" for tag, *_ in self.stack[k:])
        self.headings -= sum(tag in HEADINGS for tag, *_ in self.stack[k:])
        del self.stack[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                self.close_from(k)
                return
            if tag not in BLOCKS and self.stack[k][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] not in ("script", "style"):
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost: a score is what the wrong label of a block costs, an edge what different labels cost.

    Blocks whose score outweighs all their edges are decided at once and passed
    on to their neighbours; the maximum flow is needed for the others only.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    scores, label, queue = list(scores), [None] * len(scores), deque(range(len(scores)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(scores[i]) > sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, weight in near[i].items():
                scores[j] += weight if label[i] else -weight
                del near[j][i]
                queue.append(j)
    left = [i for i in range(len(scores)) if label[i] is None]
    if left:
        side = source_side(scores, near, left)
        for i in left:
            label[i] = i in side
    return label


def source_side(scores: list[float], near: list[dict[int, float]], nodes: list[int]) -> set[int]:
    """The source's side of a minimum cut, by blocking flows on shortest paths."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        a, b = (source, i) if scores[i] > 0 else (i, sink)
        room[a][b], room[b][a] = abs(scores[i]), 0.0
    while True:
        depth, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in depth:
                    depth[j] = depth[i] + 1
                    queue.append(j)
        if sink not in depth:
            return set(depth)
        ways = {i: iter(list(room[i])) for i in depth}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = [source]
                ways[source] = iter(list(room[source]))
                continue
            step = next((j for j in ways[i] if room[i][j] > 1e-9 and depth.get(j) == depth[i] + 1), None)
            if step is None:
                path.pop()
                depth[i] = -1
            else:
                path.append(step)


def mark_costs(found: list[tuple], of_comments: list[bool]) -> dict[int, float]:
    """What each mark adds to the cost of the text inside it.

    A mark counts in full when a fair share of the text, a small one for
    comments, stands outside it and inside fewer marks. One around nearly all
    of the text describes the page and costs next to nothing.
    """
    inside, depth, at_depth = {}, {}, {}
    for text, linked, prior, _, _, marks in found:
        weight = max(0.0, min(len(text) / 60, 3.0) - 4 * linked / len(text)) if prior > -100 else 0.0
        at_depth[len(marks)] = at_depth.get(len(marks), 0.0) + weight
        for level, mark in enumerate(marks):
            inside[mark] = inside.get(mark, 0.0) + weight
            depth[mark] = level
    costs = {}
    for mark, weight in inside.items():
        outside = sum(w for level, w in at_depth.items() if level <= depth[mark])
        share = outside / (outside + weight) if outside else 0.0
        costs[mark] = MARK_COST * min(1.0, share / (0.05 if of_comments[mark] else 0.25)) ** 2
    return costs


def main_text(html: str | None) -> str:
    """The main text's blocks in page order, joined by blank lines; white space in a block is one space.

    On a page that marks no main text, blocks stay however short they are,
    unless their links, marks or neighbours speak against them.
    """
    if not html:
        return ""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    costs = mark_costs(parser.found, parser.of_comments)
    scores, edges, kinds, last_under = [], [], [], {}
    marked = any(block[2] > 0 for block in parser.found)

    def tie(a: int, weight: float) -> None:
        edges.append((a, i, weight if kinds[a] == kinds[i] else weight * UNLIKE))

    for i, (text, linked, prior, parents, heading, marks) in enumerate(parser.found):
        if prior == OUTSIDE and not marked:
            prior = UNMARKED
        scores.append(prior + min(len(text) / 60, 3.0) + heading - 4 * min(1.0, linked / len(text)) - sum(costs[m] for m in marks) if prior > -100 else prior)
        kinds.append((prior, 2 * linked > len(text), marks))
        if i:
            tie(i - 1, 0.5)
        for level, parent in enumerate(reversed(parents)):
            if parent in last_under and last_under[parent] != i - 1 or level == 1 and parent in last_under:
                tie(last_under[parent], 0.5 / (1 + level))
            last_under[parent] = i
    labels = content_side(scores, edges)
    return "\n\n".join(block[0] for block, keep in zip(parser.found, labels) if keep)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, ...) -> (page_id, url, text), one row per row; the text is empty for null or empty pages."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
