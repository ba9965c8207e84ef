"""Main text of web pages by minimum-cut labelling of their text blocks.

A page becomes a row of text blocks.  A classifier gives every block a score
from its place in the page and its text; the score is the capacity of an edge
to the content terminal or to the boilerplate terminal.  Neighbouring blocks,
and blocks under one parent, are joined by smoothness edges.  The minimum cut
keeps the blocks on the content side.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that end one block of text and start another.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody "
    "td tfoot th thead tr ul".split())
# Elements without visible text.
HIDDEN = frozenset("head script style noscript template title textarea select iframe object svg canvas audio video annotation annotation-xml datalist button".split())
# What a head may hold; anything else ends it, as its closing tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening element ends these open ones, up to the container that may hold them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}

# Scores: above 0 for content, below 0 for boilerplate.
BY_ELEMENT = {"article": 4.0, "main": 3.0, "nav": -9.0, "aside": -9.0, "footer": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0,
              "button": -9.0, "search": -9.0, "header": -4.5}
PAGE_PARTS = frozenset(("header", "footer"))  # inside an article they belong to it
BY_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|commentlist|repl(?:y|ies)|disqus|respond|sidebar|side-?bar|widget\w*|menu|"
    r"nav\w*|breadcrumbs?|footer|masthead|cookies?|notices?|consent|gdpr|popup|modal|overlay|alert|share|sharing|social|related|"
    r"recommend\w*|newsletter|subscri\w*|signup|login|search|pagination|pager|toolbar|copyright|legal|disclaimer)(?:$|[\s_-])"
    r"|(?:^|\s)(?:site|page|top|global)?[_-]?header(?:$|\s)", re.I)
NAMED = -9.0
BY_READERS = re.compile(r"comment|repl(?:y|ies)|disqus|respond", re.I)
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|no|with)-\S+", re.I)  # says what else the page has, not what the element is
WRAPPER_SHARE = 0.7  # an element with so much of the page's text isn't one of its margins, whatever its name
SMOOTH, SAME_PARENT = 0.3, 0.15
_SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects [text pieces, link characters, parent number, score of the surroundings, element, telling names] per block.

    A telling name is the number of an element around the block whose class, id or role speaks of boilerplate.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int, bool, tuple[int, ...]]] = []  # element, score, number, inside an article, telling names
        self.wrappers: set[int] = set()  # elements with a telling name that hold the article
        self.by_readers: set[int] = set()
        self.blocks: list[list] = []
        self.hidden = self.links = self.count = 0
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in IN_HEAD and self._in_head():
            self._close({"head"}, set())
        if tag == "br":
            self._add(" ")
        if tag in EMPTY:
            self.fresh |= tag in BLOCKS
            return
        if tag in BLOCKS:
            self.fresh = True
            self._close({"p"}, {"article", "div", "section", "td", "th", "li", "blockquote", "body", "button"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        _, score, _, inside, names = self.open[-1] if self.open else ("", 0.0, 0, False, ())
        self.count += 1
        if tag in ("article", "main"):
            self.wrappers.update(names)
        if tag not in PAGE_PARTS or not inside:
            score += BY_ELEMENT.get(tag, 0.0)
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag not in ("body", "html", "article", "main") and BY_NAME.search(LAYOUT.sub("", value)):
                names += (self.count,)
                if BY_READERS.search(value):
                    self.by_readers.add(self.count)
            elif name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", ""):
                score += 2 * NAMED
        self.open.append((tag, score, self.count, inside or tag in ("article", "main"), names))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _pop(self):
        tag = self.open.pop()[0]
        self.hidden -= tag in HIDDEN
        self.links -= tag == "a"

    def _close(self, tags: set[str], within: set[str]):
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                while len(self.open) > k:
                    self._pop()
                return
            if self.open[k][0] in within:
                return

    def handle_endtag(self, tag):
        self.fresh |= tag in BLOCKS
        if any(o[0] == tag for o in reversed(self.open)):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_data(self, data):
        if self._in_head() and not data.isspace():
            self._close({"head"}, set())
        if not self.hidden:
            self._add(data)

    def _add(self, data: str):
        if self.fresh:
            if data.isspace():
                return
            parent = next((o for o in reversed(self.open) if o[0] in BLOCKS), ("", 0.0, 0, False, ()))
            above = next((o[2] for o in reversed(self.open) if o[0] in BLOCKS and o[2] != parent[2]), 0)
            score, names = (self.open[-1][1], self.open[-1][4]) if self.open else (0.0, ())
            self.blocks.append([[], 0, above, score, parent[0], names])
            self.fresh = False
        if self.blocks:
            self.blocks[-1][0].append(data)
            self.blocks[-1][1] += len(data) if self.links else 0


def block_score(text: str, link_chars: int, surroundings: float, element: str) -> float:
    """Above 0 if the block looks like content, below 0 if it looks like boilerplate."""
    words = text.count(" ") + 1
    score = surroundings + min(2.5, 0.8 + words / 10)
    if link_chars > len(text) / 2:
        score -= 4.0
    return score + 1.0 if element in ("h1", "h2", "h3") else score


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source side of the minimum cut.

    A node with a positive score is joined to the source, one with a negative
    score to the sink, by its size; `edges` join nodes both ways.  A node that
    outweighs all its edges keeps its side, so its edges turn into scores of
    its neighbours; the flow only has to settle the rest.
    """
    scores = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    side: list[bool | None] = [None] * len(scores)
    todo = deque(range(len(scores)))
    while todo:
        n = todo.popleft()
        if side[n] is None and abs(scores[n]) >= sum(near[n].values()):
            side[n] = scores[n] > 0
            for m, weight in near[n].items():
                scores[m] += weight if side[n] else -weight
                del near[m][n]
                todo.append(m)
            near[n] = {}
    left = [n for n, s in enumerate(side) if s is None]
    while True:  # augment along shortest paths
        came, queue = {n: -1 for n in left if scores[n] > 1e-9}, deque(n for n in left if scores[n] > 1e-9)
        end = -1
        while queue:
            n = queue.popleft()
            if scores[n] < -1e-9:
                end = n
                break
            for m, room in near[n].items():
                if room > 1e-9 and m not in came:
                    came[m] = n
                    queue.append(m)
        if end < 0:
            return [n in came if s is None else s for n, s in enumerate(side)]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min([-scores[end], scores[path[-1]], *(near[b][a] for a, b in zip(path, path[1:]))])
        scores[end] += flow
        scores[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow


def main_text(html: str | None) -> str:
    """The main text of one page: its content blocks in page order, one per line."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(text, *rest) for pieces, *rest in parser.blocks if (text := _SPACE.sub(" ", "".join(pieces)).strip())]
    held: Counter[int] = Counter()
    for text, *_, names in blocks:
        held.update(dict.fromkeys(names, len(text)))
    most = WRAPPER_SHARE * sum(len(b[0]) for b in blocks)
    wrappers = (parser.wrappers | {name for name, chars in held.items() if chars >= most}) - parser.by_readers
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for k, (_, _, parent, *_) in enumerate(blocks):
        if k:
            edges[k - 1, k] = SMOOTH
        if parent in last:
            pair = (last[parent], k)
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last[parent] = k
    scores = [block_score(text, links, around + NAMED * sum(n not in wrappers for n in names), element)
              for text, links, _, around, element, names in blocks]
    kept = minimum_cut(scores, edges)
    return "\n".join(b[0] for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Extract the main text of whole pages: one row per row of `pages`, (id_col, *keep, text).

    Character references are decoded and white space inside a block becomes one
    space.  Null and empty pages, and pages of boilerplate only, give an empty
    text.  Ids may be null or repeat; columns not named in `keep` are ignored.
    """
    rows = pages.select(F.col(id_col), *keep, F.col(html_col).alias("_html"))
    out = rows.drop("_html").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("_html")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], "text"])

    return rows.mapInArrow(run, out)
