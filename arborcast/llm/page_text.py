"""The main text of web pages, by a minimum cut.

A page is taken apart into blocks of text. A classifier says what it costs to
call a block content or boilerplate, and blocks that follow each other or
share a parent pay for being told apart. The cheapest labelling of the whole
page is the minimum cut of a network with these costs as capacities.

The classifier is a logistic regression on what a block's text looks like. It
is trained on blocks whose place in the markup tells what they are.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arborcast.llm.expressions import text_or_empty
from arborcast.sources.tables import read_table

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table
tbody td tfoot th thead tr ul""".split())
SILENT = frozenset("button canvas datalist iframe noscript object script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
REMARKS = re.compile(r"(?i)comments?|disqus|replies|respond|reviews?")
FURNITURE_NAMES = re.compile(
    r"(?i)ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|copyright|disclaimer|footer|gdpr|header|login|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|notification|pagination|popup|promo\w*|related|rail|recommended|search|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|tags?|toolbar|widget")
# A class or id with one of these parts tells the state or topic of a page, not what the element is: no-sidebar, category-reviews.
STATES = frozenset("no not has have with without is hide hidden show open opened closed enabled disabled allow category cat tag tagged topic "
                   "section post type format template layout page theme style supports type".split())

# What the markup says outweighs what a block's text looks like.
PLACE_WEIGHT, MAX_TEXT_WEIGHT = 4.0, 2.5
NEIGHBOUR_COST, SIBLING_COST = 0.6, 0.4
APART = 0.2  # how much of these costs holds where the markup tells two blocks apart

# Weights of the features before any training: long, punctuated text without links is content.
PRIOR = [-1.5, 0.8, -5.0, 0.5, 0.5, 1.0]

# Pages to train on: those whose id has the smallest hash.
TRAINING_PAGES = 500


def named(names: str, pattern: re.Pattern[str]) -> bool:
    """Whether a part of one of the classes or ids matches, and no part of it tells a state."""
    for name in names.split():
        parts = re.split(r"[-_]+", name)
        if any(map(pattern.fullmatch, parts)) and (len(parts) == 1 or STATES.isdisjoint(p.lower() for p in parts)):
            return True
    return False


@dataclass
class Block:
    """A piece of text between two tags that break the flow."""

    text: str
    parent: int
    place: int  # 1 inside the article, -1 inside page furniture, 0 unknown
    linked: int  # characters in links
    heading: bool


class _Reader(HTMLParser):
    """Collects a page's blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # tag, number, place, among readers' comments
        self.open: dict[str, int] = {}
        self.number = self.silent = self.linked = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if self.open.get("p") and tag != "p" or tag == "p" and self.stack[-1][0] != "p" and self.open.get("p"):
                self._close("p", within=BLOCKS)
            elif self.stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "option", "tr", "td", "th"):
                self._close(tag)
        if tag in VOID:
            self.parts.append(" ")
            return
        _, _, place, remarks = self.stack[-1]
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        if tag not in ("body", "html"):
            if remarks or named(names, REMARKS):
                place, remarks = -1, True
            elif tag in FURNITURE or given.get("role") in FURNITURE_ROLES or tag == "header" and place < 1:
                place = -1
            elif tag == "main" or tag == "article" and not any(self.open.get(t) for t in FURNITURE):
                place = 1
            elif len(names) > 1 and named(names, FURNITURE_NAMES):
                place = -1
        if tag in SILENT or "hidden" in given or given.get("aria-hidden") == "true":
            self.silent += 1
            tag = f"{tag}!"
        self.number += 1
        self.stack.append((tag, self.number, place, remarks))
        self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.stack[-1][0] == f"{tag}!" or not self.open.get(tag) and self.open.get(f"{tag}!"):
            tag = f"{tag}!"
        self._close(tag)

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """End the innermost open ``tag`` and all inside it, unless one of those is in ``within``."""
        if not self.open.get(tag):
            return
        if within:
            for name, *_ in reversed(self.stack):
                if name == tag:
                    break
                if name in within:
                    return
        while len(self.stack) > 1:
            name = self.stack.pop()[0]
            self.open[name] -= 1
            self.silent -= name.endswith("!")
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.open.get("a"):
                self.linked += len(data.strip())

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        if text:
            holder = next((e for e in reversed(self.stack) if e[0] in BLOCKS), self.stack[0])
            outer = self.stack[self.stack.index(holder) - 1] if holder is not self.stack[0] else holder
            self.blocks.append(Block(text, outer[1], self.stack[-1][2], self.linked, holder[0][:1] == "h" and holder[0][1:].isdigit()))
        self.parts, self.linked = [], 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order; scripts, styles and hidden parts have none."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def block_features(block: Block) -> list[float]:
    """What a block's text looks like."""
    words = block.text.count(" ") + 1
    return [1.0, math.log(words), min(block.linked / len(block.text), 1.0), float(block.text[-1] in ".!?"),
            float(block.text.count(",") > 0), float(block.heading)]


def train_weights(pages: list[str]) -> list[float]:
    """Weights of the features, from blocks that lie inside an article or inside page furniture.

    They stay close to ``PRIOR`` where blocks are few, and equal it where there are none of one kind.
    """
    known = [b for html in pages for b in page_blocks(html) if b.place]
    x, y = np.array([block_features(b) for b in known]), np.array([b.place > 0 for b in known], float)
    if not len(y) or y.min() == y.max():
        return list(PRIOR)
    prior = weights = np.array(PRIOR)
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - (weights - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        weights = weights + np.linalg.solve(bend, slope)
    return weights.tolist()


def minimum_cut(scores: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that costs least: which nodes are on the source's side.

    A positive score is what it costs to put a node on the sink's side, a
    negative one what the source's side costs, and a link costs its weight if
    it is cut. Nodes whose score outweighs all their links keep their side and
    only shift their neighbours' scores; the rest is solved by maximum flow.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, cost in links:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    side: list[bool | None] = [None] * len(scores)
    scores, queue = list(scores), deque(range(len(scores)))
    while queue:
        k = queue.popleft()
        if side[k] is None and abs(scores[k]) >= sum(near[k].values()):
            side[k] = scores[k] > 0
            for other, cost in near[k].items():
                scores[other] += cost if side[k] else -cost
                del near[other][k]
                queue.append(other)
            near[k] = {}
    rest = [k for k, s in enumerate(side) if s is None]
    if rest:
        reached = _source_side({k: near[k] for k in rest}, scores)
        for k in rest:
            side[k] = k in reached
    return [bool(s) for s in side]


def _source_side(near: dict[int, dict[int, float]], scores: list[float]) -> set[int]:
    """Nodes that the source still reaches once the flow is at its maximum."""
    source, sink, tiny = -1, -2, 1e-9
    left: dict[int, dict[int, float]] = {k: dict(v) for k, v in near.items()} | {source: {}, sink: {}}
    for k in near:
        if scores[k] > 0:
            left[source][k], left[k][source] = scores[k], 0.0
        else:
            left[k][sink], left[sink][k] = -scores[k], 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, room in left[a].items():
                if room > tiny and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return set(level)
        paths = {a: iter(list(left[a])) for a in level}
        trail = [source]
        while trail:
            a = trail[-1]
            if a == sink:
                steps = list(zip(trail, trail[1:]))
                flow = min(left[x][y] for x, y in steps)
                for x, y in steps:
                    left[x][y] -= flow
                    left[y][x] = left[y].get(x, 0.0) + flow
                cut = next(n for n, (x, y) in enumerate(steps) if left[x][y] <= tiny)
                trail = trail[:cut + 1]
                continue
            onward = next((b for b in paths[a] if left[a][b] > tiny and level.get(b) == level[a] + 1), None)
            if onward is None:
                trail.pop()
            else:
                trail.append(onward)


def main_text(html: str, weights: list[float]) -> str:
    """The page's content blocks in order, joined by single spaces."""
    blocks = page_blocks(html)
    scores, links, last = [], [], {}
    for k, block in enumerate(blocks):
        look = sum(w * x for w, x in zip(weights, block_features(block)))
        scores.append(PLACE_WEIGHT * block.place + max(-MAX_TEXT_WEIGHT, min(MAX_TEXT_WEIGHT, look)))
        for other, cost in ((k - 1 if k else None, NEIGHBOUR_COST), (last.get(block.parent), SIBLING_COST)):
            if other is not None:
                links.append((other, k, cost if blocks[other].place == block.place else cost * APART))
        last[block.parent] = k
    return " ".join(b.text for b, keep in zip(blocks, minimum_cut(scores, links)) if keep)


def extract_text(pages: DataFrame, weights: list[float], html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """Add each page's main text; a null, empty or purely decorative page has an empty one."""
    if text_col in pages.columns:
        raise ValueError(f"the pages already have a column {text_col}")
    place = pages.columns.index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([main_text(h or "", weights) for h in part.column(place).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text_col])

    schema = T.StructType([*pages.schema.fields, T.StructField(text_col, T.StringType())])
    return pages.mapInArrow(extract, schema)


def training_sample(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = TRAINING_PAGES) -> list[str]:
    """The html of at most ``most`` pages, chosen by a hash of their id."""
    order = F.xxhash64(id_col)
    limit = pages.select(order.alias("h")).orderBy("h").limit(most).agg(F.max("h")).first()[0]
    if limit is None:
        return []
    return [r[0] for r in pages.filter(order <= limit).select(text_or_empty(html_col)).limit(most).collect()]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = extract_text(pages, train_weights(training_sample(pages)), text_col="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
