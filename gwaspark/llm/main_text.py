"""Main text of web pages, by boosted trees over the nodes of the page's element tree.

Each block element is a node. Its features are the density of text and links in its
subtree, the words of its class, id and role, its tag, its depth and its siblings. Trees
trained on invented pages of many layouts (``page_layouts``) give the odds that the
subtree holds main text. The nodes of a page are then decided together: the chosen set has
the highest total odds among those in which every chosen node's parent is chosen too, so a
paragraph is never kept inside a dropped menu.

Text is taken from kept nodes in page order: character references decoded, white space in
a block made one space, blocks joined by an empty line.

Edge cases: null and empty pages, and pages without main text, give an empty text. Missing
and misplaced end tags are handled as browsers mostly do; a tag cut off at the end of a page
is no text. Extra columns are kept, except one named like the new column.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gwaspark.llm.batches import add_columns
from gwaspark.llm.boosted_trees import BoostedTrees
from gwaspark.llm.page_layouts import MARK, invented_page

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template title svg math iframe object select textarea".split())
#: Open elements that a start tag ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
KEEPS_PARAGRAPH = frozenset("html head body".split())
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PAGES = 500


class Page(HTMLParser):
    """The block elements of a page, parents first, and its texts with the node each stands in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["#page"], [-1], [()]
        self.texts: list[tuple[int, int, str, bool]] = []
        self.open, self.silent, self.links, self.block = [("#page", 0)], 0, 0, 0
        self.names_open: Counter[str] = Counter()
        self.feed(CUT_TAG.sub("", html))
        self.close()

    def _pop(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.silent -= tag in SILENT
            self.names_open[tag] -= 1
        del self.open[place:]
        self.block += 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a declaration such as ``<![a>`` that the parser can't read, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        ended = ENDS.get(tag, {"p"} if tag not in KEEPS_PARAGRAPH else set())
        for place in range(len(self.open) - 1, max(0, len(self.open) - 4), -1):
            if self.open[place][0] in ended:
                self._pop(place)
                break
        self.block += 1
        if tag in VOID:
            return
        self.silent += tag in SILENT
        values = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.tags.append(tag)
        self.parents.append(self.open[-1][1])
        self.names.append(tuple(w.lower() for w in WORDS.findall(values)) if values else ())
        self.open.append((tag, len(self.tags) - 1))
        self.names_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        if not self.names_open[tag]:
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self._pop(place)
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.texts.append((self.open[-1][1], self.block, data, self.links > 0))


def _up(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums over subtrees; a parent stands before its children."""
    total = values.tolist()
    for i in range(len(total) - 1, 0, -1):
        total[parents[i]] += total[i]
    return np.array(total, float)


class MainTextModel:
    """What tags and names say about main text, and trees over all features of a node."""

    def __init__(self, pages: int = PAGES) -> None:
        random = np.random.default_rng(4)
        made = [Page(invented_page(random)) for _ in range(pages)]
        labels = []
        for page in made:
            marks = np.zeros(len(page.tags))
            for node, _, text, _ in page.texts:
                marks[node] += MARK in text
            labels.append(_up(page.parents, marks) > 0)
        counts: dict[str, list[int]] = {}
        for page, label in zip(made, labels, strict=True):
            for tag, names, good in zip(page.tags, page.names, label, strict=True):
                for name in {f"<{tag}>", *names}:
                    counts.setdefault(name, [0, 0])[int(good)] += 1
        self.says = {name: float(np.log((good + 1) / (bad + 1))) for name, (bad, good) in counts.items()}
        self.trees = BoostedTrees().fit(np.concatenate([self.features(p) for p in made]), np.concatenate(labels).astype(float))

    def features(self, page: Page) -> np.ndarray:
        count, parents = len(page.tags), page.parents
        own, linked, stops = np.zeros(count), np.zeros(count), np.zeros(count)
        for node, _, text, link in page.texts:
            own[node] += len(text)
            linked[node] += link * len(text)
            stops[node] += text.count(".") + text.count(",")
        size, links, marks, below = (_up(parents, v) for v in (own, linked, stops, np.ones(count)))
        tag = np.array([self.says.get(f"<{t}>", 0.0) for t in page.tags])
        named = [[self.says[n] for n in names if n in self.says] or [0.0] for names in page.names]
        worst, best = np.array([min(n) for n in named]), np.array([max(n) for n in named])
        depth, low, high = np.zeros(count), np.minimum(tag, worst), np.maximum(tag, best)
        children: list[list[int]] = [[] for _ in range(count)]
        for i in range(1, count):
            p = parents[i]
            children[p].append(i)
            depth[i] = depth[p] + 1
            low[i], high[i] = min(low[i], low[p]), max(high[i], high[p])
        place, siblings, before, after = (np.zeros(count) for _ in range(4))
        for group in children:
            for n, i in enumerate(group):
                place[i], siblings[i] = n / len(group), len(group)
                before[i] = size[group[n - 1]] if n else 0
                after[i] = size[group[n + 1]] if n + 1 < len(group) else 0
        up = np.maximum(parents, 0)
        columns = (
            tag, worst, best, tag[up], worst[up], best[up], low, high, depth, place, siblings,
            np.log1p(size), np.log1p(own), links / np.maximum(size, 1), marks / np.maximum(size, 1), size / max(1, size[0]),
            np.log1p(below), np.log1p(size / below), np.log1p(before), np.log1p(after),
        )
        return np.stack(columns, axis=1)


@lru_cache
def trained_model() -> MainTextModel:
    return MainTextModel()


def consistent(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The choice of nodes with the highest total odds in which no chosen node has a parent left out."""
    total = odds.tolist()
    for i in range(len(total) - 1, 0, -1):
        total[parents[i]] += max(0.0, total[i])
    kept = [total[0] > 0]
    for i in range(1, len(total)):
        kept.append(kept[parents[i]] and total[i] > 0)
    return kept


def page_text(page: Page, kept: list[bool]) -> str:
    blocks: dict[int, list[str]] = {}
    for node, block, text, _ in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def extract(pages: DataFrame, column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of the HTML in ``column``."""
    sent = pages.sparkSession.sparkContext.broadcast(trained_model())

    def read(values: pa.Array) -> list[pa.Array]:
        parsed = [Page(v or "") for v in values.to_pylist()]
        odds = sent.value.trees.odds(np.concatenate([sent.value.features(p) for p in parsed]))
        ends = np.cumsum([len(p.tags) for p in parsed])
        texts = [page_text(p, consistent(p.parents, odds[e - len(p.tags) : e])) for p, e in zip(parsed, ends, strict=True)]
        return [pa.array(texts, pa.string())]

    return add_columns(pages, column, f"`{output}` string", lambda: read)
