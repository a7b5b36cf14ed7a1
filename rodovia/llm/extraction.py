"""Take the main text out of web pages.

Boosted trees judge every element of a page from its tag, its class and id words, its depth, how much
text and how many links and elements it holds, and how it compares with its siblings. A verdict is the
chance that an element holds article text if the element around it does. The verdicts are decoded from
the top of the tree down, so an ancestor and its descendants never contradict each other.

The trees learn from made-up pages of many layouts; their number is the parameter ``pages``.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.boosting import Trees, fit
from rodovia.llm.corpus import read_corpus
from rodovia.llm.pages import AROUND, INLINE, Page, made_up_page
from rodovia.llm.words import slices

TAGS = ("article main section div p h1 h2 h3 h4 h5 h6 ul ol li table caption thead tbody tr td th blockquote cite pre figure "
        "figcaption nav header footer aside form label a dl dt dd body html #text").split()
TAG_AT = {t: i for i, t in enumerate(TAGS)}
#: Elements that only group others (1) and those meant for what surrounds an article (2); the rest hold text.
ROLES = {t: 1 for t in "article main section div body html".split()} | {t: 2 for t in "nav header footer aside form".split()}
NAME_BINS = 256
MEASURES = 14
AROUND_NAMES = frozenset(" ".join(AROUND.values()).split())


@lru_cache(100_000)
def _bin(name: str) -> int:
    return len(TAGS) + zlib.crc32(name.encode()) % NAME_BINS


def read_tree(html: str) -> Page:
    """The page, with loose text beside block elements as elements of its own."""
    page = Page(html)
    boxes = {p for t, p in zip(page.tags, page.parents) if t not in INLINE}
    loose: dict[tuple[int, int], int] = {}
    for k, (element, block, text) in enumerate(page.texts):
        if element in boxes:
            if (element, block) not in loose:
                loose[element, block] = len(page.tags)
                page.tags.append("#text")
                page.parents.append(element)
                page.names.append(())
                page.marks.append(None)
            page.texts[k] = (loose[element, block], block, text)
    return page


def features(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A row per element of all pages, the index of its parent's row (-1 for roots), and the rows by depth."""
    starts = np.concatenate(([0], np.cumsum([len(p.tags) for p in pages])))
    n = int(starts[-1])
    parent = np.concatenate([np.array(p.parents) for p in pages])
    parent += np.where(parent >= 0, np.repeat(starts[:-1], np.diff(starts)), 0)
    x = np.zeros((n, len(TAGS) + NAME_BINS + MEASURES), np.float32)
    text, links, marks, tags = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    depth, named, outer, role = np.zeros((4, n))
    for page, start in zip(pages, starts.tolist()):
        for k, (tag, names) in enumerate(zip(page.tags, page.names), start):
            if tag in TAG_AT:
                x[k, TAG_AT[tag]] = 1
            role[k] = ROLES.get(tag, 0)
            named[k], outer[k] = len(names), len(AROUND_NAMES.intersection(names))
            for name in names:
                x[k, _bin(name)] = 1
        for element, _, t in page.texts:
            text[start + element] += len(t)
            marks[start + element] += t.count(".") + t.count(",")
    is_link = x[:, TAG_AT["a"]] > 0
    levels = []
    at = np.flatnonzero(parent < 0)
    order = np.argsort(parent, kind="stable")
    first = np.searchsorted(parent[order], np.arange(n + 1))
    while len(at):
        levels.append(at)
        size = first[at + 1] - first[at]
        before = np.cumsum(size) - size
        at = order[np.repeat(first[at] - before, size) + np.arange(int(size.sum()))]
        depth[at] = len(levels)
    links[is_link] = text[is_link]
    for at in levels[:0:-1]:  # from the deepest elements up
        for total in (text, links, marks, tags):
            total += np.bincount(parent[at], total[at], minlength=n)
        links[is_link] = text[is_link]
    up = np.maximum(parent, 0)
    siblings = np.bincount(up, minlength=n)[up]
    place = np.empty(n)
    place[order] = np.arange(n) - first[parent[order]]
    root = np.repeat(starts[:-1], np.diff(starts))
    x[:, -MEASURES:] = np.stack([
        role, named, outer, depth, np.log1p(text), np.log1p(tags), text / tags, links / (text + 1), marks / (text + 1),
        np.log1p(siblings), place / (siblings + 1), text / (text[up] + 1), text / (text[root] + 1), text == 0], 1)
    return x, parent, levels


def decode(score: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Which elements to keep, from the top down: those more likely than not to hold article text, given
    that the element around them is kept. Nothing in a dropped element is kept."""
    kept = np.ones(len(score), bool)
    for at in levels[1:]:
        kept[at] = kept[parent[at]] & (score[at] >= 0)
    return kept


def main_text(page: Page, kept: np.ndarray) -> str:
    """The blocks of the kept elements, a line each, with single spaces inside."""
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(x).split()) for x in blocks.values())
    return "\n".join(x for x in lines if x)


def has_main_text(pages: list[Page], parent: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """On marked pages, whether an element holds text of the article."""
    marks = [m for p in pages for m in p.marks]
    inside = np.array([m == "1" for m in marks])
    free = np.array([m is None for m in marks])
    for at in levels[1:]:
        inside[at] |= free[at] & inside[parent[at]]
    own, start = np.zeros(len(marks), bool), 0
    for page in pages:
        own[[start + e for e, _, t in page.texts if t.strip()]] = True
        start += len(page.tags)
    own &= inside
    for at in levels[:0:-1]:
        own[parent[at[own[at]]]] = True
    return own


@lru_cache(4)
def train(pages: int = 1000, seed: int = 5) -> Trees:
    """Learn from ``pages`` made-up pages, from the elements whose surrounding element holds article text:
    only about those does a verdict matter."""
    rng = random.Random(seed)
    trees = [read_tree(made_up_page(rng)) for _ in range(pages)]
    x, parent, levels = features(trees)
    truth = has_main_text(trees, parent, levels)
    asked = (x[:, -1] == 0) & truth[parent] & (parent >= 0)
    return fit(x[asked], truth[asked].astype(float))


def extract(trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 2 << 20):
            pages = [read_tree(x or "") for x in batch.column("html").to_pylist()]
            x, parent, levels = features(pages)
            score, some = np.zeros(len(x)), np.flatnonzero(x[:, -1] == 0)  # elements without text don't matter
            score[some] = trees.score(x[some])
            kept = decode(score, parent, levels)
            ends = np.cumsum([len(p.tags) for p in pages])
            texts = [main_text(p, kept[e - len(p.tags):e]) for p, e in zip(pages, ends.tolist())]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return run


def extract_text(pages: DataFrame, trees: Trees | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``: the article without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and comments. Each block of the page is a line.

    A null or empty page has an empty text; a page without markup is kept whole. Ids and urls may be null."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract(trees or train()), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_corpus(spark, tables_dir, "pages"))
