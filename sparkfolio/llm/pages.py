"""Main text of web pages from flat text blocks.

A page is cut into blocks wherever the layout breaks the line. What tells an
article's paragraph from a menu or a notice is how many words a block and its
neighbours have, how many of them are links, and what kind of element holds
it. A decision tree learns this from a small table of labelled blocks.
"""

from __future__ import annotations

import csv
import html
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_BLOCKS = Path(__file__).with_name("labelled_blocks.csv")
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "holder"]

# Elements inside a line of text; any other element ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without text of the page; what they hold isn't markup.
MUTE = "script|style|noscript|template|textarea|select|iframe|svg|object|title"
ASIDE = frozenset("nav aside footer button menu dialog fieldset".split())  # never part of an article
ARTICLE = frozenset("article main".split())
FRAMES = frozenset("body div section td".split())  # plain elements that may hold an article
# Words in an element's class, id or role that hint that it isn't the article, unless it is what all of the page stands in.
NOTICE = re.compile(
    r"\b(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|login|menu|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|reply|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)\b", re.I)
LAYOUT = re.compile(r"(?<![\w-])(?:has|no|with|without)[_-][\w-]+", re.I)  # names that tell what stands beside the text, or doesn't
LONG, FEW_LINKS = 15, 0.3  # words of a block that must be text of the page, and its share of links at most
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# The rest of a tag. Quotes count only where a value starts, as in browsers.
ATTRIBUTES = r"(?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{ATTRIBUTES}(?<=/)>"  # of the mute elements, only svg can close itself
    rf"|<({MUTE})\b{ATTRIBUTES}(?:>.*?(?:</\1\b[^>]*>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

PLAIN, IN_ARTICLE, IN_ASIDE = 0, 1, 2


def holder_of(name: str, outer: int) -> int:
    """Kind of element that text below this one belongs to."""
    if outer == IN_ASIDE or name in ASIDE or (name == "header" and outer == PLAIN):
        return IN_ASIDE
    return IN_ARTICLE if name in ARTICLE else outer


def hints_aside(name: str, attributes: str) -> bool:
    """Whether an element looks like a notice, but might hold the article."""
    names = ("".join(m) for m in NAMES.findall(attributes or "")) if name != "body" else ()
    return name == "form" or any(NOTICE.search(re.sub(r"[_-]", " ", LAYOUT.sub(" ", n))) for n in names)


def wrappers(blocks: list[tuple], parents: list[int]) -> set[int]:
    """Regions that hold the article although they look like notices.

    A notice stands beside the article. So while no text of the page lies
    directly in a region, the article is in the inner region with most text.
    Region 0 is the page; ``parents`` has the region around each.
    """
    own = [0] * len(parents)
    for _, words, links, holder, region, _ in blocks:
        if holder != IN_ASIDE and links <= FEW_LINKS and (words >= LONG or holder == IN_ARTICLE):
            own[region] += words
    total, inner = own.copy(), [0] * len(parents)
    for region in range(len(parents) - 1, 0, -1):
        outer = parents[region]
        total[outer] += total[region]
        if total[region] and (not inner[outer] or total[region] >= total[inner[outer]]):
            inner[outer] = region
    found, region = {0}, 0
    while not own[region] and inner[region]:
        region = inner[region]
        found.add(region)
    return found


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """(text, words, share of words in links, holder) of each block.

    A plain element that directly holds a long paragraph counts as an article
    for its other blocks, too: a short list or last line belongs to it.
    """
    blocks: list[tuple[str, int, float, int, int, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int, int, int]] = []
    still_open: Counter[str] = Counter()
    parents = [0]  # of regions that look like notices
    holder, region, frame, frames, linked, link_words, at = PLAIN, 0, 0, 0, False, 0, 0

    def end_block() -> None:
        nonlocal link_words
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, link_words / len(words)), holder, region, frame))
        parts.clear()
        link_words = 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            link_words += linked and len(parts[-1].split())
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_block()
        if name == "a":
            linked = not m[2]
        if name in VOID or name == "p" or (name in INLINE and not (m[4] and NAMES.search(m[4]))) and not m[2]:
            continue
        if not m[2]:
            inside, within = holder_of(name, holder), region
            if inside != IN_ASIDE and hints_aside(name, m[4]):
                within = len(parents)
                parents.append(region)
            if (inside, within) != (holder, region) and name in INLINE:
                end_block()
            stack.append((name, holder, region, frame))
            still_open[name] += 1
            holder, region = inside, within
            if name in FRAMES:
                frame = frames = frames + 1
        elif still_open[name]:
            while stack:  # elements left open end with the one around them
                n, *outer = stack.pop()
                still_open[n] -= 1
                if outer != [holder, region, frame]:
                    end_block()
                holder, region, frame = outer
                if n == name:
                    break
    parts.append(page[at:])
    end_block()
    open_regions = wrappers(blocks, parents)
    with_text = {f for _, words, links, kind, r, f in blocks if kind == PLAIN and r in open_regions and words >= LONG and links <= FEW_LINKS}
    kind_of = lambda kind, links, f: IN_ARTICLE if kind == PLAIN and f in with_text and links <= FEW_LINKS else kind
    return [(text, words, links, kind_of(kind, links, f) if r in open_regions else IN_ASIDE) for text, words, links, kind, r, f in blocks]


def block_features(blocks: list[tuple[str, int, float, int]]) -> np.ndarray:
    """FEATURES of each block; a missing neighbour has no words."""
    own = np.array([(w, l, h) for _, w, l, h in blocks], dtype="float64").reshape(-1, 3)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1, :2]]), np.vstack([own[1:, :2], edge])
    return np.hstack([own[:, :2], before[: len(own)], after[: len(own)], own[:, 2:]])


def grow_tree(x: np.ndarray, y: np.ndarray, least: int = 2, depth: int = 6) -> tuple | bool:
    """Decision tree by Gini impurity: (feature, threshold, below, above)
    or the class of a leaf."""
    majority = bool(y.mean() >= 0.5)
    if depth == 0 or y.all() or not y.any():
        return majority
    best = (len(y) * y.mean() * (1 - y.mean()), None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[:-1] + values[1:]) / 2:
            low = x[:, f] <= cut
            sides = [y[low], y[~low]]
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            if min(map(len, sides)) >= least and impurity < best[0] - 1e-9:
                best = (impurity, f, cut)
    if best[1] is None:
        return majority
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(x[low], y[low], least, depth - 1), grow_tree(x[~low], y[~low], least, depth - 1)


def classify(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    """Class of each row."""
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, cut, below, above = tree
    low = x[:, feature] <= cut
    out = np.empty(len(x), dtype=bool)
    out[low], out[~low] = classify(below, x[low]), classify(above, x[~low])
    return out


def labelled_blocks(path: str | Path = LABELLED_BLOCKS) -> tuple[np.ndarray, np.ndarray]:
    """Features and classes of the labelled table."""
    with open(path, encoding="utf-8", newline="") as f:
        rows = list(csv.DictReader(f))
    return np.array([[float(r[c]) for c in FEATURES] for r in rows]), np.array([r["content"] == "1" for r in rows])


def page_text(page: str, tree: tuple | bool) -> str:
    """Content blocks in page order, one per line."""
    blocks = text_blocks(page)
    return "\n".join(b[0] for b, keep in zip(blocks, classify(tree, block_features(blocks))) if keep)


def extract_main_text(pages: DataFrame, markup: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of column ``markup``: article blocks joined
    by line ends, with character references decoded and white space inside a
    block turned into single blanks.

    Null, empty and text-free pages give an empty string. Unclosed elements
    and comments end with what surrounds them. Other columns pass unchanged;
    a column already named ``out`` is replaced.
    """
    tree = grow_tree(*labelled_blocks())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_in in batches:
            yield pd.Series([page_text(p, tree) if p else "" for p in pages_in], dtype=object)

    return pages.withColumn(out, extract(F.col(markup)))
