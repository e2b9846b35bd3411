"""Main text of web pages: boosted trees over DOM nodes, decoded from the root down."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.linear import sigmoid
from meterflow.llm.tables import spark_schema

#: Pages used for a fit, at most.
SAMPLE_PAGES = 400

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))[^>\"']*)*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text is never shown as text.
HIDDEN = frozenset(
    "script style noscript template title textarea select button svg iframe object head".split()
)
RAW = frozenset("script style title textarea noscript iframe template".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track".split())
#: Elements that an opening tag of the same set closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"},
          "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
CONTENT_TAGS = frozenset("article main".split())
FRAME_TAGS = frozenset("nav footer aside form header menu dialog address".split())
#: Parts of class, id and role names that speak for the main text or against it.
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
FRAME_NAMES = frozenset(
    "ad ads advert advertisement alert author banner bar breadcrumb breadcrumbs byline comment "
    "comments consent cookie cookies disqus footer header login menu meta modal nav navigation "
    "newsletter notice pager pagination popup promo recommended related reply share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
PROSE_TAGS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li td dd figcaption".split())


@dataclass
class Node:
    """A block element, or the text that stands in one beside other blocks."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    children: list[int] = field(default_factory=list)
    runs: list[int] = field(default_factory=list)


@dataclass
class Page:
    """Block nodes in page order (parents first) and the runs of shown text."""

    nodes: list[Node]
    texts: list[str]
    linked: list[bool]


def parse(source: str) -> Page:
    """Read a whole page leniently: unclosed and stray tags are allowed, as in browsers."""
    page = Page([Node("html", -1, 0)], [], [])
    path, links, at = [0], 0, 0

    def add_text(text: str) -> None:
        if text:
            page.nodes[path[-1]].runs.append(len(page.texts))
            page.texts.append(html.unescape(text))
            page.linked.append(links > 0)

    for token in _TOKEN.finditer(source):
        if token.start() < at:
            continue
        add_text(source[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            add_text("\n")
        elif closing:
            if tag not in INLINE and any(page.nodes[n].tag == tag for n in path[1:]):
                while page.nodes[path.pop()].tag != tag:
                    pass
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag not in INLINE and tag not in VOID and tag not in ("html", "body"):
            if len(path) > 1 and page.nodes[path[-1]].tag in CLOSES.get(tag, ()):
                path.pop()
            names = {p.lower() for m in _NAMES.finditer(token[3]) for p in _PART.findall(m[0])}
            page.nodes[path[-1]].children.append(len(page.nodes))
            page.nodes.append(Node(tag, path[-1], len(path), frozenset(names)))
            path.append(len(page.nodes) - 1)
    add_text(source[at:])
    _split_mixed(page)
    return page


def _split_mixed(page: Page) -> None:
    """Give text that stands beside child blocks a node of its own."""
    for number in range(len(page.nodes)):
        node = page.nodes[number]
        if node.children and any(page.texts[r].strip() for r in node.runs):
            node.children.append(len(page.nodes))
            page.nodes.append(Node("#text", number, node.depth + 1, runs=node.runs))
            node.runs = []


FEATURES = (
    "content_tag frame_tag prose_tag hidden_tag content_names frame_names above_content above_frame "
    "depth chars link_share words_per_node marks_per_word nodes sibling_place sibling_count "
    "sibling_share page_share place"
).split()


def features(page: Page, plain: bool = False) -> np.ndarray:
    """One row per node: tags and names here and above, density of the subtree, siblings, place.

    With ``plain``, article and main elements pass for ordinary blocks, which
    teaches a model to manage on pages that have none.
    """
    nodes, count = page.nodes, len(page.nodes)
    own = np.zeros((count, 4))
    for i, node in enumerate(nodes):
        for run in node.runs:
            text = page.texts[run].strip()
            if text:
                marks = text.count(".") + text.count(",") + text.count("!") + text.count("?")
                own[i] += (len(text), len(text) * page.linked[run], text.count(" ") + 1, marks)
    total = np.hstack([own, np.ones((count, 1))])
    for i in _children_first(page):
        total[nodes[i].parent] += total[i]
    out = np.zeros((count, len(FEATURES)))
    above = np.zeros((count, 2))
    whole = max(total[0, 0], 1)
    for i in _parents_first(page):
        node = nodes[i]
        names = node.names
        content = 0 if plain else node.tag in CONTENT_TAGS
        frame = node.tag in FRAME_TAGS
        good, bad = len(names & CONTENT_NAMES), len(names & FRAME_NAMES)
        place, siblings, share = 0, 1, 1.0
        if node.parent >= 0:
            above[i] = above[node.parent]
            siblings = len(nodes[node.parent].children)
            share = total[i, 0] / max(total[node.parent, 0], 1)
        chars, linked, words, marks, inside = total[i]
        out[i] = (
            content, frame, node.tag in PROSE_TAGS, node.tag in HIDDEN, good, bad, above[i, 0],
            above[i, 1], node.depth, math.log1p(chars), linked / max(chars, 1), words / inside,
            marks / max(words, 1), math.log1p(inside), place, siblings, share, chars / whole, i / count,
        )
        above[i] += (content or good > 0, frame or bad > 0)
        for order, child in enumerate(node.children):
            out[child, 14] = order
    return out


def _parents_first(page: Page) -> Iterator[int]:
    """All nodes, parents first; nodes split off later still come after their parent."""
    return iter(range(len(page.nodes)))


def _children_first(page: Page) -> Iterator[int]:
    return iter(range(len(page.nodes) - 1, 0, -1))


def markup_labels(page: Page) -> np.ndarray | None:
    """Which nodes hold main text only, as semantic markup tells; None without such markup.

    Text counts as main inside an article or main element, unless a frame element
    or a name such as ``ad`` or ``comments`` stands between.
    """
    if not any(node.tag in CONTENT_TAGS for node in page.nodes):
        return None
    state = np.zeros(len(page.nodes), dtype=bool)
    for i, node in enumerate(page.nodes):
        framed = node.tag in FRAME_TAGS or node.tag in HIDDEN or bool(node.names & FRAME_NAMES)
        above = node.parent >= 0 and state[node.parent]
        state[i] = not framed and (above or node.tag in CONTENT_TAGS)
    whole = state.copy()
    for i in _children_first(page):
        whole[page.nodes[i].parent] &= whole[i]
    return whole


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays; a leaf points at itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        every = np.arange(len(rows))
        total = np.zeros(len(rows))
        for tree in range(len(self.feature)):
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                less = rows[every, self.feature[tree][at]] <= self.threshold[tree][at]
                at = np.where(less, self.left[tree][at], self.right[tree][at])
            total += self.value[tree][at]
        return sigmoid(2 * total)


def main_text(page: Page, chance: np.ndarray) -> str:
    """Text of the blocks that the most likely consistent choice keeps.

    ``chance`` says how likely each node holds main text only.  A kept node keeps
    everything below it; a node that is not kept leaves the choice to its
    children.  The likeliest such choice is found from the leaves up.
    """
    yes, no = np.log(np.clip(chance, 1e-6, 1)), np.log(np.clip(1 - chance, 1e-6, 1))
    keep, best = yes.copy(), no.copy()
    kept = np.zeros(len(chance), dtype=bool)
    for i in range(len(chance) - 1, -1, -1):
        kept[i] = keep[i] > best[i]
        parent = page.nodes[i].parent
        if parent >= 0:
            keep[parent] += keep[i]
            best[parent] += max(keep[i], best[i])
    pieces: dict[int, str] = {}
    for i, node in enumerate(page.nodes):
        kept[i] |= node.parent >= 0 and kept[node.parent]
        if kept[i] and node.tag not in HIDDEN and node.runs:
            _join_runs(page, node.runs, pieces)
    return " ".join(" ".join(pieces[i] for i in sorted(pieces)).split())


def _join_runs(page: Page, runs: list[int], pieces: dict[int, str]) -> None:
    """Runs that follow one another are one stretch of text; a block between parts them."""
    start = runs[0]
    for before, run in zip([runs[0] - 1, *runs], runs, strict=False):
        if run != before + 1:
            start = run
        pieces[start] = pieces.get(start, "") + page.texts[run]


@dataclass(frozen=True)
class PageModel:
    trees: Trees

    def extract(self, source: Column) -> Column:
        """Main text of whole pages; a null or empty page gives an empty text."""
        trees = self.trees

        @F.pandas_udf("string")
        def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for sources in batches:
                found = []
                for start in range(0, len(sources), 256):
                    pages = [parse(s or "") for s in sources.iloc[start : start + 256]]
                    rows = [features(page) for page in pages]
                    chance = trees.probability(np.concatenate(rows))
                    cuts = np.cumsum([len(r) for r in rows])[:-1]
                    parts = np.split(chance, cuts)
                    found += [main_text(p, c) for p, c in zip(pages, parts, strict=True)]
                yield pd.Series(found, dtype=object)

        return extracted(source)


def fit_pages(pages: DataFrame, most: int = SAMPLE_PAGES, seed: int = 3) -> PageModel:
    """Fit trees on the nodes of up to ``most`` pages that have semantic markup.

    ``pages`` has ``page_id`` and ``html``.  Each page teaches twice, once with
    its article and main elements passed off as ordinary blocks.  Without any
    such page the model keeps all shown text.
    """
    schema = pa.schema([("label", pa.float64()), ("features", pa.list_(pa.float64()))])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, rows = [], []
            for source in batch.column("html").to_pylist():
                page = parse(source)
                label = markup_labels(page)
                if label is not None:
                    labels += [label, label]
                    rows += [features(page), features(page, plain=True)]
            if labels:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(labels).astype(float)),
                        pa.array(list(np.concatenate(rows)), type=schema.field(1).type),
                    ],
                    schema=schema,
                )

    ids = pages.where(F.col("html").isNotNull()).select(F.col("page_id").alias("_id"))
    drawn = F.broadcast(ids.orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(most))
    sample = pages.join(drawn, pages["page_id"] == F.col("_id")).select("html").dropna().limit(2 * most)
    found = sample.mapInArrow(nodes, spark_schema(schema))
    taught = found.select("label", array_to_vector("features").alias("features")).coalesce(1).cache()
    if taught.select("label").distinct().count() < 2:
        leaf = np.zeros((1, 1), dtype=np.int64)
        return PageModel(Trees(leaf, np.zeros((1, 1)), leaf, leaf, np.ones((1, 1)), 0))
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.5, seed=seed).fit(taught)
    taught.unpersist()
    return PageModel(_export(model))


def _export(model) -> Trees:
    """Copy the fitted trees into arrays, which score nodes wherever pages are read."""
    tables = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        rows: list[list[float]] = []

        def walk(node, rows=rows, weight=weight) -> int:
            at = len(rows)
            rows.append([0, 0.0, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                rows[at][:2] = [split.featureIndex(), split.threshold()]
                rows[at][2] = walk(node.leftChild())
                rows[at][3] = walk(node.rightChild())
            return at

        walk(tree._java_obj.rootNode())
        tables.append(np.array(rows))
    size = max(len(t) for t in tables)
    padded = np.array([np.vstack([t, np.zeros((size - len(t), 5))]) for t in tables])
    whole = padded[:, :, [0, 2, 3]].astype(np.int64)
    depth = max(tree.depth for tree in model.trees)
    return Trees(whole[..., 0], padded[..., 1], whole[..., 1], whole[..., 2], padded[..., 4], depth)
