"""Main text of web pages, by gradient-boosted trees over the elements of the page.

A page becomes a tree of its block elements. Boosted trees, fitted on pages with known main text, score
each element by its tag, attribute tokens, depth, text density and siblings. An element can only be kept
together with all that it stands in: the decoding picks the set of elements with the greatest total
score under that rule, so a menu inside an article goes and a paragraph never stays without its article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import stored, text_slices

#: Pages that the trees are fitted on, at most.
SAMPLE = 3_000

_TEXT_BLOCKS = frozenset("p pre blockquote figcaption dd dt td th address".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_LISTS = frozenset("ul ol dl li menu".split())
_CONTENT = frozenset("article main".split())
_CHROME = frozenset("nav header footer aside form dialog fieldset".split())
_BOXES = frozenset("html head body div section figure table thead tbody tfoot tr center details summary".split())
#: Elements whose text is never shown as running text.
_SILENT = frozenset("script style title template noscript textarea select button svg iframe object".split())
_BLOCKS = _TEXT_BLOCKS | _HEADINGS | _LISTS | _CONTENT | _CHROME | _BOXES | _SILENT
#: An element of the first kind ends where one of the second kind begins, up to one of the third.
_ENDS_AT = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"),
            "th": ("td th", "tr table"), "tr": ("tr", "table"), "body": ("head", "")}
_GOOD_TOKENS = frozenset("article articlebody body content entry main post story text".split())
_BAD_TOKENS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer form "
    "header login menu meta nav navbar navigation newsletter notice pagination popup promo promoted recommended related reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar warning widget".split())
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Page(HTMLParser):
    """Block elements in page order, each with its parent, and the text blocks that stand in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens, self.silent = ["html"], [-1], [frozenset()], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self._open, self._text, self._linked, self._in_link = [0], [], 0, False
        self.feed(html)
        if _CUT_OFF.match(self.rawdata):  # a tag or comment without an end takes the rest with it
            self.rawdata = ""
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text, self._linked))
        self._text, self._linked, self._in_link = [], 0, False

    def _close(self, names: tuple[str, ...] | list[str], within: tuple[str, ...] | list[str] = ()) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[k]]
            if tag in names:
                del self._open[k:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = True
        elif tag in ("br", "img", "input"):
            self._text.append(" ")
        elif tag == "hr" or tag in _BLOCKS:
            self._end_block()
            if self.tags[self._open[-1]] == "p":
                self._open.pop()
            if tag in _ENDS_AT:
                ended, within = _ENDS_AT[tag]
                self._close(ended.split(), within.split())
            if tag != "hr":
                words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
                self.parents.append(self._open[-1])
                self._open.append(len(self.tags))
                self.tags.append(tag)
                self.tokens.append(frozenset(w.lower() for w in _TOKEN.findall(words)))
                self.silent.append(tag in _SILENT or self.silent[self.parents[-1]])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCKS:
            self._end_block()
            self._close((tag,))

    def handle_data(self, data: str) -> None:
        if not self.silent[self._open[-1]]:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data)


def element_features(page: _Page) -> np.ndarray:
    """One row per element: kind of tag, attribute tokens here and above, depth, and densities of its subtree and siblings."""
    count = len(page.tags)
    parents = np.array(page.parents)
    sums = np.zeros((count, 5))  # characters, of them in links, blocks, blocks that end like a sentence, elements
    sums[:, 4] = 1
    for element, text, linked in page.blocks:
        sums[element, :4] += len(text), linked, 1, text[-1] in ".!?…:;\"”"
    children = np.zeros(count)
    for k in range(count - 1, 0, -1):
        sums[parents[k]] += sums[k]
        children[parents[k]] += 1
    rows = []
    for k, (tag, tokens) in enumerate(zip(page.tags, page.tokens)):
        good = int(tag in _CONTENT or bool(tokens & _GOOD_TOKENS))
        bad = int(tag in _CHROME or tag in _SILENT or bool(tokens & _BAD_TOKENS))
        above = rows[parents[k]] if k else (0,) * 9
        rows.append((tag in _TEXT_BLOCKS, tag in _HEADINGS, tag in _LISTS, tag in _BOXES, good, bad,
                     max(above[4], above[6]), max(above[5], above[7]), above[8] + 1))
    chars, linked, blocks, sentences, elements = sums.T
    around = np.maximum(parents, 0)
    return np.column_stack([
        np.array(rows, dtype=float), np.log1p(chars), linked / np.maximum(chars, 1), sentences / np.maximum(blocks, 1),
        np.log1p(chars / elements), np.log1p(children[around]), chars / np.maximum(chars[around], 1), np.log1p(chars[around])])


class ElementScorer:
    """Boosted trees as arrays: per tree the feature, threshold, children and value of each node."""

    def __init__(self, model):
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights):
            nodes: list[list[float]] = []
            waiting = [(tree._java_obj.rootNode(), None)]
            while waiting:
                node, link = waiting.pop()
                at = len(nodes)
                if link:
                    nodes[link[0]][link[1]] = at
                if node.subtreeDepth():
                    nodes.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
                    waiting += [(node.leftChild(), (at, 2)), (node.rightChild(), (at, 3))]
                else:
                    nodes.append([0, np.inf, at, at, weight * node.prediction()])
            self.trees.append((tree.depth, np.array(nodes)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Above 0 where an element more probably holds main text."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for depth, nodes in self.trees:
            at = np.zeros(len(features), dtype=np.int64)
            for _ in range(depth):
                left = features[rows, nodes[at, 0].astype(np.int64)] <= nodes[at, 1]
                at = np.where(left, nodes[at, 2], nodes[at, 3]).astype(np.int64)
            total += nodes[at, 4]
        return total


def kept_elements(parents: list[int], scores: np.ndarray) -> np.ndarray:
    """The set of elements with the greatest total score in which no element stands without its parent."""
    gain = scores.copy()
    for k in range(len(parents) - 1, 0, -1):
        gain[parents[k]] += max(gain[k], 0.0)
    kept = gain > 0
    kept[0] = True
    for k in range(1, len(parents)):
        kept[k] &= kept[parents[k]]
    return kept


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each element, and whether main text stands in it."""
    for batch in text_slices(batches, "html"):
        features, labels = [], []
        for html, text in zip(batch.column("html").to_pylist(), batch.column("text").to_pylist()):
            page, wanted = _Page(html or ""), set((text or "").split("\n"))
            holds = np.zeros(len(page.tags))
            for element, block, _ in page.blocks:
                holds[element] = max(holds[element], block in wanted)
            for k in range(len(holds) - 1, 0, -1):
                holds[page.parents[k]] = max(holds[page.parents[k]], holds[k])
            features += element_features(page).tolist()
            labels += holds.tolist()
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), pa.array(labels, pa.float64())], names=["values", "label"])


def sample_pages(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The pages whose html has the ``sample`` least hashes; of equal pages one."""
    hashed = pages.where("html is not null").withColumn("_hash", F.xxhash64("html"))
    last = hashed.select("_hash").distinct().orderBy("_hash").limit(sample).agg(F.max("_hash")).first()[0]
    whole = F.struct(*pages.columns)
    return (hashed.where(F.col("_hash") <= F.lit(last).cast("long")).groupBy("_hash")
            .agg(F.first(whole).alias("_page")).select("_page.*"))


def fit_extractor(labelled: DataFrame, sample: int = SAMPLE) -> ElementScorer:
    """Fit the trees on pages with known main text.

    Takes html and text, the main text with one block per line. Of more than ``sample`` pages a sample is used.
    """
    chosen = sample_pages(labelled.select("html", "text"), sample)
    elements = stored(chosen.mapInArrow(_label, "values array<double>, label double"))
    trees = GBTClassifier(maxIter=24, maxDepth=5, stepSize=0.4, seed=1, minInstancesPerNode=20)
    return ElementScorer(trees.fit(elements.select(array_to_vector("values").alias("features"), "label")))


def _extract(batches: Iterator[pa.RecordBatch], scorer: ElementScorer, kept: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        pages = [_Page(h or "") for h in batch.column("html").to_pylist()]
        scores = scorer.scores(np.concatenate([element_features(p) for p in pages]))
        texts, start = [], 0
        for page in pages:
            stay = kept_elements(page.parents, scores[start:start + len(page.tags)])
            start += len(page.tags)
            texts.append("\n".join(text for element, text, _ in page.blocks if stay[element]))
        yield batch.select(kept).append_column("text", pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame, scorer: ElementScorer) -> DataFrame:
    """Replace ``html`` by ``text``: the blocks of main text in page order, one per line.

    Character references are decoded, and white space in a block becomes one space. All further columns stay; one
    named text is replaced. A null or empty page, or one without main text, has an empty text. Repeated rows are
    read alike, one by one. An empty table gives no rows.
    """
    kept = [f for f in pages.schema if f.name not in ("html", "text")]
    names = [f.name for f in kept]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string"])
    return pages.select(*(F.col(f"`{n}`") for n in names), "html").mapInArrow(lambda b: _extract(b, scorer, names), schema)
