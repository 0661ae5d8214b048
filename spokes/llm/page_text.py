"""The main text of web pages, told from everything around it by a linear-chain conditional random field.

A page is cut into its leaf blocks: stretches of text that no block element interrupts.  Each block is
described by the elements it lies in (tags, and the words of their classes, ids and roles) and by its text.
The field scores article and non-article for every block and every change between neighbours, and
the best labelling of the whole page (Viterbi) says which blocks are the article.  It is trained on
labelled pages that are made by rule, the same each time.

Markup may be broken: elements left open close where HTML closes them, and unknown or
unmatched tags are passed over.  A null or empty page has an empty text.  Repeated rows are judged
alike, and other columns don't matter.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.page_samples import KEPT, labelled_page
from spokes.llm.storage import prepare

#: Labelled pages to train on, and steps of training.
PAGES = 800
STEPS = 200
RATE = 0.2
SHRINK = 0.1

#: Comment, script or style with all it holds, tag, or text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>"
    r"|(?P<text>[^<]++|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup html iframe legend li main menu nav noscript object ol optgroup option p pre search"
    " section select summary table tbody td template textarea tfoot th thead title tr ul".split()
)
BREAKS = frozenset(("br", "hr", "img", "input"))
#: What a start tag closes if it is open, and the elements beyond which it closes nothing.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
    "tbody": ("thead", "tbody"), "tfoot": ("tbody",), "option": ("option",), "body": ("head",),
}
HOLDS = frozenset(("ul", "ol", "menu", "dl", "table", "select"))


def element_features(tag: str, attributes: str) -> frozenset[str]:
    """The tag, and the words of the names that the element has."""
    names = " ".join("".join(m) for m in NAMED.findall(attributes))
    names = re.sub(r"([a-z])([A-Z])", r"\1 \2", html.unescape(names))
    return frozenset([tag, *("." + w for w in re.findall(r"[a-z]+", names.lower()))])


def text_features(text: str, linked: int) -> list[str]:
    """Length, share of links and last character of a block."""
    share = 4 * linked // max(len(text), 1)
    last = "stop" if text[-1] in ".?!:;\"'»”。" else "open"
    return [f"length {len(text).bit_length()}", f"links {share}", last, f"{last} {len(text) > 60}", *(["copyright"] if "©" in text else [])]


def leaf_blocks(page: str) -> Iterator[tuple[str, frozenset[str], frozenset[str], int]]:
    """Text, features of all elements around it and of the nearest, and characters in links, of every block in page order."""
    known: dict[tuple, frozenset] = {}
    stack = [("", frozenset(), frozenset())]
    said: list[str] = []
    linked = 0
    in_link = False

    def block() -> Iterator[tuple]:
        nonlocal linked
        text = " ".join("".join(said).split())
        if text:
            yield text, stack[-1][1], stack[-1][2], linked
        said.clear()
        linked = 0

    def close(tags: tuple[str, ...], beyond: frozenset[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in beyond:
                return

    for token in TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text:
            text = html.unescape(text)
            said.append(text)
            linked += len(text) * in_link
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag in BREAKS:
            said.append(" ")
        elif tag in BLOCKS:
            yield from block()
            if token["end"]:
                close((tag,), frozenset())
                continue
            if stack[-1][0] == "p":
                stack.pop()
            if tag in CLOSES:
                close(CLOSES[tag], HOLDS)
            key = tag, token["attributes"]
            own = known[key] = known.get(key) or element_features(*key)
            around = stack[-1][1]
            stack.append((tag, around if own <= around else around | own, own))
    yield from block()


class Field:
    """Weights of a two-label linear-chain conditional random field."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        self.weights = np.zeros(len(features))
        #: Score of a label after another; a first block follows label 2.
        self.changes = np.zeros((3, 2))
        self.scores: dict[frozenset, float] = {}

    def ids(self, block: tuple) -> list[int]:
        text, around, nearest, linked = block
        named = [*(f"in {x}" for x in around), *(f"at {x}" for x in nearest), *text_features(text, linked)]
        return [self.features[x] for x in named if x in self.features]

    def _score(self, kind: str, elements: frozenset[str]) -> float:
        key = (kind, elements)
        if key not in self.scores:
            if len(self.scores) > 100_000:
                self.scores.clear()
            self.scores[key] = float(sum(self.weights[self.features[f]] for x in elements if (f := f"{kind} {x}") in self.features))
        return self.scores[key]

    def article_blocks(self, blocks: list[tuple]) -> list[bool]:
        """The best labelling of a page."""
        (aa, ab), (ba, bb), (na, nb) = self.changes.tolist()
        no = yes = 0.0
        came = []
        for k, (text, around, nearest, linked) in enumerate(blocks):
            own = self._score("in", around) + self._score("at", nearest) + self._score("", frozenset(text_features(text, linked)))
            if k:
                came.append((no + aa < yes + ba, no + ab < yes + bb))
                no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb) + own
            else:
                no, yes = na, nb + own
        label = yes > no
        labels = [label]
        for before in reversed(came):
            label = before[label]
            labels.append(label)
        return labels[::-1][: len(blocks)]


def marked_blocks(page: str) -> tuple[list[tuple], list[bool]]:
    """Blocks of a labelled page without their marks, and which had one."""
    found = list(leaf_blocks(page))
    return [(text.replace(KEPT, "") or "-", *rest) for text, *rest in found], [KEPT in b[0] for b in found]


def _log_add(scores: np.ndarray) -> np.ndarray:
    return np.logaddexp(scores[:, 0], scores[:, 1])


def fit(pages: list[str], steps: int = STEPS) -> Field:
    """The field of greatest likelihood for labelled pages, with weights drawn towards 0."""
    pages = [p for p in map(marked_blocks, pages) if p[0]]
    names: dict[str, int] = {}
    for blocks, _ in pages:
        for text, around, nearest, linked in blocks:
            for x in (*(f"in {x}" for x in sorted(around)), *(f"at {x}" for x in sorted(nearest)), *text_features(text, linked)):
                names.setdefault(x, len(names))
    field = Field(names)
    lengths = np.array([len(b) for b, _ in pages])
    wide = int(lengths.max())
    here = np.arange(wide) < lengths[:, None]
    truth = np.zeros(here.shape, int)
    truth[here] = np.concatenate([y for _, y in pages])
    ids = [field.ids(b) for blocks, _ in pages for b in blocks]
    row, feature = np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.concatenate(ids).astype(int)
    both = here[:, 1:]
    seen = np.zeros((3, 2))
    np.add.at(seen, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    np.add.at(seen, (2, truth[:, 0]), 1)
    sizes = [len(names), 6]
    values, mean, spread = np.zeros(sum(sizes)), np.zeros(sum(sizes)), np.zeros(sum(sizes))
    for step in range(1, steps + 1):
        weights, changes = values[: sizes[0]], values[sizes[0] :].reshape(3, 2)
        own = np.zeros((*here.shape, 2))
        own[here, 1] = np.bincount(row, weights[feature], len(ids))
        ahead, back = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = changes[2] + own[:, 0]
        for k in range(1, wide):
            ahead[:, k] = np.stack([_log_add(ahead[:, k - 1] + changes[:2, j]) for j in (0, 1)], 1) + own[:, k]
        for k in range(wide - 2, -1, -1):
            back[:, k] = np.where(here[:, k + 1, None], np.stack([_log_add(changes[i] + own[:, k + 1] + back[:, k + 1]) for i in (0, 1)], 1), 0)
        total = _log_add(ahead[:, 0] + back[:, 0])
        chance = np.exp(ahead + back - total[:, None, None])
        pairs = ahead[:, :-1, :, None] + changes[:2] + (own + back)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.concatenate([np.exp(pairs[both]).sum(0), chance[:, 0].sum(0)[None]])
        slope = np.concatenate([np.bincount(feature, (truth[here] - chance[here, 1])[row], len(names)), (seen - expected).ravel()]) - SHRINK * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    field.weights, field.changes = values[: sizes[0]], values[sizes[0] :].reshape(3, 2)
    return field


@functools.cache
def trained_field(pages: int = PAGES) -> Field:
    """The field for general use."""
    pick = random.Random(1)
    return fit([labelled_page(pick) for _ in range(pages)])


def main_text(page: str | None, field: Field) -> str:
    """Blocks of the article of a page, with an empty line between them."""
    blocks = list(leaf_blocks(page or ""))
    return "\n\n".join(b[0] for b, keep in zip(blocks, field.article_blocks(blocks) if blocks else [], strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    field = trained_field()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(html=[main_text(page, field) for page in batch["html"]]).rename(columns={"html": "text"})

    given = pages.select("page_id", "url", F.col("html").cast("string"))
    kinds = dict(given.dtypes)
    found = given.mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    prepare(spark)
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
