"""Main text of web pages, chosen by a linear-chain conditional random field.

A page is a chain of text blocks: runs of text between block-level tags. Each
block is described by its ancestors' tags and class names and by the shape of
its text. The field weighs these together with the labels of neighbouring
blocks, and Viterbi decoding gives the likeliest labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, inf, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carebeam.llm.labelled_pages import labelled_pages
from carebeam.sources.tables import read_table

TRAINING_PAGES = 500

# Elements that flow inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template svg iframe object textarea select button".split())
# Elements that end an open one of their own kind, which pages often leave unclosed.
SELF_CLOSING = {"p": "p", "li": "li", "td": "td", "th": "td", "tr": "tr", "dt": "dt", "dd": "dt", "option": "option"}

_NAMES = re.compile(r"[a-z]+")


class BlockParser(HTMLParser):
    """Collects a page's text blocks as (text, ancestor features, share of link text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, frozenset[str], float]] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.open_names: Counter[str] = Counter()
        self.around: frozenset[str] = frozenset()
        self.text: list[str] = []
        self.linked = self.links = self.hidden = 0

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((text, self.around, min(1.0, self.linked / len(text))))
            self.text.clear()
            self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE and tag not in ("ins",):
            self.links += tag == "a"
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open and SELF_CLOSING.get(self.open[-1][0]) == SELF_CLOSING.get(tag, tag):
            self.close_top()
        found = {f"in:{tag}"}
        for name, value in attrs:
            if value and name in ("class", "id", "role"):
                found.update(f"name:{n}" for n in _NAMES.findall(value.lower()))
        self.open.append((tag, self.around))
        self.open_names[tag] += 1
        if not found <= self.around:
            self.around = self.around | found
        self.hidden += tag in UNSEEN

    def close_top(self) -> None:
        tag, self.around = self.open.pop()
        self.open_names[tag] -= 1
        self.hidden -= tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and tag not in ("ins",):
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        if self.open_names[tag]:
            while self.open[-1][0] != tag:
                self.close_top()
            self.close_top()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str) -> list[tuple[str, frozenset[str], float]]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def text_features(text: str, linked: float) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (
        f"words:{min(6, words.bit_length())}",
        f"linked:{round(3 * linked)}",
        "stops" if text[-1] in ".!?:\"”»" else "runs on",
        "sign" if text[0] in "©®" or "©" in text[:40] else "no sign",
        "bias",
    )


class ChainField:
    """A conditional random field over two labels: main text (1) and other (0).

    ``weights`` hold each feature's pull towards main text and ``follow`` the
    scores of neighbouring labels.
    """

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.follow = [[0.0, 0.0], [0.0, 0.0]]

    def pulls(self, blocks: list[tuple[str, frozenset[str], float]]) -> list[float]:
        get, around = self.weights.get, {}
        pulls = []
        for text, ancestors, linked in blocks:
            if ancestors not in around:
                around[ancestors] = sum(get(f, 0.0) for f in ancestors)
            pulls.append(around[ancestors] + sum(get(f, 0.0) for f in text_features(text, linked)))
        return pulls

    def decode(self, pulls: list[float]) -> list[int]:
        """The labelling with the highest total score (Viterbi)."""
        (stay, to_main), (to_other, keep) = self.follow
        other, main, back = 0.0, -inf, []
        for i, pull in enumerate(pulls):
            if i == 0:
                other, main = 0.0, pull
                continue
            back.append((main + to_other > other + stay, main + keep > other + to_main))
            other, main = max(other + stay, main + to_other), max(other + to_main, main + keep) + pull
        labels = [int(main > other)] if pulls else []
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def marginals(self, pulls: list[float]) -> tuple[list[float], list[list[float]]]:
        """Probability of main text per block, and expected counts of label pairs."""
        n, f = len(pulls), self.follow
        ahead, behind = [(0.0, pulls[0])], [(0.0, 0.0)]
        for pull in pulls[1:]:
            a, b = ahead[-1]
            ahead.append((_either(a + f[0][0], b + f[1][0]), _either(a + f[0][1], b + f[1][1]) + pull))
        for pull in reversed(pulls[1:]):
            a, b = behind[-1]
            behind.append((_either(f[0][0] + a, f[0][1] + pull + b), _either(f[1][0] + a, f[1][1] + pull + b)))
        behind.reverse()
        total = _either(*ahead[-1])
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):
            for x in (0, 1):
                for y in (0, 1):
                    pairs[x][y] += exp(ahead[i - 1][x] + f[x][y] + y * pulls[i] + behind[i][y] - total)
        return [exp(a[1] + b[1] - total) for a, b in zip(ahead, behind)], pairs

    def fit(self, pages: list[tuple[str, list[int]]], passes: int = 8, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Climb the log-likelihood page by page with steps scaled per weight."""
        examples = [(page_blocks(html), labels) for html, labels in pages]
        moved: dict[object, float] = defaultdict(lambda: 1e-3)

        def step(key: object, slope: float) -> float:
            moved[key] += slope * slope
            return rate * slope / moved[key] ** 0.5

        for _ in range(passes):
            for blocks, labels in examples:
                chances, pairs = self.marginals(self.pulls(blocks))
                slopes: dict[str, float] = defaultdict(float)
                for (text, around, linked), chance, label in zip(blocks, chances, labels):
                    for feature in (*sorted(around), *text_features(text, linked)):
                        slopes[feature] += label - chance
                for feature, slope in slopes.items():
                    self.weights[feature] += step(feature, slope - decay * self.weights[feature])
                for a, b in zip(labels, labels[1:]):
                    pairs[a][b] -= 1
                for x in (0, 1):
                    for y in (0, 1):
                        self.follow[x][y] -= step((x, y), pairs[x][y])


def _either(a: float, b: float) -> float:
    """Log of the summed exponentials of two scores."""
    high, low = (a, b) if a > b else (b, a)
    return high + log1p(exp(low - high))


def train_extractor(pages: list[tuple[str, list[int]]] | None = None) -> ChainField:
    """A field fitted on labelled pages, by default on invented ones."""
    field = ChainField()
    field.fit(labelled_pages(TRAINING_PAGES) if pages is None else pages)
    field.weights = dict(field.weights)
    return field


def main_text(html: str | None, field: ChainField) -> str:
    """The main text of a page, one line per block; empty for a null page."""
    blocks = page_blocks(html) if html else []
    return "\n".join(text for (text, _, _), label in zip(blocks, field.decode(field.pulls(blocks))) if label)


def extract_main_text(pages: DataFrame, field: ChainField) -> DataFrame:
    """``pages`` with the main text of ``html`` in a column ``text``.

    A column of that name is replaced; all others pass unchanged, ``html``
    excepted, which is left out. Null and empty pages give an empty text.
    """
    kept = pages.drop("text", "html").columns
    shared = pages.sparkSession.sparkContext.broadcast(field)
    rows = pages.select(*kept, pages["html"].cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py(), shared.value) for html in batch.column(len(kept))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page, without menus, adverts and comments."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_extractor()).selectExpr("*", "cast(char_length(text) AS long) AS n_chars")
