"""The main text of web pages, found by a linear-chain conditional random field.

A page is a chain of leaf blocks (headings, paragraphs, list items and other
runs of text between block tags). Tags, classes and ids around a block and the
look of its text say how likely it is main text; weights between neighbours let
a block follow the ones around it. Viterbi decoding picks the best labelling.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.frames import slices, texts

#: Tags that do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without an end tag.
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements whose content is never shown as text of the page.
HIDDEN = "script|style|template|noscript|title|textarea|select|svg|iframe"
#: What ends a tag's name; a hyphen goes on with it, as in custom elements.
NAME_END = r"(?=[\s/>]|\Z)"
#: A drawing closed in its own tag has no end tag.
EMPTY_SVG = rf"""<svg{NAME_END}(?:"[^"]*"|'[^']*'|[^>"'])*+(?<=/)>"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|{EMPTY_SVG}|<({HIDDEN}){NAME_END}.*?(?:</\1{NAME_END}[^>]*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[/!?a-zA-Z][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: An element with this attribute holds main text; only labelled pages have it.
LABEL = "data-main-text"


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


def features(path: list[tuple[str, str]], text: str, linked: int) -> list[str]:
    """What the random field sees of a block."""
    out = {f"in {tag}" for tag, _ in path}
    for _, attributes in path:
        for found in NAMES.finditer(attributes):
            out.update(f"named {word}" for word in re.split(r"[^a-z]+", (found[1] or found[2] or found[3] or "").lower()) if word)
    words = text.count(" ") + 1
    out.add(f"tag {path[-1][0] if path else ''}")
    out.add(f"length {min(words.bit_length(), 6)}")
    out.add(f"links {0 if not linked else 1 if 2 * linked < len(text) else 2}")
    out.add(f"stop {text[-1] in '.!?:;'}")
    return sorted(out)


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order, with character references decoded.

    Broken markup is read as a browser would: an unclosed element ends with the one
    around it, a stray end tag does nothing, and a paragraph ends where a block begins.
    """
    out: list[Block] = []
    path: list[tuple[str, str]] = []
    pieces: list[str] = []
    at = linked = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            out.append(Block(text, features(path, text, linked), any(LABEL in a for _, a in path)))
        pieces.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at : token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in INLINE:
            in_link = not token[2] if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
        elif tag and tag != "body" and tag != "html":
            close()
            if token[2]:
                depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
                if depth is not None:
                    del path[depth:]
            elif tag not in VOID:
                if path and path[-1][0] == "p" or tag in ("li", "dt", "dd", "tr", "td") and path and path[-1][0] == tag:
                    path.pop()
                path.append((tag, token[4]))
    pieces.append(page[at:])
    close()
    return out


@dataclass
class Field:
    """Weights of the features for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, page: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in block) for block in page]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The most likely labels (Viterbi)."""
        best, back, steps = (0.0, 0.0), [], self.steps
        for n, score in enumerate(self.scores(page)):
            ways = [[best[a] + (steps[a][b] if n else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(w[1] > w[0]) for w in ways])
            best = max(ways[0]), max(ways[1]) + score
        labels = [int(best[1] > best[0])] if back else []
        for choice in back[:0:-1]:
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def expected(self, page: list[list[str]]) -> tuple[list[float], list[list[float]]]:
        """Probability of main text per block, and expected counts of label pairs (forward-backward)."""
        own = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in self.scores(page)]
        step = [[math.exp(x) for x in row] for row in self.steps]
        ahead = [own[0]]
        for e in own[1:]:
            a = ahead[-1]
            now = [(a[0] * step[0][b] + a[1] * step[1][b]) * e[b] for b in (0, 1)]
            ahead.append((now[0] / sum(now), now[1] / sum(now)))
        behind, pairs, chance = (1.0, 1.0), [[0.0, 0.0], [0.0, 0.0]], []
        for n in range(len(own) - 1, -1, -1):
            a = ahead[n]
            chance.append(a[1] * behind[1] / (a[0] * behind[0] + a[1] * behind[1]))
            if n:
                a, e = ahead[n - 1], own[n]
                joint = [[a[x] * step[x][y] * e[y] * behind[y] for y in (0, 1)] for x in (0, 1)]
                total = sum(map(sum, joint))
                for x in (0, 1):
                    for y in (0, 1):
                        pairs[x][y] += joint[x][y] / total
                before = [step[x][0] * e[0] * behind[0] + step[x][1] * e[1] * behind[1] for x in (0, 1)]
                behind = before[0] / sum(before), before[1] / sum(before)
        return chance[::-1], pairs


def train(pages: list[str], rounds: int = 12, rate: float = 0.5, decay: float = 1e-4, seed: int = 1) -> Field:
    """A field fitted to labelled pages by stochastic gradient steps on their likelihood.

    In a labelled page, the elements that hold main text have the attribute LABEL.
    """
    known = [[(b.features, int(b.main)) for b in blocks(page)] for page in pages]
    known, model, order = [p for p in known if p], Field(), random.Random(seed)
    grown: dict = defaultdict(lambda: 1e-6)

    def move(value: float, slope: float, key) -> float:
        slope -= decay * value
        grown[key] += slope * slope
        return value + rate * slope / math.sqrt(grown[key])

    for _ in range(rounds):
        order.shuffle(known)
        for page in known:
            chance, pairs = model.expected([f for f, _ in page])
            slopes: dict[str, float] = defaultdict(float)
            for (names, label), p in zip(page, chance):
                for name in names:
                    slopes[name] += label - p
            for name, slope in slopes.items():
                model.weights[name] = move(model.weights.get(name, 0.0), slope, name)
            for (_, a), (_, b) in zip(page, page[1:]):
                pairs[a][b] -= 1
            for a in (0, 1):
                for b in (0, 1):
                    model.steps[a][b] = move(model.steps[a][b], -pairs[a][b], (a, b))
    return model


def main_text(page: str, model: Field) -> str:
    """The main blocks of a page, joined by an empty line."""
    found = blocks(page)
    return "\n\n".join(b.text for b, main in zip(found, model.decode([b.features for b in found])) if main)


def extract(pages: DataFrame, model: Field, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id`` and main ``text`` of every page, one row per input row.

    A page without main text, NULL and empty ones included, has an empty text; repeated
    rows give the same text; an empty table gives none. Nothing is shuffled.
    """
    rows = texts(pages, id_col, html_col)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [main_text(x.as_py(), shared.value) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string())], names=["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")
