"""Abusive texts, told by a learned lexicon whose terms are also found misspelled.

The lexicon is a trie of whole words and of stems. A Levenshtein automaton accepts
what is a few slips of the pen away from a term. Those of all terms are intersected with the
trie at once and made deterministic, so one table lookup a letter tells of a word
whether it comes near any term. Most words are dropped after a few letters.

What stands around a term decides how much it weighs: in a quotation, or next to
words such as "said" or "insult", it is reported, not used.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.decontaminate import words_of
from meterflow.llm.frames import broadcast_if_small, slices, stored, texts
from meterflow.llm.near_copies import shingles

#: Labelled texts that the lexicon and the weights are learned from, at most.
SAMPLED = 4000
#: Letters of a stem, and terms in the lexicon, at most.
SHORTEST, LONGEST, TERMS = 3, 14, 150
#: Letters from which a term may have one and two slips.
ONE_SLIP, TWO_SLIPS = 5, 10
#: The weights of a term that is worth looking at, and of one that is so sure that it may be misspelled.
TELLING, SURE = 2.5, 4.5
#: Marks the end of a word in the trie.
END = " "
#: Characters on either side of a term that tell how it is used.
WINDOW = 60

QUOTES = re.compile("[\"“”„«»]")
#: Words of reported speech.
REPORTED = set("said says saying called calls wrote quoted quote quotes word words term phrase insult insults slur reported dit dijo sagte wort mot palabra insulte insulto".split())
#: Words that address someone.
ADDRESSED = set("you your youre you're u du dich dein tu te vous ton eres usted".split())

#: What the weights are before any text has been seen: of a constant, the terms used, those of them misspelled, the terms
#: reported, and those used at someone. A misspelled term counts a little less than it would otherwise.
PRIOR = np.array([-3.0, 1.5, -0.3, 0.1, 0.5])


@dataclass
class Term:
    """A word, or a stem that words begin with, and how much more common it is in abusive texts (log)."""

    text: str
    whole: bool
    weight: float

    def slips(self) -> int:
        if self.weight < SURE:
            return 0
        if not self.whole:
            return int(len(self.text) >= TWO_SLIPS)
        return (len(self.text) >= ONE_SLIP) + (len(self.text) >= TWO_SLIPS)


class Lexicon:
    """Terms as a table of states by letters."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        slips = [0]
        for n, term in enumerate(terms):
            node = 0
            slips[0] = max(slips[0], term.slips())
            for letter in term.text:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    slips.append(0)
                node = children[node][letter]
                slips[node] = max(slips[node], term.slips())
            ends[node] = n
        letters = sorted({x for t in terms for x in t.text})
        self.letter = np.zeros(max([ord(x) for x in letters], default=0) + 2, np.uint8)  # 0: in no term
        for n, x in enumerate(letters):
            self.letter[ord(x)] = n + 1

        def closed(found: dict[int, int]) -> tuple:
            """With the nodes that skipping letters of a term leads to."""
            waiting = list(found)
            while waiting:
                node = waiting.pop()
                for child in children[node].values():
                    made = found[node] + 1
                    if made <= slips[child] and made < found.get(child, 99):
                        found[child] = made
                        waiting.append(child)
            return tuple(sorted(found.items()))

        def step(state: tuple, letter: str | None) -> tuple:
            found: dict[int, int] = {}

            def reach(node: int, made: int) -> None:
                if made <= slips[node] and made < found.get(node, 99):
                    found[node] = made

            for node, made in state:
                if not node:  # slips in the first letter are rare, and would let ordinary words in
                    if letter in children[0]:
                        reach(children[0][letter], made)
                    continue
                reach(node, made + 1)
                for x, child in children[node].items():
                    reach(child, made + (x != letter))
            return closed(found)

        known = {(): 0, ((0, 0),): 1}  # state 0 leads nowhere, words begin in 1
        states, rows = list(known), []
        for state in states:
            row = []
            for letter in (None, *letters):
                to = step(state, letter)
                if to not in known:
                    known[to] = len(known)
                    states.append(to)
                row.append(known[to])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.stem, self.word, self.slipped = (np.full(len(states), -1, np.int32) for _ in range(3))
        for n, state in enumerate(states):
            hits = sorted((made, ends[node]) for node, made in state if node in ends and made <= terms[ends[node]].slips())
            for out, whole in ((self.stem, False), (self.word, True)):
                own = [(made, at) for made, at in hits if terms[at].whole == whole]
                if own:
                    out[n] = own[0][1]
                    self.slipped[n] = own[0][0]

    def find(self, text: str) -> tuple[np.ndarray, ...]:
        """First and last place, term and slips of every word of a text, in lower case, that comes near a term."""
        data = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = (data > 0x7F) | ((data >= 0x30) & (data <= 0x39)) | ((data >= 0x61) & (data <= 0x7A))
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[::2], edges[1::2]
        letters = self.letter[np.minimum(data, len(self.letter) - 1)]
        term, slips = np.full(len(start), -1, np.int32), np.zeros(len(start), np.int32)
        live, state, at = np.arange(len(start)), np.ones(len(start), np.int32), start.copy()
        while len(live):
            state = self.table[state, letters[at]]
            at = at + 1
            last = at == end[live]
            hit = np.where(last & (self.word[state] >= 0), self.word[state], self.stem[state])
            hits = hit >= 0
            term[live[hits]], slips[live[hits]] = hit[hits], self.slipped[state[hits]]
            stay = ~last & ~hits & (state > 0)
            live, state, at = live[stay], state[stay], at[stay]
        found = np.flatnonzero(term >= 0)
        return start[found], end[found], term[found], slips[found]


def used_how(text: str, start: int, end: int) -> tuple[bool, bool]:
    """Whether a term is reported, and whether it is said to someone."""
    ahead, behind = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    quoted = len(QUOTES.findall(ahead)) % 2 == 1 and QUOTES.search(behind) is not None
    near = {w.strip(".,;:!?()") for w in (*ahead.split()[-6:], *behind.split()[:6])}
    return quoted or not near.isdisjoint(REPORTED), not near.isdisjoint(ADDRESSED)


def hits_of(found: list[str], lexicon: Lexicon) -> list[list[dict]]:
    """The terms in each text: the word, its term, its slips and its use."""
    lowered = [t.lower() for t in found]
    joined = "\n".join(lowered)
    bounds = np.cumsum([len(t) + 1 for t in lowered])
    out: list[list[dict]] = [[] for _ in found]
    for start, end, term, slips in zip(*(x.tolist() for x in lexicon.find(joined))):
        n = int(np.searchsorted(bounds, start, "right"))
        first = int(bounds[n]) - len(lowered[n]) - 1
        reported, addressed = used_how(lowered[n], start - first, end - first)
        entry = lexicon.terms[term]
        out[n].append({"word": joined[start:end], "term": entry.text, "slips": slips, "reported": reported, "addressed": addressed, "weight": entry.weight})
    return out


def features(hits: list[dict]) -> list[float]:
    """A constant, and the weight of the distinct words used, misspelled, reported and used at someone."""
    best: dict[tuple[int, str], float] = {}
    for h in hits:
        kinds = (3,) if h["reported"] else (1, *(2,) * (h["slips"] > 0), *(4,) * h["addressed"])
        best |= {(kind, h["word"]): h["weight"] for kind in kinds}
    sums = [1.0, 0.0, 0.0, 0.0, 0.0]
    for (kind, _), weight in best.items():
        sums[kind] += weight
    return [1.0, *np.minimum(sums[1:], 20.0)]


def probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def fitted(rows: np.ndarray, abusive: np.ndarray) -> np.ndarray:
    """Weights by logistic regression, which stay near PRIOR where texts say little."""

    def misfit(weights: np.ndarray) -> float:
        signed = np.where(abusive > 0, -1, 1) * (rows @ weights)
        return float(np.logaddexp(0, signed).sum() + ((weights - PRIOR) ** 2).sum() / 2)

    weights = PRIOR
    for _ in range(50):
        p = probability(rows, weights)
        slope = rows.T @ (abusive - p) - (weights - PRIOR)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(len(PRIOR)), slope)
        while misfit(weights + step) > misfit(weights) and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() <= 1e-6:
            break
    return weights


def stems(text: Column) -> Column:
    """The beginnings of each distinct word of a text, and the words themselves with an END."""
    cut = lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST)))), lambda k: F.substring(w, F.lit(1), k))
    each = F.transform(F.array_distinct(words_of(F.lower(text))), lambda w: F.when(F.length(w) >= SHORTEST, F.concat(cut(w), F.array(F.concat(w, F.lit(END))))).otherwise(F.array().cast("array<string>")))
    return F.flatten(each)


def chosen(found: dict[str, tuple[int, int]], abusive: int, clean: int) -> list[Term]:
    """The terms that set abusive texts apart, from how many words begin with each stem in abusive and in clean texts.

    A stem is drawn out as long as that loses hardly any abusive text, so that it
    is as telling as it can be.
    """
    longer = defaultdict(list)
    for stem in found:
        longer[stem[:-1]].append(stem)
    strength = lambda s: float(np.log((found[s][0] + 0.5) / (abusive + 1)) - np.log((found[s][1] + 0.5) / (clean + 1)))
    terms: dict[str, Term] = {}
    for stem in sorted(found, key=len):
        if strength(stem) < TELLING or any(stem[:k] in terms for k in range(SHORTEST, len(stem))):
            continue
        drawn = stem
        while nxt := [s for s in longer[drawn] if found[s][0] >= 0.9 * found[stem][0]]:
            drawn = max(nxt, key=lambda s: found[s][0])
        terms[stem] = Term(drawn.rstrip(END), drawn.endswith(END), min(strength(drawn), 8.0))
    best = sorted(terms.values(), key=lambda t: (-found[t.text + END * t.whole][0] * t.weight, t.text))
    return best[:TERMS]


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray


def learn(docs: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model from labelled texts (``label_col`` is 1 or 0; rows without a label are left out).

    It looks at SAMPLED of them at most, chosen by a hash of the id. Of near copies,
    which would make all their words look telling, it mostly takes one.
    """
    label = docs[label_col].cast("int").alias("label")
    rows = docs.where(docs[label_col].isNotNull()).select(F.xxhash64(docs[id_col].cast("string")).alias("n"), label, F.coalesce(docs[text_col], F.lit("")).alias("text"))
    # The hashes alone tell which texts to look at; no other text is fetched, joined or sorted.
    last = rows.select("n").orderBy("n").limit(SAMPLED).agg(F.max("n")).first()[0]
    rows = rows.where(F.col("n") <= F.lit(last))
    sample = stored(rows.orderBy("n", "text").limit(SAMPLED).withColumn("least", F.array_min(shingles(F.col("text"), 5))), "labelled")
    sample = stored(sample.groupBy("least", "label").agg(F.min_by("text", "n").alias("text")), "unlike")
    sizes = dict(sample.groupBy("label").count().collect())
    abusive, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = sample.select("label", F.explode(stems(F.col("text"))).alias("stem")).groupBy("stem").agg(F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"))
    telling = counted.where((F.col("bad") >= max(4, abusive // 25)) & (F.col("bad") * (clean + 1) >= 4 * F.col("good") * (abusive + 1)))
    lexicon = Lexicon(chosen({s: (b, g) for s, b, g in telling.collect()}, abusive, clean))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [features(h) for h in hits_of(batch.column("text").to_pylist(), lexicon)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], names=["label", "features"])

    seen = sample.select("label", "text").mapInArrow(measured, "label int, features array<double>").collect()
    if not seen:
        return Model(lexicon, PRIOR)
    return Model(lexicon, fitted(np.array([r["features"] for r in seen]), np.array([r["label"] for r in seen], float)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each text is abusive, and the terms that say so.

    Returns, one row per input row: ``id``; ``score`` (0 to 1); ``hits``, with the ``word``,
    its ``term``, the number of ``slips`` between them, and whether it is ``reported`` or
    ``addressed`` to someone. A NULL or empty text has no hits and a low score, repeated rows
    score alike, and an empty table gives none. Nothing is shuffled.
    """
    rows = texts(docs, id_col, text_col)
    hit = pa.list_(pa.struct([("word", pa.string()), ("term", pa.string()), ("slips", pa.int32()), ("reported", pa.bool_()), ("addressed", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hits = hits_of(batch.column("text").to_pylist(), model.lexicon)
            found = probability(np.array([features(h) for h in hits]), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found), pa.array(hits, hit)], names=["id", "score", "hits"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double, hits array<struct<word:string,term:string,slips:int,reported:boolean,addressed:boolean>>")
