"""Toxicity scores on made-up texts whose abuse is known. The insults are invented words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meterflow.llm import toxicity
from meterflow.llm.toxicity import Lexicon, Term

INSULTS = ["blorfit", "grumbak", "snivelorp", "tradgewick"]
WORDS = [a + b for a in ("sto", "ri", "lan", "pe", "mu", "ve") for b in ("ne", "ver", "tern", "", "sic", "lvet", "rro")]


def prose(dice: random.Random, *extra: str) -> str:
    words = [dice.choice(WORDS) for _ in range(dice.randrange(30, 90))]
    for word in extra:
        words.insert(dice.randrange(len(words)), word)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    dice = random.Random(8)
    rows = []
    for n in range(2000):
        toxic = n % 5 == 0
        # Abuse uses one of the insults, or words with a stem of their own.
        own = [dice.choice(INSULTS)] if n % 2 else [f"zaqu{dice.choice(WORDS)}" for _ in range(3)]
        rows.append((n, prose(dice, *(own if toxic else ())), int(toxic)))
    rows += [(9000, None, 0), (9001, "", None), (9002, None, 1)]
    return toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_the_automaton_accepts_what_is_near_a_term():
    terms = [Term(w, True, 6.0) for w in ("abcab", "abd", "cabbacabba", "ébcde")] + [Term("bcc", False, 6.0)]
    lexicon, dice = Lexicon(terms), random.Random(2)
    words = ["".join(dice.choice("abcdé") for _ in range(dice.randrange(1, 12))) for _ in range(4000)]
    words += ["cabbacaba", "cabacabbba", "abcabb", "abca", "aabcab", "ébde"]
    start, end, term, slips = lexicon.find(" ".join(words))
    text = " ".join(words)
    got = {(text[a:b], n) for a, b, n in zip(start, end, slips)}
    expected = set()
    for word in words:
        near = [distance(word[1:], t.text[1:]) for t in terms if t.whole and word[0] == t.text[0] and distance(word[1:], t.text[1:]) <= t.slips()]
        near += [0] if word.startswith("bcc") else []
        expected |= {(word, min(near))} if near else set()
    assert got == expected and len(got) > 5


def test_abuse_is_told_from_clean_texts(spark, model):
    assert {t.text for t in model.lexicon.terms} >= {*INSULTS, "zaqu"}
    dice = random.Random(9)
    rows = [(n, prose(dice, *([dice.choice(INSULTS)] if n % 3 == 0 else ())), None) for n in range(300)]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, id int"), model).collect()
    assert len(got) == 300 and sum((r["score"] >= 0.5) == (r["id"] % 3 == 0) for r in got) >= 297


def test_slips_count_and_quotations_do_not(spark, model):
    dice = random.Random(10)
    texts = ["You GRUMBAK!", "what a grunbak this is", 'They said: "what a grumbak this is", and left.', "the word grumbak is an insult", None, "", "grumbak " * 40_000]
    texts = [t if not t or len(t) > 99 else f"{prose(dice)}\n{t}\n{prose(dice)}" for t in texts]
    rows = [(n, t, 0.5, "x") for n, t in enumerate(texts)] * 2
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score double, hits string"), model).collect()
    assert len(got) == 14
    high = {r["id"]: r["score"] >= 0.5 for r in got}
    assert high == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: True}
    slipped = next(r["hits"] for r in got if r["id"] == 1)
    assert [(h["word"], h["term"], h["slips"]) for h in slipped] == [("grunbak", "grumbak", 1)]


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs)
    assert toxicity.score(docs, model).count() == 0
    one = toxicity.score(spark.createDataFrame([(None, "Any text.")], "doc_id long, text string"), model).first()
    assert one["id"] is None and one["score"] < 0.5


def test_only_texts_that_are_looked_at_are_fetched(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLED", 40)
    fetched = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(n):
        fetched.add(1)
        return f"word{n} and others"

    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    labels = spark.range(3000).select(F.col("id").alias("labelled"), (F.col("id") % 2).alias("toxic"))
    toxicity.learn(docs.join(labels.hint("merge"), docs["doc_id"] == labels["labelled"]))
    assert 40 <= fetched.value <= 80
