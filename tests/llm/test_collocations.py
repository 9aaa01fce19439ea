"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from meterflow.llm import collocations


def plain(docs, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[n : n + size]) for n in range(len(words) - size + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inner = {q for p, n in found.items() for q in (p[:-1], (p[0], *p[2:])) if counts[q] == n}
    rows = []
    for phrase, a in found.items():
        if phrase in inner:
            continue
        lang, *words = phrase
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    rows.sort()
    ranks = Counter()
    out = []
    for lang, score, a, phrase, l, r in rows:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up(many):
    dice = random.Random(4)
    words = [f"{x}{n}" for n in range(6) for x in ("A", "b", "é", "\x00", "ß|")]
    fixed = ["New York City", "new york", "in spite of it", "one two three four five six"]
    text = lambda: "".join(dice.choice([*words, *fixed]) + dice.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\v"]) for _ in range(dice.randrange(120)))
    return [(dice.choice(["en", "fr", None]), text()) for _ in range(many)] + [(None, None), ("en", ""), ("de", "..."), ("de", "word " * 30_000)]


@pytest.mark.parametrize("shard, part", [(6 << 20, 2_000_000), (2_000, 3_000)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, shard, part):
    monkeypatch.setattr(collocations, "SHARD", shard)
    monkeypatch.setattr(collocations, "PART", part)
    rows = made_up(400)
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "lang string, text string, phrase int, n int").repartition(5)
    for least, top in ((5, 2000), (40, 7)):
        got = collocations.collocations(docs, least, top).collect()
        assert sorted(map(tuple, got)) == sorted(plain(rows, least, top)) != []


def test_a_phrase_found_in_every_shard_is_listed_once(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD", 500)
    listed = []
    keep = collocations.stored
    monkeypatch.setattr(collocations, "stored", lambda df, label, **how: listed.append((label, df)) or keep(df, label, **how))
    docs = spark.createDataFrame([("en", "in spite of it " * 40)] * 30, "lang string, text string").repartition(3)
    collocations.counted_phrases(docs, 100, "lang", "text")
    plan = dict(listed)["phrases"]._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan  # nothing is left to add up once phrases have become rows
    assert dict(listed)["phrases"].count() == 4 * 4


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10**12 + 1
    words = spark.createDataFrame([("en", "a", big), ("en", "b", 7 * big)], "lang string, phrase string, n long")
    found = spark.createDataFrame([("en", "a b", 2, big - 5)], "lang string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "counted_phrases", lambda *_: (words, found))
    row = collocations.collocations(words).first()
    assert row["score"] == 1000 * (big - 5) * 8 * big // (big * 7 * big)
