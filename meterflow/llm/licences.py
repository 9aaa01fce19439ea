"""Licence notices and declared licence expressions in whole texts.

One Aho-Corasick automaton finds all notice phrases, and the tag that declares
an expression, in one pass over a text's words. Expressions such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Zlib`` are evaluated
with two stacks, operators and values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.frames import slices, texts

#: Notice phrases, as lower-case words, and the licence each one names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
#: How freely a licence lets a text be reused, from 0 (not) to 1 (with notice at most).
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "apache-2": 1.0, "unlicense": 1.0, "cc-by": 1.0, "isc": 1.0, "zlib": 1.0, "cc0": 1.0,
    "mpl-2": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl-2": 0.4, "gpl-3": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
#: The freedom assumed of a declared licence that is not in the table.
UNKNOWN_FREEDOM = 0.2
#: What an exception (``WITH``) adds to the freedom of the licence before it.
EXCEPTION_BONUS = 0.2
TAG = "spdx license identifier"
DECLARED = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
PART = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
BINDING = {"or": 1, "and": 2, "with": 3}

#: Upper case to lower case, and every ASCII character that is no letter or digit to a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

SCHEMA = (
    "n_words long, notices array<struct<phrase:string,label:string,word:long>>, "
    "expressions array<string>, declared array<string>, score double"
)


def licence_label(identifier: str) -> str:
    """A declared identifier as the labels spell it: ``GPL-3.0-or-later`` is ``gpl-3``."""
    name = re.sub(r"-(only|or-later)$|\+$", "", identifier.lower())
    name = re.sub(r"^(bsd|lgpl|agpl|cc0)-.*", r"\1", name)
    name = re.sub(r"^(cc-[a-z-]+?)-[0-9.]+$", r"\1", name)
    return re.sub(r"\.0$", "", name)


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """The freedom an expression grants and its licences; None if it cannot be parsed.

    ``OR`` lets the reader choose the freer side, ``AND`` binds to both.
    ``WITH`` binds closest, then ``AND``, then ``OR``. Text after a complete
    expression, such as the end of a comment, is left out.
    """
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        (b, right), (a, left) = values.pop(), values.pop()
        if operator == "with":
            values.append((min(1.0, a + EXCEPTION_BONUS), left))
        else:
            values.append(((max if operator == "or" else min)(a, b), left | right))

    operand_next = True
    for part in PART.findall(expression):
        word = part.lower()
        if operand_next:
            if part == "(":
                waiting.append(part)
            elif part == ")" or word in BINDING:
                return None
            else:
                label = licence_label(part)
                values.append((FREEDOM.get(label, UNKNOWN_FREEDOM), {label}))
                operand_next = False
        elif part == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def automaton(phrases: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, phrases: ahocorasick.Automaton) -> tuple:
    """One row's values, in the order of SCHEMA."""
    words = text.encode().translate(FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    notices, tagged = [], False
    for end, phrase in phrases.iter(line):
        if phrase == TAG:
            tagged = True
        else:
            start = end - len(phrase) - 1
            notices.append({"phrase": phrase, "label": NOTICES[phrase], "word": line.count(" ", 0, start)})
    expressions, declared, grants = [], set(), []
    for expression in DECLARED.findall(text) if tagged else ():
        if result := evaluate(expression):
            expressions.append(expression.strip())
            grants.append(result[0])
            declared |= result[1]
    grants += [FREEDOM[n["label"]] for n in notices]
    return len(words), notices, expressions, sorted(declared), min(grants, default=0.0)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices, declared licences and a reuse score for every text.

    Returns, one row per input row: ``id``; ``n_words``; ``notices`` (phrase,
    label and first word, counted from 0, of every place); ``expressions`` and
    the ``declared`` licences in them; ``score``, the freedom that the strictest
    notice or expression leaves (0 if there is none). A NULL or empty text has
    no words and score 0; repeated rows are scanned alike; an empty table gives
    none. Nothing is shuffled.
    """
    rows = texts(docs, id_col, text_col)
    names = ["n_words", "notices", "expressions", "declared", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton([*NOTICES, TAG])
        notice = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
        kinds = [pa.int64(), notice, pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
        for batch in slices(batches, "text"):
            columns = zip(*(scan_text(x.as_py(), phrases) for x in batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))], names=["id", *names]
            )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")
