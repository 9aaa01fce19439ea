"""Byte-pair encoding by a walk over the trie of distinct words.

The encoding of a word prefix is known by its last token alone: the tokens
before it are the encoding of the shorter prefix they spell. And a token can
follow another exactly when merging the two tokens' characters gives the two
back. So each trie node needs one state, its last token, found from the states
of its ancestors; words with a common prefix share that prefix's states.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterflow.llm.frames import slices, texts

#: Unicode's white space, and the runs of other characters between it; no word spans white space.
SPACES = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
CHUNK = re.compile(f"[^{SPACES}]+")
#: Entries a task's word cache may hold before it starts afresh.
CACHED_WORDS = 1_000_000
SCHEMA = "id long, n_tokens long, token_ids binary, decoded string"


class TrieEncoder:
    """Encodes words with the merges of a tokenizer definition (its JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or spec.get("decoder"):
            raise ValueError("a plain BPE definition without a decoder is expected")
        whole = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        self.end = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text = {i: t for t, i in (self.ids | self.special).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {tuple(pair): i for i, pair in enumerate(pairs)}
        self.width = max(len(self.symbols(t)) for t in self.ids)
        self.follows: dict[tuple[str, str], bool] = {}

    def symbols(self, token: str) -> list[str]:
        """The characters a token is merged from, the word end joined to the last."""
        if self.end and token.endswith(self.end) and len(token) > len(self.end):
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def merged(self, parts: list[str]) -> list[str]:
        """``parts`` after all merges, lowest rank first, leftmost first."""
        rank = self.rank
        while len(parts) > 1:
            best, at = min((rank.get(pair, len(rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if best == len(rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, last: str, token: str) -> bool:
        """Whether ``token`` stays apart from ``last`` ('' at a word's start)."""
        known = self.follows.get((last, token))
        if known is None:
            parts = self.merged(self.symbols(last) + self.symbols(token))
            known = self.follows[last, token] = parts == ([last, token] if last else [token])
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with its token ids.

        In sorted order the words are their trie's leaves in depth-first
        order; ``states`` holds the nodes from the root to the current one, and
        only the nodes below the branching point are computed anew.
        """
        ids, end, width, can_follow, follows = self.ids, self.end, self.width, self.can_follow, self.follows
        states, before = [""], ""
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word)) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del states[shared + 1 :]
            for stop in range(shared + 1, len(word) + 1):
                tail = end if stop == len(word) else ""
                for start in range(max(0, stop - width), stop):
                    token = word[start:stop] + tail
                    if token in ids:
                        fits = follows.get((states[start], token))
                        if fits or fits is None and can_follow(states[start], token):
                            states.append(token)
                            break
                else:
                    raise ValueError(f"no token for {word[stop - 1]!r}")
            out, at = [], len(word)
            while at:
                token = states[at]
                out.append(ids[token])
                at -= len(token) - (len(end) if at == len(word) else 0)
            # The last node is the word's end; longer words go on from the one before it.
            states.pop()
            before = word
            yield word, out[::-1]

    def split(self, chunks: list[str]) -> dict[str, list[str]]:
        """The words of each chunk, all chunks normalized and split in one call."""
        line = self.normalizer.normalize_str(" ".join(chunks))
        plain = line.split(" ")
        if len(plain) != len(chunks):
            return {c: w for c in chunks for w in self.split([c]).values()} if len(chunks) > 1 else {chunks[0]: self.cut(line)}
        out, at, end = [], -1, -1
        for word, (start, _) in self.splitter.pre_tokenize_str(line):
            while start > end:
                at += 1
                end += len(plain[at]) + 1
                out.append([])
            out[at].append(word)
        out += [[] for _ in range(len(chunks) - len(out))]
        return dict(zip(chunks, out))

    def cut(self, line: str) -> list[str]:
        return [word for word, _ in self.splitter.pre_tokenize_str(line)]


class TextEncoder:
    """Encodes whole texts, keeping the ids of the chunks met so far."""

    def __init__(self, definition: str):
        self.words = TrieEncoder(definition)
        self.known: dict[str, bytes] = {}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.words.special)) + ")") if self.words.special else None

    def chunks(self, text: str) -> list[str]:
        if self.marks and self.marks.search(text):
            parts = self.marks.split(text)
            return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else CHUNK.findall(part))]
        return CHUNK.findall(text)

    def encode(self, batch: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        split = [self.chunks(text) for text in batch]
        fresh = [c for c in set().union(*split) if c not in self.known and c not in self.words.special]
        fresh = self.words.split(fresh) if fresh else {}
        found = dict(self.words.encode_words(w for ws in fresh.values() for w in ws))
        known = self.known
        for chunk, ws in fresh.items():
            known[chunk] = little_endian([i for w in ws for i in found[w]])
        for mark, i in self.words.special.items():
            known[mark] = little_endian([i])
        return [b"".join(map(known.__getitem__, cs)) for cs in split]

    def decode(self, token_ids: bytes) -> str:
        """The tokens' texts joined by spaces, as a definition without a decoder has it."""
        return " ".join(map(self.words.text.__getitem__, memoryview(token_ids).cast("I")))


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> TextEncoder:
    """One encoder a worker process, so that later tasks find its words known."""
    return TextEncoder(definition)


def little_endian(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the text decoded back from them.

    Returns ``id``, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``, one row per input row. A NULL or empty text has
    no tokens; repeated rows are encoded alike; an empty table gives none. The
    definition is read where the job starts and is sent to the tasks. Nothing is
    shuffled: a task works through its rows a few megabytes at a time.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in slices(batches, "text"):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(map(encoder.decode, ids), pa.string()),
                ],
                names=["id", "n_tokens", "token_ids", "decoded"],
            )

    rows = texts(docs, id_col, text_col)
    schema = SCHEMA.replace("id long", f"id {rows.schema['id'].dataType.simpleString()}", 1)
    return rows.mapInArrow(run, schema)
