"""Phrases whose words occur together more often than chance would have it.

The corpus is cut into shards of one language. Each lists its suffixes: the next words from
every place, in order, with copies counted. Words too rare for any frequent phrase end a suffix.
The suffixes of all shards are dealt out by their first three words, so that one task has every
place of a phrase and sees it as one run of the sorted index. Pairs are counted apart and dealt
out by both words, as a common pair may begin a large share of all suffixes.

What is shuffled grows with the text, however many phrases are frequent, and each frequent phrase is
listed once. Every task holds the frequent words; all else it holds is limited by SHARD and PART.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.frames import slices, stored

#: The most words of a phrase.
LONGEST = 5
#: Bytes of text in a shard.
SHARD = 6 << 20
#: Words of text in a part of the index.
PART = 2_000_000

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
#: 0 within words, 1 between words, 2 between pieces.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2


def word_ids(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of texts, and all words in order by their place in that list, from 1; a 0 parts pieces."""
    data = FOLD[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    kind = KIND[data]
    edges = np.flatnonzero(np.diff((kind == 0).astype(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    ids = words.indices.to_numpy().astype(np.int32) + 1
    return words.dictionary, np.insert(ids, np.flatnonzero(np.diff(piece)) + 1, 0)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, their counts and the word sequence of every few megabytes of one language."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def shard(lang: str) -> pa.RecordBatch:
        words, ids = word_ids(held.pop(lang))
        sizes.pop(lang)
        counts = np.bincount(ids, minlength=len(words) + 1)[1:]
        found = [[lang], [words], [counts], [ids.tobytes()]]
        kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(found, kinds)], names=["lang", "words", "counts", "ids"])

    for batch in slices(batches, "text"):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= SHARD:
                yield shard(lang)
            elif sum(sizes.values()) >= 4 * SHARD:
                yield shard(max(sizes, key=sizes.get))
    for lang in list(held):
        yield shard(lang)


def vocabulary(frequent: DataFrame) -> dict[str, tuple[pa.Array, int]]:
    """The frequent words of each language, the most frequent first, and how many words of text they make up."""
    table = frequent.select("lang", "phrase", "n").toArrow().sort_by([("n", "descending")])
    out = {}
    for lang in table["lang"].unique().to_pylist():
        own = table.filter(pc.equal(table["lang"], lang))
        out[lang] = (own["phrase"].combine_chunks(), pc.sum(own["n"]).as_py())
    return out


def joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One sortable number for each two."""
    return high.astype(np.int64) << 32 | low


def dealt(columns: list[np.ndarray], parts: int) -> Iterator[tuple[int, bytes]]:
    """Rows of numbers by the part that their first words belong to; the last column is a count.

    Bytes of equal weight stand together, as most high ones are 0 and take no room once compressed.
    """
    mix = np.zeros(len(columns[0]), np.uint64)
    for column in columns[: min(3, len(columns) - 1)]:
        mix = (mix ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mix ^= mix >> np.uint64(32)
    part = (mix % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    rows = np.stack([c[order] for c in columns]).astype("<i4")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        if start < end:
            yield k, np.ascontiguousarray(rows[:, start:end]).view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes()


def undealt(data: bytes, columns: int) -> np.ndarray:
    """The rows that ``dealt`` packed, a column each."""
    planes = np.frombuffer(data, np.uint8).reshape(columns, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i4")[:, :, 0]


def suffixes(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """The distinct pairs and the distinct longer suffixes of each shard in order, with their counts, by part."""
    for batch in batches:
        for lang, words, ids in zip(*(batch.column(c) for c in ("lang", "words", "ids"))):
            if lang.as_py() not in known.value:
                continue
            frequent, total = known.value[lang.as_py()]
            number = pc.fill_null(pc.index_in(words.values, value_set=frequent), -1).to_numpy(zero_copy_only=False) + 1
            text = np.concatenate([[0], number])[np.frombuffer(ids.as_buffer(), np.int32)]
            text = np.concatenate([text, np.zeros(LONGEST, text.dtype)])
            last = len(text) - LONGEST
            pairs, pair = np.unique(joined(text[:-1], text[1:]), return_inverse=True)
            whole = (pairs >> 32 > 0) & (pairs & 0xFFFFFFFF > 0)
            found = [(2, [pairs[whole] >> 32, pairs[whole] & 0xFFFFFFFF, np.bincount(pair)[whole]])]

            at = np.flatnonzero((text[:last] > 0) & (text[1 : last + 1] > 0) & (text[2 : last + 2] > 0))
            fifth = np.where(text[at + 3] > 0, text[at + 4], 0)
            four = np.unique(joined(pair[at], pair[at + 2]), return_inverse=True)[1]
            _, heads, counts = np.unique(joined(four, fifth), return_index=True, return_counts=True)
            found.append((LONGEST, [*(text[at[heads] + k] for k in range(LONGEST - 1)), fifth[heads], counts]))
            for size, columns in found:
                rows = list(dealt(columns, total // PART + 1))
                values = [[lang.as_py()] * len(rows), [size] * len(rows), [k for k, _ in rows], [data for _, data in rows]]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, (pa.string(), pa.int32(), pa.int32(), pa.binary()))], names=["lang", "longest", "part", "rows"])


def phrases(key: tuple[pa.Scalar, ...], table: pa.Table, known, least: int) -> pa.Table:
    """The frequent phrases of a part: each is a run of suffixes that begin with the same words."""
    lang, longest = key[0].as_py(), key[1].as_py()
    words = known.value[lang][0]
    *columns, n = np.concatenate([undealt(rows.as_buffer(), longest + 1) for rows in table["rows"]], axis=1)
    run, out = columns[0], []
    for size in range(2, longest + 1):
        run = np.unique(joined(run, columns[size - 1]), return_inverse=True)[1]
        if size == 2 < longest:
            continue
        counts = np.bincount(run, n).astype(np.int64)
        keep = (counts[run] >= least) & (columns[size - 1] > 0)
        columns, n, run = [c[keep] for c in columns], n[keep], run[keep]
        run_ids, heads = np.unique(run, return_index=True)
        text = pc.binary_join_element_wise(*(words.take(pa.array(c[heads] - 1)) for c in columns[:size]), " ")
        out.append(pa.table({"lang": pa.array([lang] * len(heads), pa.string()), "phrase": text, "size": pa.array([size] * len(heads), pa.int32()), "n": counts[run_ids]}))
    return pa.concat_tables(out)


def counted_phrases(docs: DataFrame, least: int, lang_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of the phrases that occur ``least`` times or more, by language."""
    value = lambda c, default: F.coalesce(docs[c].cast("string"), F.lit(default))
    rows = docs.select(value(lang_col, "und").alias("lang"), value(text_col, "").alias("text"))
    parts = stored(rows.mapInArrow(shards, "lang string, words array<string>, counts array<long>, ids binary"), "shards", long_rows=True)
    each = parts.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    words = stored(each.groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("n")), "words")

    known = docs.sparkSession.sparkContext.broadcast(vocabulary(words.where(F.col("n") >= least)))
    index = parts.select("lang", "words", "ids").mapInArrow(lambda b: suffixes(b, known), "lang string, longest int, part int, rows binary")
    found = index.groupBy("lang", "longest", "part").applyInArrow(lambda key, table: phrases(key, table, known, least), "lang string, phrase string, size int, n long")
    return words, stored(found, "phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts, with A-Z in lower case, are cut into pieces at ``.,;:!?`` and line ends, and pieces
    into words at spaces and tabs. Candidates are phrases of 2 to LONGEST words within a piece that
    occur ``least`` times or more (a). One that occurs only inside one longer candidate is dropped.
    With n words in the language, the score of a phrase is floor(1000 a n / (l r)), where l and r count
    the parts on either side of the cut that gives the lowest score, the leftmost of these.

    Returns ``lang``, ``rank`` (from 1; ties go to the more frequent, then by text),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. A NULL language is ``und``, a NULL
    text is empty, repeated rows count each time, and an empty table gives no rows.
    """
    words, found = counted_phrases(docs, least, lang_col, text_col)
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))

    # An inner phrase loses to a longer one as soon as one of a single word more occurs as often.
    split = F.split("phrase", " ")
    shorter = lambda from_word: F.array_join(F.slice(split, from_word, F.col("size") - 1), " ")
    inner = found.where("size > 2").select("lang", F.explode(F.array(shorter(1), shorter(2))).alias("phrase"), "n")
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n")

    counts = words.where(F.col("n") >= least).unionByName(found.select("lang", "phrase", "n"))
    cuts = kept.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    cuts = cuts.select("*", part(F.lit(1), F.col("cut")).alias("head"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    cuts = cuts.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(total, "lang")
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in ("a", "l", "r", "total")}
    score = F.expr(f"{exact['a']} * {exact['total']} * 1000 DIV ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
