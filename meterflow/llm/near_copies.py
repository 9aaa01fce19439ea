"""A similarity join of texts by the Jaccard index of their word shingles.

MinHash values sort texts into candidate groups. Within a group the values of two texts
are compared a few at a time. After each step the posterior probability that
the pair reaches the threshold decides whether it is looked at further.
What is left is verified on the full shingle sets.

Texts with equal shingle sets are one text with several copies. Candidate groups are cut into
blocks, and only blocks with a band of MinHash values in common are compared, each pair
by itself. What leaves a comparison is a row per text, never a row per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import components
from meterflow.llm.decontaminate import run_hashes, words_of
from meterflow.llm.frames import broadcast_if_small, let, stored, texts, unused_name, without_ids

#: Bands of MinHash values; a pair at 0.8 shares none of them once in 200 million times.
BANDS, BAND_SIZE = 48, 5
VALUES = BANDS * BAND_SIZE
#: MinHash values compared between two looks at the posterior.
STEP = 16
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-9
#: Texts in a block, and steps from text to text within which they share one.
BLOCK, HOPS = 500, 2

MIX = np.random.default_rng(1).integers(1, 2**63, size=(2, VALUES), dtype=np.uint64) | np.uint64(1)


def shingles(text: Column, size: int) -> Column:
    """The distinct hashes of all runs of ``size`` words; a shorter text is one run."""

    def runs(words: Column) -> Column:
        whole = let(run_hashes(words, size), lambda x: F.slice(x, 1, F.greatest(F.size(x) - (size - 1), F.lit(0))))
        return F.when(F.size(words) >= size, whole).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))

    return F.array_distinct(let(words_of(text), runs))


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of 64-bit hashes, as 32-bit numbers."""
    low = np.full(VALUES, np.iinfo(np.uint32).max, np.uint32)
    for part in range(0, len(found), 4096):  # long texts in bounded memory
        mixed = (found[part : part + 4096, None] * MIX[0] + MIX[1]) >> np.uint64(32)
        np.minimum(low, mixed.min(axis=0).astype(np.uint32), out=low)
    return low


def least_matches(threshold: float) -> dict[int, int]:
    """By values compared, the fewest matches with which a pair may still reach the threshold.

    With a uniform prior, the probability that the index is at least t after m
    matches of n is that of at most m successes in n + 1 trials of chance t.
    """
    out = {}
    for n in range(STEP, VALUES + 1, STEP):
        total, m = 0.0, -1
        while total < TOLERANCE:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def candidates(a: np.ndarray, b: np.ndarray, same: bool, floors: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two MinHash tables that no look at the posterior dropped."""
    matches = np.zeros((len(a), len(b)), np.uint8)
    for k in range(STEP):
        matches += a[:, k, None] == b[None, :, k]
    alive = matches >= floors[STEP]
    i, j = np.nonzero(np.triu(alive, 1) if same else alive)
    counts = matches[i, j].astype(np.int32)
    for n in range(2 * STEP, VALUES + 1, STEP):
        for part in range(0, len(i), 1 << 16):
            at = slice(part, part + (1 << 16))
            counts[at] += (a[i[at], n - STEP : n] == b[j[at], n - STEP : n]).sum(axis=1, dtype=np.int32)
        stay = counts >= floors[n]
        i, j, counts = i[stay], j[stay], counts[stay]
    return i, j


def overlaps(a: list[np.ndarray], b: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many shingles each pair of sets shares, counted for all pairs at once."""
    rows, at_i = np.unique(i, return_inverse=True)
    cols, at_j = np.unique(j, return_inverse=True)
    left, right = [a[r] for r in rows], [b[c] for c in cols]
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(rows), len(cols)), np.float32)
    for part in range(0, len(shared), 2048):
        few = shared[part : part + 2048]
        x, y = (np.stack([np.isin(few, s, assume_unique=True) for s in side]).astype(np.float32) for side in (left, right))
        total += x @ y.T
    return total[at_i, at_j]


def links_of(block: pd.DataFrame, threshold: float, floors: dict[int, int]) -> pd.DataFrame:
    """The links between two blocks of texts, summed up by text.

    ``block`` has ``side`` (0, 1, or 2 for a block compared with itself), ``key``,
    ``copies`` and ``found``. ``low`` names the smallest text that a text is
    linked to here, directly or through others.
    """
    block = block.sort_values("key", ignore_index=True)
    found = [np.frombuffer(x, np.uint64) for x in block["found"]]
    values = np.stack([min_hashes(x) for x in found])
    side = block["side"].to_numpy()
    same = side[0] == 2
    at = (np.arange(len(side)),) * 2 if same else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    sizes, copies = np.array([len(x) for x in found]), block["copies"].to_numpy()
    links, low = np.zeros(len(side), np.int64), np.arange(len(side))
    i, j = candidates(values[at[0]], values[at[1]], same, floors)
    if len(i):
        both = overlaps([found[x] for x in at[0]], [found[x] for x in at[1]], i, j)
        i, j = at[0][i], at[1][j]
        near = both >= threshold * (sizes[i] + sizes[j] - both) - 1e-6
        i, j = i[near], j[near]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        before = None
        while before is None or (before != low).any():
            before = low.copy()
            np.minimum.at(low, i, before[j])
            np.minimum.at(low, j, before[i])
            low = low[low]
    keep = links > 0
    return pd.DataFrame({"key": block["key"][keep], "low": block["key"].to_numpy()[low[keep]], "links": links[keep]})


def keyed(rows: DataFrame) -> DataFrame:
    """Each text's key (a hash of its shingle set) and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands = [], []
            column = batch.column("found")
            values, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
            for start, end in zip(ends, ends[1:]):
                found = np.sort(values[start:end])
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                grid = min_hashes(found).reshape(BANDS, BAND_SIZE) if len(found) else ()
                bands.append([int.from_bytes(hashlib.blake2b(bytes([n]) + b.tobytes(), digest_size=8).digest(), "big", signed=True) for n, b in enumerate(grid)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=["id", "key", "bands"]
            )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, key binary, bands array<long>")


def in_blocks(banded: DataFrame) -> DataFrame:
    """Texts that share a band with others: ``key``, ``band`` and ``block``, from a row per text and band.

    Texts of a dense group get one home: the lowest number heard within HOPS steps from
    text to text. In a long chain the number doesn't get far, so it has many homes. The
    texts of a home are cut into blocks of about BLOCK.
    """
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = stored(banded.join(shared, "band").select("key", "band"), "shared")
    homes = members.select("key").distinct().withColumn("home", F.xxhash64("key"))
    for _ in range(HOPS):
        heard = members.join(homes, "key").groupBy("band").agg(F.min("home").alias("home"))
        homes = stored(members.join(heard, "band").groupBy("key").agg(F.min("home").alias("home")), "homes")
    sizes = homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts"))
    return members.join(homes.join(sizes, "home").select("key", F.xxhash64("home", part).alias("block")), "key").select("key", "band", "block")


def block_pairs(members: DataFrame) -> DataFrame:
    """The pairs ``i``, ``j`` of blocks with a band in common, once for each ``block`` in them, with its ``side``.

    Each text is in one block, so two texts meet once. Texts that no band joins rarely
    meet, however long the chain of similar texts between them.
    """
    seen = members.select("band", "block").distinct()
    pairs = seen.join(seen.select("band", F.col("block").alias("other")), "band").where("block <= other")
    pairs = pairs.select(F.col("block").alias("i"), F.col("other").alias("j")).distinct()
    end = lambda block, side: F.struct(F.col(block).alias("block"), F.lit(side).alias("side"))
    ends = F.when(F.col("i") == F.col("j"), F.array(end("i", 2))).otherwise(F.array(end("i", 0), end("j", 1)))
    return pairs.select("i", "j", F.explode(ends).alias("end")).select("i", "j", "end.*")


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class and number of links of every document.

    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard index of ``threshold`` or more. Returns, one row per input row, ``id``,
    ``class_id`` (the smallest id among the documents it is linked to, directly or
    through others, itself included) and ``n_links``. Documents with the same set,
    such as exact copies and repeated rows, are linked; so are texts without words,
    NULL ones included. Without a smallest id, all ids being NULL, the class is NULL.
    """
    docs = texts(docs, id_col, text_col)
    rows = docs.select(F.struct("id", F.xxhash64("text").alias("mark")).alias("id"), shingles(F.col("text"), size).alias("found"))
    keys = stored(keyed(rows), "shingles")
    distinct = keys.groupBy("key").agg(F.count("*").alias("copies"), F.first("bands").alias("bands"), F.min("id").alias("bearer"), F.min("id.id").alias("first_id"))
    distinct = stored(distinct, "texts")

    members = stored(distinct.select("key", F.explode("bands").alias("band")).transform(in_blocks), "members")
    pairs = block_pairs(members)
    homes = members.select("key", "block").distinct()

    # One document of each text in a group brings the shingles.
    bearers = broadcast_if_small(stored(homes.join(distinct.drop("bands"), "key").select("key", "block", "copies", "bearer.*"), "bearers"))
    same = docs["id"].eqNullSafe(bearers["id"]) & (F.xxhash64(docs["text"]) == bearers["mark"])
    again = docs.join(bearers, same).select("key", "block", "copies", shingles(docs["text"], size).alias("found"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("found")
            values, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
            sets = [values[s:e].tobytes() for s, e in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "block", "copies")), pa.array(sets, pa.binary())], names=["key", "block", "copies", "found"])

    sets = again.mapInArrow(packed, "key binary, block long, copies long, found binary").dropDuplicates(["key"])
    floors = least_matches(threshold)
    found = sets.join(pairs, "block").select("i", "j", "side", "key", "copies", "found").groupBy("i", "j")
    links = stored(found.applyInPandas(lambda x: links_of(x.drop(columns=["i", "j"]), threshold, floors), "key binary, low binary, links long"), "near")

    classes = components(links.select(F.col("key").alias("a"), F.col("low").alias("b")))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = (
        distinct.drop("bands").join(classes.select(F.col("node").alias("key"), "root"), "key", "left").join(counted, "key", "left")
        .select("key", "first_id", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = stored(named, "named")
    firsts = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return keys.select("id.id", "key").join(named.drop("first_id").join(firsts, "root"), "key").select("id", "class_id", "n_links")


def first_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class: the one with the smallest id, or one of these if the id is repeated.

    Rows without an id come after all others.
    """
    # Row numbers hold only once they are stored: another read may deal the rows differently.
    row = unused_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    key = unused_name(rows, "key")
    keyed_rows = rows.select(F.struct(rows[id_col].isNull().alias("none"), rows[id_col].alias("id"), rows[row].alias("row")).alias(key), text_col)
    later = near_copies(keyed_rows, threshold, size, key, text_col).where("id <> class_id")
    return without_ids(rows, later.select(F.col("id.row").alias("id")), row).drop(row)
