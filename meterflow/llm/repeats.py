"""Passages that occur more than once, found by sorting suffixes.

A suffix is sorted by the hashes of its leading blocks, so two that agree in all of them
start with the same LENGTH bytes. Sampled splitters deal the suffixes out in order;
each task sorts its bucket block by block (a multikey sort, which looks at a
block only where those before it tie) and compares neighbours, also those on
either side of a boundary.

Not every suffix is sorted. Of the blocks inside a window of LENGTH bytes, the one
with the smallest hash is its anchor; equal windows have equal anchors, and neighbouring
windows mostly share theirs. First only the anchors are sorted, each with the stretch
of text that its windows cover. A window whose anchor occurs once is unique;
if the whole stretch occurs again, so do all its windows. Only the windows in between,
around the ends of repeated passages, are then sorted themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import broadcast_if_small, slices, stored, texts

#: Bytes of a repeated string, and of the block that is its anchor.
LENGTH, BLOCK = 400, 100
#: Bytes hashed at a time, so that a long text needs no more memory than a short one.
PIECE = 1 << 20
#: Suffixes in a bucket.
BUCKET = 1_000_000

_random = np.random.default_rng(5)
BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
BASE = int(_random.integers(0, 2**61)) * 8 + 5
#: BASE to the powers of each place in a piece, and to their negatives.
UP, DOWN = (np.cumprod(np.concatenate([[1], np.full(PIECE + 2 * LENGTH, x % 2**64)]).astype(np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))


class Hashes:
    """Hashes of any part of a piece of text, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[data] * UP[: len(data)])])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        x = (self.sums[start + length] - self.sums[start]) * DOWN[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima of doubling width."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if done < width else x


def pieces(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Offset and bytes of parts that hold each window of LENGTH bytes once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        yield at, data[at : at + PIECE + LENGTH - 1]


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, stretch hash, first and last window of every run of windows with one anchor."""
    for at, data in pieces(text):
        hashes = Hashes(data)
        blocks = hashes.of(np.arange(len(data) - BLOCK + 1), BLOCK)
        # The place in the low bits parts equal hashes, the leftmost first.
        least = sliding_min((blocks & np.uint64(2**64 - 2**24)) | np.arange(len(blocks), dtype=np.uint64), LENGTH - BLOCK + 1)
        anchor = (least & np.uint64(2**24 - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.concatenate([first[1:], [len(anchor)]]) - 1
        own = anchor[first]
        whole = hashes.of(first, last - first + LENGTH) ^ ((own - first) * 65_537 + last - first).astype(np.uint64)
        yield blocks[own].view(np.int64), whole.view(np.int64), first + at, last + at


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several keys; a later key is looked at only where all before it tie."""
    order = np.argsort(keys[0], kind="stable")
    tied = np.zeros(len(order), bool)
    group = np.concatenate([[0], np.cumsum(keys[0][order][1:] != keys[0][order][:-1])]) if len(order) else order
    for key in keys[1:]:
        tied[:] = False
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        order[at] = order[at][np.lexsort((key[order[at]], group[at]))]
        new = (group[1:] != group[:-1]) | (key[order][1:] != key[order][:-1])
        group = np.concatenate([[0], np.cumsum(new)])
    return order


def columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """A bucket's columns."""
    table = pa.Table.from_batches(batches)
    return [c.to_numpy() for c in table.columns]


def by_row(emit: Callable, names: list[str], text: str = "text") -> Callable:
    """A task that gives each text's arrays as rows, a few megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, PIECE):
            for n in range(batch.num_rows):
                for found in emit(batch, n):
                    if len(found[0]):
                        row = np.full(len(found[0]), batch.column("row")[n].as_py())
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, *found)], names=names)

    return run


def ranged(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has ``rows`` rows, in buckets of a bounded size that follow each other in the order of ``keys``."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(max(least, math.ceil(rows / BUCKET)), *keys)


def compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with a repeated anchor: ``known`` if the whole stretch occurs again, ``open`` if its windows must be sorted.

    Of equal stretches one alone need stand for the others. At either end of a
    bucket the neighbour is unseen, so what might go on there stays open.
    """
    bucket = list(batches)
    if not bucket:
        return
    anchor, whole, row, first, last = columns(bucket)
    order = multikey_order([anchor, whole])
    anchor, whole, row, first, last = (x[order] for x in (anchor, whole, row, first, last))
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new = new_anchor | np.concatenate([[True], whole[1:] != whole[:-1]])
    known = ~new | ~np.concatenate([new[1:], [True]])
    group = np.cumsum(new_anchor) - 1
    kinds = np.bincount(group, weights=new) > 1
    kinds[[0, -1]] = True
    still_open = new & kinds[group]
    keep = known | still_open
    for at in range(0, int(keep.sum()), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep][part]) for x in (row, first, last, known, still_open)], names=["row", "first", "last", "known", "open"]
        )


def open_windows(batch: pa.RecordBatch, n: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Hashes of the leading blocks of every open window of a text, and its place."""
    runs = [r for r in batch.column("runs")[n].as_py() if r["open"]]
    text = batch.column("text")[n].as_py().encode()
    for at, data in pieces(text) if runs else ():
        inside = [np.arange(r["first"], r["last"] + 1) for r in runs if at <= r["first"] < at + PIECE]
        if inside:
            place = np.concatenate(inside)
            hashes = Hashes(data)
            yield hashes.of(place - at, BLOCK).view(np.int64), hashes.of(place - at + BLOCK, LENGTH - BLOCK).view(np.int64), place


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a bucket, and its first and last, which may have a twin next door."""
    bucket = list(batches)
    if not bucket:
        return
    lead, rest, row, place = columns(bucket)
    order = multikey_order([lead, rest])
    lead, rest, row, place = (x[order] for x in (lead, rest, row, place))
    same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
    again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    edge = np.zeros(len(again), bool)
    edge[[0, -1]] = True
    keep = again | edge
    for at in range(0, int(keep.sum()), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep][part]) for x in (lead, rest, row, place, again, edge)], names=["lead", "rest", "row", "place", "again", "edge"]
        )


def spans_of(runs: list[dict], places: list[int]) -> list[tuple[int, int]]:
    """The bytes that repeated windows cover, as runs that neither touch nor overlap."""
    out: list[list[int]] = []
    for start, end in sorted([(r["first"], r["last"] + LENGTH) for r in runs if r["known"]] + [(p, p + LENGTH) for p in places]):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the bytes in ``spans``."""
    ends = [0, *(b for _, b in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(text)]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of every text to remove, so that no passage of LENGTH bytes is left that also starts elsewhere.

    Texts are taken as UTF-8. Returns, one row per input row: ``id``; ``n_bytes``;
    ``spans`` (start and end of each maximal run of bytes that such passages cover);
    ``kept_sha256``, the hash of the other bytes. All copies of a passage go, the first
    included, and passages are judged on the input. Passages do not cross texts. Repeated
    rows remove each other; NULL and short texts have no spans; an empty table gives no rows.
    """
    # The table is read more than once, perhaps dealt out anew each time, so a row is known by what it holds.
    # Equal rows have one number and, repeating each other, one result.
    numbered = texts(docs, id_col, text_col).withColumn("row", F.xxhash64("id", "text"))
    runs = numbered.select("row", "text").mapInArrow(
        by_row(lambda b, n: stretches(b.column("text")[n].as_py().encode()), ["row", "anchor", "whole", "first", "last"]),
        "row long, anchor long, whole long, first long, last long",
    )
    runs = stored(runs.select("anchor", "whole", "row", "first", "last"), "stretches")
    compared = ranged(runs, runs.count(), "anchor", "whole", "row", "first").mapInArrow(compare_stretches, "row long, first long, last long, known boolean, open boolean")
    repeating = compared.groupBy("row").agg(F.collect_list(F.struct("first", "last", "known", "open")).alias("runs"))
    repeating = stored(repeating, "repeating")
    # Most texts repeat nothing; they are left out before texts are shuffled.
    some = numbered.select("row", "text").join(broadcast_if_small(repeating.select("row"), 1_000_000), "row", "left_semi")
    touched = stored(some.join(repeating, "row"), "touched")

    names = ["row", "lead", "rest", "place"]
    windows = touched.mapInArrow(by_row(open_windows, names), "row long, lead long, rest long, place long")
    sizes = F.transform(F.filter("runs", lambda x: x["open"]), lambda x: x["last"] - x["first"] + 1)
    n_windows = repeating.agg(F.sum(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ordered = ranged(windows.select("lead", "rest", "row", "place"), n_windows, "lead", "rest", "row", "place")
    found = stored(ordered.mapInArrow(compare_windows, "lead long, rest long, row long, place long, again boolean, edge boolean"), "repeated")

    # The first and last windows of all buckets: two rows a bucket.
    edges = sorted(found.where("edge").select("lead", "rest", "row", "place").collect())
    twins = {x for pair in zip(edges, edges[1:]) if pair[0][:2] == pair[1][:2] for x in pair}
    more = docs.sparkSession.createDataFrame([tuple(x[2:]) for x in twins], "row long, place long")
    places = found.where("again").select("row", "place").unionAll(more).groupBy("row").agg(F.collect_set("place").alias("places"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [spans_of(r, p or []) for r, p in zip(batch.column("runs").to_pylist(), batch.column("places").to_pylist())]
            kept = [hashlib.sha256(cut(t.as_py().encode(), s)).hexdigest() for t, s in zip(batch.column("text"), spans)]
            spans = [[{"start": a, "end": b} for a, b in s] for s in spans]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, kind), pa.array(kept)], names=["row", "spans", "kept"])

    kind = "array<struct<start:long,end:long>>"
    cuts = touched.join(places, "row", "left").select("row", "text", "runs", "places").mapInArrow(removed, f"row long, spans {kind}, kept string").dropDuplicates(["row"])
    whole = numbered.select("row", "id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("whole"))
    return whole.join(cuts, "row", "left").select(
        "id", "n_bytes", F.coalesce("spans", F.array().cast(kind)).alias("spans"), F.coalesce("kept", "whole").alias("kept_sha256")
    )
