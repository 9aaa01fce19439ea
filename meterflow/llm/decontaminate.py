"""Training documents that hold passages of a benchmark.

The benchmark's word windows form a hash table that every task gets. The
windows of all documents are looked up in it, and each hit is verified word by
word. A benchmark too large for one table is worked through in blocks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import let, marked, split_words, stored, without_ids

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark windows in one broadcast table, about 200 bytes each.
WINDOWS_A_BLOCK = 400_000


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case; all characters beyond ASCII belong to words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # The faster function would fold other alphabets too.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return split_words(folded, BETWEEN)


def run_hashes(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` words, by its first place.

    Hashes of runs of 1, 2, 4 ... words are joined to the size asked for, so the
    work for a place grows with the size's logarithm. The last ``size`` - 1
    places are of no use: their runs are cut off.
    """

    def joined(left: Column, right: Column, step: int) -> Column:
        return F.transform(left, lambda x, i: F.xxhash64(x, F.get(right, i + step)))

    def grow(level: Column, width: int, made: Column | None, so_far: int) -> Column:
        if size & width:
            if made is not None:
                return let(joined(made, level, so_far), lambda m: further(level, width, m, so_far + width))
            return further(level, width, level, width)
        return further(level, width, made, so_far)

    def further(level: Column, width: int, made: Column | None, so_far: int) -> Column:
        return made if so_far == size else let(joined(level, level, width), lambda x: grow(x, 2 * width, made, so_far))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda x: grow(x, 1, None, 0))


def windows(words: Column, size: int) -> Column:
    """Every run of ``size`` words as a struct of its size, first place (from 1) and hash."""
    whole = lambda runs: F.slice(runs, 1, F.greatest(F.size(runs) - (size - 1), F.lit(0)))
    return F.transform(
        let(run_hashes(words, size), whole), lambda x, i: F.struct(F.lit(size).alias("size"), (i + 1).alias("at"), x.alias("hash"))
    )


def benchmark_windows(benchmark: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Each distinct window with the sorted ids of its items.

    An item of fewer words than ``size`` is one window; one without words has none.
    """
    items = benchmark.select(benchmark[id_col].cast("string").alias("item"), words_of(benchmark[text_col]).alias("words"))
    short = [F.when(F.size("words") == k, windows(F.col("words"), k)) for k in range(1, size)]
    each = items.select("item", "words", F.explode(F.coalesce(*short, windows(F.col("words"), size))).alias("w"))
    window = F.slice("words", F.col("w.at"), F.col("w.size")).alias("window")
    return each.groupBy("w.size", "w.hash", window).agg(F.array_sort(F.collect_set("item")).alias("items"))


def covered(hits: Column) -> Column:
    """How many words lie in at least one of the hit windows."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def step(done: Column, hit: Column) -> Column:
        end = hit["at"] + hit["size"]
        more = F.greatest(end - F.greatest(hit["at"], done["reach"]), F.lit(0))
        return F.struct((done["n"] + more).alias("n"), F.greatest(done["reach"], end).alias("reach"))

    return F.aggregate(F.sort_array(hits), start, step, lambda done: done["n"])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, size: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Benchmark passages in every document.

    Returns ``id``, ``n_words``, ``hits`` (first word, counted from 1, and size of
    each matching window), ``n_hit`` (words in them) and ``items`` (ids of the
    matched items, sorted as strings), one row per input row. NULL texts have no
    words; items without an id match but are not listed; repeated rows are
    reported alike; an empty benchmark matches nothing.
    """
    table = stored(benchmark_windows(benchmark, size, item_col, item_text_col), "windows")
    sizes = sorted(row[0] for row in table.select("size").distinct().collect())
    blocks = max(1, math.ceil(table.count() / WINDOWS_A_BLOCK))
    rows = docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"), docs[text_col].cast("string").alias("text"))
    if blocks > 1:  # each block reads the table again, perhaps dealt out anew; stored numbers stay
        rows = stored(rows, "numbered")
    rows = rows.withColumn("words", words_of(F.col("text")))

    # A first, empty window carries the document itself through the join.
    none = [F.lit(0).alias("size"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("hash")]
    cut = rows.select("id", "row", "text", F.size("words").cast("long").alias("n_words"), F.concat(F.array(F.struct(*none)), *(windows(F.col("words"), k) for k in sizes)).alias("cut"))
    # Plain explode would have Spark test the array for rows first, and so build it twice.
    looked_up = cut.select("id", "row", "text", "n_words", F.explode_outer("cut").alias("w"))

    def hits(block: int) -> DataFrame:
        part = F.broadcast(table.where(F.pmod("hash", F.lit(blocks)) == block).select([F.col(c).alias(f"its_{c}") for c in table.columns]))
        same = (F.col("w.hash") == part["its_hash"]) & (F.col("w.size") == part["its_size"])
        # The words are compared after the join, so only where the hashes agree.
        verified = F.slice(words_of(F.col("text")), F.greatest("w.at", F.lit(1)), F.col("w.size")) == F.col("its_window")
        found = looked_up.join(part, same, "left").where((F.col("w.size") == 0) | (F.col("its_window").isNotNull() & verified))
        return found.select("id", "row", "n_words", "w.at", "w.size", F.col("its_items").alias("items"))

    matched = reduce(DataFrame.unionAll, (hits(b) for b in range(blocks)))
    return (
        matched.groupBy("id", "row")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set(F.when(F.col("size") > 0, F.struct("at", "size"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("id", "n_words", "hits", covered(F.col("hits")).cast("long").alias("n_hit"), "items")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` less those that hold a benchmark passage, whatever their ids."""
    rows, mark = marked(docs, id_col, text_col)
    return without_ids(rows, find_leaks(rows, benchmark, size, mark, text_col).where("n_hit > 0"), mark).drop(mark)
