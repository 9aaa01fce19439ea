"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import new_run_dir


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` and ``text`` alone, a NULL text read as empty.

    Other columns are left out, so none of their names can clash.
    """
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


#: Parquet settings for rows of megabytes. A row group is held in memory whole, when written and when read,
#: and by default its size is first looked at after a hundred rows.
LONG_ROWS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1"}


def stored(df: DataFrame, label: str, long_rows: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, and
    a table used twice is computed once. With ``long_rows``, for rows of
    megabytes each, a task holds few of them at a time.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.options(compression="zstd", **(LONG_ROWS if long_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_words(text: Column, between: str) -> Column:
    """The words of a text; ``between`` is a pattern of the characters that part them.

    Splitting is about seven times as fast as extracting every word.
    """
    return F.array_remove(F.split(text, f"{between}+"), "")


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row.

    Spark may copy a projected expression into each place that names it, and
    inside an array function into each element's step. A lambda's argument is
    never copied.
    """
    return F.transform(F.array(value), body)[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + (size or 0) > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size or 0
        if start < len(sizes):
            yield batch.slice(start)


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``df``, marked to be sent to every task if it has few rows; count it cheaply, from a stored table."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def marked(docs: DataFrame, id_col: str, *judged: str) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: the id and hashes of the columns a verdict rests on.

    Ids may be NULL or repeated. Rows with equal marks get equal verdicts, so a
    verdict can be carried back by the mark.
    """
    name = unused_name(docs, "mark")
    values = [F.coalesce(docs[c].cast("string"), F.lit("")) for c in judged]
    hashes = [h.alias(f"{kind}{i}") for i, v in enumerate(values) for kind, h in (("x", F.xxhash64(v)), ("c", F.crc32(v.cast("binary"))))]
    return docs.withColumn(name, F.struct(docs[id_col].alias("id"), *hashes)), name


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` less the rows whose id is in ``ids`` (one column ``id``); NULL counts as an id."""
    gone = broadcast_if_small(stored(ids.select("id").distinct(), "ids"))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["id"]), "left_anti")
