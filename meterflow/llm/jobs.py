"""The text operators applied to a folder's tables, one function a job.

Each takes a session and a folder holding ``documents``, ``pages`` and
``benchmark`` (``<name>.parquet``) and reports on every row of its table. Where
an operator returns whole texts, spans or token ids, the job returns their
counts and hashes, which are small enough to keep and to compare.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from meterflow.llm import bpe, brown, collocations, conversations, decontaminate, licences, near_copies, quality, repeats, secrets, toxicity
from meterflow.llm.frames import stored
from meterflow.sources.tables import read_table


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and hashes of the token ids and of the text decoded from them, per document."""
    return digest_tokens(read_table(spark, data_dir, "documents"))


def digest_tokens(docs: DataFrame) -> DataFrame:
    return bpe.encode_documents(docs, word_tokenizer()).select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


#: The notices that every report of licences counts.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices, labels and reuse score per document."""
    found = licences.find_licences(read_table(spark, data_dir, "documents"))
    counted = F.filter("notices", lambda n: n["phrase"].isin(*COUNTED_NOTICES))
    labels = lambda notices: F.transform(notices, lambda n: n["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.withColumn("counted", counted).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min(F.transform("counted", lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform("counted", lambda n: n["word"])).alias("last_word"),
        joined(labels("counted")).alias("base_labels"),
        joined(F.concat(labels("notices"), "declared")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts per document, and whether it is kept given the failures of its source."""
    judged = quality.judge(read_table(spark, data_dir, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "m.*", "base_failed", "kept", F.col("host").alias("source"), "host_rate").drop("n_lines")


#: The kinds of secret that every report counts apart.
COUNTED_SECRETS = ("assign", "access", "hex")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets per document, each distinct text scanned once."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.findings(docs, stored(secrets.scan_unseen(docs), "secrets"))
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in COUNTED_SECRETS),
        F.sha2(places(F.filter("found", lambda x: x["kind"].isin(*COUNTED_SECRETS))).cast("binary"), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items whose passages a document holds, and how many of its words they cover."""
    leaks = decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document is in, and how many documents it is linked to."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability per document under a class bigram model that one document in seven is held out of."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 2
    scored = brown.score(docs, ~held_out)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a hash of what does not."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a hash of the repaired turns per conversation.

    The hash is of ``role:text`` lines. A conversation that comes in parts is hashed as they pass,
    in order, since no part can be hashed without those before it.
    """
    parts = conversations.repair(turns)
    lines = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    columns = ["conv_id", *conversations.COUNTS, "audit", "repaired_sha256"]
    parts = parts.select(F.col("id").alias("conv_id"), "part", "whole", *conversations.COUNTS, "audit", F.when(F.size("turns") > 0, lines).alias("text"))
    whole = parts.where("whole").withColumn("repaired_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).select(columns)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*columns[:-1], "text"]
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
        for key, found in groupby(rows, lambda row: row[0]):
            sums, audit, digest, lead = [0] * len(conversations.COUNTS), [], sha256(), b""
            for _, *counts, edits, text in found:
                sums = [a + b for a, b in zip(sums, counts)]
                audit.append(edits)
                if text is not None:
                    digest.update(lead + text.encode())
                    lead = b"\n"
            yield pa.RecordBatch.from_pylist([dict(zip(columns, (key, *sums, "".join(audit), digest.hexdigest())))], schema)

    schema = to_arrow_schema(whole.schema)
    long = parts.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.unionAll(long.mapInArrow(joined, whole.schema))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, under a model that one labelled document in five is held out of."""
    docs = read_table(spark, data_dir, "documents")
    held_out = lambda key: F.crc32(key.cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled"), "toxic")
    model = toxicity.learn(docs.join(labels, docs["doc_id"] == labels["labelled"]))
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits"
    )
