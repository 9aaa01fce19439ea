"""Secrets in every historical version of a file, each distinct content scanned once.

Versions are named by the hash of their content (a blob). A ledger keeps which
rule versions each blob was scanned with and what they found. A run scans
only blobs with a rule version that the ledger lacks for them, and joins the
findings back to every path that ever held the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import broadcast_if_small, let, stored, unused_name


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches, taken from the left without overlap, are secrets.

    ``least`` is the fewest characters of group ``group``; shorter matches are
    dropped but still use up their text. ``version`` changes with the pattern.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=1, least=8),
    # A run of hexadecimal digits or capitals is matched whole or not at all, so its least length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
SPANS = "array<struct<start:long,place:int,kind:string,end:long>>"


def spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches in code points, end exclusive, as a SPANS array."""

    def located(matches: Column) -> Column:
        # What lies between the matches and the matches themselves fill the text in turn.
        between = F.transform(F.split(text, rule.pattern, -1), F.length)
        long_enough = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda g: F.length(g) >= rule.least)
        total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

        def build(gaps: Column) -> Column:
            start = lambda i: total(F.slice(gaps, 1, i + 1)) + total(F.slice(matches, 1, i))
            placed = F.transform(
                matches,
                lambda size, i: let(
                    start(i).cast("long"),
                    lambda at: F.struct(at.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), (at + size).alias("end")),
                ),
            )
            return let(long_enough, lambda ok: F.filter(placed, lambda _, i: F.get(ok, i)))

        return let(between, build)

    found = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), 0), F.length)
    return F.when(text.rlike(rule.pattern), let(found, located)).otherwise(F.array().cast(SPANS))


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def content(versions: DataFrame, text_col: str) -> Column:
    return F.coalesce(versions[text_col].cast("string"), F.lit(""))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Ledger rows for the blobs and rule versions that ``ledger`` lacks.

    Rows have ``blob``, ``scanned`` (rule versions) and ``found`` (spans in order
    of their start, then of the rules). Append them to the ledger; a blob gets
    another row when rules change. A NULL text is an empty blob; repeated texts
    are one; an empty table gives no rows.
    """
    text = content(versions, text_col)
    blobs = versions.select(blob_of(text).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        due = blobs.withColumn("due", names)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        left = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
        due = blobs.join(seen, "blob", "left").withColumn("due", left).where(F.size("due") > 0)
    each = [
        F.when(F.array_contains("due", r.name), spans(F.col("text"), r, i)).otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules)
    ]
    return due.select("blob", F.col("due").alias("scanned"), F.sort_array(F.concat(*each)).alias("found"))


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``blob`` and ``found`` for every version, clean ones included.

    Only findings of the given rule versions count. Repeated rows each get theirs.
    """
    paths = versions.select(versions[id_col].alias("id"), blob_of(content(versions, text_col)).alias("blob"))
    current = [F.when(F.array_contains("scanned", r.name), F.lit(r.kind)) for r in rules]
    held = ledger.where(F.size("found") > 0).select("blob", F.filter("found", lambda x: F.array_contains(F.array(*current), x["kind"])).alias("found"))
    by_blob = held.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_set("found"))).alias("found"))
    return paths.join(by_blob, "blob", "left").select("id", "blob", F.coalesce("found", F.array().cast(SPANS)).alias("found"))


def redacted(text: Column, found: Column, mask: str) -> Column:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    reach = lambda i: F.coalesce(F.array_max(F.transform(F.slice(found, 1, i), lambda x: x["end"])), F.lit(0)).cast("int")

    def piece(span: Column, i: Column) -> Column:
        start = span["start"].cast("int")
        return let(reach(i), lambda at: F.when((i == 0) | (start >= at), F.concat(F.substring(text, at + 1, start - at), F.lit(mask))).otherwise(""))

    rest = let(reach(F.size(found)), lambda at: F.substring(text, at + 1, F.length(text)))
    return F.concat(F.array_join(F.transform(found, piece), ""), rest)


def redact_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay."""
    ledger = stored(scan_unseen(docs, None, rules, text_col), "secrets")
    blob, found = unused_name(docs, "blob"), unused_name(docs, "found")
    hits = broadcast_if_small(ledger.where(F.size("found") > 0).select(F.col("blob").alias(blob), F.col("found").alias(found)), 50_000)
    joined = docs.join(hits, blob_of(content(docs, text_col)) == F.col(blob), "left")
    clean = F.when(F.col(found).isNull(), F.col(text_col)).otherwise(redacted(F.col(text_col), F.col(found), mask))
    return joined.withColumn(text_col, clean).select(*docs.columns)
