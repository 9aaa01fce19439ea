"""Quality rules per document, and verdicts on the hosts they come from.

A host with few documents says little by its own failure rate. So each host's
rate is shrunk towards the corpus: a beta prior is fitted to the rates of all
hosts, and the host's rate is the mean of its posterior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import broadcast_if_small, let, marked, split_words, stored, without_ids

SPACE = r"[ \t-\r]"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. Hard rules reject a text anywhere, the milder ones at failing hosts only."""

    least_words: int = 50
    most_repeated: float = 0.5  # words in repeated three-word windows, as a share
    most_symbols: float = 0.3  # symbols a word
    most_repeated_lines: float = 0.5  # lines equal to an earlier one, as a share of the lines with a word
    suspect_symbols: float = 0.1
    suspect_repeated: float = 0.3
    shortest_word: float = 2.0  # mean characters a word
    longest_word: float = 15.0
    worst_host_rate: float = 0.5


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more."""
    inner = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(inner, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")))

    def covered(found: Column) -> Column:
        steps = F.transform(found, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def starts(ordered: Column) -> Column:
        same = lambda x, i: x["h"].eqNullSafe(F.get(ordered, i)["h"])
        return F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    return let(F.sort_array(windows), lambda ordered: let(F.sort_array(starts(ordered)), covered))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text."""

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(split_words(text, SPACE), lambda words: let(with_word, lambda lines: counts(words, lines)))


def base_failed(m: Column, rules: Rules) -> Column:
    return (m["n_words"] < rules.least_words) | (m["n_repeat_words"] > rules.most_repeated * m["n_words"])


def failed(m: Column, rules: Rules) -> Column:
    """Whether a text breaks a rule that holds at any host."""
    return (
        base_failed(m, rules)
        | (m["n_symbols"] > rules.most_symbols * m["n_words"])
        | (m["n_dup_lines"] > rules.most_repeated_lines * m["n_lines"])
    )


def suspect(m: Column, rules: Rules) -> Column:
    """Whether a text breaks any rule, the milder ones included."""
    return (
        failed(m, rules)
        | (m["n_symbols"] > rules.suspect_symbols * m["n_words"])
        | (m["n_repeat_words"] > rules.suspect_repeated * m["n_words"])
        | ~m["word_chars"].between(rules.shortest_word * m["n_words"], rules.longest_word * m["n_words"])
    )


def host_verdicts(judged: DataFrame, rules: Rules) -> DataFrame:
    """Per host its texts, failures, shrunk failure rate and whether it fails.

    ``judged`` has columns ``host`` and ``suspect``. The prior has the mean of the
    hosts' rates; its weight comes from how much they spread beyond what
    chance explains in hosts of their size. With one host, or no spread beyond
    chance, all hosts share the corpus rate.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.count_if("suspect").alias("bad"))
    total, mean = F.sum("n"), F.sum("bad") / F.sum("n")
    spread = hosts.agg(
        mean.alias("mean"),
        (F.sum(F.col("bad") * F.col("bad") / F.col("n")) / total - mean * mean).alias("between"),
        (F.count("*") / total).alias("share"),
    )
    level = F.col("mean") * (1 - F.col("mean"))
    # Observed variance = chance + true variance; a beta of weight w has true variance level / (w + 1).
    true = F.try_divide(F.col("between") - level * F.col("share"), 1 - F.col("share"))
    weight = F.when(true > level * 1e-6, F.try_divide(level, true) - 1).otherwise(1e6)
    prior = spread.select("mean", F.greatest(weight, F.lit(0.0)).alias("weight"))
    rate = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    # The prior is one row.
    return hosts.join(F.broadcast(prior)).select("host", "n", "bad", rate.alias("rate"), (rate > rules.worst_host_rate).alias("host_failed"))


def kept(rules: Rules) -> Column:
    """The verdict on a row with counts ``m`` and its host's ``host_failed``."""
    return ~(failed(F.col("m"), rules) | (F.col("host_failed") & suspect(F.col("m"), rules)))


def judge(docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts, host rate and verdict for every document.

    Returns ``id``, ``host``, ``m`` (the counts), ``base_failed``, ``host_rate`` and
    ``kept``, one row per input row. A text is rejected if it breaks a hard
    rule, or any rule while its host fails; a clean text stays whatever its
    host. A NULL text is an empty one, so it is rejected; rows without a host
    form one host; repeated rows are judged alike and each counts for its host;
    an empty table gives none.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    host = F.coalesce(docs[host_col].cast("string"), F.lit(""))
    # Counted once, then used for the hosts and for the documents.
    rows = stored(docs.select(docs[id_col].alias("id"), host.alias("host"), measures(text).alias("m")), "quality")
    hosts = stored(host_verdicts(rows.select("host", suspect(F.col("m"), rules).alias("suspect")), rules), "hosts")
    return rows.join(broadcast_if_small(hosts), "host").select(
        "id", "host", "m", base_failed(F.col("m"), rules).alias("base_failed"), F.col("rate").alias("host_rate"), kept(rules).alias("kept")
    )


def kept_documents(docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` less the rejected ones, whatever their ids; see ``judge``."""
    rows, mark = marked(docs, id_col, text_col, host_col)
    return without_ids(rows, judge(rows, rules, mark, text_col, host_col).where("not kept"), mark).drop(mark)
