"""A class-based bigram model of text, and the score it gives every document.

The most frequent words are sorted into classes by exchange: each word in turn
moves to the class that makes the corpus most likely, until none moves. Every other
word then joins the class that is most likely between its neighbours, and the steps
from class to class are counted anew over all words. A word's probability is that of
its class after the class before it, times that of the word within its class.

Texts are split into words once and kept as numbers, a few megabytes at a time with a
vocabulary of their own. What is known of a word reaches these vocabularies by a join,
so no task holds the words of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import slices, stored

#: Words sorted into classes by exchange, and how many classes.
CLUSTERED, CLASSES = 1000, 40
#: Weight, in tokens, of the class frequencies in a transition's probability.
PRIOR = 20.0
#: Bytes of text that share a vocabulary.
SHARED = 8 << 20
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: The token after a text's last word; no word is empty.
END = b""
#: Looks of words, and the number that stands for the look of END.
SHAPES = 18


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.encode().translate(LOWER).split()


def shape(word: bytes) -> int:
    """A number for the look of a word: length, full stop, digits, letters beyond ASCII."""
    if not word.isalpha():
        body = word.rstrip(b".,;:!?")
        if any(c < 128 and not 97 <= c <= 122 for c in body):
            return 16 + any(48 <= c <= 57 for c in body)
    return min(len(word) // 4, 3) * 4 + 2 * (word[-1:] in b".,;:!?") + (not word.isascii())


def numbered(rows: DataFrame) -> DataFrame:
    """The texts of ``rows`` (``id``, ``learned``, ``text``) as numbers, many texts a row.

    ``tokens`` has the place of each word in ``vocab``, with END before the first text and
    after each; ``sizes`` the tokens of each text, its end included; ``looks`` the
    look of each word of ``vocab``. A row's texts are all learned from, or none is.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for learned in (True, False):
                chosen = whole.filter(pc.equal(whole.column("learned"), learned))
                for batch in slices(iter([chosen]), "text", SHARED):
                    tokens, sizes = [END], []
                    for text in batch.column("text").to_pylist():
                        words = words_of(text)
                        tokens += words
                        tokens.append(END)
                        sizes.append(len(words) + 1)
                    places = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
                    row = np.fromiter(map(places.__getitem__, tokens), np.uint32, len(tokens))
                    times = np.bincount(row[1:], minlength=len(places))
                    vocab = pa.StructArray.from_arrays([pa.array(list(places), pa.binary()), pa.array(times, pa.int64())], names=["word", "n"])
                    listed = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                    looks = bytes(shape(w) if w else SHAPES for w in places)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([learned]), listed(batch.column("id")), listed(pa.array(sizes, pa.int32())),
                            pa.array([row.tobytes()], pa.binary()), pa.array([looks], pa.binary()), listed(vocab),
                        ],
                        names=["learned", "ids", "sizes", "tokens", "looks", "vocab"],
                    )

    made = rows.mapInArrow(
        run, f"learned boolean, ids array<{kind}>, sizes array<int>, tokens binary, looks binary, vocab array<struct<word:binary,n:bigint>>"
    )
    return stored(made.withColumn("part", F.monotonically_increasing_id()), "numbered", long_rows=True)


def exchange(pairs: np.ndarray, fixed: int, classes: int, rounds: int = 10) -> np.ndarray:
    """Classes of the rows of a square table of bigram counts, found by exchange.

    The last ``fixed`` rows are classes of their own and stay. The others start
    in turn by rank and move while that raises the likelihood of the table.
    """
    free = len(pairs) - fixed
    total = classes + fixed
    of = np.concatenate([np.arange(free) % classes, np.arange(classes, total)])
    member = np.eye(total)[of]
    table = member.T @ pairs @ member
    after, before, own = pairs @ member, pairs.T @ member, np.diag(pairs).astype(float)
    f = lambda x: x * np.log(np.maximum(x, 1e-12))

    for _ in range(rounds):
        moved = False
        for w in range(free):
            home, right, left = of[w], after[w].copy(), before[w].copy()
            right[home] -= own[w]
            left[home] -= own[w]
            table[home] -= right
            table[:, home] -= left
            table[home, home] -= own[w]
            rows, columns, corner = table.sum(1) + left, table.sum(0) + right, np.diag(table)
            gain = (f(table + right) - f(table)).sum(1) + (f(table + left[:, None]) - f(table)).sum(0)
            gain += f(corner + right + left + own[w]) - f(corner + right) - f(corner + left) + f(corner)
            gain -= f(rows + right.sum() + own[w]) - f(rows) + f(columns + left.sum() + own[w]) - f(columns)
            best = int(np.argmax(gain[:classes]))
            best = best if gain[best] > gain[home] + 1e-9 else home
            table[best] += right
            table[:, best] += left
            table[best, best] += own[w]
            if best != home:
                moved = True
                of[w] = best
                after[:, home] -= pairs[:, w]
                after[:, best] += pairs[:, w]
                before[:, home] -= pairs[w]
                before[:, best] += pairs[w]
        if not moved:
            break
    return of


def opened(batches: Iterator[pa.RecordBatch], places: dict[bytes, int]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The words, the tokens and each word's place; words without one count by look, and END as the last place."""
    for batch in batches:
        for vocab, tokens, looks in zip(*(batch.column(c) for c in ("vocab", "tokens", "looks"))):
            words = vocab.values.field("word")
            known = np.fromiter((places.get(w, -1) for w in words.to_pylist()), np.int64, len(words))
            look = np.frombuffer(looks.as_py(), np.uint8).astype(np.int64)
            yield words, np.frombuffer(tokens.as_py(), np.uint32), np.where(known < 0, len(places) + look, known)


def pair_table(parts: DataFrame, places: dict[bytes, int]) -> np.ndarray:
    """How often each place follows each other one; see ``opened``."""
    size = len(places) + SHAPES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for _, tokens, place in opened(batches, places):
            row = place[tokens]
            total += np.bincount(row[:-1] * size + row[1:], minlength=len(total))
        yield from sparse(total, size)

    return summed(parts.select("vocab", "tokens", "looks").mapInArrow(run, "a int, b int, n long"), size)


def sparse(total: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    (found,) = np.nonzero(total)
    for part in range(0, len(found), 100_000):
        at = found[part : part + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(at // size, pa.int32()), pa.array(at % size, pa.int32()), pa.array(total[at])], names=["a", "b", "n"])


def summed(pairs: DataFrame, size: int) -> np.ndarray:
    """A table of counts from its parts; ``size`` is fixed, however large the corpus."""
    table = np.zeros((size, size))
    a, b, n = (c.to_numpy() for c in pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow().columns)
    table[a, b] = n
    return table


def log_steps(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the probability of each class after each other one, and of each class by itself."""
    common = (table.sum(0) + 1) / (table.sum() + len(table))
    return np.log10((table + PRIOR * common) / (table.sum(1, keepdims=True) + PRIOR)), np.log10(common)


def neighbour_counter(places: dict[bytes, int], of: np.ndarray) -> Callable:
    """Counts of the classes before (``near`` from 0) and after (from ``total``) each word without a place."""
    total = CLASSES + SHAPES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, tokens, place in opened(batches, places):
            near = of[place][tokens]
            (at,) = np.nonzero(((place >= len(places)) & (place < len(places) + SHAPES))[tokens])
            own = tokens[at].astype(np.int64) * (2 * total)
            found, times = np.unique(np.concatenate([own + near[at - 1], own + total + near[at + 1]]), return_counts=True)
            for part in range(0, len(found), 100_000):
                few = found[part : part + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [words.take(pa.array(few // (2 * total))), pa.array(few % (2 * total), pa.int32()), pa.array(times[part : part + 100_000], pa.int64())],
                    names=["word", "near", "n"],
                )

    return run


def best_classes(weights: np.ndarray) -> Callable:
    """The class of each word, given its neighbours' classes and how much each speaks for a class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("found")
            near, n = (column.values.field(c).to_numpy() for c in ("near", "n"))
            ends = column.offsets.to_numpy()
            counts = np.zeros((batch.num_rows, len(weights)))
            counts[np.repeat(np.arange(batch.num_rows), np.diff(ends)), near[ends[0] : ends[-1]]] = n[ends[0] : ends[-1]]
            words = batch.column("word")
            times = counts[:, : len(weights) // 2].sum(1).astype(np.int64)  # each word has one word or END before it
            yield pa.RecordBatch.from_arrays(
                [words, pa.array([shape(w) for w in words.to_pylist()], pa.int32()), pa.array((counts @ weights).argmax(1), pa.int32()), pa.array(times)],
                names=["word", "look", "class", "n"],
            )

    return run


def classes_of(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """``word``, ``look``, ``class`` and count ``n`` of every word of ``parts``; END is a class of its own."""
    top = counts.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(CLUSTERED).collect()
    places = {bytes(r["word"]): i for i, r in enumerate(top)}
    pairs = pair_table(parts, places)
    of = exchange(pairs, SHAPES + 1, CLASSES)
    member = np.eye(CLASSES + SHAPES + 1)[of]
    steps, common = log_steps(member.T @ pairs @ member)
    weights = np.concatenate([steps[:, :CLASSES] - common[:CLASSES], steps[:CLASSES].T])

    near = parts.select("vocab", "tokens", "looks").mapInArrow(neighbour_counter(places, of), "word binary, near int, n long")
    near = near.repartition("word").groupBy("word", "near").agg(F.sum("n").alias("n"))
    # At most two rows a class for each word.
    near = near.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("found"))
    schema = "word binary, look int, class int, n long"
    rest = near.mapInArrow(best_classes(weights), schema)
    first = [(bytearray(w), shape(w), int(of[i]), top[i]["n"]) for w, i in places.items()]
    ends = counts.where(F.length("word") == 0).select("word", F.lit(SHAPES), F.lit(CLASSES), "n")
    return stored(rest.unionAll(parts.sparkSession.createDataFrame(first, schema)).unionAll(ends), "classes")


def score(docs: DataFrame, learning: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts where ``learning`` holds.

    Returns, one row per input row: ``id``; ``learned`` (whether the model saw the text);
    ``n_tokens`` (words, and one end); ``n_known`` (those the model saw); ``train_tokens``;
    ``base_score``, by word frequencies with one added to each count; ``score``, by the
    class model. A new word belongs to the class that most words seen once with its look
    are in; new words share the probability that their class leaves for them. A NULL text
    is an empty one; a NULL in ``learning`` means no; repeated rows are scored alike. With
    nothing to learn from, every word is new.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    parts = numbered(docs.select(docs[id_col].alias("id"), F.coalesce(learning, F.lit(False)).alias("learned"), text))
    kind = parts.schema["ids"].dataType.elementType.simpleString()
    seen = parts.where("learned")
    counts = stored(seen.select(F.explode("vocab").alias("v")).groupBy("v.word").agg(F.sum("v.n").alias("n")), "counts")
    tokens, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    classes = classes_of(seen, counts)

    # The classes of new words, by look, and what each class leaves for them.
    size, members = np.ones(CLASSES + 1), np.ones(CLASSES + 1)
    for c, n, v in classes.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        size[c], members[c] = n, v
    looks = np.zeros((SHAPES + 1, CLASSES + 1))
    for look, c, n in classes.where("n = 1").groupBy("look", "class").count().collect():
        looks[look, c] = n
    looks[:SHAPES] += looks[:SHAPES].sum(0) / (looks.sum() + 1)  # a look never seen once goes with the others
    new_class = looks[:, :CLASSES].argmax(1)
    new_class[SHAPES] = CLASSES
    left = np.zeros(CLASSES + 1)
    left[new_class[:SHAPES]] = discount
    level = np.log10(tokens + distinct + 1)

    def judged(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Each token's class, and per text the sums that need no neighbours."""
        look = np.frombuffer(texts["looks"][0].as_py(), np.uint8)
        of, n = new_class[look], np.zeros(len(look), np.int64)
        at = words["at"].to_numpy()
        of[at], n[at] = words["class"].to_numpy(), words["n"].to_numpy()
        within = np.log10(np.where(n > 0, n - left[of], left[of] * members[of]) / size[of], where=look < SHAPES, out=np.zeros(len(look)))
        row = np.frombuffer(texts["tokens"][0].as_py(), np.uint32)
        sizes = texts["sizes"][0].values.to_numpy()
        sums = lambda x: np.add.reduceat(x[row[1:]], np.cumsum(sizes) - sizes)
        listed = lambda x: pa.array([x])
        return pa.table(
            {
                "learned": texts["learned"], "ids": texts["ids"], "sizes": texts["sizes"],
                "classes": pa.array([of[row].astype(np.uint8).tobytes()], pa.binary()),
                "known": listed(sums((n > 0).astype(np.int64))), "base": listed(sums(np.log10(n + 1) - level)), "within": listed(sums(within)),
            }
        )

    words = parts.select("part", F.posexplode("vocab").alias("at", "v")).select("part", "at", "v.word").join(classes, "word").select(F.col("part").alias("its_part"), "at", "class", "n")
    texts = parts.select("part", "learned", "ids", "sizes", "tokens", "looks")
    done = texts.groupBy("part").cogroup(words.groupBy("its_part")).applyInArrow(
        judged, f"learned boolean, ids array<{kind}>, sizes array<int>, classes binary, known array<bigint>, base array<double>, within array<double>"
    )
    done = stored(done, "judged", long_rows=True)

    def count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1) ** 2, np.int64)
        for batch in batches:
            for found in batch.column("classes"):
                row = np.frombuffer(found.as_py(), np.uint8).astype(np.int64)
                total += np.bincount(row[:-1] * (CLASSES + 1) + row[1:], minlength=len(total))
        yield from sparse(total, CLASSES + 1)

    steps, _ = log_steps(summed(done.where("learned").select("classes").mapInArrow(count_steps, "a int, b int, n long"), CLASSES + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, sizes, known, base, within = (batch.column(c)[i].values for c in ("ids", "sizes", "known", "base", "within"))
                row, n = np.frombuffer(batch.column("classes")[i].as_py(), np.uint8), sizes.to_numpy()
                total = within.to_numpy() + np.add.reduceat(steps[row[:-1], row[1:]], np.cumsum(n) - n)
                learned = pa.array(np.full(len(n), batch.column("learned")[i].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [ids, learned, sizes.cast(pa.int64()), known, pa.array(np.full(len(n), tokens, np.int64)), base, pa.array(total)],
                    names=["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return done.mapInArrow(scored, f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
