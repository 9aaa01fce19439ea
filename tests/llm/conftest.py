from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light under paper seven quiet north garden window yellow table storm".split()


def prose(n: int, seed: int) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) + str(dice.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with NULLs, an empty and a long text, copies, a repeated row and names the operators use themselves."""
    near = prose(300, 1).split()
    near[150] = "changed"
    rows = [
        (1, prose(300, 1), "a"),
        (2, prose(300, 1), "a"),
        (3, " ".join(near), None),
        (4, None, "a"),
        (5, "", "b"),
        (6, "One.", "b"),
        (7, prose(30_000, 2), "b"),
        (8, prose(120, 3) + "\n" + prose(90, 1), "c"),
        (8, prose(120, 3) + "\n" + prose(90, 1), "c"),
        (9, "É# | " * 80, None),
    ]
    return spark.createDataFrame([(*r, 0, 0, 0) for r in rows], "doc_id long, text string, source string, id int, row int, key int")


@pytest.fixture(scope="session")
def plain(odd_docs) -> list[tuple[int, str]]:
    return [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
