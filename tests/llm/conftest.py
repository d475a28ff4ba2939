"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import pytest

WORDS = "alpha beta gamma delta omega river stone cloud paper green light house train winter garden".split()


def sentence(seed: int, length: int = 60) -> str:
    state, out = seed * 7919 + 17, []
    for _ in range(length):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[state // 65536 % len(WORDS)])
    return " ".join(out)


# Made-up rows: a missing id, missing, empty, blank and very long texts, repeated rows and ids.
ODD_ROWS = [(1, sentence(1)), (1, sentence(1)), (2, None), (3, ""), (4, " \n\t "), (None, "no number here"), (5, sentence(5, 30_000)),
            (6, "x" * 50_000), (7, "漢字かな混じり文 é ü 🙂 \x00 end"), (8, sentence(8)), (8, sentence(9))]
CLASHING = "row long, class string, score double, text_key long, component long, id long, spans string, keys string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    base = spark.createDataFrame([(i, t, None if i is None else f"owner{i % 3}") for i, t in rows], "doc_id long, text string, source string")
    return base.selectExpr("*", *[f"cast(null as {kind}) as {name}" for name, kind in (x.split() for x in CLASHING.split(", "))])


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, ODD_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
