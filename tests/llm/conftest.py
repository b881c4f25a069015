"""Rows that the text tests share, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id long, size long, text_sha256 string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts by id: copies, edited copies, shared passages, nulls, blanks and a very long one."""
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ba", "Ke", "lo", "mi", "nü", "So", "ta") for b in ("r", "st", "ng", "É", "x", "lle", "n")]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) + str(rng.randrange(40)) for _ in range(n)]

    out: dict[int, str | None] = {3: None, 7: "", 8: " \t\n ", 9: "one", 11: "ONE", 12: "one", 13: "a b c", 14: "a  b\nc"}
    passage = prose(60)
    for i in range(20, 60):
        body = prose(rng.randrange(30, 200))
        if i % 3 == 0:
            body[10:10] = passage[: rng.randrange(30, 60)]
        out[i] = " ".join(body)
        if i % 4 == 0:
            out[i + 100] = out[i].upper() if i % 8 else out[i]
            edited = out[i].split(" ")
            for _ in range(len(edited) // 40):
                edited[rng.randrange(len(edited))] = "edited"
            out[i + 200] = "\n".join(edited)
    base = prose(120)
    for i in range(400, 520):
        body = list(base)
        for _ in range(rng.randrange(0, 9)):
            body[rng.randrange(len(body))] = f"changed{i}"
        out[i] = " ".join(body)
    out[600] = " ".join(["again"] * 90)
    out[601] = " ".join(prose(30_000))
    out[602] = "x" * 20_000
    out[603] = " no\x1cbreak \U0001f600 ends"
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose extra columns have names that the operators use themselves."""
    sources = ["web", "Books", None, "news", "é"]
    rows = [
        (i, text, None, sources[i % 5], -1, -1, -1, "taken") for i, text in texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")
