"""Small made-up documents with odd cases: nulls, empty texts, repeated rows, a long text and repeated passages."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéü", k=draw.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[tuple[int, str | None]]:
    shared = prose(1, 90)
    base = prose(2, 200)
    return [
        (0, None),
        (1, ""),
        (2, " \n\t "),
        (3, "one"),
        (4, base),
        (5, base),
        (6, base.replace(" ", "  ", 5)),
        (7, prose(3, 60) + " " + shared + " " + prose(4, 60)),
        (8, prose(5, 40) + "\n" + shared + "\n" + prose(6, 30) + "\n" + shared),
        (9, "ab " * 700),
        (10, prose(7, 3000)),
        (11, shared[: len(shared) // 2]),
    ]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    rows = [(doc, text, "en", f"s{(doc or 0) % 3}" if (doc or 0) % 5 else None, len(text or "")) for doc, text in texts]
    return spark.createDataFrame(rows, SCHEMA)
