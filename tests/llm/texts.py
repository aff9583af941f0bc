"""Small made-up documents for the corpus operators' tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0, **more) -> DataFrame:
    """Documents numbered from ``first``, with columns whose names operators use themselves."""
    rows = [
        (first + i, t, more.get("lang", "en"), f"s{i % 3}", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "'x' AS score", "'y' AS key", "1 AS component", "2 AS span")


ODD_TEXTS = [None, "", " ", "\n\n", "a", "ß é 漢字", "the same text", "the same text", "\t tab\x0b", "🙂" * 50]
