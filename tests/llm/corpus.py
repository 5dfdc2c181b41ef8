"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Extra columns whose names the operators use themselves.
CLASHING = "row long, key string, fingerprint string, score double, shard string, size string"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHING}"
WORDS = "river stone lamp under green seven window paper cloud engine garden mirror silver copper winter summer".split()


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]], lang: str | None = "en", source: str | None = "a") -> DataFrame:
    return spark.createDataFrame([(i, t, lang, source, 7, "k", "f", 0.5, "s", "z") for i, t in texts], SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, repeated rows and ids, near and exact copies, a very long text, other scripts."""
    base, other = prose(1), prose(2, 150)
    changed = other.replace("river", "RIVER", 1)
    return [
        (5, base), (6, base), (7, base + " "), (7, base + " "), (8, None), (9, ""), (10, " \n\t "), (None, base), (None, None),
        (11, other), (12, changed), (13, other[:700] + " extra words here " + other[700:]), (14, "!!! ... ###"), (15, "one"), (16, "one two"),
        (17, "na " * 300), (18, "Ünï çødé 漢字 кириллица " * 8), (19, prose(3, 30_000)), (20, prose(3, 30_000)[50_000:51_000]), (11, prose(4)),
    ]
