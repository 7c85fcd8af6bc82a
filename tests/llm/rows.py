"""Small invented documents for the corpus tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The extra columns clash with names that operators use inside.
DOCUMENTS = "doc_id long, text string, source string, n_chars long, size long, row string, kept boolean, fp string, line int, copies string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "ser", "tun", "é", "vor", "ba")) for _ in range(rng.randint(1, 4))) for _ in range(words))


def texts(seed: int = 1) -> list[str | None]:
    """Plain texts, copies, near copies, and odd ones: null, empty, blank, one very long."""
    rng = random.Random(seed)
    plain = [f"{sentence(rng, rng.randint(5, 60))}.\n{sentence(rng, rng.randint(5, 60))}." for _ in range(30)]
    near = [plain[0].replace(" ", " x ", 1), plain[1] + " tail", plain[2].upper()]
    return [*plain, *near, plain[3], plain[3], plain[4], None, "", "  \n\t", "one", "\n".join(sentence(rng, 30) for _ in range(400)), None]


def documents(spark: SparkSession, given: list[str | None] | None = None) -> DataFrame:
    given = texts() if given is None else given
    rows = [(i, t, [None, "a", "b", "ä"][i % 4] if i % 3 else "hot", len(t or ""), -1, "r", None, "f", 7, None) for i, t in enumerate(given)]
    return spark.createDataFrame(rows, DOCUMENTS)
