"""Small tables for the corpus operators, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Made-up words, so that texts overlap by chance only in single words.
WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "re") for b in ("ran", "sil", "dop", "gum") for c in ("", "ta", "é", "ß", "ly")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Documents in several stored files, with columns whose names operators use themselves."""
    from parcelpulse.llm.batches import stored

    rows = [(k if ids is None else ids[k], t, -1, "kept?", "x") for k, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, row long, kept string, key string").repartition(3))
