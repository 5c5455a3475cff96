"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("the of and to in is that for it as was with be by on not he his but at are this have from "
         "or had an they which one you were all her she there would their we him been has when who will").split()


def prose(seed: int, n_words: int) -> str:
    """Invented prose: random common words and made-up ones, in sentences and lines."""
    r = random.Random(seed)
    words = [r.choice(WORDS) if r.random() < 0.4 else "".join(r.choices("abcdefghilmnorstu", k=r.randint(2, 9)))
             for _ in range(n_words)]
    for i in range(9, n_words, 10):
        words[i] += r.choice([".", ".\n", "?", ","])
    return " ".join(words).replace("\n ", "\n")


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, other scripts, long texts without spaces, copies, near copies."""
    base = [prose(i, 30 + 40 * i) for i in range(8)]
    near = [t.replace(" the ", " a ", 1) for t in base[4:]]
    return [None, "", " \t\n ", "word", "Ünïcode Straße ÇA VA", "数据 清洗 很 重要", "  x\x00y", "a" * 30_000,
            "ab " * 5_000, "\n" * 300, base[0].upper(), base[0], base[1] + " ", *base, *base[:3], *near,
            base[5] + "\n" + base[6], "<|endoftext|> x <|endoftext|>", "😀 " * 40]


def documents(spark: SparkSession, texts: list[str | None] | None = None, slices: int = 5) -> DataFrame:
    """A documents table; ids run downwards from the last text and are spread over partitions."""
    texts = odd_texts() if texts is None else texts
    rows = [((i * 7919) % 100_003, t, [None, "en", "de"][i % 3], None if i % 5 == 0 else f"s{i % 2}",
             None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(slices)


def clashing(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with extra columns of the names that an operator uses itself."""
    for name in names:
        df = df.withColumn(name, df["source"])
    return df
