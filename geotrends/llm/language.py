"""Language identification by words, backing off to character n-grams.

A known word costs its negative log frequency in each language. A word that no language knows
is scored by its character n-grams, the longest first; shorter ones are used only when none of
the longer ones is known. A text goes to the language in which its words cost least.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.llm.columns import whole_text

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 50  # longer runs of letters, as in scripts without spaces, are learnt in pieces
KEPT_WORDS = 200_000  # unseen words whose costs a task keeps


def letter_runs(text: str) -> list[str]:
    """Runs of letters; number signs such as fractions are not letters."""
    runs = WORDS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


@dataclass
class LanguageModel:
    """Costs per language of words (key 0) and of character n-grams (key n)."""

    languages: list[str]
    costs: dict[int, dict[str, tuple[float, ...]]]

    def word_costs(self, word: str) -> tuple[float, ...]:
        """Costs of one lower-case word per language; zeros if not even its letters are known."""
        if (known := self.costs[0].get(word)) is not None:
            return known
        padded = f" {word} "
        for n in sorted((n for n in self.costs if n), reverse=True):
            grams = self.costs[n]
            found = [grams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in grams]
            if found:
                return tuple(sum(costs) / len(found) for costs in zip(*found))
        return (0.0,) * len(self.languages)

    def predict(self, text: str, seen: dict[str, tuple[float, ...]]) -> tuple[str, float]:
        """Language of ``text`` and its share of the likelihood; ``seen`` keeps word costs."""
        words = letter_runs(text.lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(seen) > KEPT_WORDS:
            seen.clear()
        for word in words:
            if word not in seen:
                seen[word] = self.word_costs(word)
        total = [sum(costs) for costs in zip(*[seen[w] for w in words])]
        least = min(total)
        return self.languages[total.index(least)], 1 / sum(math.exp(least - cost) for cost in total)


def learn(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", max_docs: int = 20_000,
          max_entries: int = 10_000, longest_gram: int = 4, max_languages: int = 200) -> LanguageModel:
    """Learns from documents with a language; rows with a null language or text are left out.

    Counts come from about ``max_docs`` documents chosen by a hash of their text, as many of each
    language as there are, up to its equal share. The ``max_languages`` languages with most
    documents are learnt. At most
    ``max_entries`` of the most frequent words, and as many n-grams of each length, are kept
    per language, so the model's size does not depend on the corpus.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).na.drop()
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    shares = [F.when(F.col("lang") == r["lang"], max_docs / len(sizes) / r["count"]) for r in sizes]
    place = F.xxhash64("text", F.lit("sample")) / F.lit(2.0 ** 64) + 0.5  # evenly from 0 to 1
    sample = rows.where(place < F.coalesce(*shares, F.lit(0.0)))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0))).alias("entry"))
             .groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(0)).persist())
    padded = F.concat(F.lit(" "), "entry", F.lit(" "))
    grams = [
        words.where(F.length(padded) >= n)
        .select("lang", F.explode(F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1),
                                              lambda i, n=n: F.substring(padded, i, F.lit(n)))).alias("entry"), "n")
        .groupBy("lang", "entry").agg(F.sum("n").alias("n")).withColumn("kind", F.lit(n))
        for n in range(1, longest_gram + 1)]
    counts = words.select("lang", "entry", "n", "kind")
    for more in grams:
        counts = counts.unionByName(more)
    # A word must be common in some language to be known; rarer ones are left to their n-grams.
    common = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "entry")
    totals = {(r.lang, r.kind): r.n for r in counts.groupBy("lang", "kind").agg(F.sum("n").alias("n")).collect()}
    top = counts.where("kind > 0 OR n > 2").withColumn("rank", F.row_number().over(common)).where(F.col("rank") <= max_entries)
    found = top.select("lang", "entry", "n", "kind").toArrow().to_pandas()
    words.unpersist()

    languages = sorted({lang for lang, _ in totals})
    costs: dict[int, dict[str, tuple[float, ...]]] = {0: {}}
    for kind, entries in found.groupby("kind"):
        table = entries.pivot(index="entry", columns="lang", values="n").reindex(columns=languages).fillna(0)
        total = np.array([totals.get((lang, kind), 0) for lang in languages], dtype=float)
        cost = -np.log((table.to_numpy() + 0.5) / (total + 0.5 * len(table) + 1))
        costs[int(kind)] = dict(zip(table.index, map(tuple, cost.tolist())))
    return LanguageModel(languages, costs)


def predict_languages(docs: DataFrame, model: LanguageModel,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1).

    Only the text decides; of languages that cost the same, the first in order. Null texts and texts without letters get ``und`` and 0, and so
    does every text under a model that has learnt nothing. Repeated rows are all returned.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[float, ...]] = {}
        for batch in batches:
            found = [model.predict(t.as_py(), seen) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predicted, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
