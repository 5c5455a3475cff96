"""Hashtags that are used together: frequent sets of tags that no further tag always joins.

Documents with the same tags are counted once with a weight. Tags are ordered by frequency, and
each document is sent to its tags' groups only with the tags more frequent than the group's
own. A very common tag thus has few others in its group, a rare one few documents, and no
group holds a large part of the data. Each group lists only sets that are complete among the
tags it sees, never all subsets of a long tag list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.operators.tokens import tags_of
from geotrends.session import shared_dir


def complete_sets(baskets: list[tuple[frozenset, int]], least: float) -> Iterator[tuple[frozenset, int]]:
    """Every set of items in ``baskets`` (items, weight) with at least ``least`` weight that is complete.

    Complete: no further item is in all baskets that hold the set. Includes the set of what all
    baskets share. Each is reached once: a set grows only by items after the one it was last
    grown by, and is dropped if completing it adds an earlier item.
    """
    total = sum(n for _, n in baskets)
    if total < least or not baskets:
        return
    shared = frozenset.intersection(*(items for items, _ in baskets))
    yield shared, total
    todo = [(baskets, shared, None)]
    while todo:
        held, base, last = todo.pop()
        weights: Counter = Counter()
        for items, n in held:
            for item in items - base:
                weights[item] += n
        for item, n in weights.items():
            if n < least or (last is not None and item <= last):
                continue
            narrower = [(items, w) for items, w in held if item in items]
            grown = frozenset.intersection(*(items for items, _ in narrower))
            if all(other >= item for other in grown - base):
                yield grown, n
                todo.append((narrower, grown, item))


def most_used_first() -> Column:
    """The tags of a group in order of their ``uses``."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("uses")).alias("order"), "tag")))
    return F.transform(ranked, lambda r: r["tag"])


def tag_sets(docs: DataFrame, least_rows: int = 5, one_in: int = 10_000) -> DataFrame:
    """``tags, cnt``: complete sets of two or more tags that are frequent in ``docs``.

    ``tags`` are in code-point order, joined by spaces; ``cnt`` documents hold them all. Frequent
    are sets in at least ``least_rows`` documents and one in ``one_in`` of those with a tag. Tags
    that a document repeats count once, and empty ones never.
    """
    tags = F.array_sort(F.array_distinct(F.filter(tags_of(F.col("hashTags")), lambda t: t != "")))
    shared_dir(docs.sparkSession)
    baskets = (docs.select(tags.alias("basket")).where(F.size("basket") > 0)
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    least = max(least_rows, -(-(baskets.agg(F.sum("n")).first()[0] or 0) // one_in))
    each = baskets.select("basket", "n", F.explode("basket").alias("tag"))
    # Rare tags cannot be in any frequent set.
    frequent = each.groupBy("tag").agg(F.sum("n").alias("uses")).where(F.col("uses") >= least).checkpoint()
    ordered = (each.join(frequent, "tag").groupBy("basket", "n").agg(most_used_first().alias("tags"))
               .groupBy("tags").agg(F.sum("n").alias("n")))
    groups = (ordered.select(F.posexplode("tags").alias("at", "own"), "tags", "n")
              .groupBy("own", F.slice("tags", F.lit(1), F.col("at")).alias("others")).agg(F.sum("n").alias("n")))

    def mined(group: pd.DataFrame) -> pd.DataFrame:
        own = group["own"].iloc[0]
        held = [(frozenset(others), int(n)) for others, n in zip(group["others"], group["n"])]
        found = [(sorted([own, *items]), n) for items, n in complete_sets(held, least) if items]
        return pd.DataFrame(found, columns=["items", "cnt"])

    sets = groups.groupBy("own").applyInPandas(mined, "items array<string>, cnt long").checkpoint()
    # A set that a rarer tag always joins is the more frequent part of a longer one in the list.
    beginnings = F.transform(F.sequence(F.lit(2), F.size("tags") - 1), lambda n: F.array_sort(F.slice("tags", F.lit(1), n)))
    parts = (sets.where(F.size("items") > 2).select("items", "cnt", F.explode("items").alias("tag")).join(frequent, "tag")
             .groupBy("items", "cnt").agg(most_used_first().alias("tags"))
             .select("cnt", F.explode(beginnings).alias("items")).distinct())
    return sets.join(parts, ["items", "cnt"], "left_anti").select(F.array_join("items", " ").alias("tags"), "cnt")
