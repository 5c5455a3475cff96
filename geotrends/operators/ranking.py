"""Occurrence counts and top-k rankings (count descending, then token in code-point order)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], cnt: str = "cnt") -> DataFrame:
    """Rows per key. Spark aggregates partially before the shuffle, which also absorbs
    a hot key such as the empty tag."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(cnt))


def rank_order(key: str, cnt: str = "cnt"):
    """Count descending, ties broken by the token's code points (Spark compares UTF-8
    bytes, which orders like code points)."""
    return [F.col(cnt).desc(), F.col(key).asc()]


def top_k(counts: DataFrame, key: str, k: int = 40, cnt: str = "cnt") -> DataFrame:
    """The k highest counts. Planned as TakeOrderedAndProject: each partition keeps
    its own k best rows and only those reach the final merge."""
    return counts.orderBy(*rank_order(key, cnt)).limit(k)


def top_k_per_group(counts: DataFrame, group: Sequence[str], key: str, k: int = 40,
                    cnt: str = "cnt", rank: str = "rank") -> DataFrame:
    """Ranks 1..k within each group.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so a group never sends more than k rows per partition to its final task.
    """
    window = Window.partitionBy(*group).orderBy(*rank_order(key, cnt))
    return (
        counts.withColumn(rank, F.row_number().over(window))
        .where(F.col(rank) <= k)
    )
