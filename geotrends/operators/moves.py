"""Consecutive statuses of an author that lie too far apart for the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.functions.geo import haversine_km, usable_point


def located_statuses(statuses: DataFrame) -> DataFrame:
    """``id, user_id, created_at, lat, lon`` of every status with a usable point, each id once.

    Of redelivered rows the one created first counts, then the lowest author, latitude and longitude.
    """
    first = F.min(F.struct("created_at", "user_id", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon")))
    return statuses.where(usable_point(F.col("geo"))).groupBy("id").agg(first.alias("first")).select("id", "first.*")


def consecutive(located: DataFrame, piece: str = "hour") -> DataFrame:
    """``user_id, before, after``: each status with the author's one before it, in order of creation and id.

    Statuses are compared within pieces of time. Only the first and last of each piece are then
    compared across pieces, so no task holds all statuses of an author who posts all the time.
    """
    rows = located.select("user_id", F.date_trunc(piece, "created_at").alias("piece"),
                          F.struct("created_at", "id", "lat", "lon").alias("after"))
    in_piece, in_order = Window.partitionBy("user_id", "piece").orderBy("after"), Window.partitionBy("user_id").orderBy("first")
    within = rows.withColumn("before", F.lag("after").over(in_piece))
    # One row for each piece: its first status and, if it has several, its last.
    ends = (rows.withColumns({"first": F.first("after").over(in_piece), "next": F.lead("after").over(in_piece)})
            .where("next IS NULL").select("user_id", "first", F.nullif("after", "first").alias("last")))
    across = ends.select("user_id", F.coalesce(F.lag("last").over(in_order), F.lag("first").over(in_order)).alias("before"),
                         F.col("first").alias("after"))
    pairs = within.select("user_id", "before", "after").unionByName(across)
    return pairs.where("before IS NOT NULL")


def impossible_moves(statuses: DataFrame, max_km_per_hour: float = 1000.0, min_km: float = 1.0) -> DataFrame:
    """``user_id, from_id, to_id, km, seconds`` of every move faster than ``max_km_per_hour``.

    Moves of at most ``min_km`` are never listed; longer ones in no time always are.
    """
    km = haversine_km(F.col("after.lat"), F.col("after.lon"), F.col("before.lat"), F.col("before.lon"))
    seconds = (F.unix_micros("after.created_at") - F.unix_micros("before.created_at")) / 1e6
    moves = consecutive(located_statuses(statuses)).select(
        "user_id", F.col("before.id").alias("from_id"), F.col("after.id").alias("to_id"), km.alias("km"), seconds.alias("seconds"))
    return moves.where((F.col("km") > min_km) & (F.col("km") > max_km_per_hour * F.col("seconds") / 3600))
