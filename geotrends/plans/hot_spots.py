"""Where stored documents crowd together: density clusters as centres and radii for reports.

Repeated points are one row with a weight, so a point with a large share of all documents costs
no more than another. Points with a large enough crowd are put into small cubes of space, which
treat poles and the antimeridian like any other place. Cubes, not points, are compared to find
chains; single points are compared only where two spots nearly touch.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions.geo import haversine_km
from geotrends.operators.components import connected_components
from geotrends.operators.crowds import chord_km, crowded, place, shifts
from geotrends.operators.nearby import with_point
from geotrends.session import shared_dir

BLOCK = 12  # cubes along the edge of a block; neighbours are looked up by block
CUBES_IN_REACH = 10  # cubes that a circle's radius spans; must stay below BLOCK - 1.75
CLUMP = 5  # cubes along the edge of a clump, whose points are all within reach of each other


def cube(lat: Column, lon: Column, edge: float) -> Column:
    """The cube of space, ``edge`` km wide, that holds a point of the globe."""
    return F.struct(*[F.floor(v).alias(k) for k, v in place(lat, lon, edge).items()])


def near_cubes(cubes: DataFrame, km: float, edge: float) -> DataFrame:
    """``a, b, whole, node_a, node_b``: pairs of ``cubes`` (``cube, node``) that can hold points within ``km``.

    ``whole``: all points of both do. Only cubes of different nodes are paired, the smaller node first.
    """
    def block(c: str, shift: Column | None = None) -> Column:
        return F.struct(*[(F.floor(F.col(c)[k] / BLOCK) + (0 if shift is None else shift[k])).alias(k) for k in "xyz"])

    left = (cubes.select(F.col("cube").alias("a"), F.col("node").alias("node_a"), F.explode(shifts()).alias("shift"))
            .select("a", "node_a", block("a", F.col("shift")).alias("block")))
    right = cubes.select(F.col("cube").alias("b"), F.col("node").alias("node_b"), block("b").alias("block"))
    apart = edge * F.sqrt(sum((F.pow(F.col("a")[k] - F.col("b")[k], 2) for k in "xyz"), F.lit(0.0)))
    chord = chord_km(km)
    slack = math.sqrt(3) * edge + 1e-6  # how much nearer or farther two points can be than the cubes' middles
    return (left.join(right, "block").where((F.col("node_a") < F.col("node_b")) & (apart <= chord + slack))
            .select("a", "b", (apart <= chord - slack).alias("whole"), "node_a", "node_b"))


def joined(cubes: DataFrame, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``cubes`` (``cube, node``) with one node for all nodes that ``links`` of them (``node_a, node_b``) connect."""
    pairs = links(cubes).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    return cubes.join(connected_components(pairs), "node", "left").select("cube", F.coalesce("root", "node").alias("node"))


def hot_spots(docs: DataFrame, km: float = 10.0, one_in: int = 1000) -> DataFrame:
    """``lat, lon, km, crowd, n_rows`` of every spot where documents crowd together.

    A point is dense if at least one in ``one_in`` of all documents with a point lies within ``km`` of it;
    their number is its crowd. Dense points at most ``km`` apart belong to one spot, also through
    chains. A spot is named by its dense point with the largest crowd (of equals the lowest
    latitude, then longitude); its ``km`` reach to its farthest dense point, and ``n_rows``
    counts the documents at its dense points. Repeated documents count again.
    """
    shared_dir(docs.sparkSession)
    edge = km / CUBES_IN_REACH
    # Adding zero makes -0.0 the same point as 0.0.
    located = with_point(docs.select("location")).where("lat IS NOT NULL").select((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"))
    points = located.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    least = -(-(points.agg(F.sum("n")).first()[0] or 0) // one_in)
    dense = crowded(points, km, least).withColumn("cube", cube(F.col("lat"), F.col("lon"), edge)).checkpoint()

    # Chains run over clumps. Most are joined by cubes that lie wholly within reach of each other.
    clump = F.xxhash64(*[F.floor(F.col("cube")[k] / CLUMP) for k in "xyz"])
    cubes = joined(dense.select("cube").distinct().withColumn("node", clump),
                   lambda all_cubes: near_cubes(all_cubes, km, edge).where("whole")).checkpoint()

    def touching(all_cubes: DataFrame) -> DataFrame:
        """Pairs of cubes, not joined so far, with two points within ``km``."""
        mine = dense.select(F.col("cube").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
        theirs = dense.select(F.col("cube").alias("b"), "lat", "lon")
        return (near_cubes(all_cubes, km, edge).join(mine, "a").join(theirs, "b")
                .where(haversine_km(F.col("lat"), F.col("lon"), F.col("lat_a"), F.col("lon_a")) <= km))

    spots = dense.join(joined(cubes, touching), "cube").select(F.col("node").alias("spot"), "lat", "lon", "n", "crowd")
    centres = spots.groupBy("spot").agg(F.max(F.struct("crowd", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west"))).alias("top"),
                                        F.sum("n").alias("n_rows"))
    centres = centres.select("spot", (0.0 - F.col("top.south")).alias("lat0"), (0.0 - F.col("top.west")).alias("lon0"), "n_rows", F.col("top.crowd").alias("most"))
    reach = haversine_km(F.col("lat"), F.col("lon"), F.col("lat0"), F.col("lon0"))
    return (spots.join(centres, "spot").groupBy("spot", "lat0", "lon0", "most", "n_rows").agg(F.max(reach).alias("km"))
            .select(F.col("lat0").alias("lat"), F.col("lon0").alias("lon"), "km", F.col("most").alias("crowd"), "n_rows"))
